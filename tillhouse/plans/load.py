"""The warehouse load job, shared by initial loads, incremental merges and streaming micro-batches."""

import logging
import zlib
from collections.abc import Collection, Iterable, Sequence
from concurrent.futures import Future
from dataclasses import replace
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, shiftright

from tillhouse.model import (
    LOOKUPS,
    PRODUCT_LOOKUPS,
    ROLES,
    UNKNOWN,
    Table,
    id_column,
    match_columns,
    get_parent_roles,
    with_parents,
)
from tillhouse.operators.clustering import cluster_by_z_order
from tillhouse.operators.concurrency import side_by_side
from tillhouse.operators.frames import literal_frame, union_all
from tillhouse.operators.id_sets import summarize_ids
from tillhouse.operators.joins import filter_new_records
from tillhouse.operators.numbering import add_row_number, add_exclusive_prefix_sum
from tillhouse.plans import extract
from tillhouse.plans.extract import BATCH_ID
from tillhouse.plans.ids import HIGH_WATER_MARKS, HIGH_WATER_MARKS_SCHEMA, highest_ids
from tillhouse.quality.audit import audit_load
from tillhouse.quality.validation import (
    REJECTS,
    REJECTS_SCHEMA,
    RESOLVED_REJECTS,
    RESOLVED_REJECTS_SCHEMA,
    has_typed_sale_fields,
    validate_strict_load,
)
from tillhouse.sources.store import TableStore
from tillhouse.sources.warehouse import Warehouse, read_published_warehouse
from tillhouse.sources.workspace import ScratchSpace

log = logging.getLogger(__name__)

# Loads of up to SMALL_LOAD_ROWS rows may broadcast their keys to avoid shuffling a table over LARGE_TABLE bytes.
SMALL_LOAD_ROWS = 1_000_000
LARGE_TABLE = 2**30

_LABEL_KEY = ("lookup_name", "label")

# Replace the 32-character keys with surrogate ids first, so that later shuffles carry narrower rows.
_FACT_JOIN_ORDER = ("stores", "suppliers", "sellers", "products", "customers")

# Row ids that differ only in this many low-order bits belong to the same id range.
_ID_RANGE_BITS = 20


def in_fact_order(sales: DataFrame) -> DataFrame:
    """Sort sales by month, then Z-order them by customer and product within each month."""
    with_month = sales.withColumn("month", expr("date_id DIV 100"))
    return cluster_by_z_order(
        with_month, ["month"], "customer_id", "product_id", "source_row_id"
    ).drop("month")


class WarehouseLoad:
    """Inserts the new dimension members and sales from `staged` into the warehouse in `store`.

    Existing rows are never updated, and new rows get higher ids. Each table is committed separately, parents
    first, and nothing is published until the audit passes. A load is identified by `name`, or otherwise by
    `prefix` and the row ids it covers. A rerun keeps the committed tables and resumes with the rest.

    If `staged` has a `batch_id`, the result is equivalent to loading its batches in ascending order, but the
    stored tables are read only once. Each new row then records the batch that added it.

    `roles` restricts the load to the given tables and their parents. Set `redelivered` to deduplicate the input;
    otherwise that shuffle is skipped, and a duplicate row id fails the audit.

    Callers that cache `staged` should include its typed sale fields, so that the load reuses the parsed values.
    """

    def __init__(
        self,
        store: TableStore,
        staged: DataFrame,
        roles: Iterable[str] = ROLES,
        redelivered: bool = False,
        name: str | None = None,
        prefix: str = "rows-",
    ):
        self.store = store
        self.staged = staged
        self.roles = with_parents(roles)
        self.redelivered = redelivered
        self.row_ids = summarize_ids(staged, "row_id")
        self.name = (
            name
            or f"{prefix}{self.row_ids.digest}-{zlib.crc32(' '.join(self.roles).encode()):08x}"
        )
        self.stored = read_published_warehouse(store, without_load=self.name)
        self.layout = self.stored.layout
        self.tables = self.layout.tables(self.roles)
        self.added = self._own_parts()
        self.highest_ids = highest_ids(store, self.tables, without_load=self.name)

    def run(self, strict: bool = False) -> Warehouse:
        """Run or resume the load and return the published warehouse.

        Rows that can't be loaded as sales go to the reject table. With `strict`, any invalid value raises
        instead, before anything is written.
        """
        if self.store.is_finished(self.name):
            log.info("%s was finished before", self.name)
        else:
            if strict:
                validate_strict_load(self.staged).require()
            self.commit()
            self.publish()
        return read_published_warehouse(self.store)

    def commit(self, roles: Collection[str] = ROLES) -> None:
        """Write this load's uncommitted tables, optionally restricted to `roles`.

        New rows are identified concurrently for all tables. Only foreign key resolution waits for parent writes.
        """
        self.store.begin(self.name)
        pending_roles = [
            role
            for role in with_parents(roles)
            if role in self.roles and not self._is_committed(role)
        ]
        lookups = [role for role in pending_roles if role in LOOKUPS]
        includes_sales = "sales" in roles and "sales" in self.roles
        with ScratchSpace(self.store.spark) as scratch, side_by_side(
            self.store.spark
        ) as submit:
            if includes_sales:
                parsed_future = submit(self._parsed, scratch)
                id_ranges_future = submit(lambda: scratch.table(self._stretches()))
                submit(self._commit_rejects, parsed_future)
            writes = (
                dict.fromkeys(lookups, submit(self._commit_lookups, lookups))
                if lookups
                else {}
            )
            for role in pending_roles[len(lookups) :]:
                parent_writes = [
                    writes[parent]
                    for parent in get_parent_roles(role)
                    if parent in writes
                ]
                if role == "sales":
                    submit(
                        self._commit_sales,
                        parsed_future,
                        id_ranges_future,
                        parent_writes,
                    )
                else:
                    writes[role] = submit(self._commit_members, role, parent_writes)

    def publish(self) -> None:
        """Audit the committed tables, then publish them, parents first."""
        audit = audit_load(
            self.added, replace(self.stored, read=self._ids_in_question), self.tables
        )
        audit.verdict.require()
        high_water_marks = literal_frame(
            self.store.spark, HIGH_WATER_MARKS_SCHEMA, audit.highest_ids.items()
        )
        self.store.commit(self.name, HIGH_WATER_MARKS, high_water_marks)
        reject_tables = [
            table
            for table in (REJECTS, RESOLVED_REJECTS)
            if self.store.is_committed(self.name, table)
        ]
        self.store.publish(
            self.name,
            [HIGH_WATER_MARKS, *(table.name for table in self.tables), *reject_tables],
        )
        # Publishing moves the files, so refresh the DataFrames that read them.
        self.added = self._own_parts()

    def _own_parts(self) -> Warehouse:
        return Warehouse(
            self.layout,
            cache(
                lambda table: self.store.read_part(self.name, table.name, table.schema)
            ),
        )

    def _is_committed(self, role: str) -> bool:
        return self.store.is_committed(self.name, self.layout.by_role[role].name)

    def _parsed(self, scratch: ScratchSpace) -> DataFrame:
        """Return sales and rejects, materialized so that parsing runs once. Typed input skips materialization."""
        parsed = extract.extract_sales_and_rejects(self.staged).drop(
            *match_columns("cities")
        )
        return parsed if has_typed_sale_fields(self.staged) else scratch.table(parsed)

    def _commit_lookups(self, lookups: Sequence[str]) -> None:
        """Insert the new labels of all `lookups`, numbering them in one pass with default members first."""
        tables = self.layout.tables(lookups)
        labels = extract.labels(self.staged, lookups)
        if stored_labels := [
            self.stored.labels(table) for table in tables if self.stored.holds(table)
        ]:
            labels = filter_new_records(labels, union_all(stored_labels), _LABEL_KEY)
        is_default = col("lookup_name").isin(*PRODUCT_LOOKUPS) & (
            col("label") == UNKNOWN
        )
        order_by = [BATCH_ID, "lookup_name", ~is_default, "label"]
        labels = add_row_number(
            labels,
            order_by,
            "number",
            within="lookup_name" if len(tables) > 1 else None,
        )

        def commit_lookup(table: Table) -> None:
            table_labels = labels.filter(
                col("lookup_name").isin(self.layout.roles_of(table))
            )
            self._commit_table(
                table, table_labels.withColumnRenamed("label", table.columns[-1])
            )

        with side_by_side(self.store.spark) as submit:
            for table in tables:
                submit(commit_lookup, table)

    def _commit_members(self, role: str, parent_writes: Sequence[Future]) -> None:
        """Insert the new members of `role`, assigning ids in natural key order. Dates already have ids."""
        table = self.layout.by_role[role]
        key_columns = match_columns(role)
        members = extract.members(self.staged, role)
        if self.stored.holds(table):
            members = filter_new_records(
                members, self._stored_members(role, named_by=members), key_columns
            )
        if role != "dates":
            members = add_row_number(members, [BATCH_ID, *key_columns], "number")
        self._commit_table(
            table, self._link(members, get_parent_roles(role), after=parent_writes)
        )

    def _commit_sales(
        self,
        parsed_future: Future,
        id_ranges_future: Future,
        parent_writes: Sequence[Future],
    ) -> None:
        """Insert the new sales. Row ids are already unique, so offsetting them yields fact ids without a sort."""
        table = self.layout.by_role["sales"]
        sales = parsed_future.result().filter("is_sale").drop("is_sale", "reject")
        numbered = (
            self._not_yet_in(table.name, table.schema, sales, "source_row_id")
            .join(
                id_ranges_future.result(),
                shiftright("source_row_id", _ID_RANGE_BITS) == col("stretch"),
            )
            .select(
                *sales.columns,
                expr("source_row_id - lowest + ids_before + 1 AS number"),
            )
        )
        self._commit_table(
            table,
            in_fact_order(self._link(numbered, _FACT_JOIN_ORDER, after=parent_writes)),
        )

    def _stretches(self) -> DataFrame:
        """Return this load's row id ranges with cumulative offsets, so that large gaps don't consume fact ids."""
        grouped = self.staged.groupBy(
            shiftright("row_id", _ID_RANGE_BITS).alias("stretch")
        )
        id_ranges = grouped.agg(
            expr("min(row_id) AS lowest"), expr("max(row_id) - min(row_id) + 1 AS span")
        )
        return add_exclusive_prefix_sum(id_ranges, ["stretch"], "span", "ids_before")

    def _commit_rejects(self, parsed_future: Future) -> None:
        """Insert the new rejects, and mark stored rejects as resolved if this load has a valid sale for them."""
        rejects = parsed_future.result().filter("NOT is_sale").select("reject.*")
        self.store.commit(
            self.name,
            REJECTS,
            self._not_yet_in(REJECTS, REJECTS_SCHEMA, rejects, "row_id"),
        )
        if self.store.holds(REJECTS):
            sales = (
                parsed_future.result()
                .filter("is_sale")
                .selectExpr("source_row_id AS row_id")
            )
            resolved = self._in_range(REJECTS, RESOLVED_REJECTS_SCHEMA, "row_id").join(
                sales, "row_id", "left_semi"
            )
            if not resolved.isEmpty():
                self.store.commit(self.name, RESOLVED_REJECTS, resolved)

    def _in_range(self, table_name: str, schema: str, row_id_column: str) -> DataFrame:
        """Read the stored rows within this load's row id range, skipping files outside it."""
        stored = self.store.read(table_name, schema, without_load=self.name)
        return stored.filter(
            col(row_id_column).between(self.row_ids.lowest, self.row_ids.highest)
        )

    def _not_yet_in(
        self, table_name: str, schema: str, df: DataFrame, row_id_column: str
    ) -> DataFrame:
        """Return the rows of `df` whose row id is not yet stored, deduplicated if `redelivered` is set."""
        df = extract.drop_redelivered_rows(df) if self.redelivered else df
        if not self.store.holds(table_name):
            return df
        in_range = self._in_range(table_name, schema, row_id_column)
        staged_ids = self.staged.selectExpr(f"row_id AS {row_id_column}")
        return filter_new_records(
            df, self._narrowed(table_name, in_range, staged_ids), [row_id_column]
        )

    def _ids_in_question(self, table: Table) -> DataFrame:
        """Return the stored rows of `table` whose ids this load uses or references. May return a superset."""
        id_dfs = [self.added.read(table).select(table.id)] + [
            self.added.read(child).select(col(reference.name).alias(table.id))
            for child in self.tables
            for reference in child.references
            if self.layout.by_role[reference.parent] == table
        ]
        return self._narrowed(
            table.name, self.stored.read(table), union_all(id_dfs).distinct()
        )

    def _narrowed(
        self, table_name: str, stored: DataFrame, keys: DataFrame
    ) -> DataFrame:
        """Prefilter `stored` by `keys` if the load is small and the table is large; otherwise return it unchanged.

        The broadcast semi join filters rows during the scan, which avoids shuffling the large table.
        """
        if (
            self.row_ids.count <= SMALL_LOAD_ROWS
            and self.store.size_of(table_name) > LARGE_TABLE
        ):
            return stored.join(broadcast(keys), keys.columns, "left_semi")
        return stored

    def _stored_members(self, role: str, named_by: DataFrame) -> DataFrame:
        """Return stored members of `role` with their `match_columns`, including all that `named_by` references."""
        stored = self.stored.resolved(role) if role == "cities" else self.stored[role]
        return self._narrowed(
            self.layout.by_role[role].name,
            stored,
            named_by.selectExpr(*match_columns(role)),
        )

    def _added_members(self, role: str) -> DataFrame:
        """Return the members that this load committed to `role`, with their `match_columns`."""
        if role != "cities":
            return self.added[role]
        return self.added[role].join(
            self.stored["country"].union(self.added["country"]), "country_id"
        )

    def _link(
        self, df: DataFrame, parent_roles: Iterable[str], after: Iterable[Future]
    ) -> DataFrame:
        """Wait for the parent writes, then resolve foreign keys. Duplicate stored members resolve to the lowest id.

        Left joins ensure that an orphaned row fails the audit instead of being silently dropped. Both sides of
        each join come directly from a shuffle, which lets adaptive query execution split skewed partitions.
        """
        for write in after:
            write.result()
        joined = df
        for parent in parent_roles:
            join_keys = match_columns(parent)
            id_name = id_column(parent)
            parent_ids = self._added_members(parent).selectExpr(*join_keys, id_name)
            if self.stored.holds(self.layout.by_role[parent]):
                parent_ids = parent_ids.union(
                    self._stored_members(parent, named_by=df)
                    .groupBy(join_keys)
                    .min(id_name)
                )
            joined = joined.join(parent_ids, join_keys, "left")
        return joined

    def _commit_table(self, table: Table, df: DataFrame) -> None:
        id_expr = (
            f"number + {self.highest_ids[table.name]}L AS {table.id}"
            if "number" in df.columns
            else table.id
        )
        lineage_columns = [BATCH_ID] if BATCH_ID in self.staged.columns else []
        self.store.commit(
            self.name,
            table.name,
            df.selectExpr(id_expr, *table.columns[1:], *lineage_columns),
        )
