"""Repair constraint violations in a stored warehouse.

Parent tables are repaired first, since removing a row breaks the foreign keys that reference it. The result is
published as a copy once the written data passes the checks. Removed rows are quarantined in `removed_<table>` with
their original values and the removal reason.
"""

from collections.abc import Callable, Iterable
from concurrent.futures import Future
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    nullif,
    nvl2,
    struct,
    when,
)

from tillhouse.model import PRODUCT_LOOKUPS, UNKNOWN, Attribute, Table
from tillhouse.operators.concurrency import side_by_side
from tillhouse.operators.frames import literal_frame, union_all
from tillhouse.operators.joins import join_aggregate
from tillhouse.plans.copies import publish_copy
from tillhouse.plans.extract import build_calendar_columns
from tillhouse.plans.ids import ids_in_use
from tillhouse.quality.constraints import (
    CHECKS,
    FOREIGN_KEYS,
    Check,
    get_outgoing_references,
)
from tillhouse.sources.store import TableStore
from tillhouse.sources.warehouse import Warehouse, open_warehouse
from tillhouse.sources.workspace import resolve_output_folder, checkpoint_to_parquet

REMOVED_PREFIX = "removed_"


class _BaseRepair:
    """Shared workflow for both repair jobs. Each job supplies its own per-table repair function."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._source = source = open_warehouse(spark, data_dir)
        self._layout = layout = source.layout
        self._judged: dict[Table, Future[DataFrame]] = {}

        lookups = layout.tables(PRODUCT_LOOKUPS)
        labels = union_all(map(source.labels, lookups))
        unknown_members = labels.filter(
            col("lookup_name").isin(*PRODUCT_LOOKUPS) & (col("label") == UNKNOWN)
        )
        self.stored_defaults = dict(
            unknown_members.groupBy("lookup_name").min("member_id").collect()
        )
        max_ids = dict(
            ids_in_use(source, lookups, also_in=layout.tables(["products"])).collect()
        )
        self._new_defaults = {
            role: max_ids[layout.by_role[role].name] + offset
            for offset, role in enumerate(PRODUCT_LOOKUPS, 1)
            if role not in self.stored_defaults
        }

    def default(self, attribute: Attribute) -> Column:
        """Return the default value for `attribute`, or null if it has none."""
        if attribute.parent:
            return lit(
                (self.stored_defaults | self._new_defaults).get(attribute.parent)
            )
        return build_calendar_columns().get(attribute.name, lit(attribute.default))

    def run(
        self,
        repair_table: Callable[[Table, DataFrame], DataFrame],
        checks: Iterable[Check],
        out_dir: str | None,
    ) -> dict[Table, DataFrame]:
        """Publish the repaired warehouse and return the row-level repair results for each table.

        `repair_table` receives rows with remapped foreign keys (null if the parent is missing) and their original
        values in the `stored` struct. It repairs them and adds `kept_id`, the id of the surviving row, and a
        `reason` for each removed row.
        """
        with side_by_side(self._spark) as submit:
            for table in self._layout.tables():
                self._judged[table] = submit(
                    lambda t: checkpoint_to_parquet(
                        repair_table(t, self._repointed(t))
                    ),
                    table,
                )
        results = {table: future.result() for table, future in self._judged.items()}
        removed = {
            REMOVED_PREFIX
            + table.name: df.filter("reason IS NOT NULL").select("stored.*", "reason")
            for table, df in results.items()
        }
        store = TableStore(
            self._spark, resolve_output_folder(self._spark, out_dir, "warehouse")
        )
        publish_copy(
            store, Warehouse(self._layout, cache(self._remaining)), checks, removed
        )
        return results

    def _repointed(self, table: Table) -> DataFrame:
        """Remap foreign keys to surviving ids. The mapping is checkpointed first, so a small one avoids a shuffle."""
        df = self._source.read(table).withColumn("stored", struct(*table.columns))
        if not table.references:
            return df
        id_mapping = union_all(
            self._judged[parent]
            .result()
            .select(self._source.role_column(parent), parent.id, "kept_id")
            .toDF("role", "member_id", "kept_id")
            for parent in self._layout.tables(
                reference.parent for reference in table.references
            )
        )
        referenced_ids = get_outgoing_references(
            self._source, *self._layout.roles_of(table), df
        ).select("role", "member_id")
        id_changes = checkpoint_to_parquet(
            referenced_ids.distinct()
            .join(id_mapping, referenced_ids.columns, "left")
            .filter("NOT kept_id <=> member_id")
        )
        for reference in table.references:
            parent_changes = id_changes.filter(
                col("role") == reference.parent
            ).withColumnRenamed("member_id", reference.name)
            remapped_id = nvl2("role", "kept_id", reference.name)
            df = (
                df.join(parent_changes, reference.name, "left")
                .withColumn(reference.name, remapped_id)
                .drop("role", "kept_id")
            )
        return df

    def _remaining(self, table: Table) -> DataFrame:
        """Return the surviving rows. For lookups, also include any new default members that products reference."""
        df = self._judged[table].result().filter("reason IS NULL").select(table.columns)
        roles = self._layout.roles_of(table)
        if default_rows := [
            (role, self._new_defaults[role], role, UNKNOWN)
            for role in roles
            if role in self._new_defaults
        ]:
            schema = f"role string, member_id bigint, lookup_name string, {table.columns[-1]} string"
            referenced_ids = get_outgoing_references(
                self._source,
                "products",
                self._remaining(self._layout.by_role["products"]),
            )
            referenced_ids = referenced_ids.select("role", "member_id").distinct()
            referenced_defaults = literal_frame(self._spark, schema, default_rows).join(
                referenced_ids, referenced_ids.columns
            )
            df = df.union(
                referenced_defaults.withColumnRenamed("member_id", table.id).select(
                    table.columns
                )
            )
        return df


def _get_repair_action(reference: Attribute) -> str:
    return (
        "defaulted"
        if reference.default
        else "set_aside" if reference.required else "cleared"
    )


def _concat_matching_names(conditions: dict[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, or null if none match."""
    return nullif(
        concat_ws(
            ",", *(when(condition, name) for name, condition in conditions.items())
        ),
        lit(""),
    )


def broken_reference_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a copy of the warehouse without orphaned foreign keys, and report the action taken for each.

    Product labels are `defaulted` to the `Unknown` member, which is inserted if needed; `default_id` is its id if it
    already existed. Optional foreign keys are set to null (`cleared`). Orphaned sales and cities are quarantined
    (`set_aside`), and stores in a quarantined city get a null city. Other violations are left unchanged.
    `out_dir` must be new.
    """
    repair = _BaseRepair(spark, data_dir)

    def repair_table(table: Table, df: DataFrame) -> DataFrame:
        orphaned = {
            ref: isnull(ref.name) & isnotnull(f"stored.{ref.name}")
            for ref in table.references
        }
        unrepairable_keys = _concat_matching_names(
            {
                ref.name: is_orphaned
                for ref, is_orphaned in orphaned.items()
                if _get_repair_action(ref) == "set_aside"
            }
        )
        repaired_columns = {
            ref.name: when(orphaned[ref], repair.default(ref)).otherwise(col(ref.name))
            for ref in orphaned
        }
        outcome_columns = {
            "kept_id": when(unrepairable_keys.isNull(), col(table.id)),
            "reason": concat(lit("broken "), unrepairable_keys),
        }
        return df.withColumns(repaired_columns | outcome_columns)

    def unpivot_references(table: Table, df: DataFrame) -> DataFrame:
        stack_args = ", ".join(
            f"'{ref.name}', stored.{ref.name}, {ref.name}, '{_get_repair_action(ref)}', "
            f"bigint({repair.stored_defaults.get(ref.parent, 'NULL')})"
            for ref in table.references
        )
        stack_expr = f"stack({len(table.references)}, {stack_args}) AS (column_name, missing_id, now, action, default_id)"
        return df.selectExpr(
            f"'{table.name}' AS table_name", f"{table.id} AS stored_id", stack_expr
        )

    results = repair.run(repair_table, [FOREIGN_KEYS], out_dir)
    references = union_all(
        unpivot_references(table, df)
        for table, df in results.items()
        if table.references
    )
    key_columns = ["table_name", "stored_id", "column_name", "missing_id"]
    counts = (
        references.filter("NOT missing_id <=> now")
        .groupBy(*key_columns, "action", "default_id")
        .count()
    )
    return counts.selectExpr(*key_columns, "count AS row_count", "action", "default_id")


def warehouse_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a copy of the warehouse that passes every check, and report the outcome for each stored row.

    Exact duplicates are dropped, orphaned foreign keys are set to null, and nulls are filled with the model's
    defaults. Rows still missing a required value are quarantined (`set_aside`). For each natural key, the row with
    the lowest id survives with its own attributes, and the others are `merged` into it. Surviving rows are reported
    as `unchanged`, or as `mended` with their `changed_columns`. `out_dir` must be new.
    """
    repair = _BaseRepair(spark, data_dir)

    def repair_table(table: Table, df: DataFrame) -> DataFrame:
        filled_columns = {
            attr.name: coalesce(attr.name, repair.default(attr))
            for attr in table.attributes
        }
        df = df.distinct().withColumns(filled_columns)
        df = df.withColumn(
            "lacking",
            _concat_matching_names(
                {column: isnull(column) for column in table.required}
            ),
        )
        key_groups = df.filter("lacking IS NULL").groupBy(*table.natural_key)
        key_groups = key_groups.agg(
            F.min(table.id).alias("first_id"), count("*").alias("entries")
        ).filter("entries > 1")
        surviving_id = when(isnull("lacking"), coalesce("first_id", table.id))
        merge_reason = when(
            surviving_id != col(table.id), concat(lit("merged into "), surviving_id)
        )
        outcome_columns = {
            "kept_id": surviving_id,
            "reason": coalesce(concat(lit("no "), "lacking"), merge_reason),
        }
        return join_aggregate(df, key_groups, table.natural_key, "left").withColumns(
            outcome_columns
        )

    def build_report(table: Table, df: DataFrame) -> DataFrame:
        changed_columns = _concat_matching_names(
            {
                column: expr(f"NOT {column} <=> stored.{column}")
                for column in table.columns
            }
        )
        return df.withColumn(
            "changed_columns", when(isnull("reason"), changed_columns)
        ).selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.id} AS stored_id",
            """CASE WHEN kept_id IS NULL THEN 'set_aside' WHEN reason IS NOT NULL THEN 'merged'
                    WHEN changed_columns IS NOT NULL THEN 'mended' ELSE 'unchanged' END AS outcome""",
            "kept_id",
            "changed_columns",
        )

    return union_all(
        build_report(*item)
        for item in repair.run(repair_table, CHECKS, out_dir).items()
    )
