"""Read warehouse tables by role, independent of layout and storage location."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.model import (
    LOOKUPS,
    SEPARATE_LOOKUPS,
    SHARED_LOOKUPS,
    Layout,
    Table,
    id_column,
    match_columns,
    get_parent_roles,
)
from tillhouse.operators.joins import will_be_broadcast
from tillhouse.sources.inputs import table_path
from tillhouse.sources.store import TableStore


@dataclass(frozen=True)
class Warehouse:
    """Access the tables of `layout` through `read`. Tables not yet in a store (see `holds`) are read as empty."""

    layout: Layout
    read: Callable[[Table], DataFrame]
    holds: Callable[[Table], bool] = lambda table: True

    def __getitem__(self, role: str) -> DataFrame:
        """Return the rows for `role`. In both layouts, a lookup has two columns, such as `brand_id` and `brand`."""
        table = self.layout.by_role[role]
        df = self.read(table)
        if role not in LOOKUPS:
            return df
        if self.layout.shares_lookups:
            df = df.filter(f"lookup_name = '{role}'")
        (label_column,) = match_columns(role)
        return df.selectExpr(
            f"{table.id} AS {id_column(role)}", f"{table.columns[-1]} AS {label_column}"
        )

    def role_column(self, table: Table) -> Column:
        """Return a column expression for the role of each row in `table`."""
        roles = self.layout.roles_of(table)
        return lit(roles[0]) if len(roles) == 1 else col("lookup_name")

    def labels(self, table: Table) -> DataFrame:
        """Read a lookup table from either layout with the columns `lookup_name`, `label` and `member_id`."""
        lookup_df = self.read(table).select(
            self.role_column(table), table.columns[-1], table.id
        )
        return lookup_df.toDF("lookup_name", "label", "member_id")

    def attach(
        self,
        df: DataFrame,
        role: str,
        dimension_df: DataFrame,
        parent_roles: Sequence[str],
    ) -> DataFrame:
        """Left join `dimension_df` to `df` on the ID of `role`, resolving its foreign keys to `parent_roles`.

        No rows are dropped or duplicated: a null or unmatched foreign key yields nulls. A small dimension is joined
        before its parents, because Spark knows the size of a table but not of a join result, and would fall back to
        shuffling `df`. A large dimension is joined to its parents first, so that `df` is shuffled only once.
        """
        if parent_roles and will_be_broadcast(dimension_df):
            return self.follow(
                df.join(dimension_df, id_column(role), "left"), parent_roles
            )
        return df.join(self.follow(dimension_df, parent_roles), id_column(role), "left")

    def follow(self, df: DataFrame, roles: Iterable[str]) -> DataFrame:
        """Denormalize `df` by recursively replacing its foreign keys to `roles` with the referenced attributes."""
        for role in roles:
            df = self.attach(df, role, self[role], get_parent_roles(role)).drop(
                id_column(role)
            )
        return df

    def follow_through(self, df: DataFrame, role: str, *parent_roles: str) -> DataFrame:
        """Join through `role` to enrich `df` with the attributes of `parent_roles`, such as a product's category."""
        return self.attach(
            df,
            role,
            self[role].selectExpr(*map(id_column, (role, *parent_roles))),
            parent_roles,
        )

    def resolved(self, role: str, *parent_roles: str) -> DataFrame:
        """Return the rows for `role` with their foreign keys to `parent_roles` (default: all parents) resolved."""
        return self.follow(self[role], parent_roles or get_parent_roles(role))


def read_published_warehouse(
    store: TableStore, without_load: str | None = None
) -> Warehouse:
    """Return the warehouse published in `store`. Each table is a snapshot as of its first read.

    The layout is inferred from the existing tables; an empty store defaults to one table per lookup.
    """
    table_names = store.table_names()
    shares_lookups = any(table.name in table_names for table in SHARED_LOOKUPS.tables())
    return Warehouse(
        SHARED_LOOKUPS if shares_lookups else SEPARATE_LOOKUPS,
        read=cache(lambda table: store.read(table.name, table.schema, without_load)),
        holds=lambda table: table.name in table_names,
    )


def open_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Open the published warehouse in `folder`, or its `wh_*.parquet` tables if no load has finished there."""
    store = TableStore(spark, folder)
    if store.has_finished_loads():
        return read_published_warehouse(store)

    @cache
    def read_table(table: Table) -> DataFrame:
        return spark.read.schema(table.schema).parquet(table_path(folder, table.name))

    return Warehouse(
        SHARED_LOOKUPS,
        read_table,
        lambda table: store.files.exists(table_path(folder, table.name)),
    )
