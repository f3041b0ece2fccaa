"""Constraint checks implemented as Spark jobs, since file-based tables enforce no constraints.

Each check produces a report and a verdict for a warehouse of either layout. Multi-table checks first union
their inputs into one narrow DataFrame, so they need one scan per table and a single shuffle.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    inline,
    lit,
    min_by,
    zeroifnull,
)

from tillhouse.operators.concurrency import side_by_side
from tillhouse.operators.frames import literal_frame, union_all
from tillhouse.operators.joins import join_aggregate
from tillhouse.quality.verdict import Verdict
from tillhouse.sources.inputs import read_staging
from tillhouse.sources.warehouse import Warehouse, open_warehouse


@dataclass(frozen=True)
class Check:
    """A data quality check: a warehouse report and the SQL predicate that selects its failing rows."""

    name: str
    report: Callable[[Warehouse], DataFrame]
    failure: str = "true"

    def verdict(self, warehouse: Warehouse) -> Verdict:
        return Verdict.on(self.name, self.report(warehouse).filter(self.failure))

    def run(self, warehouse: Warehouse, enforce: bool) -> DataFrame:
        """Return the report. With `enforce`, raise on failure so that nothing downstream is published."""
        if enforce:
            self.verdict(warehouse).require()
        return self.report(warehouse)


def primary_key_counts(
    warehouse: Warehouse, others: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Count null and duplicate primary keys (the first column) in each warehouse table and each of `others`."""
    tables = {
        **(others or {}),
        **{table.name: warehouse.read(table) for table in warehouse.layout.tables()},
    }
    keys_df = union_all(
        df.selectExpr(f"'{name}' AS table_name", f"{df.columns[0]} AS id")
        for name, df in tables.items()
    )
    schema = "table_name string, id bigint, count bigint"
    zero_counts_df = literal_frame(
        keys_df.sparkSession, schema, [(name, 0, 0) for name in tables]
    )
    return (
        keys_df.groupBy("table_name", "id")
        .count()
        .union(zero_counts_df)
        .groupBy("table_name")
        .agg(
            F.sum("count").alias("row_count"),
            expr("sum(if(id IS NULL, count, 0)) AS null_keys"),
            expr("count_if(id IS NOT NULL AND count > 1) AS repeated_keys"),
            expr("sum(if(id IS NOT NULL AND count > 1, count - 1, 0)) AS surplus_rows"),
        )
        .withColumn("passed", expr("null_keys = 0 AND repeated_keys = 0"))
    )


def repeated_natural_keys(warehouse: Warehouse) -> DataFrame:
    """Return every dimension row with a duplicate natural key. Keys containing a null are ignored."""
    members_df = union_all(
        warehouse.read(table)
        .dropna(subset=list(table.natural_key))
        .selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.id} AS member_id",
            f"to_json(struct({', '.join(table.natural_key)})) AS natural_key",
        )
        for table in warehouse.layout.tables()
        if table != warehouse.layout.by_role["sales"]
    )
    keys = ["table_name", "natural_key"]
    groups_df = members_df.groupBy(*keys).agg(
        F.min("member_id").alias("first_id"), count("*").alias("group_size")
    )
    return join_aggregate(members_df, groups_df.filter("group_size > 1"), keys).drop(
        "natural_key"
    )


def required_null_counts(warehouse: Warehouse) -> DataFrame:
    """Return the null count and the lowest id of a violating row for each required column."""
    count_dfs = []
    for table in warehouse.layout.tables():
        count_exprs = ", ".join(
            f"""struct('{table.name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
                       count_if({column} IS NULL) AS null_rows,
                       min(if({column} IS NULL, {table.id}, NULL)) AS first_id)"""
            for column in table.required
        )
        count_dfs.append(
            warehouse.read(table).selectExpr(f"array({count_exprs}) AS counts")
        )
    return union_all(count_dfs).select(inline("counts"))


def get_outgoing_references(
    warehouse: Warehouse, role: str, df: DataFrame
) -> DataFrame:
    """Unpivot the non-null foreign keys of `df` into (`column_name`, `role`, `member_id`, `from_id`) rows."""
    table = warehouse.layout.by_role[role]
    stack_args = ", ".join(
        f"'{ref.name}', '{ref.parent}', {ref.name}" for ref in table.references
    )
    return df.selectExpr(
        f"stack({len(table.references)}, {stack_args}) AS (column_name, role, member_id)",
        f"{table.id} AS from_id",
    ).filter("member_id IS NOT NULL")


def get_all_members(warehouse: Warehouse) -> DataFrame:
    """Return (`table_name`, `role`, `member_id`) for every dimension and lookup member."""
    return union_all(
        warehouse.read(table).select(
            lit(table.name).alias("table_name"),
            warehouse.role_column(table).alias("role"),
            col(table.id).alias("member_id"),
        )
        for table in warehouse.layout.tables()
        if table != warehouse.layout.by_role["sales"]
    )


def broken_references(warehouse: Warehouse) -> DataFrame:
    """Return each column's orphaned foreign key values with row counts. References are aggregated before the join."""
    references_df = union_all(
        get_outgoing_references(warehouse, role, warehouse[role]).withColumn(
            "table_name", lit(table.name)
        )
        for role, table in warehouse.layout.by_role.items()
        if table.references
    )
    return (
        references_df.groupBy("table_name", "column_name", "role", "member_id")
        .agg(count("*").alias("row_count"), F.min("from_id").alias("first_id"))
        .join(get_all_members(warehouse), ["role", "member_id"], "left_anti")
        .selectExpr(
            "table_name",
            "column_name",
            "member_id AS missing_id",
            "row_count",
            "first_id",
        )
    )


def repeated_source_rows(warehouse: Warehouse) -> DataFrame:
    """Return the source rows duplicated in the fact table, with the revenue of all but their first sale."""
    price = zeroifnull("total_price")
    return (
        warehouse["sales"]
        .filter("source_row_id IS NOT NULL")
        .groupBy("source_row_id")
        .agg(
            count("*").alias("row_count"),
            count_distinct("sales_fact_id").alias("fact_ids"),
            F.min("sales_fact_id").alias("first_fact_id"),
            (F.sum(price) - min_by(price, "sales_fact_id"))
            .cast("decimal(24,2)")
            .alias("surplus_total"),
        )
        .filter("row_count > 1")
    )


PRIMARY_KEYS = Check("primary keys", primary_key_counts, "NOT passed")
UNIQUE_KEYS = Check("unique keys", repeated_natural_keys)
NOT_NULL = Check("required columns", required_null_counts, "null_rows > 0")
FOREIGN_KEYS = Check("foreign keys", broken_references)
FACT_GRAIN = Check("fact grain", repeated_source_rows)
CHECKS = (PRIMARY_KEYS, UNIQUE_KEYS, NOT_NULL, FOREIGN_KEYS, FACT_GRAIN)


def check_warehouse(spark: SparkSession, data_dir: str) -> list[Verdict]:
    """Run all five checks concurrently and return their verdicts."""
    warehouse = open_warehouse(spark, data_dir)
    with side_by_side(spark) as submit:
        futures = [submit(check.verdict, warehouse) for check in CHECKS]
    return [future.result() for future in futures]


def check_primary_keys(
    spark: SparkSession, data_dir: str, enforce: bool = False
) -> DataFrame:
    """Check that the primary keys of the staging table and all warehouse tables are non-null and unique."""
    report_with_staging = partial(
        primary_key_counts, others={"feed_rows": read_staging(spark, data_dir)}
    )
    check = Check(PRIMARY_KEYS.name, report_with_staging, PRIMARY_KEYS.failure)
    return check.run(open_warehouse(spark, data_dir), enforce)


def check_unique_keys(
    spark: SparkSession, data_dir: str, enforce: bool = False
) -> DataFrame:
    """Return dimension rows with duplicate natural keys. Passes if there are none."""
    return UNIQUE_KEYS.run(open_warehouse(spark, data_dir), enforce)


def check_not_null(
    spark: SparkSession, data_dir: str, enforce: bool = False
) -> DataFrame:
    """Return the null count of each required column. Passes if all counts are zero."""
    return NOT_NULL.run(open_warehouse(spark, data_dir), enforce)


def check_foreign_keys(
    spark: SparkSession, data_dir: str, enforce: bool = False
) -> DataFrame:
    """Return violations of all sixteen foreign keys, including ids from the wrong lookup. Passes if there are none."""
    return FOREIGN_KEYS.run(open_warehouse(spark, data_dir), enforce)


def check_fact_grain(
    spark: SparkSession, data_dir: str, enforce: bool = False
) -> DataFrame:
    """Return source rows loaded more than once, with the overstated revenue. Passes if there are none."""
    return FACT_GRAIN.run(open_warehouse(spark, data_dir), enforce)
