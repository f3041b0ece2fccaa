"""Shared query helpers for reports.

Reports use the fact table as stored: duplicates and returns are included, and a null or orphaned foreign key
yields null attributes. Where possible, they pre-aggregate the fact table by its keys before joining dimensions,
so a skewed key such as a best seller or the walk-in customer is reduced to one row before the join.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, grouping_id, lit, zeroifnull

from tillhouse.model import id_column, match_columns
from tillhouse.sources.warehouse import Warehouse

MONEY_TYPE = "decimal(24,2)"

_IDS_IN_A_FILTER = 1000


def totals() -> list[Column]:
    """Return the `sale_rows`, `quantity` and `revenue` aggregate expressions for sales rows."""
    return [
        count("*").alias("sale_rows"),
        F.sum("quantity").alias("quantity"),
        F.sum("total_price").alias("revenue"),
    ]


def sum_revenue() -> Column:
    return F.sum("revenue").cast(MONEY_TYPE).alias("revenue")


def sum_totals() -> list[Column]:
    """Return expressions that re-aggregate the columns produced by `totals`."""
    return [
        zeroifnull(F.sum("sale_rows")).alias("sale_rows"),
        F.sum("quantity").alias("quantity"),
        sum_revenue(),
    ]


def filter_members_and_sales(
    warehouse: Warehouse, role: str, business_ids: Sequence[int] | None
) -> tuple[DataFrame, ...]:
    """Return the members of dimension `role` matching `business_ids`, and their sales. None disables filtering.

    Up to `_IDS_IN_A_FILTER` member ids are pushed down as a scan filter, which skips most of a clustered fact table.
    """
    members, sales, id_col = warehouse[role], warehouse["sales"], id_column(role)
    if business_ids is None:
        return members, sales
    members = members.filter(col(*match_columns(role)).isin(*business_ids))
    member_ids = [
        member_id for (member_id,) in members.select(id_col).take(_IDS_IN_A_FILTER + 1)
    ]
    if len(member_ids) > _IDS_IN_A_FILTER:
        return members, sales.join(members, id_col, "left_semi")
    return members, sales.filter(col(id_col).isin(*member_ids))


def get_dated_sales(warehouse: Warehouse) -> DataFrame:
    """Return sales that have a date in the date dimension, adding `full_date` and `sale_month`."""
    dates = warehouse["dates"].filter("full_date IS NOT NULL")
    return warehouse["sales"].join(
        dates.selectExpr(
            "date_id", "full_date", "trunc(full_date, 'month') AS sale_month"
        ),
        "date_id",
    )


def get_purchases(warehouse: Warehouse) -> DataFrame:
    """Return dated sales with a positive quantity, which excludes returns."""
    return get_dated_sales(warehouse).filter("quantity > 0")


def compute_subtotals(
    df: DataFrame,
    levels: Mapping[str, Sequence[str]],
    level_col: str,
    measures: Sequence[Column],
) -> DataFrame:
    """Aggregate `df` over each grouping set in `levels`, writing the level's name to `level_col`.

    The first level must list all grouping columns. A level without columns is the grand total and yields a row
    even if `df` is empty. A placeholder row of nulls is added to guarantee this, so `measures` must ignore nulls.
    """
    columns = list(next(iter(levels.values())))
    when_clauses = " ".join(
        f"WHEN {sum(1 << bit for bit, column in enumerate(reversed(columns)) if column not in keys)} THEN '{name}'"
        for name, keys in levels.items()
    )
    placeholder = df.sparkSession.range(1, numPartitions=1).select(
        lit(False).alias("_real")
    )
    return (
        df.withColumn("_real", lit(True))
        .unionByName(placeholder, allowMissingColumns=True)
        .groupingSets([list(keys) for keys in levels.values()], *columns)
        .agg(grouping_id().alias("_level"), bool_or("_real").alias("_real"), *measures)
        .filter(f"_real OR _level = {2 ** len(columns) - 1}")
        .selectExpr(
            f"CASE _level {when_clauses} END AS {level_col}", "* EXCEPT (_level, _real)"
        )
    )
