"""Detection of stale dimension attributes: changes in later batches that the insert-only merge ignores."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tillhouse.functions.parsing import parse_field
from tillhouse.model import TABLES, get_parent_roles
from tillhouse.operators.first_row import first_row_per_key
from tillhouse.operators.frames import project_without_pushdown, union_all
from tillhouse.sources.inputs import read_input
from tillhouse.sources.warehouse import Warehouse, open_warehouse


def ignored_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored customer, seller and product attributes that differ from their latest feed value.

    These are the updates needed to bring those dimensions up to date; `row_id` identifies the source row of each
    value. Missing, unparseable and default values are ignored. For duplicate members, the one with the lowest id
    is compared, since new sales reference it.
    """
    warehouse = open_warehouse(spark, data_dir)
    batches_df = read_input(spark, data_dir, "feed_batches")
    return union_all(
        _find_attribute_changes(warehouse, batches_df, role)
        for role in ("customers", "sellers", "products")
    )


def _find_attribute_changes(
    warehouse: Warehouse, batches_df: DataFrame, role: str
) -> DataFrame:
    member_id, natural_key, *attributes = TABLES[role].attributes
    parsed_fields = {
        attr.field: parse_field(attr.field) for attr in (natural_key, *attributes)
    }
    latest_df = (
        project_without_pushdown(batches_df, ["row_id"], parsed_fields)
        .groupBy(col(natural_key.field).alias(natural_key.name))
        .agg(
            *(
                _latest(attr.field, attr.default).alias(f"latest_{attr.field}")
                for attr in attributes
            )
        )
    )
    matched_df = first_row_per_key(
        warehouse[role], [natural_key.name], [member_id.name]
    ).join(latest_df, natural_key.name)
    stack_args = ", ".join(
        f"'{attr.field}', string({attr.parent or attr.name}), latest_{attr.field}"
        for attr in attributes
    )
    return (
        warehouse.follow(matched_df, get_parent_roles(role))
        .selectExpr(
            f"'{warehouse.layout.by_role[role].name}' AS table_name",
            f"{member_id.name} AS member_id",
            f"stack({len(attributes)}, {stack_args}) AS (column_name, stored_value, latest)",
        )
        .filter(
            "latest IS NOT NULL AND latest.delivered_value IS DISTINCT FROM stored_value"
        )
        .selectExpr("* EXCEPT (latest)", "latest.delivered_value", "latest.row_id")
    )


def _latest(field: str, default: str | None) -> Column:
    """Return the highest `row_id` with a non-null, non-default `field`, and its `delivered_value` as a string."""
    has_value = col(field).isNotNull() if default is None else col(field) != default
    return F.max(
        when(has_value, expr(f"struct(row_id, string({field}) AS delivered_value)"))
    )
