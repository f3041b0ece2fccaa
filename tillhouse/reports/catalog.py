"""Views that expose staging and warehouse tables to SQL users under stable names in the session catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from tillhouse.feed import FIELDS
from tillhouse.model import LOOKUPS, ROLES, SEPARATE_LOOKUPS
from tillhouse.operators.frames import union_all
from tillhouse.sources.inputs import STAGING, table_path
from tillhouse.sources.store import TableStore
from tillhouse.sources.warehouse import open_warehouse


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def publish_views(
    spark: SparkSession, folder: str, raw_schema: str, model_schema: str
) -> dict[tuple[str, str], str]:
    """Register the tables under `folder` as views in two schemas, and return their qualified names by (layer, table).

    No data is copied, and the views reflect later loads. Each lookup gets its own view in either layout.
    """
    store = TableStore(spark, folder)
    layout = open_warehouse(spark, folder).layout

    def get_parquet_source(stored_name: str, input_name: str) -> str:
        return f"parquet.{_quote_identifier(f'{store.root}/{stored_name}' if store.holds(stored_name) else table_path(store.root, input_name))}"

    queries = {
        (
            "raw",
            STAGING,
        ): f"SELECT row_id, {', '.join(FIELDS)} FROM {get_parquet_source(STAGING, 'feed_rows')}"
    }
    for role in ROLES:
        table = layout.by_role[role]
        columns = (
            [f"{table.id} AS member_id", f"{table.columns[-1]} AS label"]
            if role in LOOKUPS
            else table.columns
        )
        role_filter = (
            f"lookup_name = '{role}'" if len(layout.roles_of(table)) > 1 else "true"
        )
        query = f"SELECT {', '.join(columns)} FROM {get_parquet_source(table.name, table.name)} WHERE {role_filter}"
        queries["model", SEPARATE_LOOKUPS.by_role[role].name] = query

    schemas = {
        "raw": _quote_identifier(raw_schema),
        "model": _quote_identifier(model_schema),
    }
    for schema in schemas.values():
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    view_names = {
        (layer, table): f"{schemas[layer]}.{table}" for layer, table in queries
    }
    for view_key, query in queries.items():
        spark.sql(f"CREATE OR REPLACE VIEW {view_names[view_key]} AS {query}")
    return view_names


def catalog_publish(
    spark: SparkSession,
    data_dir: str,
    raw_schema: str = "staging",
    model_schema: str = "snowflake",
) -> DataFrame:
    """Publish staging and the 17 model tables as views, and return each column's metadata, row count and null count."""

    def describe_view(layer: str, table: str, view_name: str) -> DataFrame:
        view_df = spark.table(view_name)
        stats_exprs = ", ".join(
            f"""struct('{column}' AS column_name, {position} AS position, '{data_type}' AS data_type,
                       count(*) AS row_count, count_if({column} IS NULL) AS null_rows)"""
            for position, (column, data_type) in enumerate(view_df.dtypes, 1)
        )
        stats_df = view_df.selectExpr(
            f"'{layer}' AS layer",
            f"'{table}' AS table_name",
            f"array({stats_exprs}) AS columns",
        )
        return stats_df.select("layer", "table_name", inline("columns"))

    view_names = publish_views(spark, data_dir, raw_schema, model_schema)
    return union_all(
        describe_view(*view_key, view_name)
        for view_key, view_name in view_names.items()
    )
