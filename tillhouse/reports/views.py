"""Expose warehouse tables as SQL views for ad hoc queries."""

from pyspark.sql import SparkSession

from tillhouse.plans.staging import (
    LEDGER,
    LEDGER_SCHEMA,
    REFUSED,
    REFUSED_SCHEMA,
    STAGED_SCHEMA,
)
from tillhouse.quality.validation import REJECTS, REJECTS_SCHEMA
from tillhouse.sources.inputs import STAGING
from tillhouse.sources.store import TableStore
from tillhouse.sources.warehouse import open_warehouse

_AUXILIARY_TABLE_SCHEMAS = {
    STAGING: STAGED_SCHEMA,
    LEDGER: LEDGER_SCHEMA,
    REFUSED: REFUSED_SCHEMA,
    REJECTS: REJECTS_SCHEMA,
}


def register_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Register each table under `data_dir` as a temporary view of the same name, and return the names.

    The views are a snapshot of the currently published loads; register them again to pick up later ones.
    """
    warehouse = open_warehouse(spark, data_dir)
    store = TableStore(spark, data_dir)
    tables = {table.name: warehouse.read(table) for table in warehouse.layout.tables()}
    tables |= {
        name: store.read(name, schema)
        for name, schema in _AUXILIARY_TABLE_SCHEMAS.items()
        if store.holds(name)
    }
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return list(tables)
