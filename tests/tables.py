"""Helpers for building small input tables. All names and addresses here are synthetic."""

from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillhouse.feed import FIELDS
from tillhouse.model import SHARED_LOOKUPS
from tillhouse.sources import inputs

SCHEMAS = inputs.SCHEMAS | {
    table.name: table.schema for table in SHARED_LOOKUPS.tables()
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(14,2)": pa.decimal128(14, 2),
    "decimal(10,3)": pa.decimal128(10, 3),
    "decimal(4,2)": pa.decimal128(4, 2),
}

LOADABLE_RECORD = dict.fromkeys(FIELDS) | {
    "id": "1",
    "sale_date": "5/7/2024",
    "sale_customer_id": "1",
    "sale_seller_id": "1",
    "sale_product_id": "1",
    "sale_quantity": "2",
    "sale_total_price": "10.00",
    "store_name": "Corner Shop",
    "store_city": "Ashby",
    "store_country": "Northland",
    "supplier_name": "Mill Works",
}


def make_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from dicts or positional tuples, filling omitted columns with nulls."""
    columns = dict(column.split() for column in schema.split(", "))
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(SCHEMAS.get(schema, schema), rows))


def add_parquet_file(data_dir: Path, table: str, rows: Iterable[dict | tuple]) -> None:
    """Append one Parquet file to a table to simulate an incoming batch."""
    path = data_dir / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(SCHEMAS[table], rows),
        path / f"part-{len(list(path.iterdir()))}.parquet",
    )


def write_tables(data_dir: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write all twelve input tables, leaving unspecified tables empty."""
    for name in SCHEMAS:
        add_parquet_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def staged(row_id: int, **fields: str | None) -> dict:
    """Return a staging row with valid defaults, overridden by `fields`."""
    return {"row_id": row_id} | LOADABLE_RECORD | fields


def delivered(row_id: int, batch_id: int = 1, **fields: str | None) -> dict:
    return staged(row_id, **fields) | {
        "batch_id": batch_id,
        "staged_at": datetime(2024, 5, 13 + batch_id, 23, 59),
    }


def csv_text(records: Sequence[dict], line_terminator: str = "\n") -> str:
    """Format `records` as CSV with a header, ending every line with `line_terminator`."""

    def format_field(value: str | None) -> str:
        if value is None:
            return ""
        return (
            '"' + value.replace('"', '""') + '"'
            if not value or set(value) & set('",\r\n')
            else value
        )

    lines = [
        FIELDS,
        *([format_field(record[field]) for field in FIELDS] for record in records),
    ]
    return "".join(",".join(line) + line_terminator for line in lines)
