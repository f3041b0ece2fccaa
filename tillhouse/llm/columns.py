"""Helpers for adding columns to a DataFrame with an arbitrary schema."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# The only word delimiters: space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

# Approximate input size per Python call, which bounds memory use.
_SLICE_BYTES = 2**20


class PositionalFrame:
    """DataFrame wrapper that aliases columns by position to avoid name collisions with an operator's own columns.

    Columns in `preserved_cols` keep their names.
    """

    def __init__(self, df: DataFrame, *preserved_cols: str):
        aliases = [
            name.lower() if name.lower() in preserved_cols else f"_{index}"
            for index, name in enumerate(df.columns)
        ]
        self._names = dict(zip(aliases, df.columns))
        self.rows = df.toDF(*aliases)

    def alias(self, name: str) -> str:
        """Return the alias used in `rows` for the original column `name`."""
        aliases = {
            original_name.lower(): alias for alias, original_name in self._names.items()
        }
        if name.lower() not in aliases:
            raise ValueError(
                f"the table needs a column {name}; it has {', '.join(self._names.values())}"
            )
        return aliases[name.lower()]

    def __getitem__(self, name: str) -> Column:
        return col(self.alias(name))

    def restore(self, df: DataFrame, *added_cols: str) -> DataFrame:
        """Restore the original column names and append `added_cols`, which replace any columns of the same name."""
        original_cols = [
            col(alias).alias(name)
            for alias, name in self._names.items()
            if name.lower() not in added_cols
        ]
        return df.select(*original_cols, *added_cols)


def slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches recursively until each fits in `_SLICE_BYTES` or holds a single row."""
    for batch in batches:
        midpoint = batch.num_rows // 2
        if midpoint and batch.nbytes > _SLICE_BYTES:
            yield from slice_batches(
                iter([batch.slice(0, midpoint), batch.slice(midpoint)])
            )
        elif batch.num_rows:
            yield batch


def to_python_values(column: pa.Array | pa.ChunkedArray) -> list:
    """Convert an Arrow column to a list. Spark doesn't validate encoding, so invalid UTF-8 is replaced with U+FFFD."""
    try:
        return column.to_pylist()
    except UnicodeDecodeError:
        raw_values = column.cast(pa.large_binary()).to_pylist()
        return [
            None if value is None else value.decode(errors="replace")
            for value in raw_values
        ]


def with_batch_udf(
    df: DataFrame,
    input_cols: Sequence[str],
    output_ddl: str,
    func: Callable[..., Sequence],
) -> DataFrame:
    """Add the columns in `output_ddl`. `func` takes one list per input column and returns one per output column."""
    frame = PositionalFrame(df)
    output_schema = StructType.fromDDL(output_ddl)
    input_aliases = [frame.alias(name) for name in input_cols]
    output_types = to_arrow_schema(output_schema).types
    column_names = frame.rows.columns + output_schema.names

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            outputs = func(*(to_python_values(batch[alias]) for alias in input_aliases))
            yield pa.record_batch(
                [*batch.columns, *map(pa.array, outputs, output_types)], column_names
            )

    result = frame.rows.mapInArrow(
        append_columns, StructType([*frame.rows.schema, *output_schema])
    )
    return frame.restore(result, *output_schema.names)


def with_row_udf(
    df: DataFrame,
    input_cols: Sequence[str],
    output_ddl: str,
    func: Callable[..., tuple],
) -> DataFrame:
    """Like `with_batch_udf`, but `func` takes one row's input values and returns a tuple of output values."""
    return with_batch_udf(
        df, input_cols, output_ddl, lambda *columns: list(zip(*map(func, *columns)))
    )
