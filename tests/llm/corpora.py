"""Helpers for building and checking small test corpora. All texts here are synthetic."""

import random
from collections.abc import Iterable, Sequence
from hashlib import sha256
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.compare import assert_same_rows, assert_scalable_plan, collect_sorted_rows
from tests.tables import make_arrow_table, make_df
from tillhouse.equivalent_sql import equivalent_sql

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "a",
    "  two  words ",
    "no\xa0break space\x1c\x85",
    "nul\x00inside",
    "ＦＵＬＬ ﬁ é ㍿ İ",
    "▁mark▁ <s> <0x41> <|endoftext|>",
    "日本語のテキスト 🙂🙂 �",
    "it's 1234 -- they'll\r\n\r\n  go",
]

# Column names that the operators use internally, and names that need quoting.
CONFLICTING_COLUMNS = [
    "_0",
    "_1",
    "_metadata",
    "id",
    "KEY",
    "digest",
    "file",
    "row",
    "start",
    "shard",
    "span",
    "node",
    "a.b c",
]


def random_text(
    rng: random.Random, n_words: int, letters: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_changes: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = random_text(rng, 1)
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(3)


def add_documents(data_dir: Path, rows: Iterable[tuple]) -> str:
    """Append a Parquet file to the `documents` table in `data_dir`, and return `data_dir`."""
    table = data_dir / "documents.parquet"
    table.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, rows),
        table / f"part {len(list(table.iterdir()))}.parquet",
    )
    return str(data_dir)


def read_sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{table}.parquet", columns=[*columns]
        ).to_pylist()
    ]


def with_clashing_columns(table: DataFrame, *more: str) -> DataFrame:
    return table.select(
        "*", *(lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *more))
    )


def assert_columns_preserved(df: DataFrame, added_columns: Sequence[str] = ()) -> None:
    """Assert that the conflicting columns are unchanged and followed by exactly `added_columns`."""
    assert df.columns[df.columns.index(CONFLICTING_COLUMNS[0]) :] == [
        *CONFLICTING_COLUMNS,
        *added_columns,
    ]
    rows = df.collect()
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def assert_matches_equivalent_sql(
    spark: SparkSession, job, data_dir: str, table: str
) -> None:
    connection = duckdb.connect()
    connection.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
    result = job(spark, data_dir)
    expected = connection.sql(equivalent_sql(job.__name__))
    assert result.columns == expected.columns
    assert_same_rows(collect_sorted_rows(result), expected.fetchall())
    assert_scalable_plan(result)


def digest(content: str | bytes) -> str:
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()
