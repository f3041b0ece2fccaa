"""Tests that jobs tolerate invalid UTF-8. The corrupted texts and the email address in them are synthetic."""

import random

import pytest
from pyspark.sql.functions import col, lit

from tests.compare import collect_sorted_rows
from tests.llm.corpora import digest, random_text
from tillhouse.llm import queries

PASSAGE = random_text(random.Random(1), 80).encode()
TEXTS = [
    b"\xff",
    b"caf\xe9 ann@example.org \xe2\x82",
    b"\xfe" + PASSAGE,
    PASSAGE + b"\xc3",
    None,
]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory) -> list[str]:
    """Return two data directories: one with the raw texts, and one with invalid bytes replaced by U+FFFD."""
    data_dirs = []
    for texts in (
        TEXTS,
        [text and text.decode(errors="replace").encode() for text in TEXTS],
    ):
        data_dirs.append(str(tmp_path_factory.mktemp("encodings")))
        docs = spark.createDataFrame(
            list(enumerate(texts)), "doc_id bigint, text binary"
        ).coalesce(1)
        docs = docs.withColumns(
            {
                "text": col("text").cast("string"),
                "lang": lit("xx"),
                "source": lit("web"),
            }
        )
        docs.write.parquet(f"{data_dirs[-1]}/documents.parquet")
        turns = docs.selectExpr(
            "1L AS conv_id", "doc_id AS turn", "text AS role", "text"
        )
        turns.write.parquet(f"{data_dirs[-1]}/conversations.parquet")
    return data_dirs


@pytest.mark.parametrize(
    "job",
    [
        queries.source_mix,
        queries.document_languages,
        queries.repaired_chats,
        queries.personal_data,
        queries.exact_duplicates,
        queries.near_duplicates,
        queries.masked_token_counts,
        queries.piece_digests,
    ],
)
def test_invalid_bytes_are_read_as_replacement_characters(spark, folders, job):
    corrupted, sanitised = (
        collect_sorted_rows(job(spark, data_dir)) for data_dir in folders
    )
    assert corrupted == sanitised


def test_repeated_passages_are_removed_from_raw_bytes(spark, folders):
    expected_texts = [(text or b"").replace(PASSAGE, b"") for text in TEXTS]
    actual = collect_sorted_rows(
        queries.repeated_passages(spark, folders[0]), "doc_id", "kept_sha256"
    )
    assert actual == list(enumerate(map(digest, expected_texts)))
