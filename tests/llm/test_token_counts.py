"""Test incremental token counts against a full re-encode of the edited text with the tokenizers library."""

import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr
from tokenizers import Tokenizer

from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    random_text,
    read_sample_rows,
    with_clashing_columns,
)
from tillhouse.llm.identifiers import find_identifiers, build_placeholders
from tillhouse.llm.queries import masked_token_counts
from tillhouse.llm.token_counts import (
    EDITS_TYPE,
    TokenCounter,
    _edit_and_recount,
    apply_edits,
    count_tokens,
)

TEXT_FRAGMENTS = [
    *" \n\xa0\x1c's7½.。🙂",
    "  ",
    "ll",
    "word",
    "x" * 130,
    " many short words" * 9,
    "日本語、" * 40,
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)


@pytest.fixture(scope="module")
def counter():
    return TokenCounter()


@pytest.fixture(scope="module")
def count_whole():
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def apply_edits_in_python(text: str, edits: list[tuple]) -> str:
    for start, end, replacement in reversed(edits):
        text = text[:start] + replacement + text[end:]
    return text


@settings(max_examples=300, deadline=None)
@given(TEXTS, st.data())
def test_segment_trees_stay_consistent_across_successive_edits(
    counter, count_whole, text, data
):
    char_tree = token_tree = None
    for _ in range(4):
        boundaries = (
            [sum(char_tree[len(char_tree) // 2 : end]) for end in range(len(char_tree))]
            if char_tree
            else [0]
        )
        offsets = sorted(
            data.draw(
                st.lists(
                    st.integers(0, len(text)) | st.sampled_from(boundaries), max_size=8
                )
            )
        )
        edits = [
            (start, end, data.draw(TEXTS))
            for start, end in zip(offsets[::2], offsets[1::2])
        ]
        edit_dicts = [
            dict(zip(("start", "end", "replacement"), edit)) for edit in edits
        ]
        expected = apply_edits_in_python(text, edits)
        text, n_tokens, char_tree, token_tree, _ = _edit_and_recount(
            counter, text, char_tree, token_tree, edit_dicts
        )
        assert (text, n_tokens, char_tree[1]) == (
            expected,
            count_whole(expected),
            len(expected),
        )
        assert all(
            token_tree[node] == sum(token_tree[2 * node : 2 * node + 2])
            for node in range(1, len(token_tree) // 2)
        )


@pytest.mark.parametrize("separator", [" ", "。"])
def test_edit_to_stored_long_text_reencodes_only_nearby_text(
    spark, counter, count_whole, tmp_path, separator
):
    text = random_text(random.Random(1), 50_000).replace(" ", separator)
    count_tokens(documents(spark, [(1, text)]), counter).write.parquet(
        str(tmp_path / "counted")
    )
    edits = expr(f"CAST(array((100000, 100003, ' a change ')) AS {EDITS_TYPE})")
    (row,) = apply_edits(
        spark.read.parquet(str(tmp_path / "counted")).withColumn("edits", edits),
        counter,
    ).collect()
    assert row.text == apply_edits_in_python(text, [(100_000, 100_003, " a change ")])
    assert row.n_tokens == count_whole(row.text)
    assert 0 < row.n_reencoded < 600


def test_sample_token_counts_match_reference_before_and_after_masking(
    spark, small, count_whole
):
    expected = [
        (
            doc_id,
            count_whole(text),
            count_whole(
                apply_edits_in_python(text, build_placeholders(find_identifiers(text)))
            ),
        )
        for doc_id, text in sorted(
            read_sample_rows(small, "documents", "doc_id", "text")
        )
    ]
    assert (
        collect_sorted_rows(
            masked_token_counts(spark, small), "doc_id", "n_tokens", "n_tokens_masked"
        )
        == expected
    )


def test_handles_edge_case_texts_duplicate_rows_and_extra_columns(
    cluster, counter, count_whole
):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "a" * 200_000, " " * 1_100_000]
    docs_df = with_clashing_columns(
        documents(cluster, [(None, text) for text in texts]), "n_tokens"
    )
    counts_df = count_tokens(docs_df, counter)
    assert sorted(
        count for (count,) in collect_sorted_rows(counts_df, "n_tokens")
    ) == sorted(map(count_whole, texts))
    assert_columns_preserved(counts_df, ["n_tokens", "char_tree", "token_tree"])
    assert count_tokens(documents(cluster, []), counter).count() == 0


def test_handles_null_overlapping_and_out_of_range_edits(spark, counter, count_whole):
    cases = [
        (None, None, None),
        (None, [(0, 0, "one"), (0, 0, " two")], "one two"),
        ("abcdef", [], "abcdef"),
        ("abcdef", [None, (None, 2, "x"), (1, 2, None)], "acdef"),
        ("abcdef", [(2, 5, "Y"), (-4, 3, "X"), (90, 80, "!")], "XYf!"),
    ]
    cases_df = spark.createDataFrame(
        cases, f"text string, edits {EDITS_TYPE}, wanted string"
    )
    for row in apply_edits(count_tokens(cases_df, counter), counter).collect():
        assert (row.text, row.n_tokens) == (row.wanted, count_whole(row.wanted))
