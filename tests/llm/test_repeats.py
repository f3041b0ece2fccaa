"""Test suffix arrays against a naive sort, and repeated-passage removal against brute-force window counts."""

import random
from collections import Counter
from itertools import groupby, pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows, assert_scalable_plan, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    digest,
    documents,
    random_text,
    read_sample_rows,
    with_clashing_columns,
)
from tillhouse.llm import repeats
from tillhouse.llm.queries import repeated_passages
from tillhouse.llm.repeats import remove_repeated_passages
from tillhouse.llm.suffix_array import permuted_common_prefixes, suffix_array


def brute_force_remove_repeats(rows: list[tuple], window: int) -> list[tuple]:
    """Return the ID, removed spans and remaining bytes for each row."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(text[start : start + window])
        for text in texts
        for start in range(len(text) - window + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if window_counts[hash(text[start : start + window])] > 1:
                removal_mask[start : start + window] = b"\1" * window
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append(
            (doc_id, tuple((run[0], run[-1] + 1) for run in runs), kept_bytes)
        )
    return results


def assert_matches_brute_force(
    spark, rows: list[tuple], window: int, **options
) -> None:
    cleaned_rows = remove_repeated_passages(
        documents(spark, rows), window, **options
    ).collect()
    actual = [
        (row.doc_id, tuple(map(tuple, row.removed)), bytes(row.kept_bytes))
        for row in cleaned_rows
    ]
    assert_same_rows(actual, brute_force_remove_repeats(rows, window))


def assert_sorted_suffixes(text: bytes) -> None:
    order = suffix_array(np.frombuffer(text, np.uint8))
    assert order.tolist() == sorted(range(len(text)), key=lambda start: text[start:])
    expected_lcp = [
        len(commonprefix([text[previous:], text[current:]]))
        for previous, current in pairwise([len(text), *order])
    ]
    assert (
        permuted_common_prefixes(np.frombuffer(text, np.uint8), order)[order].tolist()
        == expected_lcp
    )


@settings(deadline=None)
@given(
    st.binary()
    | st.lists(
        st.sampled_from([b"\0", b"a", b"ab", b"aab", b"\xff"]), max_size=200
    ).map(b"".join)
)
def test_induced_sorting_handles_arbitrary_bytes(text):
    assert_sorted_suffixes(text)


def test_induced_sorting_handles_long_and_repetitive_texts():
    fibonacci = [b"b", b"a"]
    while len(fibonacci[-1]) < 1500:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    for text in (
        fibonacci[-1],
        b"a" * 1500,
        random_text(random.Random(1), 4000, "abc").encode(),
    ):
        assert_sorted_suffixes(text)


def test_sample_matches_brute_force(spark, small):
    rows = read_sample_rows(small, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            digest(kept_bytes),
        )
        for (doc_id, spans, kept_bytes), (_, text) in zip(
            brute_force_remove_repeats(rows, 200), rows
        )
    ]
    result_df = repeated_passages(spark, small)
    assert_same_rows(collect_sorted_rows(result_df), expected)
    assert_scalable_plan(result_df)


def test_handles_edge_case_rows_and_passages_at_length_threshold(cluster):
    rng = random.Random(2)
    at_threshold, below_threshold, intra_doc_repeat, split_passage, duplicate = (
        random_text(rng, 90)[:size] for size in (200, 199, 250, 300, 300)
    )
    long_text = random_text(rng, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{below_threshold}>",
        f"[{below_threshold}]",
        f"{intra_doc_repeat}#{intra_doc_repeat}",
    ]
    texts += [
        split_passage,
        split_passage[:150],
        split_passage[150:],
        "x" * 200,
        "y" * 201,
        "é" * 40_000,
        "abc" * 68,
        "🙂" * 51,
    ]
    texts += [long_text, long_text[16_300:16_600], long_text[-200:]]
    rows = [
        *enumerate(texts),
        (None, duplicate),
        (7, duplicate[::-1]),
        (7, duplicate[::-1]),
        (7, random_text(rng, 60)),
        (None, None),
    ]
    assert_matches_brute_force(cluster, rows, 200)


@pytest.mark.parametrize("window", [2, 13])
def test_short_windows_with_small_alphabet(cluster, window):
    rng = random.Random(window)
    alphabet = "ab" if window > 2 else "abcdefghé"
    texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(9 * window))) for _ in range(12)
    ]
    assert_matches_brute_force(cluster, list(enumerate(texts)), window, shard_bytes=64)


def test_line_shared_by_all_documents_is_sharded_without_missing_repeats(cluster):
    rng = random.Random(3)
    shared_line = random_text(rng, 60)[:192]
    texts = [
        random_text(rng, 40, "ab") + shared_line + random_text(rng, 40, "ab")
        for _ in range(150)
    ]
    assert_matches_brute_force(cluster, list(enumerate(texts)), 200, shard_bytes=3000)


def test_shard_size_is_bounded_for_varying_run_lengths(cluster, monkeypatch):
    def size_checked_suffix_array(text):
        assert len(text) < 2**17
        return suffix_array(text)

    monkeypatch.setattr(repeats, "suffix_array", size_checked_suffix_array)
    rows = [(length, f"<{'-' * length}{length}>") for length in range(150, 1200)]
    assert_matches_brute_force(cluster, rows, 200, shard_bytes=2**14)


def test_preserves_other_columns_and_handles_empty_input(spark):
    docs_df = with_clashing_columns(documents(spark, [(1, "z" * 300)]), "Removed")
    assert_columns_preserved(
        remove_repeated_passages(docs_df), ["removed", "kept_bytes"]
    )
    assert remove_repeated_passages(documents(spark, [])).count() == 0
