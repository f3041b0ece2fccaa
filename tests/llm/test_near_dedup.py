"""Tests for near-duplicate connected components, checked against a brute-force pairwise comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    assert_matches_equivalent_sql,
    documents,
    random_text,
    replace_random_words,
    with_clashing_columns,
)
from tillhouse.llm import near_dedup
from tillhouse.llm.minhash import CirculantMinHash, shingle_hashes
from tillhouse.llm.near_dedup import drop_near_duplicates, mark_near_duplicates
from tillhouse.llm.queries import near_duplicates

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def brute_force_near_duplicates(
    texts: list[str | None], shingle_size: int, threshold: str
) -> list[tuple]:
    tokenised = [
        re.findall(
            "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        )
        for text in texts
    ]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in tokenised
    ]
    labels = list(range(len(texts)))
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        if left and len(left & right) >= Fraction(threshold) * len(left | right):
            min_label, max_label = sorted([labels[left_id], labels[right_id]])
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def assert_matches_brute_force(
    spark, texts: list[str | None], shingle_size: int, threshold: str, **options
) -> None:
    marked_df = mark_near_duplicates(
        documents(spark, enumerate(texts)), shingle_size, float(threshold), **options
    )
    assert_same_rows(
        collect_sorted_rows(marked_df, *RESULT_COLUMNS),
        brute_force_near_duplicates(texts, shingle_size, threshold),
    )


def test_signature_coordinates_are_circular_shifts_of_second_permutation():
    minhash = CirculantMinHash(0.8, universe=512)
    signatures = np.array(
        [minhash.signature(np.array([element])) for element in range(512)]
    )
    assert (np.sort(signatures, axis=0) == np.arange(512)[:, None]).all()
    assert {tuple(row[1:]) for row in signatures} == {
        tuple(row[:-1]) for row in signatures
    }


def test_signatures_estimate_jaccard_similarity():
    rng = random.Random(1)
    minhash = CirculantMinHash(0.8)
    errors = []
    for n_changes in range(60):
        text = random_text(rng, 700)
        left, right = (
            shingle_hashes(variant, 5)
            for variant in (text, replace_random_words(rng, text, n_changes))
        )
        similarity = len(np.intersect1d(left, right)) / len(np.union1d(left, right))
        errors.append(
            np.mean(minhash.signature(left) == minhash.signature(right)) - similarity
        )
        assert (
            similarity < 0.8 or (minhash.buckets(left) == minhash.buckets(right)).any()
        )
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.035


def test_sample_matches_equivalent_sql(spark, small):
    assert_matches_equivalent_sql(spark, near_duplicates, small, "documents")


def test_handles_edge_case_texts_and_pairs_at_threshold(cluster):
    rng = random.Random(2)
    at_threshold = random_text(rng, 102).split()
    below_threshold = random_text(rng, 102).split()
    long_text = random_text(rng, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO\nWords",
        "Ä",
        "ä",
        long_text,
        replace_random_words(rng, long_text, 50),
    ]
    texts += map(
        " ".join,
        (at_threshold, at_threshold[:87], below_threshold, below_threshold[:86]),
    )
    assert_matches_brute_force(cluster, texts, 3, "0.85")


@pytest.mark.parametrize("block_shingles", [1500, 2**17])
def test_large_groups_chains_and_outliers_match_brute_force(cluster, block_shingles):
    rng = random.Random(3)
    original = random_text(rng, 120)
    variant = replace_random_words(rng, original, 5)
    chain = [random_text(rng, 120)]
    texts = [
        replace_random_words(rng, original, rng.choice([1, 1, 2, 3, 4]))
        for _ in range(150)
    ]
    texts += [replace_random_words(rng, variant, 1) for _ in range(60)]
    texts += [replace_random_words(rng, text, 2) for text in texts[::4]]
    while len(chain) < 40:
        chain.append(replace_random_words(rng, chain[-1], 2))
    texts += chain
    rng.shuffle(texts)
    assert_matches_brute_force(cluster, texts, 5, "0.8", block_shingles=block_shingles)


def test_texts_sharing_only_boilerplate_are_pruned_before_block_comparison(spark):
    rng = random.Random(4)
    boilerplate = random_text(rng, 88)
    texts = [f"{boilerplate} {random_text(rng, 12)}" for _ in range(200)]
    with patch.object(
        near_dedup._ComponentSearch,
        "_meetings",
        side_effect=AssertionError("not pruned"),
    ):
        assert_matches_brute_force(spark, texts, 5, "0.8", block_shingles=2000)


def test_representatives_reduce_block_comparisons_when_leaders_are_dissimilar(
    spark, monkeypatch
):
    rng = random.Random(5)
    row_counts = []
    pair_blocks = near_dedup._ComponentSearch._meetings
    original = random_text(rng, 100)
    docs = documents(
        spark,
        enumerate(
            f"{original} {random_text(rng, n_extra)}"
            for n_extra in [2] * 400 + [30] * 4000
        ),
    )

    def spy_pair_blocks(search, cells):
        block_pairs = pair_blocks(search, cells)
        row_counts[-1] = block_pairs.count()
        return block_pairs

    monkeypatch.setattr(near_dedup._ComponentSearch, "_meetings", spy_pair_blocks)
    for component_threshold in (near_dedup._FEW_COMPONENTS, 10**9):
        monkeypatch.setattr(near_dedup, "_FEW_COMPONENTS", component_threshold)
        row_counts.append(0)
        marked_df = mark_near_duplicates(docs, block_shingles=8000)
        assert collect_sorted_rows(marked_df, "doc_id", "component_id") == [
            (i, i * (i >= 400)) for i in range(4400)
        ]
    assert row_counts[0] < row_counts[1] / 2


def test_handles_null_and_duplicate_ids_and_preserves_columns(spark):
    rows = [
        (None, "a b"),
        (5, "A  b"),
        (5, "A  b"),
        (5, "other"),
        (None, "alone"),
        (6, "a b"),
        (None, None),
    ]
    docs = documents(spark, rows)
    marked_df = mark_near_duplicates(with_clashing_columns(docs, "kept"))
    assert collect_sorted_rows(marked_df, "doc_id", "component_id", "kept") == [
        *[(None, None, True)] * 2,
        (None, 5, False),
        *[(5, 5, True)] * 3,
        (6, 5, False),
    ]
    assert_columns_preserved(marked_df, RESULT_COLUMNS[1:])


def test_keeps_one_row_per_group_regardless_of_ids(cluster):
    rows = [
        (None, "a b"),
        (5, "A  b"),
        (5, "A  b"),
        (6, "a b"),
        (5, "other"),
        (None, "c"),
        (None, "C"),
        (None, "c"),
        (7, "d"),
        (7, "D"),
        (8, None),
        (9, ""),
        (9, ""),
    ]
    deduped_df = drop_near_duplicates(
        with_clashing_columns(documents(cluster, rows), "wins")
    )
    assert collect_sorted_rows(deduped_df.selectExpr("doc_id", "lower(text)")) == [
        (None, "c"),
        (5, "a  b"),
        (5, "other"),
        (7, "d"),
        (8, None),
        (9, ""),
        (9, ""),
    ]
    assert_columns_preserved(deduped_df, ["wins"])


def test_empty_input_returns_no_rows(spark):
    assert mark_near_duplicates(documents(spark, [])).count() == 0
    assert drop_near_duplicates(documents(spark, [])).count() == 0
