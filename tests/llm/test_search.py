"""Test top-k inner product search against brute-force scoring of all pairs."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import assert_matches_equivalent_sql, with_clashing_columns
from tillhouse.llm import norm_buckets
from tillhouse.llm.norm_buckets import top_k_inner_products, build_vectors
from tillhouse.llm.queries import nearest_vectors
from tillhouse.llm.search import quantise_embedding, top_inner_products

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, candidate)), candidate_id)
            for candidate_id, candidate in candidates
            if candidate_id != query_id
        ]
        results += [
            (query_id, rank, candidate_id, -score)
            for rank, (score, candidate_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return results


def test_sample_matches_equivalent_sql(spark, small):
    assert_matches_equivalent_sql(spark, nearest_vectors, small, "embeddings")


@pytest.mark.parametrize(
    ("dimensions", "spread", "share"), [(3, 0.0, 0.4), (3, 1.0, 0.05), (40, 1.0, 0.3)]
)
def test_pruning_skips_most_inner_products_without_losing_results(
    monkeypatch, dimensions, spread, share
):
    rng = np.random.default_rng(1)
    values = rng.normal(size=(5000, dimensions))
    values *= (
        500
        * rng.lognormal(0, spread, (5000, 1))
        / np.linalg.norm(values, axis=1, keepdims=True)
    )
    vectors = build_vectors(np.arange(5000), values.astype(np.int64))
    verified_counts = []
    original_verify = norm_buckets._verified

    def verify_spy(queries, bucket, candidate_mask, *args):
        verified_counts.append(candidate_mask.sum())
        return original_verify(queries, bucket, candidate_mask, *args)

    monkeypatch.setattr(norm_buckets, "_verified", verify_spy)
    rows = list(enumerate(vectors.values.tolist()))
    expected = [
        [query_id, candidate_id, score]
        for query_id, _, candidate_id, score in brute_force_top_k(rows[:30], rows, 5)
    ]
    assert (
        top_k_inner_products(vectors.take(slice(30)), vectors, 5).T.tolist() == expected
    )
    assert sum(verified_counts) < share * 30 * 5000


def test_handles_ties_zeros_and_heavily_duplicated_vector_across_tiles(
    cluster, monkeypatch
):
    monkeypatch.setattr("tillhouse.llm.search._QUERIES_AT_ONCE", 8)
    rng = random.Random(2)
    rows = [
        (vec_id, [1, 2, 0] if vec_id % 3 == 0 else rng.choices(range(-2, 3), k=3))
        for vec_id in range(-50, 400)
    ]
    rows += [
        (400, [0, 0, 0]),
        (410, []),
        (420, [5]),
        (421, [2**31 + 1, 1, 1, 7]),
        (430, [2**31 - 1, 1]),
        rows[7],
    ]
    queries = [row for row in rows if row[0] % 10 == 0]
    invalid_rows = [(None, [9, 9, 9]), (500, None), (510, [9, None, 9])]
    input_dfs = (
        cluster.createDataFrame(valid_rows + invalid_rows, VECTORS_SCHEMA)
        for valid_rows in (queries * 2, rows)
    )
    result_df = top_inner_products(
        *map(with_clashing_columns, input_dfs), k=7, tile_values=300
    )
    assert_same_rows(
        collect_sorted_rows(result_df), brute_force_top_k(queries, rows, 7)
    )


def test_few_or_no_candidates(spark):
    two_row_df = spark.createDataFrame([(0, [1]), (1, [-3])], VECTORS_SCHEMA)
    empty_df = spark.createDataFrame([], VECTORS_SCHEMA)
    assert collect_sorted_rows(top_inner_products(two_row_df, two_row_df)) == [
        (0, 1, 1, -3),
        (1, 1, 0, -3),
    ]
    assert [
        top_inner_products(*input_dfs).count()
        for input_dfs in (
            (two_row_df, empty_df),
            (empty_df, two_row_df),
            (empty_df, empty_df),
        )
    ] == [0] * 3


def test_quantisation_rounds_down_and_returns_null_for_invalid_embeddings(spark):
    embeddings = [
        [0.5, -0.0001],
        [],
        None,
        [1.0, None],
        [float("nan")],
        [float("-inf")],
        [1e30],
    ]
    embeddings_df = spark.createDataFrame(
        enumerate(embeddings), "vec_id bigint, embedding array<float>"
    )
    vectors = collect_sorted_rows(
        embeddings_df.select("vec_id", quantise_embedding(col("embedding"), 1024))
    )
    assert [vector for _, vector in vectors] == [[512, -1], [], *[None] * 5]


def test_raises_on_int64_score_overflow():
    vectors = build_vectors(np.arange(2), np.full((2, 1), 2**40))
    with pytest.raises(OverflowError):
        top_k_inner_products(vectors, vectors, 1)
