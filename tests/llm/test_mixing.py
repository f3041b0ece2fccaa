"""Tests that apportionment matches sequential Sainte-Lague allocation and that source mixes meet their targets."""

import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from tests.compare import assert_scalable_plan, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    read_sample_rows,
    with_clashing_columns,
)
from tests.tables import make_df
from tillhouse.llm.apportionment import allocate_sainte_lague
from tillhouse.llm.mixing import (
    mix_sources,
    build_mixed_corpus,
    weights_by_name,
    weights_in_turn,
)
from tillhouse.llm.queries import source_mix


def size_of(text: str | None) -> int:
    return len(re.findall("[^ \t-\r]+", text or ""))


def expected_targets(sizes: Counter) -> dict:
    """Split 1.5x the total word count by weights 5, 2, 1, capping each source at 2x and redistributing the excess."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets = {}
    while True:
        remaining_budget = Fraction(3, 2) * sizes.total() - sum(targets.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            capped_sources := [
                source for source, share in shares.items() if share > 2 * sizes[source]
            ]
        ):
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


def assert_mixed_to_target(mix_df, rows: list[tuple]) -> None:
    """Assert that each source meets its target word count. `rows` holds the input (doc_id, text, source) tuples."""
    sizes = Counter()
    sampled_words = Counter()
    actual_rows = mix_df.collect()
    for _, text, source in rows:
        sizes[source] += size_of(text)
    targets = expected_targets(sizes)
    assert Counter((row.doc_id, row.size) for row in actual_rows) == Counter(
        (row[0], size_of(row[1])) for row in rows
    )
    for row in actual_rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(float(targets[row.source])),
        )
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= max(1, target / 100)
        for source, target in targets.items()
    )


def test_allocates_seats_by_highest_quotient(cluster):
    rng, parties, expected = random.Random(1), [], []
    for election in range(60):
        votes = [
            rng.choice([0, 1, 3, 5, 15, rng.randrange(1000)])
            for _ in range(rng.randint(1, 12))
        ]
        seats, allocated = rng.choice([0, 1, 2, 7, 300]), [0] * len(votes)
        for _ in range(seats if any(votes) else 0):
            allocated[
                max(
                    range(len(votes)),
                    key=lambda party: Fraction(votes[party], 2 * allocated[party] + 1),
                )
            ] += 1
        parties += [
            (election, party, n_votes, seats) for party, n_votes in enumerate(votes)
        ]
        expected += [
            (election, party, n_seats) for party, n_seats in enumerate(allocated)
        ]
    df = make_df(
        cluster, "election int, party int, votes bigint, seats bigint", parties
    )
    assert (
        collect_sorted_rows(
            allocate_sainte_lague(df, "election", ["party"], "won"),
            "election",
            "party",
            "won",
        )
        == expected
    )


def test_sample_meets_targets_regardless_of_partitioning(spark, cluster, small):
    mix_df = source_mix(spark, small)
    assert_mixed_to_target(
        mix_df, read_sample_rows(small, "documents", "doc_id", "text", "source")
    )
    assert collect_sorted_rows(source_mix(cluster, small)) == collect_sorted_rows(
        mix_df
    )
    assert_scalable_plan(mix_df)


def test_handles_edge_case_rows_and_skewed_source_across_shards(cluster):
    rows = [(doc_id, "word " * (doc_id % 50), "hot") for doc_id in range(400)]
    rows += [
        (None, text, source)
        for text in EDGE_CASE_TEXTS
        for source in (None, "", "Z", "é")
    ]
    rows += [
        (1, "a very long text " * 20_000, "long"),
        (2, None, "nothing"),
        *[(3, "once more", "Z")] * 3,
    ]
    docs = documents(
        cluster, [(doc_id, text, None, source) for doc_id, text, source in rows]
    )
    mix_df = mix_sources(
        with_clashing_columns(docs, "size"),
        weights_in_turn([5, 2, 1]),
        budget=1.5,
        shard_words=500,
    )
    assert_mixed_to_target(mix_df, rows)
    assert_columns_preserved(
        mix_df, ["size", "source_size", "target", "taken", "word_spans"]
    )


def test_mixed_corpus_samples_words_evenly_within_each_source(spark):
    sources = ["up"] * 10 + ["down"] * 80 + ["out"] * 10
    rows = [
        (doc_id, " ".join(f"{name}-{doc_id}-{word}" for word in range(20)), None, name)
        for doc_id, name in enumerate(sources)
    ]
    counts_per_seed = []
    for seed in (1, 2):
        mixed = build_mixed_corpus(
            documents(spark, rows),
            weights_by_name({"up": 3, "down": 7}),
            budget=0.5,
            seed=seed,
        )
        word_counts = Counter(
            word
            for (text,) in collect_sorted_rows(mixed, "text")
            for word in text.split()
        )
        assert Counter(
            (word.split("-")[0], count) for word, count in word_counts.items()
        ) == {
            ("up", 1): 100,
            ("up", 2): 100,
            ("down", 1): 699,
        }
        counts_per_seed.append(word_counts)
    assert counts_per_seed[0] != counts_per_seed[1]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_samples_nothing_when_input_has_no_words(spark, rows):
    mix_df = mix_sources(documents(spark, rows), weights_in_turn([1]))
    assert collect_sorted_rows(mix_df, "size", "target", "taken") == [(0, 0, 0)] * len(
        rows
    )
