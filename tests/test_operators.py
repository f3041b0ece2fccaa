"""Test the distributed operators against brute-force results on skewed random data (a third of rows share a key)."""

import random
from collections import Counter, defaultdict
from itertools import combinations, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, spark_partition_id

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.sessions import CLUSTER_LIKE_CONF, new_session_with_conf
from tests.tables import make_df
from tillhouse.operators.clustering import cluster_by_z_order
from tillhouse.operators.components import cluster_by_shared_tokens
from tillhouse.operators.concurrency import side_by_side
from tillhouse.operators.first_row import first_row_per_key
from tillhouse.operators.id_sets import summarize_ids
from tillhouse.operators.joins import filter_new_records
from tillhouse.operators.majorities import compute_majority_counts
from tillhouse.operators.numbering import (
    add_row_number,
    rank_descending,
    add_exclusive_prefix_sum,
)
from tillhouse.operators.pairs import (
    build_basket_bitmaps,
    find_frequent_pairs,
    generate_candidate_pairs,
)
from tillhouse.operators.runs import find_value_runs
from tillhouse.operators.salting import SALT, find_hot_keys, with_salt
from tillhouse.operators.similar_text import (
    LARGE_BUCKET_THRESHOLD,
    build_blocking_signatures,
    find_similar_pairs,
)

SCHEMA = "id bigint, key string, value bigint"


@pytest.fixture(scope="module")
def many_slices(spark):
    return new_session_with_conf(
        spark, CLUSTER_LIKE_CONF | {"spark.sql.shuffle.partitions": "23"}
    )


def skewed_rows(
    count: int = 300,
    values: tuple = (1, 2, 3),
    keys: tuple = (*"abcdefg",),
    seed: int = 1,
) -> list:
    rng = random.Random(seed)
    ids = rng.sample(range(-1000, 10**12), count)
    return [
        (row_id, rng.choice(keys) if row_id % 3 else "hot", rng.choice(values))
        for row_id in ids
    ]


def test_row_numbers_are_consecutive_and_ordered(many_slices):
    rows = skewed_rows()
    numbered_df = add_row_number(make_df(many_slices, SCHEMA, rows), ["id"], "number")
    assert collect_sorted_rows(numbered_df) == [
        (*row, number) for number, row in enumerate(sorted(rows), 1)
    ]


def test_row_numbers_restart_per_group(many_slices):
    rows = skewed_rows()
    numbered_df = add_row_number(
        make_df(many_slices, SCHEMA, rows), ["id"], "number", within="key"
    )
    assert collect_sorted_rows(numbered_df) == [
        (*row, sum(r[1] == row[1] and r <= row for r in rows)) for row in sorted(rows)
    ]


def test_prefix_sums_carry_across_partitions(many_slices):
    rows = skewed_rows(values=(0, 5, -2), keys=("a", "b", None))
    totals_df = add_exclusive_prefix_sum(
        make_df(many_slices, SCHEMA, rows), ["id"], "value", "before", within=["key"]
    )
    expected = [
        (*row, sum(r[2] for r in rows if r[1] == row[1] and r[0] < row[0]))
        for row in rows
    ]
    assert_same_rows(collect_sorted_rows(totals_df), expected)


def test_ties_share_a_rank(many_slices):
    rows = skewed_rows(values=(*range(40), *[7] * 20), keys=("a", None))
    ranked_df = rank_descending(
        make_df(many_slices, SCHEMA, rows), "value", "rank", within=["key"]
    )
    assert_same_rows(
        collect_sorted_rows(ranked_df),
        [
            (*row, 1 + sum(r[1] == row[1] and r[2] > row[2] for r in rows))
            for row in rows
        ],
    )


def test_first_row_per_key_preserves_nulls(cluster):
    rows = skewed_rows(values=(None, None, 1, 2))
    first_rows = {
        key: (key, row_id, value) for row_id, key, value in sorted(rows, reverse=True)
    }
    assert_same_rows(
        collect_sorted_rows(
            first_row_per_key(make_df(cluster, SCHEMA, rows), ["key"], ["id"])
        ),
        [*first_rows.values()],
    )


def test_existing_null_key_does_not_filter_new_records(spark):
    incoming_df, existing_df = (
        make_df(spark, "key string", [(key,) for key in keys])
        for keys in ("ab", ["a", "a", None])
    )
    assert collect_sorted_rows(
        filter_new_records(incoming_df, existing_df, ["key"])
    ) == [("b",)]


@pytest.mark.parametrize(
    "values", [(1,), (1, 2, None), (*[1] * 30, None), (*[None] * 10, 2)]
)
def test_value_runs_are_merged_across_partitions(many_slices, values):
    rows = skewed_rows(values=values)
    expected = []
    for key, history in groupby(
        sorted(rows, key=lambda row: (row[1], row[0])), lambda row: row[1]
    ):
        runs = [[*run] for _, run in groupby(history, lambda row: row[2])]
        ends = [*(run[0][0] for run in runs[1:]), None]
        expected += [
            (key, n, run[0][2], len(run), run[0][0], end)
            for n, (run, end) in enumerate(zip(runs, ends), 1)
        ]
    assert_same_rows(
        collect_sorted_rows(
            find_value_runs(make_df(many_slices, SCHEMA, rows), "key", "id", ["value"])
        ),
        expected,
    )


def test_salting_splits_only_hot_keys_into_balanced_buckets(spark):
    df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, -1, id % 1000) AS key")
    salted_df = with_salt(
        df, find_hot_keys(df.select("key"), lit(30_000)), ["key"], "id"
    )
    bucket_counts = collect_sorted_rows(
        salted_df.filter(col(SALT).isNotNull()).groupBy("key", SALT).count()
    )
    assert {key for key, _, _ in bucket_counts} == {-1}
    assert sum(size for _, _, size in bucket_counts) == 10_000
    assert max(size for _, _, size in bucket_counts) < 30_000 / 4 / 4


def test_majority_counts_are_exact_for_hot_keys_and_arbitrary_strings(cluster):
    rng = random.Random(2)
    texts = [
        None,
        "",
        "a",
        "b",
        "\x1f",
        "\x1b",
        "\x1b1",
        "\x1b0",
        "a\x1fb",
        "7 bytes",
        "8 bytes.",
        "long " * 99,
    ]
    rows = [
        (n, key, *rng.choices(texts, k=2))
        for n, key, _ in skewed_rows(600, keys=(*map(str, range(60)), None))
    ]
    columns = ["id", "key", "x", "y"]
    dependencies = {"key": ["x", "y"], "x": ["y"]}
    expected = []
    for key_col, value_cols in dependencies.items():
        for value_index, value_col in enumerate(value_cols):
            pair_counts = Counter(
                (row[columns.index(key_col)], row[columns.index(value_col)])
                for row in rows
            )
            counts = [
                (key, count)
                for (key, value), count in pair_counts.items()
                if key and value
            ]
            max_counts = dict(sorted(counts)).values()
            expected.append(
                (
                    key_col,
                    value_index,
                    sum(count for _, count in counts),
                    sum(max_counts),
                    len(max_counts),
                )
            )
    result_df = compute_majority_counts(
        make_df(cluster, "id bigint, key string, x string, y string", rows),
        dependencies,
        "id",
    )
    assert_same_rows(collect_sorted_rows(result_df), expected)


@pytest.mark.parametrize("merged_counts", [130, 700])
def test_majority_counts_are_exact_with_small_chunk_and_merge_limits(
    cluster, monkeypatch, merged_counts
):
    monkeypatch.setattr("tillhouse.operators.codes._CHUNK_BYTES", 2000)
    monkeypatch.setattr("tillhouse.operators.majorities._MERGED_COUNTS", merged_counts)
    rng = random.Random(4)
    # The invalid UTF-8 byte sequences are synthetic test data.
    texts = [
        None,
        b"",
        b"a",
        b"A",
        b"\xff",
        b"\xfe",
        b"a\xffb",
        b"a\x00",
        b"long " * 99,
    ]
    keys = [b"hot"] * 150 + [b"%d" % key for key in range(300)]
    columns = ["own", "key", "text", "blank"]
    rows = [(b"%d" % n, rng.choice(keys), rng.choice(texts), None) for n in range(900)]
    expected = []
    for key_index, key_col in enumerate(columns):
        for value_index in range(len(columns)):
            pair_counts = Counter(
                (row[key_index], row[value_index])
                for row in rows
                if row[key_index] and row[value_index]
            )
            max_counts = dict(
                sorted((key, count) for (key, _), count in pair_counts.items())
            ).values()
            expected += (
                [
                    (
                        key_col,
                        value_index,
                        pair_counts.total(),
                        sum(max_counts),
                        len(max_counts),
                    )
                ]
                if pair_counts
                else []
            )
    df = cluster.createDataFrame(rows, ", ".join(f"{name} binary" for name in columns))
    df = df.selectExpr(*(f"string({name}) AS {name}" for name in columns))
    assert_same_rows(
        collect_sorted_rows(
            compute_majority_counts(df, dict.fromkeys(columns, columns), "own")
        ),
        expected,
    )


@pytest.mark.parametrize(
    "setting",
    [
        {},
        {"spark.sql.sources.bucketing.maxBuckets": "1"},
        {"spark.sql.sources.bucketing.enabled": "false"},
        {"spark.sql.unionOutputPartitioning": "false"},
    ],
)
def test_majority_counts_handle_edge_cases_with_and_without_bucketing(spark, setting):
    session = new_session_with_conf(spark, setting)
    schema = "id bigint, key string, x string"
    dependencies = {"key": ["x"]}
    rows = [
        (1, "a", "p"),
        (1, "a", "p"),
        (2, "a", "q"),
        (3, "a", None),
        (4, None, "p"),
        (5, "", "p"),
        (None, "b", ""),
    ]
    df = make_df(session, schema, rows * 3).repartition(5)
    assert collect_sorted_rows(compute_majority_counts(df, dependencies, "id")) == [
        ("key", 0, 9, 6, 1)
    ]
    assert (
        collect_sorted_rows(compute_majority_counts(df.limit(0), dependencies, "id"))
        == []
    )


def clusters_in_python(node_tokens: list[tuple]) -> list[tuple]:
    component_by_node = {node: {node} for node, _ in node_tokens}
    first_node_by_token = {}
    for node, token in node_tokens:
        if token is not None:
            merged = (
                component_by_node[node]
                | component_by_node[first_node_by_token.setdefault(token, node)]
            )
            component_by_node.update(dict.fromkeys(merged, merged))
    return [
        (node, min(members), len(members))
        for node, members in component_by_node.items()
    ]


def test_connected_components_handle_chains_and_hubs(cluster):
    rng = random.Random(3)
    node_tokens = [
        (rng.randrange(400), rng.choice([None, str(rng.randrange(200))]))
        for _ in range(700)
    ]
    node_tokens += [(node, "hub") for node in range(1000, 1200)] + [
        (2000, f"own {n}") for n in range(50)
    ]
    result_df = cluster_by_shared_tokens(
        make_df(cluster, "node bigint, token string", node_tokens)
    )
    assert_same_rows(collect_sorted_rows(result_df), clusters_in_python(node_tokens))


def test_long_chain_split_across_tasks_forms_one_component(spark):
    session = new_session_with_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}
    )
    chain_df = session.range(5_000).selectExpr(
        "xxhash64(id) AS node", "explode(array(id, id + 1)) AS token"
    )
    assert collect_sorted_rows(
        cluster_by_shared_tokens(chain_df).groupBy("cluster", "cluster_size").count(),
        "cluster_size",
        "count",
    ) == [(5_000, 5_000)]


@pytest.mark.parametrize(
    ("min_baskets", "small"), [(3, 100), (3, 32), (3, 4), (4, 1), (1, 2)]
)
def test_frequent_pairs_are_independent_of_small_basket_threshold(
    spark, min_baskets, small
):
    rng = random.Random(4)
    baskets = [
        set(rng.sample(range(60), size))
        for size in (60, 40, 35, 20, 9, 8, *[1, 2, 3, 4] * 20)
    ]
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    supports = Counter(item for _, item in rows)
    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    expected = [
        (
            a,
            b,
            count,
            supports[a],
            supports[b],
            count * len(baskets) / (supports[a] * supports[b]),
        )
        for (a, b), count in pair_counts.items()
        if count >= min_baskets
    ]
    purchases_df = make_df(spark, "till bigint, product bigint", rows + rows[:50])
    assert_same_rows(
        collect_sorted_rows(
            find_frequent_pairs(purchases_df, ["till"], "product", min_baskets, small)
        ),
        expected,
    )


def test_candidate_pairs_are_pruned_for_overlapping_large_baskets(spark):
    rng = random.Random(6)
    baskets = [sorted(rng.sample(range(1500), 120)) for _ in range(20)]
    df = make_df(
        spark,
        "basket bigint, item bigint",
        [(n, item) for n, items in enumerate(baskets) for item in items],
    )
    pair_counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    frequent_pairs = sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= 3
    )
    assert (
        collect_sorted_rows(
            find_frequent_pairs(df, ["basket"], "item", 3), "a", "b", "pair_baskets"
        )
        == frequent_pairs
    )
    candidate_count = (
        generate_candidate_pairs(df.join(build_basket_bitmaps(df), "item"), 3, 32)
        .distinct()
        .count()
    )
    assert (
        len(frequent_pairs)
        <= candidate_count
        < 2 * len(frequent_pairs)
        < len(pair_counts) / 50
    )


def test_basket_with_all_products_avoids_pair_explosion(spark):
    large_basket_df = spark.range(200_000).selectExpr("0L AS till", "id AS product")
    small_baskets_df = make_df(
        spark,
        "till bigint, product bigint",
        [(1, 5), (1, 6), (2, 5), (2, 6), (3, 5), (3, 7)],
    )
    pairs_df = find_frequent_pairs(
        large_basket_df.union(small_baskets_df), ["till"], "product", min_baskets=3
    )
    assert collect_sorted_rows(pairs_df, "a", "b", "pair_baskets") == [(5, 6, 3)]


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, prev_row[j] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def test_blocking_signature_count_is_bounded_for_repeated_characters(spark):
    names = [(0, 1, "a" * 64), (1, 1, "a" * 63), (2, 2, "alone in its city")]
    names_df = make_df(spark, "id int, block int, text string", names).withColumn(
        "size", length("text")
    )
    for threshold in (LARGE_BUCKET_THRESHOLD, 1):
        signature_counts = Counter(
            item_id
            for item_id, _ in build_blocking_signatures(
                names_df, crowd=threshold
            ).collect()
        )
        assert (
            signature_counts.keys() == {0, 1} and max(signature_counts.values()) <= 14
        )


@pytest.mark.parametrize("crowd", [1, 4, 1000])
def test_similar_pairs_match_brute_force_edit_distance(spark, crowd):
    rng = random.Random(5)
    alphabet = "ab\N{DOG}"
    blocks = defaultdict(set)
    for size in (*range(1, 30), 63, 64, 65, 66, 67, 130):
        original = "".join(rng.choices(alphabet, k=size))
        for _ in range(10):
            text = original
            for _ in range(rng.randrange(4)):
                pos = rng.randrange(len(text) + 1)
                text = (
                    text[:pos]
                    + rng.choice(["", *alphabet])
                    + text[pos + rng.randrange(2) :]
                )
            blocks[size // 4].add(text)
    expected = [
        (block, a, b, distance)
        for block, texts in blocks.items()
        for a, b in combinations(sorted(texts), 2)
        if (distance := edit_distance(a, b)) <= 2
    ]
    df = make_df(
        spark,
        "block int, text string",
        [(block, text) for block in blocks for text in blocks[block]],
    )
    actual = find_similar_pairs(df, ["block"], "text", crowd=crowd).collect()
    assert_same_rows(
        [(a.block, *sorted([a.text, b.text]), distance) for a, b, distance in actual],
        expected,
    )


def test_z_order_enables_data_skipping_on_columns_of_different_cardinality(spark):
    session = new_session_with_conf(
        spark, CLUSTER_LIKE_CONF | {"spark.sql.shuffle.partitions": "100"}
    )
    df = session.range(100_000).selectExpr(
        "id", "pmod(xxhash64(id), 10000000000) AS a", "pmod(hash(id), 999) AS b"
    )
    clustered_df = cluster_by_z_order(df, [], "a", "b", "id").withColumn(
        "file", spark_partition_id()
    )
    assert clustered_df.columns == ["id", "a", "b", "file"]
    file_stats = (
        clustered_df.groupBy("file")
        .agg(F.count("*"), F.min("a"), F.max("a"), F.min("b"), F.max("b"))
        .collect()
    )
    assert sum(size for _, size, *_ in file_stats) == 100_000
    assert (
        sum(low <= 6_000_000_000 <= high for _, _, low, high, _, _ in file_stats) < 35
    )
    assert sum(low <= 600 <= high for *_, low, high in file_stats) < 35


def test_id_summary_is_order_independent(spark):
    original, reordered, different = (
        summarize_ids(make_df(spark, "id bigint", [(n,) for n in ids]), "id")
        for ids in ([1, 5, 9], [9, 1, 5], [1, 6, 9])
    )
    assert original == reordered != different
    assert (original.count, original.lowest, original.highest) == (3, 1, 9)


def test_concurrent_task_error_is_raised_after_other_tasks_finish(spark):
    completed = []
    with pytest.raises(ZeroDivisionError), side_by_side(spark) as submit:
        submit(lambda: 1 / 0)
        submit(completed.append, "other")
    assert completed == ["other"]
