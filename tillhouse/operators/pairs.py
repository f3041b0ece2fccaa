"""Pairs of items that share several baskets, found exactly without pairing up the items of a large basket."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
    zeroifnull,
)

from tillhouse.operators.balance import get_shuffle_partitions
from tillhouse.operators.joins import join_aggregate
from tillhouse.sources.workspace import checkpoint, checkpoint_to_parquet

# Up to this many items, a basket is paired directly, at a fixed cost per item. The result doesn't depend on it.
MAX_SMALL_BASKET_SIZE = 32
# An item's baskets are hashed into a bitmap of so many 64-bit words.
_BITMAP_WORDS = range(4)


def find_frequent_pairs(
    rows: DataFrame,
    basket: Sequence[str],
    item: str,
    min_baskets: int,
    small: int = MAX_SMALL_BASKET_SIZE,
) -> DataFrame:
    """Every pair of items `a` < `b` that at least `min_baskets` baskets hold. The columns must be filled.

    `pair_baskets` counts those baskets, `a_baskets` and `b_baskets` all baskets of each item, and `lift` is
    how many times more often the two meet than independent items would.
    """
    contents = checkpoint(
        rows.select(struct(*basket).alias("basket"), col(item).alias("item")).distinct()
    )
    sizes = contents.groupBy("basket").agg(count("*").alias("size"))
    baskets, largest = sizes.agg(count("*"), zeroifnull(F.max("size"))).first()
    supports = (
        contents.groupBy("item")
        .agg(count("*").alias("support"))
        .filter(col("support") >= min_baskets)
    )

    if largest <= small:
        counts = _count_small_basket_pairs(contents)
    else:
        # From here on a basket goes by a number. The second checkpoint parts the join from the grouping that
        # follows, which would keep a large basket from being split.
        numbered = checkpoint(
            sizes.filter("size > 1").withColumn("number", monotonically_increasing_id())
        )
        sized = checkpoint(
            join_aggregate(contents, numbered, ["basket"]).selectExpr(
                "number AS basket", "item", "size"
            )
        )
        bitmaps = build_basket_bitmaps(sized).filter(col("seen.baskets") >= min_baskets)
        in_large = join_aggregate(sized.filter(col("size") > small), bitmaps, ["item"])
        counts = _count_small_basket_pairs(sized.filter(col("size") <= small))
        counts = _add_large_basket_counts(
            counts, checkpoint_to_parquet(in_large), min_baskets, small
        )
    pairs = counts.filter(col("pair_baskets") >= min_baskets)
    for side in ("a", "b"):
        pairs = join_aggregate(pairs, supports.toDF(side, f"{side}_baskets"), [side])
    return pairs.withColumn(
        "lift",
        expr(f"double(pair_baskets) * {baskets} / (double(a_baskets) * b_baskets)"),
    )


def _count_small_basket_pairs(contents: DataFrame) -> DataFrame:
    return (
        contents.groupBy("basket")
        .agg(sort_array(collect_list("item")).alias("items"))
        .selectExpr("items", "posexplode(items) AS (place, a)")
        .selectExpr("a", "explode(slice(items, place + 2, size(items))) AS b")
        .groupBy("a", "b")
        .agg(count("*").alias("pair_baskets"))
    )


def _add_large_basket_counts(
    counts: DataFrame, contents: DataFrame, min_baskets: int, block: int
) -> DataFrame:
    """Add the large baskets to the `counts` of the small ones, by prefix filtering.

    Each item sits out its `min_baskets` - 1 largest baskets, so the largest of all yield no pairs. Two items that
    share `min_baskets` baskets still meet in the smallest of those. What a pair has missed lies in the baskets that
    one of its items sat out, the one that did so for longer, and takes that few lookups to add.
    """
    largest_first = Window.partitionBy("item").orderBy(desc("size"), "basket")
    sat_out = contents.withColumn("place", row_number().over(largest_first)).filter(
        col("place") < min_baskets
    )
    whole_break = expr(
        "struct(max((-size, basket)) AS until, collect_list(basket) AS baskets) AS break"
    )
    breaks = checkpoint_to_parquet(sat_out.groupBy("item").agg(whole_break))
    taking_part = contents.join(breaks, "item", "left").filter(
        "array_contains(break.baskets, basket) IS NOT TRUE"
    )
    met = generate_candidate_pairs(
        checkpoint_to_parquet(taking_part.select("basket", "item", "seen")),
        min_baskets,
        block,
    )
    candidates = checkpoint(
        _sum_pair_counts(counts.union(met.withColumn("pair_baskets", lit(1))))
    )

    missed = (
        candidates.join(breaks.toDF("a", "a_break"), "a")
        .join(breaks.toDF("b", "b_break"), "b")
        .selectExpr(
            "a",
            "b",
            "if(a_break > b_break, b, a) AS item",
            "greatest(a_break, b_break) AS longer",
        )
        .withColumn("basket", explode("longer.baskets"))
        .join(contents, ["basket", "item"], "left_semi")
    )
    return _sum_pair_counts(candidates.union(missed.selectExpr("a", "b", "1")))


def _sum_pair_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("a", "b").agg(F.sum("pair_baskets").alias("pair_baskets"))


def build_basket_bitmaps(contents: DataFrame) -> DataFrame:
    """Where each `item` was `seen`: in how many `baskets`, and which bits their hashes set."""
    slots = contents.selectExpr(
        "item", f"int(pmod(xxhash64(basket), {64 * len(_BITMAP_WORDS)})) AS slot"
    )
    words = (
        f"bit_or(if(slot DIV 64 = {word}, shiftleft(1L, slot % 64), 0)) AS bits_{word}"
        for word in _BITMAP_WORDS
    )
    return slots.groupBy("item").agg(
        expr(f"struct(count(*) AS baskets, {', '.join(words)}) AS seen")
    )


def generate_candidate_pairs(
    contents: DataFrame, min_baskets: int, block: int
) -> DataFrame:
    """The pairs within each basket that might share `min_baskets`. Every two blocks of it are a join key of their own.

    A bit that only one item has stands for at least one basket that the other lacks. That bounds their overlap
    within the join, so most pairs never become rows.
    """
    counts = contents.groupBy("basket").agg(
        expr(f"int(ceil(sqrt(count(*) / {block}))) AS blocks")
    )
    placed = join_aggregate(contents, counts, ["basket"]).selectExpr(
        "basket",
        "item",
        "seen",
        "pmod(xxhash64(item), blocks) AS own",
        "explode(sequence(0L, blocks - 1)) AS other",
    )
    first = placed.selectExpr(
        "basket", "own AS a_block", "other AS b_block", "item AS a", "seen AS a_seen"
    )
    second = placed.selectExpr(
        "basket", "other AS a_block", "own AS b_block", "item AS b", "seen AS b_seen"
    )

    def at_most(own: str, other: str) -> str:
        lacking = (
            f"bit_count({own}.bits_{word} & ~{other}.bits_{word})"
            for word in _BITMAP_WORDS
        )
        return " - ".join([f"{own}.baskets", *lacking])

    is_promising = f"a < b AND least({at_most('a_seen', 'b_seen')}, {at_most('b_seen', 'a_seen')}) >= {min_baskets}"
    # The join compares far more rows than it takes, so its partitions must not be merged by size.
    cell = ["basket", "a_block", "b_block"]
    return (
        first.repartition(get_shuffle_partitions(first), *cell)
        .join(second, cell)
        .filter(is_promising)
        .select("a", "b")
    )
