"""Proportional allocation: capped fractional shares, and integer apportionment by the Sainte-Laguë method."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, desc, expr, least, when

from tillhouse.operators.joins import join_aggregate
from tillhouse.operators.numbering import add_exclusive_prefix_sum


def allocate_capped_share(
    df: DataFrame, weight: Column, cap: Column, total: float
) -> Column:
    """Allocate `total` across rows by `weight`, redistributing the excess until no share exceeds its `cap`."""
    scale, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * scale >= cap
        num_capped, capped_total, uncapped_weight = df.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return least(cap, weight * scale).cast("double")
        scale = max(scale, (total - (capped_total or 0)) / uncapped_weight)
        prev_num_capped = num_capped


def allocate_sainte_lague(
    df: DataFrame, group_col: str, party_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add `output_col` with each party's share of its group's `seats`, awarded by highest `votes` / (2k - 1).

    Ties are broken by `party_cols`, which must be unique within a group. With n parties, the divisor that yields
    the correct total is known to within n / 2 seats. Most seats are therefore guaranteed, and only about two
    quotients per party are ranked, regardless of the seat count. A party with no votes gets no seats.
    """
    key_cols = [group_col, *party_cols]
    totals = df.groupBy(group_col).agg(
        F.sum("votes").alias("all_votes"), count("*").alias("rivals")
    )
    seat_bounds = join_aggregate(df, totals, [group_col], nulls_match=True).withColumns(
        {
            "certain": expr(
                "greatest(0, floor(try_divide(votes, all_votes) * (seats - rivals / 2)))"
            ),
            "possible": expr(
                "nvl(ceil(try_divide(votes, all_votes) * (seats + rivals / 2)), 0)"
            ),
        }
    )
    # Collapse each party's guaranteed seats into one row that sorts before all contested seats.
    candidate_seats = seat_bounds.selectExpr(
        *key_cols,
        "votes",
        "seats",
        "certain",
        "explode(sequence(certain, possible)) AS seat",
    ).selectExpr(
        *key_cols,
        "seats",
        "if(seat = certain, certain, 1) AS claimed",
        "if(seat = certain, double('Infinity'), votes / (2 * seat - 1)) AS quotient",
    )
    ranked = add_exclusive_prefix_sum(
        candidate_seats,
        [desc("quotient"), *party_cols],
        "claimed",
        "ahead",
        [group_col],
    )
    allocations = ranked.groupBy(*key_cols).agg(
        expr("sum(if(ahead < seats, claimed, 0))").alias(output_col)
    )
    return join_aggregate(df, allocations, key_cols, nulls_match=True)
