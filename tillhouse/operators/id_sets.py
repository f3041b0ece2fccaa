"""Fixed-size summaries of id columns."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class IdSetSummary:
    """The count, range (0 to 0 if empty) and order-independent digest of a set of ids."""

    count: int
    lowest: int
    highest: int
    digest: str


def summarize_ids(df: DataFrame, column: str) -> IdSetSummary:
    count, min_id, max_id, hash_sum = df.selectExpr(
        "count(*)",
        f"nvl(min({column}), 0)",
        f"nvl(max({column}), 0)",
        f"nvl(sum(CAST(xxhash64({column}) AS decimal(38, 0))), 0)",
    ).first()
    return IdSetSummary(count, min_id, max_id, f"{count}-{int(hash_sum) % 2**64:016x}")
