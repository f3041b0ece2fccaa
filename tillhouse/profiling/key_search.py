"""Candidate key discovery for entities that have no id in the feed."""

from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, lit

from tillhouse.feed import STORE_FIELDS, SUPPLIER_FIELDS
from tillhouse.functions.keys import pack_columns
from tillhouse.functions.parsing import cleaned
from tillhouse.operators.concurrency import side_by_side
from tillhouse.operators.frames import literal_frame
from tillhouse.sources.inputs import read_staging
from tillhouse.sources.workspace import checkpoint

# Minimum percentage of rows that a field set must explain to qualify as a key.
KEY_THRESHOLD_PERCENT = 95

_ENTITIES_WITHOUT_ID = {"store": STORE_FIELDS, "supplier": SUPPLIER_FIELDS}

type FieldSet = frozenset[str]


def minimal_attribute_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimal approximate keys for stores and suppliers, which have no id in the feed.

    A field set explains a row if, after grouping by that set, the row has its group's most frequent combination of
    attributes.
    """
    staged_df = read_staging(spark, data_dir)
    with side_by_side(spark) as submit:
        futures = {
            entity: submit(minimal_keys, staged_df, fields)
            for entity, fields in _ENTITIES_WITHOUT_ID.items()
        }
    key_rows = [
        (
            entity,
            ",".join(sorted(key, key=_ENTITIES_WITHOUT_ID[entity].index)),
            totals.explained_rows,
            totals.combinations,
        )
        for entity, future in futures.items()
        for key, totals in future.result().items()
    ]
    return literal_frame(
        spark,
        "entity string, field_set string, explained_rows bigint, combinations bigint",
        key_rows,
    )


def minimal_keys(staged: DataFrame, fields: tuple[str, ...]) -> dict[FieldSet, Row]:
    """Return the minimal keys among `fields` (keys with no proper subset that is a key), each with its totals.

    Adding fields never reduces the explained rows, so a key prunes its supersets and a non-key prunes its subsets.
    Each pass over the distinct attribute combinations evaluates the smallest and largest remaining sets.
    """
    attribute_counts_df = checkpoint(
        staged.groupBy(*(cleaned(field).alias(field) for field in fields)).count()
    )
    candidates = {
        frozenset(subset)
        for size in range(len(fields))
        for subset in combinations(fields, size + 1)
    }
    keys: dict[FieldSet, Row] = {}
    while candidates:
        sizes = (min(map(len, candidates)), max(map(len, candidates)))
        batch = {candidate for candidate in candidates if len(candidate) in sizes}
        keys |= _find_candidate_keys(attribute_counts_df, fields, batch)
        candidates = {
            candidate
            for candidate in candidates
            if not any(
                candidate >= other if other in keys else candidate <= other
                for other in batch
            )
        }
    return {
        key: totals
        for key, totals in keys.items()
        if not any(other < key for other in keys)
    }


def _find_candidate_keys(
    attribute_counts_df: DataFrame,
    fields: tuple[str, ...],
    field_sets: Iterable[FieldSet],
) -> dict[FieldSet, Row]:
    """Return the `field_sets` that are keys. Each is encoded as a bitmask, and only its totals are collected."""
    field_set_by_mask = {
        sum(1 << fields.index(field) for field in field_set): field_set
        for field_set in field_sets
    }
    grouping_key = pack_columns(
        *(
            f"if(getbit(mask, {bit}) = 1, {field}, NULL)"
            for bit, field in enumerate(fields)
        )
    )
    totals_df = (
        attribute_counts_df.withColumn("mask", explode(lit(sorted(field_set_by_mask))))
        .groupBy("mask", grouping_key)
        .agg(F.max("count").alias("commonest"), F.sum("count").alias("rows"))
        .groupBy("mask")
        .agg(
            F.sum("commonest").alias("explained_rows"),
            F.sum("rows").alias("all_rows"),
            count("*").alias("combinations"),
        )
        .filter(f"explained_rows * 100 >= all_rows * {KEY_THRESHOLD_PERCENT}")
    )
    return {field_set_by_mask[row.mask]: row for row in totals_df.collect()}
