"""Measure approximate functional dependencies between fields, tolerating dirty data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.feed import BUSINESS_IDS, FIELDS
from tillhouse.operators.frames import literal_frame
from tillhouse.operators.majorities import compute_majority_counts
from tillhouse.profiling.cells import trim_fields
from tillhouse.sources.inputs import read_staging

CANDIDATE_KEYS = ("id", *BUSINESS_IDS.values(), "store_email", "supplier_email")


def compute_dependency_strengths(
    staged_df: DataFrame, dependents: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute the functional dependency strength between each determinant and each of its `dependents`.

    `checked_rows` counts the rows where both fields are non-empty. `violating_rows` is the minimum number of those
    to remove for the dependency to hold exactly, and `strength` is the fraction that would remain.
    """
    counts_df = compute_majority_counts(
        trim_fields(staged_df, "row_id"), dependents, unique="row_id"
    )
    pairs = [
        (determinant, index, field)
        for determinant, fields in dependents.items()
        for index, field in enumerate(fields)
    ]
    return (
        literal_frame(
            staged_df.sparkSession, "family string, place int, dependent string", pairs
        )
        .join(counts_df, ["family", "place"], "left")
        .selectExpr(
            "family AS determinant",
            "dependent",
            "nvl(filled, 0) AS checked_rows",
            "nvl(filled - commonest, 0) AS violating_rows",
            "1 - (filled - commonest) / filled AS strength",
        )
    )


def column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each of the six candidate keys determines every other field, to assign fields to entities."""
    strengths_df = compute_dependency_strengths(
        read_staging(spark, data_dir), dict.fromkeys(CANDIDATE_KEYS, FIELDS)
    )
    return strengths_df.filter("determinant != dependent")
