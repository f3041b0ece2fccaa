"""Detection of spelling variants and near-duplicates in labels and names."""

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lower, pandas_udf, translate

from tillhouse.functions.parsing import cleaned
from tillhouse.model import LOOKUPS
from tillhouse.operators.joins import join_aggregate
from tillhouse.operators.similar_text import find_similar_pairs
from tillhouse.plans.extract import extract_lookup_labels
from tillhouse.sources.inputs import read_staging
from tillhouse.sources.workspace import checkpoint

# Space, tab and no-break space.
_WHITESPACE_CHARS = " \t\N{NO-BREAK SPACE}"


def _normalize_label(label_col: str) -> Column:
    """Normalise a label column to Unicode NFC, lowercase it and remove whitespace."""

    @pandas_udf("string")
    def to_nfc(labels: pd.Series) -> pd.Series:
        return labels.str.normalize("NFC")

    return translate(lower(to_nfc(label_col)), _WHITESPACE_CHARS, "")


def lookup_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labels that differ from another in the same lookup only by case, whitespace or Unicode form.

    `preferred_label` is the most frequent spelling. Spark can't normalise Unicode, so that step runs in a pandas UDF,
    but only on the distinct labels.
    """
    labels = checkpoint(
        extract_lookup_labels(read_staging(spark, data_dir), list(LOOKUPS))
        .groupBy("lookup_name", "label")
        .agg(count("*").alias("occurrences"))
        .withColumn("folded", _normalize_label("label"))
    )
    group_keys = ["lookup_name", "folded"]
    groups = labels.groupBy(*group_keys).agg(
        expr("min_by(label, (-occurrences, label)) AS preferred_label"),
        count("*").alias("spellings"),
    )
    return join_aggregate(labels, groups.where("spellings > 1"), group_keys).drop(
        "folded", "spellings"
    )


def supplier_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of supplier names in the same city with a case-insensitive edit distance of at most 2."""
    blocking_keys = ["country_name", "city_name"]
    names = (
        read_staging(spark, data_dir)
        .select(
            *(cleaned(f"supplier_{field}") for field in ("country", "city", "name"))
        )
        .toDF(*blocking_keys, "name")
        .dropna()
        .groupBy("name", *blocking_keys)
        .agg(count("*").alias("rows"))
        .withColumn("lowered", lower("name"))
    )
    # `name` is the first field of both structs, so least() and greatest() order each pair by name.
    pairs = find_similar_pairs(names, blocking_keys, "lowered").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b", "distance"
    )
    return pairs.selectExpr(
        "a.country_name",
        "a.city_name",
        "a.name AS name_a",
        "b.name AS name_b",
        "distance",
        "a.rows AS rows_a",
        "b.rows AS rows_b",
    )
