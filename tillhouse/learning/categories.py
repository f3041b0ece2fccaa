"""Product category classification from names and descriptions."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    lit,
    log1p,
    lower,
    map_from_entries,
    nullif,
    regexp_extract_all,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from tillhouse.model import UNKNOWN
from tillhouse.sources.warehouse import open_warehouse
from tillhouse.sources.workspace import checkpoint, checkpoint_to_parquet

# Labelled products whose id is divisible by this value are held out for evaluation.
TEST_EVERY = 5


def product_category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every product, to impute missing or `Unknown` categories.

    Trains a Naive Bayes classifier on the products with role `train`; those with role `test` are labelled but
    held out. A word counts at most once in the name and once in the description, regardless of text length.
    The model is a table with one row per word that is joined to the products, so it scales to any vocabulary.
    """
    products = checkpoint(
        open_warehouse(spark, data_dir)
        .resolved("products", "category")
        .withColumn("known_category", nullif("category", lit(UNKNOWN)))
        .select(
            "product_id",
            when(col("known_category").isNull(), "unlabelled")
            .when(col("product_id") % TEST_EVERY == 0, "test")
            .otherwise("train")
            .alias("role"),
            "known_category",
            concat(
                _tokenize_column("product_name"), _tokenize_column("description")
            ).alias("words"),
        )
    )
    output_cols = ["product_id", "role", "known_category"]
    train_df = products.filter("role = 'train'")
    class_sizes = dict(sorted(train_df.groupBy("known_category").count().collect()))
    if len(class_sizes) < 2:
        return products.select(
            *output_cols,
            lit(min(class_sizes, default=None))
            .cast("string")
            .alias("predicted_category"),
        )

    model = checkpoint_to_parquet(_select_informative_words(train_df, class_sizes))
    vocab_size, *word_totals = model.agg(
        count("*"), *(F.sum(_count_in_category(category)) for category in class_sizes)
    ).first()
    # Decimal sums are order-independent, so identical texts get identical scores.
    weights = (
        F.sum(log1p(_count_in_category(category)).cast("decimal(8, 6)"))
        for category in class_sizes
    )
    product_weights = (
        products.select("product_id", explode("words").alias("word"))
        .join(model, "word")
        .groupBy("product_id")
        .agg(count("*").alias("telling"), array(*weights).alias("weights"))
    )

    def neg_log_posterior(index: int, category: str) -> Column:
        """Return the category's unnormalised negative log posterior, with Laplace (add-one) smoothing."""
        neg_log_likelihood = (
            col("telling") * math.log((word_totals[index] or 0) + vocab_size or 1)
            - col("weights")[index]
        )
        return zeroifnull(neg_log_likelihood) - math.log(class_sizes[category])

    scores = (
        struct(neg_log_posterior(*item).alias("surprise"), lit(item[1]).alias("name"))
        for item in enumerate(class_sizes)
    )
    prediction = array_min(array(*scores))["name"].alias("predicted_category")
    return products.join(product_weights, "product_id", "left").select(
        *output_cols, prediction
    )


def _count_in_category(category: str) -> Column:
    return zeroifnull(try_element_at("uses", lit(category)))


def _tokenize_column(column: str) -> Column:
    """Return distinct words prefixed with their column name, since words in a product name are more informative."""
    words = regexp_extract_all(
        lower(coalesce(column, lit(""))), lit(r"[\p{L}\p{N}]+"), 0
    )
    return transform(
        array_distinct(words), lambda word: concat(lit(f"{column}:"), word)
    )


def _select_informative_words(
    train_df: DataFrame, class_sizes: Mapping[str, int]
) -> DataFrame:
    """Select words whose chi-square statistic is more than three standard deviations above its expected value.

    Returns each `word` with its per-category counts in `uses`. This filters out boilerplate phrases, whose
    noise Naive Bayes would otherwise count once per word.
    """
    dof = len(class_sizes) - 1
    grouped = train_df.select("known_category", explode("words").alias("word")).groupBy(
        "word", "known_category"
    )
    counts_by_category = map_from_entries(
        collect_list(struct("known_category", "count"))
    )
    word_counts = (
        grouped.count()
        .groupBy("word")
        .agg(counts_by_category.alias("uses"), F.sum("count").alias("total"))
    )
    weighted_squares = array(
        *(
            F.pow(_count_in_category(name), 2) * (sum(class_sizes.values()) / size)
            for name, size in class_sizes.items()
        )
    )
    chi_square = aggregate(weighted_squares, lit(0.0), lambda acc, x: acc + x) / col(
        "total"
    ) - col("total")
    return word_counts.filter(chi_square > dof + 3 * math.sqrt(2 * dof)).drop("total")
