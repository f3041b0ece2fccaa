"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count_distinct,
    datediff,
    greatest,
    lit,
    log1p,
    struct,
    zeroifnull,
)

from tillhouse.reports.star import get_purchases
from tillhouse.sources.warehouse import open_warehouse
from tillhouse.sources.workspace import checkpoint

FEATURES = ("recency_days", "purchase_days", "revenue")


def customer_segments(
    spark: SparkSession, data_dir: str, segments: int = 6
) -> DataFrame:
    """Return the recency, purchase days, revenue and k-means segment of each customer with a purchase.

    Features are log-transformed and standardised so that a few outliers don't dominate the clusters.
    Segments are numbered from 0 in ascending order of centroid revenue.
    """
    warehouse = open_warehouse(spark, data_dir)
    customer_stats = checkpoint(
        get_purchases(warehouse)
        .groupBy("customer_id")
        .agg(
            F.max("full_date").alias("last_date"),
            count_distinct("full_date").alias("purchase_days"),
            zeroifnull(F.sum("total_price")).alias("revenue"),
        )
        .join(warehouse["customers"], "customer_id", "left_semi")
    )
    # MLlib fails if k exceeds the number of distinct points.
    point = struct("last_date", "purchase_days", greatest("revenue", lit(0)))
    latest_date, num_distinct_points = customer_stats.agg(
        F.max("last_date"), count_distinct(point)
    ).first()
    segments = min(segments, num_distinct_points)
    rfm = customer_stats.withColumn(
        "recency_days", datediff(lit(latest_date), "last_date")
    )
    if segments < 2:
        return rfm.select("customer_id", *FEATURES, lit(0).alias("segment"))

    log_features = array(*(log1p(greatest(feature, lit(0))) for feature in FEATURES))
    vectors = rfm.withColumn("logarithms", array_to_vector(log_features))
    scaled = (
        StandardScaler(inputCol="logarithms", outputCol="features", withMean=True)
        .fit(vectors)
        .transform(vectors)
    )
    model = KMeans(k=segments, initSteps=segments, seed=1, maxIter=50, tol=0.01).fit(
        scaled
    )

    centroid_revenues = [
        centroid[FEATURES.index("revenue")] for centroid in model.clusterCenters()
    ]
    clusters_by_revenue = sorted(
        range(len(centroid_revenues)), key=centroid_revenues.__getitem__
    )
    segment = array_position(lit(clusters_by_revenue), col("prediction")) - 1
    return model.transform(scaled).select(
        "customer_id", *FEATURES, segment.cast("int").alias("segment")
    )
