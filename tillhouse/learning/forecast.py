"""Seasonal forecasting of daily sales counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, try_divide, unix_date, zeroifnull

from tillhouse.operators.frames import empty_frame
from tillhouse.reports.star import get_purchases
from tillhouse.sources.warehouse import open_warehouse
from tillhouse.sources.workspace import checkpoint

HORIZON_DAYS = 28
# A category's share of total sales changes slowly, so it uses a longer lookback window than the level.
SHARE_DAYS = 364

_SCHEMA = "category string, sale_date date, actual_rows bigint, baseline_rows double, forecast_rows double"


def category_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily purchases per category for the latest 28 days, using only earlier data.

    The output also includes the actual count and a baseline, the daily mean of the preceding 28 days. The forecast
    is top-down: it predicts total sales, where patterns are clearest, and scales them by each category's share.
    """
    warehouse = open_warehouse(spark, data_dir)
    daily_sales = checkpoint(
        warehouse.follow_through(get_purchases(warehouse), "products", "category")
        .filter("category IS NOT NULL")
        .groupBy("category", col("full_date").alias("sale_date"))
        .agg(count("*").alias("actual_rows"))
    )
    first_day, last_day = daily_sales.agg(
        unix_date(F.min("sale_date")), unix_date(F.max("sale_date"))
    ).first()
    if last_day is None or last_day - first_day < HORIZON_DAYS:
        return empty_frame(spark, _SCHEMA)

    # `age` counts days before the cutoff: 0 for the last training day, negative for held-out days.
    cutoff = f"date_from_unix_date({last_day - HORIZON_DAYS})"
    history = daily_sales.withColumn(
        "age", expr(f"datediff({cutoff}, sale_date)")
    ).filter("age >= 0")
    lookback_sales = expr(f"sum(if(age < {SHARE_DAYS}, actual_rows, 0))")
    category_stats = history.groupBy("category").agg(
        expr(
            f"sum(if(age < {HORIZON_DAYS}, actual_rows, 0)) / {HORIZON_DAYS} AS baseline_rows"
        ),
        lookback_sales.alias("own_rows"),
    )
    category_share = zeroifnull(
        try_divide("own_rows", history.select(lookback_sales).scalar())
    )
    total_forecast = _overall_forecast(
        history, cutoff, known_days=last_day - HORIZON_DAYS - first_day + 1
    )
    return (
        category_stats.withColumn(
            "sale_date",
            expr(f"explode(sequence({cutoff} + 1, {cutoff} + {HORIZON_DAYS}))"),
        )
        .join(total_forecast, "sale_date")
        .join(daily_sales, ["category", "sale_date"], "left")
        .select(
            "category",
            "sale_date",
            zeroifnull("actual_rows").alias("actual_rows"),
            "baseline_rows",
            (col("all_rows") * category_share).alias("forecast_rows"),
        )
    )


def _overall_forecast(history: DataFrame, cutoff: str, known_days: int) -> DataFrame:
    """Forecast total sales (`all_rows`) for each horizon day as recent level * weekday factor * seasonal factor.

    The seasonal factor compares the week around the forecast date with the weeks before the cutoff date, across
    all prior years. Both factors use add-one smoothing, so they tend to 1 when history is sparse.
    """
    level_days = min(known_days, HORIZON_DAYS)
    # Pair each historical day with every horizon day, shifting the cutoff and horizon back by `years` years.
    day_pairs = (
        history.groupBy("sale_date", "age")
        .agg(F.sum("actual_rows").alias("rows"))
        .selectExpr(
            "*",
            "int(round(age / 365.25)) AS years",
            f"explode(sequence(1, {HORIZON_DAYS})) AS ahead",
        )
        .withColumn(
            "then", expr(f"datediff({cutoff}, add_months({cutoff}, -12 * years))")
        )
        .withColumn(
            "comparable", expr(f"years > 0 AND then + {HORIZON_DAYS} <= {known_days}")
        )
    )
    horizon_stats = day_pairs.groupBy("ahead").agg(
        expr(f"sum(if(age < {level_days}, rows, 0)) / {level_days} AS level"),
        expr("sum(if((age + ahead) % 7 = 0, rows, 0)) AS on_weekday"),
        expr(f"sum(rows) / {known_days} AS daily_mean"),
        expr(
            "sum(if(comparable AND abs(then - ahead - age) <= 3, rows, 0)) AS in_same_week"
        ),
        expr(
            f"sum(if(comparable AND age - then BETWEEN 0 AND {HORIZON_DAYS - 1}, rows, 0)) AS in_weeks_before"
        ),
    )
    weekday_count = f"(({known_days} + 6 - pmod(-ahead, 7)) DIV 7)"
    weekday_factor = f"(on_weekday + 1) / (daily_mean * {weekday_count} + 1)"
    seasonal_factor = f"(in_same_week + 1) / (in_weeks_before * 7 / {HORIZON_DAYS} + 1)"
    return horizon_stats.selectExpr(
        f"{cutoff} + ahead AS sale_date",
        f"level * {weekday_factor} * {seasonal_factor} AS all_rows",
    )
