"""Forecast the number of violating listings per product for the next week."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    explode,
    expr,
    greatest,
    lit,
    weekday,
    when,
    zeroifnull,
)

from pricewatch.functions.dates import date_literals
from pricewatch.models.linear import fit_ridge_regression
from pricewatch.operators.evaluation import repartition_by_keys
from pricewatch.operators.feed_health import feed_status
from pricewatch.operators.filters import distinct_days, keep_violations
from pricewatch.sources.tables import Tables
from pricewatch.storage.scratch import materialize

FORECAST_FROM = date(2025, 3, 8)
HORIZON_DAYS = 7

# Rolling average features and their window sizes in days.
_LEVELS = {"last_day": 1, "last_days": 3, "last_week": 7, "last_month": 28}
_FEATURES = [*_LEVELS, "origin_weekday_lift", "weekday_lift", "fading_surprise"]

# The earliest days are not used as training origins: too little history for weekly seasonality.
WARM_UP_DAYS = 21


def violation_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    forecast_from: date = FORECAST_FROM,
    warm_up_days: int = WARM_UP_DAYS,
) -> DataFrame:
    """Forecast daily violating listing counts per product for the week from ``forecast_from``.

    A single regression across all products uses rolling averages and per-product weekly
    seasonality. It is trained only on earlier days with a complete feed, excluding the first
    ``warm_up_days`` of them as forecast origins. Without training data, the forecast falls back to
    the last week's average. ``actual`` is included for evaluation.
    """
    tables = Tables(spark, data_dir)
    is_past = col("snapshot_date") < forecast_from
    volumes = materialize(
        keep_violations(tables.dated_snapshots("listing_id", "product_code"))
        .groupBy("product_code", "snapshot_date")
        .agg(count_distinct("listing_id").alias("actual"))
    )
    daily_status = feed_status(tables.snapshots().filter(is_past))
    complete_days = distinct_days(daily_status.filter("status = 'ok'"))
    forecast_days = [
        forecast_from + timedelta(days=offset) for offset in range(HORIZON_DAYS)
    ]
    calendar = f"array({date_literals(complete_days + forecast_days)})"
    series = (
        volumes.filter(is_past)
        .select("product_code")
        .distinct()
        .selectExpr("product_code", f"posexplode({calendar}) AS (step, snapshot_date)")
        .join(volumes, ["product_code", "snapshot_date"], "left")
        .fillna({"actual": 0})
        .withColumn("volume", when(is_past, col("actual")))
    )
    examples = _join_forecast_targets(materialize(_with_recent_levels(series)))

    after_warm_up = col("origin") >= warm_up_days
    prediction = fit_ridge_regression(
        examples.filter(is_past & after_warm_up), _FEATURES, "actual", penalty=0.001
    )
    forecast = greatest(
        col("last_week") if prediction is None else prediction, lit(0.0)
    )
    return examples.filter(col("origin") == len(complete_days) - 1).select(
        "product_code",
        col("snapshot_date").alias("forecast_day"),
        "actual",
        forecast.alias("forecast"),
    )


def _with_recent_levels(series: DataFrame) -> DataFrame:
    """Add the day-of-week effect (``weekday_lift``) and seasonally adjusted rolling averages."""
    product_window = Window.partitionBy("product_code").orderBy("step")
    weekday_window = Window.partitionBy(
        "product_code", weekday("snapshot_date")
    ).orderBy("step")

    def rolling_avg(expression: str, days: int) -> Column:
        return avg(expr(expression)).over(product_window.rowsBetween(1 - days, 0))

    lift = avg("above_week").over(
        weekday_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    levels = {
        name: rolling_avg("volume - weekday_lift", days)
        for name, days in _LEVELS.items()
    }
    return (
        repartition_by_keys(series, "product_code")
        .withColumn("above_week", col("volume") - rolling_avg("volume", 7))
        .withColumn("weekday_lift", zeroifnull(lift))
        .withColumns(levels)
    )


def _join_forecast_targets(series: DataFrame) -> DataFrame:
    """Join the features at each forecast ``origin`` to the usable days within its horizon."""
    origins = series.selectExpr(
        "product_code",
        "step AS origin",
        "weekday_lift AS origin_weekday_lift",
        *_LEVELS,
    )
    targets = series.select(
        "product_code", "step", "snapshot_date", "actual", "weekday_lift"
    )
    target_steps = expr(f"sequence(origin + 1, origin + {HORIZON_DAYS})")
    return (
        origins.withColumn("step", explode(target_steps))
        .join(targets, ["product_code", "step"])
        .withColumn("fading_surprise", expr("(last_day - last_week) / (step - origin)"))
    )
