"""Daily completeness checks for the snapshot feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    date_sub,
    explode,
    expr,
    lead,
    percentile,
    sequence,
    when,
)

from pricewatch.functions.nulls import all_not_null

_BASELINE_DAYS = 7


def feed_status(snapshots: DataFrame) -> DataFrame:
    """Return the listing count and feed ``status`` for every calendar day in the history.

    A day is ``missing`` if it has no listings, and ``thin`` if its count is below half of
    ``usual_count``, the median of the previous seven days.
    """
    daily_counts = (
        snapshots.filter(all_not_null("snapshot_date"))
        .groupBy(col("snapshot_date").alias("feed_day"))
        .agg(count_distinct("listing_id").alias("listings"))
    )
    # Unpartitioned windows are safe here because there is only one row per calendar day.
    day_before_next = date_sub(lead("feed_day").over(Window.orderBy("feed_day")), 1)
    calendar = (
        daily_counts.withColumn("until", coalesce(day_before_next, "feed_day"))
        .withColumn("snapshot_date", explode(sequence("feed_day", "until")))
        .selectExpr(
            "snapshot_date",
            "IF(snapshot_date = feed_day, listings, 0) AS listing_count",
        )
    )
    baseline_window = Window.orderBy("snapshot_date").rowsBetween(-_BASELINE_DAYS, -1)
    status = (
        when(expr("listing_count = 0"), "missing")
        .when(expr("2 * listing_count < usual_count"), "thin")
        .otherwise("ok")
    )
    baseline_count = percentile("listing_count", 0.5).over(baseline_window)
    return calendar.withColumn("usual_count", baseline_count).withColumn(
        "status", status
    )
