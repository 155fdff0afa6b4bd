"""Daily completeness and data quality metrics for the feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from pricewatch.functions.dates import parse_day_first
from pricewatch.functions.nulls import all_not_null, zero_if_null
from pricewatch.operators.evaluation import small_tasks
from pricewatch.operators.feed_health import feed_status
from pricewatch.operators.joins import join_lookup
from pricewatch.sources.tables import Tables
from pricewatch.storage.scratch import materialize

# Maps each metric name to the SQL predicate that matches failing rows.
_QUALITY_CHECKS = {
    "null_ids": "listing_id IS NULL",
    "null_sellers": "seller IS NULL",
    "null_groups": "seller_group IS NULL",
    "unpriced_rows": "price IS NULL OR suggested_price IS NULL",
    "sign_conflicts": "(price < suggested_price) != (price_diff < 0)",
}


def feed_outage_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when the feed was ``missing`` or ``thin`` (low volume versus the prior week)."""
    return feed_status(Tables(spark, data_dir).snapshots())


def snapshot_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data quality issues that distort streaks and reports, per snapshot date.

    Covers duplicates, nulls, price differences whose sign contradicts the prices, listings with
    multiple prices and sellers with multiple owners. Rows with an unparseable date are grouped
    under a null date.
    """
    tables = Tables(spark, data_dir)
    raw_snapshots = tables.read("listing_snapshots")
    snapshots = tables.snapshots()

    def count_rows_where(condition: str) -> Column:
        return F.sum(when(expr(condition), col("copies")).otherwise(0))

    profile = (
        raw_snapshots.groupBy(raw_snapshots.columns)
        .agg(count("*").alias("copies"))
        .groupBy(parse_day_first("snapshot_date").alias("snapshot_date"))
        .agg(
            F.sum("copies").alias("row_count"),
            (F.sum("copies") - count("*")).alias("repeated_rows"),
            *(
                count_rows_where(condition).alias(metric)
                for metric, condition in _QUALITY_CHECKS.items()
            ),
        )
    )
    conflict_checks = {
        "conflicting_listings": ("listing_id", "price"),
        "conflicting_sellers": ("seller", "seller_group"),
    }
    for name, (key_col, value_col) in conflict_checks.items():
        counts = _count_conflicts_by_day(
            snapshots, key_col, value_col
        ).withColumnRenamed("count", name)
        profile = join_lookup(profile, counts, ["snapshot_date"]).withColumn(
            name, zero_if_null(name)
        )
    with small_tasks(raw_snapshots):
        return materialize(profile)


def _count_conflicts_by_day(
    snapshots: DataFrame, key_col: str, value_col: str
) -> DataFrame:
    """Count the keys with more than one distinct value on each day."""
    return (
        snapshots.filter(all_not_null(key_col, value_col))
        .groupBy(key_col, "snapshot_date")
        .agg((F.min(value_col) != F.max(value_col)).alias("differs"))
        .filter("differs")
        .groupBy("snapshot_date")
        .count()
    )
