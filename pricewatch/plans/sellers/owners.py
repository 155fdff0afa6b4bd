"""Resolve each seller's owner (client and representative)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from pricewatch.functions.listings import is_violation
from pricewatch.functions.nulls import is_true
from pricewatch.functions.owners import is_assigned, split_group_lenient
from pricewatch.operators.ownership import (
    fill_seller_group,
    get_latest_seller_group,
    build_ownership_periods,
)
from pricewatch.sources.tables import Tables
from pricewatch.storage.scratch import output_folder
from pricewatch.storage.versions import VersionedTable


def seller_group_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each observation's seller group and split it into client and representative.

    Uses the latest group across the seller's listings as of the snapshot date; ``group_date`` is
    when that group was recorded. Observations without a seller or a parseable date get no owner.
    """
    history = Tables(spark, data_dir).snapshots()
    snapshots = history.select("listing_id", "snapshot_date", "seller", "seller_group")
    return fill_seller_group(snapshots, history).withColumns(
        split_group_lenient("filled_group")
    )


def seller_ownership_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 table of each seller's client and representative.

    A seller's validity periods are contiguous and non-overlapping, and the latest is open-ended.
    """
    periods = build_ownership_periods(Tables(spark, data_dir).snapshots())
    table = VersionedTable(spark, f"{output_folder(spark, out_dir)}/seller_ownership")
    return table.publish(periods.withColumns(split_group_lenient()))


def unassigned_seller_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sellers whose violations are dropped from the daily reports for lack of a valid owner.

    Includes each seller's latest valid group to help correct the feed. Observations with a null
    seller are aggregated into one row.
    """
    snapshots = Tables(spark, data_dir).dated_snapshots()
    backlog = (
        snapshots.filter(is_violation() & ~is_true(is_assigned()))
        .groupBy("seller")
        .agg(
            count("*").alias("hidden_rows"),
            count_distinct("listing_id").alias("hidden_listings"),
            F.min("snapshot_date").alias("first_day"),
            F.max("snapshot_date").alias("last_day"),
        )
    )
    latest_groups = get_latest_seller_group(snapshots.filter(is_assigned()))
    latest_groups = latest_groups.selectExpr(
        "seller", "latest_group AS last_usable_group"
    )
    return backlog.join(latest_groups, "seller", "left")
