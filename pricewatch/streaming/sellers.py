"""Maintain seller metrics and ownership from observations that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from pricewatch.functions.amounts import sum_money
from pricewatch.functions.dates import week_start
from pricewatch.functions.listings import shortfall, is_violation
from pricewatch.functions.nulls import all_not_null
from pricewatch.operators.ownership import latest_observation_agg
from pricewatch.sources.tables import Tables
from pricewatch.storage.scratch import output_folder
from pricewatch.streaming.runner import (
    DEFAULT_TRIGGER,
    TriggerConfig,
    upsert_streaming_aggregate,
    stream_observations,
)


def stream_weekly_seller_violations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain weekly violation metrics per seller. Late rows count toward their event-time week."""
    observations = stream_observations(
        Tables(spark, data_dir), "listing_snapshots", pace, "seller"
    )
    weekly_metrics = observations.groupBy(
        "seller", week_start().alias("week_start")
    ).agg(
        count("*").alias("row_count"),
        count_if(is_violation()).alias("violating_rows"),
        sum_money(shortfall()).alias("shortfall"),
        F.min(when(is_violation(), col("price_diff"))).alias("worst_diff"),
    )
    job_dir = f"{output_folder(spark, out_dir)}/weekly_seller_violations"
    return upsert_streaming_aggregate(
        weekly_metrics, ["seller", "week_start"], job_dir, pace
    )


def stream_seller_directory(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain a table of each seller's owner on its latest date and its last known owner.

    The two differ when no owner is recorded on the latest date. A late-arriving older row never
    overwrites a more recent owner.
    """
    observations = stream_observations(
        Tables(spark, data_dir), "listing_snapshots", pace, "seller"
    )
    sellers = observations.groupBy("seller").agg(
        F.min("snapshot_date").alias("first_seen_date"),
        latest_observation_agg().alias("newest"),
        latest_observation_agg(where=all_not_null("seller_group")).alias("owned"),
    )
    seller_directory = sellers.selectExpr(
        "seller",
        "first_seen_date",
        "newest.snapshot_date AS last_seen_date",
        "newest.seller_group AS newest_group",
        "owned.snapshot_date AS known_date",
        "owned.seller_group AS known_group",
    )
    job_dir = f"{output_folder(spark, out_dir)}/seller_directory"
    return upsert_streaming_aggregate(seller_directory, ["seller"], job_dir, pace)
