"""Streaming violation state per listing, with support for late and out-of-order observations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, inline, sort_array, struct, when
from pyspark.sql.types import StructType

from pricewatch.functions.listings import severity_band
from pricewatch.operators.evaluation import cached
from pricewatch.operators.streaks import LISTING_DAY_KEYS, listing_days
from pricewatch.sources.tables import Tables
from pricewatch.storage.scratch import output_folder
from pricewatch.storage.versions import KeyedTable
from pricewatch.streaming.runner import (
    DEFAULT_TRIGGER,
    TriggerConfig,
    run_stream,
    stream_observations,
)

# ``open_days`` holds a listing's daily counts from its last compliant day onward. A late compliant
# row can reset the streak on any of these days; rows for earlier days no longer affect the state.
_STREAM_STATE_SCHEMA = """
    listing_id string,
    last_seen_date date,
    first_violation_date date,
    violation_days bigint,
    severity string,
    open_days array<struct<snapshot_date date, violating_rows bigint, compliant_rows bigint>>
"""
_COUNT_COLUMNS = ["violating_rows", "compliant_rows"]


def stream_violation_state(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain each listing's current violation streak and severity, including late-arriving rows.

    Each micro-batch is aggregated by listing and day, then merged with the stored state of only
    the affected listings. ``violation_days`` is 0 for a listing that is not in violation.
    """
    job_dir = f"{output_folder(spark, out_dir)}/live_violation_state"
    state_table = KeyedTable(
        spark,
        f"{job_dir}/table",
        StructType.fromDDL(_STREAM_STATE_SCHEMA),
        ["listing_id"],
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            listing_days(batch_df).select(*LISTING_DAY_KEYS, *_COUNT_COLUMNS)
        ) as new_counts_df:
            state_df = state_table.read(keys_of=new_counts_df)
            daily_counts_df = new_counts_df.unionByName(
                state_df.select("listing_id", inline("open_days"))
            )
            state_table.upsert(_aggregate_state(daily_counts_df), batch_id)

    snapshots_df = stream_observations(
        Tables(spark, data_dir), "listing_snapshots", trigger, "listing_id"
    )
    prices_df = snapshots_df.select(
        *LISTING_DAY_KEYS, "product", "price", "suggested_price", "price_diff"
    )
    run_stream(prices_df, job_dir, trigger, upsert_batch)
    return state_table.read().drop("open_days")


def _aggregate_state(daily_counts_df: DataFrame) -> DataFrame:
    """Aggregate daily counts (at most two rows per listing and day) into one state row per listing."""
    snapshot_date = col("snapshot_date")
    compliant_date = when(col("compliant_rows") > 0, snapshot_date)
    reset_day = F.max(compliant_date).over(Window.partitionBy("listing_id"))
    open_days_df = (
        daily_counts_df.withColumn("reset_day", reset_day)
        .filter("reset_day IS NULL OR snapshot_date >= reset_day")
        .groupBy(LISTING_DAY_KEYS)
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
    )
    state_df = open_days_df.groupBy("listing_id").agg(
        F.max(snapshot_date).alias("last_seen_date"),
        F.min(when(col("violating_rows") > 0, snapshot_date)).alias(
            "first_violation_date"
        ),
        F.sum("violating_rows").alias("violation_days"),
        sort_array(collect_list(struct(snapshot_date, *_COUNT_COLUMNS))).alias(
            "open_days"
        ),
    )
    return state_df.withColumn("severity", severity_band()["severity"])
