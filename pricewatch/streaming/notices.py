"""Detect restricted listings that a client still has active after a notice deadline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_sub, explode, greatest, lit

from pricewatch.functions.nulls import all_not_null
from pricewatch.functions.owners import client_name, is_assigned
from pricewatch.operators.evaluation import cached
from pricewatch.operators.notices import get_sent_notices
from pricewatch.settings import NOTICE_DEADLINE_DAYS
from pricewatch.sources.tables import Tables
from pricewatch.storage.distinct import DeduplicatedTable
from pricewatch.storage.folders import make_folder
from pricewatch.storage.parquet import save_table
from pricewatch.storage.scratch import output_folder
from pricewatch.streaming.runner import (
    DEFAULT_TRIGGER,
    TriggerConfig,
    run_stream,
    stream_observations,
    stream_table,
)

# Check both the deadline date and the day after, because the feed skips some days.
_FOLLOWUP_DAY_OFFSETS = [NOTICE_DEADLINE_DAYS, NOTICE_DEADLINE_DAYS + 1]

_FOLLOWUP_SCHEMA = "client string, notice_day date, listing_id string, snapshot_date date, days_after int"


def stream_notice_followups(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Join sent notices to the client's restricted listings observed two or three days later.

    Either side may arrive first and arbitrarily late, so no watermark could safely evict the state
    of a stream-stream join. Instead, both sides are stored partitioned by date, and each batch is
    joined only with the partitions it affects.
    """
    tables = Tables(spark, data_dir)
    followup_checks = (
        get_sent_notices(stream_table(tables, "notice_log", pace))
        .withColumn("days_after", explode(lit(_FOLLOWUP_DAY_OFFSETS)))
        .selectExpr(
            "client", "date_add(notice_day, days_after) AS snapshot_date", "days_after"
        )
    )
    observations = (
        stream_observations(tables, "restricted_snapshots", pace, "listing_id")
        .filter(is_assigned())
        .select(client_name().alias("client"), "snapshot_date", "listing_id")
    )
    events = followup_checks.unionByName(observations, allowMissingColumns=True)

    job_dir = f"{output_folder(spark, out_dir)}/notice_followups"
    event_table = DeduplicatedTable(spark, f"{job_dir}/seen", events.schema)
    make_folder(spark, f"{job_dir}/table")

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            days = event_table.append_new(batch_df, batch_id)
        matches = _get_new_matches(event_table.read_days(days), batch_id)
        save_table(matches, f"{job_dir}/table/batch_id={batch_id}")

    run_stream(events, job_dir, pace, join_batch)
    return (
        spark.read.schema(_FOLLOWUP_SCHEMA).parquet(f"{job_dir}/table").drop("batch_id")
    )


def _get_new_matches(events: DataFrame, batch_id: int) -> DataFrame:
    """Return matches whose later side arrived in this batch, so each is emitted exactly once."""
    join_keys = ["client", "snapshot_date"]
    followup_checks = events.filter(all_not_null("days_after")).selectExpr(
        *join_keys, "days_after", "batch_id AS notice_batch_id"
    )
    return (
        events.filter(all_not_null("listing_id"))
        .drop("days_after")
        .join(followup_checks, join_keys)
        .filter(greatest("batch_id", "notice_batch_id") == batch_id)
        .withColumn("notice_day", date_sub("snapshot_date", "days_after"))
        .select("client", "notice_day", "listing_id", "snapshot_date", "days_after")
    )
