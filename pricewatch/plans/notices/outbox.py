"""Build notices for the client reports in the attachment folder. Nothing is sent."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, lower, to_date

from pricewatch.functions.dates import run_date
from pricewatch.functions.notices import last_path_part
from pricewatch.functions.nulls import zero_if_null
from pricewatch.operators.notices import (
    DEFAULT_NOTICE_CONFIG,
    Wording,
    match_attachments,
    build_notification_outbox,
    build_report_manifest,
)
from pricewatch.settings import RUN_DATE
from pricewatch.sinks.outbox import write_outbox
from pricewatch.sources.tables import Tables
from pricewatch.storage.parquet import date_partition_path, save_table
from pricewatch.storage.scratch import output_folder


def report_manifest_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stored reports with the client and representative from their first section headers.

    A name is null if a manual edit moved or removed its header from the expected row.
    """
    return build_report_manifest(Tables(spark, data_dir).read("report_cells"))


def notice_outbox(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date | None = RUN_DATE,
    wording: Wording = DEFAULT_NOTICE_CONFIG,
) -> DataFrame:
    """Build one notice per recipient, addressed to the client named in its report.

    If a report is missing or has no client name, its recipient is listed with that reason and does
    not block the others.
    """
    as_of = run_date(as_of)
    recipients = Tables(spark, data_dir).recipients()
    outbox = build_notification_outbox(
        recipients, report_manifest_scan(spark, data_dir), as_of, wording
    )
    return write_outbox(outbox, f"{output_folder(spark, out_dir)}/outbox", as_of)


def notice_resend_queue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date | None = RUN_DATE,
) -> DataFrame:
    """Queue the ready notices not yet sent on ``as_of``, to resume an interrupted run."""
    as_of = run_date(as_of)
    tables = Tables(spark, data_dir)
    matched = match_attachments(
        tables.recipients(), report_manifest_scan(spark, data_dir)
    )
    attempts = (
        tables.read("notice_log")
        .filter(to_date("sent_at") == as_of)
        .groupBy("address")
        .agg(
            count_distinct("notice_id").alias("attempt_count"),
            F.max("sent_at").alias("last_attempt_at"),
            bool_or(col("outcome") == "sent").alias("sent"),
        )
    )
    queue = (
        matched.join(attempts, "address", "left")
        .filter("status = 'ready' AND sent IS NOT TRUE")
        .select(
            "address",
            "client",
            "attachment_name",
            zero_if_null("attempt_count"),
            "last_attempt_at",
        )
    )
    return save_table(
        queue,
        date_partition_path(f"{output_folder(spark, out_dir)}/resend_queue", as_of),
    )


def unclaimed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored reports with no matching recipient, whose clients would never be notified.

    Recipients whose attachment name differs from the file name only by case are counted as near
    matches, and one of their addresses is included as a sample.
    """
    recipients = (
        Tables(spark, data_dir).recipients().withColumn("file_name", last_path_part())
    )
    lower_name = lower("file_name").alias("lower_name")
    near_matches = recipients.groupBy(lower_name).agg(
        count("*").alias("near_recipients"), F.min("address").alias("near_address")
    )
    return (
        report_manifest_scan(spark, data_dir)
        .join(recipients.select("file_name").distinct(), "file_name", "left_anti")
        .select("file_name", "data_rows", lower_name)
        .join(near_matches, "lower_name", "left")
        .select(
            "file_name", "data_rows", zero_if_null("near_recipients"), "near_address"
        )
    )
