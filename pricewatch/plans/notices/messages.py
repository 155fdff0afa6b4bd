"""Export notices as email messages for a mail service to deliver. Nothing is sent."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    format_string,
    regexp_extract,
    regexp_replace,
    when,
)

from pricewatch.functions.dates import run_date
from pricewatch.functions.mime import mime_message
from pricewatch.operators.joins import join_lookup, broadcast_if_small
from pricewatch.operators.notices import (
    DEFAULT_NOTICE_CONFIG,
    Wording,
    build_notification_outbox,
    build_report_manifest,
)
from pricewatch.operators.sheets import CLIENT_ROW
from pricewatch.plans.reports.daily import restricted_rows
from pricewatch.settings import RESTRICTED_REPORT_TITLE, RUN_DATE
from pricewatch.sinks.outbox import write_outbox
from pricewatch.sinks.reports import ROWS_PER_FILE
from pricewatch.sinks.workbooks import client_workbooks, workbook_name
from pricewatch.sources.tables import Tables
from pricewatch.sources.workbooks import read_report_sheet_cells, scan_workbook_files
from pricewatch.storage.scratch import materialize, output_folder

_PART_SUFFIX = r" \((\d{1,9})\)\.xlsx\z"
_OUTPUT_COLUMNS = [
    "address",
    "status",
    "client",
    "sender",
    "envelope",
    "attachment_name",
    "part",
    "parts",
]


def notice_message_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date | None = RUN_DATE,
    wording: Wording = DEFAULT_NOTICE_CONFIG,
    attachment_folder: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
    title: str = RESTRICTED_REPORT_TITLE,
) -> DataFrame:
    """Export each recipient's notice as MIME messages with the client's full report attached.

    If ``attachment_folder`` is set, workbooks are read from it and the client is parsed from each
    file. Otherwise they are rendered for ``as_of``. A multi-part report produces one message per
    workbook, with ``part`` and ``parts`` in the subject. A skipped recipient gets one row with a
    null ``message`` and the reason in ``status``.
    """
    as_of = run_date(as_of)
    tables = Tables(spark, data_dir)
    if attachment_folder:
        files = scan_workbook_files(spark, attachment_folder)
        parts = _parse_report_parts(files)
    else:
        restricted = restricted_rows(tables, as_of)
        files, manifest = client_workbooks(restricted, as_of, rows_per_file, title)
        name_columns = {
            "report_name": workbook_name("report_key"),
            "file_name": workbook_name(),
        }
        parts = manifest.withColumns(name_columns)
    notices = materialize(
        _build_notices_per_part(tables.recipients(), parts, as_of, wording)
    )

    # Broadcast the notices when they are small enough, to avoid shuffling the workbooks.
    ready = broadcast_if_small(notices.filter("status = 'ready'"))
    with_attachments = join_lookup(
        files.toDF("attachment_name", "bytes"), ready, ["attachment_name"], "inner"
    )
    composed = with_attachments.select(
        *_OUTPUT_COLUMNS, mime_message("bytes").alias("message")
    )
    skipped = notices.filter("status != 'ready'").select(_OUTPUT_COLUMNS)
    messages = composed.unionByName(skipped, allowMissingColumns=True)
    return write_outbox(messages, f"{output_folder(spark, out_dir)}/messages", as_of)


def _parse_report_parts(files: DataFrame) -> DataFrame:
    """Map workbook files to report names and part numbers.

    Every file is part 1 of its own report. ``A (2).xlsx`` is also part 2 of ``A.xlsx`` if both
    belong to the same client.
    """
    manifest = materialize(
        build_report_manifest(read_report_sheet_cells(files, last_row=CLIENT_ROW))
    )
    first_parts = manifest.selectExpr(
        "file_name AS report_name", "client", "file_name", "1L AS part"
    )
    extra_parts = manifest.filter(col("file_name").rlike(_PART_SUFFIX)).select(
        regexp_replace("file_name", _PART_SUFFIX, ".xlsx").alias("report_name"),
        "client",
        "file_name",
        regexp_extract("file_name", _PART_SUFFIX, 1).try_cast("long").alias("part"),
    )
    return first_parts.union(
        extra_parts.filter("part > 1").join(
            first_parts, first_parts.columns[:2], "left_semi"
        )
    )


def _build_notices_per_part(
    recipients: DataFrame, parts: DataFrame, as_of: date, wording: Wording
) -> DataFrame:
    """Build the outbox, expanding each ready notice to one row per report part.

    ``parts`` maps each ``file_name`` to the ``report_name`` that recipients reference.
    """
    reports = parts.filter("part = 1").selectExpr("report_name AS file_name", "client")
    part_count = count("*").over(Window.partitionBy("report_name")).alias("parts")
    files = parts.select(
        col("report_name").alias("attachment_name"), "file_name", "part", part_count
    )
    outbox = build_notification_outbox(recipients, reports, as_of, wording)
    subject_suffix = when(
        col("parts") > 1, format_string("[%d of %d]", "part", "parts")
    )
    return join_lookup(
        outbox, files, ["attachment_name"], where=col("status") == "ready"
    ).withColumns(
        {
            "attachment_name": coalesce("file_name", "attachment_name"),
            "subject": concat_ws(" ", "subject", subject_suffix),
        }
    )
