"""Build outgoing notices from stored client reports and their recipients."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, regexp_replace, to_date, when

from pricewatch.functions.labels import client_from_label, representative_from_label
from pricewatch.functions.notices import attachment_name, build_envelope, render_notice
from pricewatch.functions.nulls import all_not_null
from pricewatch.operators.joins import join_lookup
from pricewatch.operators.sheets import CLIENT_ROW, FIRST_DATA_ROW, REPRESENTATIVE_ROW
from pricewatch.settings import NOTICE_SENDER, NOTICE_SUBJECT, NOTICE_TEMPLATE

OUTBOX_COLUMNS = [
    "address",
    "status",
    "client",
    "sender",
    "subject",
    "body",
    "cc_header",
    "envelope",
    "attachment_path",
    "attachment_name",
]


@dataclass(frozen=True)
class Wording:
    """Settings shared by all notices in a run; ``{0}`` is the template's client placeholder."""

    sender: str = NOTICE_SENDER
    subject: str = NOTICE_SUBJECT
    template: str = NOTICE_TEMPLATE


DEFAULT_NOTICE_CONFIG = Wording()


def build_report_manifest(cells_df: DataFrame) -> DataFrame:
    """Build one manifest row per stored report from the first column of its sheet."""

    def get_cell_text(row_no: int) -> Column:
        return F.max(when(col("row_no") == row_no, col("cell_text")))

    return cells_df.groupBy("file_name").agg(
        regexp_replace("file_name", r"\.[^.]*\z", "").alias("report_key"),
        client_from_label(get_cell_text(CLIENT_ROW)).alias("client"),
        representative_from_label(get_cell_text(REPRESENTATIVE_ROW)).alias(
            "representative"
        ),
        count_if(col("row_no") >= FIRST_DATA_ROW).alias("data_rows"),
    )


def lookup_report_client(recipients_df: DataFrame, manifest_df: DataFrame) -> DataFrame:
    """Add ``attachment_name``, ``has_report`` and the report's ``client`` to each recipient."""
    reports_df = manifest_df.select(
        col("file_name").alias("attachment_name"),
        lit(True).alias("has_report"),
        "client",
    )
    keyed_df = recipients_df.withColumn("attachment_name", attachment_name())
    return join_lookup(keyed_df, reports_df, ["attachment_name"]).fillna(
        {"has_report": False}
    )


def match_attachments(recipients_df: DataFrame, manifest_df: DataFrame) -> DataFrame:
    """Assign each recipient a ``status``: ``ready``, ``missing_client`` or ``missing_report``."""
    status = (
        when(~col("has_report"), "missing_report")
        .when(all_not_null("client"), "ready")
        .otherwise("missing_client")
    )
    return lookup_report_client(recipients_df, manifest_df).withColumn("status", status)


def build_notification_outbox(
    recipients_df: DataFrame,
    manifest_df: DataFrame,
    as_of: date,
    config: Wording,
    *extra_cols: str
) -> DataFrame:
    """Build one notice per recipient, passing through the recipient's ``extra_cols``.

    A notice that cannot be sent has no body, and its status gives the reason.
    """
    notice_cols = {
        "sender": lit(config.sender),
        **render_notice(config.template, config.subject, "client", as_of),
        **build_envelope(),
    }
    return (
        match_attachments(recipients_df, manifest_df)
        .withColumns(notice_cols)
        .select(*OUTBOX_COLUMNS, *extra_cols)
    )


def get_sent_notices(log_df: DataFrame) -> DataFrame:
    """Return ``client`` and ``notice_day`` for every successful send; may contain duplicates."""
    sent_df = log_df.filter("outcome = 'sent' AND client IS NOT NULL")
    return sent_df.select("client", to_date("sent_at").alias("notice_day"))
