"""Daily reports: the price summary for sales and the restricted listings per client."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pricewatch.functions.dates import run_date
from pricewatch.operators.sheets import layout_report_rows, build_sheet_rows
from pricewatch.operators.summaries import (
    build_daily_summary,
    build_restricted_client_rows,
)
from pricewatch.settings import (
    DEFAULT_PRODUCT_PREFIXES,
    PRICE_REPORT_TITLE,
    RESTRICTED_REPORT_TITLE,
    RUN_DATE,
    ProductMarks,
)
from pricewatch.sinks.reports import (
    write_client_reports,
    write_sheets,
    write_summary_report,
)
from pricewatch.sources.tables import Tables
from pricewatch.storage.parquet import date_partition_path
from pricewatch.storage.scratch import materialize, output_folder


def read_summary_rows(
    tables: Tables, as_of: date, marks: ProductMarks = DEFAULT_PRODUCT_PREFIXES
) -> DataFrame:
    """Return the price summary rows for ``as_of``."""
    return build_daily_summary(
        tables.snapshots(as_of), tables.violation_state(), as_of, marks
    )


def restricted_rows(tables: Tables, as_of: date) -> DataFrame:
    """Return the restricted listing rows for the client reports on ``as_of``."""
    snapshot = tables.restricted_snapshots(as_of)
    return build_restricted_client_rows(snapshot, tables.restricted_state(), as_of)


def daily_violation_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date | None = RUN_DATE,
    title: str = PRICE_REPORT_TITLE,
    marks: ProductMarks = DEFAULT_PRODUCT_PREFIXES,
) -> DataFrame:
    """Report one day's price violations by representative and client, bucketed by duration.

    A snapshot row for a monitored product appears once per stored state row for its listing.
    Sellers whose group has no representative are excluded.
    """
    as_of = run_date(as_of)
    path = f"{output_folder(spark, out_dir)}/summary"
    summary = read_summary_rows(Tables(spark, data_dir), as_of, marks)
    return write_summary_report(summary, path, as_of, title)


def summary_sheet_layout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date | None = RUN_DATE,
    title: str = PRICE_REPORT_TITLE,
    marks: ProductMarks = DEFAULT_PRODUCT_PREFIXES,
) -> DataFrame:
    """Format the daily summary as numbered sheet rows and write the sheet as delimited text.

    Returns the title and all section rows. The two blank rows below the title appear only in the
    written sheet.
    """
    as_of = run_date(as_of)
    summary = materialize(read_summary_rows(Tables(spark, data_dir), as_of, marks))
    rows = build_sheet_rows(
        summary.withColumn("report", lit("summary")), ["report"], title, as_of
    )
    sheet = layout_report_rows(rows, ["report"])
    path = date_partition_path(f"{output_folder(spark, out_dir)}/summary_sheet", as_of)
    write_sheets(sheet.orderBy("report", "row_no"), path)
    return sheet.filter("row_kind != 'margin'").select(
        "row_no",
        "row_kind",
        "label",
        "representative",
        "client",
        "listing_id",
        "first_violation_date",
        "violation_days",
        "colour",
    )


def restricted_client_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date | None = RUN_DATE,
    title: str = RESTRICTED_REPORT_TITLE,
) -> DataFrame:
    """Write one report per client with its restricted product listings on ``as_of``.

    Each report has one section per representative of the client, and a manifest records the report
    paths. Returns the reported rows with their ``report_key``.
    """
    as_of = run_date(as_of)
    restricted = restricted_rows(Tables(spark, data_dir), as_of)
    path = f"{output_folder(spark, out_dir)}/client_reports"
    write_client_reports(restricted, path, as_of, title)
    return restricted
