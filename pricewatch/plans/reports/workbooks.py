"""Export the reports as Excel workbooks.

Each job returns a manifest of the files it wrote. A report that exceeds the row limit is split
into further files (``name (2).xlsx`` and so on), each with its own title and column headers.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pricewatch.functions.dates import run_date
from pricewatch.functions.labels import dated_title
from pricewatch.operators.sheets import SUMMARY_ORDER
from pricewatch.operators.streaks import (
    STREAK_COLUMNS,
    streak_order,
    build_violation_streaks,
)
from pricewatch.plans.reports.daily import restricted_rows, read_summary_rows
from pricewatch.settings import (
    DEFAULT_PRODUCT_PREFIXES,
    PRICE_REPORT_TITLE,
    RESTRICTED_REPORT_TITLE,
    RUN_DATE,
    STREAK_SHEET,
    ProductMarks,
)
from pricewatch.sinks.reports import (
    ROWS_PER_FILE,
    build_part_manifest,
    split_report_parts,
)
from pricewatch.sinks.workbooks import (
    client_workbooks,
    publish_workbooks,
    render_sectioned_workbooks,
    render_table_workbooks,
)
from pricewatch.sources.tables import Tables
from pricewatch.storage.parquet import date_partition_path
from pricewatch.storage.scratch import output_folder


def client_workbook_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date | None = RUN_DATE,
    rows_per_file: int = ROWS_PER_FILE,
    title: str = RESTRICTED_REPORT_TITLE,
) -> DataFrame:
    """Render each client's restricted report as a workbook with banners, links and colours."""
    as_of = run_date(as_of)
    restricted = restricted_rows(Tables(spark, data_dir), as_of)
    workbooks, manifest = client_workbooks(restricted, as_of, rows_per_file, title)
    path = date_partition_path(
        f"{output_folder(spark, out_dir)}/client_workbooks", as_of
    )
    return publish_workbooks(workbooks, manifest, path)


def summary_workbook_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date | None = RUN_DATE,
    rows_per_file: int = ROWS_PER_FILE,
    title: str = PRICE_REPORT_TITLE,
    marks: ProductMarks = DEFAULT_PRODUCT_PREFIXES,
) -> DataFrame:
    """Render the daily price summary as a workbook with a section per representative and client."""
    as_of = run_date(as_of)
    summary_rows = read_summary_rows(Tables(spark, data_dir), as_of, marks)
    summary = summary_rows.withColumn("report_key", lit("summary"))
    parts = split_report_parts(summary, SUMMARY_ORDER, rows_per_file)
    workbooks = render_sectioned_workbooks(parts, title, as_of)
    path = date_partition_path(
        f"{output_folder(spark, out_dir)}/summary_workbooks", as_of
    )
    return publish_workbooks(workbooks, build_part_manifest(parts, linked=True), path)


def streak_workbook_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date | None = RUN_DATE,
    rows_per_file: int = ROWS_PER_FILE,
    title: str = PRICE_REPORT_TITLE,
    marks: ProductMarks = DEFAULT_PRODUCT_PREFIXES,
) -> DataFrame:
    """Render the restricted and monitored streak reports as separate workbooks."""
    as_of = run_date(as_of)
    tables = Tables(spark, data_dir)
    streaks = build_violation_streaks(
        tables.snapshots(), tables.read("excluded_listings"), marks
    )
    report_rows = streaks.withColumnRenamed("category", "report_key")
    parts = split_report_parts(report_rows, streak_order(), rows_per_file)
    headers = {name: name for name in STREAK_COLUMNS}
    workbooks = render_table_workbooks(
        parts, STREAK_SHEET, headers, dated_title(title, as_of)
    )
    path = f"{output_folder(spark, out_dir)}/streak_workbooks"
    return publish_workbooks(workbooks, build_part_manifest(parts), path)
