"""Reports on streaks: consecutive observations of a listing below its suggested price."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pricewatch.functions.dates import format_day_first, run_date
from pricewatch.operators.streaks import (
    STREAK_COLUMNS,
    number_streaks,
    build_violation_streaks,
)
from pricewatch.settings import (
    DEFAULT_PRODUCT_PREFIXES,
    PRICE_REPORT_TITLE,
    RUN_DATE,
    ProductMarks,
)
from pricewatch.sinks.reports import write_detail_report
from pricewatch.sources.tables import Tables
from pricewatch.storage.delimited import read_delimited, write_delimited
from pricewatch.storage.scratch import output_folder

# The title row and the column header row precede the first data row in the sheet.
_HEADER_ROW_COUNT = 2


def violation_streak_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date | None = RUN_DATE,
    title: str = PRICE_REPORT_TITLE,
    marks: ProductMarks = DEFAULT_PRODUCT_PREFIXES,
) -> DataFrame:
    """Report every streak below the suggested price, with the seller's owner at the time.

    Restricted and monitored products are reported separately; unmonitored products and excluded
    listings are filtered out. A streak is split when its price or owner changes, and
    ``violation_days`` counts its observations. ``as_of`` only sets the date in the title; the
    report covers the full history.
    """
    as_of = run_date(as_of)
    tables = Tables(spark, data_dir)
    streaks = build_violation_streaks(
        tables.snapshots(), tables.read("excluded_listings"), marks
    )
    path = f"{output_folder(spark, out_dir)}/streak_report"
    return write_detail_report(streaks, path, as_of, title)


def streak_sheet_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    marks: ProductMarks = DEFAULT_PRODUCT_PREFIXES,
) -> DataFrame:
    """Export both streak reports as sorted delimited text with day-first dates.

    Reads the output back and returns each streak's identifying columns and sheet row number.
    """
    tables = Tables(spark, data_dir)
    streaks = build_violation_streaks(
        tables.snapshots(), tables.read("excluded_listings"), marks
    )
    date_aliases = {
        "first_violation_date": "first_day_text",
        "last_violation_date": "last_day_text",
    }
    sheet = number_streaks(streaks).select(
        (col("position") + _HEADER_ROW_COUNT).alias("row_no"),
        *(
            format_day_first(c).alias(date_aliases[c]) if c in date_aliases else c
            for c in STREAK_COLUMNS
        ),
        "category",
    )
    path = f"{output_folder(spark, out_dir)}/streak_sheets"
    write_delimited(sheet.orderBy("category", "row_no"), path, "category")
    return read_delimited(spark, path, sheet.schema).select(
        "category",
        "row_no",
        "product",
        "client",
        "representative",
        "seller",
        "listing_id",
        "first_day_text",
        "last_day_text",
        "violation_days",
    )
