"""Lay out daily report rows as sheets.

A sheet has its title in row 1, followed by two empty rows. Each section then has a representative
banner, a client banner, the column headings, its data rows and a blank row.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, explode, lit, when

from pricewatch.functions.dates import format_day_first
from pricewatch.functions.labels import report_labels
from pricewatch.operators.ordering import number_rows, sort_rows
from pricewatch.operators.summaries import (
    DISPLAY_HEADINGS,
    SECTION_KEYS,
    summarise_sections_by_representative,
)

# Row numbers of the banners and first data row in a sheet's first section.
REPRESENTATIVE_ROW = 4
CLIENT_ROW = 5
FIRST_DATA_ROW = 7

_ROW_KIND_ORDER = [
    "title",
    "margin",
    "representative",
    "client",
    "header",
    "data",
    "blank",
]

_SECTION_ROW_ORDER = [
    "listing_id",
    "first_violation_date",
    "product_code",
    "violation_days",
    "product",
    "url",
    "seller",
    "price",
    "suggested_price",
    "price_diff_text",
]
SUMMARY_ORDER = [*SECTION_KEYS, *_SECTION_ROW_ORDER]
SHEET_ORDER = [*SECTION_KEYS, "kind_order", *_SECTION_ROW_ORDER]


def build_sheet_rows(
    summary_df: DataFrame, sheet_keys: Sequence[str], title: str, as_of: date
) -> DataFrame:
    """Build the unordered rows of one sheet per value of ``sheet_keys``. Every sheet has data rows.

    Each row gets a ``row_kind`` and a ``label``, the text of its first cell.
    """
    sections_df = summarise_sections_by_representative(summary_df, *sheet_keys).select(
        *sheet_keys, *SECTION_KEYS
    )
    title_rows_df = _explode_row_kinds(
        sections_df.select(*sheet_keys).distinct(), "title", "margin", "margin"
    )
    section_rows_df = _explode_row_kinds(
        sections_df, "representative", "client", "header", "blank"
    )
    sheet_rows_df = (
        summary_df.withColumn("row_kind", lit("data"))
        .unionByName(section_rows_df, allowMissingColumns=True)
        .unionByName(title_rows_df, allowMissingColumns=True)
    )
    row_kind = col("row_kind")
    label = _heading_or_value("product_code")
    for kind, text in report_labels(title, as_of).items():
        label = when(row_kind == kind, text).otherwise(label)
    kind_order = array_position(lit(_ROW_KIND_ORDER), row_kind)
    return sheet_rows_df.withColumns({"label": label, "kind_order": kind_order})


def sort_sections(summary_df: DataFrame, sheet_keys: Sequence[str]) -> DataFrame:
    """Sort each sheet's daily report rows by representative, then client, then listing."""
    return sort_rows(summary_df, *sheet_keys, *SUMMARY_ORDER)


def layout_report_rows(
    sheet_rows_df: DataFrame, sheet_keys: Sequence[str]
) -> DataFrame:
    """Add ``row_no`` to the output of ``build_sheet_rows``, for sheets and sections of any size."""
    return number_rows(sheet_rows_df, sheet_keys, SHEET_ORDER, "row_no")


def format_sheet_cells() -> dict[str, Column]:
    """Return string expressions for the nine cells of a sheet row."""
    cells = {col_name: _heading_or_value(col_name) for col_name in DISPLAY_HEADINGS}
    return {**cells, "product_code": col("label")}


def _explode_row_kinds(df: DataFrame, *kinds: str) -> DataFrame:
    return df.withColumn("row_kind", explode(lit(list(kinds))))


def _heading_or_value(col_name: str) -> Column:
    is_date = col_name == "first_violation_date"
    value = format_day_first(col_name) if is_date else col(col_name).cast("string")
    return when(col("row_kind") == "header", DISPLAY_HEADINGS[col_name]).otherwise(
        value
    )
