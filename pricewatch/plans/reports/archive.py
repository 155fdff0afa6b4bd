"""Import the workbooks previously sent to clients into a table."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, last, lit, right, when

from pricewatch.functions.amounts import MONEY, parse_number
from pricewatch.functions.dates import parse_day_first
from pricewatch.functions.nulls import all_not_null
from pricewatch.functions.text import is_blank, null_if_empty, text_after
from pricewatch.operators.evaluation import repartition_by_keys
from pricewatch.operators.summaries import DISPLAY_HEADINGS
from pricewatch.settings import CLIENT_MARKER, REPRESENTATIVE_MARKER
from pricewatch.sources.tables import Tables
from pricewatch.sources.workbooks import read_report_sheet_cells, scan_workbook_files
from pricewatch.storage.parquet import save_table
from pricewatch.storage.scratch import materialize, output_folder

_NUMBER_TYPES = {"price": MONEY, "suggested_price": MONEY, "violation_days": "bigint"}
_DATE_LENGTH = len("dd/mm/yyyy")


def report_archive_import(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    workbook_folder: str | None = None,
) -> DataFrame:
    """Import the stored client workbooks into one table of the listings reported to each client.

    Reads from ``workbook_folder`` if set, otherwise from the ``report_files`` table. Each listing
    takes its client and representative from the nearest section headers above it, even if manual
    edits have moved them. Cells of the wrong type become null. Unreadable files are recorded with
    the reason and do not fail the import.
    """
    if workbook_folder:
        files = scan_workbook_files(spark, workbook_folder)
    else:
        files = repartition_by_keys(
            Tables(spark, data_dir).read("report_files"), "file_name"
        )
    folder = f"{output_folder(spark, out_dir)}/report_archive"
    cells = materialize(read_report_sheet_cells(files))
    save_table(
        cells.select("file_name", "problem").dropna(), f"{folder}/unreadable_files"
    )
    return save_table(
        _parse_listings(cells.filter(all_not_null("row_no"))), f"{folder}/listings"
    )


def _parse_listings(cells: DataFrame) -> DataFrame:
    """Pivot sheet cells into listing rows with their report date, representative and client.

    Each window partition holds one sheet, which the file format limits to about a million rows.
    """
    has_content = col("column_no").between(2, len(DISPLAY_HEADINGS)) & ~is_blank(
        "cell_text"
    )
    rows = (
        repartition_by_keys(cells, "file_name")
        .groupBy("file_name", "row_no")
        .agg(
            bool_or(has_content).alias("has_content"),
            *map(_cell_value_agg, DISPLAY_HEADINGS),
        )
    )
    label = col("product_code")
    sheet_window = Window.partitionBy("file_name").orderBy("row_no")
    preceding_window = sheet_window.rowsBetween(Window.unboundedPreceding, -1)

    def forward_fill_header(marker: str) -> Column:
        return text_after(
            last(when(label.contains(marker), label), True).over(preceding_window),
            marker,
        )

    title = F.max(when(col("row_no") == 1, label)).over(sheet_window)
    metadata_columns = {
        "report_date": parse_day_first(right(title, lit(_DATE_LENGTH))),
        "representative": forward_fill_header(REPRESENTATIVE_MARKER),
        "client": forward_fill_header(CLIENT_MARKER),
    }
    is_listing = col("has_content") & ~label.eqNullSafe(
        DISPLAY_HEADINGS["product_code"]
    )
    listings = rows.withColumns(metadata_columns).filter(is_listing)
    return listings.select("file_name", "row_no", *metadata_columns, *DISPLAY_HEADINGS)


def _cell_value_agg(name: str) -> Column:
    """Return an aggregate that extracts the typed value of column ``name`` from a row's cells."""

    def get_cell_text(*cell_types: str) -> Column:
        is_target_column = col("column_no") == list(DISPLAY_HEADINGS).index(name) + 1
        return F.max(
            when(
                is_target_column & col("kind").isin(*cell_types),
                null_if_empty("cell_text"),
            )
        )

    if name in _NUMBER_TYPES:
        return parse_number(get_cell_text("number"), _NUMBER_TYPES[name]).alias(name)
    if name == "first_violation_date":
        return parse_day_first(get_cell_text("text")).alias(name)
    return get_cell_text("text", "number").alias(name)
