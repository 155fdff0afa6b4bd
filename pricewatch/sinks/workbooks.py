"""Render and publish reports as styled XLSX workbooks."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    lit,
    posexplode,
    row_number,
    transform,
    when,
)
from pyspark.sql.types import DateType, NumericType

from pricewatch.functions.dates import format_day_first
from pricewatch.operators.evaluation import repartition_by_keys
from pricewatch.operators.sheets import SHEET_ORDER, SUMMARY_ORDER, build_sheet_rows
from pricewatch.operators.summaries import DISPLAY_HEADINGS
from pricewatch.settings import RESTRICTED_REPORT_TITLE, SUMMARY_SHEET
from pricewatch.sinks.files import write_files
from pricewatch.sinks.reports import (
    ROWS_PER_FILE,
    build_client_manifest,
    split_report_parts,
)
from pricewatch.sinks.xlsx import (
    SheetSpec,
    number_cell,
    render_workbooks,
    text_cell,
    sanitize_url,
)
from pricewatch.storage.versions import VersionedTable

_SUMMARY_WIDTHS = (12, 48, 48, 28, 12, 12, 12, 16, 16)
_TABLE_WIDTH = 20


def workbook_name(stem: str = "report") -> Column:
    """Build the workbook file name by appending ``.xlsx`` to the ``stem`` column."""
    return concat(stem, lit(".xlsx"))


def render_sectioned_workbooks(
    parts_df: DataFrame, title: str, as_of: date
) -> DataFrame:
    """Render one workbook per ``report`` from daily report rows already split into bounded parts.

    Section banners are merged and coloured, URLs become hyperlinks, and each violation's start
    date and duration are colour-coded by severity.
    """
    sheet_df = build_sheet_rows(parts_df, ["report"], title, as_of)
    row_kind = col("row_kind")
    severity_style = coalesce("severity", lit("plain"))
    data_cells = concat(
        text_cell("product_code", "centred"),
        text_cell("product"),
        text_cell("url", "link"),
        text_cell("seller"),
        number_cell("price"),
        number_cell("suggested_price"),
        text_cell("price_diff_text"),
        text_cell(format_day_first("first_violation_date"), severity_style),
        number_cell("violation_days", severity_style),
    )
    cells = (
        when(row_kind == "data", data_cells)
        .when(row_kind == "header", _heading_cells(DISPLAY_HEADINGS))
        .otherwise(text_cell("label", row_kind))
    )
    layout_df = repartition_by_keys(sheet_df, "report").select(
        workbook_name().alias("file_name"),
        row_number()
        .over(Window.partitionBy("report").orderBy(SHEET_ORDER))
        .alias("row_no"),
        cells.alias("cells"),
        row_kind.isin("representative", "client").alias("merged"),
        sanitize_url("url").alias("link"),
    )
    link_column = list(DISPLAY_HEADINGS).index("url")
    return render_workbooks(
        layout_df, SheetSpec(SUMMARY_SHEET, _SUMMARY_WIDTHS, link_column)
    )


def render_table_workbooks(
    parts_df: DataFrame,
    sheet_name: str,
    headings: Mapping[str, str],
    title: Column | None = None,
) -> DataFrame:
    """Render paginated rows as one workbook per ``report``, with a header and optional title."""
    header_rows = [_heading_cells(headings)]
    if title is not None:
        header_rows.insert(0, text_cell(title, "title"))
    data_cells = concat(*(_typed_cell(parts_df, name) for name in headings))
    sheet_rows = when(col("row_in_part") == 1, array(*header_rows, "data")).otherwise(
        array("data")
    )
    sorted_df = repartition_by_keys(parts_df, "report").sortWithinPartitions(
        "report", "row_in_part"
    )
    exploded_df = sorted_df.withColumn("data", data_cells).select(
        "*", posexplode(sheet_rows)
    )
    layout_df = exploded_df.select(
        workbook_name().alias("file_name"),
        expr(f"IF(row_in_part = 1, pos + 1, row_in_part + {len(header_rows)})").alias(
            "row_no"
        ),
        col("col").alias("cells"),
        lit(False).alias("merged"),
        lit(None).cast("string").alias("link"),
    )
    return render_workbooks(
        layout_df, SheetSpec(sheet_name, [_TABLE_WIDTH] * len(headings))
    )


def client_workbooks(
    restricted_df: DataFrame,
    as_of: date,
    rows_per_file: int = ROWS_PER_FILE,
    title: str = RESTRICTED_REPORT_TITLE,
) -> tuple[DataFrame, DataFrame]:
    """Return the workbooks and manifest for all clients with restricted listings."""
    parts_df = split_report_parts(restricted_df, SUMMARY_ORDER, rows_per_file)
    return render_sectioned_workbooks(parts_df, title, as_of), build_client_manifest(
        parts_df
    )


def publish_workbooks(
    workbooks_df: DataFrame, manifest_df: DataFrame, path: str
) -> DataFrame:
    """Write the workbooks, then publish their manifest with ``file_name`` and ``path`` added.

    Each run writes to its own versioned folder, which the manifest references relative to ``path``.
    A rerun therefore replaces all workbooks atomically, with no stale files in the current set.
    """
    manifest_table = VersionedTable(manifest_df.sparkSession, f"{path}/manifest")
    version = manifest_table.next_version()
    folder = f"files-{version}"
    write_files(workbooks_df, f"{path}/{folder}")
    with_paths_df = manifest_df.withColumns(
        {
            "file_name": workbook_name(),
            "path": concat(lit(f"{folder}/"), workbook_name()),
        }
    )
    return manifest_table.publish(with_paths_df.drop("report"), version)


def read_workbook_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest manifest written to ``path`` by ``publish_workbooks``."""
    return VersionedTable(spark, f"{path}/manifest").read()


def _heading_cells(headings: Mapping[str, str]) -> Column:
    cells = transform(
        lit(list(headings.values())), lambda text: text_cell(text, "header")
    )
    return array_join(cells, "")


def _typed_cell(df: DataFrame, name: str) -> Column:
    data_type = df.schema[name].dataType
    if isinstance(data_type, NumericType):
        return number_cell(name)
    return text_cell(
        format_day_first(name) if isinstance(data_type, DateType) else name
    )
