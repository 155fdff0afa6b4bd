"""Write the streak, summary and client reports as Parquet and delimited text.

Output is partitioned by report, so an empty report produces no file.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    concat_ws,
    count,
    count_if,
    lit,
    md5,
    regexp_replace,
    substring,
)

from pricewatch.functions import ColumnOrName
from pricewatch.functions.labels import dated_title, file_stem
from pricewatch.functions.text import is_blank, null_if_empty, stripped, strip_accents
from pricewatch.operators.evaluation import shuffle_partitions
from pricewatch.operators.ordering import paginate
from pricewatch.operators.sheets import (
    SHEET_ORDER,
    format_sheet_cells,
    build_sheet_rows,
    sort_sections,
)
from pricewatch.operators.streaks import sort_streaks
from pricewatch.settings import PRICE_REPORT_TITLE, RESTRICTED_REPORT_TITLE
from pricewatch.sinks.xlsx import sanitize_url
from pricewatch.storage.delimited import write_delimited
from pricewatch.storage.parquet import date_partition_path, save_table

# A worksheet supports at most 65,530 hyperlinks, so longer reports are split across workbooks.
ROWS_PER_FILE = 50_000


def write_detail_report(
    streaks_df: DataFrame, path: str, as_of: date, title: str = PRICE_REPORT_TITLE
) -> DataFrame:
    """Overwrite the sorted streak report for each category and return the stored streaks."""
    titled_df = streaks_df.withColumns(
        {"title": dated_title(title, as_of), "run_date": lit(as_of)}
    )
    return save_table(sort_streaks(titled_df), path, "category").select(
        streaks_df.columns
    )


def write_summary_report(
    summary_df: DataFrame, path: str, as_of: date, title: str = PRICE_REPORT_TITLE
) -> DataFrame:
    """Overwrite the summary for ``as_of``, sorted by section, and return the stored rows."""
    titled_df = summary_df.withColumns(
        {"report": lit("summary"), "title": dated_title(title, as_of)}
    )
    sorted_df = sort_sections(titled_df, ["report"])
    return save_table(sorted_df, date_partition_path(path, as_of), "report").select(
        summary_df.columns
    )


def write_sheets(sorted_df: DataFrame, path: str) -> None:
    """Write pre-sorted sheet rows as delimited text, one per line, partitioned by ``report``."""
    cells = [cell.alias(name) for name, cell in format_sheet_cells().items()]
    write_delimited(sorted_df.select("report", *cells), path, "report", header=False)


def write_client_reports(
    restricted_df: DataFrame,
    path: str,
    as_of: date,
    title: str = RESTRICTED_REPORT_TITLE,
) -> DataFrame:
    """Overwrite the client reports for ``as_of`` and return their manifest.

    Each ``report_key`` gets one folder and one manifest row. Rows are range-partitioned, so a large
    report is written by multiple tasks, as part files whose names sort in row order.
    """
    folder = date_partition_path(path, as_of)
    named_df = restricted_df.withColumn("report", _portable_name("report_key"))
    sheet_df = build_sheet_rows(named_df, ["report"], title, as_of)
    sort_columns = ["report", *SHEET_ORDER]
    partitioned_df = sheet_df.repartitionByRange(
        shuffle_partitions(sheet_df), *sort_columns
    )
    write_sheets(partitioned_df.sortWithinPartitions(sort_columns), f"{folder}/reports")
    report_path = concat(lit(f"{folder}/reports/report="), "report").alias("path")
    by_report = named_df.groupBy("report_key", _notified_client(), report_path)
    return save_table(
        by_report.agg(count("*").alias("row_count")), f"{folder}/manifest"
    )


def split_report_parts(
    df: DataFrame, order: Sequence[ColumnOrName], rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Split the rows of each ``report_key`` into parts, adding the file stem as ``report``."""
    return paginate(df, ["report_key"], order, rows_per_file).withColumn(
        "report", file_stem()
    )


def build_part_manifest(
    parts_df: DataFrame, *extra_columns: Column, linked: bool = False
) -> DataFrame:
    """Return one row per file from ``split_report_parts``, with its ``row_count``.

    If ``linked`` is true, add ``unlinked_rows``: the number of URLs that exceed the spreadsheet
    hyperlink length limit and are therefore written as plain text.
    """
    is_url_too_long = ~is_blank("url") & sanitize_url("url").isNull()
    unlinked_aggs = [count_if(is_url_too_long).alias("unlinked_rows")] if linked else []
    by_file = parts_df.groupBy("report_key", "part", "report", *extra_columns)
    return by_file.agg(count("*").alias("row_count"), *unlinked_aggs)


def build_client_manifest(parts_df: DataFrame) -> DataFrame:
    """Return one manifest row per client report workbook."""
    return build_part_manifest(parts_df, _notified_client(), linked=True)


def _notified_client() -> Column:
    """Return the client name as used in notices: trimmed, or null if blank."""
    return null_if_empty(stripped("client")).alias("client")


def _portable_name(column: str) -> Column:
    """Build a unique folder name (slug plus hash), safe unescaped in any locale or file system."""
    slug = substring(regexp_replace(strip_accents(column), "[^a-z0-9]+", "_"), 1, 100)
    return concat_ws("-", slug, substring(md5(column), 1, 16))
