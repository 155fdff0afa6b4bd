"""Assemble the numbered lines of printed ledgers into records and parse them into typed entries."""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    isnull,
    struct,
    when,
)

from pricewatch.functions import ledger as fields
from pricewatch.functions.amounts import parse_comma_decimal
from pricewatch.functions.dates import parse_day_first
from pricewatch.functions.nulls import all_not_null
from pricewatch.functions.text import SPACE, stripped
from pricewatch.operators.evaluation import with_pushdown_barrier, repartition_by_keys
from pricewatch.settings import COMPANY_BANNER

# Prefixes of page header lines, excluding the company banner.
PAGE_HEADER_PREFIXES = (
    "-" * 64,
    "Página:",
    "Período:",
    "Cenário Contábil:",
    "Data       Histórico",
)

# Files are split into blocks of this many lines so that large files are processed in parallel.
LINES_PER_BLOCK = 4096
_BLOCK_KEYS = ["file_name", "block"]

LINE_KEYS = ["file_name", "line_no"]
ENTRY_FIELDS = [
    "entry_date_text",
    "entry_date",
    "description",
    "batch_ref",
    "origin",
    "establishment",
    "business_unit",
    "debit",
    "credit",
    "counter_account",
    "suspect",
]


def is_noise(company_banner: str = COMPANY_BANNER) -> Column:
    """Check whether ``line`` is blank or part of a page header. Indented lines are not headers."""
    prefixes = (company_banner, *PAGE_HEADER_PREFIXES)
    header_pattern = "|".join(re.escape(prefix) for prefix in prefixes if prefix)
    return col("line").rlike(rf"\A(?:{header_pattern}|{SPACE}*+\z)")


def drop_noise_lines(
    lines_df: DataFrame, company_banner: str = COMPANY_BANNER
) -> DataFrame:
    """Drop blank lines and page headers."""
    return lines_df.filter(~is_noise(company_banner))


def assign_record_id(
    lines_df: DataFrame, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Add ``record_id``, the record's starting line number; null before the first record.

    Lines never move between blocks. Records that cross a block boundary are resolved using one
    summary row per block.
    """
    block_lines_df = _assign_blocks(lines_df, lines_per_block)
    record_id = coalesce("opened_at", "open_before").alias("record_id")
    return block_lines_df.join(_summarise_blocks(block_lines_df), _BLOCK_KEYS).select(
        *lines_df.columns, record_id
    )


def assemble_records(
    lines_df: DataFrame, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Concatenate each record's raw first line and stripped continuation lines, space-separated.

    Lines are read, classified and shuffled once. Only continuation lines at the start of a block
    are shuffled again, to the block where their record starts.
    """
    block_lines_df = _assign_blocks(lines_df, lines_per_block)
    fragment = struct("line_no", stripped("line").alias("text"))
    leading_fragments = collect_list(when(isnull("opened_at"), fragment)).alias(
        "pieces"
    )
    overflows_df = (
        _summarise_blocks(block_lines_df, leading_fragments)
        .filter("size(pieces) > 0 AND open_before IS NOT NULL")
        .groupBy("file_name", expr(f"open_before DIV {lines_per_block}").alias("block"))
        .agg(
            F.max("open_before").alias("owner"),
            flatten(collect_list("pieces")).alias("more"),
        )
    )
    records_df = (
        block_lines_df.filter(all_not_null("opened_at"))
        .groupBy(*_BLOCK_KEYS, "opened_at")
        .agg(
            F.max(when(col("opens"), col("line"))).alias("first_line"),
            collect_list(when(~col("opens"), fragment)).alias("pieces"),
        )
        .join(overflows_df, _BLOCK_KEYS, "left")
        .withColumn(
            "pieces", expr("IF(opened_at = owner, concat(pieces, more), pieces)")
        )
    )
    return records_df.selectExpr(
        "file_name",
        "opened_at AS line_no",
        "size(pieces) + 1L AS line_count",
        "concat_ws(' ', first_line, array_join(sort_array(pieces).text, ' ')) AS record_text",
    )


def parse_records(records_df: DataFrame) -> DataFrame:
    """Parse the entry fields and set ``reject_reason`` to the first failed validation check."""
    reject_reason = (
        when(isnull("entry_date_text"), "no_date")
        .when(isnull("debit_text"), "no_amounts")
        .when(isnull("batch_ref"), "no_batch")
        .when(isnull("business_unit"), "few_tokens")
    )
    derived_cols = {
        "entry_date": parse_day_first("entry_date_text"),
        "debit": parse_comma_decimal("debit_text"),
        "credit": parse_comma_decimal("credit_text"),
        "suspect": fields.ends_inside_word("head"),
        "reject_reason": reject_reason,
    }
    parsed_df = (
        records_df.withColumns(fields.parse_ledger_date("record_text"))
        .withColumns(fields.parse_ledger_amounts("rest"))
        .withColumns(fields.parse_ledger_batch("head"))
        .withColumns(fields.parse_ledger_org_tokens("tail"))
        .withColumns(derived_cols)
        .select(*records_df.columns, *ENTRY_FIELDS, "reject_reason")
    )
    return with_pushdown_barrier(parsed_df, *ENTRY_FIELDS, "reject_reason")


def parse_ledger(
    lines_df: DataFrame, company_banner: str = COMPANY_BANNER
) -> DataFrame:
    """Parse ledger lines into records, including partially parsed malformed records."""
    return parse_records(assemble_records(drop_noise_lines(lines_df, company_banner)))


def reject_malformed(parsed_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split parsed records into valid entries and rejected records."""
    entries_df = parsed_df.filter("reject_reason IS NULL").select(
        *LINE_KEYS, *ENTRY_FIELDS
    )
    rejected_df = parsed_df.filter(all_not_null("reject_reason")).select(
        *LINE_KEYS, "reject_reason", "record_text"
    )
    return entries_df, rejected_df


def extract_ledger_entries(
    lines_df: DataFrame, company_banner: str = COMPANY_BANNER
) -> DataFrame:
    """Return the valid ledger entries, each with its extracted ``account`` code."""
    entries_df, _ = reject_malformed(parse_ledger(lines_df, company_banner))
    return entries_df.withColumn("account", fields.account_code())


def _assign_blocks(lines_df: DataFrame, lines_per_block: int) -> DataFrame:
    """Add ``block``, ``opens`` (starts a record) and ``opened_at`` (latest start in the block)."""
    block = expr(f"zeroifnull(line_no DIV {lines_per_block})")
    classified_df = lines_df.withColumns(
        {"block": block, "opens": fields.is_record_start("line")}
    )
    block_window = Window.partitionBy(_BLOCK_KEYS).orderBy("line_no")
    record_start = F.max(when(col("opens"), col("line_no"))).over(block_window)
    partitioned_df = repartition_by_keys(
        classified_df.filter(all_not_null("file_name")), *_BLOCK_KEYS
    )
    return partitioned_df.withColumn("opened_at", record_start)


def _summarise_blocks(block_lines_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each block's ``extra_aggs`` and ``open_before``, the last record start before it."""
    file_window = Window.partitionBy("file_name").orderBy("block")
    previous_start = F.max("last_opened").over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks_df = block_lines_df.groupBy(_BLOCK_KEYS).agg(
        F.max("opened_at").alias("last_opened"), *extra_aggs
    )
    return blocks_df.withColumn("open_before", previous_start)
