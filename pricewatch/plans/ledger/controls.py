"""Data quality checks on the bookkeeping and the ledger extraction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    nullifzero,
    struct,
    substring_index,
)

from pricewatch.functions.amounts import sum_money
from pricewatch.operators.joins import join_lookup_salted
from pricewatch.operators.ledger import LINE_KEYS
from pricewatch.plans.ledger.extraction import read_entries
from pricewatch.settings import COMPANY_BANNER
from pricewatch.sources.tables import Tables
from pricewatch.storage.scratch import materialize

_DUPLICATE_ENTRY_KEYS = [
    "entry_date_text",
    "description",
    "origin",
    "establishment",
    "business_unit",
    "account",
    "debit",
    "credit",
]


def ledger_unbalanced_postings(
    spark: SparkSession, data_dir: str, company_banner: str = COMPANY_BANNER
) -> DataFrame:
    """Find postings whose debits and credits differ, or whose sequence is not consecutive from 1.

    Either usually indicates a missing or duplicated entry, in the books or in the extraction.
    """
    posting_ref = substring_index("batch_ref", "/", 2).alias("posting_ref")
    sequence_no = substring_index("batch_ref", "/", -1).try_cast("bigint")
    postings = (
        read_entries(Tables(spark, data_dir), company_banner)
        .withColumn("sequence_no", nullifzero(sequence_no))
        .groupBy("file_name", posting_ref)
        .agg(
            F.min("line_no").alias("first_line_no"),
            count("*").alias("entry_count"),
            sum_money("debit").alias("debit_total"),
            sum_money("credit").alias("credit_total"),
            count_distinct("sequence_no").alias("numbers"),
            F.max("sequence_no").alias("last_number"),
        )
    )
    return (
        postings.withColumn("unbalanced", expr("debit_total != credit_total"))
        .withColumn(
            "broken_sequence",
            expr("numbers != entry_count OR last_number != entry_count"),
        )
        .filter("unbalanced OR broken_sequence")
        .drop("numbers", "last_number")
    )


def ledger_duplicate_entries(
    spark: SparkSession, data_dir: str, company_banner: str = COMPANY_BANNER
) -> DataFrame:
    """Find likely duplicate entries, within a file or across files.

    Non-suspect entries are duplicates if they match on everything but file, line and batch number.
    Each duplicate is returned with the location of the first occurrence and the size of its group.
    """
    valid = read_entries(Tables(spark, data_dir), company_banner).filter("NOT suspect")
    entries = materialize(valid.select(*LINE_KEYS, "batch_ref", *_DUPLICATE_ENTRY_KEYS))
    duplicate_groups = (
        entries.groupBy(_DUPLICATE_ENTRY_KEYS)
        .agg(
            F.min(struct(*LINE_KEYS)).alias("original"), count("*").alias("copy_count")
        )
        .filter("copy_count > 1")
    )
    matched = join_lookup_salted(
        entries, duplicate_groups, _DUPLICATE_ENTRY_KEYS, "copy_count", "inner"
    )
    return matched.filter(struct(*LINE_KEYS) > col("original")).select(
        *LINE_KEYS,
        "batch_ref",
        "debit",
        "credit",
        col("original.file_name").alias("original_file_name"),
        col("original.line_no").alias("original_line_no"),
        "copy_count",
    )
