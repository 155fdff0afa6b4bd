"""Filters that select the listing observations included in a report."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pricewatch.functions.listings import (
    is_restricted,
    is_underpriced,
    is_unmonitored,
    is_violation,
)
from pricewatch.functions.nulls import all_not_null
from pricewatch.settings import RESTRICTED_PREFIX, UNMONITORED_PREFIX


def flag_violation(df: DataFrame) -> DataFrame:
    """Add ``is_violation``: 1 if priced below the suggested price, else 0 (including nulls)."""
    return df.withColumn("is_violation", is_underpriced().cast("int"))


def keep_violations(df: DataFrame) -> DataFrame:
    """Keep underpriced observations whose stored price difference is also negative."""
    return df.filter(is_violation())


def keep_on_date(df: DataFrame, as_of: date) -> DataFrame:
    """Keep the snapshot for ``as_of``."""
    return df.filter(col("snapshot_date") == as_of)


def keep_through_date(df: DataFrame, as_of: date) -> DataFrame:
    """Keep observations dated on or before ``as_of``."""
    return df.filter(col("snapshot_date") <= as_of)


def distinct_days(df: DataFrame) -> list[date]:
    """Return the sorted, distinct non-null snapshot dates. Collects at most one row per day."""
    dates_df = (
        df.select("snapshot_date").filter(all_not_null("snapshot_date")).distinct()
    )
    return sorted(row.snapshot_date for row in dates_df.collect())


def keep_restricted(df: DataFrame, prefix: str = RESTRICTED_PREFIX) -> DataFrame:
    """Keep products that are marked as restricted."""
    return df.filter(is_restricted(prefix))


def drop_restricted(df: DataFrame, prefix: str = RESTRICTED_PREFIX) -> DataFrame:
    """Drop products that are marked as restricted; rows with a null product name are kept."""
    return df.filter(~is_restricted(prefix))


def drop_unmonitored(df: DataFrame, prefix: str = UNMONITORED_PREFIX) -> DataFrame:
    """Drop products that are marked as unmonitored; rows with a null product name are kept."""
    return df.filter(~is_unmonitored(prefix))


def exclude_listings(df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop listings with known bad feed data; rows with a null ``listing_id`` are kept."""
    return df.join(excluded_df, "listing_id", "left_anti").select(df.columns)


def drop_unassigned(df: DataFrame) -> DataFrame:
    """Drop rows with a null client or representative, as they belong to no report section."""
    return df.filter(all_not_null("client", "representative"))
