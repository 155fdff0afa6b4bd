"""Deduplicate identical rows in the observation history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, xxhash64

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_DUPLICATES = 20
_MAX_HOT_HASHES = 1_000


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Return each distinct row with the number of duplicates removed as ``repeats``.

    One range shuffle co-locates duplicates and produces balanced partitions ready to be written by
    date. The hash only splits a day across partitions; rows are compared on all columns.
    """
    keys = [*df.columns, "_hash"]
    total_copies = F.sum("_copies").alias("_copies")
    hashed_df = df.withColumns({"_hash": xxhash64(*df.columns), "_copies": lit(1)})
    if hot_hashes := _find_hot_hashes(hashed_df):
        is_hot = col("_hash").isin(hot_hashes)
        hashed_df = hashed_df.filter(~is_hot).unionByName(
            hashed_df.filter(is_hot).groupBy(keys).agg(total_copies)
        )
    counts_df = (
        hashed_df.repartitionByRange("snapshot_date", "_hash")
        .groupBy(keys)
        .agg(total_copies)
    )
    return counts_df.select(*df.columns, (col("_copies") - 1).alias("repeats"))


def _find_hot_hashes(hashed_df: DataFrame) -> list[int]:
    """Sample for hashes of heavily duplicated rows, which are pre-aggregated to avoid skew.

    Rows that the sample misses are still counted exactly after the shuffle.
    """
    sample_counts_df = (
        hashed_df.sample(_SAMPLE_FRACTION, seed=0).groupBy("_hash").count()
    )
    hot_hashes_df = sample_counts_df.filter(
        col("count") >= _MIN_SAMPLED_DUPLICATES
    ).orderBy(desc("count"))
    return [row["_hash"] for row in hot_hashes_df.take(_MAX_HOT_HASHES)]
