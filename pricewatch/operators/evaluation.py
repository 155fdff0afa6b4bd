"""Utilities for controlling recomputation and parallelism of expensive operations."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, struct

# Sorting or grouping this many full observation rows takes about 150 MB of memory.
ROWS_PER_TASK = 400_000


def with_pushdown_barrier(rows: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown on ``columns`` so each is evaluated only once per row.

    Spark pushes a filter below a projection by inlining the column's expression, so a parsed field
    would be parsed again for each predicate on it. Exploding a single-element array of the columns
    prevents this without changing the data; filters on other columns are still pushed to the scan.
    """
    wrapped_df = rows.withColumn("_once", explode(array(struct(*columns))))
    return wrapped_df.withColumns(
        {name: col(f"_once.{name}") for name in columns}
    ).drop("_once")


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into the configured number of shuffle partitions.

    Adaptive query execution otherwise coalesces partitions by size in bytes, leaving too few tasks
    for work with a high per-row cost, such as pattern matching or writing thousands of small files.
    """
    return rows.repartition(shuffle_partitions(rows), *keys)


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the block for reuse across writes. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, int | str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def small_tasks(table: DataFrame) -> Iterator[None]:
    """Temporarily scale up scans and shuffles to one task per ``ROWS_PER_TASK`` rows of ``table``.

    Spark sizes tasks by compressed bytes, and observations are over ten times as large in memory. A
    default-sized task would have to sort or group millions of rows.
    """
    spark = table.sparkSession
    required_tasks = math.ceil(table.count() / ROWS_PER_TASK)
    cores = spark.sparkContext.defaultParallelism
    partitions = shuffle_partitions(table)
    settings = {
        "spark.sql.files.minPartitionNum": max(required_tasks, cores),
        "spark.sql.shuffle.partitions": max(required_tasks, partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(
        spark, settings if required_tasks > min(cores, partitions) else {}
    ):
        yield
