"""Write Parquet tables and read them back, so that downstream steps use the persisted data."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from pricewatch.operators.evaluation import small_tasks

MIN_ROWS_PER_FILE = 10_000


def date_partition_path(path: str, as_of: date) -> str:
    """Return the partition path for a run date. A rerun overwrites only this partition."""
    return f"{path}/run_date={as_of.isoformat()}"


def save_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the table at ``path`` and return the stored rows.

    With ``partition_by``, no directory or file is created for a partition value without rows.
    """
    replacing(rows.write).partitionBy(*partition_by).parquet(path)
    return read_parquet_like(rows, path)


def save_by_day(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path``, partitioned by date, and return the stored rows."""
    replacing(day_partitioned_writer(rows)).parquet(path)
    return read_parquet_like(rows, path)


def replacing(writer: DataFrameWriter) -> DataFrameWriter:
    """Use static overwrite to replace the entire output, regardless of the session default."""
    return writer.mode("overwrite").option("partitionOverwriteMode", "static")


def replacing_partitions(writer: DataFrameWriter) -> DataFrameWriter:
    """Use dynamic partition overwrite to replace only the partitions being written."""
    return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")


def day_partitioned_writer(rows: DataFrame, *subpartition_cols: str) -> DataFrameWriter:
    """Return a writer that partitions by ``snapshot_date``, then by any ``subpartition_cols``.

    Rebalancing writes a small partition as one file and splits a large one across many tasks.
    """
    return rows.hint("rebalance", "snapshot_date").write.partitionBy(
        "snapshot_date", *subpartition_cols
    )


def write_partitioned_by_day(
    rows: DataFrame, path: str, set_mode: Callable[[DataFrameWriter], DataFrameWriter]
) -> None:
    """Write ``rows`` partitioned by ``snapshot_date``, avoiding a shuffle where possible.

    Each task writes the dates it has read, and rows are rebalanced by date only if that would
    produce many small files. ``rows`` is evaluated twice, so it should be cheap to recompute.
    """
    with small_tasks(rows):
        rows_per_file = rows.groupBy(spark_partition_id(), "snapshot_date").count()
        excess_files = (count("*") - 1 - F.sum("count") / MIN_ROWS_PER_FILE).alias(
            "surplus"
        )
        excess_by_day = rows_per_file.groupBy("snapshot_date").agg(excess_files)
        needs_rebalance = excess_by_day.agg(F.sum("surplus") > 0).first()[0]
        writer = (
            day_partitioned_writer(rows)
            if needs_rebalance
            else rows.write.partitionBy("snapshot_date")
        )
        set_mode(writer).parquet(path)


def read_parquet_like(template_df: DataFrame, *paths: str) -> DataFrame:
    """Read Parquet with the schema of ``template_df``. An empty directory yields no rows."""
    stored_df = template_df.sparkSession.read.schema(template_df.schema).parquet(*paths)
    return stored_df.select(template_df.columns)
