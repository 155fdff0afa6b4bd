"""An append-only table that deduplicates rows across streaming micro-batches."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from pricewatch.operators.filters import distinct_days
from pricewatch.operators.joins import join_lookup
from pricewatch.storage.folders import make_folder, glob_paths
from pricewatch.storage.parquet import day_partitioned_writer, replacing_partitions


class DeduplicatedTable:
    """Distinct rows, partitioned by ``snapshot_date`` and the batch that first delivered them.

    Each batch is deduplicated against the table itself, so rows can arrive arbitrarily late
    without requiring streaming state. A batch reads only the date partitions it affects.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.path = path
        self.columns = schema.names
        self._stored_schema = StructType(list(schema.fields)).add("batch_id", "long")
        make_folder(spark, path)

    def append_new(self, df: DataFrame, batch_id: int) -> list[date]:
        """Append rows not stored by an earlier batch and return the distinct dates in ``df``.

        Idempotent: a replayed batch overwrites its own partitions.
        """
        days = distinct_days(df)
        existing_df = self.read_days(days).filter(col("batch_id") < batch_id)
        new_df = join_lookup(
            df.select(self.columns).distinct(), existing_df, self.columns, "left_anti"
        )
        writer = day_partitioned_writer(
            new_df.withColumn("batch_id", lit(batch_id)), "batch_id"
        )
        replacing_partitions(writer).parquet(self.path)
        return days

    def read(self) -> DataFrame:
        """Read all stored rows."""
        return (
            self.spark.read.schema(self._stored_schema)
            .parquet(self.path)
            .select(self.columns)
        )

    def read_days(self, days: Iterable[date]) -> DataFrame:
        """Read the given date partitions, including ``batch_id``, without listing any others."""
        date_list = ",".join(day.isoformat() for day in days)
        partition_paths = glob_paths(
            self.spark, f"{self.path}/snapshot_date={{{date_list}}}"
        )
        return self.spark.read.load(
            partition_paths, "parquet", self._stored_schema, basePath=self.path
        )
