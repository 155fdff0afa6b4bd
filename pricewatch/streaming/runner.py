"""Read tables as file streams and run streaming queries that write to output tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from pricewatch.functions.nulls import all_not_null
from pricewatch.operators.evaluation import session_settings
from pricewatch.sources.scans import is_partitioned_by_day, with_typed_date
from pricewatch.sources.schemas import TABLE_SCHEMAS
from pricewatch.sources.tables import Tables
from pricewatch.storage.folders import any_path_matches, is_file
from pricewatch.storage.versions import KeyedTable

# By default, Spark ignores files that are more than a week older than the newest file.
_MAX_FILE_AGE = "36500d"

# By default, Spark runs one listing task per file in a batch, each reporting back to the driver.
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch size and trigger interval for a streaming query.

    If ``poll_every`` is set, for example to ``"1 minute"``, the job keeps polling for new files
    until it is stopped.
    """

    files_per_batch: int = 10_000
    poll_every: str | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader limited to ``files_per_batch`` files per trigger."""
        reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
        return reader.option("maxFilesPerTrigger", self.files_per_batch)


DEFAULT_TRIGGER = TriggerConfig()


def stream_table(tables: Tables, table_name: str, pace: TriggerConfig) -> DataFrame:
    """Read a table as a file stream using its declared schema."""
    path = tables.path(table_name)
    if is_partitioned_by_day(tables.spark, path):
        raise ValueError(
            f"{path} has its days replaced, and a stream needs files that stay put."
        )
    if any_path_matches(tables.spark, f"{path}/version=*"):
        raise ValueError(
            f"{path} holds whole versions, and a stream would count their rows again."
        )
    if is_file(tables.spark, path):
        # The file source requires a directory or a glob, so express a single file as a glob.
        parent_dir, file_name = path.rsplit("/", 1)
        path = f"{parent_dir}/{{{file_name}}}"
    return pace.reader(tables.spark).schema(TABLE_SCHEMAS[table_name]).parquet(path)


def stream_observations(
    tables: Tables, table_name: str, pace: TriggerConfig, *required_cols: str
) -> DataFrame:
    """Stream the rows of a history table that have a valid date and non-null ``required_cols``."""
    observations = with_typed_date(stream_table(tables, table_name, pace))
    return observations.filter(all_not_null("snapshot_date", *required_cols))


def run_stream(
    stream_df: DataFrame,
    job_dir: str,
    pace: TriggerConfig,
    on_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Call ``on_batch`` with each micro-batch and its ID, checkpointing under ``job_dir``."""
    trigger = (
        {"processingTime": pace.poll_every}
        if pace.poll_every
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{job_dir}/checkpoint")
        .trigger(**trigger)
        .foreachBatch(on_batch)
    )
    spark = stream_df.sparkSession
    with session_settings(
        spark, {_LISTING_PARALLELISM_SETTING: spark.sparkContext.defaultParallelism}
    ):
        query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def upsert_streaming_aggregate(
    agg_df: DataFrame, keys: Sequence[str], job_dir: str, pace: TriggerConfig
) -> DataFrame:
    """Upsert a streaming aggregate's changed rows into a keyed table and return its contents."""
    table = KeyedTable(agg_df.sparkSession, f"{job_dir}/table", agg_df.schema, keys)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # The batch is already committed, but it must still run for Spark to update its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, batch_id)

    run_stream(agg_df, job_dir, pace, upsert_batch, output_mode="update")
    return table.read()
