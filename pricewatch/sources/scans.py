"""Read individual tables from Parquet, ORC, JSON or CSV."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col
from pyspark.sql.types import StructType

from pricewatch.errors import MissingColumnsError
from pricewatch.functions.dates import (
    day_first_variants,
    format_day_first,
    parse_day_first,
)
from pricewatch.operators.evaluation import with_pushdown_barrier
from pricewatch.operators.filters import keep_on_date
from pricewatch.sources import schemas
from pricewatch.storage.delimited import read_delimited
from pricewatch.storage.folders import any_path_matches
from pricewatch.storage.versions import VersionedTable


def scan(
    spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet"
) -> DataFrame:
    """Read a table as stored, with an explicit schema. Use the latest version if it is versioned."""
    path = VersionedTable(spark, path).newest_folder() or path
    if fmt == "csv":
        return read_delimited(spark, path, schema)
    return spark.read.format(fmt).schema(schema).load(path)


def scan_snapshots(
    spark: SparkSession, path: str, fmt: str = "parquet", day: date | None = None
) -> DataFrame:
    """Read snapshots with parsed dates, whether dates are stored as strings or as partitions.

    If ``day`` is given, read only that date. The filter applies to the partition column or the raw
    date string, so the reader can skip data through partition pruning or predicate pushdown.
    """
    if is_partitioned_by_day(spark, path):
        df = scan(spark, path, schemas.PARTITIONED_SNAPSHOT_SCHEMA, fmt).select(
            schemas.SNAPSHOT_COLUMNS
        )
        return keep_on_date(df, day) if day else df
    df = scan(spark, path, schemas.TEXT_DATED_SNAPSHOT_SCHEMA, fmt)
    if day:
        df = df.filter(col("snapshot_date").isin(day_first_variants(day)))
    return with_typed_date(df)


def scan_text_dated_snapshots(
    spark: SparkSession, path: str, fmt: str = "parquet"
) -> DataFrame:
    """Read snapshots from either storage layout with string dates, including unparseable ones."""
    if not is_partitioned_by_day(spark, path):
        return scan(spark, path, schemas.TEXT_DATED_SNAPSHOT_SCHEMA, fmt)
    date_string = coalesce(format_day_first("snapshot_date"), "unread_date")
    df = scan(spark, path, schemas.PARTITIONED_SNAPSHOT_SCHEMA, fmt)
    return df.withColumn("snapshot_date", date_string).select(schemas.SNAPSHOT_COLUMNS)


def with_typed_date(df: DataFrame) -> DataFrame:
    """Parse the ``snapshot_date`` string into a date, or null if it is invalid."""
    parsed_df = df.withColumn("snapshot_date", parse_day_first("snapshot_date"))
    return with_pushdown_barrier(parsed_df, "snapshot_date")


def scan_violation_state(
    spark: SparkSession, path: str, fmt: str = "parquet"
) -> DataFrame:
    """Read a state table and parse its ``first_violation_date``."""
    state_df = scan(spark, path, schemas.TEXT_DATED_STATE_SCHEMA, fmt)
    return state_df.withColumn(
        "first_violation_date", parse_day_first("first_violation_date")
    )


def scan_recipients(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the report recipients, replacing a null ``cc`` with an empty array."""
    recipients_df = scan(spark, path, schemas.RECIPIENT_SCHEMA, fmt)
    return recipients_df.withColumn("cc", coalesce("cc", array()))


def scan_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read raw feed exports, validating their columns first because the feed is external."""
    require_columns(spark.read.parquet(path), schemas.EXPORT_SCHEMA.names, path)
    return scan(spark, path, schemas.EXPORT_SCHEMA)


def require_columns(df: DataFrame, names: Iterable[str], source: str) -> None:
    """Raise if a column is missing, since an explicit schema would silently read it as null."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise MissingColumnsError(f"{source} lacks the columns {', '.join(missing)}")


def is_partitioned_by_day(spark: SparkSession, path: str) -> bool:
    """Return whether the table is partitioned by ``snapshot_date``."""
    return any_path_matches(spark, f"{path}/snapshot_date=*")
