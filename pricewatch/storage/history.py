"""The listing history, stored as a typed table partitioned by date."""

import hashlib
from collections.abc import Iterable
from datetime import date
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    str_to_map,
    when,
)

from pricewatch.functions.amounts import MONEY_TOTAL
from pricewatch.functions.dates import parse_day_first
from pricewatch.sources.schemas import (
    PROVENANCE_COLUMNS,
    SNAPSHOT_COLUMNS,
    PARTITIONED_SNAPSHOT_SCHEMA,
)
from pricewatch.storage.folders import exists, glob_paths, run_once
from pricewatch.storage.parquet import (
    write_partitioned_by_day,
    day_partitioned_writer,
    replacing,
    replacing_partitions,
)
from pricewatch.storage.versions import VersionedTable

_CONTROL_TOTALS_SCHEMA = (
    f"snapshot_date date, row_count bigint, listing_count bigint, price_total {MONEY_TOTAL},"
    " stamp string"
)
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def compute_daily_control_totals(history: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute control totals and any ``extra_aggs`` for each ``snapshot_date``."""
    return history.groupBy("snapshot_date").agg(
        count("*").alias("row_count"),
        count_distinct("listing_id").alias("listing_count"),
        F.sum("price").cast(MONEY_TOTAL).alias("price_total"),
        *extra_aggs,
    )


def ingest_snapshot(rows: DataFrame, path: str) -> None:
    """Write ``rows`` to a date-partitioned history, overwriting only the affected partitions."""
    write_partitioned_by_day(_select_stored_columns(rows), path, replacing_partitions)


class StoredHistory:
    """A history table in plain partitioned Parquet, with progress markers in a sibling directory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._log = f"{path}_log"
        self._staged = VersionedTable(
            spark, f"{self._log}/staged", PARTITIONED_SNAPSHOT_SCHEMA
        )

    def open(self, raw_history: DataFrame) -> "StoredHistory":
        """Seed the table on first use and complete any interrupted rewrite.

        ``raw_history`` is the seed data, with ``snapshot_date`` as a string.
        """
        run_once(self.spark, f"{self._log}/claimed", self._require_vacant)
        run_once(self.spark, f"{self._log}/seeded", lambda: self._seed(raw_history))
        self._apply_staged()
        return self

    def read(self) -> DataFrame:
        """Read the stored observations. Filters on ``snapshot_date`` use partition pruning."""
        return (
            self.spark.read.schema(PARTITIONED_SNAPSHOT_SCHEMA)
            .parquet(self.path)
            .select(SNAPSHOT_COLUMNS)
        )

    def read_days(self, days: Iterable[date]) -> DataFrame:
        """Read the given date partitions, with provenance columns, without listing any others."""
        date_list = ",".join(day.isoformat() for day in days)
        partition_paths = glob_paths(
            self.spark, f"{self.path}/snapshot_date={{{date_list}}}"
        )
        df = self.spark.read.load(
            partition_paths, "parquet", PARTITIONED_SNAPSHOT_SCHEMA, basePath=self.path
        )
        return df.select(*SNAPSHOT_COLUMNS, *PROVENANCE_COLUMNS)

    def figures(self) -> DataFrame:
        """Return daily control totals for the whole history, recomputing only changed partitions.

        Totals are stored with a fingerprint of their source files, so they stay correct no matter
        which job has since modified a partition or at what point that job was interrupted.
        """
        df = self.read()
        fingerprints = _fingerprint_partitions(df.inputFiles())
        partition_key = coalesce(
            col("snapshot_date").cast("string"), lit(_NULL_PARTITION)
        )
        totals_table = VersionedTable(
            self.spark, f"{self._log}/figures", _CONTROL_TOTALS_SCHEMA
        )
        previous_totals = totals_table.read()
        previous_fingerprints = (
            previous_totals.select(partition_key, "stamp").collect()
            if totals_table.versions()
            else []
        )
        is_unchanged = partition_key.isin(
            [
                key
                for key, digest in previous_fingerprints
                if fingerprints.get(key) == digest
            ]
        )
        fingerprint = str_to_map(lit(",".join(map(":".join, fingerprints.items()))))[
            partition_key
        ]
        new_totals = compute_daily_control_totals(df.filter(~is_unchanged)).withColumn(
            "stamp", fingerprint
        )
        return totals_table.publish(
            previous_totals.filter(is_unchanged).unionByName(new_totals)
        ).drop("stamp")

    def append(self, rows: DataFrame) -> None:
        """Append rows as new files without modifying existing ones."""
        day_partitioned_writer(_select_stored_columns(rows)).mode("append").parquet(
            self.path
        )

    def replace_days(self, rows: DataFrame) -> None:
        """Overwrite date partitions with externally sourced rows that can be reloaded on restart."""
        ingest_snapshot(rows, self.path)

    def rewrite_days(self, rows: DataFrame) -> None:
        """Overwrite date partitions with rows derived from those same partitions.

        A failure between deleting a partition and moving in its replacement would lose data
        permanently, so the new rows are staged first and ``open`` applies any pending change.
        """
        self._staged.publish(_select_stored_columns(rows))
        self._apply_staged()

    def _require_vacant(self) -> None:
        if exists(self.spark, self.path):
            raise FileExistsError(f"{self.path} is not a history stored by these jobs.")

    def _seed(self, raw_history: DataFrame) -> None:
        parsed_date = parse_day_first("snapshot_date")
        typed_df = raw_history.withColumns(
            {
                "snapshot_date": parsed_date,
                "unread_date": when(parsed_date.isNull(), col("snapshot_date")),
            }
        )
        write_partitioned_by_day(typed_df, self.path, replacing)

    def _apply_staged(self) -> None:
        if staged_versions := self._staged.versions():
            marker = f"{self._log}/applied-{staged_versions[-1]}"
            run_once(self.spark, marker, lambda: self.replace_days(self._staged.read()))


def _select_stored_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        *SNAPSHOT_COLUMNS,
        *(name for name in PROVENANCE_COLUMNS if name in rows.columns),
    )


def _fingerprint_partitions(files: Iterable[str]) -> dict[str, str]:
    """Hash the file paths of each date partition. Relies on Spark never reusing a file name."""
    files_by_day = groupby(
        sorted(files), lambda file: file.split("/")[-2].removeprefix("snapshot_date=")
    )
    return {
        day: hashlib.md5("".join(paths).encode()).hexdigest()
        for day, paths in files_by_day
    }
