"""Read the input tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pricewatch.functions.nulls import all_not_null
from pricewatch.sources import scans
from pricewatch.sources.schemas import TABLE_SCHEMAS, TEXT_DATED_SNAPSHOT_SCHEMA


def table_path(data_dir: str, table: str) -> str:
    """Return a table's path under ``data_dir``. The table may be a single file or a directory."""
    return f"{data_dir}/{table}.parquet"


class Tables:
    """Typed access to the tables in a data directory."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir

    def path(self, table: str) -> str:
        """Return the path of a table."""
        return table_path(self.data_dir, table)

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema, without parsing any values."""
        if TABLE_SCHEMAS[table] is TEXT_DATED_SNAPSHOT_SCHEMA:
            return scans.scan_text_dated_snapshots(self.spark, self.path(table))
        return scans.scan(self.spark, self.path(table), TABLE_SCHEMAS[table])

    def snapshots(self, day: date | None = None) -> DataFrame:
        """Read listing snapshots with parsed dates, optionally filtered to ``day``."""
        return scans.scan_snapshots(self.spark, self.path("listing_snapshots"), day=day)

    def dated_snapshots(self, *required_columns: str) -> DataFrame:
        """Read the snapshots that have a valid date and no nulls in ``required_columns``."""
        return self.snapshots().filter(all_not_null("snapshot_date", *required_columns))

    def restricted_snapshots(self, day: date | None = None) -> DataFrame:
        """Read restricted-product snapshots with parsed dates, optionally filtered to ``day``."""
        return scans.scan_snapshots(
            self.spark, self.path("restricted_snapshots"), day=day
        )

    def violation_state(self) -> DataFrame:
        """Read the stored start date and duration of each price violation."""
        return scans.scan_violation_state(self.spark, self.path("violation_state"))

    def restricted_state(self) -> DataFrame:
        """Read the stored start date and duration of each restricted-product listing."""
        return scans.scan_violation_state(self.spark, self.path("restricted_state"))

    def exports(self) -> DataFrame:
        """Read the feed exports pending ingestion."""
        return scans.scan_exports(self.spark, self.path("listing_exports"))

    def recipients(self) -> DataFrame:
        """Read the notice recipients."""
        return scans.scan_recipients(self.spark, self.path("notice_recipients"))
