"""Versioned tables with atomic commits, so that readers never see a partial write."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from pricewatch.storage.folders import leave_marker, glob_paths
from pricewatch.storage.parquet import save_table

_COMPLETE = "_COMPLETE"
_KEY_BUCKETS = 4096


class VersionedTable:
    """A table that is replaced by writing a new ``version=N`` directory and a commit marker.

    An uncommitted version is ignored by readers and overwritten by the next attempt. Older
    versions are left for the storage system's retention policy to expire.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema

    def versions(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        markers = glob_paths(self.spark, f"{self.path}/version=*/{_COMPLETE}")
        return sorted(
            int(marker.split("/")[-2].removeprefix("version=")) for marker in markers
        )

    def next_version(self) -> int:
        """Return the version number that ``publish`` uses by default."""
        return max(self.versions(), default=0) + 1

    def newest_folder(self) -> str | None:
        """Return the path of the latest committed version, or None if there is none."""
        versions = self.versions()
        return self._folder(versions[-1]) if versions else None

    def read(self, version: int | None = None) -> DataFrame:
        """Read one version, defaulting to the latest."""
        versions = self.versions()[-1:] if version is None else [version]
        return self.read_together(versions)

    def read_together(self, versions: Sequence[int]) -> DataFrame:
        """Read the union of ``versions``, which may be empty if the table declares a schema."""
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return reader.parquet(*map(self._folder, versions))

    def stage(self, df: DataFrame, version: int) -> DataFrame:
        """Write ``df`` as an uncommitted version and return the stored rows for validation."""
        return save_table(df, self._folder(version))

    def commit(self, version: int) -> None:
        """Make a staged version visible to readers."""
        leave_marker(self.spark, f"{self._folder(version)}/{_COMPLETE}")

    def publish(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Stage and commit a version, by default the next one, and return the stored rows.

        An already committed version is left unchanged, which makes replays idempotent.
        """
        if version is None:
            version = self.next_version()
        elif version in self.versions():
            return self.read(version)
        stored_df = self.stage(df, version)
        self.commit(version)
        return stored_df

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version}"


class KeyedTable:
    """A merge-on-read table with one row per key, updated by streaming upserts.

    Each batch writes only its changed rows, and readers take the latest row per key. Every
    ``compact_every`` batches, the changes are compacted into a full snapshot to keep reads fast.
    Files are sorted by a hash bucket of the key, so lookups skip the Parquet pages of other buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        compact_every: int = 20,
    ) -> None:
        stored_schema = (
            StructType(list(schema.fields))
            .add("batch_id", "long")
            .add("bucket", "long")
        )
        self.changes = VersionedTable(spark, f"{path}/changes", stored_schema)
        self.full_copies = VersionedTable(spark, f"{path}/compacted", stored_schema)
        self.columns = schema.names
        self.keys = list(keys)
        self.compact_every = compact_every

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df``, which must contain at most one row per key."""
        changes_df = df.select(
            *self.columns, lit(batch_id).cast("long").alias("batch_id")
        )
        self.changes.publish(self._by_bucket(changes_df), batch_id)
        if len(self._uncompacted_batches()) >= self.compact_every:
            self.full_copies.publish(
                self._by_bucket(self._newest(self._stored_rows())), batch_id
            )

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a batch's changes are already committed."""
        return batch_id in self.changes.versions()

    def read(self, keys_of: DataFrame | None = None) -> DataFrame:
        """Return the latest row for each key, optionally limited to the keys in ``keys_of``."""
        df = self._stored_rows()
        if keys_of is not None:
            buckets = [
                str(row[0])
                for row in keys_of.select(self._bucket()).distinct().collect()
            ]
            df = df.filter(f"bucket IN ({', '.join(buckets) or 'NULL'})")
            df = df.join(keys_of.select(self.keys).distinct(), self.keys, "left_semi")
        return self._newest(df).select(self.columns)

    def _bucket(self) -> Column:
        return pmod(xxhash64(*self.keys), lit(_KEY_BUCKETS))

    def _by_bucket(self, df: DataFrame) -> DataFrame:
        return df.withColumn("bucket", self._bucket()).sortWithinPartitions("bucket")

    def _uncompacted_batches(self) -> list[int]:
        last_compacted_id = max(self.full_copies.versions(), default=-1)
        return [
            batch_id
            for batch_id in self.changes.versions()
            if batch_id > last_compacted_id
        ]

    def _stored_rows(self) -> DataFrame:
        changes_df = self.changes.read_together(self._uncompacted_batches())
        return self.full_copies.read().unionByName(changes_df)

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*df.columns), "batch_id").alias("newest")
        return df.groupBy(self.keys).agg(latest_row).select("newest.*")
