"""A landing directory that safely stores delivered files with arbitrary names."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, sha2

from pricewatch.operators.evaluation import repartition_by_keys
from pricewatch.operators.joins import join_lookup
from pricewatch.sinks.files import write_files
from pricewatch.storage.versions import VersionedTable


def stored_name() -> Column:
    """Return the SHA-256 hash of ``file_name``, used as the file's name in a drop folder."""
    return sha2("file_name", 256).alias("file_name")


class DropFolder:
    """Files stored under hashed names, with a sidecar table of the original names.

    An original name may be too long for the file system, or cause Spark to skip the file,
    decompress it or treat the name as a glob pattern. Hashing the name avoids these problems.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._names = VersionedTable(spark, f"{path}_names", "file_name string")

    def place(self, files: DataFrame) -> None:
        """Write the ``file_bytes`` of each ``file_name`` that is not already stored."""
        if self._names.versions():
            files = files.join(self._placed(), "file_name", "left_anti")
        renamed_df = repartition_by_keys(files, "file_name").withColumn(
            "file_name", stored_name()
        )
        write_files(renamed_df, self.path)
        self._names.publish(files.select("file_name"))

    def with_delivered_names(
        self, df: DataFrame, only: list[str] | None = None
    ) -> DataFrame:
        """Map each hashed ``file_name`` back to the original, leaving unmatched names unchanged.

        Pass the paths that ``df`` was read from as ``only`` to exclude other files from the join.
        """
        name_lookup = self._placed().select(
            stored_name(), col("file_name").alias("given")
        )
        if only is not None:
            digests = filter(str.isalnum, (path.rsplit("/", 1)[-1] for path in only))
            name_lookup = name_lookup.filter(
                "file_name IN ('{}')".format("', '".join(digests))
            )
        joined_df = join_lookup(df, name_lookup, ["file_name"])
        return joined_df.withColumn("file_name", coalesce("given", "file_name")).drop(
            "given"
        )

    def _placed(self) -> DataFrame:
        return self._names.read_together(self._names.versions())
