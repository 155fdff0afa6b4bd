"""Directory listings and marker files on any Hadoop-compatible file system."""

from collections.abc import Callable

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def any_path_matches(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Hash the path, size and modification time of every file at or under ``paths``."""
    files = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    digest_expr = "hex(zeroifnull(bit_xor(xxhash64(path, length, modificationTime))))"
    return files.selectExpr(digest_expr).first()[0]


def full_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, so that it resolves the same outside the JVM."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def leave_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. Creation is atomic, so it can safely signal completion."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.create(hadoop_path).close()


def run_once(spark: SparkSession, marker: str, step: Callable[[], object]) -> None:
    """Run ``step`` unless its completion ``marker`` already exists.

    An interrupted step is rerun from the start, so it must be idempotent.
    """
    if not exists(spark, marker):
        step()
        leave_marker(spark, marker)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
