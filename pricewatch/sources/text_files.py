"""Read a folder of text files as numbered lines."""

import re
from codecs import BOM_UTF8
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat_ws,
    count,
    decode,
    expr,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
)
from pyspark.sql.streaming import DataStreamReader

from pricewatch.storage.parquet import save_table
from pricewatch.storage.scratch import scratch_folder

LATIN_1 = "ISO-8859-1"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def scan_text_lines(
    spark: SparkSession,
    folder: str,
    charset: str = LATIN_1,
    only: list[str] | None = None,
    staging: str | None = None,
    marked: DataFrame | None = None,
) -> DataFrame:
    """Return (``file_name``, ``line_no``, ``line``) for each line, splitting on CRLF, LF or CR.

    ``only`` restricts the scan to the given ``path`` values from ``list_files``. Intermediate
    tables are overwritten in ``staging``, which defaults to a new scratch folder.

    Spark's line reader strips a leading UTF-8 BOM (EF BB BF), although those bytes are valid text
    in a single-byte charset. Each file is therefore checked for a BOM, which is restored if found.
    To skip the check, pass ``marked`` with the ``file_name`` of every file that starts with a BOM.
    """
    staging = staging or scratch_folder(spark, "lines")
    path_filter = lit(True) if only is None else _is_path_in(only)
    splits_df = (
        read_splits(spark.read, folder, charset).filter(path_filter).drop("path")
    )
    lines_df = number_lines(splits_df, f"{staging}/lines")
    if marked is None:
        files_df = list_files(spark.read, folder).filter(path_filter)
        marked = save_table(
            files_df.filter(_file_starts_with(BOM_UTF8, "path")), f"{staging}/marked"
        )
    if marked.isEmpty():
        return lines_df
    bom_df = marked.select(
        "file_name",
        lit(1).alias("line_no"),
        decode(lit(BOM_UTF8), charset).alias("lead"),
    )
    joined_df = lines_df.join(bom_df, ["file_name", "line_no"], "full")
    return joined_df.withColumn("line", concat_ws("", "lead", "line")).drop("lead")


def list_files(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """List the ``path`` and ``file_name`` of each non-empty file without reading its content."""
    files_df = reader.format("binaryFile").schema(_BINARY_FILE_SCHEMA).load(folder)
    return files_df.select(*_file_columns())


def read_splits(
    reader: DataFrameReader, folder: str, charset: str = LATIN_1
) -> DataFrame:
    """Read decoded lines, each with its source file and the byte offset of its input split."""
    return reader.text(folder).select(
        *_file_columns(),
        col("_metadata.file_block_start").alias("split_start"),
        decode(col("value").cast("binary"), charset).alias("line"),
    )


def number_lines(splits_df: DataFrame, staging: str) -> DataFrame:
    """Number each file's lines from 1. The input must be unshuffled output of ``read_splits``.

    A task reads its split in order, so a line's number is its position in the split plus the line
    counts of earlier splits. This avoids moving a large file into one partition. Lines are
    materialized first because a rescan may use different split boundaries if the cluster resizes.
    """
    split_keys = ["file_name", "split_start"]
    staged_df = save_table(
        splits_df.withColumn("tick", monotonically_increasing_id()), staging
    )
    cumulative_lines = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets_df = (
        staged_df.groupBy(split_keys)
        .agg(count("*").alias("size"), F.max("tick").alias("last_tick"))
        .select(*split_keys, (cumulative_lines - col("last_tick")).alias("offset"))
    )
    return staged_df.join(offsets_df, split_keys).selectExpr(
        "file_name", "tick + offset AS line_no", "line"
    )


def _file_columns() -> list[Column]:
    # Spark URI-encodes the file name. Escape "+" so url_decode does not turn it into a space.
    escaped_name = replace("_metadata.file_name", lit("+"), lit("%2B"))
    path = col("_metadata.file_path")
    return [path.alias("path"), url_decode(escaped_name).alias("file_name")]


def _is_path_in(paths: list[str]) -> Column:
    """Build the ``IN`` predicate as a SQL string to avoid one JVM call per path."""
    return expr(
        "path IN ('{}')".format("', '".join(p.replace("'", r"\'") for p in paths))
    )


def _file_starts_with(prefix: bytes, path_column: str) -> Column:
    def has_prefix(uri: str) -> bool:
        encoded_uri = quote(uri, safe=punctuation)
        file_system, file_path = FileSystem.from_uri(
            re.sub("^s3[an]:", "s3:", encoded_uri)
        )
        with file_system.open_input_file(file_path) as file:
            return file.read(len(prefix)) == prefix

    def check_batch(uris: pa.Array) -> pa.Array:
        return pa.array(list(map(has_prefix, uris.to_pylist())), pa.bool_())

    return arrow_udf(check_batch, "boolean")(path_column)
