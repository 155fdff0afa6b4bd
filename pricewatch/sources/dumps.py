"""Read database dumps that use the feed's column names and day-first date strings."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat,
    encode,
    get,
    is_valid_utf8,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import StructType

from pricewatch.functions.amounts import parse_number
from pricewatch.functions.dates import parse_day_first
from pricewatch.operators.joins import join_lookup, broadcast_if_small
from pricewatch.sources.scans import require_columns
from pricewatch.sources.schemas import (
    FEED_COLUMN_MAPPING,
    SNAPSHOT_SCHEMA,
    STATE_SCHEMA,
    TEXT_DATED_SNAPSHOT_SCHEMA,
    TEXT_DATED_STATE_SCHEMA,
)
from pricewatch.sources.text_files import LATIN_1, read_splits
from pricewatch.storage.scratch import materialize

# Map snapshot and state columns to their names in the source database.
_SNAPSHOT_COLUMN_MAPPING = {**FEED_COLUMN_MAPPING, "snapshot_date": "data"}
_STATE_COLUMN_MAPPING = {
    "listing_id": "id_anuncio",
    "first_violation_date": "data_irregular",
    "violation_days": "dias_irregular",
}

RECORD_TYPES = {
    field.name: field.dataType.simpleString()
    for field in (*SNAPSHOT_SCHEMA, *STATE_SCHEMA)
}

# Matches a comma followed by a quoted or unquoted field.
_CSV_FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^",]*+)'


def scan_dump_records(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the CSV files in a folder, expecting one record per line.

    Each row has the source ``path`` and ``file_name``, the raw ``record`` bytes, and the file's
    column names in ``header``. Files are read in splits and their lines are materialized once.
    """
    reader = spark.read.options(lineSep="\n", recursiveFileLookup=True)
    # Latin-1 round-trips arbitrary bytes, so invalid UTF-8 can be detected and preserved.
    record = encode(regexp_replace("line", r"\r\z", ""), LATIN_1).alias("record")
    position = struct("split_start", monotonically_increasing_id().alias("tick")).alias(
        "place"
    )
    splits_df = read_splits(reader, folder, LATIN_1).select(
        "path", "file_name", position, record
    )
    lines_df = materialize(splits_df.filter("length(record) > 0"))
    first_lines_df = lines_df.groupBy("path").agg(
        F.min(struct("place", "record")).alias("top")
    )
    headers_df = first_lines_df.select(
        "path",
        col("top.place").alias("header_place"),
        transform(
            _split_csv_fields(col("top.record").cast("string")), _unquote_field
        ).alias("header"),
    )
    joined_df = join_lookup(
        lines_df, broadcast_if_small(materialize(headers_df)), ["path"]
    )
    return joined_df.filter("place != header_place").drop("place", "header_place")


def parse_dump_records(records_df: DataFrame) -> DataFrame:
    """Add a ``malformed`` flag and the typed snapshot and state columns, matched by header name.

    A record is malformed if it has invalid UTF-8, a misplaced quote or the wrong number of fields;
    all its values are then null. Missing columns and unparseable dates or numbers are also null.
    """
    text = col("record").cast("string")
    is_well_formed = (
        is_valid_utf8(text)
        & (array_join("fields", ",") == text)
        & (size("fields") == size("header"))
    )

    def get_field(source_name: str) -> Column:
        position = (array_position("header", source_name) - 1).cast("int")
        return when(~col("malformed"), get("fields", position))

    def parse_column(name: str, data_type: str) -> Column:
        if data_type == "date":
            return parse_day_first(name)
        return (
            col(name) if data_type == "string" else parse_number(col(name), data_type)
        )

    return (
        records_df.withColumn("fields", _split_csv_fields(text))
        .withColumn("malformed", ~is_well_formed)
        .withColumns(
            {
                name: get_field(source)
                for name, source in (
                    _SNAPSHOT_COLUMN_MAPPING | _STATE_COLUMN_MAPPING
                ).items()
            }
        )
        .withColumns({name: _unquote_field(col(name)) for name in RECORD_TYPES})
        .withColumns(
            {
                name: parse_column(name, data_type)
                for name, data_type in RECORD_TYPES.items()
            }
        )
        .drop("fields", "header")
    )


def _split_csv_fields(line: Column) -> Column:
    return regexp_extract_all(concat(lit(","), line), lit(_CSV_FIELD_PATTERN), 1)


def _unquote_field(field: Column) -> Column:
    """Unquote a CSV field. An empty field becomes null if unquoted, or an empty string if quoted."""
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).when(field != "", field)


def scan_snapshot_dump(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Read a snapshot history dump into the ``listing_snapshots`` input schema."""
    return _scan_dump(
        spark, path, fmt, TEXT_DATED_SNAPSHOT_SCHEMA, _SNAPSHOT_COLUMN_MAPPING
    )


def scan_state_dump(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Read a state table dump into the ``violation_state`` input schema."""
    return _scan_dump(spark, path, fmt, TEXT_DATED_STATE_SCHEMA, _STATE_COLUMN_MAPPING)


def _scan_dump(
    spark: SparkSession,
    path: str,
    fmt: str,
    schema: StructType,
    column_mapping: Mapping[str, str],
) -> DataFrame:
    """Read a dump by column name, ignoring extra columns and casting invalid numbers to null."""
    options = {"header": True, "escape": '"'} if fmt == "csv" else {}
    dump_df = spark.read.load(path, fmt, **options)
    require_columns(dump_df, column_mapping.values(), path)
    columns = [
        col(column_mapping[field.name]).try_cast(field.dataType) for field in schema
    ]
    return dump_df.select(columns).toDF(*schema.names)
