"""Reading and writing web archives in the Zstandard WARC format (``.warc.zst``).

Executors stream the files directly, one record at a time, through PyArrow's file systems.
"""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import groupby
from string import punctuation
from typing import TypeVar
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    isnull,
    length,
    sha2,
    substring,
    substring_index,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pricewatch.functions.nulls import all_not_null
from pricewatch.llm import warc_format
from pricewatch.llm.batches import BATCH_BYTES, slice_texts_by_bytes, utf8
from pricewatch.llm.dictionaries import COMPRESSION_LEVEL, train_dictionary
from pricewatch.operators.evaluation import shuffle_partitions
from pricewatch.operators.joins import join_lookup_salted, broadcast_if_small
from pricewatch.storage.folders import full_uri, make_folder
from pricewatch.storage.scratch import materialize

ARCHIVE_BYTES = 128 << 20
SPLIT_BYTES = 256 << 20
PAGE_ID_FIELD = "page-id"

_SUFFIX = ".warc.zst"
_DICTIONARY_BYTES = 110 << 10
_DICTIONARY_PAGES = 1000
_DICTIONARY_PAGE_BYTES = 8192
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_NAMED_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
_RECORDS_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        **dict.fromkeys(_NAMED_FIELDS, pa.string()),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)

Item = TypeVar("Item")


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list the ``.warc.zst`` files under ``path`` as an ``archive`` column of URIs."""
    reader = spark.read.options(pathGlobFilter=f"*{_SUFFIX}", recursiveFileLookup=True)
    return (
        reader.format("binaryFile")
        .load(path)
        .selectExpr("_metadata.file_path AS archive")
    )


def read_archives(
    archives: DataFrame,
    max_record_bytes: int = warc_format.MAX_RECORD_BYTES,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read the files listed in the ``archive`` column, returning one row per WARC record.

    Each row has the ``archive``, the frame ``offset`` and ``length``, common headers as columns,
    all ``fields`` keyed by lowercase name, and the ``payload`` without HTTP headers. The version,
    required fields, length and digests are validated. A record that is corrupt or larger than
    ``max_record_bytes`` gets an ``error`` instead of a payload and does not affect other records.
    Empty files and null URIs produce no rows, and duplicate URIs are read once.

    Files larger than ``split_bytes`` are split at frame boundaries and decoded by multiple tasks.
    """

    def plan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["archive"].to_pylist()):
            with _open(uri) as file:
                starts, stops = zip(
                    *warc_format.ArchiveReader(file).splits(split_bytes)
                )
            yield pa.record_batch(
                {"archive": [uri] * len(starts), "start": starts, "stop": stops}
            )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splits = (split.values() for batch in batches for split in batch.to_pylist())
        rows = (
            row for split in splits for row in _read_split(*split, max_record_bytes)
        )
        for row_batch in _batch_by_size(rows, BATCH_BYTES):
            yield pa.RecordBatch.from_pylist(list(row_batch), _RECORDS_SCHEMA)

    files = archives.select("archive").where(all_not_null("archive")).distinct()
    num_partitions = shuffle_partitions(files)
    file_splits = files.repartition(num_partitions).mapInArrow(
        plan_splits, "archive string, start long, stop long"
    )
    return file_splits.repartition(num_partitions).mapInArrow(
        read_partition, from_arrow_schema(_RECORDS_SCHEMA)
    )


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write a record per (``page_id``, ``url``, ``html``) row; return the materialized manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response and the rest as revisits. Null HTML becomes an empty payload, a missing
    URL becomes ``about:blank``, and a page without an id is always a response. Duplicate rows
    produce duplicate records. ``captured_at`` defaults to now. The compression dictionary is
    trained on the leading bytes of 1,000 pages and only affects archive size.

    The manifest lists each ``archive`` and its number of ``records``. An archive is moved to its
    final path only once it is complete, and a retried task writes to the same paths.
    """
    spark = pages.sparkSession
    captured_at_utc = (captured_at or datetime.now(timezone.utc)).astimezone(
        timezone.utc
    )
    make_record = partial(_page_record, date=f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}")
    payloads = pages.select("page_id", "url", utf8("html").alias("payload"))
    dictionary = _fit_dictionary(payloads, make_record)
    make_folder(spark, output_dir)
    output_uri = full_uri(spark, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            COMPRESSION_LEVEL, zstd_dict, write_checksum=True
        )
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_texts_by_bytes(batch["payload"])
        )
        records = (
            make_record(**page) for chunk in chunks for page in chunk.to_pylist()
        )
        frames = ((len(frame), frame) for frame in map(compressor.compress, records))
        for file_index, frame_batch in enumerate(_batch_by_size(frames, archive_bytes)):
            archive_uri = f"{output_uri}/part-{TaskContext.get().partitionId():06}-{file_index:03}{_SUFFIX}"
            record_count = _write_archive(archive_uri, dictionary, frame_batch)
            yield pa.record_batch({"archive": [archive_uri], "records": [record_count]})

    pages_with_originals = _with_originals(payloads, min_revisit_bytes)
    return materialize(
        pages_with_originals.mapInArrow(write_partition, "archive string, records long")
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return page metadata for ``write_archives`` records, joining revisits to their responses.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest`` (without algorithm prefix),
    ``record_type``, ``refers_to`` (the original page id) and ``error``. Payloads are never
    shuffled. A revisit with no response of matching id and digest gets a ``missing_response`` error.
    """
    metadata = records.select(
        col("fields")[PAGE_ID_FIELD].try_cast("long").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        coalesce("refers_to", "record_id").alias("response_id"),
        "error",
    )
    pages = materialize(metadata)
    is_revisit = col("record_type").eqNullSafe("revisit")
    join_keys = ["response_id", "payload_digest"]
    is_response = ~is_revisit & isnull("error")
    originals = pages.groupBy(*join_keys).agg(
        F.min(when(is_response, col("page_id"))).alias("refers_to"),
        F.min(when(is_response, col("payload_bytes"))).alias("n"),
        count_if(is_revisit).alias("revisits"),
    )
    referenced_originals = originals.where("revisits > 0")
    revisits = join_lookup_salted(
        pages.where(is_revisit), referenced_originals, join_keys, "revisits"
    ).withColumns(
        {
            "payload_bytes": col("n"),
            "error": coalesce("error", when(isnull("n"), "missing_response")),
        }
    )
    resolved = pages.where(~is_revisit).unionByName(revisits, allowMissingColumns=True)
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "error",
    ]
    return resolved.select(columns)


def _with_originals(payloads: DataFrame, min_bytes: int) -> DataFrame:
    """Add each revisit's ``original`` page id. Finding duplicates shuffles digests, not payloads."""
    hashed = payloads.withColumn("digest", unhex(sha2("payload", 256)))
    eligible = hashed.where(all_not_null("page_id") & (length("payload") >= min_bytes))
    digests = materialize(eligible.select("page_id", "digest"))
    groups = digests.groupBy("digest").agg(
        expr("min(page_id) AS original"), expr("count(*) n")
    )
    duplicates = join_lookup_salted(
        digests, groups.where("n > 1"), ["digest"], "n", "inner"
    )
    revisits = materialize(duplicates.where("page_id != original").drop("n").distinct())
    return hashed.join(
        broadcast_if_small(revisits), ["page_id", "digest"], "left"
    ).drop("digest")


def _fit_dictionary(payloads: DataFrame, make_record: Callable[..., bytes]) -> bytes:
    """Train a compression dictionary on a bounded sample; return empty bytes if it is too small."""
    truncated_payload = substring("payload", 1, _DICTIONARY_PAGE_BYTES)
    sample = payloads.withColumn("payload", truncated_payload).take(_DICTIONARY_PAGES)
    records = [
        make_record(page.page_id, page.url, bytes(page.payload)) for page in sample
    ]
    dictionary = train_dictionary(records, _DICTIONARY_BYTES)
    return dictionary if warc_format.is_trained(dictionary) else b""


def _page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: int | None = None,
    *,
    date: str,
) -> bytes:
    digest = warc_format.sha1_label(payload)
    is_revisit = original is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\0- \x7f]", lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": digest,
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(original, digest) if is_revisit else None,
        PAGE_ID_FIELD.title(): page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = _HTTP_HEAD % len(payload)
    return warc_format.format_record(
        fields, http_headers if is_revisit else http_headers + payload
    )


def _record_id(page_id: int | None, digest: str) -> str:
    """Build a deterministic id, so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _write_archive(uri: str, dictionary: bytes, frames: Iterable[bytes]) -> int:
    file_system, path = _resolve_filesystem(uri)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    record_count = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=BATCH_BYTES
    ) as file:
        file.write(warc_format.dictionary_frame(dictionary))
        for frame in frames:
            file.write(frame)
            record_count += 1
    file_system.move(temp_path, path)
    return record_count


def _read_split(
    uri: str, start: int, stop: int, max_record_bytes: int
) -> Iterator[tuple[int, dict]]:
    """Yield ``(size, row)`` for each record in a byte range of an archive."""
    with _open(uri) as file:
        for frame in warc_format.ArchiveReader(file, max_record_bytes).frames(
            start, stop
        ):
            row = {"archive": uri, "offset": frame.offset, "length": frame.length}
            if frame.error:
                yield len(uri), {**row, "error": frame.error}
                continue
            record = warc_format.parse_record(frame.content)
            named_fields = {
                column: record.fields.get(name)
                for column, name in _NAMED_FIELDS.items()
            }
            yield len(uri) + len(frame.content), {
                **row,
                **named_fields,
                **record._asdict(),
            }


def _open(uri: str) -> pa.NativeFile:
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", quote(uri, safe=punctuation)))


def _batch_by_size(
    sized_items: Iterable[tuple[int, Item]], target_size: int
) -> Iterator[Iterator[Item]]:
    """Split a ``(size, item)`` stream into batches of about ``target_size`` without buffering."""
    total_size = 0

    def assign_batch_index(entry: tuple[int, Item]) -> int:
        nonlocal total_size
        total_size += entry[0]
        return (total_size - entry[0]) // target_size

    return (
        (item for _, item in batch)
        for _, batch in groupby(sized_items, assign_batch_index)
    )
