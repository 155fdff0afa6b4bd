"""Tests for writing and reading Zstandard-compressed WARC archives."""

import base64
import hashlib
import io
import struct

import pytest
import zstandard

from pricewatch.llm.dictionaries import train_dictionary
from pricewatch.llm.warc import (
    list_archives,
    read_archives,
    resolve_revisits,
    write_archives,
)
from pricewatch.llm.warc_format import (
    ArchiveReader,
    format_record,
    parse_record,
    sha1_label,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

WARC_HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x:1>",
    "WARC-Date": "2025-03-14",
}


def create_pages_df(spark, rows):
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return with_conflicting_columns(pages_df)


def expected_pages(rows, min_bytes=0):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    for page_id, payload in payloads:
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        matching_ids = [
            other_id
            for other_id, content in payloads
            if content == payload and other_id is not None
        ]
        is_revisit = (
            page_id is not None
            and len(payload) >= min_bytes
            and min(matching_ids) < page_id
        )
        type_and_ref = (
            ("revisit", min(matching_ids)) if is_revisit else ("response", None)
        )
        yield page_id, len(payload), digest, *type_and_ref, None


def read_frames(content, **limits):
    return list(ArchiveReader(io.BytesIO(content), **limits).frames())


def test_pages_round_trip_with_deduplicated_payloads(spark, out):
    rows = [(page_id, None, html) for page_id, html in EDGE_CASE_DOCUMENTS]
    rows += [
        (100 + n, f"a.example/{n} x\r\nWARC-Type: y", generate_text(n % 150))
        for n in range(200)
    ]
    rows.append((99, "", "WARC/1.1\r\n\r\nContent-Length: 1\r\n\r\n"))
    manifest_df = write_archives(
        create_pages_df(spark, rows), str(out / "a b"), archive_bytes=2000
    )
    assert_same_rows(resolve_revisits(read_archives(manifest_df)), expected_pages(rows))

    files = sorted(out.rglob("*.warc.zst"))
    assert len(files) == manifest_df.count() > 8
    assert all(file.read_bytes().startswith(b"\x5d\x2a\x4d\x18") for file in files)
    responses_df = read_archives(list_archives(spark, str(out))).filter(
        "record_type = 'response'"
    )
    assert {
        bytes(payload) for (payload,) in collect_sorted_rows(responses_df, "payload")
    } == {(html or "").encode() for _, _, html in rows}


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, out):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    manifest_df = write_archives(
        create_pages_df(spark, rows), str(out), min_revisit_bytes=3
    )
    records_df = read_archives(manifest_df)
    assert_same_rows(resolve_revisits(records_df), expected_pages(rows, min_bytes=3))
    orphans_df = resolve_revisits(records_df.filter("record_type = 'revisit'"))
    assert collect_sorted_rows(orphans_df, "page_id", "error") == [
        (4, "missing_response")
    ]


def test_empty_input_produces_no_archives(spark, out):
    manifest_df = write_archives(create_pages_df(spark, []), str(out))
    assert resolve_revisits(read_archives(manifest_df)).collect() == []


@pytest.mark.parametrize("pack", [bytes, zstandard.compress])
def test_reader_loads_dictionary_and_ignores_other_skippable_frames(pack):
    records = [
        format_record(WARC_HEADERS, generate_text(n).encode()) for n in range(100)
    ]
    dictionary = train_dictionary(records, 4096)
    compressor = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary)
    )
    dict_frame = struct.pack("<II", 0x184D2A5D, len(pack(dictionary))) + pack(
        dictionary
    )
    extension_frame = struct.pack("<II", 0x184D2A50, 3) + b"abc"
    content = dict_frame + extension_frame.join(map(compressor.compress, records))
    frames = read_frames(content)
    assert [frame.content for frame in frames] == records
    assert content[frames[7].offset :][: frames[7].length] == compressor.compress(
        records[7]
    )
    assert {frame.error for frame in read_frames(content[len(dict_frame) :])} == {
        "corrupt_frame"
    }


def test_reader_continues_after_corrupt_frames():
    # Synthetic corruption: a flipped bit, garbage bytes and a truncated final frame.
    valid_frame = zstandard.ZstdCompressor(write_checksum=True).compress(
        format_record(WARC_HEADERS, b"text")
    )
    corrupt_frame = valid_frame[:-1] + bytes([valid_frame[-1] ^ 1])
    oversized_frame = zstandard.compress(format_record(WARC_HEADERS, b"x" * 5000))
    frames = read_frames(
        valid_frame
        + corrupt_frame
        + valid_frame
        + b"junk"
        + oversized_frame
        + valid_frame[:-9],
        max_record_bytes=999,
    )
    expected_errors = [
        None,
        "corrupt_frame",
        None,
        "corrupt_frame",
        "record_too_large",
        "truncated_frame",
    ]
    assert [frame.error for frame in frames] == expected_errors
    assert read_frames(b"") == []


@pytest.mark.parametrize(
    ("old", "new", "error"),
    [
        (b"WARC-Type", b"warc-type", None),
        (b"Date: ", b"Date:\r\n\t", None),
        (b"WARC/1.1", b"WARC/9", "bad_version"),
        (b"WARC-Type:", b"WARC-Type", "bad_header_line"),
        (b"2025-03-14", b"14/03/2025", "bad_field:warc-date"),
        (b"WARC-Record-ID", b"Other", "bad_field:warc-record-id"),
        (b"Length: 4", b"Length: -4", "bad_field:content-length"),
        (b"Length: 4", b"Length: 3", "wrong_length"),
        (b"Length: 4", b"Length: 400", "wrong_length"),
        (b"text", b"test", "wrong_payload_digest"),
        (b"Payload-Digest: sha1:G", b"Block-Digest: sha1:A", "wrong_block_digest"),
    ],
)
def test_headers_lengths_and_digests_are_validated(old, new, error):
    record = format_record(
        {**WARC_HEADERS, "WARC-Payload-Digest": sha1_label(b"text")}, b"text"
    )
    assert old in record
    parsed = parse_record(record.replace(old, new))
    assert (parsed.error, parsed.payload) == (error, None if error else b"text")
