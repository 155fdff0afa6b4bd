"""Read and write WARC records (ISO 28500) in Zstandard-compressed archives.

An archive may start with a skippable frame containing an optionally compressed dictionary.
Each subsequent record is a separate Zstandard frame, which allows random access by offset.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from contextlib import suppress
from itertools import pairwise
from typing import BinaryIO, NamedTuple

import zstandard

MAX_RECORD_BYTES = 1 << 30

_DICTIONARY_FRAME = 0x184D2A5D
_SKIPPABLE_FRAMES = range(0x184D2A50, 0x184D2A60)
_SKIPPABLE_HEADER_BYTES = 8
_DICTIONARY_MAGIC = b"\x37\xa4\x30\xec"
# Field sizes and the RLE block type from the Zstandard specification (RFC 8878).
_MAX_FRAME_HEADER_BYTES = 18
_BLOCK_HEADER_BYTES = 3
_CHECKSUM_BYTES = 4
_RUN_LENGTH_BLOCK = 1
_READ_BYTES = 1 << 20
_FEED_BYTES = 1 << 12

_BLANK_LINE = b"\r\n\r\n"
_VERSIONS = ("WARC/1.0", "WARC/1.1")
# Required header fields and the patterns their values must match.
_MANDATORY_FIELDS = {
    "warc-type": re.compile(r"\S+"),
    "warc-record-id": re.compile(r"<\S+>"),
    "warc-date": re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?"),
    "content-length": re.compile(r"[0-9]{1,18}"),
}


class Frame(NamedTuple):
    """A byte range of an archive, with either its decompressed content or an error code."""

    offset: int
    length: int
    content: bytes | None
    error: str | None


class Record(NamedTuple):
    """Header fields keyed by lowercase name, with the payload or the first validation error."""

    fields: dict[str, str]
    payload: bytes | None
    error: str | None


def sha1_label(content: bytes) -> str:
    """Return the SHA-1 digest in the WARC ``sha1:<base32>`` format."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def is_trained(dictionary: bytes) -> bool:
    """Check for the dictionary header that archives require and raw-content dictionaries lack."""
    return dictionary.startswith(_DICTIONARY_MAGIC)


def dictionary_frame(dictionary: bytes) -> bytes:
    """Build an archive's leading dictionary frame, or empty bytes if there is no dictionary."""
    compressed = zstandard.compress(dictionary)
    return (
        struct.pack("<II", _DICTIONARY_FRAME, len(compressed)) + compressed
        if dictionary
        else b""
    )


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join([_VERSIONS[-1], *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_record(content: bytes) -> Record:
    """Parse and validate a decompressed frame, which must contain exactly one record."""
    header, _, body = content.partition(_BLANK_LINE)
    version, *lines = re.split(r"\r\n(?![ \t])", header.decode(errors="replace"))
    if version not in _VERSIONS:
        return Record({}, None, "bad_version")
    pairs = [line.partition(":") for line in lines]
    fields = {
        name.lower(): value.replace("\r\n", "").strip(" \t") for name, _, value in pairs
    }
    if not all(name and colon for name, colon, _ in pairs):
        return Record(fields, None, "bad_header_line")
    for name, pattern in _MANDATORY_FIELDS.items():
        if not pattern.fullmatch(fields.get(name, "")):
            return Record(fields, None, f"bad_field:{name}")
    block = body[: int(fields["content-length"])]
    if body[len(block) :] != _BLANK_LINE:
        return Record(fields, None, "wrong_length")
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    if _has_digest_mismatch(fields.get("warc-block-digest"), block):
        return Record(fields, None, "wrong_block_digest")
    has_full_payload = (
        fields["warc-type"] != "revisit" and "warc-truncated" not in fields
    )
    if has_full_payload and _has_digest_mismatch(
        fields.get("warc-payload-digest"), payload
    ):
        return Record(fields, None, "wrong_payload_digest")
    return Record(fields, payload, None)


def _has_digest_mismatch(digest: str | None, content: bytes) -> bool:
    """Check for a mismatch with a standard base32 SHA-1 digest. Other formats are ignored."""
    return bool(
        re.fullmatch("sha1:[A-Z2-7]{32}", digest or "")
    ) and digest != sha1_label(content)


class ArchiveReader:
    """Streams frames from an archive using a small read buffer, regardless of file size."""

    def __init__(
        self, file: BinaryIO, max_record_bytes: int = MAX_RECORD_BYTES
    ) -> None:
        self._file, self._size = file, file.seek(0, 2)
        self._max_record_bytes = max_record_bytes
        self._window, self._window_start = b"", 0
        self._decompressor = zstandard.ZstdDecompressor()

    def splits(self, split_bytes: int) -> list[tuple[int, int]]:
        """Split the archive into frame-aligned byte ranges of about ``split_bytes`` each.

        Boundaries are found by following headers, without decompressing records. Scanning for the
        frame magic number instead would give false matches in payloads that are also compressed.
        """
        starts, offset = [0], 0
        while max(offset, starts[-1] + split_bytes) < self._size:
            try:
                end = self._step_over(offset)
                if offset >= starts[-1] + split_bytes:
                    starts.append(offset)
            except (zstandard.ZstdError, EOFError):
                end = self._next_frame(offset + 1)
            offset = end
        return list(pairwise([*starts, self._size]))

    def frames(self, start: int = 0, stop: int | None = None) -> Iterator[Frame]:
        """Yield non-skippable frames that start in a byte range, continuing past corrupt ones."""
        if start:
            with suppress(zstandard.ZstdError, EOFError):
                # Load the dictionary. If it is corrupt, the first split reports the error.
                self._step_over(0)
        offset = start
        while offset < (self._size if stop is None else stop):
            header = self._read(offset, _SKIPPABLE_HEADER_BYTES)
            try:
                if int.from_bytes(header[:4], "little") in _SKIPPABLE_FRAMES:
                    end = self._skip(offset, header)
                else:
                    content, end = self._decode(offset)
                    error = "record_too_large" if content is None else None
                    yield Frame(offset, end - offset, content, error)
            except (zstandard.ZstdError, EOFError) as exc:
                end = self._next_frame(offset + 1)
                error = (
                    "truncated_frame" if isinstance(exc, EOFError) else "corrupt_frame"
                )
                yield Frame(offset, end - offset, None, error)
            offset = end

    def _step_over(self, offset: int) -> int:
        """Return the end offset of a frame of any type, using the sizes in its headers."""
        header = self._read(offset, _MAX_FRAME_HEADER_BYTES)
        if int.from_bytes(header[:4], "little") in _SKIPPABLE_FRAMES:
            return self._skip(offset, header[:_SKIPPABLE_HEADER_BYTES])
        has_checksum = zstandard.get_frame_parameters(header).has_checksum
        offset = offset + zstandard.frame_header_size(header)
        is_last = False
        while not is_last:
            block_header = int.from_bytes(
                self._read(offset, _BLOCK_HEADER_BYTES), "little"
            )
            is_last = block_header & 1
            block_type = block_header >> 1 & 3
            size = block_header >> 3
            offset += _BLOCK_HEADER_BYTES + (
                1 if block_type == _RUN_LENGTH_BLOCK else size
            )
            if offset > self._size:
                raise EOFError
        return offset + has_checksum * _CHECKSUM_BYTES

    def _skip(self, offset: int, header: bytes) -> int:
        """Return the end offset of a skippable frame, loading the dictionary if it holds one."""
        size = int.from_bytes(header[4:], "little")
        start = offset + _SKIPPABLE_HEADER_BYTES
        if start + size > self._size:
            raise EOFError
        if offset == 0 and int.from_bytes(header[:4], "little") == _DICTIONARY_FRAME:
            dictionary = self._read(start, size)
            if dictionary.startswith(zstandard.FRAME_HEADER):
                dictionary = self._decompressor.decompressobj().decompress(dictionary)
            compression_dict = zstandard.ZstdCompressionDict(dictionary)
            self._decompressor = zstandard.ZstdDecompressor(compression_dict)
        return start + size

    def _decode(self, offset: int) -> tuple[bytes | None, int]:
        """Return a frame's decompressed content (None if over the size limit) and end offset."""
        decoder = self._decompressor.decompressobj()
        chunks = []
        size = 0
        while not decoder.eof:
            compressed = self._read(offset, _FEED_BYTES)
            if not compressed:
                raise EOFError
            offset += len(compressed)
            chunks.append(decoder.decompress(compressed))
            size += len(chunks[-1])
            if size > self._max_record_bytes:
                chunks.clear()
        return b"".join(chunks) if chunks else None, offset - len(decoder.unused_data)

    def _next_frame(self, offset: int) -> int:
        overlap = len(zstandard.FRAME_HEADER) - 1
        while len(chunk := self._read(offset, _FEED_BYTES)) > overlap:
            if (magic_index := chunk.find(zstandard.FRAME_HEADER)) >= 0:
                return offset + magic_index
            offset += len(chunk) - overlap
        return offset + len(chunk)

    def _read(self, offset: int, size: int) -> bytes:
        start = offset - self._window_start
        if start < 0 or start + size > len(self._window):
            self._file.seek(offset)
            self._window = self._file.read(max(size, _READ_BYTES))
            self._window_start, start = offset, 0
        return self._window[start : start + size]
