"""Tests that reading a large archive in splits returns the same records as a full read."""

import io
import random

import pytest
import zstandard
from pyspark.sql.functions import spark_partition_id

from pricewatch.llm.dictionaries import train_dictionary
from pricewatch.llm.warc import list_archives, read_archives
from pricewatch.llm.warc_format import ArchiveReader, dictionary_frame, format_record
from tests.llm.corpus import generate_text

RANDOM_BYTES = random.Random(1).randbytes(300_000)
# Cover multi-block frames, run-length blocks, and frames embedded in a payload.
PAYLOADS = [generate_text(n, 200).encode() for n in range(200)]
PAYLOADS[50::40] = [
    RANDOM_BYTES,
    bytes(400_000),
    RANDOM_BYTES[:9000] + zstandard.compress(RANDOM_BYTES[-9000:]),
    b"",
]


@pytest.fixture(scope="module", params=[True, False], ids=["checksums", "no checksums"])
def archive(request):
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:x>",
        "WARC-Date": "2025",
    }
    records = [format_record(headers, payload) for payload in PAYLOADS]
    dictionary = train_dictionary(records[:50], 2048)
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    compressor = zstandard.ZstdCompressor(
        3, compression_dict, write_checksum=request.param
    )
    return dictionary_frame(dictionary) + b"".join(map(compressor.compress, records))


def make_reader(content):
    return ArchiveReader(io.BytesIO(content))


def test_single_archive_is_read_by_multiple_tasks(spark, tmp_path, archive):
    (tmp_path / "large.warc.zst").write_bytes(archive)
    records_df = read_archives(list_archives(spark, str(tmp_path)), split_bytes=4000)
    rows = sorted(
        records_df.select("offset", "payload", spark_partition_id()).collect()
    )
    assert [payload for _, payload, _ in rows] == PAYLOADS
    assert len({partition_id for *_, partition_id in rows}) > 4


@pytest.mark.parametrize("seed", range(10))
def test_split_reads_of_corrupt_archive_match_full_read(archive, seed):
    # Deliberately truncate and corrupt the archive.
    rng = random.Random(seed)
    corrupted = bytearray(archive[: -rng.randint(1, 2000)])
    for frame in rng.sample(list(make_reader(archive).frames())[:-10], 10):
        corrupted[frame.offset + rng.randrange(20)] ^= rng.randint(1, 255)
    splits = make_reader(corrupted).splits(4000)
    split_frames = [
        frame for split in splits for frame in make_reader(corrupted).frames(*split)
    ]
    assert any(frame.error for frame in split_frames)
    assert split_frames == list(make_reader(corrupted).frames())
