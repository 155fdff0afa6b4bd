"""Zstandard dictionary training on a bounded sample of a column."""

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, xxhash64

from pricewatch.llm.batches import map_texts

COMPRESSION_LEVEL = 3
CHUNK_BYTES = 2048
SAMPLE_CHUNKS = 4000


def pieces(text: bytes) -> list[bytes]:
    """Split a text into chunks of at most ``CHUNK_BYTES`` bytes."""
    return [
        text[start : start + CHUNK_BYTES] for start in range(0, len(text), CHUNK_BYTES)
    ]


def build_dictionary(
    df: DataFrame, column: str, size: int, sample_chunks: int = SAMPLE_CHUNKS
) -> bytes:
    """Build a dictionary of at most ``size`` bytes from up to ``sample_chunks`` text chunks.

    Chunks are sampled by hash from anywhere in the texts, so row order does not affect the result.
    If there are too few to train on, the raw chunks are used as the dictionary, which may be empty.
    """
    chunks = map_texts(column, _chunk_texts, "array<binary>")
    sorted_df = df.select(explode(chunks).alias("piece")).orderBy(xxhash64("piece"))
    return train_dictionary(
        sorted_df.limit(sample_chunks).toArrow()["piece"].to_pylist(), size
    )


def train_dictionary(samples: list[bytes], size: int) -> bytes:
    """Train a dictionary, falling back to the raw samples if there are too few for Zstandard."""
    try:
        dictionary = zstandard.train_dictionary(
            size, samples, k=200, d=8, level=COMPRESSION_LEVEL
        )
    except zstandard.ZstdError:
        return b"".join(samples)[:size]
    return dictionary.as_bytes()


def _chunk_texts(texts: list[bytes]) -> pa.Array:
    return pa.array(list(map(pieces, texts)), pa.list_(pa.binary()))
