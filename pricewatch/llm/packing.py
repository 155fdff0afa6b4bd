"""Compact binary encoding of integer sequences, with one binary value per sequence.

All operations are vectorized over whole columns, so many short sequences cost no more than one
long sequence of the same total length. Sequences are defined by ``offsets`` into a flat array of
values and must be non-empty.
"""

import numpy as np
import pyarrow as pa

from pricewatch.llm.batches import sizes_to_offsets

_PLAIN_BYTES = 5
_PLAIN_BITS = np.uint64(8 * _PLAIN_BYTES)


def pack_numbers(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Encode non-negative integers as varints (7 bits per byte), so small values take one byte."""
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << bits
    byte_offsets = sizes_to_offsets(sizes)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(positions):
        data[positions] = values.astype(np.uint8)
        pending = np.flatnonzero(values > 127)
        data[positions[pending]] |= 128
        positions = positions[pending] + 1
        values = values[pending] >> 7
    return _to_binary_array(data, byte_offsets[offsets])


def unpack_numbers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode all varint sequences into one flat array, preserving their order."""
    data, _ = _bytes_and_offsets(column)
    positions = np.flatnonzero(data < 128)
    values = data[positions].astype(np.int64)
    pending = np.flatnonzero(data[positions - 1] > 127)
    while len(pending):
        positions[pending] -= 1
        values[pending] = values[pending] << 7 | data[positions[pending]] & 127
        pending = pending[data[positions[pending] - 1] > 127]
    return values


def pack_hashes(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[pa.BinaryArray, pa.BinaryArray]:
    """Encode ascending hashes as two columns: delta-encoded high bits and raw low bytes."""
    high_bits = (hashes >> _PLAIN_BITS).view(np.int64)
    deltas = np.diff(high_bits, prepend=0)
    deltas[offsets[:-1]] = high_bits[offsets[:-1]]
    low_bytes = hashes.view(np.uint8).reshape(-1, 8)[:, :_PLAIN_BYTES].ravel()
    return pack_numbers(deltas, offsets), _to_binary_array(
        low_bytes, offsets * _PLAIN_BYTES
    )


def unpack_hashes(
    deltas: pa.ChunkedArray, low_bytes: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack_hashes`` into a flat hash array and its sequence offsets."""
    data, offsets = _bytes_and_offsets(low_bytes)
    offsets = offsets // _PLAIN_BYTES
    prefix_sums = sizes_to_offsets(unpack_numbers(deltas))
    high_bits = prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))
    hashes = high_bits.view(np.uint64) << _PLAIN_BITS
    hashes.view(np.uint8).reshape(-1, 8)[:, :_PLAIN_BYTES] = data.reshape(
        -1, _PLAIN_BYTES
    )
    return hashes, offsets


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _bytes_and_offsets(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    _, offset_buffer, data = array.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(array) + 1, 4 * array.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
