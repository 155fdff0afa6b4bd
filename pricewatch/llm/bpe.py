"""Byte-level BPE encoding and decoding from a file of ranked tokens.

Rank-based BPE always merges the adjacent pair whose concatenation has the lowest rank, while
SentencePiece's BPE merges the pair with the highest score. A SentencePiece model that uses negated
ranks as scores therefore produces the same tokens. SentencePiece operates on characters, so each
byte is mapped to a distinct character and normalisation is disabled.
"""

import base64
import codecs
import os
import re
import struct
from collections.abc import Iterator, Sequence
from itertools import accumulate, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from pricewatch.llm.batches import (
    BATCH_BYTES,
    map_texts,
    sizes_to_offsets,
    configure_allocator,
    slice_by_size,
    struct_array,
)

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

# Letters and digits added after Unicode 16. tiktoken uses Unicode 16, so it splits them as symbols.
_NEWER_CHARACTERS = (
    "\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd"
    "\ua7e2\ua7f1\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    "\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1"
    "\U0001246f\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8"
    "\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2"
    "\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81"
    "\U0001df90-\U0001df96\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2"
    "\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff"
    "\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    "\U0003d000-\U0003fc3f"
)
_NEWER = re.compile(f"[^\\0-\\u0557](?<=[{_NEWER_CHARACTERS}])")
# No newer character starts with one of these bytes in UTF-8, so most texts can skip the search.
_OLDER_BYTES = bytes(range(0xD5))

# Larger batches benefit more from deduplicating pre-tokens.
_ENCODING_BATCH_BYTES = 3 << 20

_LETTER_OF_BYTE = "".join(chr(0x100 + byte) for byte in range(256))
_BYTE_OF_LETTER = {ord(char): byte for byte, char in enumerate(_LETTER_OF_BYTE)}

# Field numbers and enum values from SentencePiece's protobuf schema.
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_TYPE = 1, 2, 3
_NORMAL_PIECE, _UNKNOWN_PIECE = 1, 2
_MODEL_TYPE, _BPE = 3, 2
_NORMALIZER_NAME = 1
_DUMMY_PREFIX = 3
_REMOVE_SPACES = 4
_ESCAPE_SPACES = 5


class ByteBpe:
    """Byte-level BPE tokenizer. A token's index in ``tokens`` is both its id and its rank."""

    def __init__(
        self, tokens: Sequence[bytes], split_pattern: str = SPLIT_PATTERN
    ) -> None:
        if len({token for token in tokens if len(token) == 1}) < 256:
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self.splitter = regex.compile(split_pattern)
        self.processor = SentencePieceProcessor(
            model_proto=serialize_model(tokens), num_threads=1
        )
        pieces = self.processor.id_to_piece(list(range(len(tokens))))
        self.bytes_of_id = pa.array(
            [_piece_to_token(piece) for piece in pieces], pa.binary()
        )

    @classmethod
    def from_rank_file(
        cls, path: str | None = None, split_pattern: str = SPLIT_PATTERN
    ):
        """Load a tokenizer from a file with one base64 token and its rank per line.

        Defaults to the multilingual vocabulary in the ``TOKENIZER_DIR`` directory.
        """
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS)
        )
        lines = map(bytes.split, file.read_bytes().splitlines())
        tokens = {
            int(rank): base64.b64decode(token) for token, rank in filter(None, lines)
        }
        return cls([tokens[rank] for rank in range(len(tokens))], split_pattern)

    def encode(self, text: Column | str) -> Column:
        """Encode a full text as ids, without special tokens. Null or empty text yields no ids."""
        return map_texts(text, self._encode_batch, "array<int>", _ENCODING_BATCH_BYTES)

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token ids to bytes. Return null for a null array or any null or unknown id."""

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            configure_allocator()
            for batch in batches:
                for rows in slice_by_size(
                    batch.value_lengths().fill_null(0).to_numpy(), BATCH_BYTES
                ):
                    yield self._decode_batch(batch[rows])

        return arrow_udf(decode_batches, "binary")(token_ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode a text, returning a struct of ``token_ids`` and ``decoded`` bytes.

        Uses one Python worker per task, whereas chaining ``encode`` and ``decode`` would use two.
        """

        def encode_and_decode(texts: list[bytes]) -> pa.Array:
            token_ids = self._encode_batch(texts)
            return struct_array(
                token_ids=token_ids, decoded=self._decode_batch(token_ids)
            )

        schema = "token_ids array<int>, decoded binary"
        return map_texts(text, encode_and_decode, schema, _ENCODING_BATCH_BYTES)

    def _decode_batch(self, batch: pa.ListArray) -> pa.Array:
        ids = batch.flatten().fill_null(-1).to_numpy()
        is_invalid = (ids < 0) | (ids >= len(self.bytes_of_id))
        tokens = self.bytes_of_id.take(pa.array(ids, mask=is_invalid))
        offsets = sizes_to_offsets(batch.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=batch.is_null()), b""
        )

    def _encode_batch(self, texts: list[bytes]) -> pa.Array:
        """Encode each distinct pre-token in the batch once, then regroup the ids by text."""
        pre_tokens = pa.array(
            map(self._split, texts), pa.list_(pa.binary()), size=len(texts)
        )
        dict_array = pre_tokens.flatten().dictionary_encode()
        ids = self._encode_pre_tokens(dict_array.dictionary.to_pylist()).take(
            dict_array.indices
        )
        return pa.ListArray.from_arrays(
            ids.offsets.take(pre_tokens.offsets), ids.values
        )

    def _split(self, text_bytes: bytes) -> list[str]:
        text = text_bytes.decode(errors="replace")
        if not text_bytes.translate(None, _OLDER_BYTES) or not _NEWER.search(text):
            return self.splitter.findall(text, concurrent=False)
        pre_tokens = self.splitter.findall(
            _NEWER.sub("\N{REPLACEMENT CHARACTER}", text)
        )
        return [
            text[a:b] for a, b in pairwise(accumulate(map(len, pre_tokens), initial=0))
        ]

    def _encode_pre_tokens(self, pre_tokens: list[bytes]) -> pa.ListArray:
        """Encode pre-tokens. One in the vocabulary stays whole, even if no merges produce it."""
        pieces = list(map(_token_to_piece, pre_tokens))
        unk_id = self.processor.unk_id()
        pairs = zip(
            self.processor.piece_to_id(pieces),
            self.processor.encode(pieces),
            strict=True,
        )
        ids = [
            merged_ids if piece_id == unk_id else [piece_id]
            for piece_id, merged_ids in pairs
        ]
        flat_ids = np.fromiter(chain.from_iterable(ids), np.int32)
        return pa.ListArray.from_arrays(sizes_to_offsets(list(map(len, ids))), flat_ids)


def serialize_model(tokens: Sequence[bytes]) -> bytes:
    """Serialise ranked tokens as a SentencePiece model, with the required unknown piece last."""
    pieces = [
        (_token_to_piece(token), -rank, _NORMAL_PIECE)
        for rank, token in enumerate(tokens)
    ]
    vocabulary = [
        _encode_protobuf_message(
            {_PIECE_TEXT: text.encode(), _PIECE_SCORE: float(score), _PIECE_TYPE: kind}
        )
        for text, score, kind in [*pieces, ("<unk>", 0, _UNKNOWN_PIECE)]
    ]
    disabled_flags = dict.fromkeys([_DUMMY_PREFIX, _REMOVE_SPACES, _ESCAPE_SPACES], 0)
    specs = {
        _TRAINER_SPEC: _encode_protobuf_message({_MODEL_TYPE: _BPE}),
        _NORMALIZER_SPEC: _encode_protobuf_message(
            {_NORMALIZER_NAME: b"identity", **disabled_flags}
        ),
    }
    return b"".join(
        _encode_protobuf_message({_PIECES: piece}) for piece in vocabulary
    ) + _encode_protobuf_message(specs)


def _token_to_piece(token: bytes) -> str:
    return codecs.charmap_decode(token, "strict", _LETTER_OF_BYTE)[0]


def _piece_to_token(piece: str) -> bytes:
    return piece.translate(_BYTE_OF_LETTER).encode("latin-1")


def _encode_protobuf_message(fields: dict[int, int | float | bytes]) -> bytes:
    """Encode a mapping of field numbers to values in the Protocol Buffers wire format."""
    parts = []
    for number, value in fields.items():
        if isinstance(value, bytes):
            parts += [
                _encode_varint(number << 3 | 2),
                _encode_varint(len(value)),
                value,
            ]
        elif isinstance(value, float):
            parts += [_encode_varint(number << 3 | 5), struct.pack("<f", value)]
        else:
            parts += [_encode_varint(number << 3), _encode_varint(value)]
    return b"".join(parts)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
