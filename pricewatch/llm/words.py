"""Vectorized tokenization, normalization and shingling for batches of texts."""

import unicodedata
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from pricewatch.llm.batches import sizes_to_offsets

_SPACE, _TEXT_END = ord(" "), ord("\n")
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Tokenized texts. Text ``i`` has the vocabulary IDs ``ids[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.BinaryArray
    ids: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word in the vocabulary."""
        return np.fromiter(
            map(xxh3_64_intdigest, self.vocabulary.to_pylist()), np.uint64
        )

    def owners(self) -> np.ndarray:
        """Return the source text index of each token in ``ids``."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and source text index of every shingle of ``length`` words."""
        word_hashes = self.hashes()[self.ids]
        text_indices = self.owners()
        hashes = word_hashes
        for shift in range(1, length):
            hashes = chain_hash(hashes[:-1], word_hashes[shift:])
        start_text_indices = text_indices[: len(hashes)]
        in_same_text = start_text_indices == text_indices[length - 1 :]
        return hashes[in_same_text], start_text_indices[in_same_text]


def split_words(texts: list[bytes], mark_ends: bool = False) -> Words:
    """Tokenize on ASCII whitespace. With ``mark_ends``, append an empty token to each text."""
    stripped = map(bytes.strip, texts)
    # Arrow emits one empty token for an empty string or a trailing space, and none for a null.
    prepared = [
        text and text + b" " if mark_ends else text or None for text in stripped
    ]
    return factorize_words(
        pc.ascii_split_whitespace(pa.array(prepared, pa.binary()).view(pa.string()))
    )


def factorize_words(word_lists: pa.ListArray) -> Words:
    """Dictionary-encode lists of words, assigning an integer ID to each distinct word."""
    encoded = word_lists.flatten().view(pa.binary()).dictionary_encode()
    return Words(
        encoded.dictionary, encoded.indices.to_numpy(), word_lists.offsets.to_numpy()
    )


def chain_hash(prefix_hash: np.ndarray, item_hash: np.ndarray) -> np.ndarray:
    """Hash a sequence by combining the hash of its prefix with the hash of its last item."""
    return (prefix_hash ^ (prefix_hash >> np.uint64(29))) * _ODD_MULTIPLIER + item_hash


def code_points(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points, with a space after each text, and the text offsets."""
    decoded = [text.decode(errors="replace") + " " for text in texts]
    codes = np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4")
    return codes, sizes_to_offsets([len(text) for text in decoded])


def character_table(
    codes: np.ndarray, map_character: Callable[[str], object]
) -> np.ndarray:
    """Build a code point lookup table, calling ``map_character`` once per distinct character."""
    unique_codes = np.flatnonzero(np.bincount(codes))
    values = np.array([map_character(chr(code)) for code in unique_codes], "<u4")
    table = np.zeros((codes.max(initial=0) + 1, *values.shape[1:]), "<u4")
    table[unique_codes] = values
    return table


def plain_character(character: str) -> str:
    """Lowercase letters, marks and numbers, drop format characters, and map the rest to a space."""
    category = unicodedata.category(character)
    if category[0] in "LMN":
        return character.lower()[0]
    return "" if category == "Cf" else " "


def fold_texts(
    texts: list[bytes], normalize: Callable[[str], str] = plain_character
) -> list[bytes]:
    """Replace or drop each character using ``normalize``, then collapse consecutive spaces."""
    codes, offsets = code_points(texts)
    normalized = character_table(codes, lambda char: ord(normalize(char) or "\0"))[
        codes
    ]
    normalized[offsets[1:] - 1] = _TEXT_END
    normalized = normalized[normalized != 0]
    is_space = normalized == _SPACE
    normalized = normalized[~(is_space & np.roll(is_space, 1))]
    return normalized.tobytes().decode("utf-32-le").encode().split(b"\n")[:-1]
