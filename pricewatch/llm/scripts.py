"""Unicode script detection and batch tokenization of texts into single-script words."""

import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np

from pricewatch.llm.batches import sizes_to_offsets
from pricewatch.llm.words import character_table, code_points

# Unicode script ranges, keyed by first code point. Each range ends where the next one starts.
_RANGES = {
    0x0000: "Latin",
    0x0370: "Greek",
    0x0400: "Cyrillic",
    0x0530: "Armenian",
    0x0590: "Hebrew",
    0x0600: "Arabic",
    0x0700: "Other",
    0x0750: "Arabic",
    0x0780: "Thaana",
    0x07C0: "Other",
    0x08A0: "Arabic",
    0x0900: "Devanagari",
    0x0980: "Bengali",
    0x0A00: "Gurmukhi",
    0x0A80: "Gujarati",
    0x0B00: "Odia",
    0x0B80: "Tamil",
    0x0C00: "Telugu",
    0x0C80: "Kannada",
    0x0D00: "Malayalam",
    0x0D80: "Sinhala",
    0x0E00: "Thai",
    0x0E80: "Lao",
    0x0F00: "Tibetan",
    0x1000: "Myanmar",
    0x10A0: "Georgian",
    0x1100: "Hangul",
    0x1200: "Ethiopic",
    0x13A0: "Other",
    0x1780: "Khmer",
    0x1800: "Mongolian",
    0x18B0: "Other",
    0x1E00: "Latin",
    0x1F00: "Greek",
    0x2000: "Other",
    0x2E80: "Han",
    0x3040: "Kana",
    0x3100: "Other",
    0x3130: "Hangul",
    0x3190: "Other",
    0x3400: "Han",
    0xA000: "Other",
    0xAC00: "Hangul",
    0xD800: "Other",
    0xF900: "Han",
    0xFB00: "Latin",
    0xFB1D: "Hebrew",
    0xFB50: "Arabic",
    0xFF00: "Latin",
    0xFF66: "Kana",
    0xFFA0: "Hangul",
    0x10000: "Other",
    0x20000: "Han",
    0x40000: "Other",
}
_RANGE_STARTS = list(_RANGES)

SCRIPTS = ["None", *dict.fromkeys(_RANGES.values())]
GRAM_LENGTHS = 4
GRAM_BUCKETS = 1 << 17

_ODD_MULTIPLIER = np.uint32(0x9E3779B1)
_BUCKET_SHIFT = np.uint32(33 - GRAM_BUCKETS.bit_length())


class ScriptWords:
    """A tokenized batch of texts. All public arrays except ``offsets`` have one entry per word.

    The words of text ``i`` span ``offsets[i]:offsets[i + 1]``. ``starts`` and ``ends`` are
    character offsets within the text. Combining marks are part of a word but cannot form one alone.
    """

    def __init__(self, texts: list[bytes]) -> None:
        codes, text_starts = code_points(texts)
        script_table, lower_table, is_letter = character_table(
            codes, _get_character_properties
        ).T
        scripts = script_table.astype(np.uint8)[codes]
        starts = np.flatnonzero(np.diff(scripts, prepend=np.uint8(255)))
        lengths = np.diff(starts, append=len(codes))
        is_word = np.logical_or.reduceat(is_letter.astype(bool)[codes], starts)
        self._letters = lower_table[codes[np.repeat(is_word, lengths)]]
        starts = starts[is_word]
        self.lengths = lengths[is_word]
        self.scripts = scripts[starts]
        self.offsets = np.searchsorted(starts, text_starts)
        self.owners = np.repeat(np.arange(len(texts)), np.diff(self.offsets))
        self.starts = starts - text_starts[self.owners]
        self.ends = self.starts + self.lengths
        self.first_letters = sizes_to_offsets(self.lengths)[:-1]

    def grams(self) -> Iterator[np.ndarray]:
        """Yield the hash buckets of n-grams ending at each letter, for n = 1 to ``GRAM_LENGTHS``.

        N-grams never cross word boundaries. The hash encodes whether they start or end a word.
        """
        symbols = self._letters * np.uint32(2)
        symbols[self.first_letters + self.lengths - 1] += 1
        hashes = np.zeros_like(symbols)
        for length in range(GRAM_LENGTHS):
            hashes = np.roll(hashes ^ (hashes >> np.uint32(15)), 1)
            hashes[self.first_letters] = length << 24
            hashes = (hashes + symbols) * _ODD_MULTIPLIER
            yield (hashes >> _BUCKET_SHIFT).astype(np.intp)


def _get_character_properties(character: str) -> tuple[int, int, bool]:
    """Return a character's script index, its lowercase code point and whether it is a letter."""
    category = unicodedata.category(character)[0]
    script = _RANGES[_RANGE_STARTS[bisect_right(_RANGE_STARTS, ord(character)) - 1]]
    return (
        SCRIPTS.index(script) if category in "LM" else 0,
        ord(character.lower()[0]),
        category == "L",
    )
