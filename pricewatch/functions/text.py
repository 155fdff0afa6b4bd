"""Text cleaning with support for Unicode whitespace and accents."""

import re
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    contains,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    rlike,
    substring_index,
    translate,
    when,
)

from pricewatch.functions import ColumnOrName
from pricewatch.functions.nulls import is_true

# Regex classes for Unicode whitespace, which includes tabs and non-breaking spaces.
SPACE = r"\p{IsWhite_Space}"
NON_SPACE = r"\P{IsWhite_Space}"

# The Angstrom sign is the last code point whose canonical decomposition contains an ASCII letter.
_LAST_ACCENTED_LETTER = 0x212B


def stripped(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` removes only spaces."""
    return regexp_extract(text, f"(?s){NON_SPACE}(?:.*{NON_SPACE})?", 0)


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def is_blank(text: ColumnOrName) -> Column:
    """Return true for null, empty or whitespace-only strings."""
    return ~is_true(rlike(text, lit(NON_SPACE)))


def text_after(text: ColumnOrName, marker: str) -> Column:
    """Return the trimmed text after the last ``marker``; null if empty or the marker is missing."""
    suffix = stripped(substring_index(text, marker, -1))
    return when(contains(text, lit(marker)), null_if_empty(suffix))


def escape_markup(text: ColumnOrName) -> Column:
    """Escape ``&``, ``<`` and ``>`` for use in HTML or XML."""
    for character, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = replace(text, lit(character), lit(entity))
    return text


def strip_accents(text: ColumnOrName) -> Column:
    """Convert each Latin letter to its lowercase ASCII base letter."""
    return translate(text, *_base_letters())


def fold_name(name: ColumnOrName) -> Column:
    """Normalize a name to a-z and 0-9 so matching ignores case, accents and punctuation."""
    return regexp_replace(strip_accents(name), "[^a-z0-9]+", "")


@cache
def _base_letters() -> tuple[str, str]:
    """Build aligned strings of letters and their base letters using Unicode NFD decomposition."""
    letters, bases = [], []
    for letter in map(chr, range(_LAST_ACCENTED_LETTER + 1)):
        base = re.sub("[^a-z]", "", unicodedata.normalize("NFD", letter).lower())
        if base and base != letter:
            letters.append(letter)
            bases.append(base)
    return "".join(letters), "".join(bases)
