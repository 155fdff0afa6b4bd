"""Synthetic text generation and edge-case documents that every corpus operator must handle."""

import random

import pyarrow as pa
from pyspark.sql.functions import lit

SYLLABLES = {
    "en": "th er an ing ed on wh ble sh ly ea nd".split(),
    "de": "sch ung keit ei ch ver pf tz ü ö ach ge".split(),
    "ru": "ст но то ен ов ни ра во ко ый".split(),
    "uk": "ння ії ськ ує ль ів ти ді ою ґа".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "words score label held_out fingerprint component_id node cell n count keys block token_ids"
    " item_id labels found first digest payload original distance group rank"
).split()


def generate_text(seed, num_words=80, lang="en"):
    """Generate synthetic text from the syllables of ``lang``, deterministically for a given seed."""
    rng = random.Random(f"{lang}{seed}")
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "One"),
    (5, "12 34 ... !!"),
    (6, generate_text(6)),
    (6, generate_text(6)),
    (7, generate_text(6)),
    (None, generate_text(8)),
    (-9, "İstanbul ΣΟΦΟΣ Kelvin no break \x00 \x1c 😀 世界 é"),
    (2**62, generate_text(10, 60_000)),
    (11, "x" * 50_000),
]


def make_documents_df(spark, rows):
    """Build a DataFrame with ``doc_id``, ``text``, ``lang`` and all ``CONFLICTING_COLUMN_NAMES``."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(spark.createDataFrame(table).coalesce(2))


def with_conflicting_columns(df):
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("clash")))


def split_ascii_words(text):
    """Split text into byte strings on ASCII whitespace, lowercasing only A-Z."""
    return (text or "").encode().lower().split()
