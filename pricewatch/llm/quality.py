"""Compression-based text quality classifier.

One Zstandard dictionary is built from good texts and one from bad texts. A fitted logistic curve
maps the bytes saved by the good dictionary over the bad one, per byte of text, to a probability.
"""

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from pricewatch.llm.batches import map_texts
from pricewatch.llm.dictionaries import COMPRESSION_LEVEL, build_dictionary, pieces
from pricewatch.llm.training import Calibration, calibrate, labelled_sample

SAMPLE_ROWS = 20_000
DICTIONARY_BYTES = 256 << 10

_TYPICAL_SAVINGS = (-0.02, 0.02)
_CALIBRATION_SHARE = 3


@dataclass(frozen=True)
class QualityClassifier:
    """Per-class compression dictionaries and a calibration from savings to probabilities."""

    good_dictionary: bytes
    bad_dictionary: bytes
    calibration: Calibration

    def saving(self, text: Column | str) -> Column:
        """Return the bytes saved by the good dictionary over the bad one, per byte of text.

        The full text is compressed in chunks because a dictionary only helps at the start of a
        stream. Returns 0 for null or empty text.
        """
        return _compression_saving(text, self.good_dictionary, self.bad_dictionary)

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text is good. Identical texts get the same score."""
        return self.calibration.probability(self.saving(text))


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    sample_rows: int = SAMPLE_ROWS,
    dictionary_bytes: int = DICTIONARY_BYTES,
) -> QualityClassifier:
    """Fit a classifier on up to ``sample_rows`` documents labelled 1 (good) or 0 in ``labels``.

    A third of the sample is held out from dictionary training so that calibration uses unseen
    texts. A class with no texts gets an empty dictionary. With no labels, every score is 0.5.
    """
    sample_df = labelled_sample(docs, labels, label_col, sample_rows)
    is_holdout = pmod(F.hash("text"), lit(_CALIBRATION_SHARE)) == 0
    good, bad = (
        build_dictionary(
            sample_df.filter(~is_holdout & class_filter), "text", dictionary_bytes
        )
        for class_filter in (col("label") == 1, col("label") == 0)
    )
    calibration = calibrate(
        sample_df.filter(is_holdout),
        _compression_saving("text", good, bad),
        _TYPICAL_SAVINGS,
    )
    return QualityClassifier(good, bad, calibration)


def _compression_saving(text: Column | str, good: bytes, bad: bytes) -> Column:
    return map_texts(
        text, partial(_compute_batch_savings, good=good, bad=bad), "double"
    )


def _compute_batch_savings(texts: list[bytes], good: bytes, bad: bytes) -> pa.Array:
    sizes = zip(
        texts,
        _compressed_sizes(texts, good),
        _compressed_sizes(texts, bad),
        strict=True,
    )
    return pa.array(
        [
            (bad_size - good_size) / max(len(text), 1)
            for text, good_size, bad_size in sizes
        ]
    )


def _compressed_sizes(texts: list[bytes], dictionary: bytes) -> list[int]:
    compressor = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_dict_id=False,
    )
    return [
        sum(len(compressor.compress(chunk)) for chunk in pieces(text)) for text in texts
    ]
