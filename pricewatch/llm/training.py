"""Fold assignment, size-limited training samples and score calibration."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    exp,
    min_by,
    monotonically_increasing_id,
    posexplode,
    struct,
    xxhash64,
)

from pricewatch.functions.nulls import all_not_null
from pricewatch.llm.batches import map_texts
from pricewatch.llm.words import chain_hash, split_words
from pricewatch.storage.scratch import materialize

_NUM_MINHASHES = 4
_MINHASH_SHINGLE_WORDS = 5
_NEWTON_STEPS = 50


def in_fold(num_folds: int, fold: int) -> Column:
    """Check if the CRC-32 of ``doc_id`` as a string assigns the row to ``fold``; false for null."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` documents as ``doc_id``, ``text`` and ``label`` (0 or 1).

    Sampling by id hash is unbiased and deterministic. Exact and near-duplicates are reduced to
    about one row, so a heavily duplicated text cannot dominate a class. Rows missing an id, text
    or label are dropped, and a document with several labels gets the highest. Rows that share an
    id are deduplicated, keeping the one with the smallest text hash.
    """
    sampled_labels = (
        labels.filter(all_not_null("doc_id") & col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("int").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    sample = (
        docs.select("doc_id", "text")
        .filter(all_not_null("text"))
        .join(broadcast(sampled_labels), "doc_id")
    )
    fingerprint = struct(
        xxhash64("text").alias("digest"),
        monotonically_increasing_id().alias("row"),
        map_texts("text", _min_hashes, "array<long>").alias("keys"),
    )
    fingerprinted = materialize(sample.withColumn("mark", fingerprint))
    unique_docs = fingerprinted.groupBy("doc_id").agg(F.min("mark").alias("mark"))
    buckets = unique_docs.select("doc_id", "mark.row", posexplode("mark.keys")).groupBy(
        "pos", "col"
    )
    first_in_bucket_counts = (
        buckets.agg(min_by("row", "doc_id").alias("row")).groupBy("row").count()
    )
    # Safe to broadcast: at most one row per sampled id.
    canonical_rows = broadcast(
        materialize(first_in_bucket_counts.filter(col("count") >= _NUM_MINHASHES))
    )
    return fingerprinted.join(
        canonical_rows, col("mark.row") == col("row"), "left_semi"
    ).drop("mark")


def _min_hashes(texts: list[bytes]) -> pa.Array:
    """Compute a short MinHash signature per text; near-duplicates very likely share a value."""
    padding = b" ." * _MINHASH_SHINGLE_WORDS
    hashes, text_indices = split_words([text + padding for text in texts]).shingles(
        _MINHASH_SHINGLE_WORDS
    )
    offsets = np.searchsorted(text_indices, np.arange(len(texts)))
    # Overwrite each text's last shingle: it is all padding and would make unrelated texts collide.
    hashes[np.append(offsets[1:], len(hashes)) - 1] = hashes[offsets]
    minhashes = []
    for _ in range(_NUM_MINHASHES):
        hashes = chain_hash(hashes, hashes)
        minhashes.append(np.minimum.reduceat(hashes, offsets).view(np.int64))
    return pa.array(np.transpose(minhashes).tolist())


@dataclass(frozen=True)
class Calibration:
    """A logistic curve that maps a raw score to the probability of label 1."""

    slope: float
    intercept: float

    def probability(self, raw_score: Column) -> Column:
        """Return the calibrated probability, between 0 and 1."""
        return 1 / (1 + exp(-(raw_score * self.slope + self.intercept)))


def calibrate(
    sample: DataFrame, raw_score: Column, typical_scores: tuple[float, float]
) -> Calibration:
    """Fit Platt scaling (Platt 1999) to ``raw_score`` over the rows of a ``labelled_sample``.

    ``typical_scores`` holds one score for label 0 and one for label 1. They are added as two
    pseudo-observations, so the fit is defined even if the sample is empty or has only one class.
    """
    rows = [
        *sample.select(raw_score, "label").collect(),
        (typical_scores[0], 0),
        (typical_scores[1], 1),
    ]
    scores, labels = np.array(sorted(map(tuple, rows)), np.float64).T
    num_positives = labels.sum()
    targets = np.where(
        labels == 1,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    features = np.column_stack([scores, np.ones(len(scores))])

    def log_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return np.sum(np.logaddexp(0, logits) - targets * logits)

    weights = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probabilities = np.exp(-np.logaddexp(0, -features @ weights))
        hessian = (features.T * probabilities * (1 - probabilities)) @ features
        step = np.linalg.pinv(hessian) @ features.T @ (targets - probabilities)
        weights = min(
            (weights + step * step_size for step_size in (1, 0.3, 0.1, 0.01, 0)),
            key=log_loss,
        )
    return Calibration(*weights.tolist())
