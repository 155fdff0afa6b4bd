"""Toxicity scoring with a weighted lexicon.

The lexicon is seeded with curated English terms and extended with words and stems, in any
language, learned from labelled documents. A text's total match weight is normalized by its length,
and a fitted logistic curve maps that density to a probability.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    log,
    sqrt,
    struct,
    when,
)

from pricewatch.llm.batches import (
    map_texts,
    configure_allocator,
    slice_texts_by_bytes,
    utf8,
)
from pricewatch.llm.toxic_lexicon import (
    EXCEPTION_PHRASES,
    MATCHES_SCHEMA,
    SEED_TERMS,
    Lexicon,
    normalize_texts,
)
from pricewatch.llm.training import Calibration, calibrate, labelled_sample
from pricewatch.llm.words import factorize_words
from pricewatch.storage.scratch import materialize

SAMPLE_ROWS = 20_000
MAX_LEARNED_TERMS = 20_000

# Smoothing term added to every word count, so one match cannot dominate a short text's score.
_PADDING_WORDS = 100
_TYPICAL_DENSITIES = (0.0, 0.3)

_STEM_LENGTHS = range(3, 13)
_MIN_STEM_BRANCHES = 3
_MIN_WEIGHT = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the calibration that maps its match density to a probability."""

    lexicon: Lexicon
    calibration: Calibration

    def matches(self, text: Column | str) -> Column:
        """Return a struct of match ``weight``, ``n_words`` and ``terms`` for the full text."""
        return map_texts(text, self.lexicon.match, MATCHES_SCHEMA)

    def probability(self, matches: Column) -> Column:
        """Return the toxicity probability for a ``matches`` struct, or 0 if nothing matched."""
        calibrated = self.calibration.probability(_match_density(matches))
        return when(matches["weight"] > 0, calibrated).otherwise(0.0)

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Null and empty texts score 0."""
        return self.probability(self.matches(text))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    sample_rows: int = SAMPLE_ROWS,
    max_terms: int = MAX_LEARNED_TERMS,
    seed_terms: Mapping[str, float] = SEED_TERMS,
    exceptions: Iterable[str] = EXCEPTION_PHRASES,
) -> ToxicityModel:
    """Fit a model on at most ``sample_rows`` documents marked 1 (toxic) or 0 in ``labels``.

    The ``max_terms`` most significant terms are added to the seed terms. If either class is
    missing, the lexicon contains only the seed terms.
    """
    sample = labelled_sample(docs, labels, label_col, sample_rows)
    lexicon = Lexicon({**seed_terms, **learn_terms(sample, max_terms)}, exceptions)
    density = _match_density(map_texts("text", lexicon.match, MATCHES_SCHEMA))
    return ToxicityModel(lexicon, calibrate(sample, density, _TYPICAL_DENSITIES))


def learn_terms(sample: DataFrame, max_terms: int) -> dict[str, float]:
    """Return weights for the words and stems overrepresented in the sample's toxic texts.

    A term's weight is its excess toxic rate over the base rate. To correct for multiple testing, a
    term is selected only if its log-likelihood ratio exceeds the log of the vocabulary size.
    """
    partial_counts = sample.select(utf8("text").alias("text"), "label").mapInArrow(
        _count_words, "word string, toxic long, texts long"
    )
    sum_exprs = [F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts")]
    word_counts = materialize(partial_counts.groupBy("word").agg(*sum_exprs))
    toxic_count, total_count, vocab_size = word_counts.agg(
        *sum_exprs, count("*")
    ).first()
    if not toxic_count or toxic_count == total_count:
        return {}
    base_rate = toxic_count / total_count
    toxic_rate = col("toxic") / col("texts")
    llr = col("texts") * (
        _kl_divergence_term(toxic_rate, base_rate)
        + _kl_divergence_term(1 - toxic_rate, 1 - base_rate)
    )
    weight = (col("toxic") - base_rate * col("texts")) / (
        (col("texts") + 1) * (1 - base_rate)
    )
    terms = word_counts.unionByName(_extract_stems(word_counts)).withColumns(
        {"evidence": llr, "weight": weight}
    )
    significant_terms = terms.filter(
        f"evidence > {math.log(vocab_size)} AND weight >= {_MIN_WEIGHT}"
    )
    top_terms = significant_terms.orderBy(desc("evidence"), "word").limit(max_terms)
    return dict(top_terms.select("word", "weight").collect())


def _extract_stems(word_counts: DataFrame) -> DataFrame:
    """Aggregate word counts by prefix, keeping prefixes with several distinct next characters.

    The branch with the highest toxic count is excluded. Otherwise a single insult would cause
    false positives for every benign word that shares its prefix.
    """
    prefix_length = explode(lit(list(_STEM_LENGTHS))).alias("length")
    prefixes = word_counts.select("*", prefix_length).filter("length <= length(word)")
    stem = expr("concat(left(word, length), '*')").alias("stem")
    branches = prefixes.groupBy(stem, expr("substr(word, length + 1, 1)")).agg(
        struct(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts")).alias(
            "branch"
        )
    )
    adjusted_counts = [
        (F.sum(f"branch.{name}") - F.max("branch")[name]).alias(name)
        for name in ("toxic", "texts")
    ]
    stems = branches.groupBy(col("stem").alias("word")).agg(
        *adjusted_counts, count("*").alias("n")
    )
    return stems.filter(col("n") >= _MIN_STEM_BRANCHES).drop("n")


def _kl_divergence_term(observed: Column, expected: float) -> Column:
    return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)


def _match_density(matches: Column) -> Column:
    """Normalize match weight by the square root of the length, to limit dilution by boilerplate.

    The outer square root stabilizes the variance, which for count data grows with the mean.
    """
    return sqrt(matches["weight"] / sqrt(matches["n_words"] + _PADDING_WORDS))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's document frequency per batch, both overall and in toxic texts."""
    configure_allocator()
    for batch in batches:
        for row_slice in slice_texts_by_bytes(batch["text"]):
            texts, labels = (
                batch["text"][row_slice].to_pylist(),
                batch["label"][row_slice].to_numpy(),
            )
            distinct_words = [
                list(set(text.split())) for text in normalize_texts(texts)
            ]
            words = factorize_words(pa.array(distinct_words, pa.list_(pa.binary())))
            toxic_word_ids = words.ids[labels[words.owners()] == 1]
            yield pa.record_batch(
                {
                    "word": words.vocabulary.cast(pa.string()),
                    "toxic": np.bincount(
                        toxic_word_ids, minlength=len(words.vocabulary)
                    ),
                    "texts": np.bincount(words.ids),
                }
            )
