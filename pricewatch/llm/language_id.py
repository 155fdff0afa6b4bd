"""Language identification that labels the spans of mixed-language text.

A word's script narrows the candidates to the languages written in it. Each candidate is scored on
the word's character n-grams, and the Viterbi algorithm finds the best sequence of languages for the
words of a text, with a penalty for each language switch.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_from_arrays, pmod, xxhash64

from pricewatch.functions.nulls import all_not_null
from pricewatch.llm.batches import (
    map_texts,
    configure_allocator,
    struct_array,
    slice_texts_by_bytes,
    utf8,
)
from pricewatch.llm.scripts import GRAM_BUCKETS, GRAM_LENGTHS, SCRIPTS, ScriptWords

UNDETERMINED = "und"
SAMPLE_PER_LANGUAGE = 5000
SWITCH_PENALTY = 10.0
MIN_SCORE = 0.3
MAX_LANGUAGES = 500

# A language uses a script if at least this fraction of its words is written in it.
_MIN_SCRIPT_SHARE = 0.02
# Cap the per-word penalty within a language's scripts, so that a proper name cannot force a switch.
_MAX_EVIDENCE = 6.0
_EXCLUDED_SCORE = -1000.0
_SMOOTHING = 0.01
_PREDICTION_SCHEMA = (
    "struct<lang: string, score: double, n_words: long,"
    " spans: array<struct<start: long, end: long, lang: string>>>"
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Classifier holding each language's n-gram bucket log-probabilities and its scripts."""

    languages: list[str]
    gram_weights: np.ndarray
    uses_script: np.ndarray
    switch_penalty: float = SWITCH_PENALTY

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the text's main ``lang``, ``score``, ``n_words`` and ``spans``.

        The main language covers the most letters, with ties broken alphabetically. The score is the
        fraction of letters that it covers in one of its scripts, times the probability of that
        language for those words. Spans use zero-based, end-exclusive character offsets. A text that
        is null or has no letters is ``und``, with score 0 and no spans.
        """
        return map_texts(text, self._identify_batch, _PREDICTION_SCHEMA)

    def accepts(self, text: Column | str, min_score: float = MIN_SCORE) -> Column:
        """Check that a text is in a known language. If none is known, any text with words passes."""
        prediction = self.identify(text)
        if self.languages == [UNDETERMINED]:
            return prediction["n_words"] > 0
        return prediction["score"] >= min_score

    def _identify_batch(self, texts: list[bytes]) -> pa.Array:
        words = ScriptWords(texts)
        scores = self._word_scores(words)
        path = viterbi(scores, words.offsets, self.switch_penalty)
        main_lang, confidence = self._main_languages(words, scores, path)
        lang_codes = pa.array([*self.languages, UNDETERMINED])
        n_words = np.diff(words.offsets)
        return struct_array(
            lang=lang_codes.take(np.where(n_words > 0, main_lang, len(self.languages))),
            score=confidence,
            n_words=n_words,
            spans=_build_spans(words, path, lang_codes),
        )

    def _word_scores(self, words: ScriptWords) -> np.ndarray:
        """Score each language (column) relative to the best candidate for each word (row)."""
        scores = np.zeros((len(self.languages), len(words.lengths)), np.float32)
        ngrams = list(words.grams())
        for row, weights in zip(scores, self.gram_weights, strict=True):
            row += np.add.reduceat(sum(map(weights.take, ngrams)), words.first_letters)
        # A word in a script that no language uses adds no evidence and excludes no language.
        is_candidate = self.uses_script[:, words.scripts]
        best_scores = scores.max(axis=0, where=is_candidate, initial=-np.inf)
        relative_scores = np.clip(
            (scores - best_scores) / GRAM_LENGTHS, -_MAX_EVIDENCE, 0
        )
        relative_scores[~is_candidate & is_candidate.any(axis=0)] = _EXCLUDED_SCORE
        return np.ascontiguousarray(relative_scores.T)

    def _main_languages(
        self, words: ScriptWords, scores: np.ndarray, path: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        n_texts = len(words.offsets) - 1
        n_langs = len(self.languages)
        n_letters = np.bincount(
            words.owners * n_langs + path, words.lengths, n_texts * n_langs
        )
        n_letters = n_letters.reshape(n_texts, n_langs)
        main_lang = n_letters.argmax(axis=1)
        mask = (path == main_lang[words.owners]) & self.uses_script[path, words.scripts]
        text_ids = words.owners[mask]
        share = np.bincount(text_ids, words.lengths[mask], n_texts) / n_letters.sum(
            axis=1
        ).clip(1)
        totals = np.array(
            [np.bincount(text_ids, column, n_texts) for column in scores[mask].T]
        )
        odds = np.exp(totals - totals.max(axis=0))
        return main_lang, share * odds[main_lang, np.arange(n_texts)] / odds.sum(axis=0)


def fit_language_identifier(
    docs: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE
) -> LanguageIdentifier:
    """Fit a model on n-gram and script counts from the ``text`` of rows with a non-null ``lang``.

    A language with more than ``sample_per_language`` rows is downsampled to about that many by
    hashing ``doc_id``. Only languages with at least one word are learned; if there are none, every
    text is classified as ``und``. The model has a fixed size per language.
    """
    labelled = docs.filter(all_not_null("lang"))
    row_counts = dict(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(row_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"The lang column has more than {MAX_LANGUAGES} different values."
        )
    rates = [sample_per_language / n_rows for n_rows in row_counts.values()]
    rate = map_from_arrays(lit(list(row_counts)), lit(rates)).cast(
        "map<string, double>"
    )
    draw = pmod(xxhash64("doc_id"), lit(1 << 40)) / (1 << 40)
    sample = labelled.filter(draw < rate[col("lang")]).select(
        "lang", utf8("text").alias("text")
    )
    counts = sample.mapInArrow(_count_features, "lang string, feature long, n long")
    return _build_identifier(
        counts.groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    )


def viterbi(scores: np.ndarray, offsets: np.ndarray, penalty: float) -> np.ndarray:
    """Return the best state (column) per row of ``scores``, where a switch costs ``penalty``.

    ``offsets`` delimits the sequences. They are sorted longest first and decoded together, so each
    step is vectorised across all of them.
    """
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    starts = offsets[order]
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    trellis = np.zeros_like(scores)
    path_scores = np.zeros((len(starts), scores.shape[1]), scores.dtype)
    for step, n_active in enumerate(active_counts):
        rows = starts[:n_active] + step
        path_scores = np.maximum(path_scores[:n_active], -penalty) + scores.take(
            rows, axis=0
        )
        path_scores -= path_scores.max(axis=1, keepdims=True)
        trellis[rows] = path_scores
    path = trellis.argmax(axis=1)
    for step in range(len(active_counts) - 1, 0, -1):
        rows = starts[: active_counts[step]] + (step - 1)
        next_states = path[rows + 1]
        path[rows] = np.where(
            trellis[rows, next_states] >= -penalty, next_states, path[rows]
        )
    return path


def _build_spans(
    words: ScriptWords, path: np.ndarray, lang_codes: pa.Array
) -> pa.ListArray:
    labels = words.owners * len(lang_codes) + path
    first_words = np.flatnonzero(np.diff(labels, prepend=-1))
    last_words = np.flatnonzero(np.diff(labels, append=-1))
    lang = lang_codes.take(path[first_words])
    spans = struct_array(
        start=words.starts[first_words], end=words.ends[last_words], lang=lang
    )
    return pa.ListArray.from_arrays(np.searchsorted(first_words, words.offsets), spans)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count features per language in one partition. Features are n-gram buckets, then scripts."""
    configure_allocator()
    totals = {}
    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for rows in slice_texts_by_bytes(texts):
                words = ScriptWords(texts[rows].to_pylist())
                gram_counts = sum(
                    np.bincount(ids, minlength=GRAM_BUCKETS) for ids in words.grams()
                )
                script_counts = np.bincount(words.scripts, minlength=len(SCRIPTS))
                totals[lang] = totals.get(lang, 0) + np.concatenate(
                    [gram_counts, script_counts]
                )
    for lang, counts in totals.items():
        feature_ids = np.flatnonzero(counts)
        langs = pa.repeat(lang, len(feature_ids))
        yield pa.record_batch(
            {"lang": langs, "feature": feature_ids, "n": counts[feature_ids]}
        )


def _build_identifier(feature_counts: pa.Table) -> LanguageIdentifier:
    languages = sorted(feature_counts["lang"].unique().to_pylist()) or [UNDETERMINED]
    counts = np.zeros((len(languages), GRAM_BUCKETS + len(SCRIPTS)))
    rows = pc.index_in(feature_counts["lang"], pa.array(languages)).to_numpy()
    counts[rows, feature_counts["feature"].to_numpy()] = feature_counts["n"].to_numpy()
    gram_freqs, script_freqs = (
        part / part.sum(axis=1, keepdims=True).clip(1)
        for part in np.hsplit(counts, [GRAM_BUCKETS])
    )
    weights = np.log(gram_freqs + _SMOOTHING / GRAM_BUCKETS).astype(np.float32)
    return LanguageIdentifier(languages, weights, script_freqs >= _MIN_SCRIPT_SHARE)
