"""Tests for backoff automaton scoring against a direct implementation of the smoothing formula."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from pricewatch.llm.jobs import language_model_scores
from pricewatch.llm.language_model import SMOOTHING, score_texts
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, split_ascii_words, generate_text
from tests.support import assert_same_rows, collect_sorted_rows


def extract_ngrams(text, order):
    """Return a (context, token) pair for each token in the text, including the end marker."""
    tokens = ["start", *split_ascii_words(text), "end"]
    positions = range(1, len(tokens))
    return [(tuple(tokens[max(0, i - order + 1) : i]), tokens[i]) for i in positions]


def compute_reference_scores(rows, is_train, order):
    ngram_counts = Counter()
    context_counts = Counter()
    for doc_id, text in rows:
        for context, token in extract_ngrams(text, order) if is_train(doc_id) else ():
            for start in range(len(context) + 1):
                ngram_counts[context[start:], token] += 1
                context_counts[context[start:]] += 1
    unigram_denominator = (
        context_counts[()] + sum(not context for context, _ in ngram_counts) + 1
    )

    def probability(context, token):
        if not context:
            return (ngram_counts[(), token] + 1) / unigram_denominator
        prior_weight = (
            SMOOTHING.strength * max(context_counts[context], 1) ** SMOOTHING.growth
        )
        pseudo_count = prior_weight * probability(context[1:], token)
        return (ngram_counts[context, token] + pseudo_count) / (
            context_counts[context] + prior_weight
        )

    for doc_id, text in rows:
        ngrams = extract_ngrams(text, order)
        num_known = sum(ngram_counts[(), token] > 0 for _, token in ngrams)
        unigram_score = sum(math.log10(probability((), token)) for _, token in ngrams)
        score = sum(math.log10(probability(*ngram)) for ngram in ngrams)
        yield doc_id, not is_train(doc_id), len(ngrams), num_known, context_counts[
            ()
        ], unigram_score, score


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_sharded_automaton_matches_reference_scores(documents, order):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((100 + i, generate_text(i % 40, i % 23)) for i in range(150)),
    ]
    is_train = col("doc_id") % 3 != 0
    scored_df = score_texts(
        documents(rows), is_train, order, block_bytes=2000, shard_tokens=9000
    )
    expected = compute_reference_scores(
        rows, lambda doc_id: doc_id is not None and doc_id % 3 != 0, order
    )
    assert_same_rows(scored_df, expected)


def test_all_tokens_are_unknown_without_training_rows(documents):
    scored_df = score_texts(documents([(1, "a b"), (2, None)]), lit(False))
    assert collect_sorted_rows(scored_df) == [
        (1, True, 3, 0, 0, 0, 0),
        (2, True, 1, 0, 0, 0, 0),
    ]
    assert score_texts(documents([]), lit(True)).collect() == []


def test_ngram_model_outperforms_unigram_baseline_on_held_out_texts(spark, sample_dir):
    held_out_df = language_model_scores(spark, sample_dir).filter("held_out")
    assert held_out_df.selectExpr("avg(int(score > base_score))").first()[0] > 0.9
