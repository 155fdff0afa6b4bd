"""Tests for language identification."""

from itertools import pairwise, product

import numpy as np
import pytest

from pricewatch.llm.jobs import language_predictions
from pricewatch.llm.language_id import fit_language_identifier, viterbi
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    SYLLABLES,
    make_documents_df,
    generate_text,
)
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (i, generate_text(i, lang=lang), lang)
        for i, lang in enumerate(list(SYLLABLES) * 30)
    ]
    edge_cases = [
        (200, None, "en"),
        (201, "1 2 3", "digits"),
        (202, "no label", None),
        (None, "th", "en"),
    ]
    return fit_language_identifier(
        make_documents_df(spark, rows + edge_cases), sample_per_language=20
    )


def collect_predicted_languages(identifier, docs_df):
    predictions_df = docs_df.select(
        "doc_id", identifier.identify("text").alias("found")
    )
    return dict(predictions_df.collect())


def test_viterbi_finds_highest_scoring_path():
    scores = np.random.default_rng(5).normal(size=(17, 3))
    offsets = np.array([0, 0, 1, 7, 7, 10, 17])

    def score_path(emissions, path):
        num_switches = sum(a != b for a, b in pairwise(path))
        return (
            sum(row[state] for row, state in zip(emissions, path, strict=True))
            - 0.8 * num_switches
        )

    decoded_states = viterbi(scores, offsets, 0.8)
    for start, stop in pairwise(offsets):
        paths = product(range(3), repeat=stop - start)
        best_score = max(score_path(scores[start:stop], path) for path in paths)
        assert score_path(
            scores[start:stop], decoded_states[start:stop]
        ) == pytest.approx(best_score)


def test_identifies_language_spans_in_multilingual_text(identifier, documents):
    word_counts = {"en": 20, "de": 60, "uk": 9, "ru": 9}
    segments = [
        generate_text(99, num_words, lang) for lang, num_words in word_counts.items()
    ]
    text = "😀 " + ". ".join(segments)
    prediction = collect_predicted_languages(identifier, documents([(1, text)]))[1]
    assert [span.lang for span in prediction.spans] == ["en", "de", "uk", "ru"]
    assert [text[span.start : span.end] for span in prediction.spans] == segments
    assert prediction.lang == "de"
    assert 0.5 < prediction.score < 0.75


def test_single_foreign_word_starts_new_span_only_if_script_differs(
    identifier, documents
):
    texts = [
        f"{generate_text(1, 20)} {word} {generate_text(2, 20)}"
        for word in ("schungkeit", "стноый")
    ]
    predictions = collect_predicted_languages(identifier, documents(enumerate(texts)))
    assert [span.lang for span in predictions[0].spans] == ["en"]
    assert [span.lang for span in predictions[1].spans] == ["en", "ru", "en"]


def test_only_texts_without_letters_are_undetermined(identifier, documents):
    docs_df = documents([*EDGE_CASE_DOCUMENTS, (20, "世界"), (21, "́")])
    predictions = collect_predicted_languages(identifier, docs_df)
    assert identifier.languages == sorted(SYLLABLES)
    assert {doc_id for doc_id, row in predictions.items() if row.lang == "und"} == {
        1,
        2,
        3,
        5,
        21,
    }
    assert all(0 <= row.score <= 1 for row in predictions.values())
    assert (predictions[2**62].lang, predictions[2**62].n_words) == ("en", 60_000)
    assert (predictions[20].lang, predictions[20].score) == ("de", 0)
    accepted_ids = {
        doc_id
        for (doc_id,) in collect_sorted_rows(
            docs_df.filter(identifier.accepts("text")), "doc_id"
        )
    }
    assert accepted_ids >= {6, 7, None, 2**62}
    assert accepted_ids.isdisjoint({1, 2, 3, 5, 20, 21})


def test_untrained_model_predicts_undetermined_and_accepts_text_with_words(documents):
    untrained_model = fit_language_identifier(documents([]))
    docs_df = documents([(1, "some words"), (2, None)])
    assert {
        row.lang
        for row in collect_predicted_languages(untrained_model, docs_df).values()
    } == {"und"}
    assert collect_sorted_rows(
        docs_df.filter(untrained_model.accepts("text")), "doc_id"
    ) == [(1,)]
    assert collect_predicted_languages(untrained_model, documents([])) == {}


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    held_out_df = (
        language_predictions(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.99
