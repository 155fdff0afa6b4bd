"""Tests for the compression-based quality classifier and its sampling and calibration helpers."""

import random

import pytest
from pyspark.sql.functions import col

from pricewatch.llm.jobs import quality_scores
from pricewatch.llm.quality import fit_quality_classifier
from pricewatch.llm.training import calibrate, labelled_sample
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, generate_text
from tests.support import collect_sorted_rows


def generate_corrupted_text(seed, num_words=80):
    """Generate deliberately corrupted text to use as a low-quality example."""
    return "!! ".join(generate_text(seed, num_words).upper().split())


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def collect_scores(classifier, docs_df):
    return dict(docs_df.select("doc_id", classifier.score("text")).collect())


def test_scores_full_text_and_handles_edge_cases(spark, documents):
    train_rows = [
        (100 + i, generate_text(i) if i % 2 else generate_corrupted_text(i))
        for i in range(1000)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id, _ in train_rows]
    labels += [(1, 1), (2, 0), (4, None), (None, 1)]
    docs_df = documents(train_rows + EDGE_CASE_DOCUMENTS)
    classifier = fit_quality_classifier(docs_df, make_labels_df(spark, labels))
    test_rows = [
        (20, generate_text(-1)),
        (21, generate_corrupted_text(-1)),
        (22, f"{generate_text(-2, 2000)} {generate_corrupted_text(-2, 20_000)}"),
    ]
    scores = collect_scores(classifier, documents(test_rows + EDGE_CASE_DOCUMENTS))
    assert min(scores[20], scores[2**62]) > 0.9
    assert max(scores[21], scores[22]) < 0.1
    assert scores[1] == scores[2]
    assert scores[6] == scores[7]
    assert all(0 <= score <= 1 for score in scores.values())


def test_scores_default_to_one_half_without_labels(spark, odd_documents, documents):
    classifier = fit_quality_classifier(odd_documents, make_labels_df(spark, []))
    scores = collect_scores(classifier, odd_documents)
    assert scores == pytest.approx(dict.fromkeys(scores, 0.5))
    assert collect_scores(classifier, documents([])) == {}


def test_sample_respects_size_limit_and_drops_near_duplicates(spark, documents):
    rows = [
        (i, generate_text(i, 200) if i < 50 else f"{generate_text(0, 200)} {i}")
        for i in range(400)
    ]
    docs_df = documents(rows)
    labels_df = make_labels_df(spark, [(i, 1) for i in range(400)])
    assert collect_sorted_rows(
        labelled_sample(docs_df, labels_df, "quality", 400), "doc_id"
    ) == [(i,) for i in range(50)]
    assert (
        labelled_sample(docs_df, labels_df.filter("doc_id < 50"), "quality", 10).count()
        == 10
    )


def test_sample_deduplicates_by_doc_id(spark, documents):
    rows = [
        *((1, generate_text(i % 100)) for i in range(300)),
        (2, generate_text(-1)),
        (2, generate_text(-1)),
    ]
    labels_df = make_labels_df(spark, [(1, 1), (2, 0)])
    sample_df = labelled_sample(documents(rows), labels_df, "quality", 2)
    assert collect_sorted_rows(sample_df, "doc_id", "label") == [(1, 1), (2, 0)]
    assert collect_sorted_rows(
        labelled_sample(documents(rows[::-1]), labels_df, "quality", 2)
    ) == collect_sorted_rows(sample_df)


def test_calibration_recovers_known_logistic_curve(spark):
    rng = random.Random(8)
    raw_scores = [rng.uniform(-1, 1) for _ in range(5000)]
    rows = [
        (x, int(rng.random() < 1 / (1 + 2.71828 ** (1 - 4 * x)))) for x in raw_scores
    ]
    curve = calibrate(
        spark.createDataFrame(rows, "x double, label int"), col("x"), (-1, 1)
    )
    assert (curve.slope, curve.intercept) == pytest.approx((4, -1), abs=0.3)


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    scored_df = quality_scores(spark, sample_dir).cache()
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet").join(
        scored_df, "doc_id"
    )
    assert (
        labels_df.filter("held_out")
        .selectExpr("avg(int(predicted = quality))")
        .first()[0]
        > 0.93
    )

    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    flipped_labels_df = labels_df.selectExpr(
        "doc_id", "IF(held_out, 1 - quality, quality) AS quality"
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert collect_sorted_rows(
        quality_scores(spark, str(tmp_path))
    ) == collect_sorted_rows(scored_df)
