"""Tests for model accuracy on held-out rows and for data leakage."""

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, pmod, when, xxhash64

from pricewatch.models.faulty_listings import faulty_listing_model
from pricewatch.models.forecast import violation_volume_forecast
from pricewatch.models.ledger_accounts import ledger_account_model
from pricewatch.models.persistence import violation_persistence_model
from pricewatch.models.segments import seller_behaviour_segments
from pricewatch.models.seller_owners import seller_owner_suggestion
from pricewatch.sources.tables import Tables
from tests.messy_tables import generate_messy_tables
from tests.support import (
    assert_same_rows,
    numbered,
    collect_sorted_rows,
    run_sql,
    sighting,
)

FEATURE_COLUMNS = ["violation_share", "mean_discount", "weekend_share"]
EDGE_CASE_ROWS = [
    sighting("n/d"),
    sighting(3, None),
    sighting(3, 0, suggested_price=0),
    sighting(3, listing_id=None, seller=None, product_code=None),
]
TEN_WEEKS = [date(2025, 1, 4) + timedelta(days=n) for n in range(70)]


def make_snapshot_on_date(snapshot_date, price, **overrides):
    return sighting(f"{snapshot_date:%d/%m/%Y}", price, **overrides)


def area_under_roc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def history_excluding_days(*days):
    """Return the messy listing snapshots, excluding the given days of March 2025."""
    excluded_dates = {f"{day}/{month}/2025" for day in days for month in ("3", "03")}
    return [
        row
        for row in generate_messy_tables()["listing_snapshots"]
        if row["snapshot_date"] not in excluded_dates
    ]


@pytest.fixture(params=["sample_dir", "large_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_persistence_model_meets_auc_and_calibration_thresholds(spark, data_dir):
    predictions_pdf = violation_persistence_model(spark, data_dir).toPandas()
    assert (
        area_under_roc(predictions_pdf.still_violating, predictions_pdf.probability)
        >= 0.68
    )
    assert (
        abs(predictions_pdf.probability.mean() - predictions_pdf.still_violating.mean())
        <= 0.08
    )


def test_persistence_model_separates_persistent_from_transient_violations(
    spark, tables
):
    def get_price(listing_index, day):
        return (
            90
            if listing_index < 5 or (day.toordinal() + listing_index) % 5 == 0
            else 100
        )

    history = [
        make_snapshot_on_date(d, get_price(n, d), listing_id=f"N{n}")
        for n in range(20)
        for d in TEN_WEEKS
    ]
    predictions_df = violation_persistence_model(
        spark, tables(listing_snapshots=history + EDGE_CASE_ROWS)
    )
    outcomes = collect_sorted_rows(predictions_df, "still_violating", "probability")
    assert {(label, prob > 0.5) for label, prob in outcomes} == {
        (True, True),
        (False, False),
    }


def test_forecast_captures_weekly_seasonality_despite_missing_day(spark, tables):
    history = [
        make_snapshot_on_date(
            day, 90 if n < 2 or day.weekday() >= 5 else 100, listing_id=f"N{n}"
        )
        for n in range(8)
        for day in TEN_WEEKS
        if day != date(2025, 3, 1)
    ]
    forecast_df = violation_volume_forecast(
        spark, tables(listing_snapshots=history + EDGE_CASE_ROWS)
    )
    rows = collect_sorted_rows(forecast_df, "forecast_day", "actual", "forecast")
    assert [(actual, round(value)) for _, actual, value in rows] == [(8, 8)] * 2 + [
        (2, 2)
    ] * 5


def test_forecast_carries_single_day_of_history_forward(spark, tables):
    forecast_df = violation_volume_forecast(
        spark, tables(listing_snapshots=[sighting(7)])
    )
    assert collect_sorted_rows(forecast_df, "actual", "forecast") == [(0, 1.0)] * 7


def test_segments_are_compact_and_ordered_by_violation_share(spark, data_dir):
    sellers_pdf = seller_behaviour_segments(spark, data_dir).toPandas()
    scaled = (
        sellers_pdf[FEATURE_COLUMNS] - sellers_pdf[FEATURE_COLUMNS].mean()
    ) / sellers_pdf[FEATURE_COLUMNS].std()
    centroids = scaled.groupby(sellers_pdf.segment).mean()
    sq_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[
        np.arange(len(sellers_pdf)), sellers_pdf.segment
    ]

    assert list(centroids.index) == [0, 1, 2, 3]
    assert centroids.violation_share.is_monotonic_increasing
    assert (sq_distances.argmin(axis=1) == sellers_pdf.segment).mean() >= 0.95
    assert assigned_sq_distances.sum() <= 0.55 * (scaled.to_numpy() ** 2).sum()


def test_distinct_seller_profiles_map_to_separate_segments(spark, tables):
    # Monday to Sunday prices for each profile, ordered from most to least compliant.
    profiles = [[100] * 7, [100] * 5 + [90] * 2, [40] * 4 + [100] * 3, [95] * 7]
    history = [
        sighting(
            3 + weekday,
            price + seller_index / 10,
            seller=f"{profile_id}/{seller_index}",
        )
        for profile_id, prices in enumerate(profiles)
        for seller_index in range(5)
        for weekday, price in enumerate(prices)
    ]
    sellers_df = seller_behaviour_segments(
        spark, tables(listing_snapshots=history + EDGE_CASE_ROWS)
    )
    expected = [
        (f"{profile_id}/{n}", profile_id) for profile_id in range(4) for n in range(5)
    ]
    assert collect_sorted_rows(sellers_df, "seller", "segment") == expected


def test_sellers_with_identical_features_share_a_segment(spark, tables):
    input_dir = tables(
        listing_snapshots=[sighting(3, seller=seller) for seller in "AB"]
    )
    assert collect_sorted_rows(
        seller_behaviour_segments(spark, input_dir), "segment"
    ) == [(0,), (0,)]


def test_faulty_listing_model_meets_auc_threshold(spark, data_dir):
    listings_pdf = faulty_listing_model(spark, data_dir).toPandas()
    assert area_under_roc(listings_pdf.is_excluded, listings_pdf.score) >= 0.85


def test_faulty_listing_model_detects_outlier_missing_from_exclusion_list(
    spark, tables
):
    outliers = [
        sighting(1, 10 if n % 2 else 900, listing_id=f"bad {n}") for n in range(20)
    ]
    inliers = [sighting(1, 80 + n % 40, listing_id=f"good {n}") for n in range(100)]
    excluded = [{"listing_id": row["listing_id"]} for row in outliers[1:]]
    input_dir = tables(
        listing_snapshots=outliers + inliers + EDGE_CASE_ROWS,
        excluded_listings=excluded,
    )
    not_excluded_df = faulty_listing_model(spark, input_dir).where("NOT is_excluded")
    assert not_excluded_df.orderBy(desc("score")).first().listing_id == "bad 0"


def test_faulty_listing_model_has_no_label_leakage(spark, tables, messy_dir):
    input_tables = generate_messy_tables()
    input_tables["excluded_listings"].append({"listing_id": "L5"})
    scored_df = faulty_listing_model(spark, messy_dir)
    relabelled_df = faulty_listing_model(spark, tables(**input_tables))

    listing_ids = {row["listing_id"] for row in input_tables["listing_snapshots"]} - {
        None
    }
    assert collect_sorted_rows(scored_df, "listing_id", "is_excluded") == [
        (i, i in ("L2", "007", "")) for i in sorted(listing_ids)
    ]
    assert all(0 <= score <= 1 for (score,) in collect_sorted_rows(scored_df, "score"))
    baseline = scored_df.where("listing_id = 'L5'").first()
    assert_same_rows(
        relabelled_df.where("listing_id = 'L5'"), [("L5", True, baseline.score)]
    )


def test_account_model_meets_accuracy_threshold(spark, data_dir):
    entries_pdf = (
        ledger_account_model(spark, data_dir).where("account != ''").toPandas()
    )
    assert (entries_pdf.account == entries_pdf.predicted_account).mean() >= 0.7


def test_account_model_trains_only_on_earlier_entries(spark, tables):
    train_lines = [
        "01/02/2025 Venda 1/1/1 A B C 5,00 0,00 3.1",
        "01/02/2025 Venda 1/1/2 A B C 0,00 5,00 1.1",
    ]
    holdout_lines = ["01/03/2025 Venda 2/1/1 A B C 0,00 7,00 9.9"] * 5
    holdout_lines.append("01/03/2025 2/1/2 X Y Z 0,00 0,00")

    def predict_accounts(lines):
        predictions_df = ledger_account_model(
            spark, tables(ledger_lines=numbered(lines))
        )
        return [
            account
            for _, account in collect_sorted_rows(
                predictions_df, "line_no", "predicted_account"
            )
        ]

    assert predict_accounts(train_lines + holdout_lines) == ["1.1"] * 5 + ["3.1"]
    assert predict_accounts(holdout_lines) == [None] * 6


def test_owner_suggestion_recovers_masked_owners(spark, large_sample_dir, tmp_path):
    history_df = Tables(spark, large_sample_dir).read("listing_snapshots")
    masked_group = when(pmod(xxhash64("seller"), 5) > 0, col("seller_group"))
    masked_df = history_df.withColumn("seller_group", masked_group)
    masked_df.write.parquet(str(tmp_path / "listing_snapshots.parquet"))
    owners_sql = """
        SELECT DISTINCT seller, trim(split_part(seller_group, '-', 1))
        FROM listing_snapshots WHERE seller_group <> ''
    """
    ground_truth = set(run_sql(large_sample_dir, owners_sql).fetchall())
    labelled_sellers = {seller for seller, _ in ground_truth}

    suggestions = collect_sorted_rows(
        seller_owner_suggestion(spark, str(tmp_path)), "seller", "suggested_client"
    )
    held_out = [
        (seller, client) for seller, client in suggestions if seller in labelled_sellers
    ]
    is_correct = [pair in ground_truth for pair in held_out if pair[1]]
    assert len(is_correct) >= 0.2 * len(held_out)
    assert sum(is_correct) >= 0.65 * len(is_correct)


def test_owner_suggestion_matches_misspelt_seller_name(spark, tables):
    history = [
        sighting(1, seller="Loja Ação", seller_group="Ana-Rui"),
        sighting(1, 80, listing_id="L2", seller="Outra", seller_group="Zeca-Rui"),
        sighting(1, 70, listing_id="L3", seller="LOJA_ACAO ", seller_group=None),
        sighting(
            1, listing_id="L4", seller="Stranger", seller_group="", product_code="P9"
        ),
    ]
    suggestions_df = seller_owner_suggestion(spark, tables(listing_snapshots=history))
    client_by_seller = dict(
        collect_sorted_rows(suggestions_df, "seller", "suggested_client")
    )
    assert client_by_seller == {"LOJA_ACAO ": "Ana", "Stranger": None}
