"""Predict which violations will persist past the notice deadline."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, expr, lag, log, log1p, when

from pricewatch.functions.listings import discount, is_violation
from pricewatch.functions.nulls import is_true
from pricewatch.models.linear import fit_logistic_regression
from pricewatch.operators.evaluation import small_tasks
from pricewatch.operators.streaks import (
    LISTING_DAY_KEYS,
    listing_window,
    violating_after,
)
from pricewatch.settings import NOTICE_DEADLINE_DAYS
from pricewatch.sources.tables import Tables
from pricewatch.storage.scratch import materialize

SCORE_FROM = date(2025, 3, 1)


def violation_persistence_model(
    spark: SparkSession, data_dir: str, score_from: date = SCORE_FROM
) -> DataFrame:
    """Predict which price violations will still be active after 48 hours, to prioritize notices.

    Each example is a violating listing-day whose listing is observed again two days later. A
    logistic regression is trained on examples whose outcome is known before ``score_from``.
    Examples from that date onward are scored and returned with their actual outcome. Features are
    point-in-time correct: they use no data after the example's date.
    """
    tables = Tables(spark, data_dir)
    listing_days = (
        tables.dated_snapshots("listing_id")
        .groupBy(LISTING_DAY_KEYS)
        .agg(
            bool_or(is_true(is_violation())).alias("violating"),
            F.max(when(is_violation(), discount())).alias("discount"),
        )
    )
    features = _build_features()
    with small_tasks(tables.read("listing_snapshots")):
        examples = materialize(
            _with_listing_history(listing_days)
            .withColumn("still_violating", violating_after(NOTICE_DEADLINE_DAYS))
            .filter("violating AND still_violating IS NOT NULL")
            .withColumns(features)
            .select(*LISTING_DAY_KEYS, "still_violating", *features)
        )
    snapshot_date = col("snapshot_date")
    train_df = examples.filter(
        snapshot_date < score_from - timedelta(days=NOTICE_DEADLINE_DAYS)
    )
    probability = fit_logistic_regression(
        train_df, list(features), "still_violating", penalty=0.001
    )
    return examples.filter(snapshot_date >= score_from).select(
        *LISTING_DAY_KEYS, "still_violating", probability.alias("probability")
    )


def _with_listing_history(listing_days: DataFrame) -> DataFrame:
    """Add cumulative violation statistics per listing, up to and including each day."""
    history_window = listing_window()
    was_violating = is_true(lag("violating").over(history_window))
    counts = {
        "days_seen": F.count("*"),
        "days_violating": count_if("violating"),
        "days_persisted": count_if(expr("was_violating AND violating")),
        "cures": count_if(expr("was_violating AND NOT violating")),
    }
    episode_window = Window.partitionBy("listing_id", "cures").orderBy("snapshot_date")
    return (
        listing_days.withColumn("was_violating", was_violating)
        .withColumns(
            {name: count.over(history_window) for name, count in counts.items()}
        )
        .withColumn("episode_days", count_if("violating").over(episode_window))
    )


def _build_features() -> dict[str, Column]:
    weekday = F.weekday("snapshot_date")
    return {
        "episode_length": log("episode_days"),
        "just_started": expr("episode_days = 1"),
        "persistence_odds": expr("ln((days_persisted + 1) / (cures + 1))"),
        "violating_share": expr("days_violating / (days_seen + 1)"),
        "times_cured": log1p("cures"),
        "depth": expr("least(zeroifnull(discount), 1)"),
        **{f"weekday_{day_index}": weekday == day_index for day_index in range(1, 7)},
    }
