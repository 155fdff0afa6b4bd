"""State tables that track each listing's violation start date and violating observation count."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when, zeroifnull

from pricewatch.functions.listings import is_underpriced
from pricewatch.functions.nulls import is_true, all_not_null
from pricewatch.operators.filters import keep_violations, keep_through_date
from pricewatch.operators.streaks import (
    LISTING_DAY_KEYS,
    listing_days,
    build_streak_days,
)


def derive_violation_state(snapshots_df: DataFrame, as_of: date) -> DataFrame:
    """Return the start and length of each listing's active violation streak on ``as_of``."""
    observations_df = keep_through_date(snapshots_df, as_of).filter(
        all_not_null("listing_id")
    )
    resets_df = (
        observations_df.filter(~is_underpriced())
        .groupBy("listing_id")
        .agg(F.max("snapshot_date").alias("reset_day"))
    )
    daily_violations_df = (
        keep_violations(observations_df).groupBy(LISTING_DAY_KEYS).count()
    )
    return (
        daily_violations_df.join(resets_df, "listing_id", "left")
        .filter("reset_day IS NULL OR snapshot_date >= reset_day")
        .groupBy("listing_id")
        .agg(
            F.min("snapshot_date").alias("first_violation_date"),
            F.sum("count").alias("violation_days"),
        )
    )


def derive_restricted_state(restricted_df: DataFrame, as_of: date) -> DataFrame:
    """Derive state for restricted products, where every observation is a violation at any price."""
    observations_df = keep_through_date(restricted_df, as_of).filter(
        all_not_null("listing_id")
    )
    return observations_df.groupBy("listing_id").agg(
        F.min("snapshot_date").alias("first_violation_date"),
        F.max("snapshot_date").alias("last_seen_date"),
        count("*").alias("violation_days"),
    )


def derive_violation_state_by_day(snapshots_df: DataFrame) -> DataFrame:
    """Return each listing's end-of-day state for every day on which it had a violation."""
    streak_window = Window.partitionBy("listing_id", "streak_id").orderBy(
        "snapshot_date"
    )
    streak_days_df = build_streak_days(
        snapshots_df.filter(all_not_null(*LISTING_DAY_KEYS))
    ).filter("violating")
    return streak_days_df.select(
        *LISTING_DAY_KEYS,
        F.min("snapshot_date").over(streak_window).alias("first_violation_date"),
        F.sum("violating_rows").over(streak_window).alias("violation_days"),
    )


def deduplicate_state(state_df: DataFrame) -> DataFrame:
    """Deduplicate stored state by listing, keeping the earliest start date and longest streak."""
    return (
        state_df.filter(all_not_null("listing_id"))
        .groupBy("listing_id")
        .agg(
            count("*").alias("stored_rows"),
            F.min("first_violation_date").alias("stored_first_date"),
            F.max("violation_days").alias("stored_days"),
        )
    )


def merge_snapshot_into_state(
    state_df: DataFrame, snapshot_df: DataFrame, as_of: date
) -> DataFrame:
    """Merge the ``as_of`` snapshot into the state and record each listing's ``merge_action``.

    A stored violation is extended, restarted after a compliant observation, deleted when the day
    has only compliant observations, or otherwise kept unchanged.
    """
    joined_df = deduplicate_state(state_df).join(
        listing_days(snapshot_df.filter(all_not_null("listing_id"))),
        "listing_id",
        "full",
    )
    has_state = all_not_null("stored_rows")
    is_violating = is_true(col("violating"))
    is_reset = is_true(col("compliant_rows") > 0)
    stored_start = col("stored_first_date")
    stored_days = col("stored_days")
    snapshot_date = lit(as_of)
    new_violations = col("violating_rows")

    def build_merge_result(action, first_violation_date, violation_days):
        return struct(
            lit(action).alias("merge_action"),
            first_violation_date.alias("first_violation_date"),
            violation_days.alias("violation_days"),
        )

    extended_state = build_merge_result(
        "extend",
        coalesce(stored_start, snapshot_date),
        zeroifnull(stored_days) + new_violations,
    )
    new_state = (
        when(is_violating & has_state & ~is_reset, extended_state)
        .when(is_violating, build_merge_result("start", snapshot_date, new_violations))
        .when(is_reset, build_merge_result("delete", lit(None), lit(None)))
        .otherwise(build_merge_result("keep", stored_start, stored_days))
    )
    return (
        joined_df.filter(has_state | is_violating)
        .withColumn("new", new_state)
        .select("listing_id", "new.*")
    )
