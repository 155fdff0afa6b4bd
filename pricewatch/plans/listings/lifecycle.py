"""Listing activity periods and transitions between compliant and violating status."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    expr,
    lag,
    lead,
    product,
    row_number,
)

from pricewatch.functions.dates import run_date
from pricewatch.operators.streaks import (
    build_violation_episodes,
    listing_days,
    listing_window,
)
from pricewatch.settings import MAX_ABSENCE_DAYS, RUN_DATE
from pricewatch.sources.tables import Tables
from pricewatch.storage.scratch import materialize


def listing_online_spells(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = RUN_DATE,
    max_gap_days: int = MAX_ABSENCE_DAYS,
) -> DataFrame:
    """Sessionize each listing into online periods and count the violation days in each.

    A period ends when the listing is not seen again within ``max_gap_days``. It is still open if
    that gap has not been exceeded by ``as_of``.
    """
    as_of = run_date(as_of)
    window = listing_window()
    gap_days = datediff("snapshot_date", lag("snapshot_date").over(window))
    daily_listings = (
        listing_days(Tables(spark, data_dir).dated_snapshots("listing_id"))
        .withColumn("returns", gap_days > max_gap_days)
        .withColumn("spell", count_if("returns").over(window))
    )
    online_periods = daily_listings.groupBy("listing_id", "spell").agg(
        F.min("snapshot_date").alias("first_day"),
        F.max("snapshot_date").alias("last_day"),
        count("*").alias("days_seen"),
        count_if("violating").alias("violating_days"),
        count_if("restricted").alias("restricted_days"),
    )
    is_open = col("last_day") >= as_of - timedelta(days=max_gap_days)
    return online_periods.withColumn("is_open", is_open).drop("spell")


def violation_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's violation episodes with their cure dates and time to relapse.

    Price and owner changes do not split an episode. ``relapse_days`` is the number of days from
    the previous episode's cure to the start of this one.
    """
    episode_window = Window.partitionBy("listing_id").orderBy("first_day")
    return build_violation_episodes(Tables(spark, data_dir).snapshots()).select(
        "listing_id",
        row_number().over(episode_window).alias("episode_no"),
        "first_day",
        "last_day",
        "observed_days",
        "lowest_price",
        "cured_on",
        datediff("first_day", lag("cured_on").over(episode_window)).alias(
            "relapse_days"
        ),
    )


def time_to_cure_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of violations still unresolved after each number of days.

    Uses the Kaplan-Meier estimator. An episode with no observed cure is right-censored on its last
    day, so it counts as at risk until then and not as a cure.
    """
    duration = datediff(coalesce("cured_on", "last_day"), "first_day")
    duration_counts = (
        build_violation_episodes(Tables(spark, data_dir).snapshots())
        .groupBy(duration.alias("duration_days"))
        .agg(count("*").alias("ended"), count("cured_on").alias("cured"))
    )
    # Unpartitioned windows are safe here: the row count is bounded by the days of history.
    at_risk = F.sum("ended").over(Window.orderBy(desc("duration_days")))
    survival = product(expr("1 - cured / at_risk")).over(
        Window.orderBy("duration_days")
    )
    return duration_counts.withColumn("at_risk", at_risk).select(
        "duration_days",
        "at_risk",
        "cured",
        expr("ended - cured").alias("censored"),
        survival.alias("still_violating"),
    )


def daily_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listing status transitions between consecutive feed days.

    A listing is ``violating``, ``compliant`` or ``absent``. Days with no feed data are skipped, so
    an outage does not mark listings as absent.
    """
    window = listing_window()
    daily_status = listing_days(
        Tables(spark, data_dir).dated_snapshots("listing_id")
    ).withColumn("status", expr("IF(violating, 'violating', 'compliant')"))
    transitions = daily_status.select(
        "snapshot_date",
        "status",
        lag("snapshot_date").over(window).alias("seen_before"),
        lag("status").over(window).alias("status_before"),
        lead("snapshot_date").over(window).alias("seen_next"),
    )
    transitions = materialize(
        transitions.groupBy(transitions.columns).agg(count("*").alias("listings"))
    )

    # One row per day is small enough for an unpartitioned window and a broadcast join.
    date_window = Window.orderBy("snapshot_date")
    feed_days = (
        transitions.select("snapshot_date")
        .distinct()
        .withColumn("previous_day", lag("snapshot_date").over(date_window))
        .withColumn("next_day", lead("snapshot_date").over(date_window))
    )
    joined = transitions.join(broadcast(feed_days), "snapshot_date")
    to_present = joined.filter("previous_day IS NOT NULL").selectExpr(
        "snapshot_date",
        "previous_day",
        "IF(seen_before = previous_day, status_before, 'absent') AS from_status",
        "status AS to_status",
        "listings",
    )
    to_absent = joined.filter("seen_next IS DISTINCT FROM next_day").selectExpr(
        "next_day", "snapshot_date", "status", "'absent'", "listings"
    )
    return (
        to_present.union(to_absent)
        .groupBy("snapshot_date", "previous_day", "from_status", "to_status")
        .agg(F.sum("listings").alias("listing_count"))
    )
