"""Streaks and episodes of listings priced below the suggested price.

A *streak* matches the daily reports: any observation that is not underpriced ends it, and its
length is counted in observations. An *episode* is the analysts' view: a day is in violation if any
of its observations is, and length is counted in days. A day without observations ends neither.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    lead,
    max_by,
    unix_date,
    when,
)

from pricewatch.functions import ColumnOrName
from pricewatch.functions.listings import is_restricted, is_violation
from pricewatch.functions.nulls import all_not_null
from pricewatch.functions.owners import split_group_lenient
from pricewatch.operators.filters import (
    drop_unmonitored,
    exclude_listings,
    flag_violation,
    keep_violations,
)
from pricewatch.operators.ordering import number_rows
from pricewatch.operators.ownership import fill_seller_group
from pricewatch.operators.weeks import join_daily_metrics, aggregate_daily_metrics
from pricewatch.settings import DEFAULT_PRODUCT_PREFIXES, ProductMarks

LISTING_DAY_KEYS = ["listing_id", "snapshot_date"]

_OFFER_COLUMNS = [
    "product_code",
    "product",
    "price",
    "suggested_price",
    "price_diff",
    "url",
    "seller",
]
_SPAN_COLUMNS = ["first_violation_date", "last_violation_date", "violation_days"]
STREAK_COLUMNS = [
    *_OFFER_COLUMNS,
    "client",
    "representative",
    *_SPAN_COLUMNS,
    "listing_id",
]


def listing_window() -> WindowSpec:
    """Return a per-listing window ordered by date. Requires one row per listing and day."""
    return Window.partitionBy("listing_id").orderBy("snapshot_date")


def listing_days(snapshots: DataFrame) -> DataFrame:
    """Aggregate snapshots to one row per listing and day. Null keys also form groups."""
    return aggregate_daily_metrics(
        flag_violation(snapshots),
        "listing_id",
        violating_rows=(count_if, is_violation()),
        compliant_rows=(count_if, col("is_violation") == 0),
        lowest_violating_price=(F.min, when(is_violation(), col("price"))),
        restricted=(bool_or, is_restricted()),
    ).withColumn("violating", col("violating_rows") > 0)


def violating_after(offset_days: int) -> Column:
    """Return whether the listing is in violation ``offset_days`` later, or null if not observed.

    Applies to the output of ``listing_days``.
    """
    date_window = Window.partitionBy("listing_id").orderBy(unix_date("snapshot_date"))
    return F.max("violating").over(date_window.rangeBetween(offset_days, offset_days))


def build_streak_days(snapshots: DataFrame) -> DataFrame:
    """Return ``listing_days`` with ``streak_id``, the listing's running count of compliant rows."""
    streak_id = F.sum("compliant_rows").over(listing_window())
    return listing_days(snapshots).withColumn("streak_id", streak_id)


def assign_streak_id(df: DataFrame, streak_days: DataFrame) -> DataFrame:
    """Add ``streak_id`` by inner joining to rows of ``build_streak_days`` on listing and day."""
    return join_daily_metrics(
        df, streak_days.select(*LISTING_DAY_KEYS, "streak_id"), "listing_id", "inner"
    )


def aggregate_streaks(violations: DataFrame) -> DataFrame:
    """Aggregate by streak and offer attributes; a new price or owner produces a separate row."""
    return violations.groupBy(
        "listing_id", "streak_id", "filled_group", *_OFFER_COLUMNS
    ).agg(
        F.min("snapshot_date").alias("first_violation_date"),
        F.max("snapshot_date").alias("last_violation_date"),
        count("*").alias("violation_days"),
    )


def build_violation_streaks(
    snapshots: DataFrame,
    excluded: DataFrame,
    prefixes: ProductMarks = DEFAULT_PRODUCT_PREFIXES,
) -> DataFrame:
    """Return all streaks of tracked products, categorised as ``restricted`` or ``monitored``.

    Owners and streaks are computed on narrow daily aggregates of the full history. Only the
    violations are shuffled with all their columns, in joins where Spark can split skewed keys.
    """
    violations = drop_unmonitored(
        keep_violations(snapshots), prefixes.unmonitored_prefix
    )
    streak_days = exclude_listings(
        build_streak_days(snapshots).filter("violating"), excluded
    )
    # Sorting offers by product greatly improves shuffle compression for the first join.
    violations = violations.sortWithinPartitions("product", "url")
    with_owner = fill_seller_group(
        violations, snapshots.filter(all_not_null("seller_group") | is_violation())
    )
    streaks = aggregate_streaks(assign_streak_id(with_owner, streak_days))
    category = when(is_restricted(prefixes.restricted_prefix), "restricted").otherwise(
        "monitored"
    )
    labelled = streaks.withColumns(
        {"category": category, **split_group_lenient("filled_group")}
    )
    return labelled.select("category", *STREAK_COLUMNS)


def streak_order() -> list[ColumnOrName]:
    """Return the sort keys: product, combined owner and seller, followed by tie-breakers."""
    owner = when(all_not_null("client"), concat_ws("-", "client", "representative"))
    tie_breakers = ["product_code", "price", "suggested_price", "price_diff", "url"]
    return ["product", owner, "seller", "listing_id", *_SPAN_COLUMNS, *tie_breakers]


def sort_streaks(streaks: DataFrame) -> DataFrame:
    """Sort streaks by category and then in report order, nulls first."""
    return streaks.orderBy("category", *streak_order())


def number_streaks(streaks: DataFrame) -> DataFrame:
    """Add each streak's ``position`` in its category, in the order of ``sort_streaks``."""
    return number_rows(streaks, ["category"], streak_order(), "position")


def build_violation_episodes(snapshots: DataFrame) -> DataFrame:
    """Return one row per run of violation days, with the first compliant date observed after it."""
    window = listing_window()
    daily_metrics = listing_days(
        snapshots.filter(all_not_null(*LISTING_DAY_KEYS))
    ).withColumns(
        {
            "clean_days_before": count_if(~col("violating")).over(window),
            "next_day": lead("snapshot_date").over(window),
        }
    )
    return (
        daily_metrics.filter("violating")
        .groupBy("listing_id", "clean_days_before")
        .agg(
            F.min("snapshot_date").alias("first_day"),
            F.max("snapshot_date").alias("last_day"),
            count("*").alias("observed_days"),
            F.min("lowest_violating_price").alias("lowest_price"),
            max_by("next_day", "snapshot_date").alias("cured_on"),
        )
        .drop("clean_days_before")
    )
