"""Trace why each listing observation is included in or excluded from the reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from pricewatch.functions.dates import run_date
from pricewatch.functions.listings import is_restricted, is_unmonitored, is_violation
from pricewatch.functions.nulls import is_true, all_not_null, zero_if_null
from pricewatch.functions.owners import split_group_strict
from pricewatch.operators.filters import flag_violation
from pricewatch.operators.joins import join_lookup, broadcast_if_small, flag_matches
from pricewatch.operators.ownership import fill_seller_group
from pricewatch.operators.state import deduplicate_state
from pricewatch.operators.streaks import (
    LISTING_DAY_KEYS,
    assign_streak_id,
    build_streak_days,
)
from pricewatch.settings import RUN_DATE
from pricewatch.sources.tables import Tables


def streak_report_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streak ID, owner and streak report outcome for each observation.

    ``outcome`` is either the report category (``restricted`` or ``monitored``) or the first
    exclusion reason: ``compliant``, ``difference_disagrees``, ``unmonitored`` or ``excluded``.
    """
    tables = Tables(spark, data_dir)
    snapshots = tables.snapshots()
    excluded = broadcast_if_small(tables.read("excluded_listings"))
    flagged = flag_matches(snapshots, excluded, ["listing_id"], "excluded")
    outcome = (
        when(col("is_violation") == 0, "compliant")
        .when(~is_true(is_violation()), "difference_disagrees")
        .when(is_unmonitored(), "unmonitored")
        .when(col("excluded"), "excluded")
        .when(is_restricted(), "restricted")
        .otherwise("monitored")
    )
    # Classify first so the product name and amount columns can be pruned before the joins.
    classified = flag_violation(flagged).select(
        *LISTING_DAY_KEYS, "seller", "is_violation", outcome.alias("outcome")
    )
    with_streak_ids = assign_streak_id(
        fill_seller_group(classified, snapshots), build_streak_days(snapshots)
    )
    return with_streak_ids.select(
        *LISTING_DAY_KEYS,
        "seller",
        "filled_group",
        "is_violation",
        "streak_id",
        "outcome"
    )


def daily_report_trace(
    spark: SparkSession, data_dir: str, as_of: date | None = RUN_DATE
) -> DataFrame:
    """Return each observation's outcome in the run date's ``summary`` and ``restricted`` reports.

    An observation is ``reported`` once per matching state row (``stored_rows``), unless excluded as
    ``other_product``, ``not_in_state`` or ``unassigned``. Its own ``is_violation`` flag is included
    for comparison, since the reports rely only on the state table.
    """
    as_of = run_date(as_of)
    tables = Tables(spark, data_dir)
    summary = _with_state(tables.snapshots(as_of), tables.violation_state(), "summary")
    restricted = _with_state(
        tables.restricted_snapshots(as_of), tables.restricted_state(), "restricted"
    )
    outcome = (
        when(
            (col("report") == "summary") & (is_restricted() | is_unmonitored()),
            "other_product",
        )
        .when(isnull("stored_rows"), "not_in_state")
        .when(~all_not_null("client", "representative"), "unassigned")
        .otherwise("reported")
    )
    snapshots = flag_violation(summary.unionByName(restricted)).withColumns(
        split_group_strict()
    )
    return snapshots.select(
        "report",
        "listing_id",
        "seller",
        "client",
        "representative",
        "is_violation",
        zero_if_null("stored_rows"),
        outcome.alias("outcome"),
    )


def _with_state(snapshot: DataFrame, state: DataFrame, report_name: str) -> DataFrame:
    tagged = snapshot.withColumn("report", lit(report_name))
    return join_lookup(tagged, deduplicate_state(state), ["listing_id"])
