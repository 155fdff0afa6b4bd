"""Track whether clients correct their listings by the notice deadline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, date_add, expr, isnull

from pricewatch.functions.dates import month_start
from pricewatch.functions.listings import is_restricted, is_violation
from pricewatch.functions.owners import client_name, is_assigned
from pricewatch.operators.joins import join_lookup, flag_matches
from pricewatch.operators.notices import get_sent_notices
from pricewatch.operators.streaks import LISTING_DAY_KEYS, listing_days, violating_after
from pricewatch.settings import NOTICE_DEADLINE_DAYS
from pricewatch.sources.tables import Tables


def second_notice_escalation(
    spark: SparkSession, data_dir: str, deadline_days: int = NOTICE_DEADLINE_DAYS
) -> DataFrame:
    """Find notices to escalate because their listings are still non-compliant at the deadline.

    A notice cites the client's listings that were restricted or violating on the day it was sent.
    A cited listing is open if it is also non-compliant on the deadline day, even under a new owner.
    """
    tables = Tables(spark, data_dir)
    noncompliant = tables.dated_snapshots("listing_id").filter(
        is_restricted() | is_violation()
    )
    cited_listings = _get_notified_listings(
        noncompliant, tables.read("notice_log")
    ).withColumn("deadline_day", date_add("notice_day", deadline_days))
    deadline_lookup = noncompliant.select(
        "listing_id", col("snapshot_date").alias("deadline_day")
    )
    return (
        flag_matches(
            cited_listings, deadline_lookup, ["listing_id", "deadline_day"], "is_open"
        )
        .groupBy("client", "notice_day", "deadline_day")
        .agg(
            count("*").alias("cited_listings"),
            count_if("is_open").alias("open_listings"),
        )
        .filter("open_listings > 0")
    )


def notice_cure_rates(
    spark: SparkSession, data_dir: str, deadline_days: int = NOTICE_DEADLINE_DAYS
) -> DataFrame:
    """Compare monthly cure rates at the deadline for violations with and without a notice.

    A case is one listing in violation on one day. Listings not observed on the deadline day are
    counted separately and excluded from ``cure_rate``.
    """
    tables = Tables(spark, data_dir)
    snapshots = tables.dated_snapshots("listing_id")
    cases = (
        listing_days(snapshots)
        .withColumn("later", violating_after(deadline_days))
        .filter("violating")
    )
    cited_listings = _get_notified_listings(
        snapshots.filter(is_violation()), tables.read("notice_log")
    )
    notified_listings = cited_listings.withColumnRenamed("notice_day", "snapshot_date")
    return (
        flag_matches(cases, notified_listings, LISTING_DAY_KEYS, "notified")
        .groupBy(month_start().alias("month_start"), "notified")
        .agg(
            count("*").alias("cases"),
            count_if(~col("later")).alias("cured"),
            count_if("later").alias("still_violating"),
            count_if(isnull("later")).alias("unseen"),
        )
        .withColumn("cure_rate", expr("try_divide(cured, cured + still_violating)"))
    )


def _get_notified_listings(snapshots: DataFrame, notice_log: DataFrame) -> DataFrame:
    """Return the distinct listings whose client was sent a notice on the snapshot date."""
    assigned_listings = snapshots.filter(is_assigned()).select(
        client_name().alias("client"),
        col("snapshot_date").alias("notice_day"),
        "listing_id",
    )
    notices = get_sent_notices(notice_log).distinct()
    return join_lookup(
        assigned_listings.distinct(), notices, ["client", "notice_day"], "left_semi"
    )
