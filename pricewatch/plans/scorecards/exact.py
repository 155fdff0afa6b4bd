"""Exact compliance metrics by representative, client, seller and marketplace."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    explode,
    expr,
    lead,
    least,
    lit,
    try_divide,
    when,
    xxhash64,
)

from pricewatch.functions.amounts import sum_money
from pricewatch.functions.dates import month_start
from pricewatch.functions.listings import (
    is_restricted,
    is_unmonitored,
    marketplace,
    shortfall,
    is_violation,
)
from pricewatch.functions.nulls import is_true
from pricewatch.functions.owners import is_assigned, split_group_lenient
from pricewatch.operators.ordering import top_n_per_group
from pricewatch.operators.ownership import fill_seller_group
from pricewatch.operators.streaks import LISTING_DAY_KEYS
from pricewatch.operators.subtotals import with_subtotals
from pricewatch.sources.tables import Tables


def compliance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly compliance metrics by representative and client, with subtotals.

    Each observation is attributed to its seller's owner as of the snapshot date. Observations
    without an owner are grouped separately.
    """
    grains = {
        "month": "month_start",
        "representative": "representative",
        "client": "client",
    }
    violating_listing_id = when(is_violation(), col("listing_id")).alias("offender")
    history = Tables(spark, data_dir).dated_snapshots()
    by_day = history.groupBy("seller", "snapshot_date", violating_listing_id).agg(
        count("*").alias("sightings"),
        count_if(is_violation()).alias("violations"),
        F.sum(shortfall()).alias("shortfall"),
    )
    by_listing = (
        fill_seller_group(by_day, history)
        .groupBy(month_start().alias("month_start"), "filled_group", "offender")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("sightings", "violations", "shortfall")
            )
        )
    )
    totals = with_subtotals(
        by_listing.withColumns(split_group_lenient("filled_group")),
        grains,
        row_count=F.sum("sightings"),
        violating_rows=F.sum("violations"),
        violating_listings=count_distinct("offender"),
        shortfall=sum_money("shortfall"),
    )
    return totals.withColumn("violation_rate", expr("violating_rows / row_count"))


def rolling_client_violation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 7-day share of violating listings per client and snapshot date.

    Each observation counts its listing for seven days. A running sum of +1/-1 deltas at the
    interval boundaries gives exact distinct counts without exploding each row into seven.
    """
    snapshots = (
        Tables(spark, data_dir).dated_snapshots("listing_id").filter(is_assigned())
    )
    listing_days = (
        snapshots.withColumns(split_group_lenient())
        .groupBy("client", *LISTING_DAY_KEYS)
        .agg(bool_or(is_true(is_violation())).alias("violating"))
    )
    counters = when(col("violating"), lit(["all", "violating"])).otherwise(lit(["all"]))
    listing_window = Window.partitionBy("client", "listing_id", "counter").orderBy(
        "snapshot_date"
    )
    interval_end = least(
        date_add("snapshot_date", 7), lead("snapshot_date").over(listing_window)
    )
    deltas = (
        listing_days.withColumn("counter", explode(counters))
        .withColumn("leaves_on", interval_end)
        .selectExpr(
            "client",
            "counter",
            "stack(2, snapshot_date, 1, leaves_on, -1) AS (day, step)",
        )
    )
    daily_deltas = deltas.groupBy("client", col("day").alias("snapshot_date")).agg(
        expr("sum(IF(counter = 'all', step, 0))").alias("listings"),
        expr("sum(IF(counter = 'violating', step, 0))").alias("violating_listings"),
        expr("bool_or(step > 0)").alias("seen"),
    )
    cumulative_window = Window.partitionBy("client").orderBy("snapshot_date")
    rolling_counts = daily_deltas.withColumns(
        {
            f"{name}_7d": F.sum(name).over(cumulative_window)
            for name in ("listings", "violating_listings")
        }
    )
    return rolling_counts.filter("seen").selectExpr(
        "client",
        "snapshot_date",
        "listings_7d",
        "violating_listings_7d",
        "violating_listings_7d / listings_7d AS violation_rate",
    )


def top_offending_sellers(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return the top violating sellers per representative and month.

    Sellers are ranked by number of violating listing-days, then by total price shortfall.
    """
    group_keys = ["month_start", "representative"]
    seller_totals = (
        _read_assigned_violations(spark, data_dir, "seller")
        .groupBy("representative", "seller", *LISTING_DAY_KEYS)
        .agg(F.max(shortfall()).alias("shortfall"))
        .groupBy(month_start().alias("month_start"), "representative", "seller")
        .agg(
            count("*").alias("listing_days"), sum_money("shortfall").alias("shortfall")
        )
    )
    sort_order = [desc("listing_days"), desc("shortfall"), "seller"]
    ranked = top_n_per_group(seller_totals, group_keys, sort_order, top, "rank_no")
    return ranked.select(*group_keys, "rank_no", "seller", "listing_days", "shortfall")


def marketplace_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise restricted, unmonitored and violating observations by marketplace and month."""
    is_monitored = ~is_restricted() & ~is_unmonitored()
    return (
        Tables(spark, data_dir)
        .dated_snapshots()
        .groupBy(marketplace().alias("marketplace"), month_start().alias("month_start"))
        .agg(
            count_if(is_restricted()).alias("restricted_rows"),
            count_if(is_unmonitored()).alias("unmonitored_rows"),
            count_if(is_monitored).alias("monitored_rows"),
            count_if(is_monitored & is_violation()).alias("violating_rows"),
            count_distinct("seller").alias("seller_count"),
        )
        .withColumn("violation_rate", try_divide("violating_rows", "monitored_rows"))
    )


def violation_audit_sample(
    spark: SparkSession, data_dir: str, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a uniform sample of each representative's violating listing-days for manual review.

    Selects the rows with the smallest hashes, so the sample is deterministic for a given input and
    ``seed``, regardless of row order or partitioning.
    """
    violations = (
        _read_assigned_violations(spark, data_dir)
        .select("representative", *LISTING_DAY_KEYS)
        .distinct()
    )
    row_hash = xxhash64(lit(seed), *violations.columns)
    sampled = top_n_per_group(
        violations,
        ["representative"],
        [row_hash, *LISTING_DAY_KEYS],
        sample_size,
        "pick_no",
    )
    population_sizes = violations.groupBy("representative").agg(
        count("*").alias("population")
    )
    return sampled.join(population_sizes, "representative").select(
        "representative", "pick_no", "population", *LISTING_DAY_KEYS
    )


def _read_assigned_violations(
    spark: SparkSession, data_dir: str, *required_columns: str
) -> DataFrame:
    """Read violating observations whose own seller group includes a representative."""
    snapshots = Tables(spark, data_dir).dated_snapshots("listing_id", *required_columns)
    return snapshots.filter(is_violation() & is_assigned()).withColumns(
        split_group_lenient()
    )
