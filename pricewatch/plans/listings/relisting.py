"""Detect offers relisted under a new listing ID, which resets their violation count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    explode,
    max_by,
    sequence,
    struct,
)

from pricewatch.operators.graphs import find_roots
from pricewatch.operators.joins import join_lookup
from pricewatch.settings import MAX_ABSENCE_DAYS
from pricewatch.sources.tables import Tables
from pricewatch.storage.scratch import materialize

_OFFER_KEYS = ["seller", "product_code"]


def relisting_chains(
    spark: SparkSession, data_dir: str, max_gap_days: int = MAX_ABSENCE_DAYS
) -> DataFrame:
    """Trace each listing through its predecessors to the root listing of the same offer.

    A predecessor has the same seller and product and was last seen up to ``max_gap_days`` before
    this listing first appeared. ``depth`` is the number of relistings since the root.
    """
    snapshots = Tables(spark, data_dir).dated_snapshots("listing_id", *_OFFER_KEYS)
    listings = materialize(_compute_listing_lifetimes(snapshots))
    predecessors = materialize(_find_predecessors(listings, max_gap_days))
    roots = find_roots(predecessors.toDF("node", "parent")).toDF(
        "listing_id", "root", "depth"
    )
    chains = (
        listings.join(predecessors.join(roots, "listing_id"), "listing_id", "left")
        .withColumn("root_id", coalesce("root", "listing_id"))
        .select("listing_id", *_OFFER_KEYS, "predecessor_id", "root_id", "depth")
        .fillna({"depth": 0})
    )
    start_dates = listings.selectExpr(
        "listing_id AS root_id", "first_day AS chain_first_day"
    )
    return join_lookup(chains, start_dates, ["root_id"])


def _compute_listing_lifetimes(snapshots: DataFrame) -> DataFrame:
    """Return each listing's first and last day and its most frequent seller and product pair."""
    variants = snapshots.groupBy("listing_id", *_OFFER_KEYS).agg(
        count("*").alias("sightings"),
        F.min("snapshot_date").alias("first_day"),
        F.max("snapshot_date").alias("last_day"),
    )
    listings = variants.groupBy("listing_id").agg(
        F.min(struct(-col("sightings"), *_OFFER_KEYS)).alias("usual"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )
    return listings.select(
        "listing_id", "usual.seller", "usual.product_code", "first_day", "last_day"
    )


def _find_predecessors(listings: DataFrame, max_gap_days: int) -> DataFrame:
    """Find each listing's most recently ended predecessor, breaking ties by smallest ID."""
    candidates = listings.groupBy(*_OFFER_KEYS, "last_day").agg(
        F.min("listing_id").alias("candidate")
    )
    lookback_dates = sequence(
        date_sub("first_day", max_gap_days), date_sub("first_day", 1)
    )
    exploded = listings.withColumn("last_day", explode(lookback_dates))
    return (
        join_lookup(exploded, candidates, [*_OFFER_KEYS, "last_day"], "inner")
        .groupBy("listing_id")
        .agg(max_by("candidate", "last_day").alias("predecessor_id"))
    )
