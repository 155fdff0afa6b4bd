"""Identify price leaders and followers from sellers' price cuts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    explode,
    expr,
    isnull,
    lag,
    sequence,
    struct,
    when,
)

from pricewatch.functions.listings import is_violation
from pricewatch.functions.nulls import zero_if_null
from pricewatch.operators.graphs import page_rank
from pricewatch.operators.joins import join_lookup
from pricewatch.sources.tables import Tables
from pricewatch.storage.scratch import materialize

_PRODUCT_DAY_KEYS = ["product_code", "snapshot_date"]


def undercut_followers(
    spark: SparkSession, data_dir: str, within_days: int = 3
) -> DataFrame:
    """Find sellers that drop below the suggested price shortly after another seller does.

    A price cut is a violation by a seller that was compliant for that product when last observed.
    The lowest-priced cut per product and day is the leader; other sellers that cut the same product
    in the next ``within_days`` days are followers. Returns one row per leader-follower pair.
    """
    price_cuts = materialize(
        _find_price_cuts(
            Tables(spark, data_dir).dated_snapshots("seller", "product_code")
        )
    )
    following_dates = sequence(
        date_add("snapshot_date", 1), date_add("snapshot_date", within_days)
    )
    leaders = (
        price_cuts.groupBy(_PRODUCT_DAY_KEYS)
        .agg(F.min(struct("cut_price", "seller"))["seller"].alias("leader"))
        .withColumn("snapshot_date", explode(following_dates))
    )
    return (
        join_lookup(
            price_cuts,
            leaders,
            _PRODUCT_DAY_KEYS,
            "inner",
            where=expr("seller != leader"),
        )
        .groupBy("leader", col("seller").alias("follower"))
        .agg(
            count("*").alias("follow_count"),
            count_distinct("product_code").alias("product_count"),
            F.max("snapshot_date").alias("last_follow_day"),
        )
    )


def price_leader_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Score sellers by the direct and indirect influence of their price cuts.

    Runs PageRank over ``undercut_followers``, with weighted edges from followers to leaders.
    """
    edges = materialize(
        undercut_followers(spark, data_dir).selectExpr(
            "follower AS source", "leader AS target", "follow_count AS weight"
        )
    )
    by_leader = edges.groupBy(col("target").alias("node"))
    follower_counts = by_leader.agg(count("*").alias("follower_count"))
    ranked = page_rank(edges, iterations).join(follower_counts, "node", "left")
    return ranked.select(
        col("node").alias("seller"), "score", zero_if_null("follower_count")
    )


def _find_price_cuts(snapshots: DataFrame) -> DataFrame:
    daily_prices = snapshots.groupBy("seller", *_PRODUCT_DAY_KEYS).agg(
        F.min(when(is_violation(), col("price"))).alias("cut_price")
    )
    window = Window.partitionBy("seller", "product_code").orderBy("snapshot_date")
    flagged = daily_prices.withColumn(
        "was_compliant", lag(isnull("cut_price")).over(window)
    )
    return flagged.filter("was_compliant AND cut_price IS NOT NULL").drop(
        "was_compliant"
    )
