"""Track which client and representative each seller belongs to over time.

The owner is missing from many feed rows and changes over time. When a seller's rows conflict on the
same day, the maximum ``seller_group`` breaks the tie, so results do not depend on row order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    last,
    lead,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from pricewatch.functions.nulls import is_true, all_not_null
from pricewatch.operators.joins import join_lookup_salted
from pricewatch.operators.weeks import (
    join_daily_metrics,
    aggregate_daily_metrics,
    week_number,
)

SELLER_DAY_KEYS = ["seller", "snapshot_date"]


def latest_observation_agg(where: Column | None = None) -> Column:
    """Aggregate to the latest ``snapshot_date`` and the maximum ``seller_group`` on that date."""
    observation = struct("snapshot_date", "seller_group")
    return F.max(observation if where is None else when(where, observation))


def get_owners_by_day(snapshots_df: DataFrame) -> DataFrame:
    """Return the forward-filled group and its source date for each day a seller was observed."""
    seller_window = Window.partitionBy("seller").orderBy("snapshot_date")
    group_date = when(all_not_null("seller_group"), col("snapshot_date"))
    return _get_daily_seller_groups(snapshots_df).select(
        *SELLER_DAY_KEYS,
        F.max(group_date).over(seller_window).alias("group_date"),
        last("seller_group", ignorenulls=True)
        .over(seller_window)
        .alias("filled_group"),
    )


def fill_seller_group(df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Add ``filled_group`` and ``group_date``: the seller's owner as of each row's date.

    Any of the seller's listings can supply the owner, so ``history_df`` must include every row that
    has one, while ``df`` can be any subset or aggregate of it.

    Partitioning by week mitigates seller skew. Rows with a null seller or date cannot match, so
    they use their partition ID as a placeholder week to avoid null-key skew.
    """
    week = when(all_not_null(*SELLER_DAY_KEYS), week_number()).otherwise(
        spark_partition_id()
    )
    return join_daily_metrics(df, get_owners_by_day(history_df), "seller", week=week)


def get_latest_seller_group(snapshots_df: DataFrame) -> DataFrame:
    """Return each seller's ``latest_group`` from its latest date; null if that date has none."""
    return (
        snapshots_df.filter(all_not_null("seller"))
        .groupBy("seller")
        .agg(
            latest_observation_agg()["seller_group"].alias("latest_group"),
            count("*").alias("sightings"),
        )
    )


def restate_seller_group(df: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Overwrite groups that differ from the seller's latest group and flag them as ``restated``."""
    is_outdated = is_true(col("seller_group") != col("latest_group"))
    restated_group = when(is_outdated, col("latest_group")).otherwise(
        col("seller_group")
    )
    joined_df = join_lookup_salted(df, latest_df, ["seller"], "sightings").drop(
        "sightings"
    )
    return joined_df.withColumns(
        {"seller_group": restated_group, "restated": is_outdated}
    ).drop("latest_group")


def build_ownership_periods(snapshots_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each seller's group; ``valid_to`` is exclusive."""
    seller_window = Window.partitionBy("seller").orderBy("snapshot_date")
    changes_df = (
        _get_daily_seller_groups(snapshots_df.filter(all_not_null("seller_group")))
        .withColumn("previous_group", lag("seller_group").over(seller_window))
        .filter("seller_group IS DISTINCT FROM previous_group")
    )
    return changes_df.select(
        "seller",
        row_number().over(seller_window).alias("version_no"),
        col("snapshot_date").alias("valid_from"),
        lead("snapshot_date").over(seller_window).alias("valid_to"),
        "seller_group",
    )


def _get_daily_seller_groups(snapshots_df: DataFrame) -> DataFrame:
    valid_df = snapshots_df.filter(all_not_null(*SELLER_DAY_KEYS))
    return aggregate_daily_metrics(
        valid_df, "seller", seller_group=(F.max, col("seller_group"))
    )
