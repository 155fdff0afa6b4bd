"""Join helpers that handle skewed keys."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    expr,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from pricewatch.operators.evaluation import shuffle_partitions
from pricewatch.storage.scratch import materialize

MAX_BROADCAST_ROWS = 500_000

_SALT_BUCKETS_PER_PARTITION = 8


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it has at most ``MAX_BROADCAST_ROWS`` rows.

    The hint carries through later filters and aggregations. Broadcast joins are unaffected by key
    skew. Above the limit, the DataFrame is shuffled as usual.
    """
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join a lookup table to ``rows`` using null-safe equality on ``keys``.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of the join come
    directly from a shuffle. A lookup just grouped by the join keys would skip its shuffle and
    prevent the split. Null-safe keys are partitioned differently, which keeps the split possible.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    if where is not None:
        condition &= where
    return rows.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def join_lookup_by_day(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a materialized lookup to a long history; ``keys`` must include ``snapshot_date``.

    The days with the fewest lookup rows are broadcast, up to ``MAX_BROADCAST_ROWS`` in total. Only
    the remaining days are shuffled, so a few late-arriving rows never shuffle a whole day.
    """
    day_key = expr("coalesce(string(unix_date(snapshot_date)), 'undated')")
    # Safe to collect: one row per calendar day.
    day_counts = sorted(
        (count, day) for day, count in lookup_df.groupBy(day_key).count().collect()
    )
    running_totals = accumulate(count for count, _ in day_counts)
    num_broadcast_days = sum(total <= MAX_BROADCAST_ROWS for total in running_totals)
    if num_broadcast_days == len(day_counts):
        return join_lookup(rows, broadcast(lookup_df), keys, how)
    needs_shuffle = day_key.isin([day for _, day in day_counts[num_broadcast_days:]])
    broadcast_joined_df = join_lookup(
        rows.filter(~needs_shuffle),
        broadcast(lookup_df.filter(~needs_shuffle)),
        keys,
        how,
    )
    return broadcast_joined_df.unionByName(
        join_lookup(
            rows.filter(needs_shuffle), lookup_df.filter(needs_shuffle), keys, how
        )
    )


def join_lookup_salted(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    weight: str,
    how: str = "left",
) -> DataFrame:
    """Run a salted ``join_lookup`` for skewed keys; ``weight`` names the lookup's row count column.

    Each hot key gets salt buckets in proportion to its weight, and its lookup row is replicated to
    every bucket. The lookup is materialized first so that Spark skips the shuffle if it is small.
    """
    lookup_df = materialize(lookup_df)
    total_buckets = shuffle_partitions(rows) * _SALT_BUCKETS_PER_PARTITION
    total_weight = lookup_df.agg(F.sum(weight)).first()[0] or 1
    bucket_counts_df = lookup_df.withColumn(
        "_lanes", ceil(col(weight) / total_weight * total_buckets)
    )
    # Safe to broadcast: fewer than total_buckets keys can need more than one bucket.
    hot_keys_df = broadcast(
        bucket_counts_df.filter("_lanes > 1").select(*keys, "_lanes")
    )
    row_hash = xxhash64(spark_partition_id(), *rows.columns)
    salt = when(col("_lanes") > 1, pmod(row_hash, "_lanes")).otherwise(0)
    salted_df = (
        join_lookup(rows, hot_keys_df, keys).withColumn("_lane", salt).drop("_lanes")
    )
    replicated_df = bucket_counts_df.withColumn(
        "_lane", expr("explode(sequence(0, _lanes - 1))")
    ).drop("_lanes")
    return join_lookup(salted_df, replicated_df, [*keys, "_lane"], how).drop("_lane")


def flag_matches(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Add a boolean column marking rows whose key is in ``lookup_df``. Null keys never match."""
    flags_df = lookup_df.select(*keys).dropna().distinct().withColumn(name, lit(True))
    return join_lookup(rows, flags_df, keys).fillna({name: False})
