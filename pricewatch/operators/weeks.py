"""Daily aggregations and joins that partition by week to reduce shuffle size.

Listing and seller data changes little from day to day. Shuffling by week sends the key once and
compresses the repeated values; shuffling by day spreads them across partitions.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    expr,
    floor,
    get,
    lit,
    pmod,
    unix_date,
    when,
    zeroifnull,
)

from pricewatch.operators.evaluation import repartition_by_keys
from pricewatch.operators.joins import join_lookup

_DAYS_PER_WEEK = 7


def week_number() -> Column:
    """Return the week index of ``snapshot_date`` since the Unix epoch, or null for a null date."""
    return floor(unix_date("snapshot_date") / _DAYS_PER_WEEK).cast("int")


def aggregate_daily_metrics(
    df: DataFrame, key: str, **metrics: tuple[Callable[[Column], Column], Column]
) -> DataFrame:
    """Aggregate to one row per ``key`` and day, including null keys and dates.

    Each metric is a pair of an aggregate function, which must ignore nulls, and its input column.
    The result is partitioned by ``key`` for downstream window functions.
    """
    day_offset = col("_slot")
    metric_inputs = df.select(
        key,
        week_number().alias("_week"),
        zeroifnull(pmod(unix_date("snapshot_date"), lit(_DAYS_PER_WEEK))).alias(
            "_slot"
        ),
        *(value.alias(name) for name, (_, value) in metrics.items()),
    )
    weekly = metric_inputs.groupBy(key, "_week").agg(
        expr("bit_or(shiftleft(1, _slot)) AS _seen"),
        *(
            array(
                *(
                    agg_func(when(day_offset == n, col(name)))
                    for n in range(_DAYS_PER_WEEK)
                )
            ).alias(name)
            for name, (agg_func, _) in metrics.items()
        ),
    )
    daily = repartition_by_keys(weekly, key).withColumn(
        "_slot", expr(f"explode(sequence(0, {_DAYS_PER_WEEK - 1}))")
    )
    return daily.filter("bit_get(_seen, _slot) = 1").select(
        key,
        date_from_unix_date(col("_week") * _DAYS_PER_WEEK + day_offset).alias(
            "snapshot_date"
        ),
        *(get(name, day_offset).alias(name) for name in metrics),
    )


def join_daily_metrics(
    df: DataFrame,
    daily_metrics: DataFrame,
    key: str,
    how: str = "left",
    week: Column | None = None,
) -> DataFrame:
    """Join ``daily_metrics``, unique per ``key`` and ``snapshot_date``, using ``join_lookup``.

    ``week`` overrides the ``week_number`` of ``df``, to salt rows that cannot match.
    """
    lookup = daily_metrics.withColumn("_week", week_number()).withColumnRenamed(
        "snapshot_date", "_day"
    )
    with_week = df.withColumn("_week", week_number() if week is None else week)
    # An equi-join on the date would make Spark add it to the shuffle key.
    same_day = expr(
        "coalesce(datediff(snapshot_date, _day) = 0, snapshot_date <=> _day)"
    )
    return join_lookup(with_week, lookup, [key, "_week"], how, same_day).drop(
        "_week", "_day"
    )
