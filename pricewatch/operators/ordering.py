"""Running totals, row numbers and medians that avoid shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    spark_partition_id,
    when,
    zeroifnull,
)

from pricewatch.functions import ColumnOrName
from pricewatch.operators.joins import join_lookup
from pricewatch.storage.scratch import materialize


def sort_rows(df: DataFrame, *order: ColumnOrName) -> DataFrame:
    """Sort globally, allowing rows that tie on ``order`` to span multiple partitions."""
    tagged_df = df.withColumn("_origin", spark_partition_id())
    return tagged_df.orderBy(*order, "_origin").drop("_origin")


def add_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the running total of ``value`` within each group, including the current row.

    Rows are sorted into evenly sized range partitions, so a large group spans many of them. Each
    partition computes a local running total and adds the group's offset from earlier partitions.
    Range boundaries are sampled, so the sorted data is materialized to fix them for both passes.
    """
    sorted_df = sort_rows(df, *keys, *order)
    partitioned_df = materialize(sorted_df.withColumn("_slice", spark_partition_id()))
    partition_keys = [*keys, "_slice"]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy(partition_keys)
        .agg(F.sum(value).alias("_total"))
        .select(
            *partition_keys,
            F.sum("_total").over(preceding_window).alias("_brought_forward"),
        )
        .filter("_brought_forward IS NOT NULL")
    )
    running_window = (
        Window.partitionBy(partition_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals_df = partitioned_df.withColumn(
        output_col, F.sum(value).over(running_window)
    )
    # Safe to broadcast: only the first group in each partition can have an offset.
    joined_df = join_lookup(local_totals_df, broadcast(offsets_df), partition_keys)
    running_total = zeroifnull(output_col) + zeroifnull("_brought_forward")
    return joined_df.withColumn(output_col, running_total).drop(
        "_slice", "_brought_forward"
    )


def number_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, for groups of any size."""
    return add_running_total(df, keys, order, lit(1), output_col)


def paginate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    rows_per_part: int,
) -> DataFrame:
    """Split each ordered group into parts of bounded size, adding ``part`` and ``row_in_part``.

    The global sort is only needed if a group exceeds ``rows_per_part``.
    """
    df = materialize(df)
    if df.groupBy(*keys).count().filter(col("count") > rows_per_part).isEmpty():
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return df.withColumns({"part": lit(1).cast("long"), "row_in_part": row_number})
    return (
        number_rows(df, keys, order, "_position")
        .withColumn("part", expr(f"(_position - 1) DIV {rows_per_part} + 1"))
        .withColumn("row_in_part", expr(f"int((_position - 1) % {rows_per_part} + 1)"))
        .drop("_position")
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int,
    output_col: str,
) -> DataFrame:
    """Keep and number the first ``limit`` rows of each group.

    Spark applies the window group limit in each task, so large groups are pruned before shuffling.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(output_col, row_number).filter(col(output_col) <= limit)


def compute_order_statistics(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute ``size``, ``lowest``, ``lower_middle``, ``upper_middle`` and ``highest`` per group.

    Rows are aggregated into a histogram first, so sort cost scales with a group's distinct values
    rather than its row count. This suits prices, which have low cardinality.
    """
    histogram_df = df.groupBy(*keys, value_col).agg(count("*").alias("weight"))
    running_window = Window.partitionBy(*keys).orderBy(value_col)
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_df = histogram_df.withColumns(
        {
            "reached": F.sum("weight").over(running_window),
            "size": F.sum("weight").over(group_window),
        }
    )
    return cumulative_df.groupBy(*keys).agg(
        F.max("size").alias("size"),
        F.min(value_col).alias("lowest"),
        F.min(when(expr("2 * reached >= size"), col(value_col))).alias("lower_middle"),
        F.min(when(expr("2 * reached > size"), col(value_col))).alias("upper_middle"),
        F.max(value_col).alias("highest"),
    )
