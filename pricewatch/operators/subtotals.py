"""Totals at every level of a hierarchy, in one aggregation."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, get, grouping_id, lit


def with_subtotals(
    df: DataFrame, grains: Mapping[str, str], **measures: Column
) -> DataFrame:
    """Roll up ``measures`` by the first column of ``grains``, by the first two, and so on.

    ``grains`` maps the name of each level to the column that it adds, from coarse to fine. The name
    is returned as ``grain``, which distinguishes a subtotal from a group with a null key.
    """
    columns = list(grains.values())
    grouping_sets = [columns[:depth] for depth in range(1, len(columns) + 1)]
    rolled_up_count = bit_count(grouping_id())
    grain = get(lit(list(reversed(grains))), rolled_up_count)
    totals = df.groupingSets(grouping_sets, *columns).agg(
        grain.alias("grain"),
        *(measure.alias(name) for name, measure in measures.items())
    )
    return totals.select("grain", *columns, *measures)
