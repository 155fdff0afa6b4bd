"""Tests for query plan scalability: skew handling, broadcasts, shuffles and pushdown."""

import itertools
import random

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from pricewatch.operators import joins
from pricewatch.operators.joins import (
    join_lookup,
    join_lookup_salted,
    broadcast_if_small,
)
from pricewatch.operators.ledger import assign_record_id, parse_ledger
from pricewatch.operators.ordering import (
    top_n_per_group,
    number_rows,
    add_running_total,
)
from pricewatch.operators.ownership import fill_seller_group
from pricewatch.operators.streaks import build_violation_streaks
from pricewatch.plans.reports.daily import restricted_rows
from pricewatch.sources.tables import Tables
from tests.support import (
    march_date,
    get_physical_plan,
    collect_sorted_rows,
    count_scanned_rows,
)

NUM_ROWS = 60_000

# Simulate planning for large inputs by disabling auto-broadcast and partition coalescing.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture
def lopsided(spark, configured):
    """Yield a skewed DataFrame (``key`` is 0 in a third of the rows) under ``LARGE_DATA_CONF``."""
    with configured(LARGE_DATA_CONF):
        yield spark.range(NUM_ROWS, numPartitions=16).withColumn(
            "key", expr("IF(id % 3 = 0, 0, id % 1000)")
        )


def max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    assert sum(sizes) == NUM_ROWS
    return max(sizes) / NUM_ROWS


def test_salted_join_distributes_skewed_key(lopsided):
    counts_df = lopsided.groupBy("key").count()
    assert max_partition_fraction(lopsided.join(counts_df, "key")) > 0.33
    assert (
        max_partition_fraction(
            join_lookup_salted(lopsided, counts_df, ["key"], "count", "inner")
        )
        < 0.15
    )
    assert (
        max_partition_fraction(
            join_lookup_salted(
                lopsided.drop("id"), counts_df, ["key"], "count", "inner"
            )
        )
        < 0.2
    )


def test_aqe_splits_skewed_partition_in_lookup_join(lopsided, configured):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with configured(skew_join_conf):
        joined_df = join_lookup(lopsided, lopsided.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == NUM_ROWS
        assert "skew=true" in get_physical_plan(joined_df)


def test_lookup_is_broadcast_only_within_row_limit(lopsided, monkeypatch):
    for limit, expect_broadcast in ((NUM_ROWS, True), (NUM_ROWS - 1, False)):
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
        joined_df = join_lookup(
            lopsided, broadcast_if_small(lopsided).groupBy("key").count(), ["key"]
        )
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == expect_broadcast


def test_row_numbering_distributes_skewed_group(lopsided):
    numbered_df = number_rows(lopsided, ["key"], ["id"], "position")
    assert collect_sorted_rows(
        numbered_df.filter("key = 0 AND id <= 9"), "position"
    ) == [(1,), (2,), (3,), (4,)]
    assert max_partition_fraction(numbered_df.filter("position > 0")) < 0.25


def test_seller_group_fill_distributes_skewed_seller(lopsided):
    snapshots_df = lopsided.selectExpr(
        "key AS seller",
        "date_add('2025-01-01', int(id % 119)) AS snapshot_date",
        "'A-B' AS seller_group",
    )
    filled_df = fill_seller_group(snapshots_df, snapshots_df)
    assert max_partition_fraction(filled_df.filter("filled_group = 'A-B'")) < 0.15


def test_null_seller_or_date_does_not_cause_partition_skew(lopsided):
    snapshots_df = lopsided.selectExpr(
        "IF(id % 3 = 1, NULL, key) AS seller",
        "IF(id % 3 = 2 OR id = 0, date_from_unix_date(int(id % 16)), NULL) AS snapshot_date",
        "'A-B' AS seller_group",
    )
    filled_df = fill_seller_group(snapshots_df, snapshots_df)
    assert (
        max_partition_fraction(
            filled_df.filter("isnull(filled_group) = isnull(snapshot_date)")
        )
        < 0.2
    )


def test_record_assembly_distributes_large_ledger_file(lopsided):
    lines_df = lopsided.selectExpr(
        "'only.txt' AS file_name",
        "id + 1 AS line_no",
        "IF(id % 7 = 0, '01/03/2025', 'more') AS line",
    )
    assert (
        max_partition_fraction(assign_record_id(lines_df, lines_per_block=256)) < 0.15
    )


def test_running_totals_carry_across_partitions(spark, configured):
    rng = random.Random(3)
    rows = [
        (rng.choice([None, "a", "a", "a", "b"]), step, rng.randint(-9, 9))
        for step in range(500)
    ]
    expected = {}
    for key in (None, "a", "b"):
        steps, values = zip(
            *((step, value) for k, step, value in rows if k == key), strict=True
        )
        expected.update(zip(steps, itertools.accumulate(values), strict=True))

    df = spark.createDataFrame(rows, "key string, step int, value int")
    with configured(LARGE_DATA_CONF):
        totals_df = add_running_total(df, ["key"], ["step"], col("value"), "total")
        assert dict(collect_sorted_rows(totals_df, "step", "total")) == expected


def test_top_n_prunes_rows_before_shuffle(lopsided):
    plan = get_physical_plan(top_n_per_group(lopsided, ["key"], ["id"], 10, "position"))
    assert "WindowGroupLimit" in plan.split("Exchange")[-1]


def test_core_jobs_avoid_python_udfs_non_equi_joins_and_single_partitions(
    spark, messy_dir
):
    tables = Tables(spark, messy_dir)
    streaks_df = build_violation_streaks(
        tables.snapshots(), tables.read("excluded_listings")
    )
    for plan in (
        get_physical_plan(streaks_df),
        get_physical_plan(parse_ledger(tables.read("ledger_lines"))),
    ):
        for disallowed in (
            "Python",
            "CartesianProduct",
            "NestedLoop",
            "SinglePartition",
        ):
            assert disallowed not in plan


def test_dates_are_parsed_once_and_other_filters_are_pushed_down(
    spark, configured, messy_dir
):
    snapshots_df = (
        Tables(spark, messy_dir)
        .dated_snapshots("seller")
        .select("seller", "snapshot_date")
    )
    with configured({"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(snapshots_df)
    assert plan.count("RLIKE") == 1
    assert "PushedFilters: [IsNotNull(seller)]" in plan
    assert "ReadSchema: struct<snapshot_date:string,seller:string>" in plan


def test_ledger_lines_are_scanned_and_shuffled_once(spark, configured, messy_dir):
    lines_df = Tables(spark, messy_dir).read("ledger_lines")
    with configured(LARGE_DATA_CONF):
        parsed_df = parse_ledger(lines_df)
        parsed_df.collect()
    assert count_scanned_rows(parsed_df) == lines_df.count()


def test_wide_streak_rows_are_shuffled_at_most_three_times(
    spark, configured, messy_dir
):
    tables = Tables(spark, messy_dir)
    with configured(LARGE_DATA_CONF):
        plan = get_physical_plan(
            build_violation_streaks(
                tables.snapshots(), tables.read("excluded_listings")
            )
        )
    wide_branch = plan[: plan.index("FileScan")]
    assert wide_branch.count("Exchange") <= 3


def test_restricted_rows_avoid_redundant_state_join(spark, configured, messy_dir):
    with configured({**LARGE_DATA_CONF, "spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(
            restricted_rows(Tables(spark, messy_dir), march_date(14))
        )
    assert "restricted_state.parquet" not in plan
    assert "Exchange hashpartitioning" not in plan
