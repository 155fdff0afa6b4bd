"""Approximate metrics that use fixed-size sketches to avoid shuffling every row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from pricewatch.functions.dates import month_start, week_start
from pricewatch.functions.listings import discount
from pricewatch.functions.nulls import all_not_null
from pricewatch.operators.filters import keep_violations
from pricewatch.operators.subtotals import with_subtotals
from pricewatch.sources.tables import Tables
from pricewatch.storage.parquet import save_table
from pricewatch.storage.scratch import output_folder

# 2**12 registers give a standard error of 1.6%.
HLL_PRECISION = 12

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# Tracking this many values bounds each count's error at 0.03% of the total. The threshold is midway
# between 0.2% (always reported) and 0.1% (never reported).
MAX_TRACKED_VALUES = 10_000
HEAVY_HITTER_THRESHOLD = 0.0015

_DISTINCT_COUNT_COLUMNS = {"listings": "listing_id", "sellers": "seller"}
_DIMENSIONS = ["seller", "seller_group", "product_code"]


def approx_violating_reach(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate each product's distinct violating listings and sellers by week, month and all time.

    HyperLogLog sketches are stored per product and day, then merged for each period.
    """
    violations = keep_violations(
        Tables(spark, data_dir).dated_snapshots("product_code")
    )
    path = f"{output_folder(spark, out_dir)}/reach_sketches"
    return estimate_reach_by_period(
        save_table(build_daily_reach_sketches(violations), path)
    )


def build_daily_reach_sketches(violations: DataFrame) -> DataFrame:
    """Count violations and build HLL sketches of listings and sellers per product and day."""
    # Hash the values first because the sketch would otherwise ignore empty strings.
    sketches = [
        hll_sketch_agg(
            when(all_not_null(column), xxhash64(column)), HLL_PRECISION
        ).alias(name)
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
    ]
    by_product_day = violations.groupBy("product_code", "snapshot_date")
    return by_product_day.agg(count("*").alias("violating_rows"), *sketches)


def estimate_reach_by_period(sketches: DataFrame) -> DataFrame:
    """Merge ``build_daily_reach_sketches`` output into weekly, monthly and all-time estimates."""
    period_starts = {
        "week": week_start(),
        "month": month_start(),
        "all": lit(None).cast("date"),
    }
    periods = sketches.withColumns(period_starts).unpivot(
        ["product_code", "violating_rows", *_DISTINCT_COUNT_COLUMNS],
        list(period_starts),
        "grain",
        "period_start",
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(f"{name}_estimate")
        for name in _DISTINCT_COUNT_COLUMNS
    ]
    return periods.groupBy("product_code", "grain", "period_start").agg(
        F.sum("violating_rows").alias("violating_rows"), *estimates
    )


def approx_discount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly median, 90th and 99th percentile of violating discounts.

    Each month has one row per product, plus an all-products row with a null product code.
    """
    violations = keep_violations(
        Tables(spark, data_dir).dated_snapshots("product_code")
    )
    monthly_quantiles = with_subtotals(
        violations.filter("suggested_price > 0").withColumn(
            "month_start", month_start()
        ),
        {"month": "month_start", "product": "product_code"},
        row_count=count("*"),
        quantiles=percentile_approx(discount(), [0.5, 0.9, 0.99], QUANTILE_ACCURACY),
    )
    return monthly_quantiles.selectExpr(
        "month_start",
        "product_code",
        "row_count",
        "quantiles[0] AS p50",
        "quantiles[1] AS p90",
        "quantiles[2] AS p99",
    )


def approx_heavy_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sellers, owners and products that each account for at least 0.2% of violations."""
    violations = keep_violations(Tables(spark, data_dir).read("listing_snapshots"))
    dimension_values = violations.unpivot([], _DIMENSIONS, "dimension", "item").filter(
        all_not_null("item")
    )
    max_candidates = int(1 / HEAVY_HITTER_THRESHOLD) * 2
    top_k = dimension_values.groupBy("dimension").agg(
        expr(f"approx_top_k(item, {max_candidates}, {MAX_TRACKED_VALUES})").alias(
            "top"
        ),
        count("*").alias("total_rows"),
    )
    candidates = top_k.selectExpr(
        "dimension", "inline(top) AS (item, rows_estimate)", "total_rows"
    )
    return candidates.filter(
        col("rows_estimate") >= col("total_rows") * HEAVY_HITTER_THRESHOLD
    )
