"""Market price changes, spreads, outliers and trends."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    expr,
    isnull,
    lag,
    lit,
    struct,
    when,
)

from pricewatch.functions.dates import run_date
from pricewatch.functions.listings import price_ratio
from pricewatch.operators.joins import join_lookup, flag_matches
from pricewatch.operators.ordering import compute_order_statistics
from pricewatch.operators.streaks import LISTING_DAY_KEYS, listing_window
from pricewatch.settings import RUN_DATE
from pricewatch.sources.tables import Tables

_PRODUCT_DAY_KEYS = ["product_code", "snapshot_date"]


def price_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive price change events from the daily snapshots.

    Uses each listing's lowest price per day. ``cause`` indicates whether the ``seller`` price, the
    ``list`` price or ``both`` changed. ``crossing`` indicates whether the listing ``fell_below``
    the suggested price or ``recovered``.
    """
    snapshots = Tables(spark, data_dir).dated_snapshots(
        "listing_id", "price", "suggested_price"
    )
    cheapest = F.min(struct("price", (-col("suggested_price")).alias("negated")))
    daily_prices = snapshots.groupBy(LISTING_DAY_KEYS).agg(
        cheapest["price"].alias("price"),
        (-cheapest["negated"]).alias("suggested_price"),
    )
    window = listing_window()
    with_previous = daily_prices.select(
        *LISTING_DAY_KEYS,
        lag("snapshot_date").over(window).alias("previous_day"),
        lag("price").over(window).alias("old_price"),
        "price",
        lag("suggested_price").over(window).alias("old_suggested_price"),
        "suggested_price",
    )
    price_changed = expr("price != old_price")
    list_price_changed = expr("suggested_price != old_suggested_price")
    is_below = expr("price < suggested_price")
    was_below = expr("old_price < old_suggested_price")
    cause = (
        when(~list_price_changed, "seller")
        .when(~price_changed, "list")
        .otherwise("both")
    )
    crossing = (
        when(is_below == was_below, "none")
        .when(is_below, "fell_below")
        .otherwise("recovered")
    )
    changes = with_previous.filter(price_changed | list_price_changed)
    return changes.withColumns({"cause": cause, "crossing": crossing})


def product_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min, exact median and max price and the cheapest seller per product and day."""
    snapshots = Tables(spark, data_dir).dated_snapshots("listing_id", "product_code")
    priced = snapshots.filter("price > 0")
    seller_sort_key = struct("price", isnull("seller"), "seller")
    seller_stats = (
        priced.groupBy(*_PRODUCT_DAY_KEYS, "seller")
        .agg(F.min("price").alias("price"))
        .groupBy(_PRODUCT_DAY_KEYS)
        .agg(
            count("seller").alias("seller_count"),
            F.min(seller_sort_key)["seller"].alias("cheapest_seller"),
        )
    )
    price_stats = compute_order_statistics(
        _get_lowest_daily_offers(priced), _PRODUCT_DAY_KEYS, "price"
    )
    return price_stats.join(seller_stats, _PRODUCT_DAY_KEYS).selectExpr(
        *_PRODUCT_DAY_KEYS,
        "size AS offer_count",
        "seller_count",
        "lowest AS min_price",
        "double(lower_middle + upper_middle) / 2 AS median_price",
        "highest AS max_price",
        "cheapest_seller",
    )


def price_outlier_listings(
    spark: SparkSession, data_dir: str, factor: int = 3, min_offers: int = 3
) -> DataFrame:
    """Find candidates for the exclusion list: listings whose prices are mostly outliers.

    An offer is an outlier if it is more than ``factor`` times above or below the product's daily
    median. Only days with at least ``min_offers`` offers for the product are evaluated. A listing
    is a candidate if more than half of its evaluated offers are outliers.
    """
    tables = Tables(spark, data_dir)
    offers = _get_lowest_daily_offers(
        tables.dated_snapshots("listing_id", "product_code", "price")
    )
    median_prices = (
        compute_order_statistics(offers, _PRODUCT_DAY_KEYS, "price")
        .filter(col("size") >= min_offers)
        .select(*_PRODUCT_DAY_KEYS, col("lower_middle").alias("typical"))
    )
    is_outlier = expr(f"{factor} * price < typical OR price > {factor} * typical")
    candidates = (
        join_lookup(offers, median_prices, _PRODUCT_DAY_KEYS, "inner")
        .groupBy("listing_id")
        .agg(
            count("*").alias("judged_offers"),
            count_if(is_outlier).alias("odd_offers"),
            F.max(when(is_outlier, col("snapshot_date"))).alias("last_odd_day"),
        )
        .filter("2 * odd_offers > judged_offers")
    )
    return flag_matches(
        candidates, tables.read("excluded_listings"), ["listing_id"], "already_excluded"
    )


def product_price_trend(
    spark: SparkSession, data_dir: str, as_of: date | None = RUN_DATE
) -> DataFrame:
    """Fit a linear trend to each product's ratio of price to suggested price to detect erosion.

    ``level`` is the fitted ratio on ``as_of``. Products observed on only one day are excluded.
    """
    as_of = run_date(as_of)
    snapshots = Tables(spark, data_dir).dated_snapshots("product_code")
    daily_ratios = (
        snapshots.filter("price > 0 AND suggested_price > 0")
        .groupBy("product_code", datediff("snapshot_date", lit(as_of)).alias("x"))
        .agg(count("*").alias("n"), avg(price_ratio()).alias("y"))
    )
    # Centre on the means to avoid the precision loss of raw sums of squares.
    product_window = Window.partitionBy("product_code")
    row_count = F.sum("n").over(product_window)
    with_means = daily_ratios.withColumns(
        {
            f"{axis}0": F.sum(expr(f"n * {axis}")).over(product_window) / row_count
            for axis in ("x", "y")
        }
    )
    slope = expr(
        "try_divide(sum(n * (x - x0) * (y - y0)), sum(n * (x - x0) * (x - x0)))"
    )
    return (
        with_means.groupBy("product_code")
        .agg(
            F.sum("n").alias("row_count"),
            count("*").alias("day_count"),
            slope.alias("slope_per_day"),
            (F.max("y0") - slope * F.max("x0")).alias("level"),
        )
        .filter("day_count >= 2")
    )


def _get_lowest_daily_offers(snapshots: DataFrame) -> DataFrame:
    """Return the lowest price per product, day and listing."""
    return snapshots.groupBy(*_PRODUCT_DAY_KEYS, "listing_id").agg(
        F.min("price").alias("price")
    )
