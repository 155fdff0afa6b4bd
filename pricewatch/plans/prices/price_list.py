"""Compare feed data and market prices against the manufacturer's price list."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    expr,
    isnull,
    lit,
    when,
)

from pricewatch.functions.dates import run_date
from pricewatch.functions.listings import is_restricted
from pricewatch.functions.nulls import all_not_null
from pricewatch.operators.price_list import build_price_versions, with_price_version
from pricewatch.settings import NEXT_PRICE_LIST_DATE, RUN_DATE
from pricewatch.sources.tables import Tables


def suggested_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the feed's suggested prices and restriction flags against each day's price list.

    Counts snapshot rows per product, day and finding: ``no_version``, ``wrong_price`` or
    ``wrong_mark``. A row can have both a ``wrong_price`` and a ``wrong_mark`` finding.
    """
    tables = Tables(spark, data_dir)
    versions = build_price_versions(tables.read("price_list"))
    snapshots = tables.dated_snapshots("product_code")
    has_version = all_not_null("valid_from")
    findings = array(
        when(~has_version, "no_version"),
        when(
            has_version & expr("suggested_price IS DISTINCT FROM list_price"),
            "wrong_price",
        ),
        when(is_restricted() != col("is_restricted"), "wrong_mark"),
    )
    group_keys = ["product_code", "snapshot_date", "finding"]
    version_columns = ["valid_from", "list_price"]
    return (
        with_price_version(snapshots, versions, col("snapshot_date"))
        .withColumn("finding", explode(findings))
        .filter(all_not_null("finding"))
        .groupBy(*group_keys, *version_columns)
        .agg(
            count("*").alias("row_count"),
            count_distinct("listing_id").alias("listing_count"),
        )
        .select(*group_keys, "row_count", "listing_count", *version_columns)
    )


def price_list_impact(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = RUN_DATE,
    effective_date: date = NEXT_PRICE_LIST_DATE,
) -> DataFrame:
    """Find offers on ``as_of`` whose status changes under the price list for ``effective_date``.

    An offer is ``unlisted``, ``restricted``, ``below`` the list price, or ``ok``.
    """
    as_of = run_date(as_of)
    tables = Tables(spark, data_dir)
    versions = build_price_versions(tables.read("price_list"))
    offer_keys = ["listing_id", "product_code"]
    offers = (
        tables.snapshots(as_of)
        .filter(all_not_null(*offer_keys, "price"))
        .groupBy(offer_keys)
        .agg(F.min("price").alias("price"))
    )
    classified = _classify_offers(
        _classify_offers(offers, versions, as_of, "old"),
        versions,
        effective_date,
        "new",
    )
    return classified.filter("old_status != new_status").select(
        *offer_keys,
        "price",
        "old_list_price",
        "new_list_price",
        "old_status",
        "new_status",
    )


def _classify_offers(
    offers: DataFrame, versions: DataFrame, as_of: date, prefix: str
) -> DataFrame:
    status = (
        when(isnull("valid_from"), "unlisted")
        .when(col("is_restricted"), "restricted")
        .when(expr("price < list_price"), "below")
        .otherwise("ok")
    )
    return with_price_version(offers, versions, lit(as_of)).select(
        *offers.columns,
        col("list_price").alias(f"{prefix}_list_price"),
        status.alias(f"{prefix}_status"),
    )
