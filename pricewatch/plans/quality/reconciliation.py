"""Reconcile the violation state and the restricted feed against the main snapshot history."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnull, lit, when

from pricewatch.functions.dates import run_date
from pricewatch.functions.nulls import all_not_null, zero_if_null
from pricewatch.operators.filters import keep_restricted
from pricewatch.operators.state import deduplicate_state, derive_violation_state
from pricewatch.operators.streaks import LISTING_DAY_KEYS
from pricewatch.settings import RUN_DATE
from pricewatch.sources.tables import Tables


def state_drift_audit(
    spark: SparkSession, data_dir: str, as_of: date | None = RUN_DATE
) -> DataFrame:
    """Validate the stored violation state, which the daily summary relies on, against the history.

    The state should reflect the day before ``as_of``. Each listing gets the first finding that
    applies: ``missing``, ``stale``, ``repeated``, ``wrong_start`` or ``wrong_days``.
    """
    as_of = run_date(as_of)
    tables = Tables(spark, data_dir)
    expected = derive_violation_state(
        tables.snapshots(), as_of - timedelta(days=1)
    ).toDF("listing_id", "expected_first_date", "expected_days")
    finding = (
        when(isnull("stored_rows"), "missing")
        .when(isnull("expected_days"), "stale")
        .when(expr("stored_rows > 1"), "repeated")
        .when(
            expr("stored_first_date IS DISTINCT FROM expected_first_date"),
            "wrong_start",
        )
        .when(expr("stored_days IS DISTINCT FROM expected_days"), "wrong_days")
    )
    joined = deduplicate_state(tables.violation_state()).join(
        expected, "listing_id", "full"
    )
    return joined.select(
        "listing_id",
        finding.alias("finding"),
        zero_if_null("stored_rows"),
        "stored_first_date",
        "stored_days",
        "expected_first_date",
        "expected_days",
    ).filter(all_not_null("finding"))


def restricted_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the restricted history with the restricted rows of the main history.

    A listing-day is reported as ``only_main`` or ``only_restricted`` if it is in just one source,
    or as ``price_differs`` if its lowest price differs between the two.
    """
    tables = Tables(spark, data_dir)
    main = keep_restricted(tables.snapshots()).withColumn("in_main", lit(True))
    restricted = tables.restricted_snapshots().withColumn("in_main", lit(False))
    in_main, price = col("in_main"), col("price")
    metrics = {
        "main_rows": count_if(in_main),
        "restricted_rows": count_if(~in_main),
        "main_price": F.min(when(in_main, price)),
        "restricted_price": F.min(when(~in_main, price)),
    }
    finding = (
        when(expr("restricted_rows = 0"), "only_main")
        .when(expr("main_rows = 0"), "only_restricted")
        .when(expr("main_price IS DISTINCT FROM restricted_price"), "price_differs")
    )
    return (
        main.unionByName(restricted)
        .filter(all_not_null(*LISTING_DAY_KEYS))
        .groupBy(LISTING_DAY_KEYS)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select(*LISTING_DAY_KEYS, finding.alias("finding"), *metrics)
        .filter(all_not_null("finding"))
    )
