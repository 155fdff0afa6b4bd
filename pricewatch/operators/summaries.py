"""Daily report rows: one day's snapshots with their stored state and owner.

The state table determines which listings are reported. Prices are not rechecked and missing owners
are not filled in.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, expr, md5, substring, when

from pricewatch.functions.amounts import format_price_diff
from pricewatch.functions.labels import client_slug
from pricewatch.functions.listings import severity_band
from pricewatch.functions.owners import default_representative, split_group_strict
from pricewatch.functions.text import stripped
from pricewatch.operators.filters import (
    drop_restricted,
    drop_unassigned,
    drop_unmonitored,
    keep_on_date,
)
from pricewatch.operators.joins import join_lookup, broadcast_if_small
from pricewatch.settings import DEFAULT_PRODUCT_PREFIXES, ProductMarks
from pricewatch.storage.scratch import materialize

SECTION_KEYS = ["representative", "client"]

# The nine columns of a daily report, mapped to their headings.
DISPLAY_HEADINGS = {
    "product_code": "codigo",
    "product": "nome",
    "url": "link",
    "seller": "vendedor",
    "price": "preço",
    "suggested_price": "psi",
    "price_diff_text": "diferença",
    "first_violation_date": "inicio irregular",
    "violation_days": "dias irregular",
}
SUMMARY_COLUMNS = [*SECTION_KEYS, *DISPLAY_HEADINGS, "severity", "colour", "listing_id"]

_KEY_SUFFIX_LENGTH = 8


def join_violation_state(snapshots: DataFrame, state: DataFrame) -> DataFrame:
    """Inner join listing or restricted snapshots to their state table on ``listing_id``."""
    return snapshots.join(state, "listing_id")


def project_report_columns(snapshots_with_state: DataFrame) -> DataFrame:
    """Derive and select the report columns from snapshots joined to their state."""
    derived_columns = {
        **split_group_strict(),
        **severity_band(),
        "price_diff_text": format_price_diff("price_diff"),
    }
    return snapshots_with_state.withColumns(derived_columns).select(SUMMARY_COLUMNS)


def build_daily_summary(
    snapshots: DataFrame,
    state: DataFrame,
    as_of: date,
    prefixes: ProductMarks = DEFAULT_PRODUCT_PREFIXES,
) -> DataFrame:
    """Return the price violations of monitored products on ``as_of``."""
    unrestricted = drop_restricted(snapshots, prefixes.restricted_prefix)
    return _build_report_rows(
        drop_unmonitored(unrestricted, prefixes.unmonitored_prefix), state, as_of
    )


def build_restricted_client_rows(
    restricted: DataFrame, state: DataFrame, as_of: date
) -> DataFrame:
    """Return the restricted listings on ``as_of``, each with its client's ``report_key``.

    The day's rows are materialized first, so that the state is joined only once.
    """
    derived_columns = {
        "representative": default_representative(),
        "name": stripped("client"),
    }
    report_rows = materialize(
        _build_report_rows(restricted, state, as_of).withColumns(derived_columns)
    )
    with_slug = report_rows.withColumn("slug", client_slug("name"))
    slug_flags = with_slug.groupBy("slug").agg(
        (F.min("name") != F.max("name")).alias("shared")
    )
    slug_collisions = broadcast_if_small(materialize(slug_flags.filter("shared")))
    # Add a hash suffix when names share a slug, so that their reports stay separate.
    suffixed_slug = concat_ws(
        "_", "slug", substring(md5("name"), 1, _KEY_SUFFIX_LENGTH)
    )
    report_key = when(expr("slug = '' OR shared"), suffixed_slug).otherwise(col("slug"))
    return join_lookup(with_slug, slug_collisions, ["slug"]).select(
        report_key.alias("report_key"), *SUMMARY_COLUMNS
    )


def summarise_sections_by_representative(
    summary: DataFrame, *sheet_keys: str
) -> DataFrame:
    """Return the row count, high-severity count and longest violation of each sheet section."""
    return summary.groupBy(*sheet_keys, *SECTION_KEYS).agg(
        count("*").alias("row_count"),
        expr("count_if(severity = 'high')").alias("high_rows"),
        F.max("violation_days").alias("longest_days"),
    )


def summarise_sections_by_client(restricted: DataFrame) -> DataFrame:
    """Summarise the client report sections. A client has one section per representative."""
    return summarise_sections_by_representative(restricted, "report_key")


def _build_report_rows(
    snapshots: DataFrame, state: DataFrame, as_of: date
) -> DataFrame:
    snapshots_with_state = join_violation_state(keep_on_date(snapshots, as_of), state)
    return drop_unassigned(project_report_columns(snapshots_with_state))
