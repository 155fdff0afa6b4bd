"""Compliance rules for a single listing observation, evaluated on a snapshot row."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    lower,
    regexp_extract,
    startswith,
    when,
)

from pricewatch.functions import ColumnOrName
from pricewatch.functions.nulls import is_true, all_not_null
from pricewatch.functions.text import null_if_empty
from pricewatch.settings import RESTRICTED_PREFIX, UNMONITORED_PREFIX

# Report fill colours by severity: light green, light orange and light red.
SEVERITY_COLOURS = {"low": "e2f2d3", "medium": "fcd4b4", "high": "FF7E7E"}


def is_underpriced() -> Column:
    """Check whether the price is below the suggested price.

    Any other observation, including one with a null price, ends a streak.
    """
    return is_true(expr("price < suggested_price"))


def is_violation() -> Column:
    """Check whether the listing is underpriced and the feed's ``price_diff`` is negative.

    Unknown values follow SQL null semantics. If the two conditions disagree, the observation
    neither counts as a violation nor ends one.
    """
    return expr("price < suggested_price AND price_diff < 0")


def shortfall() -> Column:
    """Return the suggested price minus the price for violations, and null otherwise."""
    return when(is_violation(), expr("suggested_price - price"))


def price_ratio() -> Column:
    """Return the ratio of price to suggested price, or null unless the latter is positive."""
    return expr(
        "CASE WHEN suggested_price > 0 THEN double(price) / double(suggested_price) END"
    )


def discount() -> Column:
    """Return the discount as a fraction of the suggested price."""
    return 1 - price_ratio()


def is_restricted(prefix: str = RESTRICTED_PREFIX) -> Column:
    """Check whether the feed flags the product as prohibited from online sale."""
    return all_not_null("product") & startswith("product", lit(prefix))


def is_unmonitored(prefix: str = UNMONITORED_PREFIX) -> Column:
    """Check whether the feed flags the product as excluded from price monitoring."""
    return all_not_null("product") & startswith("product", lit(prefix))


def severity_band(days: str = "violation_days") -> dict[str, Column]:
    """Map violations of 1, 2 or 3+ days to ``severity`` and ``colour``; both are null below 1."""
    duration = col(days)

    def by_band(low: str, medium: str, high: str) -> Column:
        return (
            when(duration == 1, low)
            .when(duration == 2, medium)
            .when(duration >= 3, high)
        )

    return {
        "severity": by_band(*SEVERITY_COLOURS),
        "colour": by_band(*SEVERITY_COLOURS.values()),
    }


def marketplace(url: ColumnOrName = "url") -> Column:
    """Extract the lowercase host from a listing URL without ``www.``, defaulting to ``unknown``."""
    host = regexp_extract(lower(url), r"\A(?:https?://)?+(?:www\.)?+([^/?#:]*)", 1)
    return coalesce(null_if_empty(host), lit("unknown"))
