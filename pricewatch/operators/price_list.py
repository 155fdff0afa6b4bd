"""Point-in-time lookups against the manufacturer's price list."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lead, struct

from pricewatch.functions.nulls import is_true, all_not_null
from pricewatch.operators.joins import join_lookup, broadcast_if_small


def build_price_versions(price_list_df: DataFrame) -> DataFrame:
    """Build non-overlapping validity periods per product.

    ``valid_to`` is exclusive, and null for the latest version. Ties on ``valid_from`` are resolved
    by preferring the higher price, then the restricted version.
    """
    terms = struct("list_price", is_true(col("is_restricted")).alias("is_restricted"))
    next_start = lead("valid_from").over(
        Window.partitionBy("product_code").orderBy("valid_from")
    )
    return (
        broadcast_if_small(price_list_df)
        .filter(all_not_null("product_code", "valid_from"))
        .groupBy("product_code", "valid_from")
        .agg(F.max(terms).alias("terms"))
        .select("product_code", "valid_from", next_start.alias("valid_to"), "terms.*")
    )


def with_price_version(
    df: DataFrame, versions_df: DataFrame, as_of: Column
) -> DataFrame:
    """Add ``valid_from``, ``list_price`` and ``is_restricted`` for ``as_of``; null if unlisted."""
    is_effective = (col("valid_from") <= as_of) & (
        isnull("valid_to") | (as_of < col("valid_to"))
    )
    return join_lookup(df, versions_df, ["product_code"], where=is_effective).drop(
        "valid_to"
    )
