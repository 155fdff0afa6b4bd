"""Detect faulty listings, using the manually maintained exclusion list as labels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    expr,
    get,
    greatest,
    least,
    lit,
    log2,
    pmod,
    stddev_pop,
    when,
    xxhash64,
    zeroifnull,
)

from pricewatch.functions.listings import price_ratio
from pricewatch.functions.nulls import all_not_null
from pricewatch.models.linear import fit_logistic_regression
from pricewatch.operators.joins import flag_matches
from pricewatch.sources.tables import Tables
from pricewatch.storage.scratch import materialize

# Clip prices to within this factor of the suggested price so that one outlier cannot dominate.
_MAX_PRICE_FACTOR = 100


def faulty_listing_model(
    spark: SparkSession, data_dir: str, folds: int = 3
) -> DataFrame:
    """Score each listing by how closely its prices resemble those of excluded listings.

    Scores are out-of-fold predictions: each fold is scored by a model trained on the others, which
    prevents label leakage. High-scoring listings that are not excluded are candidates for review.
    """
    tables = Tables(spark, data_dir)
    features = _build_features()
    listing_features = (
        tables.read("listing_snapshots")
        .filter(all_not_null("listing_id"))
        .withColumn("ratio", price_ratio())
        .withColumn("gap", _log_gap(col("ratio")))
        .groupBy("listing_id")
        .agg(*(zeroifnull(feature).alias(name) for name, feature in features.items()))
        .withColumn("fold", pmod(xxhash64("listing_id"), folds))
    )
    excluded = tables.read("excluded_listings")
    listings = materialize(
        flag_matches(listing_features, excluded, ["listing_id"], "is_excluded")
    )
    scores = [
        fit_logistic_regression(
            listings.filter(col("fold") != fold), list(features), "is_excluded", 0.01
        )
        for fold in range(folds)
    ]
    out_of_fold_score = get(array(*scores), col("fold").cast("int"))
    return listings.select(
        "listing_id", "is_excluded", out_of_fold_score.alias("score")
    )


def _log_gap(ratio: Column) -> Column:
    """Return the absolute log2 of the clipped ratio of price to suggested price."""
    clipped = least(greatest(ratio, lit(1 / _MAX_PRICE_FACTOR)), lit(_MAX_PRICE_FACTOR))
    return when(ratio.isNotNull(), F.abs(log2(clipped)))


def _build_features() -> dict[str, Column]:
    def fraction_matching(condition: str) -> Column:
        return avg(expr(condition).cast("int"))

    return {
        "mean_gap": avg("gap"),
        "least_gap": F.min("gap"),
        "gap_spread": stddev_pop("gap"),
        "halved_share": fraction_matching("ratio < 0.5"),
        "doubled_share": fraction_matching("ratio > 2"),
        "unpriced_share": fraction_matching("ratio IS NULL"),
        "sign_conflict_share": fraction_matching(
            "(price < suggested_price) != (price_diff < 0)"
        ),
    }
