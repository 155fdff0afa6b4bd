"""Find similar words and sets by joining on signatures instead of comparing all pairs."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    concat_ws,
    count,
    explode,
    lit,
    sequence,
    xxhash64,
)

from pricewatch.operators.evaluation import repartition_by_keys
from pricewatch.operators.joins import join_lookup
from pricewatch.storage.scratch import materialize

# The LSH false negative rate at a similarity of exactly 0.7 is (1 - 0.7**7)**64 = 0.4%.
HASHES_PER_BAND = 7
BANDS = 64

# Large buckets and sets are split into tiles of about this size, keyed separately to limit skew.
_TILE_SIDE = 500


def find_one_edit_pairs(words_df: DataFrame) -> DataFrame:
    """Return all unique (``word_a``, ``word_b``) pairs with an edit distance of 1.

    Each ``word`` is expanded into its single-character deletion variants. Deletions are found by
    joining variants to whole words, and substitutions by a self-join on variant and position.
    The number of words per self-join key is bounded by the alphabet size.
    """
    variants_df = words_df.selectExpr(
        "word", "explode(sequence(1, length(word))) AS gap"
    ).selectExpr("word", "gap", "overlay(word PLACING '' FROM gap FOR 1) AS remainder")
    # Force a sort-merge join: Spark uses the pre-explode size and would broadcast too many rows.
    left_df = variants_df.withColumnRenamed("word", "word_a").hint("merge")
    substitutions_df = left_df.join(
        variants_df.withColumnRenamed("word", "word_b"), ["remainder", "gap"]
    )
    deletions_df = left_df.join(
        words_df.selectExpr("word AS remainder", "word AS word_b"), "remainder"
    )
    pair_cols = ["word_a", "word_b"]
    return (
        substitutions_df.filter("word_a < word_b")
        .select(pair_cols)
        .union(deletions_df.select(pair_cols).distinct())
    )


def find_similar_sets(
    members_df: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    """Find pairs of owners whose sets have a Jaccard similarity of at least ``threshold``.

    ``members_df`` holds distinct (``owner``, ``item``) rows. The result has ``owner_a`` <
    ``owner_b`` and the exact intersection (``shared``) and union (``combined``) sizes. Identical
    sets are deduplicated before the search. Candidates come from MinHash LSH, tuned for thresholds
    of 0.7 and above. Each is verified, so there are no false positives; false negatives are rare.
    """
    members_df = materialize(members_df)
    owners_df = materialize(_fingerprint_sets(members_df, min_size))
    sets_df = owners_df.groupBy("set_id", "size").agg(F.min("owner").alias("owner"))
    items_df = materialize(
        members_df.join(sets_df, "owner").select("set_id", "size", "item")
    )

    numerator, denominator = threshold.as_integer_ratio()
    candidates_df = _find_lsh_candidates(items_df).filter(
        f"{denominator} * least(size_a, size_b) >= {numerator} * greatest(size_a, size_b)"
    )
    similar_df = _compute_overlaps(candidates_df, items_df).filter(
        f"{denominator} * shared >= {numerator} * combined"
    )
    identical_df = sets_df.selectExpr(
        "set_id AS set_a", "set_id AS set_b", "size AS shared", "size AS combined"
    )
    return expand_to_owner_pairs(similar_df.unionByName(identical_df), owners_df)


def expand_to_owner_pairs(set_pairs_df: DataFrame, owners_df: DataFrame) -> DataFrame:
    """Expand set pairs into owner pairs, tiling the second set's owners to limit skew.

    ``owners_df`` maps each ``owner`` to its ``set_id``. The result replaces ``set_a`` and ``set_b``
    with ``owner_a`` < ``owner_b`` and keeps the other columns of ``set_pairs_df``.
    """
    left_owners_df = owners_df.selectExpr("set_id AS set_a", "owner AS one")
    right_owners_df = join_lookup(
        owners_df, owners_df.groupBy("set_id").agg(_tile_count()), ["set_id"]
    ).selectExpr(
        "set_id AS set_b", "pmod(xxhash64(owner), tiles) AS tile", "owner AS other"
    )
    tiles_df = right_owners_df.select("set_b", "tile").distinct()
    left_expanded_df = set_pairs_df.join(tiles_df, "set_b").join(
        left_owners_df, "set_a"
    )
    pairs_df = repartition_by_keys(left_expanded_df, "set_b", "tile").join(
        right_owners_df, ["set_b", "tile"]
    )
    return pairs_df.filter("set_a != set_b OR one < other").selectExpr(
        "least(one, other) AS owner_a",
        "greatest(one, other) AS owner_b",
        *set_pairs_df.drop("set_a", "set_b").columns,
    )


def _tile_count() -> Column:
    return ceil(count("*") / _TILE_SIDE).alias("tiles")


def _fingerprint_sets(members_df: DataFrame, min_size: int) -> DataFrame:
    """Compute the size and an order-independent 128-bit fingerprint of each owner's set."""
    hash_parts = [
        F.hex(bit_xor(xxhash64(lit(seed), "item"))) for seed in ("high", "low")
    ]
    sets_df = members_df.groupBy("owner").agg(
        concat_ws("-", *hash_parts).alias("set_id"), count("*").alias("size")
    )
    return sets_df.filter(col("size") >= min_size)


def _find_lsh_candidates(items_df: DataFrame) -> DataFrame:
    """Return the distinct set pairs whose MinHash signatures match in at least one band.

    Items are repartitioned by set before being exploded by band, so only the aggregated buckets
    are shuffled afterwards. A set's size is bounded by the size of the catalogue.
    """
    min_hashes = [
        F.min(xxhash64("banded", lit(seed))) for seed in range(HASHES_PER_BAND)
    ]
    buckets_df = materialize(
        repartition_by_keys(items_df, "set_id")
        .withColumn("band", explode(sequence(lit(1), lit(BANDS))))
        .withColumn("banded", xxhash64("band", "item"))
        .groupBy("set_id", "size", "band")
        .agg(xxhash64(*min_hashes).alias("bucket"))
        .drop("band")
    )
    shared_buckets_df = (
        buckets_df.groupBy("bucket")
        .agg(count("*").alias("sets"), _tile_count())
        .filter("sets > 1")
        .drop("sets")
    )
    tiled_df = join_lookup(
        buckets_df, shared_buckets_df, ["bucket"], "inner"
    ).selectExpr(
        "bucket",
        "pmod(xxhash64(set_id), tiles) AS own_tile",
        "explode(sequence(0, tiles - 1)) AS other_tile",
        "set_id",
        "size",
    )
    left_df = tiled_df.toDF("bucket", "tile_row", "tile_column", "set_a", "size_a")
    right_df = tiled_df.toDF("bucket", "tile_column", "tile_row", "set_b", "size_b")
    tile_keys = ["bucket", "tile_row", "tile_column"]
    pairs_df = (
        repartition_by_keys(left_df, *tile_keys)
        .join(right_df, tile_keys)
        .filter("set_a < set_b")
    )
    return pairs_df.select("set_a", "set_b", "size_a", "size_b").distinct()


def _compute_overlaps(candidates_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Compute the exact intersection and union sizes of each candidate pair."""
    return (
        candidates_df.join(items_df.selectExpr("set_id AS set_a", "item"), "set_a")
        .join(items_df.selectExpr("set_id AS set_b", "item"), ["set_b", "item"])
        .groupBy(candidates_df.columns)
        .agg(count("*").alias("shared"))
        .selectExpr("set_a", "set_b", "shared", "size_a + size_b - shared AS combined")
    )
