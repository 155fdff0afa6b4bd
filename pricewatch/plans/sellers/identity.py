"""Entity resolution: find likely duplicate owner names and related sellers."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, zeroifnull

from pricewatch.functions.nulls import all_not_null
from pricewatch.functions.owners import client_name, split_group_lenient
from pricewatch.functions.text import fold_name, null_if_empty
from pricewatch.operators.graphs import connected_components
from pricewatch.operators.joins import join_lookup, join_lookup_salted
from pricewatch.operators.similarity import (
    find_one_edit_pairs,
    expand_to_owner_pairs,
    find_similar_sets,
)
from pricewatch.sources.tables import Tables
from pricewatch.storage.scratch import materialize

MIN_SIMILARITY = Fraction(7, 10)


def client_name_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely spelling variants of client names for the sales team to correct.

    Returns every pair with an edit ``distance`` of 0 or 1, ignoring case, accents, spaces and
    punctuation. The row counts show which spelling is more frequent.
    """
    return _find_fuzzy_matches(
        Tables(spark, data_dir).read("listing_snapshots"), client_name()
    )


def representative_name_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of representative names, which produce separate report sections.

    Uses the same matching as ``client_name_near_matches``. Names are not trimmed, because the
    reports do not trim them either.
    """
    representative = split_group_lenient()["representative"]
    return _find_fuzzy_matches(
        Tables(spark, data_dir).read("listing_snapshots"), representative
    )


def similar_seller_assortments(
    spark: SparkSession, data_dir: str, min_products: int = 5
) -> DataFrame:
    """Find pairs of sellers with similar product sets, which may indicate a common owner.

    Pairs have a Jaccard similarity of at least 0.7. Counts are exact, but the approximate search
    may miss a few pairs per thousand at the threshold.
    """
    assortments = (
        Tables(spark, data_dir)
        .read("listing_snapshots")
        .filter(all_not_null("seller", "product_code"))
        .selectExpr("seller AS owner", "product_code AS item")
        .distinct()
    )
    return find_similar_sets(assortments, MIN_SIMILARITY, min_products).selectExpr(
        "owner_a AS seller_a",
        "owner_b AS seller_b",
        "shared AS shared_products",
        "combined AS all_products",
        "shared / combined AS similarity",
    )


def seller_client_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sellers into networks: connected components linked by any client they have ever shared.

    The network ID is the minimum ``seller`` value. A seller that never had a client is a singleton.
    """
    seller_clients = materialize(
        Tables(spark, data_dir)
        .read("listing_snapshots")
        .filter(all_not_null("seller"))
        .select("seller", null_if_empty(client_name()).alias("client"))
        .distinct()
    )
    # Connect each client's sellers through one anchor seller, which needs only one edge per seller.
    anchors = (
        seller_clients.filter(all_not_null("client"))
        .groupBy("client")
        .agg(F.min("seller").alias("anchor"))
    )
    edges = join_lookup(seller_clients, anchors, ["client"], "inner").select(
        "seller", "anchor"
    )
    components = connected_components(edges).withColumnRenamed("node", "seller")

    # Attribute each client to its anchor seller to avoid double counting.
    client_counts = anchors.groupBy(col("anchor").alias("seller")).agg(
        count("*").alias("clients")
    )
    members = (
        seller_clients.select("seller")
        .distinct()
        .join(client_counts, "seller", "left")
        .join(components, "seller", "left")
        .select("seller", coalesce("root", "seller").alias("network"), "clients")
    )
    network_sizes = members.groupBy("network").agg(
        count("*").alias("seller_count"),
        zeroifnull(F.sum("clients")).alias("client_count"),
    )
    return join_lookup_salted(
        members.drop("clients"), network_sizes, ["network"], "seller_count"
    )


def _find_fuzzy_matches(snapshots: DataFrame, name_column: Column) -> DataFrame:
    names = materialize(
        snapshots.groupBy(name_column.alias("name"))
        .agg(count("*").alias("rows"))
        .withColumn("word", fold_name("name"))
        .filter("word != ''")
    )
    normalised_names = names.select("word").distinct()
    matches = (
        find_one_edit_pairs(normalised_names)
        .toDF("set_a", "set_b")
        .withColumn("distance", lit(1))
    )
    matches = matches.union(normalised_names.selectExpr("word", "word", "0"))
    variants = names.select(
        col("word").alias("set_id"), struct("name", "rows").alias("owner")
    )
    return expand_to_owner_pairs(matches, variants).selectExpr(
        "owner_a.name AS name_a",
        "owner_b.name AS name_b",
        "distance",
        "owner_a.rows AS rows_a",
        "owner_b.rows AS rows_b",
    )
