"""Infer the owning client of sellers that the feed has never assigned to one."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    bool_or,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    isnull,
    lit,
    product,
    regexp_extract_all,
    sort_array,
    struct,
)

from pricewatch.functions.nulls import all_not_null
from pricewatch.functions.owners import client_name
from pricewatch.functions.text import fold_name, strip_accents
from pricewatch.operators.joins import join_lookup
from pricewatch.operators.ordering import top_n_per_group
from pricewatch.operators.ownership import get_latest_seller_group
from pricewatch.sources.tables import Tables
from pricewatch.storage.scratch import materialize

_CLUE_KEY = ["kind", "clue"]


def seller_owner_suggestion(
    spark: SparkSession, data_dir: str, min_confidence: float = 0.1
) -> DataFrame:
    """Suggest a client for each never-assigned seller, with a confidence score and evidence.

    Sellers are matched on features (the ``clue`` column): name, name tokens, listings, products and
    exact prices. Each feature predicts the most frequent client among assigned sellers that have
    it. Each feature type is weighted by how often assigned sellers sharing a value also share a
    client. Sellers whose best candidate scores below ``min_confidence`` get a null suggestion.
    """
    snapshots = Tables(spark, data_dir).snapshots().filter(all_not_null("seller"))
    assigned = get_latest_seller_group(snapshots.filter(client_name() != ""))
    owners = materialize(
        assigned.select("seller", client_name("latest_group").alias("client"))
    )
    offers = snapshots.select(
        "seller", "listing_id", "product_code", "price"
    ).distinct()
    features = materialize(
        join_lookup(_extract_seller_clues(offers), owners, ["seller"])
    )

    # Count the tokens in a client's own name as if they came from one more of its sellers.
    client_words = (
        owners.select("client").distinct().select("client", *_name_words("client"))
    )
    labelled_features = features.filter(all_not_null("client")).unionByName(
        client_words, allowMissingColumns=True
    )
    unassigned = features.filter("client IS NULL").drop("client")
    candidates = _score_candidate_clients(
        unassigned, materialize(_compute_clue_stats(labelled_features))
    )

    confident_matches = candidates.filter(col("confidence") >= min_confidence)
    best_matches = top_n_per_group(
        confident_matches,
        ["seller"],
        [desc("confidence"), "suggested_client"],
        1,
        "rank",
    )
    return (
        unassigned.select("seller")
        .distinct()
        .join(best_matches.drop("rank"), "seller", "left")
    )


def _extract_seller_clues(offers: DataFrame) -> DataFrame:
    sellers = offers.select("seller").distinct()
    offer_features = offers.select(
        "seller",
        col("listing_id").alias("listing"),
        col("product_code").alias("product"),
        concat("product_code", lit(" at "), "price").alias("price"),
    ).unpivot("seller", None, *_CLUE_KEY)
    name_features = sellers.select("seller", lit("shop name"), fold_name("seller"))
    word_features = sellers.select("seller", *_name_words("seller"))
    return offer_features.union(name_features).union(word_features).distinct()


def _name_words(name_col: str) -> list[Column]:
    words = regexp_extract_all(strip_accents(name_col), lit("[a-z0-9]{3,}"), 0)
    return [lit("word").alias("kind"), explode(array_distinct(words)).alias("clue")]


def _compute_clue_stats(labelled_features: DataFrame) -> DataFrame:
    """Compute each feature's most frequent client, that client's ``share``, and ``agreement``.

    ``agreement`` is the probability that two sellers with the feature have the same client. Tokens
    that appear in a client's name form a separate ``evidence`` type.
    """
    client_counts = (
        labelled_features.filter("clue != ''")
        .groupBy(*_CLUE_KEY, "client")
        .agg(count("*").alias("n"), bool_or(isnull("seller")).alias("in_client_name"))
    )
    return client_counts.groupBy(_CLUE_KEY).agg(
        expr("IF(bool_or(in_client_name), 'client name', kind)").alias("evidence"),
        F.max(struct("n", "in_client_name", "client"))["client"].alias(
            "suggested_client"
        ),
        expr("max(n) / sum(n)").alias("share"),
        expr("try_divide(sum(n * (n - 1D)), sum(n) * (sum(n) - 1D))").alias(
            "agreement"
        ),
    )


def _score_candidate_clients(
    features: DataFrame, feature_stats: DataFrame
) -> DataFrame:
    """Score each seller-client pair as a noisy-OR of its strongest feature per evidence type."""
    # Small enough to broadcast: one row per evidence type.
    evidence_weights = feature_stats.groupBy("evidence").agg(
        expr("(zeroifnull(sum(agreement)) + 1) / (count(agreement) + 2)").alias("trust")
    )
    return (
        join_lookup(features, feature_stats, _CLUE_KEY, "inner")
        .join(broadcast(evidence_weights), "evidence")
        .groupBy("seller", "suggested_client", "evidence")
        .agg(F.max(expr("trust * share")).alias("strength"))
        .groupBy("seller", "suggested_client")
        .agg(
            F.round(1 - product(1 - col("strength")), 6).alias("confidence"),
            array_join(sort_array(collect_list("evidence")), ", ").alias("evidence"),
        )
    )
