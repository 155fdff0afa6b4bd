"""Canonicalise client and representative names so that each owner gets a single report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    left,
    lit,
    replace,
    struct,
    upper,
    when,
)

from pricewatch.errors import reconcile
from pricewatch.functions.nulls import all_not_null
from pricewatch.functions.owners import split_group_lenient
from pricewatch.functions.text import fold_name, stripped
from pricewatch.operators.graphs import connected_components
from pricewatch.operators.joins import join_lookup, join_lookup_salted
from pricewatch.operators.similarity import find_one_edit_pairs
from pricewatch.sources.tables import Tables, table_path
from pricewatch.storage.parquet import save_table
from pricewatch.storage.scratch import materialize, output_folder
from pricewatch.storage.versions import VersionedTable

_ROLES = ["client", "representative"]


def owner_name_consolidation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rewrite the history with canonical client and representative names and return the mapping.

    Names are linked if their edit distance is at most 1, ignoring case, accents and punctuation.
    Each connected component maps to its most frequent spelling. The new history is committed only
    after it is fully written and its row count matches the original.
    """
    history = Tables(spark, data_dir).read("listing_snapshots")
    base_path = f"{output_folder(spark, out_dir)}/consolidated"
    groups = materialize(
        history.groupBy("seller_group").count().withColumns(split_group_lenient())
    )
    mapping = save_table(_resolve_canonical_names(groups), f"{base_path}/owner_names")

    joined = join_lookup_salted(
        history, _apply_canonical_names(groups, mapping), ["seller_group"], "count"
    )
    rewritten = joined.withColumn("seller_group", col("new_group")).select(
        history.columns
    )
    table = VersionedTable(spark, table_path(base_path, "listing_snapshots"))
    version = table.next_version()
    staged = table.stage(rewritten, version)
    reconcile("rows of the consolidated history", history.count(), staged.count())
    table.commit(version)
    return mapping


def _resolve_canonical_names(groups: DataFrame) -> DataFrame:
    # Add a two-letter role prefix so a client and a representative are never within one edit.
    node_key = concat(upper(left("role", lit(2))), "fold").alias("node")
    names = materialize(
        groups.unpivot("count", _ROLES, "role", "side")
        .groupBy("role", stripped("side").alias("name"))
        .agg(F.sum("count").alias("row_count"))
        .withColumn("fold", fold_name("name"))
        .filter("fold != ''")
        .select("role", "name", "row_count", node_key)
    )
    components = connected_components(
        find_one_edit_pairs(names.selectExpr("node AS word").distinct())
    )
    members = join_lookup(names, components, ["node"]).withColumn(
        "root", coalesce("root", "node")
    )
    clusters = members.groupBy("root").agg(
        F.min(struct(-col("row_count"), "name"))["name"].alias("canonical_name"),
        count("*").alias("spellings"),
        F.sum("row_count").alias("cluster_rows"),
    )
    return join_lookup(members, clusters, ["root"]).drop("node", "root")


def _apply_canonical_names(groups: DataFrame, mapping: DataFrame) -> DataFrame:
    """Map each seller group to a canonical ``new_group``, preserving whitespace around names."""
    for role in _ROLES:
        role_mapping = mapping.filter(col("role") == role).select(
            "name", "canonical_name"
        )
        joined = join_lookup(
            groups.withColumn("name", stripped(role)), role_mapping, ["name"]
        )
        resolved_name = coalesce(replace(role, "name", "canonical_name"), role)
        groups = joined.withColumn(role, resolved_name).select(groups.columns)
    new_group = when(all_not_null("seller_group"), concat_ws("-", *_ROLES))
    return groups.select("seller_group", "count", new_group.alias("new_group"))
