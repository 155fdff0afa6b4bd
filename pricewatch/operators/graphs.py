"""Graph algorithms implemented as iterative joins.

Intermediate results are materialized to truncate lineage and limit recomputation on executor loss.
Neighbours are only aggregated or joined, never collected, so nodes of any degree are supported.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from pricewatch.functions.nulls import all_not_null
from pricewatch.operators.joins import join_lookup
from pricewatch.storage.scratch import materialize

_CHECKPOINT_INTERVAL = 5


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges_df`` has two columns, the endpoints of each undirected edge. Roots themselves get no
    row. Uses the alternating large-star/small-star algorithm of Kiveris et al. (2014), which
    converges in a roughly logarithmic number of iterations, even for a long chain.
    """
    endpoint_cols = edges_df.columns
    links_df = edges_df.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    links_df = materialize(links_df.filter("node != root").distinct())
    while not _is_star_forest(links_df):
        links_df = materialize(_small_star(_large_star(links_df)))
    return links_df


def find_roots(parents_df: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node`` in a (``node``, ``parent``) forest.

    Uses pointer jumping, which doubles the distance covered in each iteration.
    """
    paths_df = parents_df.select(
        "node",
        col("parent").alias("root"),
        lit(1).alias("depth"),
        lit(True).alias("moved"),
    )
    while not paths_df.filter("moved").isEmpty():
        ancestors_df = paths_df.selectExpr(
            "node AS root", "root AS further", "depth AS further_depth"
        )
        next_paths_df = join_lookup(paths_df, ancestors_df, ["root"]).select(
            "node",
            coalesce("further", "root").alias("root"),
            (col("depth") + zeroifnull("further_depth")).alias("depth"),
            all_not_null("further").alias("moved"),
        )
        paths_df = materialize(next_paths_df)
    return paths_df.drop("moved")


def page_rank(edges_df: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute the PageRank ``score`` per ``node`` from (``source``, ``target``, ``weight``) edges.

    Scores start uniform. Each iteration propagates a ``damping`` fraction of a node's score along
    its outgoing edges and redistributes the remaining mass uniformly, so scores always sum to 1.

    That teleport term depends on a global sum, which would force an action after every iteration.
    Because the update is linear, it is equivalent to propagate one unit of mass per node and take
    a weighted sum of the steps afterwards.
    """
    mass_df = _propagate_mass(edges_df, iterations, damping)
    mass_exprs = [f"arrived[{step}]" for step in range(iterations + 1)]
    node_count, *mass_totals = mass_df.selectExpr(
        *(f"sum({mass})" for mass in mass_exprs)
    ).first()
    if node_count is None:
        return mass_df.selectExpr("node", "0D AS score")
    terms = zip(
        _compute_teleport_scores(node_count, mass_totals), mass_exprs, strict=True
    )
    score_expr = " + ".join(f"{weight!r}D * {mass}" for weight, mass in terms)
    return mass_df.selectExpr("node", f"{score_expr} AS score")


def _compute_teleport_scores(
    node_count: float, mass_totals: Sequence[float]
) -> list[float]:
    """Return the per-node teleport score of each iteration, latest first, then the initial score.

    ``mass_totals`` is the total mass left after 1, 2, ... steps, starting from one unit per node.
    """
    scores = [1 / node_count]
    for _ in mass_totals:
        propagated = sum(
            score * total for score, total in zip(scores, mass_totals, strict=False)
        )
        scores.insert(0, (1 - propagated) / node_count)
    return scores


def _propagate_mass(edges_df: DataFrame, num_steps: int, damping: float) -> DataFrame:
    """Propagate one unit of mass from every node; ``arrived[k]`` is a node's mass after k steps."""
    out_weights_df = edges_df.groupBy("source").agg(F.sum("weight").alias("total"))
    transitions_df = join_lookup(edges_df, out_weights_df, ["source"]).selectExpr(
        "source AS node", "target", f"{damping}D * weight / total AS share"
    )
    nodes_df = edges_df.selectExpr("explode(array(source, target)) AS node").distinct()
    # Zero-weight self-loops preserve each node and its mass history across iterations.
    transitions_df = materialize(
        transitions_df.union(nodes_df.selectExpr("node", "node", "0D"))
    )
    history_expr = "first(IF(node = target, arrived, NULL), true)"
    updated_history = expr(
        f"array_append({history_expr}, sum(share * element_at(arrived, -1)))"
    )
    mass_df = nodes_df.selectExpr("node", "array(1D) AS arrived")
    for step in range(1, num_steps + 1):
        contributions_df = join_lookup(transitions_df, mass_df, ["node"], "inner")
        mass_df = (
            contributions_df.groupBy("target")
            .agg(updated_history)
            .toDF("node", "arrived")
        )
        if step % _CHECKPOINT_INTERVAL == 0 or step == num_steps:
            mass_df = materialize(mass_df)
    return mass_df


def _get_min_neighbours(links_df: DataFrame) -> DataFrame:
    return links_df.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(links_df: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _get_min_neighbours(links_df).withColumnRenamed("node", "root")
    joined_df = join_lookup(links_df, min_neighbours_df, ["root"])
    return joined_df.select(
        "node", coalesce("smallest", "root").alias("root")
    ).distinct()


def _small_star(links_df: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    joined_df = join_lookup(links_df, _get_min_neighbours(links_df), ["node"])
    node = when(expr("root = smallest"), col("node")).otherwise(col("root"))
    return joined_df.select(
        node.alias("node"), col("smallest").alias("root")
    ).distinct()


def _is_star_forest(links_df: DataFrame) -> bool:
    """Return whether every node that points to a root has degree 1."""
    endpoints_df = links_df.selectExpr(
        "stack(2, node, true, root, false) AS (node, points)"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        bool_or("points").alias("points"), count("*").alias("n")
    )
    return degrees_df.filter("points AND n > 1").isEmpty()
