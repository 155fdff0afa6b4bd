"""Exact top-k inner product search, implemented as a Voronoi kNN join (Lu et al. 2012).

Data and query vectors are assigned to their nearest pivots. Queries are grouped by cell, and
per-cell statistics prune the data each group has to search. The remaining candidates are shuffled
to the group in slices of bounded size, and the local top-k results of the slices are merged.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    desc,
    expr,
    floor,
    forall,
    greatest,
    lit,
    row_number,
    size,
    transform,
    when,
    xxhash64,
)

from pricewatch.functions.nulls import all_not_null
from pricewatch.llm.batches import sizes_to_offsets, struct_array
from pricewatch.llm.voronoi import (
    CellSummaries,
    as_matrix,
    as_points,
    choose_pivots,
    distances,
)
from pricewatch.operators.evaluation import repartition_by_keys
from pricewatch.operators.joins import join_lookup, broadcast_if_small
from pricewatch.storage.scratch import materialize

MAX_PIVOTS = 1024
TASK_COMPONENTS = 1 << 21

_SAMPLE_PER_PIVOT = 16
_MIN_GROUPS = 4
_ROWS_PER_BATCH = 256
_SCORES_PER_BATCH = 1 << 21
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"


def quantize(vector: Column | str, scale: int) -> Column:
    """Scale and floor each component. Return null if any component is null, infinite or NaN."""
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_k_join(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    max_pivots: int = MAX_PIVOTS,
    task_components: int = TASK_COMPONENTS,
) -> DataFrame:
    """Return the top ``k`` data rows by inner product for each query, excluding its own id.

    Both inputs need a ``vec_id`` and an integer ``vector``. The output columns are ``query_id``,
    ``rank`` (1-based), ``vec_id`` and ``score``; ties go to the smaller id. Rows with a null id,
    vector or component are dropped, and rows are deduplicated by id, keeping the smallest vector.
    Shorter vectors are zero-padded. Scores that overflow a long are clamped to its range.

    Pivots are fitted on a sample of 16 rows per pivot. Each task holds about ``task_components``
    vector components per side. Neither this nor ``max_pivots`` affects the result.
    """
    queries = _filter_valid_vectors(queries)
    data = _filter_valid_vectors(data)
    query_count, query_dim, _ = _compute_vector_stats(queries)
    data_count, data_dim, max_norm = _compute_vector_stats(data)
    if not query_count or not data_count:
        return data.sparkSession.createDataFrame([], _RESULT_SCHEMA)
    dim = max(query_dim, data_dim, 1)
    rows_per_task = max(task_components // dim, 1)
    pivots = _fit_pivots(data, min(max_pivots, math.isqrt(data_count)), dim, max_norm)
    queries = _assign_cells(queries, pivots)
    data = _assign_cells(data, pivots, max_norm)
    summaries = _summarize_cells(data, pivots, k + 1)
    grouped_queries = _assign_query_groups(
        queries, min(rows_per_task, math.ceil(query_count / _MIN_GROUPS))
    )
    candidate_cells = _find_candidate_cells(
        grouped_queries, summaries, dim, rows_per_task
    )
    local_top_k = _search_slices(grouped_queries, data, candidate_cells, k, dim)
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return local_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    valid_df = df.filter(
        all_not_null("vec_id") & forall("vector", lambda x: x.isNotNull())
    )
    return valid_df.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )


def _compute_vector_stats(df: DataFrame) -> tuple[int, int | None, float]:
    """Return the vector count, maximum dimension and maximum L2 norm (at least 1)."""
    norm = expr("sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))")
    return df.agg(
        count("*"), F.max(size("vector")), greatest(F.max(norm), lit(1))
    ).head()


def _fit_pivots(
    data: DataFrame, num_pivots: int, dim: int, max_norm: float
) -> np.ndarray:
    sample_ids = (
        data.select("vec_id")
        .orderBy(xxhash64("vec_id"))
        .limit(num_pivots * _SAMPLE_PER_PIVOT)
    )
    sample = data.join(broadcast(sample_ids), "vec_id", "left_semi").orderBy(
        xxhash64("vec_id")
    )
    vectors = sample.limit(num_pivots * _SAMPLE_PER_PIVOT).toArrow()["vector"]
    return choose_pivots(as_points(as_matrix(vectors, dim), max_norm), num_pivots)


def _assign_cells(
    df: DataFrame, pivots: np.ndarray, max_norm: float | None = None
) -> DataFrame:
    """Deduplicate by id, add each vector's ``cell`` and pivot ``distance``, and materialize."""

    def find_nearest_pivots(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            for start in range(0, len(column), _ROWS_PER_BATCH):
                vectors = as_matrix(
                    column.slice(start, _ROWS_PER_BATCH), pivots.shape[1] - 1
                )
                points = as_points(vectors, max_norm)
                cells = distances(points, pivots).argmin(axis=1)
                pivot_distances = np.linalg.norm(points - pivots[cells], axis=1)
                yield struct_array(cell=cells, distance=pivot_distances)

    assignment = arrow_udf(find_nearest_pivots, "cell long, distance double")("vector")
    deduplicated = df.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    return materialize(
        deduplicated.withColumn("place", assignment).select(
            "vec_id", "vector", "place.*"
        )
    )


def _summarize_cells(
    data: DataFrame, pivots: np.ndarray, num_nearest: int
) -> CellSummaries:
    """Collect cell statistics. Both aggregations combine map-side and have one group per cell."""
    cell_stats = data.groupBy("cell").agg(count("*"), F.max("distance"))
    cells, row_counts, radii = map(
        np.array, zip(*sorted(cell_stats.collect()), strict=True)
    )
    distance_rank = row_number().over(Window.partitionBy("cell").orderBy("distance"))
    nearest = data.select("cell", "distance", distance_rank.alias("place")).filter(
        col("place") <= num_nearest
    )
    nearest_distances = np.full((len(pivots), num_nearest), np.inf)
    for cell, distance, rank in nearest.collect():
        nearest_distances[cell, rank - 1] = distance
    return CellSummaries(
        cells, pivots[cells], row_counts, radii, nearest_distances[cells]
    )


def _assign_query_groups(queries: DataFrame, group_size: int) -> DataFrame:
    """Assign each query to a ``group`` of about ``group_size`` rows; large cells span several.

    Cells are ordered by increasing radius. Queries in dense clusters have few candidates, and
    grouping them with scattered queries would make pruning less effective.
    """
    cell_stats = queries.groupBy("cell").agg(
        count("*").alias("n"), F.max("distance").alias("r")
    )
    cells, row_counts, _ = zip(
        *sorted(cell_stats.collect(), key=lambda c: (c.r, c.cell)), strict=True
    )
    cell_offsets = pa.table(
        {
            "cell": cells,
            "cell_rows": row_counts,
            "before": sizes_to_offsets(row_counts)[:-1],
        }
    )
    with_offsets = queries.join(
        broadcast(queries.sparkSession.createDataFrame(cell_offsets)), "cell"
    )
    group_expr = (
        f"(before + pmod(xxhash64(vec_id), cell_rows)) DIV {group_size} AS group"
    )
    return with_offsets.selectExpr(group_expr, "vec_id", "vector")


def _find_candidate_cells(
    grouped_queries: DataFrame, summaries: CellSummaries, dim: int, rows_per_task: int
) -> DataFrame:
    """Return each group's candidate cells, their ``min_distance`` and its number of ``slices``."""

    def compute_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch["group"].to_numpy()
            for group in np.unique(groups):
                query_points = as_points(
                    as_matrix(batch["vector"].filter(groups == group), dim)
                )
                chunks = np.array_split(
                    query_points, math.ceil(len(query_points) / _ROWS_PER_BATCH)
                )
                min_distances = np.min(
                    [summaries.min_distances(chunk) for chunk in chunks], axis=0
                )
                bounds = {
                    "cell": summaries.cells,
                    "n": summaries.rows,
                    "min_distance": min_distances,
                }
                cell_bounds = pa.record_batch(
                    {"group": np.full(len(min_distances), group), **bounds}
                )
                yield cell_bounds.filter(min_distances <= summaries.radii)

    bounds = repartition_by_keys(grouped_queries, "group").mapInArrow(
        compute_bounds, "group long, cell long, n long, min_distance double"
    )
    candidate_cells = bounds.groupBy("group", "cell", "n").agg(
        F.min("min_distance").alias("min_distance")
    )
    num_slices = ceil(F.sum("n").over(Window.partitionBy("group")) / rows_per_task)
    return broadcast_if_small(
        materialize(candidate_cells.withColumn("slices", num_slices).drop("n"))
    )


def _search_slices(
    grouped_queries: DataFrame,
    data: DataFrame,
    candidate_cells: DataFrame,
    k: int,
    dim: int,
) -> DataFrame:
    """Hash-partition each group's candidates into slices and run all its queries on every slice."""
    candidates = join_lookup(
        data, candidate_cells, ["cell"], "inner", col("distance") >= col("min_distance")
    )
    sliced_data = candidates.selectExpr(
        "group", "pmod(hash(vec_id), slices) AS slice", "vec_id", "vector"
    )
    replicated_queries = grouped_queries.join(
        candidate_cells.select("group", "slices").distinct(), "group"
    ).selectExpr(
        "group AS query_group",
        "explode(sequence(0, slices - 1)) AS query_slice",
        "vec_id AS query_id",
        "vector AS query",
    )
    by_slice = [
        repartition_by_keys(df, *df.columns[:2]).groupBy(*df.columns[:2])
        for df in (replicated_queries, sliced_data)
    ]
    return (
        by_slice[0]
        .cogroup(by_slice[1])
        .applyInArrow(
            lambda queries, data_slice: _top_k_in_slice(queries, data_slice, k, dim),
            "query_id long, vec_id long, score long",
        )
    )


def _top_k_in_slice(queries: pa.Table, data: pa.Table, k: int, dim: int) -> pa.Table:
    """Find each query's top matches, taking ``k + 1`` in case a self-match has to be dropped."""
    results = [np.zeros((3, 0), np.int64)]
    if len(queries) and len(data):
        data = data.sort_by("vec_id")
        query_ids = queries["query_id"].to_numpy()
        data_ids = data["vec_id"].to_numpy()
        query_matrix = as_matrix(queries["query"], dim)
        data_matrix = as_matrix(data["vector"], dim)
        query_matrix, data_matrix = _cast_to_exact_dtype(query_matrix, data_matrix)
        batch_size = max(1, _SCORES_PER_BATCH // len(data_ids))
        for start in range(0, len(query_matrix), batch_size):
            scores = _as_longs(query_matrix[start : start + batch_size] @ data_matrix.T)
            rows, columns = _top_k_indices(scores, min(k + 1, len(data_ids)))
            results.append(
                np.stack(
                    [query_ids[start + rows], data_ids[columns], scores[rows, columns]]
                )
            )
    query_id, vec_id, score = np.concatenate(results, axis=1)
    top_matches = pa.table({"query_id": query_id, "vec_id": vec_id, "score": score})
    return top_matches.filter(query_id != vec_id)


def _cast_to_exact_dtype(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast both matrices to the fastest dtype that keeps their inner products exact."""
    max_product = (
        np.linalg.norm(left, axis=1).max() * np.linalg.norm(right, axis=1).max()
    )
    dtype = (
        np.float64
        if max_product < 2**52
        else np.int64 if max_product < 2**62 else object
    )
    return left.astype(dtype), right.astype(dtype)


def _as_longs(scores: np.ndarray) -> np.ndarray:
    if scores.dtype == object:
        scores = scores.clip(-(2**63), 2**63 - 1)
    return scores.astype(np.int64)


def _top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``k`` highest scores per row; ties go to the leftmost column."""
    kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
    is_above = scores > kth_score
    is_tied = scores == kth_score
    remaining_slots = k - is_above.sum(axis=1, keepdims=True)
    return np.nonzero(
        is_above
        | (is_tied & (np.cumsum(is_tied, axis=1, dtype=np.int32) <= remaining_slots))
    )
