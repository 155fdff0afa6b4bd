"""Near-duplicate detection using SimHash fingerprints (Charikar 2002).

Fingerprints are deduplicated first, so any number of exact duplicates collapses to one row. Exact
Hamming distances between distinct fingerprints are computed in tiles using XOR and popcount.
Fingerprints are sorted by popcount before tiling, and tile pairs whose popcounts differ by more
than the radius are skipped, since flipping a bit changes the popcount by one.

Tiling alone would still compare a constant fraction of all pairs. However, fingerprints within
radius r agree on at least one of r + 1 bit bands, so only those with a band that hashes to the same
bucket (the ``cell`` column) are compared. No matching pair is missed. At radius 2, the cost is
linear in corpus size up to about ten billion distinct fingerprints; beyond that, each band value
exceeds the capacity of one bucket.
"""

import math
from collections.abc import Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from pricewatch.functions.nulls import all_not_null
from pricewatch.llm.batches import map_texts, struct_array
from pricewatch.operators.evaluation import repartition_by_keys
from pricewatch.operators.graphs import connected_components
from pricewatch.operators.joins import (
    join_lookup,
    join_lookup_salted,
    broadcast_if_small,
)
from pricewatch.storage.scratch import materialize

SHINGLE_WORDS = 3
RADIUS = 2
CELL_ROWS = 8192

_SEED = 42
_TILE_ROWS = 256
# Each graph node is a distinct fingerprint. Nodes are ordered by their minimum doc_id.
_NODE_SCHEMA = "struct<doc_id: long, fingerprint: long>"
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a text as a signed long.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64
    hashes of more than half of the shingles, including duplicates. Text shorter than a shingle is
    treated as a single shingle. Returns 0 for null or blank text.
    """

    def hash_batch(texts: list[bytes]) -> pa.Array:
        packed = b"".join(_simhash(text, shingle_words) for text in texts)
        return pa.array(np.frombuffer(packed, "<i8"))

    return map_texts(text, hash_batch, "long")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints within Hamming distance ``radius`` are connected, and ``component_id`` is the
    minimum ID in the connected component. Null and blank texts are grouped like any others.
    Duplicate input rows produce duplicate output rows, and a shared ID alone does not connect
    rows. Rows with a null ID are not grouped and get a null ``component_id``.
    """
    return group_fingerprints(_materialize_fingerprints(docs, shingle_words), radius)


def group_fingerprints(
    fingerprints_df: DataFrame, radius: int = RADIUS, bucket_size: int = CELL_ROWS
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame of ``doc_id`` and ``fingerprint``.

    Each task compares about ``bucket_size`` fingerprints with as many others, regardless of skew.
    """
    component_id = when(all_not_null("doc_id"), col("root.doc_id")).alias(
        "component_id"
    )
    return _with_roots(fingerprints_df, radius, bucket_size).select(
        "doc_id", "fingerprint", component_id
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep the document with the minimum ID in each near-duplicate group, preserving all columns.

    If several rows in a group have that ID, an arbitrary one is kept. Rows that share an ID but
    belong to different groups are deduplicated independently. Rows with a null ID are always kept.
    """
    fingerprints_df = _materialize_fingerprints(
        docs.filter(all_not_null("doc_id")), shingle_words
    )
    is_root = expr("doc_id = root.doc_id AND fingerprint = root.fingerprint")
    with_roots_df = _with_roots(fingerprints_df, radius, CELL_ROWS)
    id_stats_df = with_roots_df.groupBy("doc_id").agg(
        bool_or(is_root).alias("first"), count("*").alias("n")
    )
    duplicates_df = broadcast_if_small(
        materialize(id_stats_df.filter("NOT first OR n > 1"))
    )
    unique_df = join_lookup(docs, duplicates_df, ["doc_id"], "left_anti")
    ambiguous_ids_df = duplicates_df.filter("first")
    if ambiguous_ids_df.isEmpty():
        return unique_df
    # doc_id is not unique for these rows, so recompute fingerprints to form a composite join key.
    keys = ["doc_id", "fingerprint"]
    candidates_df = join_lookup(docs, ambiguous_ids_df, ["doc_id"], "left_semi").select(
        "doc_id",
        fingerprint("text", shingle_words).alias(keys[1]),
        struct("*").alias("row"),
    )
    canonical_df = join_lookup(
        candidates_df,
        with_roots_df.filter(is_root).select(keys).distinct(),
        keys,
        "left_semi",
    )
    return unique_df.union(canonical_df.dropDuplicates(keys).select("row.*"))


def _materialize_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprints_df = docs.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    return materialize(fingerprints_df)


def _with_roots(fingerprints_df: DataFrame, radius: int, bucket_size: int) -> DataFrame:
    """Add a ``root`` column holding the minimum node of each fingerprint's connected component."""
    grouped = fingerprints_df.filter(all_not_null("doc_id")).groupBy("fingerprint")
    distinct_df = materialize(
        grouped.agg(expr("bigint(min(doc_id)) doc_id"), expr("count(*) n"))
    )
    roots_df = connected_components(_build_edges(distinct_df, radius, bucket_size))
    nodes_df = distinct_df.withColumn("node", struct("doc_id", "fingerprint"))
    root = coalesce("root", "node").alias("root")
    root_lookup_df = nodes_df.join(roots_df, "node", "left").select(
        "fingerprint", "n", root
    )
    return join_lookup_salted(
        fingerprints_df, root_lookup_df, ["fingerprint"], "n"
    ).drop("n")


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = [words[start:] for start in range(min(shingle_words, len(words)))]
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    # A histogram for each of the eight byte positions is much cheaper than unpacking every bit.
    bins = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    bit_counts = (
        np.bincount(bins.ravel(), minlength=2048).reshape(8, 256) @ _BITS_OF_BYTE
    )
    return np.packbits(
        2 * bit_counts.ravel() > len(hashes), bitorder="little"
    ).tobytes()


def _build_edges(distinct_df: DataFrame, radius: int, bucket_size: int) -> DataFrame:
    """Build edges that give the same connected components as all pairs within ``radius``."""
    # Buckets are half full on average, so only a real cluster of fingerprints causes an overflow.
    n_buckets = max(1, math.ceil(2 * distinct_df.count() / bucket_size))
    band_buckets = [
        pmod(xxhash64(col("fingerprint").bitwiseAND(mask)), lit(n_buckets))
        + band * n_buckets
        for band, mask in enumerate(_band_masks(radius + 1))
    ]
    bucketed_df = distinct_df.withColumn("cell", explode(array(*band_buckets)))
    block_counts_df = bucketed_df.groupBy("cell").agg(
        ceil(count("*") / bucket_size).alias("parts")
    )
    skewed_buckets_df = broadcast_if_small(
        materialize(block_counts_df.filter("parts > 1"))
    )
    # Split skewed buckets into blocks and compare each pair of blocks in a separate task.
    with_counts_df = join_lookup(bucketed_df, skewed_buckets_df, ["cell"]).fillna(
        {"parts": 1}
    )
    block_pairs_df = with_counts_df.selectExpr(
        "*",
        "pmod(hash(fingerprint), parts) AS part",
        "explode(sequence(0, parts - 1)) AS other",
    ).selectExpr(
        "cell",
        "least(part, other) * parts + greatest(part, other) AS meeting",
        "part <= other AS on_left",
        "part >= other AS on_right",
        "doc_id",
        "fingerprint",
    )

    def compare_blocks(block_pair: pa.Table) -> pa.Table:
        return _build_spanning_edges(block_pair, radius)

    grouped = repartition_by_keys(block_pairs_df, "cell", "meeting").groupBy(
        "cell", "meeting"
    )
    return grouped.applyInArrow(
        compare_blocks, f"node {_NODE_SCHEMA}, other {_NODE_SCHEMA}"
    )


def _band_masks(n_bands: int) -> list[int]:
    boundaries = [64 * band // n_bands for band in range(n_bands + 1)]
    masks = [(1 << high) - (1 << low) for low, high in pairwise(boundaries)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_spanning_edges(block_pair: pa.Table, radius: int) -> pa.Table:
    """Connect each node to its local component root, returning fewer edges than input rows."""
    hashes = block_pair["fingerprint"].to_numpy()
    nodes = struct_array(doc_id=block_pair["doc_id"].to_numpy(), fingerprint=hashes)
    left, right = (
        np.flatnonzero(block_pair[side].to_numpy()) for side in ("on_left", "on_right")
    )
    roots = np.arange(len(nodes))
    for pairs in _find_pairs_within_radius(hashes.view(np.uint64), left, right, radius):
        roots = _union_pairs(roots, *pairs)
    is_non_root = roots != np.arange(len(nodes))
    return pa.table(
        {"node": nodes.filter(is_non_root), "other": nodes.take(roots[is_non_root])}
    )


def _find_pairs_within_radius(
    hashes: np.ndarray, left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``left`` and ``right`` index pairs within Hamming distance ``radius``, tile by tile."""
    popcounts = np.bitwise_count(hashes).astype(int)
    is_self_join = np.array_equal(left, right)
    right_tiles = _split_into_tiles(right, popcounts)
    for i, left_tile in enumerate(_split_into_tiles(left, popcounts)):
        for right_tile in right_tiles[i if is_self_join else 0 :]:
            gap = max(
                popcounts[right_tile[0]] - popcounts[left_tile[-1]],
                popcounts[left_tile[0]] - popcounts[right_tile[-1]],
            )
            if gap > radius:
                continue
            matches = np.flatnonzero(
                np.bitwise_count(hashes[left_tile, None] ^ hashes[right_tile]) <= radius
            )
            yield left_tile[matches // len(right_tile)], right_tile[
                matches % len(right_tile)
            ]


def _split_into_tiles(indices: np.ndarray, popcounts: np.ndarray) -> list[np.ndarray]:
    ordered = indices[np.argsort(popcounts[indices])]
    return [
        ordered[start : start + _TILE_ROWS]
        for start in range(0, len(ordered), _TILE_ROWS)
    ]


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the given index pairs with vectorized union-find and return the root of every row."""
    while (roots[left] != roots[right]).any():
        pair_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*pair_roots), np.minimum(*pair_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
