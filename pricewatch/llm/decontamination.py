"""Benchmark contamination detection using size-partitioned MinHash containment search.

A document contains an item if it includes a given fraction of the item's distinct word shingles.
Jaccard similarity cannot detect this because it decreases as the document grows. Instead, each
item's bottom-k MinHash sketch is matched against the document's shingle hashes.

As in LSH Ensemble (Zhu et al. 2016), the index is partitioned by set size and each partition is
tuned to its upper bound: its sketches are slightly longer than the number of shingles that may be
missing for its largest item. A contained item therefore always gets enough sketch hits, regardless
of document length. Candidates are then verified against the actual words.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, length, lit, pmod, xxhash64

from pricewatch.llm.batches import map_texts, sizes_to_offsets, utf8
from pricewatch.llm.words import fold_texts, split_words

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
INDEX_BYTES = 16 << 20

_SPARE_HASHES = 3
_SLOTS_PER_HASH = 16
_MATCHES_SCHEMA = (
    "array<struct<item_id: long, shared_shingles: long, item_shingles: long>>"
)
_MATCH_TYPE = pa.struct(
    dict.fromkeys(["item_id", "shared_shingles", "item_shingles"], pa.int64())
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) that it contains.

    The columns are ``doc_id``, ``item_id``, ``shared_shingles``, ``item_shingles`` and their ratio,
    ``containment``. Words are case-insensitive runs of letters and digits. A document or item whose
    text is null or shorter than one shingle never matches. Items are deduplicated, duplicate
    documents produce duplicate rows, and null ids are preserved.

    The corpus is not shuffled. Each index sent to the tasks covers at most roughly ``index_bytes``
    of items; a larger benchmark is split across several indexes, each requiring a corpus scan.
    """
    match_columns = _iter_match_columns(
        benchmark, shingle_words, min_containment, index_bytes
    )
    match_dfs = [docs.select("doc_id", inline(matches)) for matches in match_columns]
    containment = col("shared_shingles") / col("item_shingles")
    return reduce(DataFrame.union, match_dfs).withColumn("containment", containment)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Drop rows whose ``text`` contains an item, keeping all columns. ``docs`` is not shuffled."""
    for matches in _iter_match_columns(
        benchmark, shingle_words, min_containment, index_bytes
    ):
        docs = docs.filter(F.size(matches) == 0)
    return docs


def _iter_match_columns(
    benchmark: DataFrame, shingle_words: int, min_containment: float, index_bytes: int
) -> Iterator[Column]:
    """Yield one column per index, listing the indexed items that ``text`` contains."""
    items = benchmark.select("item_id", utf8("text").alias("text")).distinct()
    n_indexes = math.ceil(
        (items.agg(F.sum(length("text"))).first()[0] or 1) / index_bytes
    )
    for index_id in range(n_indexes):
        shard = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_indexes)) == index_id
        )
        index = ContainmentIndex(shard.collect(), shingle_words, min_containment)
        yield map_texts("text", index.search, _MATCHES_SCHEMA)


class ContainmentIndex:
    """Index of item sketches, partitioned so that set sizes are within a factor of two."""

    def __init__(
        self, items: Sequence[Row], shingle_words: int, min_containment: float
    ) -> None:
        self.shingle_words = shingle_words
        self.min_containment = min_containment
        self.item_ids = [item_id for item_id, _ in items]
        self.texts = fold_texts([bytes(text) for _, text in items])
        hashes, item_indices = split_words(self.texts).shingles(shingle_words)
        starts = np.searchsorted(item_indices, np.arange(1, len(items)))
        by_size: dict[int, dict[int, np.ndarray]] = {}
        for item_idx, shingles in enumerate(map(np.unique, np.split(hashes, starts))):
            if len(shingles):
                by_size.setdefault(len(shingles).bit_length(), {})[item_idx] = shingles
        self.partitions = [
            _Partition(members, min_containment) for members in by_size.values()
        ]

    def search(self, texts: list[bytes]) -> pa.Array:
        """Return the items that each text contains."""
        texts = fold_texts(texts)
        hashes, text_ids = split_words(texts).shingles(self.shingle_words)
        candidates = [[] for _ in texts]
        for partition in self.partitions:
            for text_id, item_indices in partition.candidates(hashes, text_ids):
                candidates[text_id] += item_indices
        return pa.array(
            list(map(self._verified, texts, candidates)), pa.list_(_MATCH_TYPE)
        )

    def _verified(self, text: bytes, candidates: list[int]) -> list[tuple]:
        doc_shingles = self._shingles(text) if candidates else set()
        matches = []
        for item_idx in candidates:
            item_shingles = self._shingles(self.texts[item_idx])
            n_shared = len(item_shingles & doc_shingles)
            if n_shared >= _min_shared_shingles(
                len(item_shingles), self.min_containment
            ):
                matches.append((self.item_ids[item_idx], n_shared, len(item_shingles)))
        return matches

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.split()
        return set(
            zip(*(words[start:] for start in range(self.shingle_words)), strict=False)
        )


class _Partition:
    """An inverted index from sketch hashes to the items of one size class."""

    def __init__(self, members: dict[int, np.ndarray], min_containment: float) -> None:
        sizes = np.array([len(shingles) for shingles in members.values()])
        min_shared = np.array(
            [_min_shared_shingles(size, min_containment) for size in sizes]
        )
        sketch_length = (sizes - min_shared).max() + _SPARE_HASHES
        lengths = np.minimum(sizes, sketch_length)
        hashes = np.concatenate(
            [shingles[:sketch_length] for shingles in members.values()]
        )
        order = np.argsort(hashes)
        self.items = np.array(list(members))
        self.min_hits = lengths - (sizes - min_shared)
        self.min_document_size = min_shared.min()
        self.postings = np.repeat(np.arange(len(sizes)), lengths)[order]
        self.hashes, counts = np.unique(hashes, return_counts=True)
        self.offsets = sizes_to_offsets(counts)
        # Prefilter that rejects most of a document's shingles with a single lookup.
        self.occupied = np.zeros(
            1 << (_SLOTS_PER_HASH * len(self.hashes)).bit_length(), bool
        )
        self.occupied[self._slots(self.hashes)] = True

    def candidates(
        self, hashes: np.ndarray, text_ids: np.ndarray
    ) -> Iterator[tuple[int, list[int]]]:
        """Yield each text's batch index with the items that have enough sketch hits in it."""
        large_enough = np.bincount(text_ids) >= self.min_document_size
        probes = np.flatnonzero(self.occupied[self._slots(hashes)])
        probes = probes[
            (hashes[probes] <= self.hashes[-1]) & large_enough[text_ids[probes]]
        ]
        entries = np.searchsorted(self.hashes, hashes[probes])
        is_hit = self.hashes[entries] == hashes[probes]
        hit_ids, starts = np.unique(text_ids[probes[is_hit]], return_index=True)
        for text_id, matched in zip(
            hit_ids, np.split(entries[is_hit], starts[1:]), strict=False
        ):
            postings = [
                self.postings[self.offsets[i] : self.offsets[i + 1]]
                for i in set(matched)
            ]
            members, hit_counts = np.unique(
                np.concatenate(postings), return_counts=True
            )
            yield text_id, self.items[
                members[hit_counts >= self.min_hits[members]]
            ].tolist()

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self.occupied) - 1)


def _min_shared_shingles(size: int, min_containment: float) -> int:
    """Return how many of ``size`` shingles must match, allowing for floating-point error."""
    return max(1, math.ceil(round(size * min_containment, 9)))
