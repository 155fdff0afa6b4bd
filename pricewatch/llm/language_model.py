"""Text scoring with an n-gram model of the whole corpus.

The model keeps every n-gram, so it grows with the corpus and does not fit on a single machine. Its
counts are therefore sharded and looked up in batches, as in Brants et al. (2007):

1. Texts are tokenised into blocks of a few megabytes.
2. Each block hash-partitions its distinct n-grams across the shards, along with their counts in the
   block's training texts. A frequent n-gram is still a single entry, so it causes no skew.
3. Each shard sums the counts and returns the totals to each block in request order.
4. Each block uses the responses to build the reachable part of the backoff automaton, and scores
   its texts with it.

N-grams are identified by 63-bit hashes.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id

from pricewatch.functions.nulls import is_true
from pricewatch.llm.backoff_automaton import (
    BackoffAutomaton,
    NGrams,
    Smoothing,
    factorize_hashes,
)
from pricewatch.llm.batches import (
    sizes_to_offsets,
    configure_allocator,
    slice_texts_by_bytes,
    utf8,
)
from pricewatch.llm.packing import (
    pack_hashes,
    pack_numbers,
    unpack_hashes,
    unpack_numbers,
)
from pricewatch.llm.words import split_words
from pricewatch.operators.evaluation import repartition_by_keys
from pricewatch.storage.scratch import materialize

ORDER = 3
SMOOTHING = Smoothing()
BLOCK_BYTES = 6 << 20
SHARD_TOKENS = 1 << 20
WAVES = 2

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BLOCKS_SCHEMA = (
    "doc_ids array<long>, trains array<boolean>, lengths array<long>, tokens binary,"
    " token_hashes binary, n_tokens long, train_tokens long"
)
_REQUESTS_SCHEMA = (
    "block long, shard long, key_steps binary, key_bytes binary, counts binary"
)
_RESPONSES = "block long, shard long, counts binary, vocabulary long"
_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,"
    " base_score double, score double"
)


def score_texts(
    docs: DataFrame,
    trains: Column,
    order: int = ORDER,
    smoothing: Smoothing = SMOOTHING,
    block_bytes: int = BLOCK_BYTES,
    shard_tokens: int = SHARD_TOKENS,
    waves: int = WAVES,
) -> DataFrame:
    """Score every row's ``text`` with a model trained on the rows where ``trains`` is true.

    Text is split on ASCII whitespace, A to Z are lowercased, and one end token is appended; a null
    or blank text has only the end token. Each output row has ``doc_id``, a ``held_out`` flag,
    ``n_tokens``, ``n_known`` (tokens seen in training), the corpus-wide ``train_tokens``,
    ``base_score`` (unigram log10 probability) and ``score`` (full-model log10 probability).
    Duplicate rows are counted and scored once per occurrence, and null ids are preserved. Without
    training rows, every token is unknown and both scores are 0.

    ``block_bytes`` and ``shard_tokens`` bound task memory. Lookups are split into ``waves``, so
    only a fraction of the requests is on disk at a time. None of these settings affects the result.
    """
    texts = docs.select(
        col("doc_id").cast("long"),
        utf8("text").alias("text"),
        is_true(trains).alias("trains"),
    )
    packed = texts.mapInArrow(
        partial(_make_blocks, block_bytes=block_bytes), _BLOCKS_SCHEMA
    )
    blocks = materialize(packed.withColumn("block", monotonically_increasing_id()))
    n_tokens, train_tokens = blocks.agg(
        F.sum("n_tokens"), F.sum("train_tokens")
    ).first()
    shards = waves * math.ceil((n_tokens or 1) / shard_tokens / waves)

    def fetch_responses(wave: int) -> DataFrame:
        request_fn = partial(
            _make_requests, order=order, shards=shards, wave=wave, waves=waves
        )
        by_shard = repartition_by_keys(
            blocks.mapInArrow(request_fn, _REQUESTS_SCHEMA), "shard"
        ).groupBy("shard")
        return _materialize_and_free_shuffle(
            by_shard.applyInArrow(_lookup_counts, _RESPONSES)
        )

    responses = reduce(DataFrame.union, map(fetch_responses, range(waves)))
    vocab_size = responses.agg(F.sum("vocabulary")).first()[0]

    def score_group(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        return _score_block(
            block, block_responses, order, smoothing, train_tokens, vocab_size
        )

    by_block = [
        repartition_by_keys(df, "block").groupBy("block") for df in (blocks, responses)
    ]
    return by_block[0].cogroup(by_block[1]).applyInArrow(score_group, _SCORES_SCHEMA)


def _materialize_and_free_shuffle(df: DataFrame) -> DataFrame:
    """Materialise ``df`` and have Spark delete its shuffle files as soon as it is stored."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, True)
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def _make_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    configure_allocator()
    for batch in batches:
        for rows in slice_texts_by_bytes(batch["text"], block_bytes):
            docs = batch[rows]
            texts = docs["text"].to_pylist()
            words = split_words(list(map(bytes.lower, texts)), mark_ends=True)
            # Assign the smallest ids to the most frequent words for better compression.
            by_frequency = np.argsort(-np.bincount(words.ids))
            tokens = np.argsort(by_frequency)[words.ids]
            lengths = np.diff(words.offsets).astype(np.int64)
            as_one_row = partial(pa.ListArray.from_arrays, [0, len(texts)])
            yield pa.record_batch(
                {
                    "doc_ids": as_one_row(docs["doc_id"]),
                    "trains": as_one_row(docs["trains"]),
                    "lengths": as_one_row(lengths),
                    "tokens": pack_numbers(tokens, np.array([0, len(tokens)])),
                    "token_hashes": [words.hashes()[by_frequency].tobytes()],
                    "n_tokens": [lengths.sum()],
                    "train_tokens": [lengths[docs["trains"].to_pylist()].sum()],
                }
            )


def _make_requests(
    batches: Iterator[pa.RecordBatch], order: int, shards: int, wave: int, waves: int
) -> Iterator[pa.RecordBatch]:
    """Slice each block's sorted keys into requests. Shards and waves are contiguous hash ranges."""
    half_width = 2**63 // shards + 1
    low, high = (
        2 * half_width * (shards * boundary // waves) for boundary in (wave, wave + 1)
    )
    for block in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        is_train = np.repeat(
            _list_column_to_numpy(block, "trains"),
            _list_column_to_numpy(block, "lengths"),
        )
        keys, counts = _unpack_ngrams(block, order).count(is_train, low, high - 1)
        shard_ids = (keys // np.uint64(half_width)).view(np.int64) >> 1
        offsets = np.append(np.flatnonzero(np.diff(shard_ids, prepend=-1)), len(keys))
        key_steps, key_bytes = pack_hashes(keys, offsets)
        yield pa.record_batch(
            {
                "block": pa.repeat(block["block"][0], len(key_steps)),
                "shard": shard_ids[offsets[:-1]],
                "key_steps": key_steps,
                "key_bytes": key_bytes,
                "counts": pack_numbers(counts, offsets),
            }
        )


def _lookup_counts(requests: pa.Table) -> pa.Table:
    """Return total counts per request. The first response also has the shard's vocabulary size."""
    configure_allocator()
    requested_keys, offsets = unpack_hashes(
        requests["key_steps"], requests["key_bytes"]
    )
    keys, key_indices = factorize_hashes(requested_keys)
    totals = np.bincount(key_indices, unpack_numbers(requests["counts"])).astype(
        np.int64
    )
    vocab_sizes = np.zeros(len(requests), np.int64)
    vocab_sizes[0] = np.count_nonzero(keys & (totals > 0))
    responses = requests.select(["block", "shard"])
    responses = responses.append_column(
        "counts", pack_numbers(totals.take(key_indices), offsets)
    )
    return responses.append_column("vocabulary", [vocab_sizes])


def _score_block(
    block: pa.Table,
    responses: pa.Table,
    order: int,
    smoothing: Smoothing,
    train_tokens: int,
    vocab_size: int,
) -> pa.Table:
    counts = unpack_numbers(responses.sort_by("shard")["counts"])
    denominator = train_tokens + vocab_size + 1
    automaton = BackoffAutomaton(
        _unpack_ngrams(block, order), counts, denominator, smoothing
    )
    lengths = _list_column_to_numpy(block, "lengths")
    unigram_ids = automaton.ending[0]
    sum_per_text = partial(np.add.reduceat, indices=sizes_to_offsets(lengths)[:-1])
    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "held_out": ~_list_column_to_numpy(block, "trains"),
            "n_tokens": lengths,
            "n_known": sum_per_text(counts[unigram_ids] > 0, dtype=np.int64),
            "train_tokens": np.full(len(lengths), train_tokens),
            "base_score": sum_per_text(automaton.weight[unigram_ids]),
            "score": sum_per_text(automaton.traverse()),
        }
    )


def _unpack_ngrams(block: pa.Table | pa.RecordBatch, order: int) -> NGrams:
    configure_allocator()
    token_hashes = np.frombuffer(block["token_hashes"][0].as_py(), np.uint64)
    return NGrams(unpack_numbers(block["tokens"]), token_hashes, order)


def _list_column_to_numpy(block: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    return block[name][0].values.to_numpy(zero_copy_only=False)
