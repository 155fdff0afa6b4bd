"""Tests for SimHash fingerprints and near-duplicate grouping against a brute-force reference."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from pricewatch.llm.jobs import simhash_groups
from pricewatch.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    near_duplicate_groups,
)
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, split_ascii_words, generate_text
from tests.support import assert_same_rows, collect_sorted_rows


def simhash(text):
    words = split_ascii_words(text)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def connected_components(fingerprints, radius):
    components = {doc_id: {doc_id} for doc_id, _ in fingerprints if doc_id is not None}
    for (id_a, hash_a), (id_b, hash_b) in combinations(fingerprints, 2):
        if (
            id_a in components
            and id_b in components
            and (hash_a ^ hash_b).bit_count() <= radius
        ):
            merged = components[id_a] | components[id_b]
            components.update(dict.fromkeys(merged, merged))
    return {doc_id: min(members) for doc_id, members in components.items()}


def test_fingerprints_and_groups_match_reference(spark, documents, tmp_path):
    variant_rows = [
        (100 + i, f"{generate_text(i % 3, 900)} {generate_text(i, i)}")
        for i in range(30)
    ]
    rows = [*EDGE_CASE_DOCUMENTS, (20, "ONE"), (21, "two Words"), *variant_rows]
    documents(rows).write.parquet(str(tmp_path / "documents.parquet"))
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    component_ids = connected_components(fingerprints, 2)
    assert component_ids[103] == 100
    expected = [
        (doc_id, f"{value:016x}", component_ids.get(doc_id))
        for doc_id, value in fingerprints
    ]
    assert_same_rows(simhash_groups(spark, str(tmp_path)), expected)


@pytest.mark.parametrize(
    ("radius", "cell_rows"), [(2, 8192), (2, 100), (3, 300), (0, 100)]
)
def test_grouping_matches_brute_force_for_chains_and_skewed_cells(
    spark, radius, cell_rows
):
    rng, hashes = random.Random(7), []
    for _ in range(20):
        hashes.append(rng.getrandbits(64))
        for _ in range(20):
            flipped_bits = rng.sample(range(64), rng.randint(0, 4))
            hashes.append(hashes[-1] ^ sum(1 << bit for bit in flipped_bits))
    hashes += [
        hashes[0] ^ sum(1 << bit for bit in rng.sample(range(40), 4))
        for _ in range(600)
    ]
    rng.shuffle(hashes)
    signed_rows = [
        (doc_id, value - (value >> 63 << 64)) for doc_id, value in enumerate(hashes)
    ]
    fingerprints_df = spark.createDataFrame(
        signed_rows, "doc_id long, fingerprint long"
    )
    actual_df = group_fingerprints(fingerprints_df, radius, cell_rows)
    expected = connected_components(list(enumerate(hashes)), radius)
    assert dict(collect_sorted_rows(actual_df, "doc_id", "component_id")) == expected


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(
    odd_documents, documents
):
    deduplicated_df = drop_near_duplicates(odd_documents)
    assert deduplicated_df.columns == odd_documents.columns
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        None,
        -9,
        1,
        4,
        5,
        6,
        11,
        2**62,
    ]
    assert drop_near_duplicates(documents([])).collect() == []


def texts_with_duplicate_ids():
    """Return (originals, duplicates) rows in which different texts share a ``doc_id``.

    ID 5 has a near-duplicate of document 1 and two original texts; ID 6 has two exact duplicates.
    """
    original = generate_text(1, 900)
    variants = (f"{original} {generate_text(i, 5)}" for i in range(100))
    near_duplicate = next(
        text
        for text in variants
        if (simhash(text) ^ simhash(original)).bit_count() in (1, 2)
    )
    originals = [(1, original), (5, generate_text(2)), (5, generate_text(3))]
    return originals, [
        (5, near_duplicate),
        (5, generate_text(3)),
        (6, original),
        (6, generate_text(2)),
    ]


def test_duplicate_ids_do_not_merge_groups(documents):
    originals, duplicates = texts_with_duplicate_ids()
    groups_df = near_duplicate_groups(documents(duplicates + originals))
    expected = [(1, 1), (5, 1), (5, 5), (5, 5), (5, 5), (6, 1), (6, 5)]
    assert collect_sorted_rows(groups_df, "doc_id", "component_id") == expected


def test_deduplication_keeps_every_group_despite_duplicate_ids(documents):
    originals, duplicates = texts_with_duplicate_ids()
    deduplicated_df = drop_near_duplicates(documents(duplicates + originals))
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sorted(originals)
