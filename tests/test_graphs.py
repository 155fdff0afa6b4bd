"""Tests comparing graph and similarity operators with brute-force results."""

import itertools
import math
import random
from fractions import Fraction

import pytest

from pricewatch.operators import similarity
from pricewatch.operators.graphs import connected_components, find_roots
from pricewatch.operators.similarity import find_one_edit_pairs, find_similar_sets
from pricewatch.plans.sellers.identity import similar_seller_assortments
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


def test_connected_components_handles_long_chains_and_large_stars(spark):
    rng = random.Random(1)
    nodes = rng.sample(range(1000), 500)
    chain = nodes[:150]
    star = nodes[150:490]
    ring = nodes[490:]
    edges = [*itertools.pairwise(chain), *itertools.product(star[:1], star)]
    edges += itertools.pairwise(ring + ring)
    expected = [
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
        if node != min(component)
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a int, b int")), expected
    )


def test_finds_roots_at_any_depth(spark):
    parents = [(node, node - 1) for node in range(1, 40)] + [(100, 20), (201, 200)]
    expected = [(node, 0, node) for node in range(1, 40)] + [
        (100, 0, 21),
        (201, 200, 1),
    ]
    assert_same_rows(
        find_roots(spark.createDataFrame(parents, "node int, parent int")), expected
    )


def test_finds_all_one_edit_pairs_without_duplicates(spark):
    words = [
        "".join(w)
        for length in range(1, 5)
        for w in itertools.product("abc", repeat=length)
    ]

    def is_one_edit_apart(shorter, longer):
        if len(shorter) == len(longer):
            return sum(a != b for a, b in zip(shorter, longer, strict=True)) == 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    expected = [
        sorted(pair)
        for pair in itertools.combinations(words, 2)
        if is_one_edit_apart(*pair)
    ]
    actual = find_one_edit_pairs(
        spark.createDataFrame(zip(words), "word string")
    ).collect()
    assert sorted(map(sorted, actual)) == sorted(expected)


def assert_high_recall(actual, expected):
    assert len(actual) == len(set(actual))
    assert set(actual) <= set(expected)
    assert len(expected) - len(actual) <= math.ceil(0.05 * len(expected))


def test_finds_similar_sets_in_skewed_buckets(spark, monkeypatch):
    monkeypatch.setattr(similarity, "_TILE_SIDE", 2)
    rng = random.Random(2)
    sets = {
        set_id: set(rng.sample(range(12), rng.randint(4, 11))) for set_id in range(120)
    }
    sets |= {set_id: set(range(7)) for set_id in range(200, 260)}
    members = [(set_id, item) for set_id, items in sets.items() for item in items]
    pair_overlaps = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in itertools.combinations(
            [set_id for set_id in sets if len(sets[set_id]) >= 5], 2
        )
    ]
    result_df = find_similar_sets(
        spark.createDataFrame(members, "owner int, item int"), Fraction(7, 10), 5
    )
    assert_high_recall(
        collect_sorted_rows(result_df),
        [pair for pair in pair_overlaps if 10 * pair[2] >= 7 * pair[3]],
    )


@pytest.mark.parametrize("data", ["large_sample_dir", "messy_dir"])
def test_similar_assortments_have_high_recall_and_no_false_positives(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    expected = run_sql(data_dir, "FROM {{similar_assortment_pairs}}").fetchall()
    assert len(expected) > 10
    assert_high_recall(
        collect_sorted_rows(similar_seller_assortments(spark, data_dir)), expected
    )
