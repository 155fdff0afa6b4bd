"""Tests for detecting and removing benchmark contamination."""

import random
import re

import pytest

from pricewatch.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, generate_text
from tests.support import assert_same_rows, collect_sorted_rows

BENCHMARK_ITEMS = [
    (i, generate_text(f"item{i}", length))
    for i, length in enumerate([5, 9, 14, 14, 30, 60, 200] * 3)
]
EDGE_CASE_ITEMS = [
    (50, None),
    (51, ""),
    (52, "One"),
    (None, generate_text(6, 20)),
    BENCHMARK_ITEMS[2],
]


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def compute_expected_matches(docs, items):
    shingles_by_item = {item: shingles(item[1]) for item in items}
    for doc_id, text in docs:
        doc_shingles = shingles(text)
        for (item_id, _), item_shingles in shingles_by_item.items():
            overlap = len(item_shingles & doc_shingles)
            if item_shingles and 5 * overlap >= 4 * len(item_shingles):
                yield doc_id, item_id, overlap, len(item_shingles), overlap / len(
                    item_shingles
                )


def make_contaminated_documents():
    """Yield documents of varying length that quote 70-100% of an item with altered case and punctuation."""
    rng = random.Random(1)
    for i in range(200):
        words = rng.choice(BENCHMARK_ITEMS)[1].split()
        quote = ", ".join(words[: round(len(words) * rng.uniform(0.7, 1.05))]).upper()
        yield 100 + i, f"{generate_text(i, rng.choice([0, 30, 3000]))} “{quote}” {generate_text(-i, 10)}"


@pytest.mark.parametrize("index_bytes", [1 << 20, 2500])
def test_find_contamination_matches_brute_force(spark, documents, index_bytes):
    docs = [*EDGE_CASE_DOCUMENTS, *make_contaminated_documents()]
    items = BENCHMARK_ITEMS + EDGE_CASE_ITEMS
    actual_df = find_contamination(
        documents(docs), make_benchmark_df(spark, items), index_bytes=index_bytes
    )
    expected = list(compute_expected_matches(docs, items))
    assert 100 < len(expected) < 190
    assert any(row[-1] == 0.8 for row in expected)
    assert_same_rows(actual_df, expected)


def test_drops_long_document_ending_with_benchmark_item(spark, documents):
    docs_df = documents(
        [
            *EDGE_CASE_DOCUMENTS,
            (None, f"{generate_text(1, 100_000)} {BENCHMARK_ITEMS[0][1]}"),
        ]
    )
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark, BENCHMARK_ITEMS))
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_rows(clean_df, "doc_id") == collect_sorted_rows(
        documents(EDGE_CASE_DOCUMENTS), "doc_id"
    )


def test_empty_inputs_return_no_matches(spark, documents, odd_documents):
    assert (
        find_contamination(odd_documents, make_benchmark_df(spark, [])).collect() == []
    )
    assert (
        find_contamination(
            documents([]), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    assert (
        find_contamination(
            documents([(1, None)]), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
