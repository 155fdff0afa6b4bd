"""Tests for the array helpers shared by the corpus operators."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from pricewatch.llm.backoff_automaton import factorize_hashes
from pricewatch.llm.batches import sizes_to_offsets, slice_by_size
from pricewatch.llm.packing import (
    pack_hashes,
    pack_numbers,
    unpack_hashes,
    unpack_numbers,
)
from pricewatch.llm.words import split_words

NO_DEADLINE_SETTINGS = settings(deadline=None, database=None)


def sorted_runs_strategy(max_value):
    return st.lists(
        st.lists(st.integers(0, max_value), min_size=1).map(sorted), min_size=1
    )


@NO_DEADLINE_SETTINGS
@given(sorted_runs_strategy(2**63 - 1))
def test_pack_numbers_round_trips_each_run(runs):
    packed = pack_numbers(
        np.array(sum(runs, [])), sizes_to_offsets(list(map(len, runs)))
    )
    assert [
        unpack_numbers(packed[i : i + 1]).tolist() for i in range(len(packed))
    ] == runs


@NO_DEADLINE_SETTINGS
@given(sorted_runs_strategy(2**64 - 1))
def test_pack_hashes_round_trips_values_and_offsets(runs):
    original = np.array(sum(runs, []), np.uint64), sizes_to_offsets(
        list(map(len, runs))
    )
    assert all(map(np.array_equal, unpack_hashes(*pack_hashes(*original)), original))


@NO_DEADLINE_SETTINGS
@given(st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1)))
def test_factorize_hashes_matches_numpy_even_if_only_low_bits_differ(values):
    hashes = np.array(values, np.uint64)
    assert all(
        map(
            np.array_equal,
            factorize_hashes(hashes),
            np.unique(hashes, return_inverse=True),
        )
    )


@NO_DEADLINE_SETTINGS
@given(
    st.lists(st.lists(st.sampled_from(b"ab \t\n\x0b\x0c\r\x1c\x85\xa0\0")).map(bytes))
)
def test_split_words_splits_on_ascii_whitespace_only(texts):
    for end_marker in ([], [b""]):
        words = split_words(texts, mark_ends=bool(end_marker))
        actual = list(zip(words.owners(), words.vocabulary.take(words.ids).to_pylist()))
        assert actual == [
            (i, word)
            for i, text in enumerate(texts)
            for word in text.split() + end_marker
        ]


def test_slice_by_size_does_not_split_oversized_rows():
    assert list(slice_by_size(np.array([4, 0, 5, 30, 1, 0]), 10)) == [
        slice(0, 4),
        slice(4, 5),
        slice(5, 6),
    ]
    assert list(slice_by_size(np.array([], int), 10)) == []
