"""Tests for task-local suffix sorting and word hashing, with Python's built-in sort as the reference."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from loadwarden.llm.suffixes import (
    DIFFERENCE_COVER,
    PERIOD,
    BlockwiseSorter,
    build_suffix_array,
)
from loadwarden.llm.words import NOT_SPACE, find_word_bounds, hash_words
from tests.llm.plain import deterministic_settings

REPEATED_CHUNKS_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from([b"a", b"ab", b"\0", b"\xff\0", b"abcdefg"]),
        st.integers(1, 150),
    )
)


def test_difference_cover_generates_every_residue():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@deterministic_settings
@given(st.lists(st.integers(-2, 2), max_size=60), st.none() | st.integers(1, 9))
def test_prefix_doubling_ranks_suffixes_to_any_depth(symbols, depth):
    suffixes = [symbols[start:][:depth] for start in range(len(symbols))]
    suffix_array, ranks = build_suffix_array(np.array(symbols, int), depth)
    assert [suffixes[start] for start in suffix_array] == sorted(suffixes)
    assert ranks.tolist() == [sorted(suffixes).index(suffix) for suffix in suffixes]


@deterministic_settings
@given(REPEATED_CHUNKS_STRATEGY, st.integers(4, 200), st.integers(1, 3))
def test_buckets_concatenate_to_suffix_array_despite_long_common_prefixes(
    chunks, max_bucket_size, step
):
    text = b"".join(chunk * repeats for chunk, repeats in chunks[:6]) + b"a"
    positions = np.arange(0, len(text), step)
    buckets = list(
        BlockwiseSorter(np.frombuffer(text, np.uint8)).buckets(
            positions, max_bucket_size
        )
    )
    assert max(map(len, buckets)) <= max_bucket_size
    assert np.concatenate(buckets).tolist() == sorted(
        positions, key=lambda start: text[start:]
    )


@deterministic_settings
@given(st.lists(st.text("ab\0é", min_size=1, max_size=30), min_size=1))
def test_word_hashes_are_consistent_and_do_not_collide(words):
    data = np.frombuffer(" \t".join(words).encode(), np.uint8)
    hashes = hash_words(data, *find_word_bounds(data, NOT_SPACE)).tolist()
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )
