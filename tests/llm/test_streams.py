"""Tests for token n-gram counts on synthetic pages against a brute-force sliding-window reference."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from loadwarden.llm.markup import Block
from loadwarden.llm.streams import TokenStream
from tests.llm import plain

BLOCKS = st.tuples(
    st.integers(1, 2), st.lists(st.sampled_from("ab"), min_size=1, max_size=6)
)


def make_token_stream(pages, width: int) -> TokenStream:
    texts = ["\n".join(" ".join(words) for _, words in page).encode() for page in pages]
    blocks = [
        np.array([Block(0, path, 0) for path, _ in page], np.int32).tobytes()
        for page in pages
    ]
    return TokenStream(pa.table({"text": texts, "blocks": blocks}), width)


def get_token_windows(page, width: int) -> list[tuple]:
    tokens = [token for path, words in page for token in (path, *words)]
    return list(zip(*(tokens[start:] for start in range(width))))


@plain.deterministic_settings
@given(
    st.lists(st.lists(BLOCKS, max_size=4), min_size=1, max_size=6), st.integers(1, 5)
)
def test_page_counts_per_ngram_and_per_block_match_reference(pages, width):
    expected_page_counts = Counter(
        window for page in pages for window in set(get_token_windows(page, width))
    )
    expected_per_block = []
    for page in pages:
        counts_by_start, block_start = [
            expected_page_counts[window] for window in get_token_windows(page, width)
        ], 1
        for _, words in page:
            positions = range(block_start, block_start + len(words))
            max_counts = sorted(
                max(
                    counts_by_start[max(0, position - width + 1) : position + 1],
                    default=1,
                )
                for position in positions
            )
            expected_per_block.append(max_counts[len(words) // 3])
            block_start += len(words) + 1

    stream = make_token_stream(pages, width)
    ngrams, page_counts = stream.runs()
    assert sorted(page_counts) == sorted(expected_page_counts.values())
    assert stream.pages_with(ngrams).tolist() == page_counts.tolist()
    assert stream.sharing(ngrams, page_counts).tolist() == expected_per_block
