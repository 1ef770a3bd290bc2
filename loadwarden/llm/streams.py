"""Token streams and long token n-grams (runs) for the parsed pages within a single task."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadwarden.llm.batches import (
    run_start_mask,
    flatten_texts,
    offsets_to_parent_indices,
    unpack_values,
)
from loadwarden.llm.markup import Block
from loadwarden.llm.suffixes import build_suffix_array
from loadwarden.llm.words import NOT_SPACE, combine_hashes, find_word_bounds, hash_words


def records(packed: pa.Array, record_type: type) -> tuple[np.ndarray, list[int]]:
    """Unpack the blocks or regions of all pages into a matrix with one row per record, plus the page offsets."""
    values, offsets = unpack_values(packed, np.int32)
    return (
        values.reshape(-1, len(record_type._fields)),
        (offsets // len(record_type._fields)).tolist(),
    )


def decompress_pages(pages: pa.Table) -> pa.Table:
    """Decompress the ``text`` column of parsed pages, which is compressed for the shuffle."""
    texts = pa.array(map(zlib.decompress, pages["text"].to_pylist()), pa.binary())
    return pages.drop_columns("text").append_column("text", texts)


class TokenStream:
    """The concatenated tokens of a set of pages. Each block is a layout path token followed by its word tokens.

    A run is an n-gram of ``min_tokens`` tokens within one page, identified across tasks by a 64-bit hash.
    """

    def __init__(self, pages: pa.Table, min_tokens: int):
        data, page_byte_offsets = flatten_texts(
            pages["text"].filter(pc.not_equal(pages["text"], b""))
        )
        self.pages = len(page_byte_offsets) - 1
        self._min_tokens = min_tokens
        self._paths = records(pages["blocks"], Block)[0][
            :, Block._fields.index("path")
        ].astype(np.int64)

        word_starts, word_ends = find_word_bounds(data, NOT_SPACE)
        self._block_words = np.searchsorted(
            word_starts, np.append(0, np.flatnonzero(data == ord("\n")))
        )
        self._tokens = np.insert(
            hash_words(data, word_starts, word_ends).view(np.int64),
            self._block_words[:-1],
            self._paths,
        )
        self._page_blocks = np.searchsorted(
            self._block_words, np.searchsorted(word_starts, page_byte_offsets)
        )

        page_token_offsets = self._block_words[self._page_blocks] + self._page_blocks
        num_tokens = len(self._tokens)
        page_indices = offsets_to_parent_indices(page_token_offsets)
        self._run_starts = np.flatnonzero(
            np.arange(num_tokens) + min_tokens <= page_token_offsets[page_indices + 1]
        )
        self._page_of_run = page_indices[self._run_starts]
        padded_tokens = np.pad(self._tokens, (0, min_tokens)).view(np.uint64)
        self._runs = combine_hashes(
            [padded_tokens[shift : shift + num_tokens] for shift in range(min_tokens)]
        )[self._run_starts].view(np.int64)

    def runs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of each distinct run and the number of pages containing it."""
        # Suffixes sharing their first min_tokens tokens form one suffix array interval, identified by its start index.
        interval_ids = build_suffix_array(self._tokens, self._min_tokens)[1][
            self._run_starts
        ]
        page_counts = self._count_pages(
            interval_ids, self._page_of_run, len(self._tokens)
        )
        run_hashes = np.zeros(len(self._tokens), np.int64)
        run_hashes[interval_ids] = self._runs
        return run_hashes[page_counts > 0], page_counts[page_counts > 0]

    def pages_with(self, run_hashes: np.ndarray) -> np.ndarray:
        """Count the pages containing each of the given runs."""
        stream_indices, lookup_indices = self._occurrences(run_hashes)
        return self._count_pages(
            lookup_indices, self._page_of_run[stream_indices], len(run_hashes)
        )

    def sharing(self, run_hashes: np.ndarray, pages: np.ndarray) -> np.ndarray:
        """Return each block's largest k such that runs with ``pages`` >= k cover two thirds of its words, or else 1."""
        stream_indices, lookup_indices = self._occurrences(run_hashes)
        run_starts = self._run_starts[stream_indices]
        max_page_counts = np.ones(len(self._tokens), np.int64)
        for offset in range(self._min_tokens):
            max_page_counts[run_starts + offset] = np.maximum(
                max_page_counts[run_starts + offset], pages[lookup_indices]
            )
        block_indices = offsets_to_parent_indices(
            self._block_words + np.arange(len(self._block_words))
        )
        radix = max_page_counts.max(initial=0) + 1
        sorted_counts = (
            np.sort(
                (block_indices * radix + max_page_counts)[
                    ~run_start_mask(block_indices)
                ]
            )
            % radix
        )
        return sorted_counts[self._block_words[:-1] + np.diff(self._block_words) // 3]

    def paths(
        self, run_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each distinct path, its page count and its vote margin (blocks covered by the runs minus the rest)."""
        paths, path_indices = np.unique(self._paths, return_inverse=True)
        votes = np.where(
            self.sharing(run_hashes, np.full(len(run_hashes), 2)) > 1, 1, -1
        )
        page_counts = self._count_pages(
            path_indices, offsets_to_parent_indices(self._page_blocks), len(paths)
        )
        return paths, page_counts, np.bincount(path_indices, votes).astype(np.int64)

    def _occurrences(self, run_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Match the stream's runs against ``run_hashes`` and return the indices of the matches in both arrays."""
        lookup_indices = (
            pc.index_in(self._runs, pa.array(run_hashes, pa.int64()))
            .fill_null(-1)
            .to_numpy()
        )
        stream_indices = np.flatnonzero(lookup_indices >= 0)
        return stream_indices, lookup_indices[stream_indices].astype(np.int64)

    def _count_pages(
        self, ids: np.ndarray, pages: np.ndarray, num_ids: int
    ) -> np.ndarray:
        """Count the distinct pages for each id in ``range(num_ids)``."""
        pair_keys = np.sort(ids * self.pages + pages)
        return np.bincount(
            pair_keys[run_start_mask(pair_keys)] // max(self.pages, 1),
            minlength=num_ids,
        )


def distinct_run_hashes(*streams: TokenStream) -> np.ndarray:
    """Return the distinct run hashes across the streams, sorted as unsigned integers."""
    run_hashes = np.sort(
        np.concatenate([stream._runs for stream in streams]).view(np.uint64)
    )
    return run_hashes[run_start_mask(run_hashes)].view(np.int64)
