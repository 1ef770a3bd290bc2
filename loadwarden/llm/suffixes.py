"""Suffix sorting for the text within a single task."""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from loadwarden.llm.batches import run_start_mask, iter_runs

# Difference cover: every residue modulo PERIOD is the difference of two of these values.
PERIOD = 64
DIFFERENCE_COVER = (1, 2, 3, 6, 15, 17, 35, 43, 60)

_IN_COVER = np.isin(np.arange(PERIOD), DIFFERENCE_COVER)
_REACHES_COVER = _IN_COVER[np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD]
# Smallest shift that moves two positions into the cover at once, indexed by their residues modulo PERIOD.
_SHIFT = (_REACHES_COVER[:, None] & _REACHES_COVER[None]).argmax(axis=2)


def build_suffix_array(
    symbols: np.ndarray, depth: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of a numeric sequence and the rank of each suffix, using prefix doubling.

    If ``depth`` is set, only that many leading symbols are compared. Tied suffixes share their minimum rank.
    """
    num_symbols = len(symbols)
    depth = num_symbols if depth is None else depth
    suffix_array = np.argsort(symbols)
    sort_keys = symbols[suffix_array]
    tied_indices = np.arange(num_symbols)
    prefix_length = 1
    ranks = np.full(num_symbols + 1, -1)
    while True:
        is_run_start = run_start_mask(sort_keys)
        ranks[suffix_array[tied_indices]] = np.maximum.accumulate(
            np.where(is_run_start, tied_indices, 0)
        )
        tied_indices = tied_indices[_tie_mask(is_run_start)]
        if not len(tied_indices) or prefix_length >= depth:
            return suffix_array, ranks[:num_symbols]
        step = min(prefix_length, depth - prefix_length)
        starts = suffix_array[tied_indices]
        sort_keys = (
            ranks[starts] * (num_symbols + 1)
            + ranks[np.minimum(starts + step, num_symbols)]
        )
        key_order = np.argsort(sort_keys)
        suffix_array[tied_indices], sort_keys, prefix_length = (
            starts[key_order],
            sort_keys[key_order],
            prefix_length + step,
        )


def _tie_mask(is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask of the sorted items that equal a neighbour, given their run start mask."""
    return ~(is_run_start & np.roll(is_run_start, -1))


class BlockwiseSorter:
    """Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007).

    Ranks are precomputed for the suffixes at cover positions (9 of every 64). Any two suffixes reach cover
    positions at a common shift within one period, so any comparison needs at most 64 bytes and two ranks.
    Suffix array buckets can therefore be sorted independently, with only one bucket's keys in memory at a time.
    """

    def __init__(self, data: np.ndarray):
        self._heads = sliding_window_view(
            np.concatenate((data, np.zeros(3 * PERIOD, np.uint8))), PERIOD
        )
        sample_positions = np.add.outer(
            DIFFERENCE_COVER, PERIOD * np.arange(len(data) // PERIOD + 2)
        )
        order, is_run_start = self._by_head(sample_positions.ravel())
        prefix_ranks = np.empty(sample_positions.size, np.int64)
        prefix_ranks[order] = np.cumsum(is_run_start)
        # Each sample row encodes its suffixes as one prefix rank per period. Positions past the end terminate the
        # rows with unique sentinels that decrease with position, so that the shorter of two suffixes sorts first.
        prefix_ranks = np.where(
            sample_positions.ravel() < len(data),
            prefix_ranks,
            -sample_positions.ravel(),
        )
        self._ranks = (
            build_suffix_array(prefix_ranks)[1]
            .astype(np.int32)
            .reshape(sample_positions.shape)
        )
        self._row_of = np.cumsum(_IN_COVER) - 1

    def buckets(self, positions: np.ndarray, max_size: int) -> Iterator[np.ndarray]:
        """Yield ``positions``, which must be distinct, in ascending suffix order in buckets of at most ``max_size``."""
        if len(positions) <= max_size:
            yield self._sorted(positions)
            return
        sample_positions = np.random.default_rng(0).choice(
            positions, min(max_size, 16 * len(positions) // max_size), replace=False
        )
        splitters = self._sorted(sample_positions)[
            min(8, len(sample_positions) // 2) :: 8
        ]
        chunks = np.array_split(positions, -(-len(positions) // max_size))
        bucket_ids = np.concatenate(
            [self._bucket_of(chunk, splitters) for chunk in chunks]
        )
        bucket_order = np.argsort(bucket_ids, kind="stable")
        for start, end in iter_runs(bucket_ids[bucket_order]):
            yield from self.buckets(positions[bucket_order[start:end]], max_size)

    def _words(self, positions: np.ndarray, num_words: int = PERIOD // 8) -> np.ndarray:
        """Read each suffix's prefix as ``num_words`` big-endian 64-bit words, preserving lexicographic order."""
        return self._heads[positions, : 8 * num_words].view(">u8").astype(np.uint64)

    def _by_head(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort suffixes by their first ``PERIOD`` bytes and return the sort order and its run start mask."""
        words = self._words(positions)
        order = np.argsort(words[:, 0])
        words = words[order]
        run_ids = np.cumsum(run_start_mask(words[:, 0]))
        needs_full_sort = np.zeros(len(positions) + 1, bool)
        needs_full_sort[
            run_ids[_row_run_start_mask(words) & ~run_start_mask(run_ids)]
        ] = True
        unsorted_indices = np.flatnonzero(needs_full_sort[run_ids])
        sorted_indices = unsorted_indices[
            np.argsort(
                self._heads[positions[order[unsorted_indices]]].view(f"S{PERIOD}")[
                    :, 0
                ],
                stable=True,
            )
        ]
        order[unsorted_indices], words[unsorted_indices] = (
            order[sorted_indices],
            words[sorted_indices],
        )
        return order, _row_run_start_mask(words)

    def _ranked_lower(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each left suffix sorts before the right one, assuming their first ``PERIOD`` bytes match."""
        shift = _SHIFT[left % PERIOD, right % PERIOD]
        left_ranks, right_ranks = (
            self._ranks[self._row_of[positions % PERIOD], positions // PERIOD]
            for positions in (left + shift, right + shift)
        )
        return left_ranks < right_ranks

    def _precedes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        left_words = self._words(left)
        right_words = self._words(right)
        first_mismatch = np.arange(len(left)), (left_words != right_words).argmax(
            axis=1
        )
        left_words = left_words[first_mismatch]
        right_words = right_words[first_mismatch]
        return np.where(
            left_words == right_words,
            self._ranked_lower(left, right),
            left_words < right_words,
        )

    def _bucket_of(self, positions: np.ndarray, splitters: np.ndarray) -> np.ndarray:
        """Binary search for each suffix's bucket: the number of sorted ``splitters`` less than or equal to it."""
        suffix_keys = self._words(positions, 1)[:, 0]
        splitter_keys = self._words(splitters, 1)[:, 0]
        low = np.searchsorted(splitter_keys, suffix_keys)
        high = np.searchsorted(splitter_keys, suffix_keys, "right")
        while len(active_indices := np.flatnonzero(low < high)):
            middle = (low[active_indices] + high[active_indices]) // 2
            is_before = self._precedes(positions[active_indices], splitters[middle])
            high[active_indices[is_before]], low[active_indices[~is_before]] = (
                middle[is_before],
                middle[~is_before] + 1,
            )
        return low.astype(np.min_scalar_type(len(splitters)))

    def _sorted(self, positions: np.ndarray) -> np.ndarray:
        """Sort one bucket by ``PERIOD``-byte prefix, then break ties with a vectorized quicksort on cover ranks."""
        order, is_run_start = self._by_head(positions)
        sorted_positions = positions[order]
        tied_indices = np.flatnonzero(_tie_mask(is_run_start))
        is_run_start = is_run_start[tied_indices]
        rng = np.random.default_rng(0)
        while len(tied_indices):
            run_starts = np.flatnonzero(is_run_start)
            run_ids = np.cumsum(is_run_start) - 1
            tied_positions = sorted_positions[tied_indices]
            pivots = tied_positions[
                rng.integers(run_starts, np.append(run_starts[1:], len(tied_indices)))
            ][run_ids]
            partition_ids = 3 * run_ids + np.where(
                tied_positions == pivots,
                1,
                np.where(self._ranked_lower(tied_positions, pivots), 0, 2),
            )
            partition_order = np.argsort(partition_ids, kind="stable")
            sorted_positions[tied_indices], is_run_start = tied_positions[
                partition_order
            ], run_start_mask(partition_ids[partition_order])
            still_tied = _tie_mask(is_run_start)
            tied_indices = tied_indices[still_tied]
            is_run_start = is_run_start[still_tied]
        return sorted_positions


def _row_run_start_mask(words: np.ndarray) -> np.ndarray:
    """Compute ``run_start_mask`` over rows of eight 64-bit words."""
    is_run_start = np.ones(len(words), bool)
    is_run_start[1:] = (words[1:] != words[:-1]).view(np.uint64)[:, 0] != 0
    return is_run_start
