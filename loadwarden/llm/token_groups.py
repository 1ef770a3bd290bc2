"""Task-local groups of similar token sets, stored as a token union and a member-by-token bit matrix."""

import math
from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from loadwarden.llm.batches import CHUNK_BYTES, iter_runs, iter_chunks_by_key
from loadwarden.llm.shingles import compute_shingle_sets

BLOCK_TYPE = "struct<members: array<binary>, sizes: array<long>, tokens: array<long>, holds: binary>"
PREFIX_TYPE = "array<struct<token: long, smallest: long, reach: long>>"

_INT64_LIST_TYPE = pa.list_(pa.int64())
_BLOCK_ARROW_TYPE = pa.struct(
    {
        "members": pa.list_(pa.binary()),
        "sizes": _INT64_LIST_TYPE,
        "tokens": _INT64_LIST_TYPE,
        "holds": pa.binary(),
    }
)
_COLUMN_BATCH_SIZE = 1 << 13


class Block(NamedTuple):
    """Token sets with their original ``sizes``, sorted ``tokens`` and the membership matrix ``holds``."""

    members: list[bytes]
    sizes: np.ndarray
    tokens: np.ndarray
    holds: np.ndarray

    @classmethod
    def of_sets(cls, members: list[bytes], token_sets: Sequence[np.ndarray]) -> "Block":
        """Build a block from complete token sets."""
        sizes = np.array(list(map(len, token_sets)))
        tokens, columns = np.unique(
            np.concatenate(token_sets).view(np.int64), return_inverse=True
        )
        membership = np.zeros((len(token_sets), len(tokens)), bool)
        membership[np.repeat(np.arange(len(token_sets)), sizes), columns] = True
        return cls(members, sizes, tokens, membership)

    @classmethod
    def unpack(cls, packed: pa.StructScalar) -> "Block":
        """Deserialize a block produced by ``pack``."""
        sizes = packed["sizes"].values.to_numpy()
        tokens = packed["tokens"].values.to_numpy()
        bits = np.unpackbits(
            np.frombuffer(packed["holds"].as_buffer(), np.uint8),
            count=len(sizes) * len(tokens),
        )
        return cls(
            packed["members"].as_py(),
            sizes,
            tokens,
            bits.view(bool).reshape(len(sizes), len(tokens)),
        )

    def pack(self) -> dict:
        """Serialize the block as a ``BLOCK_TYPE`` value."""
        return self._asdict() | {"holds": np.packbits(self.holds).tobytes()}

    def only(
        self, rows: np.ndarray, columns: np.ndarray | slice = slice(None)
    ) -> "Block":
        """Select the members in ``rows`` and tokens in ``columns``, dropping tokens no selected member contains."""
        membership = self.holds[rows][:, columns]
        members = [self.members[row] for row in rows]
        is_present = membership.any(axis=0)
        return Block(
            members,
            self.sizes[rows],
            self.tokens[columns][is_present],
            membership[:, is_present],
        )


def find_similar_members(
    queries: Block, group: Block, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, member indices and overlaps of pairs that meet the Jaccard threshold.

    A query's overlap with the group's token union is an upper bound on its overlap with any member. Queries are
    pruned before the pairwise comparison if that bound misses the threshold even against the smallest member.
    """
    _, query_columns, group_columns = np.intersect1d(
        queries.tokens, group.tokens, assume_unique=True, return_indices=True
    )
    max_overlap = queries.holds[:, query_columns].sum(axis=1)
    candidates = np.flatnonzero(
        _meets_jaccard_threshold(
            max_overlap,
            queries.sizes,
            np.maximum(max_overlap, group.sizes.min()),
            threshold,
        )
    )
    candidate_membership = queries.holds[candidates]
    overlaps = np.zeros((len(candidates), len(group.sizes)), np.int64)
    for start in range(
        0, len(query_columns) if len(candidates) else 0, _COLUMN_BATCH_SIZE
    ):
        chunk = slice(start, start + _COLUMN_BATCH_SIZE)
        chunk_overlaps = (
            candidate_membership[:, query_columns[chunk]].astype(np.float32)
            @ group.holds[:, group_columns[chunk]].astype(np.float32).T
        )
        overlaps += chunk_overlaps.astype(np.int64)
    rows, columns = np.nonzero(
        _meets_jaccard_threshold(
            overlaps, queries.sizes[candidates, None], group.sizes, threshold
        )
    )
    return candidates[rows], columns, overlaps[rows, columns]


def _meets_jaccard_threshold(
    overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return (
        overlap * threshold.denominator
        >= (size + other_size - overlap) * threshold.numerator
    )


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Buffer rows with a ``block`` field into size-bounded record batches."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += 8 * len(row["block"]["tokens"]) + len(row["block"]["holds"])
        if buffered_bytes >= 4 * CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def form_groups(
    batches: Iterable[pa.RecordBatch], width: int, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Split each ``cell`` of texts into one block per connected component, using a set ID as its ``group`` ID.

    A pivot's ID is used when available, so that blocks from different cells can belong to the same group. Pivots
    flagged ``is_guest`` in the cell are then excluded from the block.
    """

    def iter_blocks() -> Iterator[dict]:
        for chunk in iter_chunks_by_key(batches, "cell", "text", CHUNK_BYTES):
            set_ids = chunk["set"].to_pylist()
            token_sets = compute_shingle_sets(chunk["text"], width)
            is_guest = chunk["is_guest"].to_numpy(zero_copy_only=False)
            for start, end in iter_runs(chunk["cell"].to_numpy()):
                cell = Block.of_sets(set_ids[start:end], token_sets[start:end])
                roots = _find_component_roots(cell, threshold)
                for root in np.unique(roots[~is_guest[start:end]]):
                    members = np.flatnonzero((roots == root) & ~is_guest[start:end])
                    yield {
                        "group": cell.members[root],
                        "block": cell.only(members).pack(),
                    }

    return _to_record_batches(
        iter_blocks(), pa.schema({"group": pa.binary(), "block": _BLOCK_ARROW_TYPE})
    )


def _find_component_roots(block: Block, threshold: Fraction) -> np.ndarray:
    """Return the lowest member index in each member's connected component."""
    roots = np.arange(len(block.members))
    if len(roots) > 1:
        rows, columns, _ = find_similar_members(block, block, threshold)
        while (roots[rows] != roots[columns]).any():
            np.minimum.at(roots, rows, roots[columns])
            roots = roots[roots]
    return roots


def find_fronts(
    batches: Iterable[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Prune blocks to the members and tokens that can match other groups, and compute their prefix filter tokens.

    ``shared`` lists the tokens that also occur in other groups, rarest first. The overlap of two sets is at most
    the length of the suffix starting at their first common token. ``front`` lists each ``token`` whose suffix is
    long enough for some member to meet the threshold, with the minimum size of those members (``smallest``) and
    the maximum size of a set that any of them could match (``reach``).
    """

    def iter_blocks() -> Iterator[dict]:
        for batch in batches:
            for group, packed, shared_tokens in zip(
                batch["group"].to_pylist(), batch["block"], batch["shared"]
            ):
                block = Block.unpack(packed)
                shared_tokens = shared_tokens.values.to_numpy()
                columns = np.searchsorted(block.tokens, shared_tokens)
                members = []
                min_sizes = np.full(len(shared_tokens), block.sizes.max())
                max_match_sizes = np.zeros(len(shared_tokens), np.int64)
                for member, size in enumerate(block.sizes.tolist()):
                    token_indices = np.flatnonzero(block.holds[member, columns])
                    suffix_lengths = np.arange(
                        len(token_indices), math.ceil(size * threshold) - 1, -1
                    )
                    if len(suffix_lengths):
                        members.append(member)
                        prefix = token_indices[: len(suffix_lengths)]
                        max_union_sizes = (
                            suffix_lengths
                            * threshold.denominator
                            // threshold.numerator
                        )
                        min_sizes[prefix] = np.minimum(min_sizes[prefix], size)
                        max_match_sizes[prefix] = np.maximum(
                            max_match_sizes[prefix],
                            max_union_sizes + suffix_lengths - size,
                        )
                if members:
                    yield {
                        "group": group,
                        "block": block.only(np.array(members), np.sort(columns)).pack(),
                        "front": list(
                            map(
                                tuple,
                                np.column_stack(
                                    (shared_tokens, min_sizes, max_match_sizes)
                                )[max_match_sizes > 0].tolist(),
                            )
                        ),
                    }

    prefix_type = pa.list_(
        pa.struct(dict.fromkeys(("token", "smallest", "reach"), pa.int64()))
    )
    return _to_record_batches(
        iter_blocks(),
        pa.schema(
            {"group": pa.binary(), "block": _BLOCK_ARROW_TYPE, "front": prefix_type}
        ),
    )


def linked_groups(
    batches: Iterable[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield the group IDs ``a`` and ``b`` of block pairs with at least one pair of similar members."""
    for batch in batches:
        pairs = zip(
            map(Block.unpack, batch["block_a"]), map(Block.unpack, batch["block_b"])
        )
        has_match = [
            len(find_similar_members(*pair, threshold)[0]) > 0 for pair in pairs
        ]
        yield batch.select(["a", "b"]).filter(pa.array(has_match, pa.bool_()))


def linked_sets(
    batches: Iterable[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield all similar member pairs for each block pair. A block paired with itself yields each pair once."""
    for batch in batches:
        for block_a, block_b in zip(
            map(Block.unpack, batch["block_a"]), map(Block.unpack, batch["block_b"])
        ):
            rows, columns, overlaps = find_similar_members(block_a, block_b, threshold)
            matches = pa.record_batch(
                {
                    "set_a": pa.array(block_a.members).take(rows),
                    "set_b": pa.array(block_b.members).take(columns),
                    "similarity": overlaps
                    / (block_a.sizes[rows] + block_b.sizes[columns] - overlaps),
                }
            )
            yield (
                matches.filter(rows < columns)
                if block_a.members == block_b.members
                else matches
            )
