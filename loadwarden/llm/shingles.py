"""Word shingle sets as 64-bit hashes, and pruning of documents with too many unshared shingles to match another."""

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, monotonically_increasing_id, zeroifnull

from loadwarden.llm.batches import (
    run_start_mask,
    flatten_texts,
    to_list_array,
    offsets_to_parent_indices,
    iter_chunks,
    iter_runs,
    unpack_values,
)
from loadwarden.llm.rows import get_column_type
from loadwarden.llm.words import (
    NOT_SPACE,
    combine_hashes,
    lowercase_ascii,
    find_word_bounds,
    hash_words,
)
from loadwarden.scratch import condensed, materialize
from loadwarden.session import shuffle_partitions

_BANDS, _BAND_HASHES = 6, 4
_BIN_STARTS = np.arange(_BANDS * _BAND_HASHES, dtype=np.uint64) * np.uint64(
    2**64 // (_BANDS * _BAND_HASHES)
)
_TOKENS_PER_BUCKET = 1 << 21
_PAGE_BITS = 12


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct ``width``-word shingle hashes. A shorter text's words form one shingle."""
    data, offsets = flatten_texts(texts)
    word_starts, word_ends = find_word_bounds(data, NOT_SPACE)
    word_hashes = hash_words(lowercase_ascii(data), word_starts, word_ends)
    num_shingles = max(len(word_hashes) - width + 1, 0)
    shingles = combine_hashes(
        [word_hashes[shift : shift + num_shingles] for shift in range(width)]
    )
    shingle_sets = []
    for start, end in pairwise(np.searchsorted(word_starts, offsets).tolist()):
        if end - start >= width:
            doc_shingles = np.sort(shingles[start : end - width + 1])
            shingle_sets.append(doc_shingles[run_start_mask(doc_shingles)])
        else:
            shingle_sets.append(
                combine_hashes(word_hashes[start:end, None])
                if end > start
                else word_hashes[:0]
            )
    return shingle_sets


@condensed
def summarize_sets(texts: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Compute the shingle set ``size``, ``set`` digest and MinHash ``bands`` for each ``key`` and ``text`` row.

    ``may_link`` is false when a row has too many ``unshared`` shingles to reach the similarity threshold with any other
    row, which prunes most documents from later stages. Shingles are counted across all rows, but only in a sample of
    the hash space large enough to prune a typical text. Shingles outside the sample are assumed to be shared.
    """
    summarize = partial(
        _summarize_shingle_sets,
        width=width,
        counted=min(256, math.ceil(256 * 1.7 * (1 - threshold)) + 1),
    )
    schema = f"key {get_column_type(texts, 'key')}, size long, set binary, bands array<long>, counted binary"
    summaries_df = materialize(
        texts.mapInArrow(summarize, schema).withColumn(
            "slot", monotonically_increasing_id()
        )
    )

    num_tokens = (summaries_df.agg(F.sum(length("counted"))).first()[0] or 0) // 8
    num_buckets = max(
        1,
        num_tokens // _TOKENS_PER_BUCKET,
        min(4 * shuffle_partitions(texts.sparkSession), num_tokens >> 12),
    )
    unshared_counts_df = (
        summaries_df.select("slot", "counted")
        .mapInArrow(
            partial(_partition_tokens, buckets=num_buckets),
            "bucket long, tokens binary, slots binary",
        )
        .groupBy("bucket")
        .applyInArrow(_find_unique_token_slots, "page long, places binary")
        .groupBy("page")
        .applyInArrow(_count_tokens_by_slot, "slot long, unshared long")
    )
    set_size = col("size")
    max_overlap = col("size") - zeroifnull("unshared")
    is_candidate = (set_size > 0) & (
        max_overlap * threshold.denominator >= set_size * threshold.numerator
    )
    return summaries_df.join(unshared_counts_df, "slot", "left").select(
        "key",
        "size",
        "set",
        "bands",
        zeroifnull("unshared").alias("unshared"),
        is_candidate.alias("may_link"),
    )


def _summarize_shingle_sets(
    batches: Iterable[pa.RecordBatch], width: int, counted: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text"):
        shingle_sets = compute_shingle_sets(chunk["text"], width)
        # One-permutation MinHash: take the first hash at or after the start of each bin, wrapping around.
        signatures = np.array(
            [
                (
                    hashes[hashes.searchsorted(_BIN_STARTS) % len(hashes)]
                    if len(hashes)
                    else _BIN_STARTS
                )
                for hashes in shingle_sets
            ]
        )
        band_hashes = combine_hashes(
            np.split(signatures, _BAND_HASHES, axis=1)
        ) + np.arange(_BANDS, dtype=np.uint64)
        yield pa.record_batch(
            {
                "key": chunk["key"],
                "size": list(map(len, shingle_sets)),
                "set": [xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets],
                "bands": to_list_array(
                    band_hashes.ravel().view(np.int64),
                    _BANDS * np.arange(len(shingle_sets) + 1),
                ),
                "counted": [
                    hashes[hashes & 255 < counted].tobytes() for hashes in shingle_sets
                ],
            }
        )


def _deduplicate_tokens(
    tokens: np.ndarray, slots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct tokens and their slots (row ids), using -1 for tokens that occur more than once."""
    order = np.argsort(tokens)
    tokens = tokens[order]
    is_first = run_start_mask(tokens)
    return tokens[is_first], np.where(np.roll(is_first, -1), slots[order], -1)[is_first]


def _partition_tokens(
    batches: Iterable[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Partition tokens into packed buckets. Each token is emitted once per chunk, however many documents contain it."""
    for chunk in iter_chunks(batches, "counted", 4 * _TOKENS_PER_BUCKET):
        tokens, offsets = unpack_values(chunk["counted"], np.uint64)
        if len(tokens):
            tokens, slots = _deduplicate_tokens(
                tokens, chunk["slot"].to_numpy()[offsets_to_parent_indices(offsets)]
            )
            bucket_ids = ((tokens >> 32) * np.uint64(buckets) >> 32).astype(np.int64)
            bucket_slices = [slice(*bounds) for bounds in iter_runs(bucket_ids)]
            yield pa.record_batch(
                {
                    "bucket": bucket_ids[run_start_mask(bucket_ids)],
                    "tokens": [
                        tokens[bucket_slice].tobytes() for bucket_slice in bucket_slices
                    ],
                    "slots": [
                        slots[bucket_slice].tobytes() for bucket_slice in bucket_slices
                    ],
                }
            )


def _find_unique_token_slots(bucket: pa.Table) -> pa.Table:
    """Return the slot of each token found in exactly one row, packed as offsets within fixed-size pages of slots."""
    _, slots = _deduplicate_tokens(
        unpack_values(bucket["tokens"], np.uint64)[0],
        unpack_values(bucket["slots"], np.int64)[0],
    )
    slots = np.sort(slots[slots >= 0])
    page_ids = slots >> _PAGE_BITS
    page_offsets = (slots % (1 << _PAGE_BITS)).astype(np.uint16)
    packed_offsets = [
        page_offsets[start:end].tobytes() for start, end in iter_runs(page_ids)
    ]
    return pa.table(
        {
            "page": page_ids[run_start_mask(page_ids)],
            "places": pa.array(packed_offsets, pa.binary()),
        }
    )


def _count_tokens_by_slot(page: pa.Table) -> pa.Table:
    counts = np.zeros(1 << _PAGE_BITS, np.int64)
    for chunk in iter_chunks(page.to_batches(), "places"):
        counts += np.bincount(
            unpack_values(chunk["places"], np.uint16)[0], minlength=len(counts)
        )
    page_offsets = np.flatnonzero(counts)
    return pa.table(
        {
            "slot": (page["page"][0].as_py() << _PAGE_BITS) + page_offsets,
            "unshared": counts[page_offsets],
        }
    )
