"""Remove long passages that occur more than once in a corpus, using suffix arrays.

A *window* is a substring of ``min_bytes`` bytes starting at any offset. Identical windows are adjacent in the
suffix array, but a single corpus-wide array would shuffle many times the corpus size, so it is built in partitions:

1. A window's *anchor* is its minimizer: the minimum hash of its fixed-length substrings. Identical windows have
   the same anchor. Consecutive windows with the same anchor form a *fragment* of the text.
2. Windows whose anchor occurs only once are pruned. The remaining fragments are partitioned by anchor.
   Identical fragments are deduplicated and shuffled once, with their number of copies.
3. Each task sorts its windows' suffixes one bucket at a time, using difference cover ranks to break ties on long
   common prefixes, and marks the windows that have an identical neighbour or multiple copies.

A skewed anchor with too much text for one task, such as a line in a third of all documents, is salted into *shards*.
Sorting a shard finds the windows that repeat within it and emits each distinct window once. The same steps are then
applied recursively with longer anchors to find repeats across shards. In the worst case, the anchor is the whole window.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    inline,
    length,
    lit,
    pmod,
    size,
    struct,
    substr,
    when,
    xxhash64,
    zip_with,
)

from loadwarden.llm.batches import (
    run_start_mask,
    flatten_texts,
    iter_chunks,
    ranges,
    iter_chunks_by_key,
)
from loadwarden.llm.rows import (
    wrap_rows,
    utf8_bytes,
    evaluate_once,
    covered_length,
    merge_spans,
    row_key,
    get_column_type,
    unwrap_rows,
)
from loadwarden.llm.suffixes import BlockwiseSorter
from loadwarden.llm.words import sliding_uint64
from loadwarden.operators.joins import lookup
from loadwarden.scratch import condensed, materialize
from loadwarden.session import shuffle_partitions

_SEGMENT_BYTES = 1 << 15
_SUFFIXES_PER_BUCKET = 1 << 15
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_RUNS_SCHEMA = "digest binary, low int, high int"


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 400,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = 1 << 21,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs elsewhere in any document.

    Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal spans as ``start`` and ``end`` byte offsets) and
    ``kept``, the remaining text. ``kept`` is binary because a span may end inside a multibyte character. All
    occurrences are removed, including the first. Matches never cross document boundaries. ``block_bytes`` controls
    how much text a task sorts at once and does not affect the result.

    All input rows are returned. Null text is treated as empty. Rows with null or duplicate ids are ordinary
    documents, so the passages of a duplicate row count as repeats. Empty input produces an empty result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    key = row_key(id_column, text_column)
    text = utf8_bytes(text_column).alias("text")
    texts = docs.select(key, text, lit(1).cast("long").alias("copies")).filter(
        length("text") >= min_bytes
    )
    repeated_spans = _find_repeated_spans(
        texts, min_bytes, 1 << (min_bytes // 6).bit_length(), block_bytes
    )

    empty_spans = array().cast(repeated_spans.schema["spans"].dataType)
    docs_with_spans = lookup(wrap_rows(docs, key), repeated_spans, "key").withColumns(
        {
            "spans": coalesce("spans", empty_spans),
            "text": coalesce(col("row")[text_column].cast("binary"), lit(b"")),
        }
    )
    spans = col("spans")
    return unwrap_rows(
        docs_with_spans,
        {
            "n_bytes": length("text").cast("long"),
            "n_removed": covered_length(spans),
            "removed_spans": spans,
            "kept": _remove_spans(col("text"), spans),
        },
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length(text))
    # String concatenation preserves the raw bytes, even if they are not valid UTF-8.
    remaining_text = concat_ws(
        "", _slice_text(text, starts, ends).cast("array<string>")
    )
    return when(size(spans) == 0, text).otherwise(remaining_text.cast("binary"))


def _slice_text(text: Column, starts: Column, ends: Column) -> Column:
    """Return the substring for each pair of start and end offsets."""
    return evaluate_once(
        text,
        lambda value: zip_with(
            starts, ends, lambda start, end: substr(value, start + 1, end - start)
        ),
    )


@condensed
def _find_repeated_spans(
    texts: DataFrame, window: int, anchor_bytes: int, block_bytes: int
) -> DataFrame:
    """Find the ``spans`` covered by repeated windows for each ``key``, counting its ``text`` ``copies`` times."""
    schema = f"key {get_column_type(texts, 'key')}, copies long, start int, length int, anchor long, uses long, digest binary"
    fragments = materialize(
        texts.mapInArrow(
            partial(_split_into_fragments, window=window, anchor_bytes=anchor_bytes),
            schema,
        )
    )
    repeated_anchors = (
        fragments.groupBy("anchor")
        .agg(F.sum(col("uses") * col("copies")).alias("uses"))
        .filter("uses > 1")
    )
    candidates = materialize(
        lookup(
            fragments.drop("uses"),
            repeated_anchors.select("anchor"),
            "anchor",
            "left_semi",
        )
    )

    deduplicated = _deduplicate_fragments(texts, candidates)
    skewed_anchors = _find_skewed_anchors(deduplicated, block_bytes)
    needs_salting = anchor_bytes < window and not skewed_anchors.isEmpty()
    unsalted = (
        lookup(deduplicated, skewed_anchors, "anchor", "left_anti")
        if needs_salting
        else deduplicated
    )
    repeats = _map_blocks(
        unsalted, partial(_find_block_repeats, window=window), _RUNS_SCHEMA, block_bytes
    )
    if needs_salting:
        next_anchor_bytes = window - (window - anchor_bytes) // 24
        repeats = repeats.union(
            _find_skewed_repeats(
                lookup(deduplicated, skewed_anchors, "anchor", "inner"),
                window,
                next_anchor_bytes,
                block_bytes,
            )
        )

    span = struct(
        (col("start") + col("low")).alias("start"),
        (col("start") + col("high")).alias("end"),
    )
    return (
        lookup(candidates.select("key", "start", "digest"), repeats, "digest", "inner")
        .groupBy("key")
        .agg(collect_set(span).alias("spans"))
        .withColumn("spans", merge_spans(col("spans")))
    )


def _find_skewed_anchors(fragments: DataFrame, block_bytes: int) -> DataFrame:
    """Find anchors with more text than a block, or than the average partition unless that size is negligible."""
    avg_partition_bytes = (
        fragments.agg(F.sum("length")).first()[0] or 0
    ) / shuffle_partitions(fragments.sparkSession)
    max_shard_bytes = min(block_bytes, max(avg_partition_bytes, block_bytes / 32))
    n_shards = ceil(F.sum("length") / max_shard_bytes).alias("shares")
    return materialize(fragments.groupBy("anchor").agg(n_shards).filter("shares > 1"))


def _find_skewed_repeats(
    fragments: DataFrame, window: int, anchor_bytes: int, block_bytes: int
) -> DataFrame:
    """Find runs of repeated windows in fragments with skewed anchors, salting each anchor into ``shares`` shards."""
    salted = fragments.withColumn(
        "anchor", xxhash64("anchor", pmod(xxhash64("digest"), "shares"))
    )
    runs = materialize(
        _map_blocks(
            salted,
            partial(_deduplicate_windows, window=window),
            f"{_RUNS_SCHEMA}, text binary",
            block_bytes,
        )
    )
    is_repeat = col("text").isNull()
    distinct_runs = runs.filter(~is_repeat).select(
        struct("digest", "low").alias("key"),
        "text",
        lit(1).cast("long").alias("copies"),
    )
    across_shards = _find_repeated_spans(
        distinct_runs, window, anchor_bytes, block_bytes
    ).select("key.*", inline("spans"))
    within_shards = runs.filter(is_repeat).drop("text")
    return within_shards.union(
        across_shards.select(
            "digest", col("low") + col("start"), col("low") + col("end")
        )
    )


@condensed
def _deduplicate_fragments(texts: DataFrame, fragments: DataFrame) -> DataFrame:
    """Return one row per distinct fragment, with its ``text`` and number of ``copies``."""
    end = (col("first.start") + col("length")).alias("end")
    fragments_by_key = materialize(
        fragments.groupBy("anchor", "length", "digest")
        .agg(
            F.sum("copies").alias("copies"),
            F.min(struct("key", "start")).alias("first"),
        )
        .groupBy("first.key")
        .agg(
            collect_list(
                struct("first.start", end, "length", "anchor", "digest", "copies")
            ).alias("wanted")
        )
    )
    substrings = _slice_text(col("text"), col("wanted.start"), col("wanted.end")).alias(
        "text"
    )
    extracted = lookup(texts.drop("copies"), fragments_by_key, "key", "inner").select(
        inline(arrays_zip("wanted", substrings))
    )
    # Deduplicate again, since rows with the same key each emit the same fragments.
    return extracted.select("wanted.*", "text").drop("start", "end").distinct()


def _split_into_fragments(
    batches: Iterable[pa.RecordBatch], window: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split texts into fragments. Long texts are processed in segments to bound both memory use and fragment size."""
    for chunk in iter_chunks(batches, "text"):
        parts, digests = [], []
        for row, text in enumerate(chunk["text"].to_pylist()):
            for offset in range(0, len(text) - window + 1, _SEGMENT_BYTES):
                segment = text[offset : offset + _SEGMENT_BYTES + window - 1]
                starts, ends, anchors, anchor_counts = _find_fragment_bounds(
                    segment, window, anchor_bytes
                )
                digests += [
                    xxhash.xxh3_128_digest(segment[a:b])
                    for a, b in zip(starts.tolist(), ends.tolist())
                ]
                parts.append(
                    (
                        np.full(len(starts), row),
                        offset + starts,
                        ends - starts,
                        anchors,
                        anchor_counts,
                    )
                )
        rows, starts, lengths, anchors, anchor_counts = map(np.concatenate, zip(*parts))
        yield pa.record_batch(
            {
                "key": chunk["key"].take(rows),
                "copies": chunk["copies"].take(rows),
                "start": starts.astype(np.int32),
                "length": lengths.astype(np.int32),
                "anchor": anchors,
                "uses": anchor_counts,
                "digest": pa.array(digests, pa.binary()),
            }
        )


def _find_fragment_bounds(
    text: bytes, window: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return each fragment's start, end and anchor, and the number of positions at which that anchor is selected."""
    width = min(8, anchor_bytes)
    hashes = sliding_uint64(text)[: len(text) - width + 1] * (
        _HASH_MULTIPLIER << np.uint64(64 - 8 * width)
    )
    while width < anchor_bytes:
        step = min(width, anchor_bytes - width)
        combined = hashes[:-step] >> 31
        combined ^= hashes[:-step]
        combined *= _HASH_MULTIPLIER
        combined += hashes[step:]
        hashes, width = combined, width + step

    # Pack the position into the low bits so that each window selects its leftmost minimum hash.
    position_bits = (_SEGMENT_BYTES + window).bit_length()
    minimizers = hashes >> position_bits << position_bits | np.arange(
        len(hashes), dtype=np.uint64
    )
    while width < window:
        step = min(width - anchor_bytes + 1, window - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step

    change_points = np.flatnonzero(run_start_mask(minimizers))
    anchors = hashes[minimizers[change_points] & ((1 << position_bits) - 1)].view(
        np.int64
    )
    run_starts = np.flatnonzero(run_start_mask(anchors))
    starts = change_points[run_starts]
    ends = np.concatenate((starts[1:], [len(minimizers)])) + window - 1
    return (
        starts,
        ends,
        anchors[run_starts],
        np.concatenate((run_starts[1:], [len(change_points)])) - run_starts,
    )


def _map_blocks(
    fragments: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    block_bytes: int,
) -> DataFrame:
    """Apply ``func`` to blocks of fragments, keeping all fragments with the same anchor in one block."""
    return (
        fragments.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            lambda batches: map(
                func, iter_chunks_by_key(batches, "anchor", "text", block_bytes)
            ),
            schema,
        )
    )


def _find_block_repeats(block: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Find the runs of windows that repeat within a block."""
    data, offsets = flatten_texts(block["text"])
    is_repeated, _ = _compare_windows(data, offsets, block["copies"].to_numpy(), window)
    return _runs(block, offsets, is_repeated, window)


def _deduplicate_windows(block: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return the same runs as ``_find_block_repeats``, plus runs with ``text`` that cover each distinct window once."""
    data, offsets = flatten_texts(block["text"])
    is_repeated, is_first = _compare_windows(
        data, offsets, block["copies"].to_numpy(), window
    )
    repeated_runs = _runs(block, offsets, is_repeated, window)
    distinct_runs = _runs(block, offsets, is_first, window)
    texts = [
        data[start : end + window - 1].tobytes()
        for start, end in zip(*_find_run_bounds(is_first))
    ]
    runs = pa.concat_batches([repeated_runs, distinct_runs])
    return runs.append_column(
        "text", pa.array([None] * len(repeated_runs) + texts, pa.binary())
    )


def _compare_windows(
    data: np.ndarray, offsets: np.ndarray, copies: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over start offsets: repeated windows, and each window's first occurrence in suffix order."""
    counts = np.diff(offsets) - window
    starts = ranges(offsets[:-1], counts)
    windows = sliding_window_view(data, window)
    occurrences = np.zeros(len(data), np.int8)
    occurrences[starts] = np.repeat(np.minimum(copies, 2), counts)
    is_first = occurrences > 0
    last_bytes = (
        sliding_uint64(data)[window - 8 :] if window >= 8 else data[window - 1 :]
    )

    prev_suffixes = starts[:0]
    for bucket in BlockwiseSorter(data).buckets(starts, _SUFFIXES_PER_BUCKET):
        suffixes = np.concatenate((prev_suffixes[-1:], bucket))
        candidates = np.flatnonzero(~run_start_mask(last_bytes[suffixes]))
        for chunk in np.array_split(
            candidates, len(candidates) * window // (1 << 19) + 1
        ):
            matches = chunk[
                (windows[suffixes[chunk - 1]] == windows[suffixes[chunk]]).all(axis=1)
            ]
            occurrences[suffixes[matches - 1]] += 1
            occurrences[suffixes[matches]] += 1
            is_first[suffixes[matches]] = False
        prev_suffixes = suffixes
    return occurrences > 1, is_first


def _find_run_bounds(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of true values in a mask."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False))
    return boundaries[::2], boundaries[1::2]


def _runs(
    block: pa.RecordBatch, offsets: np.ndarray, mask: np.ndarray, window: int
) -> pa.RecordBatch:
    """Convert each run of windows selected by ``mask`` to a byte range, ``low`` to ``high``, within its fragment."""
    starts, ends = _find_run_bounds(mask)
    fragment_indices = np.searchsorted(offsets, starts, "right") - 1
    low = starts - offsets[fragment_indices]
    high = ends - offsets[fragment_indices] + window - 1
    return pa.record_batch(
        {
            "digest": block["digest"].take(fragment_indices),
            "low": low.astype(np.int32),
            "high": high.astype(np.int32),
        }
    )
