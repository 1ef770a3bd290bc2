"""Detect benchmark contamination in training documents using suffix arrays of the training data.

Each task processes its documents one shard at a time, builds a suffix array over the shard's words, and
binary-searches it for every suffix of every benchmark item. The corpus is read once and never shuffled.

Words are dictionary-encoded with the benchmark vocabulary, so matches are exact and involve no hashing. An
out-of-vocabulary word can only end a match, so each occurrence gets a unique id, which also breaks ties in the sort.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    concat,
    length,
    lit,
    pmod,
    size,
    sort_array,
    transform,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from loadwarden.functions.names import column
from loadwarden.llm.batches import (
    flatten_texts,
    to_list_array,
    offsets_to_parent_indices,
    iter_chunks,
    ranges,
)
from loadwarden.llm.rows import (
    wrap_rows,
    utf8_bytes,
    covered_length,
    merge_spans,
    get_column_type,
    unwrap_rows,
)
from loadwarden.llm.suffixes import build_suffix_array
from loadwarden.llm.words import ALPHANUMERIC, lowercase_ascii, extract_words
from loadwarden.scratch import materialize

SHARD_BYTES = 1 << 21
BENCHMARK_BYTES = 1 << 24


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    text_column: str = "text",
    item_column: str = "item_id",
    shard_bytes: int = SHARD_BYTES,
    benchmark_bytes: int = BENCHMARK_BYTES,
) -> DataFrame:
    """Add each document's longest verbatim ``matches`` against the ``text`` of benchmark items.

    Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased. A match spans at
    least ``min_words``, or all of a shorter item, and is not contained in a longer match with that item. It records
    the ``item``, the document's zero-based word range ``start`` to ``end``, and its ``item_start``. Also adds
    ``n_words``, ``n_hit`` (words covered by any match), ``longest_match`` and ``contaminated``.

    The benchmark is broadcast in chunks of about ``benchmark_bytes``, with one pass over the corpus per chunk.
    Every shard is searched for the whole chunk, so the shard size is the larger of ``shard_bytes`` and the chunk size.

    Every row is returned and evaluated independently, so ids and duplicate rows do not matter. Null and empty texts
    have no words, and items without words match nothing. Items are deduplicated; a null item id is treated like any
    other id. With an empty benchmark, no document is flagged.
    """
    matches_df = _with_benchmark_matches(
        docs,
        benchmark,
        min_words,
        text_column,
        item_column,
        shard_bytes,
        benchmark_bytes,
    )
    matches = col("matches")
    longest_match = array_max(
        transform(matches, lambda match: match["end"] - match["start"])
    )
    return unwrap_rows(
        matches_df,
        {
            "n_words": col("n_words"),
            "n_hit": covered_length(merge_spans(matches)),
            "longest_match": zeroifnull(longest_match),
            "matches": sort_array(matches),
            "contaminated": size(matches) > 0,
        },
    )


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    text_column: str = "text",
    item_column: str = "item_id",
) -> DataFrame:
    """Drop the documents that ``find_benchmark_matches`` would flag, leaving the columns unchanged."""
    matches_df = _with_benchmark_matches(
        docs,
        benchmark,
        min_words,
        text_column,
        item_column,
        SHARD_BYTES,
        BENCHMARK_BYTES,
    )
    return unwrap_rows(matches_df.filter(size("matches") == 0))


def _with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int,
    text_column: str,
    item_column: str,
    shard_bytes: int,
    benchmark_bytes: int,
) -> DataFrame:
    """Return each document wrapped in a ``row`` struct, with its ``n_words`` and ``matches``."""
    if min_words < 1:
        raise ValueError("min_words must be positive")
    items = benchmark.select(
        column(item_column).alias("item"), utf8_bytes("text").alias("text")
    ).distinct()
    num_chunks = math.ceil(
        (items.agg(F.sum(length("text") + 16)).first()[0] or 1) / benchmark_bytes
    )
    match_type = f"struct<start: int, end: int, item: {get_column_type(items, 'item')}, item_start: int>"
    rows = wrap_rows(docs, array().cast(f"array<{match_type}>").alias("matches"))
    schema = StructType(
        [
            *rows.schema.toNullable(),
            *StructType.fromDDL(f"n_words long, found array<{match_type}>"),
        ]
    )
    for chunk_id in range(num_chunks):
        chunk = items.filter(
            pmod(xxhash64("item", "text"), lit(num_chunks)) == chunk_id
        ).toArrow()
        items_bc = docs.sparkSession.sparkContext.broadcast(
            _encode_benchmark_items(chunk)
        )
        shard_size = max(shard_bytes, chunk["text"].nbytes)
        search = partial(
            _search_batches,
            tests=items_bc,
            min_words=min_words,
            text=text_column,
            shard_bytes=shard_size,
        )
        rows = (
            (materialize(rows) if chunk_id else rows)
            .select("row", "matches")
            .mapInArrow(search, schema)
        )
        rows = rows.select(
            "row", "n_words", concat("matches", "found").alias("matches")
        )
    return rows


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize the texts, returning a flat array of words and each text's offset into it."""
    data, offsets = flatten_texts(texts)
    words, starts = extract_words(lowercase_ascii(data), ALPHANUMERIC)
    return words, np.searchsorted(starts, offsets)


def _append_separators(
    token_ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Append a -1 sentinel to each text so that matches cannot cross text boundaries."""
    return np.insert(token_ids.astype(np.int64), offsets[1:], -1), offsets + np.arange(
        len(offsets)
    )


def _encode_benchmark_items(
    items: pa.Table,
) -> tuple[pa.Array, pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode the items, returning item ids, vocabulary, token ids and item offsets."""
    words, offsets = _words(items["text"])
    encoded = words.dictionary_encode()
    return (
        items["item"].combine_chunks(),
        encoded.dictionary,
        *_append_separators(encoded.indices.to_numpy(), offsets),
    )


def _search_batches(
    batches: Iterable[pa.RecordBatch],
    tests: Broadcast,
    min_words: int,
    text: str,
    shard_bytes: int,
) -> Iterator[pa.RecordBatch]:
    item_ids, vocabulary, test, item_offsets = tests.value
    text_batches = (
        batch.append_column("text", batch["row"].field(text).fill_null(""))
        for batch in batches
    )
    for shard in iter_chunks(text_batches, "text", shard_bytes):
        words, word_offsets = _words(shard["text"])
        train, offsets = _append_separators(
            pc.index_in(words, vocabulary).fill_null(-1).to_numpy(), word_offsets
        )
        train = np.where(train < 0, len(vocabulary) + np.arange(len(train)), train)

        starts, lengths, items, test_starts = _find_longest_matches(
            train, test, item_offsets, min_words
        )
        starts_in_doc = starts - offsets[np.searchsorted(offsets, starts, "right") - 1]
        new_matches = pa.StructArray.from_arrays(
            [
                starts_in_doc.astype(np.int32),
                (starts_in_doc + lengths).astype(np.int32),
                item_ids.take(items),
                (test_starts - item_offsets[items]).astype(np.int32),
            ],
            ["start", "end", "item", "item_start"],
        )
        yield pa.record_batch(
            {
                "row": shard["row"],
                "matches": shard["matches"],
                "n_words": np.diff(word_offsets),
                "found": to_list_array(new_matches, np.searchsorted(starts, offsets)),
            }
        )


def _find_longest_matches(
    train: np.ndarray, test: np.ndarray, item_offsets: np.ndarray, min_words: int
) -> tuple[np.ndarray, ...]:
    """Return the ``train`` start, length, item and ``test`` start of each maximal match, sorted by ``train`` start.

    Each test suffix tracks the suffix array interval that matches its prefix, narrowing it one word at a time.
    A training suffix's match with an item ends once it is no longer in any of that item's intervals.
    """
    suffix_array = build_suffix_array(train)[0]
    stride = len(train) + 1
    token_to_item = offsets_to_parent_indices(item_offsets)
    min_lengths = np.clip(np.diff(item_offsets) - 1, 1, min_words)
    suffixes = np.flatnonzero(
        item_offsets[token_to_item + 1] - 1 - np.arange(len(test))
        >= min_lengths[token_to_item]
    )
    first_tokens = train[suffix_array]
    low, high = np.searchsorted(first_tokens, test[suffixes]), np.searchsorted(
        first_tokens, test[suffixes], "right"
    )
    matches = [np.zeros((4, 0), np.int64)]
    depth = 1
    is_active = low < high

    while is_active.any():
        suffixes, low, high = suffixes[is_active], low[is_active], high[is_active]
        next_tokens = test[suffixes + depth]
        next_low = _lower_bound(train[depth:], suffix_array, next_tokens, low, high)
        next_high = _lower_bound(
            train[depth:], suffix_array, next_tokens + 1, next_low, high
        )
        # Prune a suffix if the preceding suffix covers all its occurrences, since that one always matches longer.
        is_covered = np.zeros(len(suffixes), bool)
        is_covered[1:] = (np.diff(suffixes) == 1) & (
            (next_high - next_low)[:-1] == (high - low)[1:]
        )

        eligible = np.flatnonzero(
            ~is_covered & (depth >= min_lengths[token_to_item[suffixes]])
        )
        if len(eligible):
            shift = token_to_item[suffixes[eligible]] * stride
            keys, intervals = _interval_difference(
                *(shift + bound[eligible] for bound in (low, high, next_low, next_high))
            )
            completed = (
                suffix_array[keys % stride],
                np.full(len(keys), depth),
                keys // stride,
                suffixes[eligible[intervals]],
            )
            matches.append(np.stack(completed))
        low, high, depth, is_active = (
            next_low,
            next_high,
            depth + 1,
            ~is_covered & (next_low < next_high),
        )

    starts, lengths, items, _ = candidates = np.concatenate(matches, axis=1)
    sort_order = np.lexsort((-lengths, starts, items))
    end_keys = (items * stride + starts + lengths)[sort_order]
    maximal_indices = sort_order[
        end_keys > np.maximum.accumulate(np.append(-1, end_keys))[:-1]
    ]
    return tuple(
        candidates[
            :, maximal_indices[np.argsort(starts[maximal_indices], kind="stable")]
        ]
    )


def _lower_bound(
    tokens: np.ndarray,
    suffix_array: np.ndarray,
    targets: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    """Binary-search each interval of ``suffix_array`` for the first position whose token is at least its target."""
    low, high = low.copy(), high.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        mid = (low[active] + high[active]) // 2
        is_less = tokens[suffix_array[mid]] < targets[active]
        low[active[is_less]], high[active[~is_less]] = mid[is_less] + 1, mid[~is_less]
        active = active[low[active] < high[active]]
    return low


def _interval_difference(
    low: np.ndarray, high: np.ndarray, next_low: np.ndarray, next_high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions in an original interval but no narrowed one, and a containing interval's index for each.

    Intervals at the same depth are equal or disjoint, so the difference lies between the sorted bounds of both sets.
    """
    unique_lows, unique_indices = np.unique(low, return_index=True)
    is_nonempty = next_low < next_high
    starts = np.sort(np.concatenate((unique_lows, np.unique(next_high[is_nonempty]))))
    ends = np.sort(
        np.concatenate((np.unique(next_low[is_nonempty]), high[unique_indices]))
    )
    positions = ranges(starts, ends - starts)
    return (
        positions,
        unique_indices[np.searchsorted(unique_lows, positions, "right") - 1],
    )
