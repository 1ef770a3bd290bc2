"""Conversions between the Arrow batches that Spark passes to a task and flat NumPy arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20


def iter_chunks(
    batches: Iterable[pa.RecordBatch], text: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of rows with about ``chunk_bytes`` bytes in the column named by ``text``. Rows are never split."""
    for batch in batches:
        for start, end in iter_runs(
            lengths_to_offsets(pc.binary_length(batch[text]).to_numpy())[:-1]
            // chunk_bytes
        ):
            yield batch.slice(start, end - start)


def iter_chunks_by_key(
    batches: Iterable[pa.RecordBatch], key: str, text: str, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Like ``iter_chunks``, for rows sorted by the numeric column ``key``. A key is never split across chunks."""
    buffer, buffered_bytes = [], 0
    for chunk in iter_chunks(batches, text, chunk_bytes // 4 + 1):
        buffer.append(chunk)
        buffered_bytes += pc.sum(pc.binary_length(chunk[text])).as_py()
        if buffered_bytes >= chunk_bytes:
            combined = pa.concat_batches(buffer)
            last_key_start = int(
                np.flatnonzero(run_start_mask(combined[key].to_numpy()))[-1]
            )
            buffer = [combined.slice(last_key_start)]
            buffered_bytes = 0
            if last_key_start:
                yield combined.slice(0, last_key_start)
    if buffer:
        yield pa.concat_batches(buffer)


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, each followed by a newline, and their offsets."""
    values = texts.cast(pa.large_binary()).to_pylist()
    return np.frombuffer(b"\n".join([*values, b""]), np.uint8), lengths_to_offsets(
        [len(value) + 1 for value in values]
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list array and the list offsets."""
    values = pc.list_flatten(lists).to_numpy(zero_copy_only=False)
    return values, lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def unpack_values(packed: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Like ``flatten_lists``, for numbers packed as bytes to avoid per-element processing in the JVM."""
    values = packed.to_pylist()
    return (
        np.frombuffer(b"".join(values), dtype),
        lengths_to_offsets(list(map(len, values))) // np.dtype(dtype).itemsize,
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and offsets. The inverse of ``flatten_lists``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent item for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def iter_runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the start and exclusive end index of each run of equal values."""
    starts = np.flatnonzero(run_start_mask(values)).tolist()
    return zip(starts, [*starts[1:], len(values)])
