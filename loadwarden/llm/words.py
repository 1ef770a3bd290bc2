"""Vectorized word tokenization and hashing."""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from loadwarden.llm.batches import lengths_to_offsets

WHITESPACE = " \t\n\v\f\r"

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LEADING_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_byte_class(characters: str, beyond_ascii: bool = False) -> np.ndarray:
    """Build a byte lookup table that flags the ASCII ``characters``. Non-ASCII bytes map to ``beyond_ascii``."""
    table = np.full(256, beyond_ascii)
    table[:128] = [chr(code) in characters for code in range(128)]
    return table


NOT_SPACE = ~build_byte_class(WHITESPACE)
ALPHANUMERIC = build_byte_class(string.ascii_letters + string.digits, beyond_ascii=True)


def classify_bytes(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Compute ``table[data]`` for a boolean lookup table, without widening every byte to an index."""
    return np.frombuffer(data.tobytes().translate(table.tobytes()), bool)


def lowercase_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    return np.frombuffer(data.tobytes().lower(), np.uint8)


def find_word_bounds(
    data: np.ndarray, word_bytes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each maximal run of ``word_bytes``."""
    boundaries = np.flatnonzero(
        np.diff(classify_bytes(data, word_bytes), prepend=False, append=False)
    )
    return boundaries[::2].copy(), boundaries[1::2].copy()


def extract_words(
    data: np.ndarray, word_bytes: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the words as an Arrow array, along with their start offsets."""
    starts, ends = find_word_bounds(data, word_bytes)
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(ends - starts)),
        pa.py_buffer(data[classify_bytes(data, word_bytes)]),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers), starts


def sliding_uint64(data: np.ndarray | bytes) -> np.ndarray:
    """Return the 8-byte window at each offset as a little-endian uint64, zero-padded past the end."""
    return np.ndarray(len(data), "<u8", bytes(data) + bytes(8), strides=1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer in which every input bit affects every output bit."""
    values = (values ^ (values >> 32)) * _ODD_MULTIPLIER
    values ^= values >> 29
    values *= _ODD_MULTIPLIER
    values ^= values >> 32
    return values


def combine_hashes(parts: Sequence[np.ndarray]) -> np.ndarray:
    """Combine several hashes into one order-dependent hash."""
    combined = parts[0]
    for part in parts[1:]:
        combined = mix64(combined) + part
    return mix64(combined)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each word."""
    windows = sliding_uint64(data)
    lengths = ends - starts
    hashes = mix64(
        windows[starts] & _LEADING_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_indices = np.flatnonzero(lengths > 8)
    if len(long_indices):
        extra_chunk_counts = (lengths[long_indices] - 1) // 8
        offsets = lengths_to_offsets(extra_chunk_counts)
        byte_offsets = 8 * (
            np.arange(1, offsets[-1] + 1) - np.repeat(offsets[:-1], extra_chunk_counts)
        )
        remaining_bytes = (
            np.repeat(lengths[long_indices], extra_chunk_counts) - byte_offsets
        )
        chunks = (
            windows[np.repeat(starts[long_indices], extra_chunk_counts) + byte_offsets]
            & _LEADING_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[long_indices] += np.add.reduceat(
            combine_hashes([byte_offsets.astype(np.uint64), chunks]), offsets[:-1]
        )
    return hashes
