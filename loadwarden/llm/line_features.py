"""Line-level numeric text features that apply to any whitespace-delimited language."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from loadwarden.llm.batches import (
    run_start_mask,
    flatten_texts,
    offsets_to_parent_indices,
)
from loadwarden.llm.words import (
    NOT_SPACE,
    build_byte_class,
    combine_hashes,
    classify_bytes,
    lowercase_ascii,
    find_word_bounds,
    hash_words,
)

FEATURE_NAMES = (
    "log_words",
    "log_word_length",
    "capitals",
    "digits",
    "symbols",
    "pauses",
    "beyond_ascii",
    "short_words",
    "letterless_words",
    "repeats_in_line",
    "stutters",
    "repeated_phrases",
    "opens_sentence",
    "closes_sentence",
)

_UPPERCASE = build_byte_class(string.ascii_uppercase)
_DIGIT = build_byte_class(string.digits)
_LETTER = build_byte_class(string.ascii_letters, beyond_ascii=True)
_NON_ASCII = build_byte_class("", beyond_ascii=True)
_CLAUSE_PUNCTUATION = build_byte_class(".,;:")
_SYMBOL = build_byte_class(string.punctuation) & ~_CLAUSE_PUNCTUATION
_SENTENCE_END = build_byte_class(".!?\"')")


class Lines(NamedTuple):
    """Features, non-whitespace byte lengths and line numbers of non-blank lines, with per-text offsets."""

    features: np.ndarray
    lengths: np.ndarray
    numbers: np.ndarray
    offsets: np.ndarray


def extract_line_features(texts: pa.Array) -> Lines:
    """Compute features for every non-blank line. Each text's features are independent of the other texts."""
    data, byte_offsets = flatten_texts(texts)
    starts, ends = find_word_bounds(data, NOT_SPACE)
    if not len(starts):
        return Lines(
            np.zeros((0, len(FEATURE_NAMES)), np.float32),
            starts,
            starts,
            np.zeros_like(byte_offsets),
        )
    all_line_starts = np.append(0, np.flatnonzero(data == ord("\n")) + 1)
    all_word_offsets = np.searchsorted(starts, all_line_starts)
    nonblank_lines = np.flatnonzero(np.diff(all_word_offsets))
    line_starts = all_line_starts[nonblank_lines]
    word_offsets = np.append(all_word_offsets[nonblank_lines], len(starts))
    offsets = np.searchsorted(line_starts, byte_offsets)
    word_counts = np.diff(word_offsets)
    word_to_line = offsets_to_parent_indices(word_offsets)
    line_to_text = offsets_to_parent_indices(offsets)
    lengths = np.add.reduceat(ends - starts, word_offsets[:-1])

    def count_bytes(byte_class: np.ndarray) -> np.ndarray:
        return np.diff(
            np.searchsorted(
                np.flatnonzero(classify_bytes(data, byte_class)),
                np.append(line_starts, len(data)),
            )
        )

    def compute_word_ratio(mask: np.ndarray) -> np.ndarray:
        return np.bincount(word_to_line[mask], minlength=len(word_counts)) / word_counts

    def compute_duplicate_ratio(
        hashes: np.ndarray, line_indices: np.ndarray
    ) -> np.ndarray:
        """Return each line's ratio of previously seen hashes to words. Line indices are packed into the low bits."""
        bits = len(word_counts).bit_length()
        sorted_keys = np.sort(hashes >> bits << bits | line_indices.astype(np.uint64))
        duplicate_line_indices = sorted_keys[~run_start_mask(sorted_keys >> bits)] & (
            (1 << bits) - 1
        )
        return (
            np.bincount(
                duplicate_line_indices.astype(np.int64), minlength=len(word_counts)
            )
            / word_counts
        )

    hashes = hash_words(lowercase_ascii(data), starts, ends)
    line_word_keys = combine_hashes([word_to_line.astype(np.uint64), hashes])
    text_word_keys = hashes + line_to_text[word_to_line].astype(np.uint64)
    features = {
        "log_words": np.log(word_counts),
        "log_word_length": np.log(lengths / word_counts),
        "capitals": count_bytes(_UPPERCASE) / lengths,
        "digits": count_bytes(_DIGIT) / lengths,
        "symbols": np.sqrt(count_bytes(_SYMBOL) / lengths),
        "pauses": np.minimum(count_bytes(_CLAUSE_PUNCTUATION) / word_counts, 1),
        "beyond_ascii": count_bytes(_NON_ASCII) / lengths,
        "short_words": compute_word_ratio(ends - starts <= 3),
        "letterless_words": compute_word_ratio(
            ~_LETTER[data[starts]] & ~_LETTER[data[(starts + ends) // 2]]
        ),
        "repeats_in_line": compute_duplicate_ratio(line_word_keys, word_to_line),
        "stutters": compute_word_ratio(~run_start_mask(line_word_keys)),
        "repeated_phrases": compute_duplicate_ratio(
            combine_hashes(
                [text_word_keys[:-2], text_word_keys[1:-1], text_word_keys[2:]]
            ),
            word_to_line[2:],
        ),
        "opens_sentence": _UPPERCASE[data[starts[word_offsets[:-1]]]],
        "closes_sentence": _SENTENCE_END[data[ends[word_offsets[1:] - 1] - 1]],
    }
    line_numbers = (
        nonblank_lines - np.searchsorted(all_line_starts, byte_offsets)[line_to_text]
    )
    return Lines(
        np.column_stack([features[name] for name in FEATURE_NAMES]).astype(np.float32),
        lengths,
        line_numbers,
        offsets,
    )
