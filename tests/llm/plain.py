"""Naive reference implementations of the corpus operators, and synthetic text generators for comparison tests."""

import random
import re
import string
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, groupby

from hypothesis import settings

deterministic_settings = settings(deadline=None, derandomize=True, max_examples=300)

DOCUMENT_COLUMNS = "doc_id long, text string"
# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "row",
    "key",
    "spans",
    "set",
    "draw",
    "lines",
    "places",
    "host",
    "group",
    "range",
    "start",
    "a.b",
)

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(text: str, seed, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def documents(spark, rows):
    """Build a documents DataFrame from (id, text) pairs, or from texts with IDs assigned from 0."""
    records = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return spark.createDataFrame(records, DOCUMENT_COLUMNS)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in INTERNAL_COLUMN_NAMES)
    )


def preserves_conflicting_columns(result_df) -> bool:
    rows = result_df.collect()
    return bool(rows) and all(
        row[name] == "mine" for row in rows for name in INTERNAL_COLUMN_NAMES
    )


def runs(flags) -> list[tuple[int, int]]:
    grouped = (
        (flag, [index for index, _ in run])
        for flag, run in groupby(enumerate(flags), key=lambda item: item[1])
    )
    return [(indices[0], indices[-1] + 1) for flag, indices in grouped if flag]


def remove_repeated_spans(
    texts, window: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the removed spans and remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + window]
        for data in encoded
        for start in range(len(data) - window + 1)
    )
    results = []
    for data in encoded:
        mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if counts[data[start : start + window]] > 1:
                mask[start : start + window] = b"\1" * window
        results.append(
            (
                runs(mask),
                bytes(
                    byte for byte, is_duplicate in zip(data, mask) if not is_duplicate
                ),
            )
        )
    return results


def tokenize_on_whitespace(text) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


def shingles(text, width: int = 5) -> frozenset:
    words = tokenize_on_whitespace(text)
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
        if words
    )


def links(sets, threshold=Fraction(4, 5)) -> dict[tuple[int, int], float]:
    overlaps = (
        ((a, b), len(sets[a] & sets[b])) for a, b in combinations(range(len(sets)), 2)
    )
    jaccard = {
        (a, b): Fraction(size, len(sets[a]) + len(sets[b]) - size)
        for (a, b), size in overlaps
        if size
    }
    return {
        pair: float(similarity)
        for pair, similarity in jaccard.items()
        if similarity >= threshold
    }


def find_connected_components(num_nodes: int, edges) -> list[int]:
    """Label each node in ``range(num_nodes)`` with the smallest node ID in its connected component."""
    neighbours = defaultdict(list)
    component_ids = [None] * num_nodes
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    for root in range(num_nodes):
        stack = [root]
        while stack:
            if component_ids[node := stack.pop()] is None:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids


def expected_near_duplicate_rows(
    texts, threshold=Fraction(4, 5), width: int = 5
) -> list[tuple[int, int, int]]:
    sets = [shingles(text, width) for text in texts]
    return list(
        zip(
            range(len(sets)),
            map(len, sets),
            find_connected_components(len(sets), links(sets, threshold)),
        )
    )


def bare_words(text) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_ASCII_LOWER)
    )


def compute_contamination(texts, items, window: int = 10) -> list[tuple[int, int, set]]:
    """Return the word count, matched word count and matching benchmark item IDs for each text."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = bare_words(text)
        for start in range(max(len(words) - window, 0) + 1 if words else 0):
            ngram_index[tuple(words[start : start + window])].add(item_id)
    lengths, results = set(map(len, ngram_index)), []
    for words in map(bare_words, texts):
        matched_positions, matched_items = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if (ngram := tuple(words[start : start + length])) in ngram_index:
                    matched_positions.update(range(start, start + length))
                    matched_items |= ngram_index[ngram]
        results.append((len(words), len(matched_positions), matched_items))
    return results
