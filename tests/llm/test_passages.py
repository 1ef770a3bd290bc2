"""Tests for repeated-passage removal against a brute-force sliding-window reference."""

import random

import pytest

from loadwarden.llm import passages
from loadwarden.llm.passages import remove_repeated_passages
from tests.llm import plain
from tests.llm.plain import documents, generate_text
from tests.support import assert_same_rows


def assert_matches_reference(spark, rows, window, **options):
    docs = documents(spark, rows)
    ids, texts = zip(*docs.collect())
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            sum(end - start for start, end in spans),
            tuple(spans),
            retained_bytes,
        )
        for doc_id, text, (spans, retained_bytes) in zip(
            ids, texts, plain.remove_repeated_spans(texts, window)
        )
    ]
    actual = [
        (
            row.doc_id,
            row.n_bytes,
            row.n_removed,
            tuple(map(tuple, row.removed_spans)),
            bytes(row.kept),
        )
        for row in remove_repeated_passages(docs, window, **options).collect()
    ]
    assert_same_rows(actual, expected)


def test_handles_edge_case_rows_and_passages_at_the_length_threshold(spark):
    passage = generate_text(1, 200)
    long_text = generate_text(2, 30_000)
    rows = [
        None,
        "",
        "<" + passage[:400] + ">",
        "(" + passage[:400] + ")",
        "[" + passage[500:899] + "]",
        "{" + passage[500:899] + "}",
        "a" * 400,
        "b" * 401,
        "word " * 20_000,
        # The duplicate span starts and ends inside multi-byte UTF-8 characters.
        "à" + generate_text(3, 90) + "é",
        "Ġ" + generate_text(3, 90) + "è",
        long_text,
        long_text[32_500:33_100] + "|" + long_text[100_000:140_000],
        generate_text(4, 100) + " once more " + generate_text(4, 100),
        *[(20, generate_text(5, 100))] * 2,
        (21, generate_text(6, 100)),
        (21, generate_text(7, 100) + passage[:450]),
        (None, generate_text(8, 100)),
        (None, generate_text(9, 100) + generate_text(6, 100)),
    ]
    assert_matches_reference(spark, rows, 400)


def test_matches_do_not_cross_document_boundaries(spark):
    text = generate_text(1, 300)
    assert_matches_reference(spark, [text[:900], text[900:], text[600:1200]], 400)


@pytest.mark.parametrize("window", [1, 5, 12, 70])
def test_small_alphabet_texts_match_reference(spark, window):
    rng = random.Random(window)
    texts = [
        "".join(rng.choices(["a", "b", "\n", "\0", "ab" * 9], k=rng.randrange(60)))
        for _ in range(30)
    ]
    assert_matches_reference(spark, texts, window)


def test_skewed_passage_is_split_to_fit_the_block_size(spark):
    line = generate_text(1, 30)
    passage = generate_text(2, 90)
    texts = [
        f"{generate_text(-n, 80)} {line if n % 2 else passage} {generate_text(n + 9, 80)}"
        for n in range(3, 63)
    ]
    assert_matches_reference(spark, texts + texts[:10], 400, block_bytes=2000)


def test_near_duplicates_do_not_inflate_the_digest_join(spark, monkeypatch):
    original_lookup = passages.lookup
    join_row_counts = []

    def lookup_spy(df, lookup_df, key, *args):
        result = original_lookup(df, lookup_df, key, *args)
        if key == "digest":
            join_row_counts.append(result.count())
        return result

    monkeypatch.setattr(passages, "lookup", lookup_spy)
    text = generate_text(1, 250)
    rng = random.Random(1)
    # These edits are synthetic. Each of the last ten texts shares one edit with an earlier text.
    positions = [rng.randrange(len(text)) for _ in range(300)]
    texts = [
        f"{text[:position]}<{index}>{text[position:]}"
        for index, position in enumerate(positions)
    ]
    texts += [
        f"{variant[:position]}!{variant[position:]}"
        for variant, position in zip(texts, positions[-10:])
    ]
    assert_matches_reference(spark, texts, 400, block_bytes=30_000)
    assert sum(join_row_counts) < sum(map(len, texts)) / 100


def test_extra_columns_are_preserved_and_existing_output_columns_are_overwritten(spark):
    docs = plain.with_conflicting_columns(documents(spark, ["x" * 500])).selectExpr(
        "*", "'old' AS kept"
    )
    result = remove_repeated_passages(docs)
    assert plain.preserves_conflicting_columns(result) and result.first().kept == b""


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
