"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from fractions import Fraction

import pytest

from loadwarden.llm import near_duplicates
from loadwarden.llm.components import connected_components
from loadwarden.llm.near_duplicates import (
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from tests.llm import plain
from tests.llm.plain import documents, apply_random_edits, generate_text
from tests.support import assert_same_rows


def numbered_words(start: int, end: int) -> str:
    return " ".join(f"n{number}" for number in range(start, end))


@pytest.fixture(scope="module")
def tangled():
    """Return edited copies above and below the threshold, a long similarity chain, a shared passage and edge cases."""
    long_text = generate_text(1, 20_000)
    passage = generate_text(2, 100)
    return [
        *(
            apply_random_edits(
                generate_text(group, 120), f"{group} {variant}", variant % 5
            )
            for group in range(3, 9)
            for variant in range(25)
        ),
        *(numbered_words(8 * step, 8 * step + 100) for step in range(40)),
        *(
            f"{passage} {generate_text(-suffix_length, suffix_length)}"
            for suffix_length in range(10, 50)
        ),
        *(generate_text(seed, 8, vocabulary=2) for seed in range(60)),
        *[generate_text(9, 50)] * 20,
        long_text,
        apply_random_edits(long_text, 0, 300),
        apply_random_edits(long_text, 1, 600),
        *[None, "", " \n", "one", "ONE", "É b", "é b", "a b", "a b", "a\x0bb"],
    ]


@pytest.mark.parametrize(
    ("threshold", "width", "cell_sets"), [("0.8", 5, 128), ("0.8", 5, 4), ("0.5", 3, 8)]
)
def test_clusters_match_connected_components_of_all_similar_pairs(
    spark, tangled, threshold, width, cell_sets
):
    clusters = cluster_near_duplicates(
        documents(spark, tangled), float(threshold), width, cell_sets=cell_sets
    )
    assert_same_rows(
        clusters,
        plain.expected_near_duplicate_rows(tangled, Fraction(threshold), width),
    )


def test_join_finds_all_similar_pairs_of_distinct_shingle_sets(spark, tangled):
    shingle_sets = list(map(plain.shingles, tangled))
    canonical_ids = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    pairs, members = find_similar_pairs(documents(spark, tangled), cell_sets=8)
    assert_same_rows(members, enumerate(canonical_ids))
    expected = [
        (a, b, similarity)
        for (a, b), similarity in plain.links(shingle_sets).items()
        if (canonical_ids[a], canonical_ids[b]) == (a, b)
    ]
    assert_same_rows(pairs, expected)


def test_threshold_is_inclusive_and_null_or_duplicate_ids_only_affect_cluster_labels(
    spark,
):
    rows = [
        (5, numbered_words(0, 104)),
        (6, numbered_words(0, 84)),
        (7, numbered_words(200, 304)),
        (8, numbered_words(200, 283)),
        (None, numbered_words(0, 104)),
        (None, "alone"),
        *[(9, "said twice")] * 2,
        (9, "another text"),
        (3, "another text"),
    ]
    assert_same_rows(
        cluster_near_duplicates(plain.with_conflicting_columns(documents(spark, rows))),
        [
            (5, 100, 5),
            (6, 80, 5),
            (7, 100, 7),
            (8, 79, 8),
            (None, 100, 5),
            (None, 1, None),
        ]
        + [(9, 1, 9), (9, 1, 9), (9, 1, 3), (3, 1, 3)],
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 200)
    rows = [
        (4, text),
        (2, apply_random_edits(text, 1, 1)),
        (None, text),
        (7, "twice"),
        (7, "twice"),
        (8, None),
        (9, None),
    ]
    deduplicated = drop_near_duplicates(
        plain.with_conflicting_columns(documents(spark, rows))
    )
    assert sorted(row.doc_id for row in deduplicated.collect()) == [
        2,
        7,
        8,
        9,
    ] and plain.preserves_conflicting_columns(deduplicated)


def filled_form(number: int) -> str:
    words = generate_text(1, 150).split()
    words[20::40] = generate_text(number, 4, vocabulary=100).split()
    return " ".join(words)


@pytest.mark.parametrize(
    "member",
    [
        lambda number: apply_random_edits(generate_text(1, 150), number, number % 4),
        filled_form,
    ],
)
def test_large_cluster_avoids_all_pairs_comparison(spark, monkeypatch, member):
    original_with_blocks = near_duplicates._with_blocks
    pair_counts = []

    def with_blocks_spy(pairs, blocks):
        pair_counts.append(pairs.count())
        return original_with_blocks(pairs, blocks)

    monkeypatch.setattr(near_duplicates, "_with_blocks", with_blocks_spy)
    clusters = cluster_near_duplicates(
        documents(spark, map(member, range(2000))), cell_sets=30
    )
    assert {row.component_id for row in clusters.collect()} == {0}
    assert sum(pair_counts) < 3 * 2000


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_connected_components_on_shuffled_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(100), 100)
    edges = [*zip(path, path[1:]), *((199, leaf) for leaf in range(100, 199))]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(130)]
    expected = [
        (node, root)
        for node, root in enumerate(plain.find_connected_components(400, edges))
        if node != root
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a long, b long")), expected
    )
