"""Tests for exact nearest-neighbour search against a brute-force all-pairs reference."""

import math
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import pytest

from loadwarden.llm import neighbours
from loadwarden.llm.neighbours import nearest_neighbours
from tests.llm import plain
from tests.support import assert_same_rows


def best(queries, candidates, k, metric):
    def compute_score(query_vector, candidate_vector):
        pairs = zip_longest(query_vector, candidate_vector, fillvalue=0)
        return sum(
            -((a - b) ** 2) if metric == "euclidean" else a * b for a, b in pairs
        )

    for query_id, query_vector in queries:
        ranked = sorted(
            (-compute_score(query_vector, vector), candidate_id)
            for candidate_id, vector in candidates
            if candidate_id != query_id
        )
        yield from (
            (query_id, rank, candidate_id, -negated_score)
            for rank, (negated_score, candidate_id) in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize("metric", neighbours.METRICS)
@pytest.mark.parametrize(("kind", "block_bytes"), [("long", 1 << 25), ("double", 8000)])
def test_results_are_exact_with_many_ties_regardless_of_block_size(
    spark, metric, kind, block_bytes
):
    rng = np.random.default_rng(1)
    vectors = np.vstack(
        (
            rng.integers(-3, 4, (300, 21)),
            np.cumsum(rng.integers(-2, 3, (300, 21)), axis=1),
        )
    )
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.astype(int if kind == "long" else float).tolist()))
    embeddings = spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>")
    result = nearest_neighbours(
        embeddings.filter("vec_id % 7 = 0"),
        embeddings,
        4,
        metric,
        block_bytes=block_bytes,
    )
    assert_same_rows(result, best(rows[::7], rows, 4, metric))


def test_finer_segments_give_tighter_upper_bounds_on_scores():
    vectors = np.cumsum(np.random.default_rng(1).normal(size=(200, 64)), axis=1)
    block = neighbours._VectorBlock(
        pa.table({"id": range(200), "vector": vectors.tolist()}), 64
    )
    bounds = [level @ level.T for level in (*block.statistics, vectors)]
    assert len(bounds) == 4 and all(
        (coarse >= fine - 1e-6).all() for coarse, fine in zip(bounds, bounds[1:])
    )
    fifth_best = np.sort(bounds[-1], axis=1)[:, -5:-4]
    assert (bounds[-2] >= fifth_best).mean() < 0.06


def test_short_vectors_are_zero_padded_and_invalid_rows_are_skipped(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (2, [3.0]),
        (3, []),
        (4, [0.0, -1.0, 5.0]),
    ]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    embeddings = plain.with_conflicting_columns(
        spark.createDataFrame(
            valid_rows + invalid_rows, "vec_id long, embedding array<float>"
        )
    )
    assert_same_rows(
        nearest_neighbours(embeddings, embeddings, 9),
        best(dict(valid_rows).items(), valid_rows, 9, "inner_product"),
    )


def test_integer_scores_stay_exact_beyond_double_precision(spark):
    rows = [
        ("q", [2**31, 1]),
        ("a", [2**31, 2]),
        ("b", [2**31, 3]),
        ("huge", [2**62, 0]),
    ]
    embeddings = spark.createDataFrame(rows, "vec_id string, embedding array<long>")
    expected = [
        ("q", 1, "huge", 9 * 10**18),
        ("q", 2, "b", 2**62 + 3),
        ("q", 3, "a", 2**62 + 2),
    ]
    assert_same_rows(
        nearest_neighbours(embeddings.filter("vec_id = 'q'"), embeddings, 3), expected
    )


def test_empty_input_or_self_match_returns_no_rows(spark):
    embeddings = spark.createDataFrame(
        [(1, [1.0])], "vec_id long, embedding array<double>"
    )
    for queries, candidates in [
        (embeddings, embeddings),
        (embeddings.limit(0), embeddings),
        (embeddings, embeddings.limit(0)),
    ]:
        assert nearest_neighbours(queries, candidates, 3).collect() == []
