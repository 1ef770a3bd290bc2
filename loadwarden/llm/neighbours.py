"""Exact top-k search using multi-resolution segment statistics (Hwang, Han and Ahn, 2012).

Split two vectors into the same segments. Within a segment of length n, their squared distance is at least n times
the sum of the squared differences of their means and of their standard deviations. Equivalently, their inner product
is at most n times the sum of the two products. Fewer segments give a cheap, loose bound, and more give a tighter one.
A candidate is pruned without scoring if its bound at any resolution is worse than the current top k.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from loadwarden.functions.names import column
from loadwarden.llm.batches import run_start_mask, flatten_lists
from loadwarden.llm.rows import get_column_type
from loadwarden.scratch import condensed, materialize
from loadwarden.session import shuffle_partitions

METRICS = ("inner_product", "euclidean")

_QUERY_BATCH_SIZE = 256
_CANDIDATE_BATCH_SIZE = 2048
_MAX_SCORE = 9 * 10**18


@condensed
def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: str = "inner_product",
    skip_own_id: bool = True,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_bytes: int = 1 << 25,
) -> DataFrame:
    """Return up to ``k`` best candidates per query as ``query_id``, ``rank``, ``neighbour_id`` and ``score``.

    The score is the inner product, or the negative squared distance for ``euclidean``, so higher is always better.
    Ties are broken by smallest id. Integer vectors get exact integer scores, clamped to [-9e18, 9e18].

    Both inputs are hash-partitioned into blocks of about ``block_bytes``. Each pair of blocks is a bounded unit of
    work that returns ``k`` rows per query, so neither input has to fit in memory.

    Rows with a null id, a null vector, or a null or non-finite component are excluded. Shorter vectors, including
    empty ones, are zero-padded. Duplicate candidates are listed once per occurrence. Queries with the same id share
    one result list, and duplicate query rows have no effect. Other columns are ignored. If either input is empty,
    the result is empty.
    """
    if k < 1 or metric not in METRICS:
        raise ValueError(f"k must be positive and the metric one of {METRICS}")
    inputs = queries, candidates
    is_integral = all(
        isinstance(df.schema[vector_column].dataType.elementType, IntegralType)
        for df in inputs
    )
    element_type = "bigint" if is_integral else "double"
    queries = materialize(
        _filter_valid_vectors(
            queries, id_column, vector_column, element_type
        ).distinct()
    )
    candidates = materialize(
        _filter_valid_vectors(candidates, id_column, vector_column, element_type)
    )

    (n_queries, query_width), (n_candidates, candidate_width) = (
        df.agg(count("*"), F.max("width")).first() for df in (queries, candidates)
    )
    width = max(query_width or 1, candidate_width or 1)
    rows_per_block = max(1, block_bytes // (8 * width))
    n_query_blocks = max(1, math.ceil(n_queries / rows_per_block))
    blocks_for_parallelism = min(
        shuffle_partitions(queries.sparkSession) // n_query_blocks, n_candidates // 512
    )
    n_candidate_blocks = max(
        1, math.ceil(n_candidates / rows_per_block), blocks_for_parallelism
    )

    def search(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_tile(
            query_table,
            candidate_table.sort_by("id"),
            width,
            k,
            metric == "euclidean",
            skip_own_id,
        )

    tile_keys = "query_block", "candidate_block"
    schema = f"query_id {get_column_type(queries, 'id')}, neighbour_id {get_column_type(candidates, 'id')}, score {element_type}"
    tile_results = (
        _replicate_to_tiles(queries, tile_keys, n_query_blocks, n_candidate_blocks)
        .groupBy(*tile_keys)
        .cogroup(
            _replicate_to_tiles(
                candidates, tile_keys[::-1], n_candidate_blocks, n_query_blocks
            ).groupBy(*tile_keys)
        )
        .applyInArrow(search, schema)
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "neighbour_id")
    )
    return tile_results.select(
        "query_id", rank.alias("rank"), "neighbour_id", "score"
    ).where(col("rank") <= k)


def is_finite(vector: Column) -> Column:
    """Check whether all components of a vector are finite, returning null for a null vector."""
    return forall(
        vector, lambda x: coalesce(F.abs(x.cast("double")) < math.inf, lit(False))
    )


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str, element_type: str
) -> DataFrame:
    vectors = df.select(
        column(id_column).alias("id"),
        column(vector_column).cast(f"array<{element_type}>").alias("vector"),
    )
    return vectors.where(col("id").isNotNull() & is_finite(col("vector"))).withColumn(
        "width", F.size("vector")
    )


def _replicate_to_tiles(
    df: DataFrame, tile_keys: Sequence[str], n_blocks: int, n_other_blocks: int
) -> DataFrame:
    """Hash each row into one block, and replicate it for every block of the other input."""
    return df.select(
        "id",
        "vector",
        pmod(xxhash64("id", "vector"), lit(n_blocks)).cast("int").alias(tile_keys[0]),
        explode(sequence(lit(0), lit(n_other_blocks - 1))).alias(tile_keys[1]),
    )


class _VectorBlock:
    """A matrix of vectors with their squared ``norms`` and segment statistics, ordered from coarse to fine."""

    def __init__(self, table: pa.Table, width: int):
        values, offsets = flatten_lists(table["vector"])
        self.ids = table["id"].to_numpy()
        self.vectors = np.zeros((len(table), width), values.dtype)
        self.vectors[np.arange(width) < np.diff(offsets)[:, None]] = values
        self.reals = self.vectors.astype(np.float64, copy=False)
        self.norms = np.einsum("ij,ij->i", self.reals, self.reals)
        resolutions = sorted({max(1, width // length) for length in (64, 16, 4)})
        self.statistics = [
            _segment_statistics(self.reals, n_segments) for n_segments in resolutions
        ]


def _segment_statistics(vectors: np.ndarray, n_segments: int) -> np.ndarray:
    """Compute each segment's mean and standard deviation, scaled so that two rows' inner product is the upper bound."""
    starts = np.arange(n_segments) * vectors.shape[1] // n_segments
    lengths = np.diff(starts, append=vectors.shape[1])
    means = np.add.reduceat(vectors, starts, axis=1) / lengths
    sums_of_squares = np.add.reduceat(
        (vectors - np.repeat(means, lengths, axis=1)) ** 2, starts, axis=1
    )
    return np.hstack((means * np.sqrt(lengths), np.sqrt(sums_of_squares)))


def _search_tile(
    queries: pa.Table,
    candidates: pa.Table,
    width: int,
    k: int,
    is_distance: bool,
    skip_own_id: bool,
) -> pa.Table:
    """Return the top ``k`` candidates for each query. Candidates must be sorted by id."""
    # Start with small blocks, since nothing can be pruned until k scores are known.
    candidate_blocks, start = [], 0
    while start < len(candidates):
        size = min(max(start, 32), _CANDIDATE_BATCH_SIZE)
        candidate_blocks.append(
            (start, _VectorBlock(candidates.slice(start, size), width))
        )
        start += size

    score_type = queries.schema.field("vector").type.value_type.to_pandas_dtype()
    empty_result = np.zeros(0, int), np.zeros(0, int), np.zeros(0, score_type)
    results = [empty_result]
    for query_start in range(0, len(queries), _QUERY_BATCH_SIZE):
        query_block = _VectorBlock(queries.slice(query_start, _QUERY_BATCH_SIZE), width)
        top_k = empty_result
        thresholds = np.full(
            len(query_block.ids),
            -np.inf if score_type is np.float64 else np.iinfo(np.int64).min,
        )
        has_k_results = np.zeros(len(query_block.ids), bool)
        for start, candidate_block in candidate_blocks:
            rows, columns = _prune_candidates(
                query_block,
                candidate_block,
                np.where(has_k_results, thresholds, -np.inf),
                is_distance,
                skip_own_id,
            )
            scores = _exact_scores(
                query_block, candidate_block, rows, columns, is_distance
            )
            # Compare strictly: the current top k have smaller ids, so they take precedence in ties.
            is_better = scores > thresholds[rows]
            rows, columns, scores = map(
                np.concatenate,
                zip(
                    top_k,
                    (rows[is_better], start + columns[is_better], scores[is_better]),
                ),
            )
            order = np.lexsort((columns, -scores, rows))
            ranks = np.arange(len(order))
            ranks -= np.maximum.accumulate(
                np.where(run_start_mask(rows[order]), ranks, 0)
            )
            top_k_indices = order[ranks < k]
            kth_indices = order[ranks == k - 1]
            top_k = rows[top_k_indices], columns[top_k_indices], scores[top_k_indices]
            thresholds[rows[kth_indices]], has_k_results[rows[kth_indices]] = (
                scores[kth_indices],
                True,
            )
        results.append((query_start + top_k[0], *top_k[1:]))
    rows, columns, scores = map(np.concatenate, zip(*results))
    return pa.table(
        {
            "query_id": queries["id"].take(rows),
            "neighbour_id": candidates["id"].take(columns),
            "score": scores,
        }
    )


def _prune_candidates(
    queries: _VectorBlock,
    candidates: _VectorBlock,
    thresholds: np.ndarray,
    is_distance: bool,
    skip_own_id: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs whose bound at every resolution, and then actual score, meets the query's threshold."""
    norms = np.add.outer(queries.norms, candidates.norms)
    # Minimum inner product required for each pair, minus a tolerance for floating-point error.
    min_products = (
        (thresholds[:, None] + norms) / 2 if is_distance else thresholds[:, None]
    ) - 1e-9 * norms
    is_candidate = queries.statistics[0] @ candidates.statistics[0].T >= min_products
    if skip_own_id:
        is_candidate &= queries.ids[:, None] != candidates.ids
    (rows, columns), min_products = np.nonzero(is_candidate), min_products[is_candidate]
    # Pairs that pass every bound are also filtered on their full inner product, so few need exact scoring.
    for left, right in zip(
        [*queries.statistics[1:], queries.reals],
        [*candidates.statistics[1:], candidates.reals],
    ):
        mask = _inner_products(left, right, rows, columns) >= min_products
        rows = rows[mask]
        columns = columns[mask]
        min_products = min_products[mask]
    return rows, columns


def _inner_products(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute inner products of row pairs. For many pairs, one matrix product is cheaper than gathering the rows."""
    if len(rows) * left.shape[1] > 2 * len(left) * len(right):
        return (left @ right.T)[rows, columns]
    return np.einsum("ij,ij->i", left[rows], right[columns])


def _exact_scores(
    queries: _VectorBlock,
    candidates: _VectorBlock,
    rows: np.ndarray,
    columns: np.ndarray,
    is_distance: bool,
) -> np.ndarray:
    """Score each pair separately, so that identical vectors get identical scores regardless of position."""

    def compute_scores(
        query_vectors: np.ndarray, candidate_vectors: np.ndarray
    ) -> np.ndarray:
        score_chunks = []
        for pair_indices in np.array_split(
            np.arange(len(rows)), len(rows) * query_vectors.shape[1] // (1 << 16) + 1
        ):
            left = query_vectors[rows[pair_indices]]
            right = candidate_vectors[columns[pair_indices]]
            score_chunks.append(
                -((left - right) ** 2).sum(axis=1)
                if is_distance
                else (left * right).sum(axis=1)
            )
        return np.concatenate(score_chunks)

    exact = compute_scores(queries.vectors, candidates.vectors)
    if (
        exact.dtype == np.float64
        or 2 * (queries.norms.max() + candidates.norms.max()) < _MAX_SCORE
    ):
        return exact
    # Integer overflow wraps around, so any final sum that fits in int64 is still correct.
    approx = compute_scores(queries.reals, candidates.reals)
    return np.where(
        np.abs(approx) < _MAX_SCORE,
        exact,
        np.sign(approx).astype(np.int64) * _MAX_SCORE,
    )
