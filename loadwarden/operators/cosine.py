"""Exact similarity join that matches sparse vectors to higher-ranked ones using prefix filtering.

Each vector's terms are ordered from rarest to most frequent. Its suffix norm (``tail``) at a term is the L2 norm of
its weights from that term onward. The dot product of two vectors is bounded by the product of their suffix norms at
their first shared term. This avoids an all-pairs comparison: the full dot product is computed only for pairs that
share a term where both suffix norms are large enough.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, lit, max_by, sqrt, struct, when

from loadwarden.operators.joins import anti_join, lookup, tiled_join
from loadwarden.operators.ordered import (
    GroupTotal,
    RunningTotal,
    descending,
    with_preceding,
)
from loadwarden.scratch import condensed, materialize

# Sum products as integer multiples of 1/_FIXED_POINT_SCALE so results do not depend on row order.
_FIXED_POINT_SCALE = 10**12


@condensed
def nearest_centres(entries: DataFrame, threshold: float) -> DataFrame:
    """Return the nearest ``centre`` for each non-centre ``vector`` that is similar to at least one centre.

    ``entries`` has one row per ``vector`` and integer ``term``, with a positive ``weight`` and the vector's unique
    ``rank``. Each vector's L2 norm must be at most 1. Two vectors are similar if their dot product is at least
    ``threshold``. A centre is a vector that is not similar to any vector with a greater ``rank``.
    """
    if threshold <= 0:
        raise ValueError("the threshold must be positive")
    entries = _with_tails(entries)
    # Relax the pruning threshold slightly to allow for rounding error in the products.
    prune_threshold = threshold * (1 - 1e-6)
    prefixes = entries.filter(col("tail") >= prune_threshold).select(
        "term", "tail", struct("rank", "vector", "terms")
    )
    members = prefixes.toDF("term", "member_tail", "member")
    centres = prefixes.toDF("term", "centre_tail", "centre")
    is_candidate = (col("member_tail") * col("centre_tail") >= prune_threshold) & (
        col("member") != col("centre")
    )
    is_outranked = col("centre.rank") < col("member.rank")

    # Compare against only the top-ranked vector per term first. This rules out most of a large cluster as
    # centres, which avoids pairing all of its members with each other below.
    top_ranked = F.max(struct("centre", "centre_tail")).alias("best")
    top_centres = centres.groupBy("term").agg(top_ranked).select("term", "best.*")
    initial_matches = materialize(
        _filter_similar_pairs(
            lookup(members, top_centres, "term").filter(is_candidate),
            entries,
            threshold,
        )
    )
    candidate_centres = materialize(
        anti_join(
            centres, initial_matches.select(col("member").alias("centre")), "centre"
        )
    )

    # If the product of two suffix norms meets the threshold, at least one of them is >= its square root.
    is_high_norm_member, is_high_norm_centre = (
        col(name) >= math.sqrt(prune_threshold)
        for name in ("member_tail", "centre_tail")
    )
    candidate_pairs = tiled_join(
        members, candidate_centres.filter(is_high_norm_centre), "term"
    ).unionByName(
        tiled_join(
            members.filter(is_high_norm_member),
            candidate_centres.filter(~is_high_norm_centre),
            "term",
        )
    )
    similar_pairs = materialize(
        _filter_similar_pairs(candidate_pairs.filter(is_candidate), entries, threshold)
    )
    return (
        anti_join(similar_pairs, similar_pairs.filter(is_outranked), "centre")
        .groupBy("member.vector")
        .agg(max_by("centre.vector", struct("product", "centre.rank")).alias("centre"))
    )


def _to_fixed_point(value: Column) -> Column:
    return ceil(value * _FIXED_POINT_SCALE)


def _with_tails(entries: DataFrame) -> DataFrame:
    """Keep terms shared by multiple vectors, adding the suffix norm (``tail``) and vector's term count (``terms``)."""
    doc_frequencies = (
        entries.groupBy("term")
        .agg(count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    squared_weight = _to_fixed_point(col("weight") ** 2)
    entries_with_totals = with_preceding(
        materialize(lookup(entries, doc_frequencies, "term", "inner")),
        ["vector"],
        [descending("holders"), "term"],
        commoner=RunningTotal(squared_weight),
        terms=GroupTotal(lit(1)),
    )
    suffix_norm = sqrt((col("commoner") + squared_weight) / _FIXED_POINT_SCALE)
    return materialize(
        entries_with_totals.select(
            "vector", "rank", "term", "weight", "terms", suffix_norm.alias("tail")
        )
    )


def _filter_similar_pairs(
    candidates: DataFrame, entries: DataFrame, threshold: float
) -> DataFrame:
    """Return the (``member``, ``centre``) pairs whose dot product is at least ``threshold``.

    The fixed-point ``product`` is summed over the terms of whichever vector has fewer.
    """
    is_member_shorter = col("member.terms") <= col("centre.terms")
    vectors = col("member.vector"), col("centre.vector")
    shorter, longer = (
        when(is_member_shorter, left).otherwise(right)
        for left, right in (vectors, vectors[::-1])
    )
    pairs = candidates.select(
        "member", "centre", shorter.alias("vector"), longer.alias("other")
    ).distinct()
    weights = entries.select("vector", "term", "weight")
    pair_terms = tiled_join(materialize(pairs), weights, "vector")
    return (
        lookup(
            pair_terms,
            weights.toDF("other", "term", "theirs"),
            ["other", "term"],
            "inner",
        )
        .groupBy("member", "centre")
        .agg(F.sum(_to_fixed_point(col("weight") * col("theirs"))).alias("product"))
        .filter(col("product") >= threshold * _FIXED_POINT_SCALE)
    )
