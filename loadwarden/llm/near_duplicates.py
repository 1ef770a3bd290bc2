"""Exact Jaccard similarity join on word shingles, using a token-group matrix (Li, Yu and Koudas, 2021).

1. Deduplicate identical shingle sets, and prune those with too many unshared shingles to match any other.
2. Partition similar sets into groups. MinHash assigns likely matches to the same size-bounded cell, and the sets
   connected within it form a group. Each group is stored as its token union with one bitmap per member.
3. Build the matrix, with an entry for each token and each group whose union contains it. This bounds a set's
   overlap with any other group: with tokens sorted rarest first, the bound is the number of tokens remaining from
   the first one that the group contains.
4. Verify only the groups whose bound reaches the threshold. Tighten the bound to the number of the set's tokens in
   the union, then compare the remaining candidates with the group's members.

MinHash only determines the grouping, so a poor grouping affects runtime but never recall. A very large family of
near-duplicates spans many cells, but these share a few pivots and merge into one group, whose members are never
paired again. If many similar sets remain outside it, they are merged into it first to avoid comparing them pairwise.
"""

import math
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from loadwarden.llm.components import connected_components
from loadwarden.llm.rows import wrap_rows, utf8_bytes, row_key, unwrap_rows
from loadwarden.llm.shingles import summarize_sets
from loadwarden.llm.token_groups import (
    BLOCK_TYPE,
    PREFIX_TYPE,
    find_fronts,
    form_groups,
    linked_groups,
    linked_sets,
)
from loadwarden.operators.joins import anti_join, lookup, union_by_name, tiled_join
from loadwarden.scratch import condensed, materialize

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8
SETS_PER_CELL = 128

_TOKENS_PER_CELL = 1 << 19
_PAIRS_PER_ENTRY = 8
_BLOCKS_PER_TILE = 64
_GROWTH_FACTOR = 32


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
    cell_sets: int = SETS_PER_CELL,
) -> DataFrame:
    """Return each document's id, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Text is split on ASCII whitespace, with A to Z lowercased. A document's shingle set contains its distinct
    n-grams of ``shingle_words`` words, or a single shingle of all its words if it is shorter. Two documents match if
    their Jaccard similarity is greater than or equal to ``threshold``. Shingles are compared by 64-bit hash.
    ``cell_sets`` does not affect the result.

    Returns one row per input row and ignores other columns. Null texts and texts with no words match nothing.
    Duplicate rows match each other. Ids are only used to label components, and a label is null only if all ids in
    the component are null. Empty input produces an empty result.
    """
    clusters = _compute_clusters(
        _texts(docs, id_column, text_column),
        _to_fraction(threshold),
        shingle_words,
        cell_sets,
    )
    return clusters.select(
        col("key.id").alias(id_column),
        "n_shingles",
        col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each ``cluster_near_duplicates`` cluster, with its columns unchanged.

    Rows with the same id and text are deduplicated to a single row.
    """
    clusters = _compute_clusters(
        _texts(docs, id_column, text_column),
        _to_fraction(threshold),
        shingle_words,
        SETS_PER_CELL,
    )
    rows = _deduplicate_by_key(wrap_rows(docs, row_key(id_column, text_column)))
    duplicate_keys = materialize(
        clusters.filter(col("key") != col("first")).select("key").distinct()
    )
    return unwrap_rows(rows.join(duplicate_keys, "key", "left_anti"))


def find_similar_pairs(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
    cell_sets: int = SETS_PER_CELL,
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct sets, and a mapping from document id to its set's ``representative``.

    Each pair has two representative ids, ``id_a`` and ``id_b`` (smaller first), and their ``similarity``. Matching
    follows the same rules as ``cluster_near_duplicates``. Prefer that function for very large near-duplicate
    clusters, since the number of pairs grows quadratically with cluster size.
    """
    texts = _texts(docs, id_column, text_column)
    ratio = _to_fraction(threshold)
    summaries = summarize_sets(texts, shingle_words, ratio)
    sets = _distinct_sets(summaries)
    representatives = sets.select("set", col("key.id").alias("id"))
    edges = _find_all_edges(texts, sets, ratio, shingle_words, cell_sets)
    id_pairs = lookup(
        lookup(edges, representatives.toDF("set_a", "a"), "set_a"),
        representatives.toDF("set_b", "b"),
        "set_b",
    )
    members = lookup(summaries, representatives, "set")
    return (
        id_pairs.select(
            least("a", "b").alias("id_a"),
            greatest("a", "b").alias("id_b"),
            "similarity",
        ),
        members.select(
            col("key.id").alias(id_column),
            coalesce("id", "key.id").alias("representative"),
        ),
    )


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def _texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(
        row_key(id_column, text_column), utf8_bytes(text_column).alias("text")
    )


def _deduplicate_by_key(df: DataFrame) -> DataFrame:
    is_first = row_number().over(Window.partitionBy("key").orderBy("key")) == 1
    return df.withColumn("once", is_first).filter("once").drop("once")


def _min_key() -> Column:
    """Return an aggregate for the minimum ``key``, ordering null ids last."""
    return F.min(struct(col("key.id").isNull(), "key"))["key"]


def _distinct_sets(summaries: DataFrame) -> DataFrame:
    """Return each distinct ``set`` that may have a match, with its summary and minimum document ``key``."""
    grouped = summaries.filter("may_link").groupBy("set", "size", "bands", "unshared")
    return materialize(grouped.agg(_min_key().alias("key")))


@condensed
def _compute_clusters(
    texts: DataFrame, threshold: Fraction, width: int, cell_sets: int
) -> DataFrame:
    """Return each row's ``key`` and ``n_shingles``, with the minimum key in its cluster as ``first``."""
    summaries = summarize_sets(texts, width, threshold)
    sets = _distinct_sets(summaries)
    blocks = _blocks(texts, sets, threshold, width, cell_sets)
    roots = connected_components(
        _find_group_edges(blocks, threshold)
    ).withColumnRenamed("node", "group")

    groups = lookup(
        blocks.select("group", explode("block.members").alias("set")), roots, "group"
    )
    clusters = materialize(
        groups.join(sets, "set").select(
            "set", "key", coalesce("root", "group").alias("class")
        )
    )
    representatives = lookup(
        clusters.drop("key"),
        clusters.groupBy("class").agg(_min_key().alias("first")),
        "class",
    )
    return lookup(summaries, representatives, "set").select(
        "key", col("size").alias("n_shingles"), coalesce("first", "key").alias("first")
    )


@condensed
def _assign_cells(sets: DataFrame, cell_sets: int) -> DataFrame:
    """Assign each set a ``family`` (its most frequent band), a ``cell`` within it, and an ``is_pivot`` flag."""
    bands = sets.select(
        "set", "size", "unshared", "key", explode("bands").alias("family")
    )
    shared_bands = bands.groupBy("family").count().filter("count > 1")
    members = materialize(
        lookup(bands, shared_bands, "family")
        .groupBy("set", "size", "unshared", "key")
        .agg(
            F.max(struct("count", "family"))["family"].alias("family"),
            (-F.sum("count")).alias("oddness"),
        )
    )
    load = F.sum(
        greatest(lit(1 / cell_sets), least(col("size") / _TOKENS_PER_CELL, lit(0.25)))
    )
    # Members with the least unique content match the most others, so pick one pivot per measure of uniqueness.
    orderings = [
        ("unshared", "oddness", "size"),
        ("unshared", -col("size")),
        ("oddness", "unshared"),
        (),
    ]
    pivots = array(*(min_by("set", struct(*ordering, "set")) for ordering in orderings))
    large_families = (
        members.groupBy("family")
        .agg(ceil(load).alias("cells"), pivots.alias("pivots"))
        .filter("cells > 1")
    )

    cell = xxhash64("family", zeroifnull(pmod(xxhash64("set"), "cells"))).alias("cell")
    is_pivot = coalesce(array_contains("pivots", col("set")), lit(False)).alias(
        "is_pivot"
    )
    return lookup(members, large_families, "family").select(
        "key", "set", "family", cell, is_pivot
    )


@condensed
def _blocks(
    texts: DataFrame, sets: DataFrame, threshold: Fraction, width: int, cell_sets: int
) -> DataFrame:
    """Group similar sets and return one ``block`` per group and cell, each identified by a unique ``number``."""
    members = materialize(
        _deduplicate_by_key(
            lookup(texts, _assign_cells(sets, cell_sets), "key", "inner")
        ).drop("key")
    )
    pivots = members.filter("is_pivot").withColumnRenamed("cell", "home")
    pivot_replicas = tiled_join(
        members.select("family", "cell").distinct(), pivots, "family"
    ).filter("cell != home")
    return (
        union_by_name(members, pivot_replicas)
        .select(
            "cell", "set", "is_pivot", col("home").isNotNull().alias("is_guest"), "text"
        )
        .repartition("cell")
        .sortWithinPartitions("cell", desc("is_pivot"), "set")
        .mapInArrow(
            partial(form_groups, width=width, threshold=threshold),
            f"group binary, block {BLOCK_TYPE}",
        )
        .withColumn("number", monotonically_increasing_id())
    )


def _build_prefixes(blocks: DataFrame, threshold: Fraction) -> DataFrame:
    """Build the token-group matrix and return blocks that may match other groups, with their prefix as ``front``."""
    matrix = blocks.select(
        "number",
        xxhash64("group").alias("holder"),
        explode("block.tokens").alias("token"),
    )
    shared_tokens = materialize(
        matrix.groupBy("token")
        .agg(
            count("*").alias("blocks"),
            (F.min("holder") != F.max("holder")).alias("is_shared"),
        )
        .filter("is_shared")
    )
    rarest_first = sort_array(collect_list(struct("blocks", "token")))["token"].alias(
        "shared"
    )
    tokens_by_block = (
        lookup(matrix.drop("holder"), shared_tokens, "token", "inner")
        .groupBy("number")
        .agg(rarest_first)
    )
    return materialize(
        blocks.join(tokens_by_block, "number")
        .filter(size("shared") + 1 > array_min("block.sizes") * float(threshold))
        .mapInArrow(
            partial(find_fronts, threshold=threshold),
            f"group binary, block {BLOCK_TYPE}, front {PREFIX_TYPE}",
        )
        .withColumn("number", monotonically_increasing_id())
    )


def _build_prefix_index(prefixes: DataFrame) -> DataFrame:
    """Build an inverted index from each prefix ``token`` to an ``entry`` per group with its size bounds for a match.

    The smaller set in a matching pair must be able to match a set at least as large as itself, so only entries whose
    bounds allow this are flagged as ``offered``.
    """
    entries = (
        prefixes.select(
            "group", size("block.members").alias("members"), inline("front")
        )
        .groupBy("token", "group")
        .agg(
            F.sum("members").alias("members"),
            F.min("smallest").alias("smallest"),
            F.max("reach").alias("reach"),
        )
    )
    entry = struct("members", "group", "smallest", "reach")
    is_eligible = col("reach") >= col("smallest")
    return materialize(
        entries.select("token", entry.alias("entry"), is_eligible.alias("offered"))
    )


def _filter_candidate_pairs(entry_pairs: DataFrame) -> DataFrame:
    """Return the distinct group pairs (``a``, ``b``) whose ``entry`` and ``offer`` satisfy each other's size bounds."""
    groups = col("entry.group"), col("offer.group")
    candidates = entry_pairs.filter(
        "entry.reach >= offer.smallest AND offer.reach >= entry.smallest"
    ).filter(groups[0] != groups[1])
    return candidates.select(
        least(*groups).alias("a"), greatest(*groups).alias("b")
    ).distinct()


def _find_all_candidate_pairs(prefix_index: DataFrame) -> DataFrame:
    eligible_entries = prefix_index.filter("offered").select(
        "token", col("entry").alias("offer")
    )
    return _filter_candidate_pairs(tiled_join(prefix_index, eligible_entries, "token"))


def _expand_to_block_pairs(pairs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Expand each pair of groups into the cross product of their blocks, as ``block_a`` and ``block_b``."""
    for side in "ab":
        block_ids = blocks.select(
            col("group").alias(side), col("number").alias(f"number_{side}")
        )
        pairs = materialize(tiled_join(pairs, block_ids, side, _BLOCKS_PER_TILE))
    return _with_blocks(pairs, blocks)


def _with_blocks(pairs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Join block data onto materialized pairs, spreading frequently referenced blocks across tasks to limit skew."""
    for side in "ab":
        side_blocks = blocks.select("number", "block").toDF(
            f"number_{side}", f"block_{side}"
        )
        pairs = tiled_join(pairs, side_blocks, f"number_{side}")
    return pairs


@condensed
def _find_group_edges(blocks: DataFrame, threshold: Fraction) -> DataFrame:
    """Find enough edges between groups with matching members to determine all connected components."""
    prefixes = _build_prefixes(blocks, threshold)
    edge_dfs = []
    verify_args = partial(linked_groups, threshold=threshold), "a binary, b binary"

    # While the token join would yield too many pairs, compare each group only with the largest group for each of its
    # tokens and merge those that match.
    prefix_index = _build_prefix_index(prefixes)
    prev_excess = math.inf
    while 0 < (excess := _estimate_excess_pairs(prefix_index)) < 0.8 * prev_excess:
        largest = (
            prefix_index.filter("offered")
            .groupBy("token")
            .agg(F.max("entry").alias("offer"))
        )
        candidates = _with_groups(
            _filter_candidate_pairs(lookup(prefix_index, largest, "token")),
            _sample_block_per_group(prefixes, draw=len(edge_dfs) + 1),
        )
        edge_dfs.append(
            materialize(_with_blocks(candidates, prefixes).mapInArrow(*verify_args))
        )
        merged = lookup(
            prefixes, connected_components(edge_dfs[-1]).toDF("group", "root"), "group"
        )
        prefixes = materialize(
            merged.withColumn("group", coalesce("root", "group")).drop("root")
        )
        prefix_index = _build_prefix_index(prefixes)
        prev_excess = excess

    # One match is enough to connect two groups, so start with one block from each and grow the sample until the pair
    # matches or all blocks have been compared.
    groups = _sample_block_per_group(prefixes, draw=0)
    budget = 1
    pairs = _with_groups(_find_all_candidate_pairs(prefix_index), groups)
    block_pairs = _with_blocks(pairs, prefixes)
    while True:
        edge_dfs.append(materialize(block_pairs.mapInArrow(*verify_args)))
        pairs = materialize(
            anti_join(
                pairs.filter(greatest("blocks_a", "blocks_b") > budget),
                edge_dfs[-1],
                ["a", "b"],
            )
        )
        if pairs.isEmpty():
            return union_by_name(*edge_dfs)
        budget *= _GROWTH_FACTOR
        is_sampled = (col("blocks") <= budget) | (
            _weighted_sort_key(budget) * col("members") < budget
        )
        block_pairs = _expand_to_block_pairs(
            pairs.select("a", "b"),
            lookup(prefixes, groups.drop("number"), "group").filter(is_sampled),
        )


def _estimate_excess_pairs(prefix_index: DataFrame) -> float:
    """Estimate how many pairs a self-join on token would produce beyond ``_PAIRS_PER_ENTRY`` per entry."""
    token_counts = prefix_index.groupBy("token").agg(
        count("*").alias("entries"), count_if("offered").alias("offers")
    )
    return (
        token_counts.agg(
            F.sum(col("entries").cast("double") * (col("offers") - _PAIRS_PER_ENTRY))
        ).first()[0]
        or 0
    )


def _weighted_sort_key(draw: int) -> Column:
    """Return a pseudorandom sort key, seeded by ``draw``, that tends to put blocks with more members first."""
    return (
        pmod(F.hash("number", lit(draw)), lit(1 << 30))
        / (1 << 30)
        / size("block.members")
    )


def _sample_block_per_group(blocks: DataFrame, draw: int) -> DataFrame:
    """Return each ``group`` with the ``number`` of one sampled block and its ``blocks`` and ``members`` counts."""
    return materialize(
        blocks.groupBy("group").agg(
            min_by("number", _weighted_sort_key(draw)).alias("number"),
            count("*").alias("blocks"),
            F.sum(size("block.members")).alias("members"),
        )
    )


def _with_groups(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    for side in "ab":
        pairs = lookup(
            pairs,
            groups.drop("members").toDF(side, f"number_{side}", f"blocks_{side}"),
            side,
        )
    return materialize(pairs)


@condensed
def _find_all_edges(
    texts: DataFrame, sets: DataFrame, threshold: Fraction, width: int, cell_sets: int
) -> DataFrame:
    """Find all matching pairs of sets. Each block is treated as its own group and is also compared with itself."""
    blocks = _blocks(texts, sets, threshold, width, cell_sets).withColumn(
        "group", col("block.members")[0]
    )
    self_pairs = blocks.filter(size("block.members") > 1).select("block", "block")
    prefixes = _build_prefixes(blocks, threshold)
    block_pairs = (
        _expand_to_block_pairs(
            materialize(_find_all_candidate_pairs(_build_prefix_index(prefixes))),
            prefixes,
        )
        .select("block_a", "block_b")
        .union(self_pairs)
    )
    return block_pairs.mapInArrow(
        partial(linked_sets, threshold=threshold),
        "set_a binary, set_b binary, similarity double",
    )
