"""Path lengths in a directed graph given as distinct ``source`` and ``target`` pairs.

Most nodes of a load graph have exactly one source. Such a node hangs on a chain below an *anchor*, and
whatever reaches it comes through that anchor. Chains are collapsed by pointer jumping, in a number of
passes that grows with the logarithm of their length. Only the much smaller graph of the anchors is
walked step by step, and what is settled leaves the walk. No depth is too great: every loop runs until
nothing changes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    expr,
    inline,
    lit,
    md5,
    struct,
    to_json,
    unhex,
    when,
    zeroifnull,
)

from loadwarden.operators.joins import (
    make_fan_out_join,
    lookup,
    semi_join,
    union_by_name,
    tiled_join,
)
from loadwarden.scratch import condensed, gather, iterate, materialize, retire


def drop_root_edges(edges: DataFrame) -> DataFrame:
    """The edges whose source is itself fed.

    Without the others, chains stay whole even where a hub, such as a calendar table, feeds every node on them.
    """
    return materialize(
        semi_join(edges, edges.select(col("target").alias("source")), "source")
    )


def compute_longest_paths(edges: DataFrame) -> DataFrame:
    """Each ``node`` with the ``hops`` of the longest path to it; null on a cycle or downstream of one."""
    # A longest path is one edge from an unfed node, followed by onward edges.
    ends = [("source", 0), ("target", 1)]
    at_least = array(
        *(struct(col(end).alias("node"), lit(hops).alias("hops")) for end, hops in ends)
    )
    return (
        edges.select(inline(at_least))
        .union(
            compute_longest_weighted_paths(
                _with_unit_lengths(drop_root_edges(edges))
            ).select("node", (col("total") + 1).cast("int"))
        )
        .groupBy("node")
        .agg(_max_if_no_nulls(col("hops")).alias("hops"))
    )


def _max_if_no_nulls(value: Column) -> Column:
    return when(count(value) == count("*"), F.max(value))


def _with_unit_lengths(edges: DataFrame) -> DataFrame:
    return edges.withColumn("length", lit(1))


def compute_longest_weighted_paths(edges: DataFrame) -> DataFrame:
    """Each ``node`` with the greatest ``total`` of the edges' ``length`` on a path to it from an unfed node.

    The total is null on a cycle or downstream of one.
    """
    chains = _contract_chains(edges)
    starts = chains.filter(col("sources") == 0).select(
        "node", lit(0).cast("long").alias("depth")
    )

    # A link's source turns null once it has arrived, and a node is settled when all its links have. The arrived
    # links of a node that still waits are kept as one.
    def settle(links: DataFrame) -> DataFrame:
        has_arrived = col("source").isNull()
        targets = links.groupBy("target").agg(
            F.max(when(has_arrived, col("length"))).alias("length"),
            bool_and(has_arrived).alias("is_settled"),
        )
        frontier = targets.filter("is_settled").select("target", "length")
        waiting = _with_source_depth(links.filter(~has_arrived), frontier).withColumn(
            "is_settled", lit(False)
        )
        return union_by_name(waiting, targets.filter(col("length").isNotNull()))

    settled = retire(
        materialize(_with_source_depth(_build_anchor_edges(edges, chains), starts)),
        settle,
        col("is_settled"),
    )
    anchors = starts.union(settled.select("target", "length")).withColumnRenamed(
        "node", "anchor"
    )
    return lookup(chains, anchors, "anchor").select(
        "node", (col("depth") + col("below")).alias("total")
    )


def _with_source_depth(links: DataFrame, frontier: DataFrame) -> DataFrame:
    """Add to each link the depth of its source, if that is in the ``frontier`` of nodes and depths."""
    return lookup(links, frontier.toDF("source", "depth"), "source").select(
        when(col("depth").isNull(), col("source")).alias("source"),
        "target",
        (col("length") + zeroifnull("depth")).alias("length"),
    )


@condensed
def shortest_paths(
    edges: DataFrame, starts: DataFrame, numbered: bool = False
) -> DataFrame:
    """Each ``node`` and ``origin`` that reaches it, with the ``hops`` of the shortest path.

    ``starts`` gives distinct pairs of a ``node``, with or without edges, and an ``origin``. Nodes that
    share an origin are searched as one, giving the distance from the nearest of them. The search itself
    carries 16-byte digests in place of their names, unless they are ``numbered``: whole numbers, never null.
    """
    starts = materialize(starts.select("node", "origin"))
    if numbered:
        return _compute_min_hops(
            _with_unit_lengths(edges.select("source", "target")), starts
        )
    found = _compute_min_hops(
        _with_unit_lengths(_hash_columns(edges, "source", "target")),
        _hash_columns(starts, "node", "origin"),
    )
    for role, names in {
        "node": starts.select("node").union(edges.select("target")),
        "origin": starts,
    }.items():
        named = names.select(
            _hash_column(role).alias(role), col(role).alias("name")
        ).distinct()
        found = lookup(found, named, role).withColumn(role, col("name")).drop("name")
    return found


def _hash_column(name: str) -> Column:
    return unhex(md5(to_json(array(name))))


def _hash_columns(rows: DataFrame, *names: str) -> DataFrame:
    return rows.select(*(_hash_column(name).alias(name) for name in names))


def _compute_min_hops(edges: DataFrame, starts: DataFrame) -> DataFrame:
    starts = starts.withColumn("hops", lit(0))
    chains = _contract_chains(edges, starts)
    step = make_fan_out_join(materialize(_build_anchor_edges(edges, chains)), "source")

    def onward(reached: DataFrame) -> DataFrame:
        return (
            step(reached.withColumnRenamed("node", "source"))
            .groupBy(col("target").alias("node"), "origin")
            .agg(F.min(col("hops") + col("length")).alias("hops"))
        )

    # Once stored, a pass's few pairs are known to be small. They are then broadcast, and ``known`` is only scanned.
    def improved(newest: DataFrame, known: DataFrame) -> DataFrame:
        found = materialize(onward(newest))
        pair = ["node", "origin"]
        earlier = lookup(known, found.select(pair), pair, "left_semi").toDF(
            "known_node", "known_origin", "known_hops"
        )
        as_good = "node = known_node AND origin = known_origin AND hops >= known_hops"
        return found.join(earlier, expr(as_good), "left_anti")

    # The starts are most of the anchors and cannot improve, so the passes do not carry them along.
    anchors = materialize(
        starts.unionByName(gather(onward(starts), improved))
        .groupBy(col("node").alias("anchor"), "origin")
        .agg(F.min("hops").alias("hops"))
    )
    members = tiled_join(chains.drop("sources"), anchors, "anchor")
    return members.select("node", "origin", (col("hops") + col("below")).alias("hops"))


def build_paths_from_roots(tree: DataFrame) -> DataFrame:
    """Each ``target`` of a forest's edges with its ``path``: the array of the edges' ``label``, from the root down."""

    def jump(pointers: DataFrame) -> DataFrame:
        is_open = col("source").isNotNull()
        moved = lookup(
            pointers.filter(is_open),
            pointers.toDF("above", "source", "before"),
            "source",
        ).select("above", "target", coalesce(concat("before", "path"), "path"))
        return pointers.filter(~is_open).union(moved)

    pointers = tree.select("source", "target", array("label").alias("path"))
    return iterate(pointers, jump, col("source").isNotNull()).drop("source")


@condensed
def _contract_chains(edges: DataFrame, pinned: DataFrame | None = None) -> DataFrame:
    """Each ``node`` with its number of ``sources``, its ``anchor`` and how far ``below`` that it is.

    Nodes that are ``pinned`` or do not have exactly one source are their own anchor. A chain that comes
    out of a ring of single-source nodes has none, and its ``anchor`` is null.
    """
    ends = [
        edges.withColumnRenamed("target", "node"),
        edges.select(col("source").alias("node")),
    ]
    pins = (ends[1].limit(0) if pinned is None else pinned).select(
        "node", lit(True).alias("pinned")
    )
    nodes = (
        union_by_name(*ends, pins)
        .groupBy("node")
        .agg(
            count("source").alias("sources"),
            F.max("source").alias("parent"),
            F.max("length").alias("length"),
            bool_or(col("source").isNull()).alias("feeds"),
            bool_or(col("pinned").isNotNull()).alias("pinned"),
        )
    )
    is_anchor = (col("sources") != 1) | col("pinned")
    pointers = materialize(
        nodes.select(
            "node",
            "sources",
            "feeds",
            when(is_anchor, col("node")).otherwise(col("parent")).alias("anchor"),
            when(is_anchor, 0).otherwise(col("length")).alias("below"),
            is_anchor.alias("found"),
        )
    )

    # Most nodes begin or end a chain. Only those in between take part in the passes.
    is_inner = col("feeds") & ~col("found")
    inner = iterate(
        pointers.filter(is_inner),
        lambda state: _jump_pointers(state, state),
        ~col("found"),
        until_stuck=True,
    )
    chains = inner.unionByName(_jump_pointers(pointers.filter(~is_inner), inner))
    anchor = when(col("found"), col("anchor"))
    return chains.select("node", "sources", anchor.alias("anchor"), "below")


def _jump_pointers(pointers: DataFrame, inner: DataFrame) -> DataFrame:
    """Move each open pointer on to where the node it names points. One that names no inner node has arrived."""
    above = inner.select(
        col("node").alias("anchor"), struct("anchor", "below", "found").alias("up")
    )
    moved = lookup(pointers.filter(~col("found")), above, "anchor").withColumns(
        {
            "anchor": coalesce("up.anchor", "anchor"),
            "below": col("below") + zeroifnull("up.below"),
            "found": coalesce("up.found", lit(True)),
        }
    )
    return pointers.filter("found").unionByName(moved.drop("up"))


def _build_anchor_edges(edges: DataFrame, chains: DataFrame) -> DataFrame:
    """The edges into anchors, each extended back to the anchor above its source, with their ``length``.

    An edge that comes out of a ring has no anchor above it, and becomes a loop on its target.
    """
    is_fed_anchor = (col("node") == col("anchor")) & (col("sources") > 0)
    into_anchors = lookup(
        edges,
        chains.filter(is_fed_anchor).select("node").toDF("target"),
        "target",
        "left_semi",
    )
    return lookup(
        into_anchors, chains.withColumnRenamed("node", "source"), "source"
    ).select(
        coalesce("anchor", "target").alias("source"),
        "target",
        (col("below") + col("length")).alias("length"),
    )
