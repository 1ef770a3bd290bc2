"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from loadwarden.operators.joins import lookup
from loadwarden.scratch import iterate


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Roots themselves are omitted. The number of iterations is logarithmic in component size, the edge count never
    grows, and a node's neighbours are never collected in one place.
    """
    edges = links.toDF("one", "other").filter("one != other")
    directed_edges = edges.select(
        greatest("one", "other").alias("node"), least("one", "other").alias("root")
    )
    return iterate(directed_edges, _large_then_small_star, col("moved")).drop("moved")


def _with_min_root(
    links: DataFrame, lookup_edges: DataFrame, join_key: str
) -> DataFrame:
    """Add a ``least`` column with the minimum root in ``lookup_edges`` for each edge's ``join_key`` node."""
    return lookup(
        links,
        lookup_edges.groupBy("node").agg(F.min("root")).toDF(join_key, "least"),
        join_key,
    )


def _large_then_small_star(links: DataFrame) -> DataFrame:
    # Large star: if an edge's root has smaller neighbours, redirect the edge to the smallest one.
    large_star_edges = _with_min_root(links, links, "root").select(
        "node",
        coalesce("least", "root").alias("root"),
        col("least").isNotNull().alias("moved"),
    )
    # Small star: keep each node's edge to its minimum root, and connect its other roots to that minimum instead.
    is_non_min_root = col("root") != col("least")
    return (
        _with_min_root(large_star_edges, large_star_edges, "node")
        .select(
            when(is_non_min_root, col("root")).otherwise(col("node")).alias("node"),
            col("least").alias("root"),
            (col("moved") | is_non_min_root).alias("moved"),
        )
        .groupBy("node", "root")
        .agg(bool_or("moved").alias("moved"))
    )
