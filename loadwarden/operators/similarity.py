"""An exact set similarity join that uses prefix filtering to avoid comparing all pairs.

With each set's items sorted by ascending frequency, two similar sets must share one item in their
prefixes (Bayardo, Ma and Srikant, 2007), and two items if the prefixes are extended by one (Wang, Li and
Feng, 2012). Small sets are joined on these item pairs, which stay selective even with a small vocabulary.
Large sets would generate too many pairs, so they are joined to each other on single items. The filter
has no false negatives, and every candidate pair is verified against the full sets.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from loadwarden.operators.joins import lookup, tiled_join
from loadwarden.scratch import materialize

MAX_SMALL_SET_SIZE = 64


def find_similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Return the unique pairs ``set_a``, ``set_b`` whose Jaccard ``similarity`` is at least ``threshold``.

    ``sets`` must have a unique ``set_id`` and an array of distinct ``items``. Deduplicate identical sets
    first and materialize the result, since it is read several times.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    set_items = sets.select("set_id", "items")
    prefixes = materialize(_select_rarest_items(set_items, ratio))

    size = col("size")
    min_overlap_as_smaller = _ceil_multiply(size, 2 * ratio / (1 + ratio))
    min_overlap_as_larger = _ceil_multiply(size, ratio)
    # Pair signatures only apply to sets large enough that every match shares at least two items.
    min_size_for_pairs = int(1 / ratio) + 1
    uses_pairs = size.between(min_size_for_pairs, MAX_SMALL_SET_SIZE)
    smaller_signatures = _build_signatures(
        prefixes, min_overlap_as_smaller, pairs=uses_pairs, singles=~uses_pairs
    )
    larger_signatures = _build_signatures(
        prefixes,
        min_overlap_as_larger,
        pairs=(size >= min_size_for_pairs)
        & (min_overlap_as_larger <= MAX_SMALL_SET_SIZE),
        singles=(min_overlap_as_larger < min_size_for_pairs)
        | (size > MAX_SMALL_SET_SIZE),
    )
    candidates = (
        tiled_join(
            smaller_signatures.toDF("signature", "a"),
            larger_signatures.toDF("signature", "b"),
            "signature",
        )
        .filter(
            (col("a") < col("b"))
            & (col("a.size") >= _ceil_multiply(col("b.size"), ratio))
        )
        .select(col("a.set_id").alias("set_a"), col("b.set_id").alias("set_b"))
        .distinct()
    )

    candidates = lookup(candidates, set_items.toDF("set_a", "items_a"), "set_a")
    candidates = lookup(candidates, set_items.toDF("set_b", "items_b"), "set_b")
    intersection_size = F.size(array_intersect("items_a", "items_b")).cast("long")
    union_size = F.size("items_a") + F.size("items_b") - intersection_size
    return candidates.filter(
        intersection_size * ratio.denominator >= union_size * ratio.numerator
    ).select("set_a", "set_b", (intersection_size / union_size).alias("similarity"))


def _ceil_multiply(size: Column, ratio: Fraction) -> Column:
    return ceil(size.cast("long") * ratio.numerator / ratio.denominator).cast("int")


def _select_rarest_items(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Return each set's ``size`` and its hashed ``items``, rarest first, truncated to the prefix that signatures use.

    Hash collisions only add candidates, so they cannot cause false negatives.
    """
    items = sets.select("set_id", explode("items").alias("item")).withColumn(
        "item", xxhash64("item")
    )
    repeated_item_counts = items.groupBy("item").count().filter(col("count") > 1)
    size = F.size("items")
    return (
        lookup(items, repeated_item_counts, "item")
        .groupBy("set_id")
        .agg(sort_array(collect_list(struct("count", "item")))["item"].alias("items"))
        .withColumns(
            {
                "size": size,
                "items": F.slice("items", 1, size - _ceil_multiply(size, ratio) + 2),
            }
        )
    )


def _build_signatures(
    prefixes: DataFrame, min_overlap: Column, pairs: Column, singles: Column
) -> DataFrame:
    """Build item and item-pair hashes, at least one of which any set sharing ``min_overlap`` items must contain."""
    prefix_length = col("size") - min_overlap + 1
    extended_prefix = F.slice("items", 1, prefix_length + 1)
    pair_signatures = flatten(
        transform(
            extended_prefix,
            lambda item, i: transform(
                F.slice(extended_prefix, 1, i),
                lambda rarer_item: xxhash64(rarer_item, item),
            ),
        )
    )
    single_signatures = F.slice("items", 1, prefix_length)
    empty_array = array().cast("array<bigint>")
    signatures = concat(
        when(pairs, pair_signatures).otherwise(empty_array),
        when(singles, single_signatures).otherwise(empty_array),
    )
    return prefixes.select(explode(signatures), struct("size", "set_id"))
