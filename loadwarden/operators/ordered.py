"""Running totals and previous values over groups of any size.

A window function sends an entire group to one task. Here, a group larger than one task's share of the
data is split into consecutive range buckets. Each bucket is windowed independently and then combined with
aggregates of the preceding buckets, so the result is exact and the rows are still shuffled only once.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    broadcast,
    coalesce,
    from_json,
    get,
    last,
    lit,
    max_by,
    min_by,
    pmod,
    when,
    xxhash64,
)

from loadwarden.operators.joins import lookup
from loadwarden.session import shuffle_partitions

SAMPLES_PER_TASK = 20


@dataclass(frozen=True)
class RunningTotal:
    """The sum of an integer column over the preceding rows; 0 if there are none."""

    value: Column

    def over(self, window: WindowSpec) -> Column:
        """Evaluate the measure over a window."""
        return coalesce(F.sum(self.value).over(window), lit(0))

    def summarize(self, position: Column) -> Column:
        """Aggregate the measure over an entire bucket."""
        return F.sum(self.value)

    @staticmethod
    def combine(preceding_value: Column, bucket_value: Column) -> Column:
        """Add the total of the preceding buckets to the running total within this bucket."""
        return coalesce(preceding_value, lit(0)) + bucket_value


@dataclass(frozen=True)
class LastNonNull:
    """The last non-null value among the preceding rows; null if there is none."""

    value: Column

    def over(self, window: WindowSpec) -> Column:
        """Evaluate the measure over a window."""
        return last(self.value, ignorenulls=True).over(window)

    def summarize(self, position: Column) -> Column:
        """Aggregate the measure over an entire bucket."""
        return max_by(self.value, when(self.value.isNotNull(), position))

    @staticmethod
    def combine(preceding_value: Column, bucket_value: Column) -> Column:
        """Return the value from this bucket, falling back to the preceding buckets."""
        return coalesce(bucket_value, preceding_value)


@dataclass(frozen=True)
class GroupTotal(RunningTotal):
    """The sum of an integer column over the entire group, which avoids joining the group total back."""

    def over(self, window: WindowSpec) -> Column:
        """Evaluate the measure over the entire window partition."""
        return super().over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )

    @staticmethod
    def combine(group_total: Column, bucket_value: Column) -> Column:
        """Return the total across all buckets, or the single bucket's total if the group was not split."""
        return coalesce(group_total, bucket_value)


def descending(col: Column | str) -> Column:
    """Reverse the sort order of an integer column. Unlike negation, this cannot overflow."""
    return bitwise_not(col)


def with_preceding(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column | str],
    **measures: RunningTotal | LastNonNull,
) -> DataFrame:
    """Add one column per measure, computed over the strictly preceding rows of each row's group.

    ``order_by`` must be non-null integer columns that together are unique within a group. An empty
    ``group`` treats all rows as one group. ``df`` is read up to three times, so materialize it first
    if it is expensive to compute.
    """
    order_cols = [
        (F.col(col) if isinstance(col, str) else col).cast("long") for col in order_by
    ]
    group_hash = xxhash64(lit(0), *group)
    bounds = _sample_range_bounds(df, [group_hash, *order_cols])
    if not bounds:
        return _with_window_measures(df, group, order_cols, measures)

    is_split = group_hash.isin(sorted({bound[0] for bound in bounds}))
    position = F.col("_position")
    bucket_keys = ["_piece", *group]
    bucketed = _with_range_bucket(
        df.withColumn("_position", when(is_split, array(group_hash, *order_cols))),
        position,
        bounds,
    )
    bucket_aggregates = (
        bucketed.filter(is_split)
        .groupBy(*bucket_keys)
        .agg(
            *(
                measure.summarize(position).alias(f"_earlier_{name}")
                for name, measure in measures.items()
            )
        )
    )
    prefix_measures = {
        f"_earlier_{name}": type(measure)(F.col(f"_earlier_{name}"))
        for name, measure in measures.items()
    }
    # Safe to broadcast: each bound creates at most two buckets and there is at most one bound per shuffle
    # partition, so the size of this table does not depend on data volume.
    prefix_aggregates = broadcast(
        _with_window_measures(bucket_aggregates, group, ["_piece"], prefix_measures)
    )
    return (
        lookup(
            _with_window_measures(bucketed, bucket_keys, order_cols, measures),
            prefix_aggregates,
            bucket_keys,
        )
        .withColumns(
            {
                name: measure.combine(F.col(f"_earlier_{name}"), F.col(name))
                for name, measure in measures.items()
            }
        )
        .drop("_position", "_piece", *prefix_measures)
    )


def with_row_number(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    **measures: RunningTotal | LastNonNull,
) -> DataFrame:
    """Add a 1-based row number within each group as ``output_col``. See ``with_preceding`` for the other arguments."""
    counted = with_preceding(
        df, group, order_by, **{output_col: RunningTotal(lit(1))}, **measures
    )
    return counted.withColumn(output_col, F.col(output_col) + 1)


def _with_window_measures(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column | str],
    measures: dict[str, RunningTotal | LastNonNull],
) -> DataFrame:
    # A leading hash lets the sort distinguish most groups by comparing one number instead of strings.
    partition_cols = [xxhash64(*group), *group] if group else []
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumns(
        {name: measure.over(window) for name, measure in measures.items()}
    )


def _sample_range_bounds(
    df: DataFrame, position_cols: Sequence[Column]
) -> list[tuple[int, ...]]:
    """Return ascending range bounds that split large groups into buckets of about one task's share of the data.

    A fixed number of rows is sampled by hash, so the sample is deterministic across retries. It affects
    only how the work is partitioned, never the result.
    """
    sample_size = SAMPLES_PER_TASK * shuffle_partitions(df.sparkSession)
    aliases = [f"part_{i}" for i in range(len(position_cols))]
    samples = (
        df.select(*(col.alias(alias) for col, alias in zip(position_cols, aliases)))
        .withColumn("draw", xxhash64(*aliases))
        .groupBy(pmod("draw", lit(sample_size)))
        .agg(*(min_by(alias, "draw").alias(alias) for alias in aliases))
        .select(*aliases)
        .collect()
    )
    return [
        bound
        for _, group_samples in groupby(sorted(map(tuple, samples)), key=itemgetter(0))
        for bound in list(group_samples)[SAMPLES_PER_TASK::SAMPLES_PER_TASK]
    ]


def _with_range_bucket(
    df: DataFrame, position: Column, bounds: Sequence[tuple[int, ...]]
) -> DataFrame:
    """Add the bucket index ``_piece``: the number of ascending ``bounds`` <= ``position``, or 0 if it is null.

    The binary search computes one bit per projection, which supports Spark codegen, unlike a loop over an array.
    """
    df = df.withColumn("_piece", lit(0))
    bucket = F.col("_piece")
    for bit in reversed(range(len(bounds).bit_length())):
        step = 1 << bit
        midpoints = from_json(
            lit(json.dumps(bounds[step - 1 :: 2 * step])), "array<array<bigint>>"
        )
        df = df.withColumn(
            "_piece",
            2 * bucket + when(position >= get(midpoints, bucket), 1).otherwise(0),
        )
    return df
