"""Skew-tolerant joins that distribute hot keys across many tasks."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from loadwarden.functions.names import column
from loadwarden.scratch import materialize
from loadwarden.session import shuffle_partitions

TILE_ROWS = 1000


def lookup(
    rows: DataFrame, per_key: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup table with one or a few rows per key, using null-safe equality.

    The join compares a hash of the key before the key itself, so sorting compares one number instead of
    long strings. This also lets adaptive query execution (AQE) split a skewed key, which it does only if
    both sides come directly from a shuffle and nothing downstream relies on that partitioning. Joining on
    the raw columns prevents this whenever ``per_key`` is aggregated by them.
    """
    key_aliases = {name: f"_lookup_{i}" for i, name in enumerate(_to_key_list(keys))}
    left_keys = list(map(column, key_aliases))
    right_keys = list(map(col, key_aliases.values()))
    left_schema = rows.schema.toNullable()
    right_schema = per_key.schema.toNullable()
    # Cast to the left side's types, since equal values of different types hash differently.
    cast_right_keys = (
        (
            key
            if left_schema[name].dataType == right_schema[name].dataType
            else key.try_cast(left_schema[name].dataType)
        )
        for name, key in zip(key_aliases, right_keys)
    )
    conditions = [
        xxhash64(*left_keys) == xxhash64(*cast_right_keys),
        *(left.eqNullSafe(right) for left, right in zip(left_keys, right_keys)),
    ]
    return rows.join(per_key.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def _to_key_list(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _distinct_keys(rows: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    return rows.select(*map(column, _to_key_list(keys))).distinct()


def semi_join(
    rows: DataFrame, other: DataFrame, keys: str | Sequence[str]
) -> DataFrame:
    """Return the rows whose key exists in ``other``, which may contain duplicate keys."""
    return lookup(rows, _distinct_keys(other, keys), keys, "left_semi")


def anti_join(
    rows: DataFrame, other: DataFrame, keys: str | Sequence[str]
) -> DataFrame:
    """Return the rows whose key does not exist in ``other``."""
    return lookup(rows, _distinct_keys(other, keys), keys, "left_anti")


def flag_matches(
    rows: DataFrame, other: DataFrame, keys: str | Sequence[str], flag_col: str
) -> DataFrame:
    """Add the boolean column ``flag_col``, indicating whether the row's key exists in ``other``."""
    flagged = lookup(
        rows, _distinct_keys(other, keys).withColumn(flag_col, lit(True)), keys
    )
    return flagged.withColumn(flag_col, col(flag_col).isNotNull())


def within_range(col_name: str, values_df: DataFrame) -> Column:
    """Return a predicate that checks whether a column is between the min and max of single-column ``values_df``.

    Applying it before a join to those values leaves the result unchanged, but lets the scan skip files
    outside the range. Ids increase over time, so a join to recent ids reads only the tail of a log.
    """
    [value_col] = map(column, values_df.columns)
    return column(col_name).between(
        *values_df.agg(F.min(value_col), F.max(value_col)).first()
    )


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Perform a many-to-many inner join, salting hot keys.

    A key with few input rows can produce a huge output, which AQE does not detect. Its rows are
    therefore salted into a grid of tiles of about ``tile_rows`` by ``tile_rows``, and each pair of rows
    is joined in exactly one tile. Both sides are read twice.
    """
    tagged_keys = left.select(key, lit(True).alias("_left")).union(
        right.select(key, lit(False))
    )
    grid_sizes = materialize(
        tagged_keys.groupBy(key)
        .agg(
            ceil(count_if("_left") / tile_rows).alias("_height"),
            ceil(count_if(~col("_left")) / tile_rows).alias("_width"),
        )
        .filter(col("_height") * col("_width") > 1)
    )
    if grid_sizes.isEmpty():
        return left.join(right, key)

    def add_salt(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        def get_tile_count(size_col: str) -> Column:
            return coalesce(size_col, lit(1))

        return (
            df.join(grid_sizes, key, "left")
            .withColumn(salt_col, pmod(xxhash64(*df.columns), get_tile_count(salt_col)))
            .withColumn(
                replica_col, explode(sequence(lit(0), get_tile_count(replica_col) - 1))
            )
            .repartition(shuffle_partitions(df.sparkSession), key, "_height", "_width")
        )

    joined = add_salt(left, "_height", "_width").join(
        add_salt(right, "_width", "_height"), grid_sizes.columns
    )
    return joined.drop("_height", "_width")


def make_fan_out_join(
    edges: DataFrame, key: str, tile_rows: int = TILE_ROWS
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that inner joins a DataFrame to ``edges``, for repeated use in a loop.

    If no key has more than ``tile_rows`` edges, fan-out is bounded and AQE handles any input skew. Otherwise each
    call runs a ``tiled_join`` against only the edges that match its input. Key counts for the full edge table are
    computed only once.
    """
    if edges.groupBy(key).count().filter(col("count") > tile_rows).isEmpty():
        return lambda rows: lookup(rows, edges, key, "inner")
    return lambda rows: tiled_join(rows, semi_join(edges, rows, key), key, tile_rows)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def union_sources(sources: Mapping[str | int, DataFrame], source_col: str) -> DataFrame:
    """Union DataFrames with the same columns, keeping duplicates. ``source_col`` records each row's source."""
    return reduce(
        DataFrame.unionByName,
        (df.withColumn(source_col, lit(name)) for name, df in sources.items()),
    )
