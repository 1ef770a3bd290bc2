"""Helpers for clustering data files by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col, row_number, struct

from loadwarden.functions.names import column
from loadwarden.operators.joins import union_by_name
from loadwarden.scratch import materialize


def cluster_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition and sort rows so that each output file is sorted and covers a disjoint key range.

    Readers that filter on the key can then skip files using their statistics. Range bounds use the full
    composite key, so a frequent value in the leading column spans several files.
    """
    key_cols = [column(name) for name in keys]
    return df.repartitionByRange(*key_cols).sortWithinPartitions(*key_cols)


def align_by_key(keys: Sequence[str], **tables: DataFrame) -> DataFrame:
    """Full outer join tables with one row per key, clustering the result like ``cluster_by_key``.

    Each table's non-key columns become a struct named after its keyword argument, which is null where the
    table lacks the key. A single shuffle both joins and orders the rows.
    """
    key_cols = [column(name) for name in keys]
    nested_dfs = (
        df.select(
            *key_cols,
            struct(*(column(name) for name in df.columns if name not in keys)).alias(
                alias
            )
        )
        for alias, df in tables.items()
    )
    return (
        union_by_name(*nested_dfs)
        .repartitionByRange(*key_cols)
        .groupBy(*key_cols)
        .agg(*(any_value(alias, ignoreNulls=True).alias(alias) for alias in tables))
        .sortWithinPartitions(*key_cols)
    )


def with_file_positions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the physical position of each row in a Parquet table.

    ``file_no`` numbers the non-empty files from 0, ordered by minimum key, and ``row_in_file`` is the
    row's index within its file.
    """
    with_metadata = df.select(
        "*",
        col("_metadata.file_path").alias("_file"),
        col("_metadata.row_index").alias("row_in_file"),
    )
    # This unpartitioned window processes one row per file, no more than Spark lists to plan the scan.
    file_numbers = materialize(
        with_metadata.groupBy("_file")
        .agg(F.min(struct(*map(column, keys))).alias("lowest"))
        .select(
            "_file",
            (row_number().over(Window.orderBy("lowest", "_file")) - 1).alias("file_no"),
        )
    )
    return with_metadata.join(file_numbers, "_file").select(
        *map(column, df.columns), "file_no", "row_in_file"
    )
