"""Schema-agnostic helpers for building row keys and joining results back to input rows.

All operators handle column name collisions the same way: an added column replaces the input column of the same
name, and all other input columns pass through unchanged.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    get,
    lit,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from loadwarden.functions.names import column
from loadwarden.operators.joins import lookup


def text_or_empty(column_name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(column(column_name).cast("string"), lit(""))


def utf8_bytes(column_name: str) -> Column:
    """Encode a text column as UTF-8 bytes, treating nulls as empty."""
    return text_or_empty(column_name).cast("binary")


def row_key(id_column: str, text_column: str) -> Column:
    """Build a composite ``key`` of id and text hash, which distinguishes texts even with null or duplicate ids."""
    return struct(
        column(id_column).alias("id"),
        xxhash64(text_or_empty(text_column)).alias("text"),
    ).alias("key")


def wrap_rows(df: DataFrame, *working_columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions with ``working_columns``."""
    return df.select(struct("*").alias("row"), *working_columns)


def unwrap_rows(
    df: DataFrame, added_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Expand the ``row`` struct back into top-level columns and append ``added_columns``."""
    added_columns = added_columns or {}
    replaced_names = {name.lower() for name in added_columns}
    passthrough_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in replaced_names
    ]
    # In a single projection, a name inside a lambda would resolve to an unwrapped column instead of a working column.
    computed_df = df.select(
        "row", *(expr.alias(name) for name, expr in added_columns.items())
    )
    return computed_df.select(
        *(col("row")[name].alias(name) for name in passthrough_names), *added_columns
    )


def join_results(df: DataFrame, join_key: Column, results_df: DataFrame) -> DataFrame:
    """Wrap the input rows and left join ``results_df`` on ``key``. Unmatched rows get null results."""
    return lookup(wrap_rows(df, join_key), results_df, "key")


def get_column_type(df: DataFrame, column_name: str) -> str:
    """Return a column's data type as a string for use in a DDL schema."""
    return df.schema[column_name].dataType.simpleString()


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` without Spark recomputing or copying ``value`` per element in higher-order functions."""
    return transform(array(value), func)[0]


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans in an array of ``start``, ``end`` structs and return them sorted."""
    starts = sort_array(spans["start"])
    ends = sort_array(spans["end"])

    # With starts and ends sorted independently, a merged span ends wherever the next start exceeds the current end.
    def merge_sorted_pairs(pairs: Column) -> Column:
        def has_gap_after(index: Column) -> Column:
            return coalesce(
                get(pairs, index)["end"] < get(pairs, index + 1)["start"], lit(True)
            )

        return arrays_zip(
            F.filter(pairs, lambda _, index: has_gap_after(index - 1))["start"].alias(
                "start"
            ),
            F.filter(pairs, lambda _, index: has_gap_after(index))["end"].alias("end"),
        )

    return evaluate_once(
        arrays_zip(starts.alias("start"), ends.alias("end")), merge_sorted_pairs
    )


def covered_length(spans: Column) -> Column:
    """Return the total length of the spans, which must not overlap."""
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
