"""Data profiling to help choose a source's key, column lengths and nullability before mirroring it."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count_if,
    format_string,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    least,
    lit,
    octet_length,
    regexp_extract,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DecimalType, StringType

from loadwarden.functions.datatypes import (
    MAX_PRECISION,
    MAX_TEXT_BYTES,
    INTEGER_TYPES,
    nullability_clause,
)
from loadwarden.functions.names import column
from loadwarden.functions.text import trim_whitespace
from loadwarden.operators.joins import union_by_name
from loadwarden.quality.constraints import any_null
from loadwarden.quality.conversion import conversion, matches_type_format
from loadwarden.sources import summary_table
from loadwarden.warehouse import declared_columns

# 2^14 HyperLogLog registers give a standard error of 0.8% using 8 KB per column.
SKETCH_BITS = 14


def _unpivot_text_columns(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Unpivot the string columns into ``column_name`` and ``value`` rows."""
    string_cols = [
        column(name)
        for name, dtype in df.dtypes
        if dtype == "string" and name not in group_cols
    ]
    return df.unpivot(
        list(map(column, group_cols)), string_cols, "column_name", "value"
    )


def profile_text(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute each string column's null, blank, padded and distinct counts, maximum length and most frequent value."""
    value_counts_df = (
        _unpivot_text_columns(df, group_cols)
        .groupBy(*map(column, group_cols), "column_name", "value")
        .count()
    )
    value, count = col("value"), col("count")
    trimmed = trim_whitespace(value)
    conditions = {
        "null_count": value.isNull(),
        "blank_count": trimmed == "",
        "padded_count": ~trimmed.isin("", value),
    }
    return value_counts_df.groupBy(*map(column, group_cols), "column_name").agg(
        *(
            F.sum(when(condition, count).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        ),
        F.count(value).alias("distinct_count"),
        F.max(F.length(value)).alias("max_chars"),
        F.min(when(value.isNotNull(), struct(-count, value)))["value"].alias(
            "top_value"
        ),
        F.max(when(value.isNotNull(), count).otherwise(0)).alias("top_count"),
    )


def suggest_types(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Infer the narrowest ``declared_type`` that accepts all values of each string column.

    Types are tried in this order: tinyint, smallint, int, bigint, decimal, date, varchar and nvarchar. This takes
    one scan and shuffles only a few aggregates per column.
    """
    value = col("value")

    def all_convertible_to(type_name: str) -> Column:
        [column_spec] = declared_columns(f"value {type_name}")
        return F.count(conversion(value, StringType(), column_spec).value) == F.count(
            value
        )

    def max_digit_count(pattern: str) -> Column:
        return F.max(F.length(regexp_extract(value, pattern, 1)))

    stats_df = (
        _unpivot_text_columns(df, group_cols)
        .groupBy(*map(column, group_cols), "column_name")
        .agg(
            (F.count(value) == F.count("*")).alias("required"),
            F.max(F.length(value)).alias("chars"),
            bool_or(octet_length(value) > F.length(value)).alias("is_wide"),
            coalesce(
                *(when(all_convertible_to(name), name) for name in INTEGER_TYPES)
            ).alias("whole_type"),
            all_convertible_to("date").alias("is_date"),
            bool_and(matches_type_format(value, DecimalType)).alias("is_number"),
            max_digit_count(r"\A *+[+-]?0*+([0-9]*+)").alias("whole_digits"),
            max_digit_count(r"\.([0-9]*+)").alias("scale"),
        )
    )

    def format_string_type(name: str, max_length: int) -> Column:
        length = greatest("chars", lit(1))
        return format_string(
            f"{name}(%s)",
            when(length > max_length, "MAX").otherwise(length.cast("string")),
        )

    precision = greatest(col("whole_digits") + col("scale"), lit(1))
    inferred_type = (
        when(col("chars").isNull(), format_string_type("varchar", MAX_TEXT_BYTES))
        .when(col("whole_type").isNotNull(), col("whole_type"))
        .when(
            col("is_number") & (precision <= MAX_PRECISION),
            format_string("decimal(%d,%d)", precision, "scale"),
        )
        .when(col("is_date"), "date")
        .when(col("is_wide"), format_string_type("nvarchar", MAX_TEXT_BYTES // 2))
        .otherwise(format_string_type("varchar", MAX_TEXT_BYTES))
    )
    declared_type = concat_ws(" ", inferred_type, nullability_clause(col("required")))
    return stats_df.select(
        *map(column, group_cols), "column_name", declared_type.alias("declared_type")
    )


def estimate_distinct(df: DataFrame) -> DataFrame:
    """Compute each column's exact non-null count and approximate distinct count in a single scan."""
    summary_exprs = [
        struct(
            lit(name).alias("column_name"),
            F.count(column(name)).alias("non_null_count"),
            hll_sketch_agg(
                when(column(name).isNotNull(), xxhash64(column(name))), SKETCH_BITS
            ).alias("sketch"),
        )
        for name in df.columns
    ]
    return (
        df.agg(array(*summary_exprs).alias("summaries"))
        .select(inline("summaries"))
        .withColumn(
            "approx_distinct", least(hll_sketch_estimate("sketch"), "non_null_count")
        )
        .drop("sketch")
    )


def find_candidate_keys(
    df: DataFrame, columns: Sequence[str], max_width: int = 2
) -> DataFrame:
    """Test every combination of up to ``max_width`` columns as a primary key, using exact counts.

    Smaller combinations are tested first. A superset of a unique combination is also unique, so it needs no
    shuffle. Every other combination scans its own columns, so materialize ``df`` first if it is expensive to compute.
    """
    candidates_by_width = [
        list(combinations(columns, width)) for width in range(1, max_width + 1)
    ]
    candidates = [candidate for level in candidates_by_width for candidate in level]
    [counts] = df.agg(
        *(count_if(any_null(map(column, candidate))) for candidate in candidates)
    ).collect()
    null_counts = dict(zip(candidates, counts))

    duplicate_counts: dict[tuple[str, ...], int] = {}
    for level in candidates_by_width:
        unique_sets = [
            set(candidate)
            for candidate, count in duplicate_counts.items()
            if count == 0
        ]
        candidates_to_check = [
            candidate
            for candidate in level
            if not any(unique_set < set(candidate) for unique_set in unique_sets)
        ]
        duplicate_counts |= dict.fromkeys(level, 0) | _count_duplicates(
            df, candidates_to_check
        )

    valid_keys = [
        set(candidate)
        for candidate in candidates
        if null_counts[candidate] == duplicate_counts[candidate] == 0
    ]
    results = [
        (
            ",".join(candidate),
            null_counts[candidate],
            duplicate_counts[candidate],
            set(candidate) in valid_keys,
            set(candidate) in valid_keys
            and not any(key < set(candidate) for key in valid_keys),
        )
        for candidate in candidates
    ]
    return summary_table(
        df.sparkSession,
        results,
        "key_columns string, null_rows bigint, surplus_rows bigint, is_key boolean, is_minimal boolean",
    )


def _count_duplicates(
    df: DataFrame, candidates: Sequence[tuple[str, ...]]
) -> dict[tuple[str, ...], int]:
    """Return row count minus distinct count for each candidate with duplicates, ignoring keys that contain a null.

    Each candidate is aggregated in separate tasks. With grouping sets, a task would hold one group per row and
    candidate, each as wide as all candidates combined.
    """
    if not candidates:
        return {}
    count_dfs = (
        df.filter(~any_null(map(column, candidate)))
        .groupBy(*map(column, candidate))
        .agg((F.count("*") - 1).alias("_surplus"))
        .select(lit(index).alias("place"), "_surplus")
        for index, candidate in enumerate(candidates)
    )
    duplicate_counts = (
        union_by_name(*count_dfs)
        .filter(col("_surplus") > 0)
        .groupBy("place")
        .agg(F.sum("_surplus"))
        .collect()
    )
    return {candidates[index]: count for index, count in duplicate_counts}
