"""Source-to-target reconciliation and change detection between successive extracts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lag,
    last,
    lead,
    posexplode,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import DecimalType

from loadwarden.functions.names import column
from loadwarden.functions.text import concat_matching_labels
from loadwarden.quality.constraints import any_null
from loadwarden.sources import summary_table


def reconcile(
    source: DataFrame,
    target: DataFrame,
    key: Sequence[str],
    group_col: str,
    amount_col: str,
) -> DataFrame:
    """Reconcile two tables with the same unique ``key``, row by row and by the control total of ``amount_col``.

    Results are grouped by ``group_col``. If that column differs between the tables, the source value is used.
    Target-only columns, such as audit columns, are ignored.
    """
    compare_cols = [column(name) for name in source.columns]

    def pack_rows(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            struct(*map(column, key)).alias("key"), struct(*compare_cols).alias(name)
        )

    source_row = col("source")
    target_row = col("target")
    amount_type = source.schema[amount_col].dataType
    amount_diff = F.sum(
        zeroifnull(source_row[amount_col]) - zeroifnull(target_row[amount_col])
    )
    return (
        pack_rows(source, "source")
        .join(pack_rows(target, "target"), "key", "full")
        .groupBy(coalesce(source_row, target_row)[group_col].alias(group_col))
        .agg(
            count(source_row).alias("source_rows"),
            count(target_row).alias("target_rows"),
            count_if(target_row.isNull()).alias("missing_rows"),
            count_if(source_row.isNull()).alias("extra_rows"),
            count_if(source_row != target_row).alias("changed_rows"),
            (
                amount_diff.cast(DecimalType(38, amount_type.scale))
                if isinstance(amount_type, DecimalType)
                else amount_diff
            ).alias(f"{amount_col}_gap"),
        )
    )


def diff_extracts(
    extracts: DataFrame, key: Sequence[str], date_column: str = "extract_date"
) -> DataFrame:
    """Return the keys inserted, deleted or updated in each extract relative to the previous one.

    Null keys and keys duplicated in either extract are excluded. Each row is exploded into the comparisons
    for its own date and the next extract date, so all dates are compared in a single shuffle.
    """
    extract_date = column(date_column)
    value_cols = [name for name in extracts.columns if name not in (date_column, *key)]
    comparison_dates = array(
        col("_next"), when(col("_previous").isNotNull(), extract_date)
    )
    exploded_df = (
        extracts.filter(~any_null(map(column, key)))
        .join(_build_extract_calendar(extracts, date_column), date_column)
        .select(
            posexplode(comparison_dates).alias("_side", date_column),
            *map(column, key),
            struct(*map(column, value_cols)).alias("_row"),
        )
        .filter(extract_date.isNotNull())
    )
    is_old = col("_side") == 0
    is_new = col("_side") == 1
    old, new = col("_old"), col("_new")
    paired_df = exploded_df.groupBy(extract_date, *map(column, key)).agg(
        _row_for_side(is_old).alias("_old"),
        _row_for_side(is_new).alias("_new"),
        greatest(count_if(is_old), count_if(is_new)).alias("_occurrences"),
    )
    changed_cols = concat_matching_labels(
        {name: ~old[name].eqNullSafe(new[name]) for name in value_cols}
    )
    return paired_df.filter((col("_occurrences") == 1) & ~old.eqNullSafe(new)).select(
        extract_date,
        *map(column, key),
        when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .otherwise("updated")
        .alias("change_kind"),
        when(old.isNotNull() & new.isNotNull(), changed_cols).alias("changed_columns"),
    )


def _row_for_side(side_condition: Column) -> Column:
    return any_value(when(side_condition, col("_row")), ignoreNulls=True)


def _build_extract_calendar(extracts: DataFrame, date_column: str) -> DataFrame:
    """Map each extract date to its ``_previous`` and ``_next`` dates. Only the distinct dates are collected."""
    dates = sorted(
        extract_date
        for (extract_date,) in extracts.select(column(date_column)).distinct().collect()
    )
    calendar_rows = zip(dates, [None, *dates], [*dates[1:], None])
    calendar_df = summary_table(
        extracts.sparkSession, calendar_rows, "day date, _previous date, _next date"
    )
    return calendar_df.withColumnRenamed("day", date_column)


def build_row_history(
    extracts: DataFrame, key: Sequence[str], date_column: str = "extract_date"
) -> DataFrame:
    """Build an SCD Type 2 history from full extracts, with each version's first extract date as ``valid_from``.

    ``valid_to`` is the date of the extract that updated or deleted the row, or null for the current version.
    Null keys are excluded. A key duplicated within an extract keeps its previous version.
    """
    extract_date = column(date_column)
    key_cols = list(map(column, key))
    value_cols = [name for name in extracts.columns if name not in (date_column, *key)]
    snapshots_df = (
        extracts.filter(~any_null(key_cols))
        .join(_build_extract_calendar(extracts, date_column), date_column)
        .groupBy(extract_date, "_next", *key_cols)
        .agg(
            when(count("*") == 1, any_value(struct(*map(column, value_cols)))).alias(
                "_row"
            )
        )
    )
    # Window partitions hold at most one row per extract. A run (_life) spans consecutive extracts containing the key.
    key_window = Window.partitionBy(*key_cols).orderBy(extract_date)
    run_window = Window.partitionBy(*key_cols, "_life").orderBy(extract_date)
    full_run_window = run_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        snapshots_df.withColumn(
            "_returns", lag("_next").over(key_window) != extract_date
        )
        .withColumn("_life", count_if("_returns").over(key_window))
        .withColumn("_end", last("_next").over(full_run_window))
        .filter(col("_row").isNotNull())
        .withColumn("_before", lag("_row").over(run_window))
        .filter(~col("_row").eqNullSafe(col("_before")))
        .select(
            *key_cols,
            "_row.*",
            extract_date.alias("valid_from"),
            coalesce(lead(extract_date).over(run_window), "_end").alias("valid_to"),
        )
    )
