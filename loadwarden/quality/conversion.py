"""Strict conversion to a table's declared types. Invalid values are never truncated or silently coerced."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    extract,
    inline,
    length,
    lit,
    raise_error,
    rpad,
    struct,
    substr,
    when,
)
from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType, StringType

from loadwarden.functions.datatypes import SOURCE_TYPES, MINUTE_SCALE
from loadwarden.functions.names import column
from loadwarden.functions.text import concat_matching_labels
from loadwarden.functions.times import MICROS_PER_SECOND
from loadwarden.warehouse.definitions import ColumnSpec, TableSpec, resolve_column_names

BAD_COLUMNS = "bad_columns"

_SPARK_TIME_SCALE = 6
# The only accepted number and date formats. Spark's casts alone would also accept "1e3" or "2024".
_FORMAT_PATTERNS = {
    IntegralType: r"[+-]?[0-9]++",
    DecimalType: r"[+-]?[0-9]++(\.[0-9]++)?",
    DateType: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


class Conversion(NamedTuple):
    """A source-to-target column conversion. ``value`` is null where ``raw`` is null or invalid."""

    spec: ColumnSpec
    raw: Column
    value: Column
    can_fail: bool

    @property
    def unfit(self) -> Column:
        """Whether the raw value violates the column's type, range or length constraints."""
        return self.raw.isNotNull() & self.value.isNull()

    @property
    def broken(self) -> Column:
        """Whether the raw value violates any column constraint, including NOT NULL."""
        return self.value.isNull() if self.spec.required else self.unfit


def build_conversions(df: DataFrame, spec: TableSpec) -> dict[str, Conversion]:
    """Build a conversion for each target column from the source column of the same name."""
    column_types = {field.name: field.dataType for field in df.schema}
    return {
        column_spec.name: conversion(
            column(source_name), column_types[source_name], column_spec
        )
        for column_spec, source_name in zip(
            spec.columns, resolve_column_names(spec.names, column_types, "the source")
        )
    }


def matches_type_format(text: Column, type_class: type[DataType]) -> Column:
    """Return whether a string matches the given integer, decimal or date format, ignoring surrounding spaces."""
    return text.rlike(rf"\A *+{_FORMAT_PATTERNS[type_class]} *+\z")


def try_cast_text(text: Column, data_type: DataType) -> Column:
    """Cast a string to ``data_type``, returning null for invalid values."""
    value = text.try_cast(data_type)
    for type_class in _FORMAT_PATTERNS:
        if isinstance(data_type, type_class):
            return when(matches_type_format(text, type_class), value)
    return value


def conversion(raw: Column, raw_type: DataType, spec: ColumnSpec) -> Conversion:
    """Build the conversion from ``raw_type`` to a target column. As with decimals, rounding precedes the range check."""
    value = raw
    checks = []
    type_info = SOURCE_TYPES.get(spec.source_type)
    if raw_type != spec.data_type:
        value = (
            try_cast_text(raw, spec.data_type)
            if isinstance(raw_type, StringType)
            else raw.try_cast(spec.data_type)
        )
    if type_info and type_info.spelling:
        checks.append(value.rlike(rf"\A(?:{type_info.spelling})\z"))
    if _length_limit(spec) is not None:
        checks.append(length(value) <= _length_limit(spec))
    if spec.padded:
        value = rpad(value, spec.max_chars, " ")
    if spec.time_scale is not None and spec.time_scale < _SPARK_TIME_SCALE:
        round_time = (
            _round_time_string
            if isinstance(spec.data_type, StringType)
            else _round_timestamp
        )
        value = round_time(value, spec.time_scale)
    if type_info and type_info.low:
        checks.append(
            value.between(
                lit(type_info.low).cast(spec.data_type),
                lit(type_info.high).cast(spec.data_type),
            )
        )
    if checks:
        value = when(reduce(and_, checks), value)
    return Conversion(
        spec, raw, value, can_fail=bool(checks) or raw_type != spec.data_type
    )


def _length_limit(spec: ColumnSpec) -> int | None:
    return spec.max_bytes if spec.max_chars is None else spec.max_chars


def _round_timestamp(time: Column, scale: int) -> Column:
    """Round a timestamp half up to ``scale`` fractional-second digits."""
    unit_micros = (
        60 * MICROS_PER_SECOND
        if scale == MINUTE_SCALE
        else 10 ** (_SPARK_TIME_SCALE - scale)
    )
    remainder = (extract(lit("second"), time) * MICROS_PER_SECOND).cast(
        "long"
    ) % unit_micros
    offset_micros = when(
        2 * remainder >= unit_micros, unit_micros - remainder
    ).otherwise(-remainder)
    return time + offset_micros * lit(timedelta(microseconds=1))


def _round_time_string(text: Column, scale: int) -> Column:
    """Apply ``_round_timestamp`` to a time-of-day string. Values that need no rounding keep their original format."""
    date_prefix = "1970-01-01 "
    rounded = _round_timestamp(
        concat(lit(date_prefix), text).try_cast("timestamp_ntz"), scale
    ).cast("string")
    return when(
        text.rlike(rf"\.[0-9]{{{scale + 1}}}"),
        substr(rounded, lit(len(date_prefix) + 1)),
    ).otherwise(text)


def convert(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Convert ``df`` to the target schema. Invalid values fail the job instead of becoming null."""

    def convert_or_raise(conv: Conversion) -> Column:
        error_expr = when(
            conv.raw.isNotNull(), raise_error(f"a value does not fit {conv.spec.name}")
        )
        return coalesce(conv.value, error_expr) if conv.can_fail else conv.value

    return df.select(
        *(
            convert_or_raise(conv).alias(name)
            for name, conv in build_conversions(df, spec).items()
        )
    )


def bad_columns(df: DataFrame, spec: TableSpec) -> Column:
    """Return the comma-separated names of each row's invalid columns, or an empty string for a valid row."""
    return concat_matching_labels(
        {name: conv.broken for name, conv in build_conversions(df, spec).items()}
    ).alias(BAD_COLUMNS)


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Convert ``df`` to the target schema, replacing invalid values with null and adding ``bad_columns``."""
    converted_cols = (
        conv.value.alias(name) for name, conv in build_conversions(df, spec).items()
    )
    return df.select(*converted_cols, bad_columns(df, spec))


def count_type_violations(
    df: DataFrame, spec: TableSpec, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count occurrences of each invalid raw value by column, within each load identified by ``group_cols``."""
    violation_exprs = [
        when(
            conv.unfit,
            struct(
                lit(name).alias("column_name"),
                conv.raw.cast("string").alias("raw_value"),
                lit(
                    "not_convertible"
                    if _length_limit(conv.spec) is None
                    else "too_long"
                ).alias("problem"),
            ),
        )
        for name, conv in build_conversions(df, spec).items()
    ]
    violations_df = df.select(
        *map(column, group_cols), inline(array(*violation_exprs))
    ).filter(col("problem").isNotNull())
    return violations_df.groupBy(*map(column, violations_df.columns)).agg(
        count("*").alias("row_count")
    )
