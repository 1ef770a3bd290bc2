"""Helpers for trimming text and parsing user-entered comma-separated lists."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    btrim,
    concat_ws,
    lit,
    regexp_replace,
    split,
    transform,
    when,
)

# Characters treated as whitespace: tab, line feed, carriage return and space.
WHITESPACE = "\t\n\r "


def trim_whitespace(text: Column | str) -> Column:
    """Strip tabs, line breaks and spaces from both ends."""
    return btrim(text, lit(WHITESPACE))


def register_trim_function(spark: SparkSession) -> None:
    """Register ``trim_whitespace(text)`` as a SQL function. Spark inlines it, so no Python runs per row."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION trim_whitespace(text STRING) RETURNS STRING "
        f"RETURN btrim(text, '{WHITESPACE}')"
    )


def clean_list(text: Column | str) -> Column:
    """Trim a comma-separated list and drop one trailing comma."""
    return regexp_replace(trim_whitespace(text), r",\z", "")


def split_list(text: Column | str) -> Column:
    """Split a comma-separated list into trimmed items. Null or blank input yields an empty array."""
    cleaned = clean_list(text)
    items = transform(split(cleaned, ","), trim_whitespace)
    return when(cleaned != "", items).otherwise(array().cast("array<string>"))


def clean_list_argument(text: str) -> str:
    """Clean a Python string the same way as ``clean_list``."""
    return text.strip(WHITESPACE).removesuffix(",")


def parse_list_argument(items: str | Sequence[str]) -> list[str]:
    """Convert a sequence or comma-separated string to a list. Strings are parsed as in ``split_list``."""
    if not isinstance(items, str):
        return list(items)
    cleaned = clean_list_argument(items)
    return [item.strip(WHITESPACE) for item in cleaned.split(",")] if cleaned else []


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in the given order."""
    return array_compact(
        array(*(when(condition, label) for label, condition in conditions.items()))
    )


def concat_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels whose condition is true, or an empty string if there are none."""
    return concat_ws(
        ",", *(when(condition, label) for label, condition in conditions.items())
    )
