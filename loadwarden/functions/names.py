"""Helpers for comparing, quoting and deriving database object names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    rtrim,
    substring,
    transform,
)

# Warehouse naming conventions.
STAGE_SCHEMA = "Stage"
LOADER_PREFIX = "FullLoad_"
KEY_PREFIX = "PK_"
MAX_NAME_CHARS = 128

# Possessive quantifiers keep matching linear-time and consume "]]" strictly from left to right.
_QUOTED_TEXT_PATTERN = r"(?:[^\]]++|\]\])*+"
_QUOTED_PART_PATTERN = rf"\[{_QUOTED_TEXT_PATTERN}\]"


def backticked(name: str) -> str:
    """Quote a single identifier for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return col(backticked(name))


def fold(name: Column | str) -> Column:
    """Normalize a name for comparison by lowercasing it and trimming trailing spaces."""
    return lower(rtrim(name))


def normalize_name_argument(name: str) -> str:
    """Normalize a Python string the same way as ``fold``."""
    return name.rstrip(" ").lower()


def matches_name(name: Column | str, expected: str) -> Column:
    """Check whether a name equals ``expected``, ignoring case and trailing spaces."""
    return fold(name) == fold(lit(expected))


def quote(name: Column | str) -> Column:
    """Quote a name with square brackets, escaping closing brackets by doubling them."""
    return concat(lit("["), replace(name, lit("]"), lit("]]")), lit("]"))


def qualified_name(*parts: Column | str) -> Column:
    """Quote the parts and join them with dots, skipping nulls."""
    return concat_ws(".", *map(quote, parts))


def extract_first_quoted_name(text: Column | str) -> Column:
    """Extract the qualified name starting at the first bracket as an array, empty if its first part is unclosed.

    Exploding the result filters and extracts in a single pass over the text.
    """
    return regexp_extract_all(
        text,
        lit(rf"\A[^\[]*+({_QUOTED_PART_PATTERN}(?:\.{_QUOTED_PART_PATTERN})*+)"),
        1,
    )


def is_quoted_name(text: Column | str) -> Column:
    """Check whether the entire text is one name made of dot-separated, bracket-quoted parts."""
    return rlike(
        text, lit(rf"\A{_QUOTED_PART_PATTERN}(?:\.{_QUOTED_PART_PATTERN})*+\z")
    )


def split_qualified_name(quoted_name: Column | str) -> Column:
    """Split a qualified name into its unquoted parts. The inverse of ``qualified_name``."""
    parts = regexp_extract_all(quoted_name, lit(rf"\[({_QUOTED_TEXT_PATTERN})\]"), 1)
    return transform(parts, lambda part: replace(part, lit("]]"), lit("]")))


def stage_name(schema: Column | str, table: Column | str) -> Column:
    """Return a source's staging table name, truncated to the maximum identifier length."""
    return substring(concat(schema, lit("_"), table), 1, MAX_NAME_CHARS)


def loader_name(table: Column | str) -> Column:
    """Return the name of the loader that runs a table's full load."""
    return concat(lit(LOADER_PREFIX), table)


def key_name(
    schema: Column | str,
    table: Column | str,
    prefix: Column | str | None = None,
    suffix: Column | str | None = None,
) -> Column:
    """Return a table's primary key name. A non-empty prefix or suffix is separated by an underscore."""
    prefix_col = (
        lit(KEY_PREFIX) if prefix is None else coalesce(prefix, lit(KEY_PREFIX))
    )
    suffix_col = lit("") if suffix is None else coalesce(suffix, lit(""))
    return concat(
        regexp_replace(prefix_col, r"[^_]\z", "$0_"),
        schema,
        lit("_"),
        table,
        regexp_replace(suffix_col, r"\A[^_]", "_$0"),
    )
