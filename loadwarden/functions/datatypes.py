"""Source catalog data types: their DDL declarations, value ranges and Spark type mappings.

The expressions read the columns ``type_name``, ``max_length``, ``precision`` and ``scale``.
"""

import json
from typing import NamedTuple

from pyspark.sql import Column, types
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    lit,
    nullif,
    struct,
    try_element_at,
    when,
)

# Source types grouped by how their size is declared. Lengths are in bytes, and -1 means unlimited.
DECIMAL_TYPES = ("decimal", "numeric")
SINGLE_BYTE_TEXT_TYPES = ("char", "varchar")
DOUBLE_BYTE_TEXT_TYPES = ("nchar", "nvarchar")
FIXED_LENGTH_TEXT_TYPES = ("char", "nchar")
SIZED_BINARY_TYPES = ("binary", "varbinary")
SCALED_TIME_TYPES = ("datetime2", "datetimeoffset", "time")
UNLIMITED_LENGTH = -1

# Integer types from narrowest to widest, and the text types that support Unicode.
INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
UNICODE_TEXT_TYPES = (*DOUBLE_BYTE_TEXT_TYPES, "ntext")

# Maximum precision of an exact numeric type, and maximum declared length of a text type in bytes.
MAX_PRECISION = 38
MAX_TEXT_BYTES = 8000

# Sentinel scale for time types with minute precision.
MINUTE_SCALE = -1


class SourceType(NamedTuple):
    """The constraints of a source type that do not depend on its declared size.

    Types in the same ``family`` differ only in size. Values range from ``low`` to ``high``, have ``scale`` fractional
    digits, and take up to ``chars`` characters as text. Values stored as text must match the ``spelling`` regex.
    """

    stored_as: types.DataType | None
    family: str
    low: str | None = None
    high: str | None = None
    scale: int | None = None
    chars: int | None = None
    spelling: str | None = None


_TEXT = types.StringType()
_BYTES = types.BinaryType()
_LOCAL_TIME = types.TimestampNTZType()

# The source system's types and their limits. Its "timestamp" is a row version, not a time.
SOURCE_TYPES = {
    "bit": SourceType(types.BooleanType(), "bit", chars=1),
    "tinyint": SourceType(types.ShortType(), "exact", "0", "255", 0, 3),
    "smallint": SourceType(types.ShortType(), "exact", "-32768", "32767", 0, 6),
    "int": SourceType(types.IntegerType(), "exact", "-2147483648", "2147483647", 0, 11),
    "bigint": SourceType(
        types.LongType(), "exact", "-9223372036854775808", "9223372036854775807", 0, 20
    ),
    "smallmoney": SourceType(
        types.DecimalType(10, 4), "exact", "-214748.3648", "214748.3647", 4, 12
    ),
    "money": SourceType(
        types.DecimalType(19, 4),
        "exact",
        "-922337203685477.5808",
        "922337203685477.5807",
        4,
        21,
    ),
    **dict.fromkeys(DECIMAL_TYPES, SourceType(None, "exact")),
    "real": SourceType(
        types.FloatType(), "approximate", "-3.4028235e38", "3.4028235e38", 7, 14
    ),
    "float": SourceType(
        types.DoubleType(),
        "approximate",
        "-1.7976931348623157e308",
        "1.7976931348623157e308",
        15,
        24,
    ),
    "date": SourceType(types.DateType(), "date", "0001-01-01", "9999-12-31", chars=10),
    "smalldatetime": SourceType(
        _LOCAL_TIME, "datetime", "1900-01-01", "2079-06-06 23:59", MINUTE_SCALE, 19
    ),
    "datetime": SourceType(
        _LOCAL_TIME, "datetime", "1753-01-01", "9999-12-31 23:59:59.997", 3, 19
    ),
    "datetime2": SourceType(
        _LOCAL_TIME, "datetime", "0001-01-01", "9999-12-31 23:59:59.999999", chars=19
    ),
    "datetimeoffset": SourceType(types.TimestampType(), "datetimeoffset", chars=26),
    "time": SourceType(
        _TEXT,
        "time",
        chars=8,
        spelling=r"([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?",
    ),
    "uniqueidentifier": SourceType(
        _TEXT,
        "guid",
        chars=36,
        spelling=r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    ),
    "xml": SourceType(_TEXT, "xml"),
    **dict.fromkeys(
        (*SINGLE_BYTE_TEXT_TYPES, "text", *UNICODE_TEXT_TYPES),
        SourceType(_TEXT, "text"),
    ),
    **dict.fromkeys(
        (*SIZED_BINARY_TYPES, "image", "timestamp"), SourceType(_BYTES, "binary")
    ),
}


def _is_type(*type_names: str) -> Column:
    return col("type_name").isin(*type_names)


def _format_precision_scale() -> Column:
    return concat_ws(",", "precision", "scale")


def max_chars() -> Column:
    """Return a text column's maximum length in characters, or null if it is unlimited or not text."""
    length = nullif("max_length", lit(UNLIMITED_LENGTH))
    return when(_is_type(*SINGLE_BYTE_TEXT_TYPES), length).when(
        _is_type(*DOUBLE_BYTE_TEXT_TYPES), (length / 2).cast("int")
    )


def format_sized_type() -> Column:
    """Format the type name with its size, if it has one, such as ``nvarchar(50)``."""
    size = (
        when(
            _is_type(*SINGLE_BYTE_TEXT_TYPES, *DOUBLE_BYTE_TEXT_TYPES),
            coalesce(max_chars().cast("string"), lit("MAX")),
        )
        .when(_is_type(*DECIMAL_TYPES), _format_precision_scale())
        .when(_is_type("datetime2"), col("scale").cast("string"))
    )
    return concat_ws("", "type_name", concat(lit("("), size, lit(")")))


def nullability_clause(required: Column) -> Column:
    """Return the DDL nullability clause: ``NOT NULL`` or ``NULL``."""
    return when(required, "NOT NULL").otherwise("NULL")


def declared_type(required: Column) -> Column:
    """Return the DDL type declaration, such as ``nvarchar(50) NOT NULL``."""
    return concat_ws(" ", format_sized_type(), nullability_clause(required))


def spark_type() -> Column:
    """Return the Spark type used to store the column, or null for an unmapped type."""
    decimal_type = concat(lit("decimal("), _format_precision_scale(), lit(")"))
    return when(_is_type(*DECIMAL_TYPES), decimal_type).otherwise(
        _source_type_rules()["stored_as"]
    )


def _source_type_rules() -> Column:
    """Return the column's ``SourceType`` as a struct, or null for an unmapped type."""
    rules = {
        name: source_type._asdict()
        | {"stored_as": source_type.stored_as and source_type.stored_as.simpleString()}
        for name, source_type in SOURCE_TYPES.items()
    }
    fields = (
        "stored_as string, family string, low string, high string, scale int, chars int"
    )
    return try_element_at(
        from_json(lit(json.dumps(rules)), f"map<string, struct<{fields}>>"), "type_name"
    )


def type_capacity() -> Column:
    """Return the limits of a column's type as a struct, for comparison with another column's.

    The fields are the type ``family``, the numeric bounds ``low`` and ``high``, the ``earliest`` timestamp, the
    ``scale``, the ``width`` in characters or bytes (infinity if unlimited), and ``is_unicode``. An unmapped type
    gets its own family, and its limits are unknown.
    """
    rules = _source_type_rules()
    is_decimal = _is_type(*DECIMAL_TYPES)
    scale = when(_is_type(*DECIMAL_TYPES, *SCALED_TIME_TYPES), col("scale")).otherwise(
        rules["scale"]
    )
    max_decimal = F.pow(10, col("precision") - scale) - F.pow(10, -scale)
    fraction_width = when(
        rules["family"].contains("time") & (scale > 0), scale + 1
    ).otherwise(0)
    width = (
        when(is_decimal, col("precision") + 1 + (scale > 0).cast("int"))
        .when(
            _is_type(*SIZED_BINARY_TYPES, "timestamp"),
            nullif("max_length", lit(UNLIMITED_LENGTH)),
        )
        .otherwise(coalesce(max_chars(), rules["chars"] + fraction_width))
    )
    return struct(
        coalesce(rules["family"], concat(lit("unmapped "), "type_name")).alias(
            "family"
        ),
        when(is_decimal, -max_decimal)
        .otherwise(rules["low"].try_cast("double"))
        .alias("low"),
        when(is_decimal, max_decimal)
        .otherwise(rules["high"].try_cast("double"))
        .alias("high"),
        when(rules["family"] == "datetime", rules["low"]).alias("earliest"),
        scale.alias("scale"),
        when(
            rules.isNotNull(), coalesce(width.cast("double"), lit(float("inf")))
        ).alias("width"),
        _is_type(*UNICODE_TEXT_TYPES).alias("is_unicode"),
    )
