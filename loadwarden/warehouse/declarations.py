"""Columns typed in the source system's terms, such as ``id int NOT NULL, [full name] nvarchar(50) NULL``."""

import re

from pyspark.sql import Row, types

from loadwarden.errors import DefinitionError
from loadwarden.functions import datatypes
from loadwarden.functions.text import clean_list_argument
from loadwarden.warehouse.definitions import ColumnSpec

# Defaults for declarations that omit the length, precision or scale.
DEFAULT_LENGTH = 1
DEFAULT_PRECISION = 18
DEFAULT_TIME_SCALE = 7

_DECLARATION_PATTERN = re.compile(
    r"""\s* (?: \[ (?P<quoted> (?: [^\]] | \]\] )++ ) \] | (?P<plain> [^\s,\[]++ ) ) \s*
        (?P<type> \w++ ) \s*
        (?: \( \s* (?: (?P<unlimited> MAX ) | (?P<size> \d+ ) \s* (?: , \s* (?P<scale> \d+ ) )? ) \s* \) \s* )?
        (?: (?P<required> NOT \s+ )? NULL \s* )?
        (?: , (?! \Z ) | \Z )""",
    re.VERBOSE | re.IGNORECASE,
)


def declared_columns(definitions: str) -> list[ColumnSpec]:
    """Parse comma-separated column definitions in the format used by the catalog's data dictionary.

    Surrounding whitespace and one trailing comma are ignored. Names containing spaces or commas must be
    quoted with square brackets. Columns are nullable unless declared ``NOT NULL``.
    """
    ddl = clean_list_argument(definitions)
    position = 0
    columns = []
    while position < len(ddl) or not columns:
        declaration = _DECLARATION_PATTERN.match(ddl, position)
        if not declaration:
            raise DefinitionError(
                f"cannot read a column definition from {ddl[position:]!r}"
            )
        columns.append(_column(declaration))
        position = declaration.end()
    return columns


def _column(declaration: re.Match) -> ColumnSpec:
    name = declaration["plain"] or declaration["quoted"].replace("]]", "]")
    type_name = declaration["type"].lower()
    if type_name not in datatypes.SOURCE_TYPES:
        raise DefinitionError(f"the column {name} has the unmapped type {type_name}")
    size = (
        datatypes.UNLIMITED_LENGTH
        if declaration["unlimited"]
        else declaration["size"] and int(declaration["size"])
    )
    return _build_column_spec(
        name,
        type_name,
        bool(declaration["required"]),
        size,
        int(declaration["scale"] or 0),
    )


def column_spec_from_catalog(name: str, catalog_row: Row, required: bool) -> ColumnSpec:
    """Build a column spec from a catalog row with ``type_name``, ``max_length``, ``precision`` and ``scale``.

    Columns with an unmapped type are stored as strings and retain their source type name.
    """
    if catalog_row.type_name not in datatypes.SOURCE_TYPES:
        return ColumnSpec(
            name, types.StringType(), required, source_type=catalog_row.type_name
        )
    size = catalog_row.max_length
    if catalog_row.type_name in datatypes.DECIMAL_TYPES:
        size = catalog_row.precision
    elif catalog_row.type_name in datatypes.SCALED_TIME_TYPES:
        size = catalog_row.scale
    elif (
        catalog_row.type_name in datatypes.DOUBLE_BYTE_TEXT_TYPES
        and size != datatypes.UNLIMITED_LENGTH
    ):
        size //= 2
    return _build_column_spec(
        name, catalog_row.type_name, required, size, catalog_row.scale
    )


def _build_column_spec(
    name: str, type_name: str, required: bool, size: int | None, scale: int
) -> ColumnSpec:
    type_info = datatypes.SOURCE_TYPES[type_name]
    max_length = None if size == datatypes.UNLIMITED_LENGTH else size
    spec_kwargs = {"data_type": type_info.stored_as}
    if type_name in datatypes.DECIMAL_TYPES:
        spec_kwargs["data_type"] = types.DecimalType(size or DEFAULT_PRECISION, scale)
    elif (
        type_name
        in (*datatypes.SINGLE_BYTE_TEXT_TYPES, *datatypes.DOUBLE_BYTE_TEXT_TYPES)
        and size != datatypes.UNLIMITED_LENGTH
    ):
        spec_kwargs |= {
            "max_chars": DEFAULT_LENGTH if size is None else size,
            "padded": type_name in datatypes.FIXED_LENGTH_TEXT_TYPES,
        }
    elif type_name in datatypes.SIZED_BINARY_TYPES:
        # The data dictionary omits the length of binary types, so a missing length means unlimited.
        spec_kwargs["max_bytes"] = max_length
    elif type_name in datatypes.SCALED_TIME_TYPES:
        spec_kwargs["time_scale"] = DEFAULT_TIME_SCALE if size is None else size
    elif type_info.family == "datetime":
        spec_kwargs["time_scale"] = type_info.scale
    return ColumnSpec(name, required=required, source_type=type_name, **spec_kwargs)
