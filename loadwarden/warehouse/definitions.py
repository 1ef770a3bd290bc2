"""Table identifiers, schemas and constraints."""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql.types import (
    DataType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
)

from loadwarden.errors import DefinitionError
from loadwarden.functions.audit import LOAD_KEY, LOAD_TIME, is_audit_column
from loadwarden.functions.names import (
    KEY_PREFIX,
    LOADER_PREFIX,
    MAX_NAME_CHARS,
    STAGE_SCHEMA,
    normalize_name_argument,
)


class TableName(NamedTuple):
    """A schema-qualified table name. Any characters are allowed; case and trailing spaces are ignored."""

    schema: str
    table: str

    def __str__(self) -> str:
        return f"{self.schema}.{self.table}"

    @property
    def stage(self) -> "TableName":
        """The name of the staging table used to mirror this table."""
        return TableName(STAGE_SCHEMA, f"{self.schema}_{self.table}"[:MAX_NAME_CHARS])

    @property
    def loader_name(self) -> str:
        """The name of the loader that performs this table's full load."""
        return f"{LOADER_PREFIX}{self.table}"

    @classmethod
    def of_loader(cls, loader_name: str) -> "TableName":
        """The table that a loader named like ``gl.FullLoad_ledger_lines`` refills, whatever the case."""
        parts = re.split(
            rf"\.{LOADER_PREFIX}", loader_name, maxsplit=1, flags=re.IGNORECASE
        )
        if len(parts) != 2:
            raise DefinitionError(
                f"a loader is named schema.{LOADER_PREFIX}table, unlike {loader_name!r}"
            )
        return cls(*parts)

    def key_name(self, prefix: str = KEY_PREFIX, suffix: str = "") -> str:
        """Build the primary key constraint name. A non-empty prefix or suffix is separated by an underscore."""
        normalized_prefix = prefix and f"{prefix.removesuffix('_')}_"
        normalized_suffix = suffix and f"_{suffix.removeprefix('_')}"
        return f"{normalized_prefix}{self.schema}_{self.table}{normalized_suffix}"


@dataclass(frozen=True)
class ColumnSpec:
    """A column's name, data type and constraints.

    ``max_chars`` limits string length, and ``padded`` pads strings to that length with spaces. If ``source_type``
    is set, values must also conform to that type's range and format. ``max_bytes`` limits binary length, and
    times are rounded to ``time_scale`` fractional-second digits.
    """

    name: str
    data_type: DataType
    required: bool = False
    max_chars: int | None = None
    padded: bool = False
    source_type: str | None = None
    max_bytes: int | None = None
    time_scale: int | None = None


class Address(NamedTuple):
    """The qualified name of a table outside the warehouse. ``server`` is a logical name, resolved at read time."""

    server: str | None
    database: str | None
    schema: str
    table: str

    def __str__(self) -> str:
        return ".".join(part for part in self if part is not None)


class Loader(NamedTuple):
    """A full-load definition that maps ``expressions`` over ``source`` to the target ``columns`` by position.

    ``source`` is a table in the same warehouse, an external ``Address``, or any name Spark SQL can resolve. Both
    lists are comma-separated. If they are omitted, each column is copied from the source column of the same name.
    If ``stamps`` is true, the loader populates the audit columns itself.
    """

    source: TableName | Address | str
    expressions: str = ""
    columns: str = ""
    stamps: bool = False

    @classmethod
    def restored(cls, source: Sequence, *settings) -> "Loader":
        """Deserialize a loader from its stored form, where multipart names are lists."""
        if isinstance(source, str):
            return cls(source, *settings)
        return cls(
            (TableName if len(source) == len(TableName._fields) else Address)(*source),
            *settings,
        )


def resolve_column_names(
    requested: Iterable[str], available: Iterable[str], table_label: str
) -> list[str]:
    """Resolve each requested column to its name in ``available``, ignoring case and trailing spaces."""
    canonical_names = {normalize_name_argument(name): name for name in available}
    requested = list(requested)
    missing = [
        name
        for name in requested
        if normalize_name_argument(name) not in canonical_names
    ]
    if missing:
        raise DefinitionError(f"{table_label} lacks the columns {missing}")
    resolved = [canonical_names[normalize_name_argument(name)] for name in requested]
    if len(set(resolved)) < len(resolved):
        raise DefinitionError(
            f"a column of {table_label} is named twice in {requested}"
        )
    return resolved


@dataclass(frozen=True)
class TableSpec:
    """A table's columns, constraints and storage layout.

    Key columns are always non-nullable. They are compared exactly unless ``key_ignores_case`` is set, which also
    ignores trailing spaces. Rows are stored sorted by key, or otherwise by ``order_by``. ``source`` names the
    table's source system, and ``loader`` defines its full load.
    """

    columns: Sequence[ColumnSpec]
    key: Sequence[str] = ()
    key_name: str | None = None
    key_ignores_case: bool = False
    order_by: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    source: str | None = None
    loader: Loader | None = None

    def __post_init__(self):
        column_names = resolve_column_names(self.names, self.names, "the table")
        for field_name in ("key", "order_by", "partition_by"):
            object.__setattr__(
                self,
                field_name,
                tuple(
                    resolve_column_names(
                        getattr(self, field_name), column_names, "the table"
                    )
                ),
            )
        columns = (
            replace(column, required=column.required or column.name in self.key)
            for column in self.columns
        )
        object.__setattr__(self, "columns", tuple(columns))
        object.__setattr__(
            self, "loader", self.loader and Loader.restored(*self.loader)
        )

    @classmethod
    def of(cls, schema: StructType, required: Sequence[str] = (), **settings) -> Self:
        """Build a table spec from a DataFrame schema."""
        required = resolve_column_names(required, schema.names, "the table")
        return cls(
            [
                ColumnSpec(field.name, field.dataType, field.name in required)
                for field in schema
            ],
            **settings,
        )

    @property
    def names(self) -> list[str]:
        """The column names in order."""
        return [column.name for column in self.columns]

    @property
    def schema(self) -> StructType:
        """The schema as Spark reads it from Parquet, with all fields nullable, including nested ones."""
        return StructType(
            [StructField(column.name, column.data_type) for column in self.columns]
        ).toNullable()

    def with_audit_columns(self) -> Self:
        """Return a copy of this spec with the audit columns appended, replacing any existing ones."""
        business_columns = [
            column for column in self.columns if not is_audit_column(column.name)
        ]
        audit_columns = [
            ColumnSpec(LOAD_TIME, TimestampNTZType()),
            ColumnSpec(LOAD_KEY, LongType()),
        ]
        return replace(self, columns=[*business_columns, *audit_columns])
