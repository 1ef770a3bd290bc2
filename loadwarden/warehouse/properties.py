"""Store a table's name and constraints in table properties, since Parquet tables have no native constraints."""

import json
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields

from pyspark.sql import Column
from pyspark.sql.functions import from_json, regexp_extract, unhex
from pyspark.sql.types import StructType

from loadwarden.warehouse.definitions import ColumnSpec, TableName, TableSpec

DEFINITION_PROPERTY = "loadwarden.definition"
PRIMARY_KEY_PROPERTY = "loadwarden.primary_key"
TABLE_ID_PROPERTY = "loadwarden.table_id"


def to_properties(table_name: TableName, spec: TableSpec) -> dict[str, str]:
    """Serialize a table definition for ``from_properties``, adding a readable primary key for ``DESCRIBE`` output."""
    definition = {
        "name": table_name,
        "schema": spec.schema.toDDL(),
        "rules": {
            column.name: dict(
                sorted(
                    vars(column).items()
                    - vars(ColumnSpec(column.name, column.data_type)).items()
                )
            )
            for column in spec.columns
        },
        "table": {
            field.name: getattr(spec, field.name)
            for field in fields(spec)
            if field.name != "columns"
        },
    }
    # Spark redacts any property containing a word like "url" or "token", which may appear in a column name.
    # Hex-encode the definition so that it cannot match those words.
    properties = {DEFINITION_PROPERTY: json.dumps(definition).encode().hex()}
    if spec.key:
        properties[PRIMARY_KEY_PROPERTY] = f"{spec.key_name} ({', '.join(spec.key)})"
    return properties


def parse_table_definition(table_info: Column) -> Column:
    """Parse a table's ``name``, column ``rules`` and ``table.key`` from ``SHOW TABLE EXTENDED`` output."""
    schema_ddl = "name array<string>, rules map<string, struct<required: boolean>>, table struct<key: array<string>>"
    return _parse_definition_property(table_info, schema_ddl)


def parse_full_table_definition(table_info: Column) -> Column:
    """Parse the ``parse_table_definition`` fields plus all column rules, ``table.key_name`` and ``table.source``."""
    rule_fields = "required: boolean, max_chars: int, padded: boolean, source_type: string, max_bytes: int, time_scale: int"
    table_fields = "key: array<string>, key_name: string, source: string"
    return _parse_definition_property(
        table_info,
        f"name array<string>, rules map<string, struct<{rule_fields}>>, table struct<{table_fields}>",
    )


def _parse_definition_property(table_info: Column, schema_ddl: str) -> Column:
    definition_hex = regexp_extract(
        table_info, rf"{re.escape(DEFINITION_PROPERTY)}=([0-9a-f]+)", 1
    )
    return from_json(unhex(definition_hex).cast("string"), schema_ddl)


def from_properties(
    properties: Mapping[str, str],
    column_names: Sequence[str],
    read_schema: Callable[[], StructType],
) -> tuple[TableName | None, TableSpec]:
    """Deserialize a table's name and spec. Tables created outside loadwarden have no stored name or constraints.

    ``read_schema`` triggers a file listing, so it is called only if there is no stored definition or the
    catalog's ``column_names`` differ from the stored ones.
    """
    if DEFINITION_PROPERTY not in properties:
        return None, TableSpec.of(read_schema())
    definition = json.loads(bytes.fromhex(properties[DEFINITION_PROPERTY]))
    schema = StructType.fromDDL(definition["schema"])
    if set(schema.names) != set(column_names):
        schema = read_schema()
    columns = [
        ColumnSpec(
            field.name, field.dataType, **definition["rules"].get(field.name, {})
        )
        for field in schema
    ]
    return TableName(*definition["name"]), TableSpec(columns, **definition["table"])
