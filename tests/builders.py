"""Builders for small, hand-written test datasets."""

import re
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import count

from loadwarden.catalog import CatalogSnapshot
from loadwarden.sources import summary_table
from loadwarden.sources.schemas import SCHEMAS

SUNDAY = datetime(2024, 1, 28)
NOW = datetime(2024, 1, 31, 12)


def at(minutes: float | None) -> datetime | None:
    """Return the timestamp ``minutes`` after the start of the week containing ``NOW``."""
    return None if minutes is None else SUNDAY + timedelta(minutes=minutes)


def table(spark, name: str, rows: list[dict]):
    """Build a DataFrame for the named input table, filling missing columns with nulls."""
    columns = re.findall(r"(\w+) \w+(?:\(.*?\))?", SCHEMAS[name])
    return summary_table(
        spark, [[row.get(column) for column in columns] for row in rows], SCHEMAS[name]
    )


def runs(spark, *rows: tuple):
    """Build executions from (id, package, status, start, end), with optional start and end times in minutes."""
    records = [
        {
            "folder_name": "f",
            "project_name": "P",
            "execution_id": run_id,
            "package_name": package,
            "status": status,
        }
        | dict(zip(("start_time", "end_time"), map(at, times)))
        for run_id, package, status, *times in rows
    ]
    return table(spark, "executions", records)


def messages(spark, *rows: tuple):
    """Build messages from (operation, event, minute, text, task). IDs start at 1; text and task are optional."""
    records = [
        {
            "event_message_id": message_id,
            "operation_id": operation_id,
            "event_name": event,
            "message_time": at(minute),
        }
        | dict(zip(("message", "message_source_name"), optional_fields))
        for message_id, (operation_id, event, minute, *optional_fields) in enumerate(
            rows, 1
        )
    ]
    return table(spark, "event_messages", records)


def make_load_request(
    request_id: int,
    kind: str,
    source: str,
    target: str,
    *column_lists: str,
    **overrides,
) -> dict:
    """Build a load request from qualified object names and optional source, target and key column lists."""
    levels = ("object", "schema", "database", "server")
    name_fields = {
        f"{side}_{level}": part or None
        for side, name in {"source": source, "target": target}.items()
        for level, part in zip(levels, reversed(name.split(".")))
    }
    column_fields = dict(
        zip(("source_columns", "target_columns", "key_columns"), column_lists)
    )
    return {
        "request_id": request_id,
        "kind": kind,
        **name_fields,
        **column_fields,
        **overrides,
    }


def requests(spark, *rows: dict):
    return table(spark, "load_requests", list(rows))


def catalog(spark, objects: dict[str, str]) -> CatalogSnapshot:
    """Build a snapshot from qualified names and column specs, such as ``*id int; !note varchar 8; n decimal 9 5 2``.

    The numbers are length, precision and scale. ``*`` marks a primary key column and ``!`` any other non-nullable
    column. Object IDs start at 1 and database IDs at 5. Objects prefixed with ``FullLoad_`` are stored procedures.
    """
    tables = defaultdict(list)
    databases = {}
    id_counter = count(1)
    for object_id, (qualified_name, columns) in enumerate(objects.items(), 1):
        database, schema, name = qualified_name.split(".")
        schemas = databases.setdefault(database, {})
        ids = {
            "database_id": list(databases).index(database) + 5,
            "object_id": object_id,
            "index_id": 1,
        }
        ids["schema_id"] = schemas.setdefault(schema, next(id_counter))
        tables["cat_objects"].append(
            ids | {"name": name, "type": "P" if name.startswith("FullLoad_") else "U"}
        )
        tables["cat_indexes"].append(ids | {"is_primary_key": "*" in columns})
        for column_id, (raw_name, type_name, *sizes) in enumerate(
            filter(None, map(str.split, columns.split(";"))), 1
        ):
            column = ids | {
                "column_id": column_id,
                "user_type_id": next(id_counter),
                "key_ordinal": column_id,
            }
            column |= dict(
                zip(("max_length", "precision", "scale"), map(int, [*sizes, 0, 0, 0]))
            )
            tables["cat_types"].append(column | {"name": type_name})
            tables["cat_columns"].append(
                column
                | {
                    "name": raw_name.lstrip("*!"),
                    "is_nullable": raw_name[0] not in "*!",
                }
            )
            tables["cat_index_columns"] += [column] * raw_name.startswith("*")
    for database_id, (database, schemas) in enumerate(databases.items(), 5):
        tables["cat_databases"].append(
            {"database_id": database_id, "name": database, "state": 0}
        )
        tables["cat_schemas"] += [
            {"database_id": database_id, "name": s, "schema_id": n}
            for s, n in schemas.items()
        ]
    return CatalogSnapshot(
        lambda table_name: table(spark, table_name, tables[table_name])
    )
