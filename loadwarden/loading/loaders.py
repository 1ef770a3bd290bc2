"""Stored loaders that are configured once from hand-written column lists and then run by name."""

import logging
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame

from loadwarden.errors import DefinitionError, SourceNotFound
from loadwarden.functions.audit import is_audit_column, add_audit_columns
from loadwarden.functions.names import column, normalize_name_argument
from loadwarden.functions.text import parse_list_argument
from loadwarden.loading.full_loads import (
    add_primary_key,
    full_load,
    map_columns_by_position,
)
from loadwarden.loading.mirrors import promote_stage
from loadwarden.loading.steps import Step, setup_steps, stored_spec
from loadwarden.quality.inspection import Inspection
from loadwarden.scratch import temporary_copy
from loadwarden.sources.servers import Servers, read_fresh_table, find_server
from loadwarden.warehouse import (
    Address,
    Loader,
    TableName,
    TableSpec,
    Warehouse,
    declared_columns,
)
from loadwarden.warehouse.definitions import resolve_column_names

log = logging.getLogger(__name__)


def set_up_load(
    warehouse: Warehouse,
    target: TableName,
    column_definitions: str,
    loader: Loader,
    key: str = "",
    key_name: str | None = None,
    execute: bool = False,
) -> list[Step]:
    """Return the steps to create the ``target`` table, primary key and loader, and run them if ``execute`` is set.

    Existing objects are left unchanged. The column lists are validated up front, including in a dry run, so a
    typo never leaves a partial setup. No rows are loaded; use ``run_loader`` for that.
    """
    columns = declared_columns(column_definitions)
    current = stored_spec(warehouse, target)
    desired = TableSpec(
        current.columns or columns,
        key=parse_list_argument(key),
        key_name=key_name or target.key_name(),
    )
    resolve_column_names(
        parse_list_argument(loader.columns), desired.names, str(target)
    )
    if (
        desired.key
        and current.key
        and normalize_name_argument(current.key_name)
        != normalize_name_argument(desired.key_name)
    ):
        raise DefinitionError(
            f"{target} already has the primary key {current.key_name}"
        )
    if execute:
        if not warehouse.ensure_table(target, desired) and desired.key:
            add_primary_key(warehouse, target, desired.key, desired.key_name)
        ensure_loader(warehouse, target, loader)
    return setup_steps(target, current, desired)


def ensure_loader(warehouse: Warehouse, target: TableName, loader: Loader) -> bool:
    """Store the loader unless the target already has one, and return whether it was stored."""
    spec = warehouse.describe(target).spec
    if spec.loader:
        log.info("%s exists and is left as it is", target.loader_name)
        return False
    warehouse.record_rules(
        target, replace(spec, source=str(loader.source), loader=loader)
    )
    return True


def run_loader(
    warehouse: Warehouse,
    name: TableName | str,
    load_time: datetime | None = None,
    servers: Servers | None = None,
) -> Inspection:
    """Atomically reload a table using its stored loader. ``name`` is a ``TableName`` or a loader name string.

    The source is re-read on every run. If the loader names a server, it is resolved from ``servers`` at run time.
    """
    target = TableName.of_loader(name) if isinstance(name, str) else name
    spec = stored_spec(warehouse, target)
    if not spec.loader:
        raise DefinitionError(f"{target} has no loader")
    # A mirror target records the upstream table as its source, not the staging table that its loader reads.
    is_mirror_target = isinstance(
        spec.loader.source, TableName
    ) and spec.source not in (None, str(spec.loader.source))
    if is_mirror_target and warehouse.exists(target.stage):
        return promote_stage(warehouse, target)

    _, expressions, target_cols, add_audit = spec.loader
    source_cols = (
        []
        if expressions
        else [c for c in spec.names if not (add_audit and is_audit_column(c))]
    )
    df, is_live = _read_source(
        warehouse,
        spec.loader,
        servers,
        source_cols,
        [c for c in spec.key if c in source_cols],
    )
    if expressions:
        df = map_columns_by_position(df, expressions, target_cols, target, spec.names)
    else:
        df = df.select(
            *map(
                column,
                resolve_column_names(source_cols, df.columns, str(spec.loader.source)),
            )
        )
    with temporary_copy(df) if is_live else nullcontext(df) as df:
        return full_load(
            warehouse,
            target,
            add_audit_columns(df, load_time or datetime.now()) if add_audit else df,
        )


def _read_source(
    warehouse: Warehouse,
    loader: Loader,
    servers: Servers | None,
    columns: Sequence[str],
    key: Sequence[str],
) -> tuple[DataFrame, bool]:
    """Return the loader's source DataFrame and whether the source may change while it is being read."""
    match loader.source:
        case Address() as address:
            server = find_server(address.server, servers)
            return server.read(warehouse.spark, address, columns, key), server.live
        case TableName() as table:
            if not warehouse.exists(table):
                raise SourceNotFound(f"the warehouse has no table {table}")
            return warehouse.read(table), False
    return read_fresh_table(warehouse.spark, loader.source), False
