"""Refresh a warehouse by running all stored loaders in dependency order."""

import logging
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from datetime import datetime
from graphlib import CycleError, TopologicalSorter

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from loadwarden.errors import DefinitionError
from loadwarden.loading.loaders import run_loader
from loadwarden.sources import summary_table
from loadwarden.sources.servers import Servers
from loadwarden.warehouse import Address, TableName, TableSpec, Warehouse

log = logging.getLogger(__name__)

LOAD_LOG = TableName("monitor", "load_log")
LOADED = "loaded"
FAILED = "failed"
SKIPPED = "skipped"

_LOG_COLUMNS = """
    schema_name string, table_name string, outcome string, cause string, load_time timestamp_ntz, run_no int"""


def refresh_warehouse(
    warehouse: Warehouse,
    load_time: datetime | None = None,
    servers: Servers | None = None,
    max_workers: int = 8,
) -> DataFrame:
    """Run all stored loaders, up to ``max_workers`` concurrently, and return this run's load log entries.

    If a load fails, its downstream tables are skipped and all affected tables keep their existing rows. Other loads
    continue. Dependency cycles are rejected before any table changes. Completed outcomes are logged even if the run
    is interrupted.
    """
    load_time, dependencies = load_time or datetime.now(), _get_loader_dependencies(
        warehouse
    )
    sorter = TopologicalSorter(dependencies)
    try:
        sorter.prepare()
    except CycleError as error:
        raise DefinitionError(
            f"these loaders form a cycle: {', '.join(map(str, error.args[1]))}"
        ) from error
    outcomes: dict[TableName, tuple[str, str | None]] = {}

    def load_table(table: TableName) -> TableName:
        if unmet_dependencies := [
            source for source in dependencies[table] if outcomes[source][0] != LOADED
        ]:
            outcomes[table] = SKIPPED, f"{unmet_dependencies[0]} was not loaded"
            return table
        try:
            run_loader(warehouse, table, load_time, servers)
            outcomes[table] = LOADED, None
        except Exception as error:
            log.warning("%s failed: %s", table.loader_name, error)
            outcomes[table] = FAILED, f"{type(error).__name__}: {error}"
        return table

    try:
        with ThreadPoolExecutor(max_workers) as pool:
            pending, thread_target = set(), inheritable_thread_target(warehouse.spark)(
                load_table
            )
            while sorter.is_active():
                pending |= {
                    pool.submit(thread_target, table) for table in sorter.get_ready()
                }
                done, pending = wait(pending, return_when=FIRST_COMPLETED)
                sorter.done(*(future.result() for future in done))
    finally:
        log_df = _append_to_log(
            warehouse,
            [(*table, *outcome, load_time) for table, outcome in outcomes.items()],
        )
    return log_df


def _get_loader_dependencies(warehouse: Warehouse) -> dict[TableName, list[TableName]]:
    """Map each table with a loader to its upstream table, if that also has a loader in this warehouse."""

    def normalize_identifier(source: TableName | Address | str) -> str:
        name = (
            warehouse.identifier(source)
            if isinstance(source, TableName)
            else str(source)
        )
        return name.replace("`", "").lower().removeprefix("spark_catalog.")

    loaders = {
        table.name: table.spec.loader
        for table in warehouse.tables()
        if table.spec.loader
    }
    tables_by_name = {normalize_identifier(table): [table] for table in loaders}
    return {
        table: tables_by_name.get(normalize_identifier(loader.source), [])
        for table, loader in loaders.items()
    }


def _append_to_log(warehouse: Warehouse, entries: list[tuple]) -> DataFrame:
    warehouse.ensure_table(
        LOAD_LOG,
        TableSpec.of(StructType.fromDDL(_LOG_COLUMNS), partition_by=["run_no"]),
    )
    run_no = warehouse.next_partition(LOAD_LOG)
    entries_df = summary_table(
        warehouse.spark, [(*entry, run_no) for entry in entries], _LOG_COLUMNS
    )
    warehouse.replace_partitions(LOAD_LOG, entries_df, arranged=True)
    return warehouse.read(LOAD_LOG).filter(col("run_no") == run_no)
