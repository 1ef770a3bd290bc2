"""Commands that operate on a persistent, user-owned warehouse, rather than running a job on a data folder.

``servers`` configures the server names used in addresses; see ``build_servers_from_config``.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loadwarden import loading
from loadwarden.functions.text import parse_list_argument
from loadwarden.loading.steps import steps_table
from loadwarden.monitoring.zones import import_run_log, compute_run_times
from loadwarden.plans.estate import Estate
from loadwarden.sources import summary_table
from loadwarden.sources.servers import build_servers_from_config
from loadwarden.warehouse import Address, Loader, TableName, Warehouse


def mirror(
    spark: SparkSession,
    warehouse: Warehouse,
    schema: str,
    table: str,
    server: str | None = None,
    database: str | None = None,
    key: str = "",
    columns: str = "",
    servers: Mapping | None = None,
    load_time: datetime | None = None,
    execute: bool = False,
) -> DataFrame:
    """Show the steps to mirror a table from any server. With --execute, run them and load the table."""
    address = Address(server, database, schema, table)
    known_servers = build_servers_from_config(servers or {})
    source = loading.served_source(
        spark,
        address,
        known_servers,
        parse_list_argument(key),
        parse_list_argument(columns),
    )
    return steps_table(spark, loading.mirror(warehouse, source, load_time, execute))


def set_up_load(
    spark: SparkSession,
    warehouse: Warehouse,
    schema: str,
    table: str,
    definitions: str,
    source_schema: str,
    source_table: str,
    server: str | None = None,
    database: str | None = None,
    expressions: str = "",
    columns: str = "",
    key: str = "",
    execute: bool = False,
) -> DataFrame:
    """Show the steps to set up a table's primary key and loader. With --execute, run them."""
    is_local = server is None and database is None
    source = TableName(source_schema, source_table)
    loader = Loader(
        source if is_local else Address(server, database, *source), expressions, columns
    )
    steps = loading.set_up_load(
        warehouse, TableName(schema, table), definitions, loader, key, execute=execute
    )
    return steps_table(spark, steps)


def run_loader(
    spark: SparkSession,
    warehouse: Warehouse,
    loader: str,
    target_database: str | None = None,
    servers: Mapping | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Run a stored loader by its name, such as Stage.FullLoad_gl_ledger_lines or gl.FullLoad_ledger_lines."""
    known_servers = build_servers_from_config(servers or {})
    result = loading.run_loader(
        _resolve_warehouse(warehouse, target_database), loader, load_time, known_servers
    )
    return summary_table(
        spark, [(loader, result.rows)], "loader string, row_count bigint"
    )


def refresh_warehouse(
    spark: SparkSession,
    warehouse: Warehouse,
    target_database: str | None = None,
    servers: Mapping | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Run all stored loaders in dependency order and show the results."""
    return loading.refresh_warehouse(
        _resolve_warehouse(warehouse, target_database),
        load_time,
        build_servers_from_config(servers or {}),
    )


def import_runs(spark: SparkSession, warehouse: Warehouse, path: str) -> DataFrame:
    """Import a Parquet run log whose timestamps have UTC offsets, and show each run's local times."""
    return compute_run_times(import_run_log(warehouse, spark.read.parquet(path)))


def _resolve_warehouse(warehouse: Warehouse, database: str | None) -> Warehouse:
    """Return the warehouse itself, or the named database that an executed request created in it."""
    return warehouse if database is None else Estate(warehouse).database(database)
