"""Load jobs for the source tables in a data directory.

Each job returns results read back from the stored tables. If no ``warehouse`` is given, it creates an empty
one in the cluster's shared directory. With ``execute=False``, mirror jobs return their setup steps instead.
"""

from collections.abc import Mapping, Sequence
from contextlib import suppress
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.types import DateType, StructType

from loadwarden.catalog import CatalogSnapshot
from loadwarden.catalog.dictionary import list_warehouse_columns
from loadwarden.defaults import (
    ACCOUNT_KEY,
    ACCOUNTS,
    REFERENCE_TIME,
    EXTRACTS,
    LEDGER,
    LEDGER_KEY,
    TEXT_ACCOUNTS,
    TYPED_ACCOUNTS,
)
from loadwarden.functions.audit import AUDIT_COLUMNS, LOAD_TIME
from loadwarden.functions.text import parse_list_argument
from loadwarden.loading import extracts, full_loads, loaders, mirrors
from loadwarden.loading.origins import Source, catalog_source, served_source
from loadwarden.loading.quarantine import load_with_quarantine
from loadwarden.loading.steps import steps_table
from loadwarden.operators.joins import union_sources
from loadwarden.operators.layout import with_file_positions
from loadwarden.quality.conversion import BAD_COLUMNS, conform
from loadwarden.sources import read_table, summary_table
from loadwarden.sources.servers import FolderServer
from loadwarden.warehouse import (
    Address,
    ColumnSpec,
    Loader,
    TableName,
    TableSpec,
    Warehouse,
)

# Server name that the mirrors' stored loaders use to refer to the data directory.
DATA_SERVER = "data"

BATCH_KEYS = {
    "ledger_lines": LEDGER_KEY,
    "load_requests": ("request_id",),
    "executions": ("execution_id",),
    "event_messages": ("event_message_id",),
    "cat_columns": ("database_id", "object_id", "column_id"),
}
DESCRIBED_KEYS = {
    "gl.ledger_lines": "line_no, journal_id",
    "dbo.executions": "execution_id",
    f"dbo.{EXTRACTS}": "",
}


def _read_ledger_source(spark: SparkSession, data_dir: str) -> Source:
    return Source(
        LEDGER,
        read_table(spark, data_dir, LEDGER.table),
        LEDGER_KEY,
        server=DATA_SERVER,
    )


def _read_dbo_source(
    spark: SparkSession, data_dir: str, table: str, key: Sequence[str] = ()
) -> Source:
    return Source(
        TableName("dbo", table),
        read_table(spark, data_dir, table),
        key,
        server=DATA_SERVER,
    )


def _read_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EXTRACTS)


def _run_mirror(
    warehouse: Warehouse, source: Source, load_time: datetime, execute: bool
) -> DataFrame:
    steps = mirrors.mirror(
        warehouse, replace(source, server=DATA_SERVER), load_time, execute
    )
    return (
        warehouse.read(source.name) if execute else steps_table(warehouse.spark, steps)
    )


def mirror_table(
    spark: SparkSession,
    data_dir: str,
    schema: str = LEDGER.schema,
    table: str = LEDGER.table,
    key: str | Sequence[str] = LEDGER_KEY,
    load_time: datetime = REFERENCE_TIME,
    warehouse: Warehouse | None = None,
    execute: bool = True,
) -> DataFrame:
    """Mirror a table through staging into a target with a primary key and audit columns."""
    source = Source(
        TableName(schema, table),
        read_table(spark, data_dir, table),
        parse_list_argument(key),
    )
    return _run_mirror(
        warehouse or Warehouse.scratch(spark), source, load_time, execute
    )


def mirror_keyless_source(
    spark: SparkSession,
    data_dir: str,
    schema: str = ACCOUNTS.schema,
    table: str = EXTRACTS,
    load_time: datetime = REFERENCE_TIME,
    warehouse: Warehouse | None = None,
    execute: bool = True,
) -> DataFrame:
    """Mirror a table that has no primary key, preserving duplicate rows."""
    return mirror_table(
        spark, data_dir, schema, table, (), load_time, warehouse, execute
    )


def mirror_from_catalog(
    spark: SparkSession,
    data_dir: str,
    database: str = "Finance",
    schema: str = LEDGER.schema,
    table: str = LEDGER.table,
    force_nullability: bool = True,
    load_time: datetime = REFERENCE_TIME,
    warehouse: Warehouse | None = None,
    execute: bool = True,
) -> DataFrame:
    """Mirror a source by name, looking up its columns, types and primary key in the catalog."""
    snapshot = CatalogSnapshot.read(spark, data_dir)
    source_df = read_table(spark, data_dir, table)
    source = catalog_source(
        snapshot, database, TableName(schema, table), source_df, force_nullability
    )
    return _run_mirror(
        warehouse or Warehouse.scratch(spark), source, load_time, execute
    )


def mirror_many_tables(
    spark: SparkSession,
    data_dir: str,
    keys: Mapping = BATCH_KEYS,
    load_time: datetime = REFERENCE_TIME,
    warehouse: Warehouse | None = None,
    execute: bool = True,
) -> DataFrame:
    """Mirror each table in ``keys`` (table name to primary key) and report row counts. Load errors are logged."""
    warehouse = warehouse or Warehouse.scratch(spark)
    sources = [
        _read_dbo_source(spark, data_dir, table, parse_list_argument(key))
        for table, key in keys.items()
    ]
    if not execute:
        return steps_table(
            spark,
            (step for source in sources for step in mirrors.mirror(warehouse, source)),
        )

    def count_rows(table: TableName) -> int:
        return warehouse.read(table).count() if warehouse.exists(table) else 0

    report = [
        (
            source.name.table,
            source.name.stage.table,
            source_row_count,
            "failed" if error else "loaded",
            count_rows(source.name.stage),
            count_rows(source.name),
        )
        for source, source_row_count, error in mirrors.mirror_many(
            warehouse, sources, load_time
        )
    ]
    return summary_table(
        spark,
        report,
        "source_name string, stage_name string, source_rows bigint, outcome string, stage_rows bigint, "
        "target_rows bigint",
    )


def mirror_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a nightly mirror during its target load and return the target before and after recovery."""
    warehouse = Warehouse.scratch(spark)
    source = _read_ledger_source(spark, data_dir)
    mirrors.mirror(warehouse, source, datetime(2024, 1, 29, 2), execute=True)

    def interrupt_load(written_df: DataFrame) -> None:
        raise InterruptedError

    mirrors.load_stage(warehouse, source, datetime(2024, 1, 30, 2))
    with suppress(InterruptedError):
        mirrors.promote_stage(warehouse, LEDGER, approve=interrupt_load)
    phases = {"stopped": warehouse.read(LEDGER)}

    restarted_warehouse = Warehouse(spark, warehouse.root, warehouse.name)
    mirrors.resume_mirror(restarted_warehouse, LEDGER)
    phases["resumed"] = restarted_warehouse.read(LEDGER)
    return union_sources(phases, "phase").select(
        "phase", *LEDGER_KEY, "amount", *AUDIT_COLUMNS
    )


def load_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a staging table with five of the ledger's columns twice; the second load overwrites the first."""
    warehouse = Warehouse.scratch(spark)
    source = _read_ledger_source(spark, data_dir)
    stage_schema = source.rows.select(
        *LEDGER_KEY, "account_code", "amount", "posted_on"
    ).schema
    warehouse.ensure_table(
        LEDGER.stage, TableSpec.of(stage_schema, key=LEDGER_KEY).with_audit_columns()
    )
    for load_time in (
        datetime(2024, 1, 30, 23, 59, 59, 999_000),
        datetime(2024, 1, 31, 12, 0, 0, 123_789),
    ):
        mirrors.load_stage(warehouse, source, load_time)
    return warehouse.read(LEDGER.stage)


def full_load_by_position(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the entries table from SQL expressions over the ledger, mapped to target columns by position."""
    warehouse = warehouse or Warehouse.scratch(spark)
    entries_table = TableName("gl", "entries")
    target_schema = StructType.fromDDL(
        "entry_no bigint, entry_line int, account string, booked_on date, entry_value decimal(19,2), "
        "note string, reviewer string"
    )
    warehouse.ensure_table(
        entries_table, TableSpec.of(target_schema, key=["entry_no", "entry_line"])
    )
    full_loads.load_by_position(
        warehouse,
        entries_table,
        _read_ledger_source(spark, data_dir).rows,
        [
            "line_no",
            "journal_id",
            "amount",
            "memo",
            "coalesce(posted_on, date(entered_at))",
            "account_code",
        ],
        "entry_line, entry_no, entry_value, note, booked_on, account,\r\n",
    )
    return warehouse.read(entries_table)


def reload_by_stored_loader(
    spark: SparkSession,
    data_dir: str,
    load_time: datetime = REFERENCE_TIME,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Mirror the ledger, set up a table of debits and credits with its key and loader, and run that loader."""
    warehouse = warehouse or Warehouse.scratch(spark)
    mirrors.mirror(
        warehouse, _read_ledger_source(spark, data_dir), load_time, execute=True
    )
    postings_table = TableName("rpt", "postings")
    column_definitions = """
        journal_no bigint NOT NULL, line_no int NOT NULL, account nvarchar(MAX) NULL,
        debit decimal(19,4) NULL, credit decimal(19,4) NULL, loaded_at datetime2(3) NOT NULL,
    """
    loader = Loader(
        warehouse.identifier(LEDGER),
        f"journal_id, line_no, account_code, if(amount > 0, amount, NULL), if(amount < 0, -amount, NULL), {LOAD_TIME}",
        "journal_no, line_no, account, debit, credit, loaded_at",
    )
    loaders.set_up_load(
        warehouse,
        postings_table,
        column_definitions,
        loader,
        "journal_no, line_no",
        execute=True,
    )
    loaders.run_loader(warehouse, postings_table)
    return warehouse.read(postings_table)


def cluster_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger without a primary key, add one, and return each row's file number and position."""
    warehouse = Warehouse.scratch(spark)
    ledger_df = _read_ledger_source(spark, data_dir).rows
    warehouse.ensure_table(LEDGER, TableSpec.of(ledger_df.schema))
    warehouse.replace(LEDGER, ledger_df)
    full_loads.add_primary_key(warehouse, LEDGER, LEDGER_KEY)
    positions_df = with_file_positions(warehouse.read(LEDGER), LEDGER_KEY)
    return positions_df.select(*LEDGER_KEY, "amount", "file_no", "row_in_file")


def ensure_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call ``ensure_table`` four times to show that an existing table keeps its schema and rows."""
    warehouse = Warehouse.scratch(spark)
    ledger_df = _read_ledger_source(spark, data_dir).rows
    runs_df = read_table(spark, data_dir, "executions")
    calls = [
        ("ledger", ledger_df),
        ("ledger", ledger_df),
        ("LEDGER", runs_df),
        ("runs", runs_df),
    ]
    report = []
    for call_no, (name, template_df) in enumerate(calls, 1):
        table = TableName("dbo", name)
        created = warehouse.ensure_table(table, TableSpec.of(template_df.schema))
        stored_df = warehouse.read(table)
        report.append(
            (
                call_no,
                "created" if created else "exists",
                ",".join(stored_df.columns),
                stored_df.count(),
            )
        )
        if call_no == 1:
            full_loads.full_load(warehouse, table, ledger_df)
    return summary_table(
        spark,
        report,
        "call_no int, outcome string, column_names string, row_count bigint",
    )


def warehouse_dictionary(
    spark: SparkSession,
    data_dir: str,
    keys: Mapping = DESCRIBED_KEYS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Set up mirrors from their source schemas without loading data, and list the warehouse's columns and keys."""
    warehouse = warehouse or Warehouse.scratch(spark)
    servers = {DATA_SERVER: FolderServer.of_data_folder(data_dir)}
    for name, key in keys.items():
        source_address = Address(DATA_SERVER, None, *name.split(".", 1))
        mirrors.set_up_mirror(
            warehouse,
            served_source(spark, source_address, servers, parse_list_argument(key)),
        )
    return list_warehouse_columns(warehouse)


def full_reload_rollback(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Reload the typed accounts table from each extract in order, retaining the last one that passes validation."""
    warehouse = warehouse or Warehouse.scratch(spark)
    warehouse.ensure_table(ACCOUNTS, TYPED_ACCOUNTS.with_audit_columns())
    list(extracts.reload_extracts(warehouse, ACCOUNTS, _read_extracts(spark, data_dir)))
    return warehouse.read(ACCOUNTS)


def full_reload_outcomes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Reload the raw accounts table from each extract in order, reporting the outcome and target state after each."""
    warehouse = warehouse or Warehouse.scratch(spark)
    table = TableName("raw", ACCOUNTS.table)
    warehouse.ensure_table(table, TEXT_ACCOUNTS.with_audit_columns())
    report = [
        (
            day,
            inspection.rows,
            inspection.bad_key_rows,
            inspection.nulls["holder_name"],
            "committed" if committed else "rolled_back",
            *warehouse.read(table)
            .agg(F.max(LOAD_TIME).cast("date"), count("*"))
            .first(),
        )
        for day, inspection, committed in extracts.reload_extracts(
            warehouse, table, _read_extracts(spark, data_dir)
        )
    ]
    return summary_table(
        spark,
        report,
        "extract_date date, source_rows bigint, bad_key_rows bigint, null_holder_rows bigint, outcome string, "
        "live_extract_date date, target_rows bigint",
    )


def upsert_extracts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert each new extract into the accounts table by key, tracking insert and last update times."""
    warehouse = warehouse or Warehouse.scratch(spark)
    table = TableName("merged", ACCOUNTS.table)
    quarantine = TableName("merged", "set_aside")
    extracts.merge_extracts(
        warehouse, table, quarantine, _read_extracts(spark, data_dir), list(ACCOUNT_KEY)
    )
    return warehouse.read(table)


def conform_to_schema(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Split the extracts into typed and quarantine tables, and return all rows with their invalid columns listed."""
    warehouse = warehouse or Warehouse.scratch(spark)
    table = TableName("conformed", ACCOUNTS.table)
    quarantine = TableName("conformed", "set_aside")
    spec = TableSpec(
        [ColumnSpec(extracts.EXTRACT_DATE, DateType()), *TYPED_ACCOUNTS.columns]
    )
    load_with_quarantine(
        warehouse, table, quarantine, _read_extracts(spark, data_dir), spec
    )
    valid_df = warehouse.read(table).withColumn(BAD_COLUMNS, lit(""))
    return valid_df.unionByName(conform(warehouse.read(quarantine), spec))
