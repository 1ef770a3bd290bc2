"""Streaming jobs that read from a data directory.

Each job processes the available files, stops, and returns its output table. Rerunning with the same
``warehouse`` resumes from the checkpoint and processes only new files.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType

from loadwarden.defaults import ACCOUNT_KEY, ACCOUNTS, TEXT_ACCOUNTS, TYPED_ACCOUNTS
from loadwarden.functions.audit import LOAD_KEY
from loadwarden.sources import read_table, stream_table
from loadwarden.streaming import incidents, refresh, runs
from loadwarden.streaming.sinks import BATCH_ID, DAY
from loadwarden.warehouse import ColumnSpec, TableName, TableSpec, Warehouse

LIVE_ACCOUNTS = TableName("live", ACCOUNTS.table)
LIVE_ACCOUNTS_SPEC = TableSpec(
    [
        *(column for column in TYPED_ACCOUNTS.columns if column.name in ACCOUNT_KEY),
        *(column for column in TEXT_ACCOUNTS.columns if column.name not in ACCOUNT_KEY),
        ColumnSpec(LOAD_KEY, LongType()),
    ],
    key=ACCOUNT_KEY,
)


def stream_package_status(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    state_partitions: int | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Update each package's latest run, last successful run and run count."""
    warehouse = warehouse or Warehouse.scratch(spark)
    partition_options = {"state_partitions": state_partitions, "buckets": buckets}
    runs.maintain_package_status(
        warehouse, stream_table(spark, data_dir, "executions"), **partition_options
    ).awaitTermination()
    return warehouse.read(runs.PACKAGE_STATUS).drop(
        *warehouse.describe(runs.PACKAGE_STATUS).spec.partition_by
    )


def stream_failed_run_errors(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Emit exactly one alert for each error in a failed run."""
    warehouse = warehouse or Warehouse.scratch(spark)
    log_streams = stream_table(spark, data_dir, "executions"), stream_table(
        spark, data_dir, "event_messages"
    )
    runs.alert_on_failed_runs(warehouse, *log_streams).awaitTermination()
    return warehouse.read(runs.ALERTS).drop(BATCH_ID)


def stream_hourly_error_counts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update the error and warning counts per hour and project."""
    warehouse = warehouse or Warehouse.scratch(spark)
    messages = stream_table(spark, data_dir, "event_messages")
    read_executions = partial(read_table, spark, data_dir, "executions")
    incidents.maintain_hourly_counts(
        warehouse, messages, read_executions
    ).awaitTermination()
    return warehouse.read(incidents.HOURLY_COUNTS).drop(BATCH_ID, DAY)


def stream_error_bursts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Group each operation's errors into bursts, so that each incident produces a single alert."""
    warehouse = warehouse or Warehouse.scratch(spark)
    incidents.maintain_error_bursts(
        warehouse, stream_table(spark, data_dir, "event_messages")
    ).awaitTermination()
    return warehouse.read(incidents.ERROR_BURSTS).drop(DAY)


def stream_full_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Fully refresh the accounts table from the latest extract with valid codes and holder names."""
    warehouse = warehouse or Warehouse.scratch(spark)
    warehouse.ensure_table(LIVE_ACCOUNTS, LIVE_ACCOUNTS_SPEC)
    extracts = stream_table(spark, data_dir, "account_extracts")
    refresh.maintain_from_extracts(
        warehouse, extracts, LIVE_ACCOUNTS
    ).awaitTermination()
    return warehouse.read(LIVE_ACCOUNTS)
