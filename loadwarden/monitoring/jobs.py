"""Monitoring jobs that read the run and message logs from a data directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from loadwarden.defaults import (
    ARCHIVE_CUTOFF,
    REFERENCE_TIME,
    FIRST_LOGGED_DAY,
    TRAINING_CUTOFF,
)
from loadwarden.functions.logs import ERROR, PACKAGE_COLUMNS, is_event
from loadwarden.functions.text import register_trim_function
from loadwarden.monitoring import (
    alerts,
    archive,
    clustering,
    durations,
    forecasts,
    health,
    history,
    messages,
    status,
)
from loadwarden.scratch import scratch_path
from loadwarden.sources import read_table
from loadwarden.warehouse import TableSpec, Warehouse


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "executions")


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_messages")


def package_status_report(
    spark: SparkSession,
    data_dir: str,
    project_pattern: str = status.MATCH_ALL,
    package_pattern: str = status.MASTER_PACKAGES,
    execution_id: int | None = None,
) -> DataFrame:
    """Return each master package's latest run, plus its last success if the latest run did not succeed."""
    report = status.build_status_report(
        _runs(spark, data_dir), project_pattern, package_pattern, execution_id
    )
    return status.sort_newest_first(report)


def package_status_by_pattern(
    spark: SparkSession,
    data_dir: str,
    project_pattern: str = "[a-p][^a]%",
    package_pattern: str = "%[_]d____.%",
) -> DataFrame:
    """Return the latest run of each package matching the project and package wildcard patterns."""
    return status.build_status_report(
        _runs(spark, data_dir), project_pattern, package_pattern
    ).select(
        "exec_id",
        "project_name",
        "package_name",
        "status",
        "start_time",
        "end_time",
        "ls_exec_id",
    )


def package_status_by_execution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each package's latest run if it logged an error."""
    error_operation_ids = (
        _read_messages(spark, data_dir).filter(is_event(ERROR)).select("operation_id")
    )
    return status.get_status_for_runs(
        _runs(spark, data_dir), error_operation_ids
    ).select("exec_id", "project_name", "package_name", "status", "ls_exec_id")


def daily_status_backfill(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_LOGGED_DAY,
    last_day: date = REFERENCE_TIME.date(),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Backfill the master packages' daily status for a date range and return the history table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    runs = status.select_runs(
        _runs(spark, data_dir), status.MATCH_ALL, status.MASTER_PACKAGES
    )
    status.backfill_daily_status(warehouse, runs, first_day, last_day)
    return warehouse.read(status.STATUS_HISTORY).select(
        "report_date", *PACKAGE_COLUMNS, "exec_id", "status", "ls_exec_id"
    )


def recent_run_errors(
    spark: SparkSession,
    data_dir: str,
    project_pattern: str = status.MATCH_ALL,
    package_pattern: str = status.MASTER_PACKAGES,
    execution_id: int | None = None,
    now: datetime = REFERENCE_TIME,
) -> DataFrame:
    """Return errors from all of this week's latest runs if any master package's latest run failed this week."""
    logs = _runs(spark, data_dir), _read_messages(spark, data_dir)
    return alerts.run_monitor(
        *logs, project_pattern, package_pattern, execution_id, now
    ).errors


def recent_run_errors_per_project(
    spark: SparkSession, data_dir: str, now: datetime = REFERENCE_TIME
) -> DataFrame:
    """Return errors from this week's latest runs for each project where at least one of those runs failed."""
    return alerts.get_failing_project_errors(
        _runs(spark, data_dir), _read_messages(spark, data_dir), now
    )


def first_error_per_failed_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed run with its earliest error."""
    return alerts.get_first_errors(
        _runs(spark, data_dir), _read_messages(spark, data_dir)
    )


def error_log_in_report_order(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export all run errors to a new folder, newest run first, with line numbers for pagination."""
    folder = folder or scratch_path(spark, "error-log")
    return alerts.export_error_log(
        _runs(spark, data_dir), _read_messages(spark, data_dir), folder
    )


def run_history_last_success(
    spark: SparkSession, data_dir: str, now: datetime = REFERENCE_TIME
) -> DataFrame:
    """Return each run with its status label, elapsed minutes, age in weeks and previous successful run."""
    return history.build_run_history(_runs(spark, data_dir), now)


def failure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sequence of consecutive failures per package, with its time to recovery."""
    return history.find_failure_episodes(_runs(spark, data_dir))


def weekly_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate run counts, outcomes, elapsed minutes and errors by project and calendar week."""
    return history.build_weekly_summary(
        _runs(spark, data_dir), _read_messages(spark, data_dir)
    )


def stale_packages(
    spark: SparkSession, data_dir: str, now: datetime = REFERENCE_TIME
) -> DataFrame:
    """Return packages whose last successful run did not end this week."""
    return health.find_stale_packages(_runs(spark, data_dir), now)


def stuck_runs(
    spark: SparkSession, data_dir: str, now: datetime = REFERENCE_TIME
) -> DataFrame:
    """Return unfinished runs that have been inactive for over an hour."""
    return health.find_stuck_runs(
        _runs(spark, data_dir), _read_messages(spark, data_dir), now
    )


def run_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the run and message logs for missing or inconsistent data."""
    return health.audit_logs(_runs(spark, data_dir), _read_messages(spark, data_dir))


def archive_run_log(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = ARCHIVE_CUTOFF,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Move old runs and their messages from the live logs to an archive and return each operation's location."""
    warehouse = warehouse or Warehouse.scratch(spark)
    for table, df in zip(
        archive.LIVE, (_runs(spark, data_dir), _read_messages(spark, data_dir))
    ):
        warehouse.ensure_table(table, TableSpec.of(df.schema))
        if not warehouse.describe(table).was_loaded:
            warehouse.replace(table, df)
    archive.archive_logs(warehouse, cutoff)
    return archive.locate_operations(warehouse)


def slow_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful runs that took over three times their package's median duration."""
    return durations.find_slow_runs(_runs(spark, data_dir))


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs that overlapped with other runs of the same package."""
    return durations.find_overlapping_runs(_runs(spark, data_dir))


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median and upper-percentile durations by folder and week."""
    return durations.compute_duration_percentiles(_runs(spark, data_dir))


def task_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time each operation spent in each of its tasks."""
    return durations.task_durations(_read_messages(spark, data_dir))


def trim_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip leading and trailing whitespace from each message using the ``trim_whitespace`` SQL function."""
    register_trim_function(spark)
    return _read_messages(spark, data_dir).selectExpr(
        "event_message_id", "trim_whitespace(message) AS trimmed"
    )


def unquote_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the server, database, schema and table names referenced in each message."""
    return messages.extract_table_names(_read_messages(spark, data_dir))


def error_signature_ranking(
    spark: SparkSession, data_dir: str, now: datetime = REFERENCE_TIME
) -> DataFrame:
    """Rank error signatures (messages with names and numbers masked) by the number of affected operations."""
    return messages.rank_error_signatures(_read_messages(spark, data_dir), now)


def load_volume_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loads that wrote fewer than half as many rows as the table's previous load."""
    return messages.find_volume_drops(_read_messages(spark, data_dir))


def cluster_error_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster error messages by text similarity and return each error with its cluster."""
    return clustering.cluster_errors(_read_messages(spark, data_dir))


def predict_run_failure(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return the failure probability at start time and the actual outcome of runs started at or after ``cutoff``."""
    return forecasts.failure_risk(_runs(spark, data_dir), cutoff)


def predict_run_duration(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return the predicted and actual duration of each successful run started at or after ``cutoff``."""
    return forecasts.expected_durations(_runs(spark, data_dir), cutoff)
