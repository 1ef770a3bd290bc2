"""Error reports for package runs, and a monitor that lists errors when a run has failed this week."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, struct, zeroifnull

from loadwarden.functions.logs import ERROR, Status, has_status, is_event
from loadwarden.functions.names import fold
from loadwarden.functions.times import is_since_week_start
from loadwarden.monitoring.status import (
    MATCH_ALL,
    MASTER_PACKAGES,
    get_latest_runs,
    sort_newest_first,
    build_status_report,
)
from loadwarden.operators.joins import lookup, semi_join, within_range
from loadwarden.operators.ordered import descending, with_row_number
from loadwarden.scratch import materialize, temporary_copy


class MonitorResult(NamedTuple):
    """A status report and the errors for the same set of runs."""

    report: DataFrame
    errors: DataFrame


def get_run_errors(runs: DataFrame, messages: DataFrame) -> DataFrame:
    """Return one row per error message, joined to its run on ``exec_id``."""
    errors = messages.filter(is_event(ERROR)).withColumnRenamed(
        "operation_id", "exec_id"
    )
    return errors.join(runs, "exec_id")


def get_run_messages(runs: DataFrame, messages: DataFrame) -> DataFrame:
    """Return messages for the materialized ``runs`` with their ``execution_id``, skipping files outside the ID range."""
    run_ids = runs.select("execution_id")
    candidates = messages.filter(
        within_range("operation_id", run_ids)
    ).withColumnRenamed("operation_id", "execution_id")
    return lookup(candidates, run_ids, "execution_id", "left_semi")


def run_monitor(
    executions: DataFrame,
    messages: DataFrame,
    project_pattern: str = MATCH_ALL,
    package_pattern: str = MASTER_PACKAGES,
    execution_id: int | None = None,
    now: datetime | None = None,
    view: str = "package_status",
) -> MonitorResult:
    """Build the status report, register it as the temporary view ``view``, and list this week's errors.

    If a reported run failed this week, errors are returned for all reported runs that ended this week,
    since the root cause often appears in a related run. Otherwise no errors are returned. The run log is
    read once, so both results are consistent even under concurrent appends. Only message log files that
    may contain these runs are scanned, and none if nothing failed.
    """
    report = materialize(
        build_status_report(executions, project_pattern, package_pattern, execution_id),
        view,
    )
    recent_runs = report.filter(is_since_week_start("end_time", now or datetime.now()))
    alert_runs = (
        recent_runs.limit(0)
        if recent_runs.filter(has_status(Status.FAILED)).isEmpty()
        else recent_runs
    )
    messages = messages.filter(
        within_range("operation_id", alert_runs.select("exec_id"))
    )
    columns = ["exec_id", "package_name", "message_time", "message"]
    # Sorting reads its input twice, so materialize the few errors to avoid rescanning the large message log.
    errors = materialize(
        get_run_errors(alert_runs, messages).select(*columns, "event_message_id")
    )
    return MonitorResult(
        sort_newest_first(report),
        errors.orderBy(desc("exec_id"), "event_message_id").select(columns),
    )


def get_failing_project_errors(
    executions: DataFrame, messages: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Return the monitor's errors for all projects that have a failure this week."""
    recent_runs = materialize(
        get_latest_runs(executions)
        .filter(is_since_week_start("end_time", now or datetime.now()))
        .select(
            "exec_id",
            "project_name",
            "package_name",
            "status",
            fold("project_name").alias("project"),
        )
    )
    alert_runs = semi_join(
        recent_runs, recent_runs.filter(has_status(Status.FAILED)), "project"
    )
    return get_run_errors(
        alert_runs,
        messages.filter(within_range("operation_id", recent_runs.select("exec_id"))),
    ).select(
        "event_message_id",
        "exec_id",
        "project_name",
        "package_name",
        "message_time",
        "message",
    )


def get_first_errors(executions: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each failed run with its error count and earliest error, which is the likely root cause."""
    error_struct = struct(
        "message_time", "event_message_id", "message_source_name", "message"
    )
    failed_runs = materialize(
        executions.filter(has_status(Status.FAILED)).select(
            "execution_id", "package_name"
        )
    )
    error_summary = (
        get_run_messages(failed_runs, messages.filter(is_event(ERROR)))
        .groupBy("execution_id")
        .agg(count("*").alias("error_count"), F.min(error_struct).alias("first"))
    )
    return lookup(failed_runs, error_summary, "execution_id").select(
        "execution_id",
        "package_name",
        zeroifnull("error_count").alias("error_count"),
        "first.event_message_id",
        "first.message_time",
        "first.message_source_name",
        "first.message",
    )


def export_error_log(
    executions: DataFrame, messages: DataFrame, folder: str
) -> DataFrame:
    """Write all run errors as Parquet to a new folder, newest run first and numbered for paging, and return them."""
    runs = executions.select(col("execution_id").alias("exec_id"), "package_name")
    columns = ["exec_id", "package_name", "event_message_id", "message_time", "message"]
    with temporary_copy(get_run_errors(runs, messages).select(*columns)) as errors:
        numbered_errors = with_row_number(
            errors, [], [descending("exec_id"), "event_message_id"], "line_no"
        )
        # Sorting reads its input twice, so materialize first to avoid recomputing the row numbers.
        with temporary_copy(numbered_errors.select("line_no", *columns)) as export_df:
            export_df.orderBy("line_no").write.parquet(folder)
    return (
        executions.sparkSession.read.schema(export_df.schema)
        .parquet(folder)
        .orderBy("line_no")
    )
