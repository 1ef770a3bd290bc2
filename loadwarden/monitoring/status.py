"""Status reports on each package's latest run (highest execution ID) and last successful run."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    desc,
    explode,
    greatest,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from loadwarden.functions.logs import (
    package,
    status_label,
    succeeded,
    successful_run_id,
)
from loadwarden.functions.patterns import matches_pattern
from loadwarden.functions.times import timestamp_ntz_literal
from loadwarden.monitoring.zones import OFFSET_COLUMNS, elapsed_minutes, localize_times
from loadwarden.operators.joins import semi_join
from loadwarden.warehouse import TableName, TableSpec, Warehouse

MATCH_ALL = "%"
MASTER_PACKAGES = "Masterpackage%"

# Sentinel values reported for packages that have never succeeded.
NO_SUCCESS_ID = 0
NO_SUCCESS_TIME = datetime(1900, 1, 1)

STATUS_HISTORY = TableName("monitor", "daily_status")


def select_runs(
    executions: DataFrame, project_pattern: str, package_pattern: str
) -> DataFrame:
    """Return runs whose project and package names match the wildcard patterns."""
    return executions.filter(
        matches_pattern("project_name", project_pattern)
        & matches_pattern("package_name", package_pattern)
    )


def get_latest_runs(executions: DataFrame) -> DataFrame:
    """Return each package's latest run, with its last successful run in a ``success`` struct.

    Both are computed in a single aggregation. Timezone-aware timestamps are converted to local time.
    """
    executions = localize_times(executions)
    offset_cols = [
        name for name in OFFSET_COLUMNS.values() if name in executions.columns
    ]
    run = struct(
        "project_name", "package_name", "status", "start_time", "end_time", *offset_cols
    )
    success = struct("execution_id", "start_time", "end_time")
    return (
        executions.groupBy(package())
        .agg(
            F.max("execution_id").alias("exec_id"),
            max_by(run, "execution_id").alias("run"),
            max_by(success, successful_run_id()).alias("success"),
        )
        .select("exec_id", "run.*", "success")
    )


def build_status_report(
    executions: DataFrame,
    project_pattern: str = MATCH_ALL,
    package_pattern: str = MASTER_PACKAGES,
    execution_id: int | None = None,
) -> DataFrame:
    """Report each package's latest run. If it did not succeed, the ``ls_`` columns show the last success.

    The ``execution_id`` filter is applied after selecting the latest runs, so a superseded ID returns no rows.
    """
    latest_runs = get_latest_runs(
        select_runs(executions, project_pattern, package_pattern)
    )
    if execution_id is not None:
        latest_runs = latest_runs.filter(col("exec_id") == execution_id)
    return _format_report(latest_runs)


def get_status_for_runs(executions: DataFrame, execution_ids: DataFrame) -> DataFrame:
    """Return report rows for the latest runs whose IDs are in the single-column DataFrame ``execution_ids``."""
    return _format_report(
        semi_join(get_latest_runs(executions), execution_ids.toDF("exec_id"), "exec_id")
    )


def _null_if_succeeded(value: Column | str, default: Column) -> Column:
    return when(succeeded(), None).otherwise(coalesce(value, default))


def _format_report(latest_runs: DataFrame) -> DataFrame:
    return latest_runs.select(
        "exec_id",
        "project_name",
        "package_name",
        "status",
        status_label().alias("status_desc"),
        "start_time",
        "end_time",
        elapsed_minutes(latest_runs).alias("elapsed_time_min"),
        _null_if_succeeded("success.execution_id", lit(NO_SUCCESS_ID)).alias(
            "ls_exec_id"
        ),
        _null_if_succeeded(
            "success.start_time", timestamp_ntz_literal(NO_SUCCESS_TIME)
        ).alias("ls_start_time"),
        _null_if_succeeded(
            "success.end_time", timestamp_ntz_literal(NO_SUCCESS_TIME)
        ).alias("ls_end_time"),
    )


def sort_newest_first(report: DataFrame) -> DataFrame:
    """Sort a report by descending execution ID for display."""
    return report.orderBy(desc("exec_id"))


def daily_status(executions: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Return a daily snapshot of each package's latest run and last success among runs started by that day.

    Runs are pre-aggregated by package and day, so each window partition has at most one row per report
    date. Each row is then forward-filled until the package's next row.
    """
    if first_day > last_day:
        raise ValueError("the first day lies after the last")
    run_date = col("start_time").cast("date")
    latest_run = struct(
        F.max("execution_id").alias("execution_id"),
        max_by("status", "execution_id").alias("status"),
    )
    daily_runs = (
        executions.filter(run_date <= last_day)
        .groupBy(package(), greatest(run_date, lit(first_day)).alias("day"))
        .agg(latest_run.alias("run"), F.max(successful_run_id()).alias("success"))
    )
    package_window = Window.partitionBy("package").orderBy("day")
    return (
        daily_runs.withColumns(
            {
                "run": F.max("run").over(package_window),
                "success": F.max("success").over(package_window),
                "until": coalesce(
                    date_sub(lead("day").over(package_window), 1), lit(last_day)
                ),
            }
        )
        .select(
            explode(sequence("day", "until")).alias("report_date"),
            "package.*",
            col("run.execution_id").alias("exec_id"),
            "run.status",
            "success",
        )
        .withColumn("ls_exec_id", _null_if_succeeded("success", lit(NO_SUCCESS_ID)))
        .drop("success")
    )


def backfill_daily_status(
    warehouse: Warehouse,
    executions: DataFrame,
    first_day: date,
    last_day: date,
    history_table: TableName = STATUS_HISTORY,
) -> None:
    """Write ``daily_status`` to the history table, overwriting only the partitions in the date range."""
    snapshots = daily_status(executions, first_day, last_day)
    warehouse.ensure_table(
        history_table, TableSpec.of(snapshots.schema, partition_by=["report_date"])
    )
    partition_values = [
        [first_day + timedelta(days=offset)]
        for offset in range((last_day - first_day).days + 1)
    ]
    warehouse.replace_partitions(history_table, snapshots, covering=partition_values)
