"""Health checks for problems that do not surface as failed runs: stale packages, stuck runs and inconsistent logs."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    max_by,
)

from loadwarden.functions.logs import (
    ERROR,
    FINISHED_STATUSES,
    UNFINISHED_STATUSES,
    Status,
    has_status,
    is_event,
    package,
    succeeded,
    successful_run_id,
)
from loadwarden.functions.text import matching_labels
from loadwarden.functions.times import (
    count_minute_boundaries,
    is_since_week_start,
    timestamp_ntz_literal,
    count_week_boundaries,
)
from loadwarden.monitoring.alerts import get_run_messages
from loadwarden.operators.joins import lookup
from loadwarden.scratch import materialize


def find_stale_packages(
    executions: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Return packages whose last successful run did not end this week, with the number of runs since."""
    now = now or datetime.now()
    runs = executions.withColumn("package", package())
    stale_packages = (
        runs.groupBy("package")
        .agg(
            F.max(successful_run_id()).alias("last_success_id"),
            max_by("end_time", successful_run_id()).alias("last_success_end"),
        )
        .filter(
            col("last_success_end").isNull()
            | ~is_since_week_start("last_success_end", now)
        )
    )
    # No successful run can follow the last success, so filter those out before the join.
    runs_since_success = lookup(
        runs.filter(successful_run_id().isNull()), stale_packages, "package", "inner"
    ).filter(
        col("last_success_id").isNull() | (col("execution_id") > col("last_success_id"))
    )
    return (
        stale_packages.unionByName(runs_since_success, allowMissingColumns=True)
        .groupBy(*stale_packages.columns)
        .agg(
            coalesce(F.max("execution_id"), "last_success_id").alias("exec_id"),
            count("execution_id").alias("runs_since"),
        )
        .select(
            "package.*",
            "exec_id",
            "last_success_id",
            "last_success_end",
            count_week_boundaries("last_success_end", timestamp_ntz_literal(now)).alias(
                "weeks_stale"
            ),
            "runs_since",
        )
    )


def find_stuck_runs(
    executions: DataFrame,
    messages: DataFrame,
    now: datetime | None = None,
    idle_timeout: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Return unfinished runs inactive for longer than ``idle_timeout``, flagging those superseded by a later run."""
    now = now or datetime.now()
    runs = executions.withColumn("package", package())
    unfinished_runs = materialize(runs.filter(has_status(*UNFINISHED_STATUSES)))
    last_messages = (
        get_run_messages(unfinished_runs, messages)
        .groupBy("execution_id")
        .agg(F.max("message_time").alias("last_message"))
    )
    idle_runs = (
        unfinished_runs.join(last_messages, "execution_id", "left")
        .withColumn("last_activity", greatest("start_time", "last_message"))
        .filter(
            col("last_activity").isNull()
            | (col("last_activity") < timestamp_ntz_literal(now - idle_timeout))
        )
    )
    latest_run_ids = runs.groupBy("package").agg(
        F.max("execution_id").alias("latest_id")
    )
    return lookup(idle_runs, latest_run_ids, "package").select(
        "execution_id",
        "status",
        "last_activity",
        count_minute_boundaries("last_activity", timestamp_ntz_literal(now)).alias(
            "silent_minutes"
        ),
        (col("latest_id") > col("execution_id")).alias("superseded"),
    )


def audit_logs(executions: DataFrame, messages: DataFrame) -> DataFrame:
    """Check the run and message logs for missing or inconsistent data, returning one row per operation and finding."""
    message_counts = messages.groupBy("operation_id").agg(
        count("*").alias("messages"), count_if(is_event(ERROR)).alias("errors")
    )
    operations = (
        executions.withColumn("operation_id", col("execution_id"))
        .join(message_counts, "operation_id", "full")
        .fillna(0, ["messages", "errors"])
    )
    is_run = col("execution_id").isNotNull()
    checks = {
        "unknown_status": is_run & (col("status").isNull() | ~has_status(*Status)),
        "finished_without_end": has_status(*FINISHED_STATUSES)
        & col("end_time").isNull(),
        "ends_before_start": col("end_time") < col("start_time"),
        "failed_without_error": has_status(Status.FAILED) & (col("errors") == 0),
        "succeeded_with_error": succeeded() & (col("errors") > 0),
        "started_without_messages": col("start_time").isNotNull()
        & (col("messages") == 0),
        "not_a_run": ~is_run,
    }
    return operations.select(
        "operation_id", explode(matching_labels(checks)).alias("finding"), "messages"
    )
