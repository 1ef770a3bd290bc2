"""Package run history, failure episodes and weekly summaries."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from loadwarden.functions.logs import (
    ERROR,
    Status,
    has_status,
    is_event,
    package,
    status_label,
    succeeded,
    successful_run_id,
)
from loadwarden.functions.names import fold
from loadwarden.functions.times import (
    count_minute_boundaries,
    timestamp_ntz_literal,
    count_week_boundaries,
    week_start,
)
from loadwarden.operators.ordered import LastNonNull, with_preceding


def build_run_history(executions: DataFrame, now: datetime | None = None) -> DataFrame:
    """Return each run with its status label, elapsed minutes, age in calendar weeks and previous successful run."""
    runs = with_preceding(
        executions.withColumn("package", package()),
        ["package"],
        ["execution_id"],
        prior=LastNonNull(when(succeeded(), struct("execution_id", "end_time"))),
    )
    return runs.select(
        "execution_id",
        status_label().alias("status_desc"),
        count_minute_boundaries("start_time", "end_time").alias("elapsed_time_min"),
        count_week_boundaries(
            "end_time", timestamp_ntz_literal(now or datetime.now())
        ).alias("weeks_ago"),
        col("prior.execution_id").alias("prior_success_id"),
        col("prior.end_time").alias("prior_success_end"),
    )


def find_failure_episodes(executions: DataFrame) -> DataFrame:
    """Return each sequence of consecutive failures per package, with the successful run that ended it.

    An episode's failures and its recovery run share the same previous success, which is used as the grouping key.
    """
    runs = with_preceding(
        executions.filter(has_status(Status.FAILED, Status.SUCCEEDED)).withColumn(
            "package", package()
        ),
        ["package"],
        ["execution_id"],
        after_success=LastNonNull(successful_run_id()),
    )
    failure_id = when(has_status(Status.FAILED), col("execution_id"))
    return (
        runs.groupBy("package", "after_success")
        .agg(
            F.min(failure_id).alias("first_exec_id"),
            F.max(failure_id).alias("last_exec_id"),
            count(failure_id).alias("failed_runs"),
            F.max(successful_run_id()).alias("recovery_exec_id"),
            count_minute_boundaries(
                min_by("end_time", failure_id), max_by("end_time", successful_run_id())
            ).alias("minutes_to_recover"),
        )
        .filter(col("failed_runs") > 0)
        .drop("package", "after_success")
    )


def build_weekly_summary(executions: DataFrame, messages: DataFrame) -> DataFrame:
    """Aggregate run counts, outcomes, elapsed minutes and errors by project and calendar week of ``end_time``."""
    error_counts = (
        messages.filter(is_event(ERROR))
        .groupBy(col("operation_id").alias("execution_id"))
        .count()
    )
    return (
        executions.filter(col("end_time").isNotNull())
        .join(error_counts, "execution_id", "left")
        .groupBy(
            fold("project_name").alias("project_name"),
            week_start("end_time").alias("week_start"),
        )
        .agg(
            count("*").alias("runs"),
            count_if(succeeded()).alias("succeeded"),
            count_if(has_status(Status.FAILED)).alias("failed"),
            F.sum(zeroifnull(count_minute_boundaries("start_time", "end_time"))).alias(
                "total_minutes"
            ),
            F.sum(zeroifnull("count")).alias("error_messages"),
        )
    )
