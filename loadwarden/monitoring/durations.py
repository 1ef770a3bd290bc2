"""Duration metrics for runs and tasks, and detection of overlapping runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
    zeroifnull,
)

from loadwarden.functions.logs import TASK_BEGIN, TASK_END, is_event, package, succeeded
from loadwarden.functions.names import fold
from loadwarden.functions.times import (
    MICROS_PER_SECOND,
    epoch_micros,
    micros_between,
    week_start,
)
from loadwarden.operators.joins import lookup
from loadwarden.operators.ordered import (
    GroupTotal,
    LastNonNull,
    RunningTotal,
    with_preceding,
    with_row_number,
)


def _with_duration(executions: DataFrame) -> DataFrame:
    valid_runs = executions.filter(succeeded() & (col("start_time") <= col("end_time")))
    return valid_runs.withColumn("micros", micros_between("start_time", "end_time"))


def find_slow_runs(
    executions: DataFrame, factor: int = 3, min_runs: int = 5
) -> DataFrame:
    """Return successful runs that took over ``factor`` times their package's exact median duration.

    Only packages with at least ``min_runs`` successful runs with a valid duration are considered.
    """
    runs = _with_duration(executions).select("execution_id", package(), "micros")
    ranked = with_row_number(
        runs,
        ["package"],
        ["micros", "execution_id"],
        "place",
        timed_runs=GroupTotal(lit(1)),
    )
    # Twice the median is an integer, so the comparison below needs no rounding.
    medians = (
        ranked.filter(col("timed_runs") >= min_runs)
        .filter((2 * col("place") - col("timed_runs")).between(0, 2))
        .groupBy("package", "timed_runs")
        .agg((F.min("micros") + F.max("micros")).alias("twice_median"))
    )
    return (
        lookup(runs, medians, "package", "inner")
        .filter(2 * col("micros") > factor * col("twice_median"))
        .select(
            "execution_id",
            (col("micros") / MICROS_PER_SECOND).alias("duration_s"),
            (col("twice_median") / (2 * MICROS_PER_SECOND)).alias("median_s"),
            "timed_runs",
        )
    )


def compute_duration_percentiles(
    executions: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Compute approximate p50, p90 and p99 durations of successful runs per folder and week.

    The relative rank error is at most 1/``accuracy``.
    """
    quantiles = {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}
    estimates = percentile_approx(
        col("micros") / MICROS_PER_SECOND, list(quantiles.values()), accuracy
    )
    return (
        _with_duration(executions)
        .groupBy(
            fold("folder_name").alias("folder_name"),
            week_start("end_time").alias("week_start"),
        )
        .agg(
            count("*").alias("runs"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )


def find_overlapping_runs(executions: DataFrame) -> DataFrame:
    """Return runs that overlap others of the same package, with total and already-running overlap counts.

    A sweep-line pass counts starts and ends per package, avoiding a self-join. A run's overlap count is the
    number of runs that started before its end, minus those that ended by its start, minus one for itself.
    """
    # Break timestamp ties in this order: ends, probes that capture the counts just before a start, then starts.
    end, before_start, start = range(3)
    time_cols = {end: "end_time", before_start: "start_time", start: "start_time"}
    events = array(
        *(
            struct(epoch_micros(c).alias("at"), lit(kind).alias("kind"))
            for kind, c in time_cols.items()
        )
    )
    kind = col("kind")
    cumulative_counts = with_preceding(
        executions.filter(col("start_time") < col("end_time")).select(
            "execution_id", package(), inline(events)
        ),
        ["package"],
        ["at", "kind", "execution_id"],
        started=RunningTotal((kind == start).cast("int")),
        ended=RunningTotal((kind == end).cast("int")),
    )
    started_by_end = F.max(when(kind == end, col("started")))
    started_by_start = F.max(when(kind == before_start, col("started")))
    ended_by_start = F.max(when(kind == before_start, col("ended")))
    return (
        cumulative_counts.filter(kind != start)
        .groupBy("execution_id")
        .agg(
            (started_by_end - ended_by_start - 1).alias("overlap_count"),
            (started_by_start - ended_by_start).alias("running_at_start"),
        )
        .filter(col("overlap_count") > 0)
    )


def task_durations(messages: DataFrame) -> DataFrame:
    """Aggregate durations per operation and task, pairing each begin event with the end event directly after it."""
    events = messages.filter(
        is_event(TASK_BEGIN, TASK_END) & col("message_source_name").isNotNull()
    ).select(
        "operation_id",
        col("message_source_name").alias("task_name"),
        "event_message_id",
        epoch_micros("message_time").alias("at"),
        is_event(TASK_BEGIN).alias("begins"),
    )
    task_key = ["operation_id", "task_name"]
    events = with_preceding(
        events,
        task_key,
        ["at", "event_message_id"],
        previous=LastNonNull(struct("begins", "at")),
    )
    duration_us = when(
        col("previous.begins") & ~col("begins"), col("at") - col("previous.at")
    )
    return events.groupBy(*task_key).agg(
        count(duration_us).alias("pairs"),
        (count("*") - 2 * count(duration_us)).alias("unpaired"),
        zeroifnull(F.sum(duration_us)).alias("total_us"),
        F.max(duration_us).alias("longest_us"),
    )
