"""Status, duration and critical path analysis for load requests, based on the tasks that run them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    inline,
    lit,
    max_by,
    md5,
    min_by,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    zeroifnull,
)

from loadwarden.functions.logs import (
    TASK_BEGIN,
    TASK_END,
    TASK_FAILED,
    is_event,
    package,
    succeeded,
)
from loadwarden.functions.times import micros_between
from loadwarden.monitoring.status import NO_SUCCESS_ID
from loadwarden.operators.graph import (
    compute_longest_weighted_paths,
    build_paths_from_roots,
)
from loadwarden.operators.joins import lookup, semi_join, tiled_join
from loadwarden.operators.numbering import IdMapping
from loadwarden.operators.ordered import GroupTotal, descending, with_row_number
from loadwarden.plans.requests import (
    deduplicate_requests,
    resolved_source_address,
    target_address,
)
from loadwarden.scratch import condensed, materialize

_TASK_KEY = ["package", "task_name"]

# Attempt outcomes, indexed by ``rank``. If an attempt's messages conflict, the highest rank takes precedence.
_OUTCOMES = ["unfinished", "succeeded", "failed"]
_UNFINISHED, _SUCCEEDED, _FAILED = range(len(_OUTCOMES))


def _get_request_tasks(tasks: DataFrame) -> DataFrame:
    return tasks.select("request_id", package(), "task_name")


def _runs(executions: DataFrame) -> DataFrame:
    return executions.select("execution_id", package())


def _aggregate_by_run_and_task(
    runs: DataFrame, messages: DataFrame, *aggregations
) -> DataFrame:
    """Pre-aggregate messages by run and task, then join the result to ``runs``."""
    aggregated = messages.groupBy(
        col("operation_id").alias("execution_id"),
        col("message_source_name").alias("task_name"),
    ).agg(*aggregations)
    return lookup(aggregated, runs, "execution_id", "inner")


def _schedule_id(tasks: Column | str) -> Column:
    return unhex(md5(to_json(tasks)))


def _summarize_attempts(attempts: DataFrame, key: str) -> DataFrame:
    """Return the counts, latest attempt and last success for each key. Expects one row per key and run."""
    rank = col("rank")
    execution_id = col("execution_id")
    return attempts.groupBy(key).agg(
        count("*").alias("attempts"),
        count_if(rank == _FAILED).alias("failures"),
        F.max(execution_id).alias("exec_id"),
        max_by(rank, execution_id).alias("rank"),
        F.max(when(rank == _SUCCEEDED, execution_id)).alias("success"),
    )


@condensed
def load_status(
    requests: DataFrame, tasks: DataFrame, executions: DataFrame, messages: DataFrame
) -> DataFrame:
    """Report each request's attempt and failure counts, latest outcome and, if that did not succeed, last success.

    An attempt is a run in which any of the request's tasks logged a message. Requests with the same set of tasks (a
    *schedule*) share their attempts, so each schedule is evaluated once, however many loads a task runs. Only
    multi-task schedules need their runs merged. Packages are joined on integer IDs instead of three-part names.
    """
    package_ids = IdMapping(tasks.select(package()))
    task = struct(*_TASK_KEY).alias("task")
    runs = (
        package_ids.encode(_runs(executions), "package")
        .filter(col("package").isNotNull())
        .distinct()
    )
    request_schedules = materialize(
        package_ids.encode(_get_request_tasks(tasks), "package")
        .groupBy("request_id")
        .agg(sort_array(collect_set(task)).alias("tasks"))
        .withColumns(
            {"schedule": _schedule_id("tasks"), "is_merged": size("tasks") > 1}
        )
    )
    task_merge_flags = (
        request_schedules.select(inline("tasks"), "is_merged")
        .groupBy(_TASK_KEY)
        .agg(F.max("is_merged").alias("is_merged"))
    )
    rank = (
        when(is_event(TASK_FAILED), _FAILED)
        .when(is_event(TASK_END), _SUCCEEDED)
        .otherwise(_UNFINISHED)
    )
    task_runs = lookup(
        _aggregate_by_run_and_task(runs, messages, F.max(rank).alias("rank")),
        task_merge_flags,
        _TASK_KEY,
        "inner",
    )
    task_attempts = materialize(
        task_runs.select(task, "execution_id", "rank", "is_merged")
    )

    attempts_to_merge = materialize(task_attempts.filter("is_merged").drop("is_merged"))
    schedule_tasks = (
        request_schedules.filter("is_merged")
        .select("schedule", explode("tasks").alias("task"))
        .distinct()
    )
    merged_attempts = (
        tiled_join(
            attempts_to_merge,
            materialize(semi_join(schedule_tasks, attempts_to_merge, "task")),
            "task",
        )
        .groupBy("schedule", "execution_id")
        .agg(F.max("rank").alias("rank"))
    )
    single_task_stats = (
        _summarize_attempts(task_attempts, "task")
        .withColumn("schedule", _schedule_id(array("task")))
        .drop("task")
    )
    schedule_stats = single_task_stats.unionByName(
        _summarize_attempts(merged_attempts, "schedule")
    )

    outcome = get(lit(_OUTCOMES), col("rank"))
    fallback_outcome = when(col("schedule").isNull(), "unscheduled").otherwise(
        "never_run"
    )
    return lookup(
        deduplicate_requests(requests).join(request_schedules, "request_id", "left"),
        schedule_stats,
        "schedule",
    ).select(
        "request_id",
        zeroifnull("attempts").alias("attempts"),
        zeroifnull("failures").alias("failures"),
        "exec_id",
        coalesce(outcome, fallback_outcome).alias("outcome"),
        when(
            ~outcome.eqNullSafe("succeeded"), coalesce("success", lit(NO_SUCCESS_ID))
        ).alias("ls_exec_id"),
    )


def compute_typical_durations(
    tasks: DataFrame, executions: DataFrame, messages: DataFrame
) -> DataFrame:
    """Compute ``micros`` for each request with timing data: its longest median task duration in successful runs.

    A task's duration spans its first begin event to its last end event. The median is exact and uses the lower
    middle value for an even count.
    """
    request_tasks = _get_request_tasks(tasks)
    message_time = col("message_time")
    duration = micros_between(
        F.min(when(is_event(TASK_BEGIN), message_time)),
        F.max(when(is_event(TASK_END), message_time)),
    )
    runs = _runs(executions.filter(succeeded()))
    boundary_events = messages.filter(is_event(TASK_BEGIN, TASK_END))
    task_durations = semi_join(
        _aggregate_by_run_and_task(runs, boundary_events, duration.alias("micros")),
        request_tasks,
        _TASK_KEY,
    ).filter("micros >= 0")
    ranked = with_row_number(
        materialize(task_durations),
        _TASK_KEY,
        ["micros", "execution_id"],
        "place",
        runs=GroupTotal(lit(1)),
    )
    medians = ranked.filter((2 * col("place") - col("runs")).between(0, 1)).select(
        *_TASK_KEY, "micros"
    )
    return (
        lookup(request_tasks, medians, _TASK_KEY, "inner")
        .groupBy("request_id")
        .agg(F.max("micros").alias("micros"))
    )


@condensed
def critical_paths(requests: DataFrame, durations: DataFrame) -> DataFrame:
    """Compute each table's earliest finish time and the ``chain`` of requests on its critical path.

    Every load is assumed to start as early as possible. ``durations`` supplies ``micros`` per request; missing
    durations default to zero. Ties between loads into a table are broken by the lowest request ID. A table in or
    downstream of a cycle has a null time and chain.
    """
    loads = (
        deduplicate_requests(requests)
        .join(durations, "request_id", "left")
        .withColumn("length", zeroifnull("micros"))
    )
    edges = materialize(
        loads.groupBy(
            resolved_source_address().alias("source"), target_address().alias("target")
        ).agg(
            F.max("length").alias("length"),
            max_by("request_id", struct("length", descending("request_id"))).alias(
                "label"
            ),
        )
    )
    finish_times = materialize(compute_longest_weighted_paths(edges))
    for side in ("source", "target"):
        edges = lookup(edges, finish_times.toDF(side, f"{side}_ready"), side)
    critical_edges = materialize(
        edges.filter(col("source_ready") + col("length") == col("target_ready"))
        .groupBy("target")
        .agg(min_by("source", "label").alias("source"), F.min("label").alias("label"))
    )
    chain = when(
        col("total").isNotNull(), concat_ws(",", col("path").cast("array<string>"))
    )
    return lookup(
        finish_times,
        build_paths_from_roots(critical_edges).toDF("node", "path"),
        "node",
    ).select("node.*", col("total").alias("ready_us"), chain.alias("chain"))
