"""Handle run log timestamps with UTC offsets, such as ``2024-01-27 17:30:00.25 -07:00``.

Reports show local wall-clock time, so the offset is stripped without being applied. It is stored in a separate
column so that elapsed time stays correct when the offset changes during a run.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_format,
    lit,
    raise_error,
    regexp_extract,
    when,
)

from loadwarden.functions.times import count_minute_boundaries, is_since_week_start
from loadwarden.loading.full_loads import full_load
from loadwarden.warehouse import TableName, TableSpec, Warehouse

IMPORTED_RUNS = TableName("imported", "executions")
OFFSET_COLUMNS = {"start_time": "start_offset_min", "end_time": "end_offset_min"}

_ZONED_TIME_PATTERN = (
    r"\A *+([0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]++)?)?)"
    r" ?(Z|[+-](?:0[0-9]|1[0-4]):[0-5][0-9]) *+\z"
)


def localize_times(executions: DataFrame) -> DataFrame:
    """Convert timezone-aware start and end times to local ``timestamp_ntz`` values and UTC offsets in minutes.

    Strings use their own offset, while ``timestamp`` columns use the session time zone. Unparseable strings fail
    the job. A log without time zone information is returned unchanged.
    """
    dtypes, columns = dict(executions.dtypes), {}
    for time_col, offset_col in OFFSET_COLUMNS.items():
        if dtypes[time_col] == "string":
            columns[time_col], columns[offset_col] = _split_time_and_offset(
                col(time_col)
            )
        elif dtypes[time_col] == "timestamp":
            columns[time_col], columns[offset_col] = _split_time_and_offset(
                date_format(time_col, "yyyy-MM-dd HH:mm:ss.SSSSSS xxx")
            )
    return executions.withColumns(columns) if columns else executions


def _split_time_and_offset(text: Column) -> tuple[Column, Column]:
    local_time, offset = (
        regexp_extract(text, _ZONED_TIME_PATTERN, group) for group in (1, 2)
    )
    parse_error = when(
        text.isNotNull(), raise_error(concat(lit("not a time with an offset: "), text))
    )
    offset_minutes = when(offset == "Z", 0).otherwise(
        offset.try_cast("interval hour to minute").cast("int")
    )
    return coalesce(local_time.try_cast("timestamp_ntz"), parse_error), offset_minutes


def elapsed_minutes(runs: DataFrame) -> Column:
    """Count the minute boundaries crossed by each run from ``localize_times``, adjusting for UTC offset changes."""
    start_offset, end_offset = (
        col(name) if name in runs.columns else lit(0)
        for name in OFFSET_COLUMNS.values()
    )
    return count_minute_boundaries("start_time", "end_time") - (
        end_offset - start_offset
    )


def import_run_log(
    warehouse: Warehouse, executions: DataFrame, table: TableName = IMPORTED_RUNS
) -> DataFrame:
    """Apply ``localize_times``, atomically overwrite the stored run log and return the resulting table."""
    runs = localize_times(executions)
    warehouse.ensure_table(table, TableSpec.of(runs.schema, key=["execution_id"]))
    full_load(warehouse, table, runs)
    return warehouse.read(table)


def compute_run_times(executions: DataFrame, now: datetime | None = None) -> DataFrame:
    """Return each run's local times, offset-adjusted elapsed minutes and whether it ended this week in local time."""
    runs = localize_times(executions)
    ended_this_week = coalesce(
        is_since_week_start("end_time", now or datetime.now()), lit(False)
    )
    return runs.select(
        "execution_id",
        "start_time",
        "end_time",
        elapsed_minutes(runs).alias("elapsed_time_min"),
        ended_this_week.alias("ended_this_week"),
    )
