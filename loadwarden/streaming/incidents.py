"""Aggregate the message stream into hourly counts and error bursts."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from loadwarden.functions.logs import ERROR, WARNING, is_event
from loadwarden.functions.names import fold
from loadwarden.functions.times import floor_to_minutes
from loadwarden.operators.joins import anti_join, semi_join, within_range
from loadwarden.scratch import temporary_copy
from loadwarden.streaming.sinks import (
    DAY,
    merge_partial_aggregates,
    get_distinct_days,
    make_batch_handler,
    create_stream_writer,
)
from loadwarden.warehouse import TableName, TableSpec, Warehouse

HOURLY_COUNTS = TableName("monitor", "hourly_counts")
ERROR_BURSTS = TableName("monitor", "error_bursts")

_SPAN_COLUMNS = "operation_id bigint, first_time timestamp_ntz, last_time timestamp_ntz, errors bigint"


def _build_daily_table_spec(columns_ddl: str) -> TableSpec:
    return TableSpec.of(
        StructType.fromDDL(f"{columns_ddl}, {DAY} date"), partition_by=[DAY]
    )


def maintain_hourly_counts(
    warehouse: Warehouse,
    messages: DataFrame,
    read_executions: Callable[[], DataFrame],
    table: TableName = HOURLY_COUNTS,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains error and warning counts per hour and project.

    The execution log is re-read for each micro-batch to pick up runs logged after the stream started.
    Messages whose operation has no matching run are counted under a null project.
    """
    columns_ddl = "hour_start timestamp_ntz, project_name string, errors bigint, warnings bigint, batch_id bigint"
    warehouse.ensure_table(table, _build_daily_table_spec(columns_ddl))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        projects = (
            read_executions()
            .select(
                col("execution_id").alias("operation_id"),
                fold("project_name").alias("project_name"),
            )
            .filter(within_range("operation_id", batch_df.select("operation_id")))
        )
        partial_aggregates = (
            batch_df.groupBy(
                "operation_id", "hour_start", col("hour_start").cast("date").alias(DAY)
            )
            .agg(
                count_if(is_event(ERROR)).alias("errors"),
                count_if(is_event(WARNING)).alias("warnings"),
            )
            .join(projects, "operation_id", "left")
            .drop("operation_id")
        )
        merge_partial_aggregates(
            warehouse, table, partial_aggregates, batch_id, errors=F.sum, warnings=F.sum
        )

    errors_and_warnings = messages.filter(is_event(ERROR, WARNING)).select(
        "operation_id",
        "event_name",
        floor_to_minutes("message_time", 60).alias("hour_start"),
    )
    return (
        create_stream_writer(errors_and_warnings, warehouse, table, every)
        .foreachBatch(make_batch_handler(warehouse, process_batch))
        .start()
    )


def maintain_error_bursts(
    warehouse: Warehouse,
    messages: DataFrame,
    table: TableName = ERROR_BURSTS,
    every: str | None = None,
    gap_minutes: int = 5,
    min_errors: int = 3,
) -> StreamingQuery:
    """Start a query that sessionizes each operation's errors into bursts.

    A burst has at least ``min_errors`` errors, each within ``gap_minutes`` of the previous one. Errors are
    pre-aggregated into time slots of ``gap_minutes`` in a second table. A slot never contains two bursts, so
    the bursts of each operation in a micro-batch are recomputed from its slots, and a late-arriving error can
    merge two bursts. ``gap_minutes`` must not change for the lifetime of the tables.
    """
    slots_table = TableName(table.schema, f"{table.table}_slots")
    warehouse.ensure_table(
        slots_table,
        _build_daily_table_spec(
            f"{_SPAN_COLUMNS}, slot timestamp_ntz, batch_id bigint"
        ),
    )
    warehouse.ensure_table(table, _build_daily_table_spec(_SPAN_COLUMNS))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        event_time = col("message_time")
        partial_aggregates = batch_df.groupBy(
            "operation_id",
            floor_to_minutes(event_time, gap_minutes).alias("slot"),
            event_time.cast("date").alias(DAY),
        ).agg(
            F.min(event_time).alias("first_time"),
            F.max(event_time).alias("last_time"),
            count("*").alias("errors"),
        )
        merge_partial_aggregates(
            warehouse,
            slots_table,
            partial_aggregates,
            batch_id,
            first_time=F.min,
            last_time=F.max,
            errors=F.sum,
        )

        in_batch_range = within_range("operation_id", batch_df.select("operation_id"))
        affected_slots = semi_join(
            warehouse.read(slots_table).filter(in_batch_range), batch_df, "operation_id"
        )
        with temporary_copy(
            _merge_slots_into_bursts(affected_slots, gap_minutes).filter(
                col("errors") >= min_errors
            )
        ) as recomputed_bursts:
            existing_bursts = warehouse.read(table)
            affected_days = get_distinct_days(
                semi_join(
                    existing_bursts.filter(in_batch_range), batch_df, "operation_id"
                ).unionByName(recomputed_bursts)
            )
            unchanged_bursts = anti_join(
                existing_bursts.filter(col(DAY).isin(affected_days)),
                batch_df,
                "operation_id",
            )
            warehouse.replace_partitions(
                table,
                unchanged_bursts.unionByName(recomputed_bursts),
                covering=[[day] for day in affected_days],
            )

    errors = messages.filter(is_event(ERROR)).select("operation_id", "message_time")
    return (
        create_stream_writer(errors, warehouse, slots_table, every)
        .foreachBatch(make_batch_handler(warehouse, process_batch))
        .start()
    )


def _merge_slots_into_bursts(slots: DataFrame, gap_minutes: int) -> DataFrame:
    """Sessionize time slots into bursts. Slots per operation are bounded by elapsed time, not by error volume."""
    operation_window = Window.partitionBy("operation_id").orderBy("first_time")
    exceeds_gap = col("first_time") - lag("last_time").over(operation_window) > lit(
        timedelta(minutes=gap_minutes)
    )
    return (
        slots.withColumn("after_gap", exceeds_gap)
        .withColumn("burst", count_if("after_gap").over(operation_window))
        .groupBy("operation_id", "burst")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("errors").alias("errors"),
            F.min(DAY).alias(DAY),
        )
        .drop("burst")
    )
