"""Derive package status and failure alerts from the execution stream. Assumes each run is logged once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, when
from pyspark.sql.streaming import StreamingQuery

from loadwarden.functions.logs import (
    ERROR,
    PACKAGE_COLUMNS,
    Status,
    has_status,
    is_event,
    package,
    successful_run_id,
)
from loadwarden.monitoring.status import NO_SUCCESS_ID
from loadwarden.operators.joins import (
    anti_join,
    lookup,
    semi_join,
    union_by_name,
    within_range,
)
from loadwarden.session import shuffle_partitions
from loadwarden.streaming.sinks import (
    BATCH_ID,
    append_batch_idempotent,
    batch_table_spec,
    bucketed_table_spec,
    make_batch_handler,
    state_store_settings,
    upsert,
    create_stream_writer,
)
from loadwarden.warehouse import TableName, Warehouse

PACKAGE_STATUS = TableName("monitor", "package_status")
ALERTS = TableName("monitor", "alerts")


def maintain_package_status(
    warehouse: Warehouse,
    executions: DataFrame,
    table: TableName = PACKAGE_STATUS,
    every: str | None = None,
    state_partitions: int | None = None,
    buckets: int | None = None,
) -> StreamingQuery:
    """Start a query that maintains one row per package with its latest run, last successful run and run count.

    The state store holds one row per package. Each micro-batch upserts the totals of the affected packages,
    rewriting only their hash buckets. ``buckets`` sets the bucket count for a new table and defaults to the
    number of shuffle partitions.
    """
    package_status = (
        executions.groupBy(package())
        .agg(
            F.max("execution_id").alias("exec_id"),
            *(
                max_by(name, "execution_id").alias(name)
                for name in ("status", "end_time")
            ),
            coalesce(F.max(successful_run_id()), lit(NO_SUCCESS_ID)).alias(
                "last_success_id"
            ),
            count("*").alias("runs"),
        )
        .select("package.*", "exec_id", "status", "end_time", "last_success_id", "runs")
    )
    buckets = buckets or shuffle_partitions(warehouse.spark)
    warehouse.ensure_table(
        table, bucketed_table_spec(package_status.schema, PACKAGE_COLUMNS, buckets)
    )
    writer = create_stream_writer(package_status, warehouse, table, every).outputMode(
        "update"
    )
    with state_store_settings(executions.sparkSession, state_partitions):
        return writer.foreachBatch(
            make_batch_handler(
                warehouse, lambda batch_df, _: upsert(warehouse, table, batch_df)
            )
        ).start()


def alert_on_failed_runs(
    warehouse: Warehouse,
    executions: DataFrame,
    messages: DataFrame,
    table: TableName = ALERTS,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that appends one alert per error in a failed run, regardless of arrival order or delay.

    Errors are buffered in ``pending_errors_table(table)`` until their run is logged, then emitted as alerts or
    discarded. Only the ID and failure flag of each run are stored, plus the package name if it failed. Appends to
    all three tables are idempotent, so replaying a micro-batch neither loses nor duplicates alerts.
    """
    errors = messages.filter(is_event(ERROR)).select(
        "event_message_id",
        col("operation_id").alias("exec_id"),
        "message_time",
        "message",
    )
    has_failed = has_status(Status.FAILED)
    runs = executions.select(
        col("execution_id").alias("exec_id"),
        coalesce(has_failed, lit(False)).alias("failed"),
        when(has_failed, col("package_name")).alias("package_name"),
    )
    combined_stream = union_by_name(errors, runs)
    alert_columns = [
        "event_message_id",
        "exec_id",
        "package_name",
        "message_time",
        "message",
    ]
    runs_table = TableName(table.schema, f"{table.table}_runs")
    pending_table = pending_errors_table(table)
    for table_name, df in {
        table: combined_stream.select(alert_columns),
        runs_table: runs,
        pending_table: errors,
    }.items():
        warehouse.ensure_table(table_name, batch_table_spec(df.schema))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_run = col("failed").isNotNull()
        new_runs = batch_df.filter(is_run).select(runs.columns)
        new_errors = batch_df.filter(~is_run).select(errors.columns)
        append_batch_idempotent(warehouse, runs_table, new_runs, batch_id)
        in_batch_range = within_range("exec_id", batch_df.select("exec_id"))
        logged_runs = warehouse.read(runs_table).filter(in_batch_range).drop(BATCH_ID)
        pending_errors = warehouse.read(pending_table)
        matched_errors = semi_join(
            pending_errors.filter(in_batch_range), new_runs, "exec_id"
        )
        alerts = lookup(
            new_errors.union(matched_errors.select(errors.columns)),
            logged_runs.filter("failed"),
            "exec_id",
            "inner",
        )
        append_batch_idempotent(
            warehouse, table, alerts.select(alert_columns), batch_id
        )
        append_batch_idempotent(
            warehouse,
            pending_table,
            anti_join(new_errors, logged_runs, "exec_id"),
            batch_id,
        )
        if affected_partitions := matched_errors.select(BATCH_ID).distinct().collect():
            unmatched_errors = anti_join(
                pending_errors.filter(
                    col(BATCH_ID).isin(
                        [
                            pending_batch_id
                            for (pending_batch_id,) in affected_partitions
                        ]
                    )
                ),
                new_runs,
                "exec_id",
            )
            warehouse.replace_partitions(
                pending_table, unmatched_errors, covering=affected_partitions
            )

    return (
        create_stream_writer(combined_stream, warehouse, table, every)
        .foreachBatch(make_batch_handler(warehouse, process_batch))
        .start()
    )


def pending_errors_table(alerts_table: TableName = ALERTS) -> TableName:
    """Return the name of the table that buffers errors whose run has not been logged yet."""
    return TableName(alerts_table.schema, f"{alerts_table.table}_waiting")
