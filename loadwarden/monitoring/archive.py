"""Archive old runs and their messages from the live logs without affecting status reports."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit

from loadwarden.functions.logs import (
    FINISHED_STATUSES,
    has_status,
    package,
    successful_run_id,
)
from loadwarden.functions.times import timestamp_ntz_literal
from loadwarden.operators.joins import anti_join, lookup, union_by_name, within_range
from loadwarden.scratch import temporary_copy
from loadwarden.warehouse import TableName, TableSpec, Warehouse

ARCHIVE_NO = "archive_no"


class LogTables(NamedTuple):
    """Table names for a run log and its message log."""

    runs: TableName
    messages: TableName


LIVE = LogTables(TableName("live", "executions"), TableName("live", "event_messages"))
ARCHIVE = LogTables(
    TableName("archive", "executions"), TableName("archive", "event_messages")
)


def archive_logs(
    warehouse: Warehouse,
    cutoff: datetime,
    live: LogTables = LIVE,
    archive: LogTables = ARCHIVE,
) -> None:
    """Archive operations that ended before ``cutoff``, except each package's latest run and latest successful run.

    Messages are archived with their run. An operation with no run record ends at its last message. Rows are appended
    to each archive table as one new partition before they are deleted from the live tables. Already archived rows
    are skipped, so rerunning after an interruption at any point safely completes the job.
    """
    for source, target in zip(live, archive):
        archive_schema = warehouse.read(source).withColumn(ARCHIVE_NO, lit(0)).schema
        warehouse.ensure_table(
            target, TableSpec.of(archive_schema, partition_by=[ARCHIVE_NO])
        )
    eligible_ids = _find_archivable_operations(
        *map(warehouse.read, live), cutoff
    ).union(_get_operation_ids(*map(warehouse.read, archive)))
    table_configs = [
        (live.runs, archive.runs, "execution_id", "execution_id"),
        (live.messages, archive.messages, "operation_id", "event_message_id"),
    ]
    with temporary_copy(eligible_ids.distinct()) as archive_ids:
        tables_to_purge = []
        for source, target, join_key, key in table_configs:
            df = lookup(
                warehouse.read(source),
                archive_ids.toDF(join_key),
                join_key,
                "left_semi",
            )
            if not df.isEmpty():
                archived_df = warehouse.read(target).filter(
                    within_range(key, df.select(key))
                )
                new_df = anti_join(df, archived_df, key).withColumn(
                    ARCHIVE_NO, lit(warehouse.next_partition(target))
                )
                warehouse.replace_partitions(target, new_df, arranged=True)
                tables_to_purge.append((source, join_key))
        for source, join_key in tables_to_purge:
            warehouse.replace(
                source,
                lookup(
                    warehouse.read(source),
                    archive_ids.toDF(join_key),
                    join_key,
                    "left_anti",
                ),
            )


def _get_operation_ids(runs: DataFrame, messages: DataFrame) -> DataFrame:
    return messages.select("operation_id").union(runs.select("execution_id"))


def _find_archivable_operations(
    runs: DataFrame, messages: DataFrame, cutoff: datetime
) -> DataFrame:
    retained_ids = runs.groupBy(package()).agg(
        array(F.max("execution_id"), F.max(successful_run_id())).alias("ids")
    )
    expired_ids = runs.filter(
        has_status(*FINISHED_STATUSES)
        & (col("end_time") < timestamp_ntz_literal(cutoff))
    ).select("execution_id")
    inactive_ids = (
        messages.groupBy(col("operation_id").alias("execution_id"))
        .agg(F.max("message_time").alias("last_message"))
        .filter(col("last_message") < timestamp_ntz_literal(cutoff))
        .select("execution_id")
    )
    archivable_ids = anti_join(
        expired_ids,
        retained_ids.select(explode("ids").alias("execution_id")),
        "execution_id",
    )
    return archivable_ids.union(anti_join(inactive_ids, runs, "execution_id"))


def locate_operations(
    warehouse: Warehouse, live: LogTables = LIVE, archive: LogTables = ARCHIVE
) -> DataFrame:
    """Count ``runs`` and ``messages`` per operation and ``place`` (live or archive)."""
    dfs = [
        warehouse.read(table).select(
            col(id_col).alias("operation_id"),
            lit(location).alias("place"),
            lit(1).alias(log_type),
        )
        for location, log_tables in {"live": live, "archive": archive}.items()
        for table, id_col, log_type in zip(
            log_tables, ("execution_id", "operation_id"), LogTables._fields
        )
    ]
    return (
        union_by_name(*dfs)
        .groupBy("operation_id", "place")
        .agg(*(count(log_type).alias(log_type) for log_type in LogTables._fields))
    )
