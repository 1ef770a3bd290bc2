"""Tests that streaming jobs match the batch result regardless of arrival order or interruptions."""

from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from loadwarden.sources import read_table, stream_table
from loadwarden.streaming import incidents, jobs, runs
from tests.odd_tables import generate_edge_case_tables
from tests.support import assert_matches_sql, assert_same_rows, write_tables

STREAMED_TABLES_BY_JOB = {
    jobs.stream_package_status: ["executions"],
    jobs.stream_failed_run_errors: ["executions", "event_messages"],
    jobs.stream_hourly_error_counts: ["event_messages"],
    jobs.stream_error_bursts: ["event_messages"],
    jobs.stream_full_refresh: ["account_extracts"],
}
MIDNIGHT = datetime(2024, 1, 30)


def write_input_batches(folder, job, num_batches: int):
    """Write the job's streaming inputs in randomized batches, yielding the data directory after each."""
    tables = generate_edge_case_tables(seed=2)
    shuffled_tables = {
        name: Random(3).sample(tables[name], len(tables[name]))
        for name in STREAMED_TABLES_BY_JOB[job]
    }
    write_tables(
        folder,
        **{name: rows for name, rows in tables.items() if name not in shuffled_tables},
    )
    for batch_index in range(num_batches):
        yield write_tables(
            folder,
            **{
                name: rows[batch_index::num_batches]
                for name, rows in shuffled_tables.items()
            },
        )


def delete_last_checkpoint_commit(warehouse) -> None:
    """Delete the latest checkpoint commit to simulate a crash between a batch's writes and its commit."""
    [commits_dir] = Path(warehouse.root).glob("*/*/progress-*/commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    for checksum_file in (f".{last_batch_id}.crc", f"{last_batch_id}.crc"):
        (commits_dir / checksum_file).unlink(missing_ok=True)


def errors(*minutes: float) -> list[dict]:
    timestamps = (MIDNIGHT + timedelta(minutes=minute) for minute in minutes)
    return [
        {"operation_id": 1, "event_name": "OnError", "message_time": timestamp}
        for timestamp in timestamps
    ]


@pytest.mark.parametrize("job", STREAMED_TABLES_BY_JOB)
def test_replayed_out_of_order_micro_batches_match_batch_result(
    spark, warehouse, tmp_path, job
):
    for data_dir in write_input_batches(tmp_path / "data", job, 3):
        result_df = job(spark, data_dir, warehouse)
        assert_matches_sql(job, result_df, data_dir)
        delete_last_checkpoint_commit(warehouse)


@pytest.mark.parametrize(
    ("job", "switches_before_stop"),
    [
        (jobs.stream_package_status, 0),
        (jobs.stream_package_status, 3),
        (jobs.stream_failed_run_errors, 0),
        (jobs.stream_hourly_error_counts, 3),
        (jobs.stream_error_bursts, 3),
    ],
)
def test_restart_after_mid_batch_failure_does_not_double_count(
    spark, warehouse, tmp_path, monkeypatch, job, switches_before_stop
):
    original_sql = spark.sql
    remaining_switches = iter(range(switches_before_stop))

    def run_sql_with_injected_failure(statement):
        if "SET LOCATION" in statement and next(remaining_switches, None) is None:
            raise InterruptedError
        return original_sql(statement)

    input_batches = write_input_batches(tmp_path / "data", job, 2)
    job(spark, next(input_batches), warehouse)
    data_dir = next(input_batches)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(spark, "sql", run_sql_with_injected_failure)
        job(spark, data_dir, warehouse)
    assert assert_matches_sql(job, job(spark, data_dir, warehouse), data_dir) > 0


def test_single_package_batch_rewrites_only_its_bucket(spark, warehouse, tmp_path):
    def ingest_and_list_files(execution_ids) -> set[str]:
        common_fields = {"folder_name": "f", "project_name": "p"}
        rows = [
            common_fields
            | {"execution_id": execution_id, "package_name": str(execution_id % 50)}
            for execution_id in execution_ids
        ]
        data_dir = write_tables(tmp_path / "data", executions=rows)
        return set(
            jobs.stream_package_status(
                spark, data_dir, warehouse, state_partitions=3, buckets=4
            ).inputFiles()
        )

    files_before = ingest_and_list_files(range(50))
    files_after = ingest_and_list_files([50])
    assert (len(files_before), len(files_after), len(files_before & files_after)) == (
        4,
        4,
        3,
    )


def test_error_stays_pending_only_until_its_run_is_logged(spark, warehouse, tmp_path):
    def ingest_batch(statuses: dict, operation_ids) -> list[list[int]]:
        execution_rows = [
            {"execution_id": execution_id, "status": status}
            for execution_id, status in statuses.items()
        ]
        error_rows = [
            {
                "event_message_id": operation_id,
                "operation_id": operation_id,
                "event_name": "OnError",
            }
            for operation_id in operation_ids
        ]
        data_dir = write_tables(
            tmp_path / "data", executions=execution_rows, event_messages=error_rows
        )
        output_dfs = jobs.stream_failed_run_errors(
            spark, data_dir, warehouse
        ), warehouse.read(runs.pending_errors_table())
        return [sorted(row.exec_id for row in df.collect()) for df in output_dfs]

    assert ingest_batch({1: 4, 2: 7, 6: 4}, range(1, 6)) == [[1], [3, 4, 5]]
    assert ingest_batch({3: 4, 4: None}, [6]) == [[1, 3, 6], [5]]
    delete_last_checkpoint_commit(warehouse)
    assert ingest_batch({5: 4}, []) == [[1, 3, 5, 6], []]


def test_late_error_merges_two_bursts_across_midnight(spark, warehouse, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", event_messages=errors(-7, -6, -5, 5, 5, 6, 11.001)
    )
    assert jobs.stream_error_bursts(spark, data_dir, warehouse).count() == 2
    write_tables(data_dir, event_messages=errors(0))
    merged_burst = (
        1,
        MIDNIGHT - timedelta(minutes=7),
        MIDNIGHT + timedelta(minutes=6),
        7,
    )
    assert_same_rows(
        jobs.stream_error_bursts(spark, data_dir, warehouse), [merged_burst]
    )


def test_late_row_can_invalidate_published_extract(spark, warehouse, tmp_path):
    def ingest_row(day: int, account_code: str | None):
        row = {
            "extract_date": date(2024, 1, day),
            "account_code": account_code,
            "holder_name": "Ann",
        }
        published_df = jobs.stream_full_refresh(
            spark, write_tables(tmp_path / "data", account_extracts=[row]), warehouse
        )
        return sorted(
            (row.CreateETLKey % 100, row.account_code) for row in published_df.collect()
        )

    assert ingest_row(2, "a") == [(2, "a")]
    assert ingest_row(1, "b") == [(2, "a")]
    assert ingest_row(2, "c") == [(2, "a"), (2, "c")]
    assert ingest_row(2, "a") == [(1, "b")]
    assert ingest_row(1, None) == []


def test_running_stream_picks_up_new_executions(spark, warehouse, tmp_path):
    data_dir = write_tables(tmp_path / "data", executions=[], event_messages=errors(-1))
    messages_df = stream_table(spark, data_dir, "event_messages", files_per_batch=1)
    read_executions = partial(read_table, spark, data_dir, "executions")
    query = incidents.maintain_hourly_counts(
        warehouse, messages_df, read_executions, every="1 second"
    )
    try:
        query.processAllAvailable()
        write_tables(
            data_dir,
            executions=[{"execution_id": 1, "project_name": "New "}],
            event_messages=errors(1),
        )
        query.processAllAvailable()
    finally:
        query.stop()
    counts_df = warehouse.read(incidents.HOURLY_COUNTS).orderBy("hour_start")
    assert [row.project_name for row in counts_df.collect()] == [None, "new"]


def test_recreated_table_is_fully_backfilled(spark, warehouse, odd_dir):
    package_count = jobs.stream_package_status(spark, odd_dir, warehouse).count()
    spark.sql(f"DROP TABLE {warehouse.identifier(runs.PACKAGE_STATUS)}")
    assert (
        jobs.stream_package_status(spark, odd_dir, warehouse).count()
        == package_count
        > 0
    )


def test_stream_table_raises_on_missing_table(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        stream_table(spark, str(tmp_path), "executions")
