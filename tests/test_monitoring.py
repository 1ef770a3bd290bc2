"""Tests for monitoring report parameters and persisted output."""

from datetime import date, datetime

import pyarrow.parquet as pq

from loadwarden.monitoring import jobs
from loadwarden.monitoring.alerts import run_monitor
from loadwarden.monitoring.status import build_status_report
from tests.support import (
    assert_same_rows,
    make_dataframe,
    get_physical_plan,
    write_tables,
)

SATURDAY = datetime(2024, 1, 27, 23, 59)
SUNDAY = datetime(2024, 1, 28)
NOW = datetime(2024, 1, 31, 12)


def run(
    execution_id: int, name: str, status: int | None, time: datetime | None = SUNDAY
) -> dict:
    name_fields = {
        "folder_name": "f",
        "project_name": "p",
        "package_name": f"Masterpackage_{name}",
    }
    return {
        "execution_id": execution_id,
        **name_fields,
        "status": status,
        "start_time": time,
        "end_time": time,
    }


def test_execution_id_filter_matches_only_latest_runs(spark):
    runs_df = make_dataframe(
        spark,
        "executions",
        [run(1, "a", 7), run(2, "A ", None, SATURDAY), run(3, "b", 4)],
    )
    assert build_status_report(runs_df, execution_id=1).count() == 0
    for execution_id, last_success in {
        2: (1, SUNDAY),
        3: (0, datetime(1900, 1, 1)),
    }.items():
        report_df = build_status_report(runs_df, execution_id=execution_id)
        assert_same_rows(report_df.select("ls_exec_id", "ls_end_time"), [last_success])


def test_status_report_scans_run_log_once_without_join(spark, sample_dir):
    plan = get_physical_plan(jobs.package_status_report(spark, sample_dir))
    assert (
        plan.count("FileScan") == 1 and "Join" not in plan and "server_name" not in plan
    )


def test_errors_are_reported_only_after_failure_in_current_week(spark):
    messages = [
        {"event_message_id": i, "operation_id": i, "event_name": "OnError"}
        for i in (1, 2)
    ]

    def get_alerted_execution_ids(failure_time):
        runs_df = make_dataframe(
            spark, "executions", [run(1, "a", 7), run(2, "b", 4, failure_time)]
        )
        report_df, errors_df = run_monitor(
            runs_df,
            make_dataframe(spark, "event_messages", messages),
            now=NOW,
            view="monitored",
        )
        assert_same_rows(spark.table("monitored"), report_df)
        return [row.exec_id for row in errors_df.collect()]

    assert [get_alerted_execution_ids(time) for time in (SUNDAY, SATURDAY, None)] == [
        [2, 1],
        [],
        [],
    ]


def test_backfill_rerun_overwrites_only_requested_dates(spark, warehouse, tmp_path):
    days = [date(2024, 1, day) for day in range(27, 31)]
    before_dir = write_tables(
        tmp_path / "before", executions=[run(1, "a", 4, SATURDAY)]
    )
    after_dir = write_tables(
        tmp_path / "after", executions=[run(2, "a", 7, datetime(2024, 1, 29))]
    )
    jobs.daily_status_backfill(spark, before_dir, days[0], days[3], warehouse)
    history_df = jobs.daily_status_backfill(
        spark, after_dir, days[1], days[2], warehouse
    )
    assert_same_rows(
        history_df.select("report_date", "exec_id"),
        [(days[0], 1), (days[2], 2), (days[3], 1)],
    )


def test_exported_files_are_sorted_by_line_number(spark, odd_dir, tmp_path):
    line_count = jobs.error_log_in_report_order(
        spark, odd_dir, str(tmp_path / "log")
    ).count()
    files = sorted((tmp_path / "log").glob("part-*"))
    assert [
        line_no
        for file in files
        for line_no in pq.read_table(file)["line_no"].to_pylist()
    ] == [*range(1, line_count + 1)]
