"""Tests for archiving logs and importing logs with timezone offsets."""

from contextlib import suppress
from datetime import datetime

import pytest

from loadwarden.monitoring.archive import ARCHIVE, LIVE, archive_logs, locate_operations
from loadwarden.monitoring.status import MATCH_ALL, build_status_report
from loadwarden.monitoring.zones import IMPORTED_RUNS, import_run_log, compute_run_times
from loadwarden.warehouse import TableSpec
from tests.builders import NOW, SUNDAY, messages, runs
from tests.support import assert_same_rows


@pytest.mark.parametrize("switches_before_stop", range(1, 5))
def test_archiving_recovers_from_interruption_and_preserves_report(
    spark, warehouse, monkeypatch, switches_before_stop
):
    statuses = {1: 7, 2: 7, 3: 4, 4: 2, 5: 4}
    runs_df = runs(
        spark,
        *((run_id, "a", status, -9, -8) for run_id, status in statuses.items()),
        (0, "a", 4, -9, 0),
    )
    messages_df = messages(
        spark,
        (1, None, 5),
        (1, None, 5),
        (2, None, -9),
        (8, None, -1),
        (9, None, -1),
        (9, None, 0),
    )
    for table, df in zip(LIVE, (runs_df, messages_df)):
        warehouse.ensure_table(table, TableSpec.of(df.schema))
        warehouse.replace(table, df)
    original_sql = spark.sql
    allowed_alters = iter(range(switches_before_stop))

    def interrupting_sql(statement):
        if statement.startswith("ALTER") and next(allowed_alters, None) is None:
            raise InterruptedError
        return original_sql(statement)

    with monkeypatch.context() as patch, suppress(InterruptedError):
        patch.setattr(spark, "sql", interrupting_sql)
        archive_logs(warehouse, SUNDAY)
    archive_logs(warehouse, SUNDAY)
    expected_archived = [
        (1, "archive", 1, 2),
        (3, "archive", 1, 0),
        (8, "archive", 0, 1),
    ]
    expected_live = [
        (0, "live", 1, 0),
        (2, "live", 1, 1),
        (4, "live", 1, 0),
        (5, "live", 1, 0),
        (9, "live", 0, 2),
    ]
    assert_same_rows(locate_operations(warehouse), expected_archived + expected_live)
    assert [warehouse.partitions(table) for table in ARCHIVE] == [[("1",)]] * 2
    assert_same_rows(
        build_status_report(warehouse.read(LIVE.runs), MATCH_ALL, MATCH_ALL),
        build_status_report(runs_df, MATCH_ALL, MATCH_ALL),
    )


def make_executions_with_timezones(spark, *intervals):
    rows = [
        (run_id, "f", "p", f"Masterpackage{run_id}", 7, *interval)
        for run_id, interval in enumerate(intervals)
    ]
    name_fields = "folder_name string, project_name string, package_name string"
    return spark.createDataFrame(
        rows,
        f"execution_id long, {name_fields}, status int, start_time string, end_time string",
    )


def test_offsets_are_dropped_from_timestamps_but_applied_to_elapsed_time(
    spark, warehouse
):
    runs_df = make_executions_with_timezones(
        spark,
        ("2024-01-27 22:59:59.999999 -08:00", "2024-01-28 00:00:00.000000 -07:00"),
        ("2024-03-10T02:30:00 +05:30", "2024-03-09 21:00Z"),
        (None, "2024-01-27 23:59:59.5 -00:30"),
        ("2024-01-01 00:00 -00:30", "2024-01-01 00:00 +00:00"),
    )
    expected = [
        (0, datetime(2024, 1, 27, 22, 59, 59, 999_999), SUNDAY, 1, True),
        (1, datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 9, 21), 0, True),
        (2, None, datetime(2024, 1, 27, 23, 59, 59, 500_000), None, False),
        (3, datetime(2024, 1, 1), datetime(2024, 1, 1), -30, False),
    ]
    imported_df = import_run_log(warehouse, runs_df)
    assert_same_rows(compute_run_times(imported_df, NOW), expected)
    for df in (runs_df, imported_df):
        report_df = build_status_report(df).select(
            "exec_id", "start_time", "end_time", "elapsed_time_min"
        )
        assert_same_rows(report_df, [row[:4] for row in expected])

    for invalid_timestamp in (
        "2024-01-01 00:00:00",
        "2024-02-30 00:00:00 +01:00",
        "2024-01-01 00:00:00 +25:00",
    ):
        with pytest.raises(Exception, match="not a time with an offset"):
            import_run_log(
                warehouse,
                make_executions_with_timezones(spark, (None, invalid_timestamp)),
            )
    assert warehouse.read(IMPORTED_RUNS).count() == len(expected)


def test_timestamp_columns_are_reported_in_session_timezone(spark):
    runs_df = make_executions_with_timezones(
        spark, ("2024-03-10 06:59:00Z", "2024-03-10 07:01:00Z")
    )
    timestamps_df = runs_df.withColumns(
        {name: runs_df[name].cast("timestamp") for name in ("start_time", "end_time")}
    )
    expected = 0, datetime(2024, 3, 10, 1, 59), datetime(2024, 3, 10, 3, 1), 2, True
    assert_same_rows(compute_run_times(timestamps_df, NOW), [expected])
