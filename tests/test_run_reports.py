"""Tests for run health, history, duration and message reports against hand-written expected results."""

from datetime import date

from loadwarden.monitoring import alerts, durations, health, history
from loadwarden.monitoring.messages import (
    extract_table_names,
    rank_error_signatures,
    find_volume_drops,
)
from tests.builders import NOW, at, messages, runs
from tests.support import assert_same_rows

TODAY_11AM_MINUTES = (3 * 24 + 11) * 60


def test_package_is_stale_unless_last_success_ended_this_week(spark):
    runs_df = runs(
        spark,
        (1, "fresh", 7, -5, 0),
        (2, "Saturday", 7, 5, 9),
        (3, "saturday ", 7, -2, -1),
        (4, "saturday", 4, 1, 2),
        (5, "never", None),
        (6, "endless", 7, 1),
    )
    assert_same_rows(
        health.find_stale_packages(runs_df, NOW).drop("folder_name", "project_name"),
        [
            ("saturday", 4, 3, at(-1), 1, 1),
            ("never", 5, None, None, None, 1),
            ("endless", 6, 6, None, None, 0),
        ],
    )


def test_run_is_stuck_after_more_than_an_hour_of_inactivity(spark):
    runs_df = runs(
        spark,
        (1, "a", 2, 0),
        (2, "A", 8, 0, 1),
        (3, "b", 5),
        (4, "c", 1, TODAY_11AM_MINUTES),
        (5, "d", 4, 0),
    )
    messages_df = messages(
        spark,
        (1, None, TODAY_11AM_MINUTES - 0.01),
        (2, "OnError", TODAY_11AM_MINUTES),
        (9, None, 0),
    )
    expected = [
        (1, 2, at(TODAY_11AM_MINUTES - 0.01), 61, True),
        (3, 5, None, None, False),
    ]
    assert_same_rows(health.find_stuck_runs(runs_df, messages_df, NOW), expected)


def test_log_audit_reports_one_finding_per_inconsistency(spark):
    runs_df = runs(
        spark,
        (1, "a", 7, 0, 1),
        (2, "a", 4, 0),
        (3, "a", 10, 2, 1),
        (4, "a", 1),
        (5, "a", 4, 0, 1),
    )
    messages_df = messages(
        spark,
        (1, "OnError", 0),
        (3, "onerror", 0),
        (3, None, 0),
        (5, "OnError", 0),
        (9, None, 0),
    )
    expected_findings = {
        (1, 1): ["succeeded_with_error"],
        (2, 0): [
            "finished_without_end",
            "failed_without_error",
            "started_without_messages",
        ],
        (3, 2): ["unknown_status", "ends_before_start"],
        (9, 1): ["not_a_run"],
    }
    expected = [
        (operation_id, finding, count)
        for (operation_id, count), findings in expected_findings.items()
        for finding in findings
    ]
    assert_same_rows(health.audit_logs(runs_df, messages_df), expected)


def test_history_episodes_and_weekly_summary_use_run_ids_rather_than_timestamps(spark):
    runs_df = runs(
        spark,
        (1, "a", 4, -2.1, -1.9),
        (2, "A", 3),
        (3, "a", 4, 9, 8),
        (4, "a ", 7, None, 5),
        (5, "a", 4, 0, 1),
    )
    assert_same_rows(
        history.build_run_history(runs_df, NOW),
        [
            (1, "Failed", 1, 1, None, None),
            (2, "Cancelled", None, None, None, None),
            (3, "Failed", -1, 0, None, None),
            (4, "Succeeded", None, 0, None, None),
            (5, "Failed", 1, 0, 4, at(5)),
        ],
    )
    assert_same_rows(
        history.find_failure_episodes(runs_df), [(1, 3, 2, 4, 7), (5, 5, 1, None, None)]
    )
    weekly_df = history.build_weekly_summary(
        runs_df,
        messages(spark, (1, "OnError", 9), (1, "OnError", 9), (2, "OnError", 0)),
    )
    assert_same_rows(
        weekly_df,
        [
            ("p", date(2024, 1, 21), 1, 0, 1, 1, 2),
            ("p", date(2024, 1, 28), 3, 1, 2, 0, 0),
        ],
    )


def test_run_is_slow_only_above_three_times_median_duration(spark):
    end_minutes = [1, 1, 1, 2, 4.5, 5]
    successful_runs = [(i, "a", 7, 0, end) for i, end in enumerate(end_minutes)]
    small_sample_runs = [
        (10 + i, "b", 7, 0, end) for i, end in enumerate([1, 1, 1, 99, -1])
    ]
    assert_same_rows(
        durations.find_slow_runs(
            runs(spark, *successful_runs, (9, "a", 4, 0, 99), *small_sample_runs)
        ),
        [(5, 300, 90, 6)],
    )


def test_adjacent_runs_do_not_overlap(spark):
    intervals = [(0, 9), (1, 2), (1, 2), (2, 3), (9, 10), (5, 5)]
    runs_df = runs(
        spark,
        *((run_id, "a", 7, *interval) for run_id, interval in enumerate(intervals)),
        (9, "b", 7, 0, 9),
    )
    assert_same_rows(
        durations.find_overlapping_runs(runs_df),
        [(0, 3, 0), (1, 2, 1), (2, 2, 1), (3, 1, 1)],
    )


def test_task_start_event_pairs_only_with_immediately_following_end_event(spark):
    events = [
        ("OnPostExecute", 0),
        ("OnPreExecute", 1),
        ("OnPreExecute", 2),
        ("OnPostExecute", 4),
        ("OnError", 3),
    ]
    events += [("OnPreExecute", 5), ("OnPostExecute", 5)]
    messages_df = messages(
        spark,
        *((1, *event, None, "t") for event in events),
        (1, "OnPreExecute", 0, None, "T"),
    )
    assert_same_rows(
        durations.task_durations(messages_df),
        [(1, "t", 2, 2, 120e6, 120e6), (1, "T", 0, 1, 0, None)],
    )


def test_first_error_is_selected_by_time_then_message_id(spark):
    messages_df = messages(
        spark,
        (1, "OnError", 2, "late"),
        (1, "OnError", 1),
        (1, "OnError", 1, "tie"),
        (2, "OnError", 0),
    )
    first_errors_df = alerts.get_first_errors(
        runs(spark, (1, "a", 4), (2, "a", 7), (3, "a", 4)), messages_df
    )
    assert_same_rows(
        first_errors_df,
        [(1, "a", 3, 2, at(1), None, None), (3, "a", 0, None, None, None, None)],
    )


def test_quoted_table_name_parts_are_assigned_right_to_left(spark):
    texts = [
        "in [a].[b]]].[c.[d] or [e]",
        "[1].[2].[3].[4].[5].[open",
        "[never closed",
        "[]",
        None,
    ]
    table_names_df = extract_table_names(
        messages(spark, *((1, None, 0, text) for text in texts))
    )
    assert_same_rows(
        table_names_df,
        [
            (1, 3, None, "a", "b]", "c.[d"),
            (2, 5, *"2345"),
            (4, 1, None, None, None, ""),
        ],
    )


def test_error_signatures_mask_names_and_numbers_and_rank_by_operation_count(spark):
    errors = [
        (1, -1, " Row 12 of [a].[b] is 'x' or 'y'\nat z"),
        (2, 5, "Row 7 of [c] is ''"),
        (3, 0, ""),
        (3, 1, "\t"),
    ]
    messages_df = messages(
        spark,
        *((run_id, "OnError", minute, text) for run_id, minute, text in errors),
        (4, "OnError", 0),
    )
    expected = [("Row # of ? is ?", 2, 2, at(-1), False, 1), ("", 2, 1, at(0), True, 2)]
    assert_same_rows(rank_error_signatures(messages_df, NOW), expected)


def test_volume_drop_is_flagged_below_half_of_previous_load(spark):
    load_events = [
        (3, "24 rows to [T]."),
        (1, "100 rows to [t]."),
        (2, "50 rows to [t]."),
        (4, "1 rows to [t]"),
    ]
    messages_df = messages(
        spark,
        *(
            (1, "OnInformation", minute, f"Wrote {text}")
            for minute, text in load_events
        ),
    )
    assert_same_rows(find_volume_drops(messages_df), [(1, 1, "[t]", 24, 50)])
