"""Tests for lineage, preflight checks, maintenance and scheduling against hand-written expected results."""

from loadwarden.plans import lineage, preflight, provisioning, schedule, upkeep
from loadwarden.session import temporary_settings
from tests.builders import (
    NOW,
    at,
    catalog,
    messages,
    make_load_request,
    requests,
    runs,
    table,
)
from tests.support import (
    assert_same_rows,
    count_shuffled_rows,
    track_iteration_shuffles,
    track_write_shuffles,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_mirror_propagates_lineage_of_columns_known_only_from_loads(spark):
    requests_df = requests(
        spark,
        make_load_request(1, "load", "d1.a.x", "d1.b.y", "c, c", "D, CreateETLKey"),
        make_load_request(2, "mirror", "d1.b.y", "d2.b.y"),
        make_load_request(3, "mirror", "d2.b.y", "d3.b.y"),
        make_load_request(4, "load", "b.y", "d2.c.z", "d", "e"),
    )
    column_hops = [
        ("d1.b.y.d", 1),
        ("d1.b.y.createetlkey", 1),
        ("d2.b.y.d", 2),
        ("d3.b.y.d", 3),
        ("d2.c.z.e", 3),
    ]
    expected = [
        (*name.split("."), "d1", "a", "x", "c", hops) for name, hops in column_hops
    ]
    assert_same_rows(lineage.column_origins(requests_df, catalog(spark, {})), expected)


def test_mirror_chain_does_not_reshuffle_resolved_columns(spark, monkeypatch):
    wide_columns = ", ".join(f"c{i}" for i in range(500))
    requests_df = requests(
        spark,
        make_load_request(
            10, "load", "d0.a.x", "d0.b.wide", wide_columns, wide_columns
        ),
        make_load_request(11, "mirror", "d0.b.wide", "d1.b.wide"),
        make_load_request(12, "load", "d0.a.x", "d0.b.deep", "c0", "d"),
        *(
            make_load_request(i, "mirror", f"d{i}.b.deep", f"d{i + 1}.b.deep")
            for i in range(3)
        ),
    )
    shuffle_row_counts = track_iteration_shuffles(monkeypatch, lineage)
    origins_df = lineage.column_origins(requests_df, catalog(spark, {}))
    assert_same_rows(
        origins_df.groupBy("hops").count(), [(1, 501), (2, 501), (3, 1), (4, 1)]
    )
    assert max(shuffle_row_counts) < 10


def test_stale_target_check_resolves_two_and_four_part_table_names(spark):
    targets = ["d.s.by server", "d.s.by]schema", "d.s.twice", "e.s.twice", "d.s.late"]
    requests_df = requests(
        spark,
        *(
            make_load_request(i, "load", "d.s.source", name)
            for i, name in enumerate(targets)
        ),
    )
    load_times = {
        "[link].[D].[s].[Source ]": 10,
        "[link].[d].[s].[by server]": 11,
        "[s].[by]]schema]": 10,
        "[s].[twice]": 12,
        "[d].[s].[late]": 9,
        "[d].[s].[late] again": 13,
    }
    messages_df = messages(
        spark,
        *(
            (1, "OnInformation", minute, f"Wrote 5 rows to {name}.")
            for name, minute in load_times.items()
        ),
    )
    expected = [
        ("d", "s", "twice", None),
        ("e", "s", "twice", None),
        ("d", "s", "late", at(9)),
    ]
    assert_same_rows(
        lineage.find_stale_targets(requests_df, messages_df),
        [(*row, 1, at(10)) for row in expected],
    )


def test_waves_origins_and_impact_handle_transitive_edges_and_cycles(spark):
    edges = ["a b", "b c", "a c", "c x", "x y", "y x"]
    requests_df = requests(
        spark,
        *(
            make_load_request(i, "load", f"s.{edge[0]}", f"d.s.{edge[2]}")
            for i, edge in enumerate(edges)
        ),
    )
    waves_df = lineage.compute_load_waves(requests_df).select("object_name", "wave")
    assert_same_rows(waves_df, {"a": 0, "b": 1, "c": 2, "x": None, "y": None}.items())
    origins_df = lineage.find_table_origins(requests_df).select(
        "object_name", "origin_object", "hops"
    )
    assert_same_rows(
        origins_df, [("b", "a", 1), ("c", "a", 1), ("x", "a", 2), ("y", "a", 3)]
    )
    messages_df = messages(
        spark, (1, "OnError", 0, "on [D].[s].[C]!"), (1, "OnError", -1, "[d].[s].[b]")
    )
    impact_df = lineage.find_tables_downstream_of_errors(
        requests_df, messages_df, NOW
    ).select("object_name", "hops")
    assert_same_rows(impact_df, {"c": 0, "x": 1, "y": 2}.items())


def test_check_types_reports_conversion_risks(spark):
    risks_by_type_pair = {
        ("nvarchar 100", "uniqueidentifier 16"): ["conversion"],
        ("uniqueidentifier 16", "time 5 16 7"): ["conversion"],
        ("uniqueidentifier 16", "nvarchar 510"): ["conversion"],
        ("uniqueidentifier 16", "varchar 35"): ["conversion", "too_long"],
        ("nvarchar 20", "varchar 10"): ["conversion"],
        ("varchar 10", "nvarchar 20"): [],
        ("text 16", "varchar 8000"): ["too_long"],
        ("varchar -1", "text 16"): [],
        ("varbinary 64", "binary 16"): ["too_long"],
        ("timestamp 8", "varbinary 64"): [],
        ("decimal 5 2 0", "tinyint 1 3 0"): ["overflow"],
        ("decimal 9 10 0", "int 4 10 0"): ["overflow"],
        ("int 4 10 0", "decimal 9 10 0"): [],
        ("decimal 9 19 4", "money 8 19 4"): ["overflow"],
        ("money 8 19 4", "decimal 9 18 2"): ["rounded"],
        ("float 8 53", "real 4 24"): ["overflow", "rounded"],
        ("datetime2 8 27 7", "datetime 8 23 3"): ["overflow", "rounded"],
        ("smalldatetime 4 16", "datetime2 6 19 0"): [],
        ("PhoneText 48", "varchar 5"): ["conversion"],
    }
    source_columns, target_columns = (
        ";".join(f"c{i} {pair[side]}" for i, pair in enumerate(risks_by_type_pair))
        for side in (0, 1)
    )
    snapshot = catalog(
        spark,
        {
            "d.s.from": source_columns + "; last int",
            "d.s.to": target_columns + "; !last int",
        },
    )
    column_names = ",".join(f"c{i}" for i in range(len(risks_by_type_pair))) + ",last"
    risks_df = preflight.check_types(
        requests(
            spark,
            make_load_request(
                1, "load", "s.from", "d.s.to", column_names, column_names
            ),
        ),
        snapshot,
    )
    expected = [
        (item_no, risk)
        for item_no, risks in enumerate([*risks_by_type_pair.values(), ["null"]], 1)
        for risk in risks
    ]
    assert_same_rows(risks_df.select("item_no", "risk"), expected)


def test_column_lists_and_keys_are_validated_against_catalog(spark):
    snapshot = catalog(
        spark,
        {"d.s.from": "a int; b int", "d.s.to": "*id int; !must int; note varchar -1"},
    )
    requests_df = requests(
        spark,
        *[
            make_load_request(
                1, "load", "s.from", "d.s.to", " A ,\r\nb,", "ID,must", "id"
            )
        ]
        * 2,
        make_load_request(
            2, "load", "s.from", "d.s.to", "a,gone", "id,id,other", "id,ID,note,other"
        ),
        make_load_request(3, "load", "s.from", "d.s.to"),
        make_load_request(4, "mirror", "d.s.from", "d.s.to"),
    )
    expected = [
        (1, 2, 2, 0, 0, 0, 0, True),
        (2, 2, 3, 1, 1, 1, 1, False),
        (3, 0, 0, 0, 0, 0, 2, False),
    ]
    assert_same_rows(preflight.check_lists(requests_df, snapshot), expected)
    problems_by_column = {
        "id": ["repeated"],
        "note": ["nullable", "unlimited", "not_loaded"],
        "other": ["unknown"],
    }
    expected = [
        (2, name, problem)
        for name, problems in problems_by_column.items()
        for problem in problems
    ]
    assert_same_rows(preflight.check_keys(requests_df, snapshot), expected)


def test_earliest_request_that_creates_a_loader_shadows_the_others(spark):
    requests_df = requests(
        spark,
        make_load_request(1, "mirror", "gone.s.t", "dw.s.t", requested_at=at(1)),
        make_load_request(2, "load", "link..s.refused", "dw.s.t", requested_at=at(2)),
        make_load_request(3, "load", "s.undated", "dw.s.t"),
        make_load_request(4, "load", "s.later", "dw.s.t", requested_at=at(9)),
        make_load_request(5, "mirror", "d.s.t", "DW.s.T ", requested_at=at(5)),
        make_load_request(6, "load", "other route.D.s.t", "dw.s.t", requested_at=at(5)),
    )
    shadowed_df = upkeep.find_shadowed_requests(
        requests_df, catalog(spark, {"d.s.t": "id int"})
    )
    assert_same_rows(shadowed_df, [(3, "dw", "s", "t", 5), (4, "dw", "s", "t", 5)])


def test_reports_stage_collisions_orphans_mirror_coverage_and_schema_drift(spark):
    snapshot = catalog(
        spark,
        {
            "d.a_b.c": "*id int; name varchar 9; added int",
            "d.a.b_c": "id int",
            "d.a.unasked": "*id int",
            "dw.a_b.c": "ID int; name varchar 8; dropped bit; CreateETLKey bigint",
            "dw.Stage.A_B_C": "",
            "dw.Stage.old": "",
            "dw.Stage.FullLoad_OLD": "",
        },
    )
    requests_df = requests(
        spark,
        make_load_request(7, "mirror", "d.a_b.c", "dw.a_b.c"),
        make_load_request(3, "mirror", "d.a.b_c", "dw.a.b_c"),
    )
    assert_same_rows(
        upkeep.find_stage_collisions(requests_df), [("dw", "a_b_c", 2, 2, 3)]
    )
    assert_same_rows(
        upkeep.find_orphan_stages(requests_df, snapshot), [(6, 6, "dw", "old", True)]
    )
    assert_same_rows(
        upkeep.compute_mirror_coverage(requests_df, snapshot),
        [(5, "d", 3, 1, 2, 1), (6, "dw", 3, 3, 0, 0)],
    )
    assert_same_rows(
        upkeep.detect_schema_drift(requests_df, snapshot),
        [
            (7, "name", "type_changed", "varchar", "varchar"),
            (7, "added", "missing_in_target", "int", None),
            (7, "dropped", "missing_in_source", None, "bit"),
        ],
    )


def test_mirror_columns_apply_per_request_rules_to_shared_and_unshared_sources(spark):
    snapshot = catalog(
        spark,
        {
            "d.s.shared": "*id int; createetlkey int; !a bit",
            "d.s.own": "!a bit",
            "d.s.bare": "",
        },
    )
    mirror_requests = [
        make_load_request(1, "mirror", "d.s.shared", "dw.s.t", force_nullability=False),
        make_load_request(2, "mirror", "D.s.Shared ", "dw.s.t", force_nullability=True),
        make_load_request(3, "mirror", "d.s.shared", "dw.s.t"),
        make_load_request(4, "mirror", "d.s.own", "dw.s.t", force_nullability=False),
        make_load_request(None, "mirror", "d.s.bare", "dw.s.t"),
        make_load_request(5, "mirror", "s.own", "d.s.t"),
        make_load_request(6, "mirror", "d.s.gone", "dw.s.t"),
    ]
    key_column = ("id", "int", 1, True)
    nullable_column = ("a", "bit", None, False)
    required_column = ("a", "bit", None, True)
    audit_columns = [
        ("CreateETLDate", "datetime2", None, False),
        ("CreateETLKey", "bigint", None, False),
    ]
    business_columns = {
        1: [key_column, required_column],
        2: [key_column, nullable_column],
        3: [key_column, nullable_column],
        4: [required_column],
        None: [],
    }
    assert_same_rows(
        provisioning.build_mirror_columns(
            requests(spark, *mirror_requests * 2), snapshot
        ),
        [
            (request_id, position, *column)
            for request_id in business_columns
            for position, column in enumerate(
                business_columns[request_id] + audit_columns, 1
            )
        ],
    )


def test_mirror_columns_are_not_reshuffled_for_single_request_sources(spark):
    table_names = [f"d.s.t{i}" for i in range(40)]
    columns = ";".join(f"c{i} int" for i in range(18))
    requests_df = requests(
        spark,
        *(
            make_load_request(i, "mirror", name, "dw.s.t")
            for i, name in enumerate(table_names)
        ),
    )
    with temporary_settings(spark, NO_BROADCAST_CONF):
        mirror_columns_df = provisioning.build_mirror_columns(
            requests_df, catalog(spark, dict.fromkeys(table_names, columns))
        )
        assert (
            800
            == mirror_columns_df.count()
            <= count_shuffled_rows(mirror_columns_df)
            < 900
        )


def tasks(spark, *task_mappings: tuple[int, str, str]):
    column_names = (
        "request_id",
        "package_name",
        "task_name",
        "folder_name",
        "project_name",
    )
    return table(
        spark,
        "load_tasks",
        [dict(zip(column_names, (*mapping, "F", "p "))) for mapping in task_mappings],
    )


def test_run_counts_as_one_attempt_and_fails_if_any_task_fails(spark):
    requests_df = requests(
        spark,
        *(
            make_load_request(request_id, "load", "s.a", "d.s.b")
            for request_id in (1, 1, 2, 3, 4, 5)
        ),
    )
    tasks_df = tasks(
        spark,
        (1, "p", "x"),
        (1, "P", "y"),
        (2, "p", "x"),
        (2, "P", "x"),
        (3, "p", "X"),
        (5, "q", "x"),
    )
    events = [
        (1, "OnPostExecute", "x"),
        (2, "OnPostExecute", "x"),
        (2, "OnTaskFailed", "y"),
        (3, None, "x"),
    ]
    messages_df = messages(
        spark, *((run_id, event, 0, None, task) for run_id, event, task in events)
    )
    assert_same_rows(
        schedule.load_status(
            requests_df,
            tasks_df,
            runs(spark, (1, "p", 4), (2, "p", 7), (3, "q", 7)),
            messages_df,
        ),
        [
            (1, 2, 1, 2, "failed", 1),
            (2, 2, 0, 2, "succeeded", None),
            (3, 0, 0, None, "never_run", 0),
            (4, 0, 0, None, "unscheduled", 0),
            (5, 1, 0, 3, "unfinished", 0),
        ],
    )


def test_load_status_deduplicates_runs_and_uses_null_safe_joins(spark):
    requests_df = requests(
        spark,
        *(
            make_load_request(request_id, "load", "s.a", "d.s.b")
            for request_id in (1, 2, 3, 4, 5, None)
        ),
    )
    task_mappings = [
        (1, "p", "x"),
        (2, "p", "x"),
        (2, "q", "x"),
        (3, None, None),
        (4, "r", "x"),
        (5, "", ""),
        (None, "p", "x"),
    ]
    runs_df = runs(
        spark,
        (1, "p", 7),
        (1, "P ", 7),
        (1, "q", 7),
        (2, "q", 7),
        (3, None, 7),
        (None, "r", 7),
    )
    events = [
        (1, "OnPostExecute", "x"),
        (2, "OnTaskFailed", "x"),
        (3, None, None),
        (None, "OnTaskFailed", "x"),
    ]
    messages_df = messages(
        spark, *((run_id, event, 0, None, task) for run_id, event, task in events * 2)
    )
    assert_same_rows(
        schedule.load_status(
            requests_df, tasks(spark, *task_mappings * 2), runs_df, messages_df
        ),
        [
            (1, 1, 0, 1, "succeeded", None),
            (2, 2, 1, 2, "failed", 1),
            (3, 1, 0, 3, "unfinished", 0),
            (4, 1, 1, None, "never_run", 0),
            (5, 0, 0, None, "never_run", 0),
            (None, 0, 0, None, "unscheduled", 0),
        ],
    )


def test_load_status_does_not_reshuffle_runs_of_single_task_requests(
    spark, monkeypatch
):
    requests_df = requests(
        spark,
        *(
            make_load_request(request_id, "load", "s.a", "d.s.b")
            for request_id in range(20)
        ),
    )
    tasks_df = tasks(
        spark,
        *((request_id, "p", f"t{request_id}") for request_id in range(20)),
        (0, "p", "t1"),
    )
    runs_df = runs(spark, *((run_id, "p", 7) for run_id in range(25)))
    messages_df = messages(
        spark,
        *(
            (run_id, "OnPostExecute", 0, None, f"t{task}")
            for run_id in range(25)
            for task in range(20)
        ),
    )
    shuffle_row_counts = track_write_shuffles(monkeypatch)
    with temporary_settings(spark, NO_BROADCAST_CONF):
        status_df = schedule.load_status(requests_df, tasks_df, runs_df, messages_df)
    assert_same_rows(
        status_df,
        [(request_id, 25, 0, 24, "succeeded", None) for request_id in range(20)],
    )
    # One shuffle each to aggregate the messages, join them to runs and join them to tasks.
    assert [row_count for row_count in shuffle_row_counts if row_count > 100] == [
        500
    ] * 3


def test_typical_duration_is_lower_median_of_successful_runs(spark):
    end_minutes = {1: 4, 2: 1, 3: 2, 4: 3, 5: -1, 6: 50}
    events = [(run_id, "OnPreExecute", 0) for run_id in end_minutes] + [
        (run_id, "OnPostExecute", end) for run_id, end in end_minutes.items()
    ]
    runs_df = runs(
        spark, *((run_id, "p", 4 if run_id == 6 else 7) for run_id in end_minutes)
    )
    messages_df = messages(spark, *((*event, None, "x") for event in events))
    assert_same_rows(
        schedule.compute_typical_durations(
            tasks(spark, (9, "p", "x"), (8, "p", "y")), runs_df, messages_df
        ),
        [(9, 120e6)],
    )


def test_critical_path_picks_longest_duration_and_breaks_ties_by_lowest_id(spark):
    edges_by_request = {
        1: "ab",
        2: "bc",
        3: "ac",
        4: "cd",
        5: "ad",
        6: "de",
        7: "xx",
        8: "xy",
        9: "dy",
        10: "bc",
    }
    requests_df = requests(
        spark,
        *(
            make_load_request(request_id, "load", f"s.{edge[0]}", f"d.s.{edge[1]}")
            for request_id, edge in edges_by_request.items()
        ),
    )
    durations_df = spark.sql(
        "VALUES (1, 5L), (2, 5L), (3, 9L), (4, 1L), (5, 11L), (10, 5L) AS timed(request_id, micros)"
    )
    assert_same_rows(
        schedule.critical_paths(requests_df, durations_df).select(
            "object_name", "ready_us", "chain"
        ),
        [
            ("a", 0, ""),
            ("b", 5, "1"),
            ("c", 10, "1,2"),
            ("d", 11, "1,2,4"),
            ("e", 11, "1,2,4,6"),
        ]
        + [("x", None, None), ("y", None, None)],
    )
