"""Tests for the command-line interface."""

import json
from datetime import datetime

import pyarrow.parquet as pq

from loadwarden import cli
from loadwarden.cli import discover_jobs, build_parser, main
from loadwarden.warehouse import TableName, Warehouse
from tests.support import assert_same_rows


def test_help_describes_every_job():
    help_text = build_parser().format_help()
    assert all(
        job.__doc__ and name in help_text for name, job in discover_jobs().items()
    )


def test_options_are_parsed_using_job_parameter_types():
    options = build_parser().parse_args(
        ["recent_run_errors", "in", "--now", "2024-02-01T08:00", "--execution-id", "7"]
    )
    assert (options.now, options.execution_id, options.project_pattern) == (
        datetime(2024, 2, 1, 8),
        7,
        "%",
    )


def test_load_time_defaults_to_current_time():
    before = datetime.now()
    assert (
        before
        <= build_parser().parse_args(["mirror_table", "in"]).load_time
        <= datetime.now()
    )


def test_job_writes_result_to_output_path(spark, odd_dir, tmp_path):
    main(
        [
            "table_inventory",
            odd_dir,
            "--no-user-only",
            "--databases",
            "sys_core",
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert set(pq.read_table(tmp_path / "out")["DbName"].to_pylist()) == {"sys_core"}


def test_jobs_accept_user_supplied_table(spark, tmp_path):
    spark.sql("VALUES (1, 'a'), (1, 'b') AS parts(id, name)").write.parquet(
        str(tmp_path / "parts.parquet")
    )

    def run_job(job: str, *options: str) -> list[dict]:
        main([job, str(tmp_path), *options, "--output", str(tmp_path / job)])
        return pq.read_table(tmp_path / job).to_pylist()

    violations = run_job(
        "key_violations", "--table", "parts", "--key", "id", "--per", ""
    )
    assert violations == [{"id": 1, "row_count": 2, "violation": "duplicate"}]
    mirrored_rows = run_job(
        "mirror_table", "--table", "parts", "--key", "id, name", "--execute"
    )
    assert [row["name"] for row in mirrored_rows] == ["a", "b"]
    outcomes = run_job("mirror_many_tables", "--keys", '{"parts": "id"}', "--execute")
    assert [row["outcome"] for row in outcomes] == ["failed"]
    steps = run_job("mirror_keyless_source", "--table", "parts")
    assert {row["planned_action"] for row in steps} == {"create", "no_key"}


def test_commands_set_up_and_refresh_warehouse_only_when_requested(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)
    warehouse = Warehouse(spark, tmp_path / "warehouse", Warehouse.scratch(spark).name)
    server_args = "--servers", json.dumps({"shop": {"path": f"{tmp_path}/{{table}}"}})

    def run(command: str, *args: str) -> None:
        main([command, warehouse.root, *args, "--warehouse-name", warehouse.name])

    spark.range(2).write.parquet(str(tmp_path / "parts"))
    for execute_args in ([], ["--execute"]):
        assert warehouse.tables() == []
        run(
            "mirror",
            "dbo",
            "parts",
            "--server",
            "shop",
            "--key",
            "id",
            *server_args,
            *execute_args,
        )
        run(
            "set_up_load",
            "rpt",
            "doubled",
            "n int",
            "dbo",
            "parts",
            "--expressions=2 * id",
            "--columns=n",
            *execute_args,
        )
    spark.range(2, 3).write.parquet(str(tmp_path / "parts"), mode="append")
    run("run_loader", "rpt.FullLoad_doubled")
    assert warehouse.read(TableName("rpt", "doubled")).count() == 2
    run("refresh_warehouse", *server_args)
    assert_same_rows(warehouse.read(TableName("rpt", "doubled")), [(0,), (2,), (4,)])
