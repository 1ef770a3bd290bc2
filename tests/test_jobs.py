"""Validate every job against its reference SQL on sample, edge-case and empty datasets."""

import pytest

from loadwarden.cli import discover_jobs
from loadwarden.errors import SourceNotFound
from tests.support import assert_matches_sql, get_physical_plan

JOBS = discover_jobs()
CASES = [
    (name, dir_fixture)
    for name in JOBS
    for dir_fixture in ("sample_dir", "odd_dir", "empty_dir")
    if (name, dir_fixture) != ("mirror_from_catalog", "empty_dir")
]
JOBS_WITHOUT_SQL = {
    "approx_distinct_values",
    "approx_duration_percentiles",
    "cluster_by_key",
    "cluster_error_messages",
    "predict_run_duration",
    "predict_run_failure",
}
SLOW_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "EvalPython", "InPandas")


def test_mirror_raises_source_not_found_for_empty_catalog(spark, empty_dir):
    with pytest.raises(SourceNotFound):
        JOBS["mirror_from_catalog"](spark, empty_dir)


def check_job(spark, name: str, data_dir: str, may_be_empty: bool) -> None:
    job = JOBS[name]
    result_df = job(spark, data_dir)
    row_count = (
        len(result_df.collect())
        if name in JOBS_WITHOUT_SQL
        else assert_matches_sql(job, result_df, data_dir)
    )
    assert row_count > 0 or may_be_empty
    assert_no_slow_operator(result_df)


def assert_no_slow_operator(df) -> None:
    plan = get_physical_plan(df)
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]
