"""Tests for upserting extracts and quarantining invalid rows."""

import pytest

from loadwarden.loading import jobs
from loadwarden.operators.layout import with_file_positions
from loadwarden.session import temporary_settings
from loadwarden.warehouse import TableName, Warehouse
from tests.support import assert_matches_sql, assert_same_rows, run_sql

INVALID_KEYS_SQL = """
    SELECT * EXCLUDE (extract_date), extract_date FROM account_extracts
    QUALIFY account_code IS NULL OR count(*) OVER (PARTITION BY extract_date, account_code) > 1
"""


def test_interrupted_upsert_resumes_from_first_unmerged_extract(
    spark, warehouse, odd_dir, monkeypatch
):
    original_replace, attempts = Warehouse.replace, []

    def fail_on_third_call(self, table, rows, label, **kwargs):
        attempts.append(label[-2:])
        if len(attempts) == 3:
            raise InterruptedError
        original_replace(self, table, rows, label=label, **kwargs)

    monkeypatch.setattr(Warehouse, "replace", fail_on_third_call)
    with pytest.raises(InterruptedError):
        jobs.upsert_extracts(spark, odd_dir, warehouse)
    for _ in range(2):
        assert_matches_sql(
            jobs.upsert_extracts,
            jobs.upsert_extracts(spark, odd_dir, warehouse),
            odd_dir,
        )
        assert_same_rows(
            warehouse.read(TableName("merged", "set_aside")),
            run_sql(INVALID_KEYS_SQL, odd_dir)[1],
        )
    assert attempts == ["01", "02", "04", "04", "09", "10", "12"]


def test_each_row_is_written_once_and_quarantine_preserves_raw_values(
    spark, warehouse, odd_dir
):
    report_df = jobs.conform_to_schema(spark, odd_dir, warehouse)
    valid_df, quarantined_df = (
        warehouse.read(TableName("conformed", name))
        for name in ("accounts", "set_aside")
    )
    assert valid_df.count() == report_df.filter("bad_columns = ''").count()
    assert [(valid_df.count() + quarantined_df.count(),)] == run_sql(
        "SELECT count(*) FROM account_extracts", odd_dir
    )[1]
    assert {
        row.bad_columns
        for row in quarantined_df.filter("balance = '9999999999.995'").collect()
    } == {"balance"}


def test_upsert_target_is_stored_in_key_order(spark, warehouse, sample_dir):
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        merged_df = jobs.upsert_extracts(spark, sample_dir, warehouse)
    stored_rows = (
        with_file_positions(merged_df, ["account_code"])
        .orderBy("file_no", "row_in_file")
        .collect()
    )
    assert stored_rows[-1].file_no > 1
    assert [row.account_code for row in stored_rows] == sorted(
        row.account_code for row in stored_rows
    )
