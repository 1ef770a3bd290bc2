"""Test that jobs can recompute any data lost with an executor."""

import pytest

from loadwarden import scratch
from loadwarden.cli import discover_jobs
from tests.support import assert_matches_sql


def simulate_executor_loss(spark) -> None:
    """Simulate executor loss by discarding all shuffle outputs and cached blocks."""
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in list(spark._jsc.getPersistentRDDs().values()):
        rdd.unpersist(True)


@pytest.mark.parametrize(
    "name", ["load_lineage_origins", "recent_run_errors", "task_durations"]
)
def test_job_recovers_from_executor_loss_after_each_materialization(
    spark, odd_dir, monkeypatch, name
):
    job = discover_jobs()[name]
    original_store = scratch._store

    def store_with_executor_loss(*args):
        stored = original_store(*args)
        simulate_executor_loss(spark)
        return stored

    monkeypatch.setattr(scratch, "_store", store_with_executor_loss)
    result_df = job(spark, odd_dir)
    result_df.collect()
    simulate_executor_loss(spark)
    assert assert_matches_sql(job, result_df, odd_dir) > 0
