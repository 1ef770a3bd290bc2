"""Tests that check approximate aggregates against exact results and ML models against held-out data."""

import math
from collections import defaultdict
from datetime import datetime, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, when

from loadwarden.defaults import TRAINING_CUTOFF
from loadwarden.functions.times import timestamp_ntz_literal
from loadwarden.monitoring import jobs
from loadwarden.monitoring.clustering import cluster_errors
from loadwarden.monitoring.forecasts import expected_durations, failure_risk
from loadwarden.quality.jobs import approx_distinct_values
from loadwarden.sources import read_table
from tests.support import assert_same_rows, make_dataframe, run_sql

DURATIONS_SQL = """
    SELECT lower(rtrim(folder_name, ' ')), end_time::DATE - dayofweek(end_time)::INT,
           list_sort(list((epoch_us(end_time) - epoch_us(start_time)) / 1e6))
    FROM executions WHERE status = 7 AND start_time <= end_time GROUP BY ALL
"""


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    estimates = approx_distinct_values(spark, data_dir).collect()
    assert len(estimates) == 11
    for name, non_null_count, estimate in estimates:
        [(count, exact)] = run_sql(
            f"SELECT count({name}), count(DISTINCT {name}) FROM ledger_lines", data_dir
        )[1]
        assert estimate <= non_null_count == count
        assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact = {
        (folder, week): durations
        for folder, week, durations in run_sql(DURATIONS_SQL, data_dir)[1]
    }
    for folder, week, count, *estimates in jobs.approx_duration_percentiles(
        spark, data_dir
    ).collect():
        durations = exact.pop((folder, week))
        assert count == len(durations) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            low = max(1, math.floor((quantile - 0.005) * count))
            high = min(count, math.ceil((quantile + 0.005) * count))
            assert durations[low - 1] <= estimate <= durations[high - 1]
    assert not exact


@pytest.fixture(scope="module")
def history(sample_dir):
    runs = pd.read_parquet(f"{sample_dir}/executions.parquet")
    names = [
        runs[f"{part}_name"].str.rstrip(" ").str.lower()
        for part in ("folder", "project", "package")
    ]
    return runs.assign(
        package=names[0].str.cat(names[1:], "/"),
        seconds=(runs.end_time - runs.start_time).dt.total_seconds(),
    )


def test_failure_risk_auc_beats_package_failure_rate_baseline(
    spark, sample_dir, history
):
    train = history[
        history.status.isin([4, 6, 7]) & (history.end_time < TRAINING_CUTOFF)
    ]
    failed = train.status != 7
    scored = jobs.predict_run_failure(spark, sample_dir).toPandas().merge(history)
    baseline = scored.package.map(failed.groupby(train.package).mean()).fillna(
        failed.mean()
    )

    def compute_roc_auc(scores):
        return (scores.rank()[scored.failed].mean() - (scored.failed.sum() + 1) / 2) / (
            ~scored.failed
        ).sum()

    assert (
        len(scored)
        == (
            history.status.isin([4, 6, 7]) & (history.start_time >= TRAINING_CUTOFF)
        ).sum()
    )
    assert (
        scored.failed.equals(scored.status != 7)
        and scored.failure_probability.between(0, 1).all()
    )
    assert compute_roc_auc(scored.failure_probability) > compute_roc_auc(baseline)


def test_predicted_durations_beat_package_median_baseline(spark, sample_dir, history):
    successful_runs = history[(history.status == 7) & (history.seconds > 0)]
    train = successful_runs[successful_runs.end_time < TRAINING_CUTOFF]
    scored = (
        jobs.predict_run_duration(spark, sample_dir).toPandas().merge(successful_runs)
    )
    baseline = scored.package.map(train.groupby("package").seconds.median()).fillna(
        train.seconds.median()
    )
    assert len(scored) == (successful_runs.start_time >= TRAINING_CUTOFF).sum()
    assert np.allclose(scored.actual_s, scored.seconds)
    assert (
        np.log(scored.predicted_s / scored.seconds).abs().mean()
        < np.log(baseline / scored.seconds).abs().mean()
    )


@pytest.mark.parametrize("model", [failure_risk, expected_durations])
def test_predictions_are_independent_of_partitioning_and_future_data(
    spark, sample_dir, model
):
    runs_df = read_table(spark, sample_dir, "executions")
    successful_df = runs_df.where(
        "status = 7 AND start_time < end_time AND start_time >= '2024-01-24'"
    )
    as_of = timestamp_ntz_literal(successful_df.agg(F.min("start_time")).first()[0])
    is_future = greatest("start_time", "end_time") >= as_of
    perturbed_status = (
        when(col("status") == 7, 4).otherwise(7)
        if model is failure_risk
        else col("status")
    )
    perturbed_df = runs_df.repartition(5).withColumns(
        {
            "status": when(
                is_future & col("status").isin(4, 6, 7), perturbed_status
            ).otherwise(col("status")),
            "end_time": when(
                is_future & (col("end_time") > col("start_time")),
                as_of + timedelta(days=30),
            ).otherwise(col("end_time")),
        }
    )
    started_df = runs_df.where(col("start_time") <= as_of)

    def predict(executions_df):
        result_df = model(executions_df, TRAINING_CUTOFF).join(
            started_df, "execution_id", "left_semi"
        )
        return result_df.select("execution_id", result_df.columns[-1])

    assert started_df.where(is_future & (col("status") == 7)).count() > 0
    assert_same_rows(predict(perturbed_df), predict(runs_df))


def test_no_label_leakage_when_end_time_precedes_start_time(spark, sample_dir):
    times = {"start_time": datetime(2024, 1, 25), "end_time": datetime(2024, 1, 10)}
    run_pair = [
        {
            "execution_id": -status,
            "folder_name": "f",
            "project_name": "p",
            "package_name": name,
            "status": status,
        }
        for name, status in {"failing": 4, "succeeding": 7}.items()
    ]
    runs_df = read_table(spark, sample_dir, "executions").union(
        make_dataframe(spark, "executions", [run | times for run in run_pair])
    )
    first, second = (
        failure_risk(runs_df, TRAINING_CUTOFF).where("execution_id < 0").collect()
    )
    assert first.failure_probability == second.failure_probability


@pytest.mark.parametrize("model", [failure_risk, expected_durations])
def test_models_score_every_run_even_without_training_data(spark, odd_dir, model):
    scores = [
        row[-1]
        for row in model(
            read_table(spark, odd_dir, "executions"), datetime(1900, 1, 1)
        ).collect()
    ]
    assert scores and all(0 < score < math.inf for score in scores)


def test_clustering_groups_message_variants_by_root_cause(spark):
    # Synthetic error messages.
    cause_counts = {
        "Could not open the file {name} on host {host}": 300,
        "Could not reserve {number} pages for index {name}": 150,
        "Deadlock with session {number}, this one was chosen as victim": 80,
        "Certificate of {host} expired {number} days ago": 20,
        "接続 {number} が 切断されました": 12,
    }
    rng = Random(5)
    labeled_texts = [("blank", None), ("blank", ""), ("blank", " \r\n")]
    for cause, count in cause_counts.items():
        for _ in range(count):
            values = {"name": f"t{rng.randrange(400)}", "host": rng.choice("abcdefgh")}
            trace = "".join(
                f"\n  at Frame{rng.randrange(30)}.call()"
                for _ in range(rng.choice([0, 0, 2, 90]))
            )
            labeled_texts.append(
                (cause, cause.format(number=rng.randrange(999), **values) + trace)
            )
    rows = [
        {
            "event_message_id": message_id,
            "operation_id": message_id % 400,
            "event_name": "OnError",
            "message": text,
        }
        for message_id, (_, text) in enumerate(labeled_texts)
    ]
    messages_df = make_dataframe(spark, "event_messages", rows)
    clustered_rows = cluster_errors(messages_df).collect()

    causes_by_cluster = defaultdict(list)
    for row in clustered_rows:
        causes_by_cluster[row.cluster_id, row.cluster_size].append(
            labeled_texts[row.event_message_id][0]
        )
    assert {
        tuple(set(causes)): size for (_, size), causes in causes_by_cluster.items()
    } == {(cause,): count for cause, count in (cause_counts | {"blank": 3}).items()}
    assert "could not open the file on host" in {row.keywords for row in clustered_rows}
    assert_same_rows(cluster_errors(messages_df.repartition(7)), clustered_rows)


def test_clusters_rare_and_very_long_errors_in_large_log(spark):
    # Synthetic error messages.
    rare_errors = [
        f"Certificate of {'abcdefgh'[i % 8]} expired {i} days ago" for i in range(20)
    ]
    words = [f"word{i}" for i in range(1000)]
    texts = [
        *rare_errors,
        " ".join(words),
        " ".join(["a", "few", "others", *words[3:]]),
    ]
    rows = [
        {
            "event_message_id": i,
            "operation_id": i,
            "event_name": "OnError",
            "message": text,
        }
        for i, text in enumerate(texts)
    ]
    unrelated_df = spark.range(100, 60_100).selectExpr(
        "id AS event_message_id",
        "id AS operation_id",
        "'OnError' AS event_name",
        "concat(if(id % 2 = 0, 'Timeout while waiting for lock ', 'Disk is full on volume '), id) AS message",
    )
    clustered_df = cluster_errors(
        make_dataframe(spark, "event_messages", rows).unionByName(
            unrelated_df, allowMissingColumns=True
        )
    )
    sizes_df = clustered_df.select("cluster_id", "cluster_size").distinct()
    assert_same_rows(sizes_df, [(0, 20), (20, 2), (100, 30_000), (101, 30_000)])


def test_every_error_is_assigned_to_exactly_one_cluster(spark, data_dir):
    clustered_df = jobs.cluster_error_messages(spark, data_dir).where(
        "cluster_id IS NOT NULL"
    )
    error_ids = run_sql(
        "SELECT event_message_id FROM event_messages WHERE event_name = 'OnError'",
        data_dir,
    )[1]
    assert_same_rows(clustered_df.select("event_message_id"), error_ids)
