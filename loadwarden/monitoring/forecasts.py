"""Predict a run's failure probability and duration at its start time.

Both models are trained on runs that ended before a cutoff and score runs that started at or after it.
To avoid data leakage, each prediction uses only information available when the run started.
"""

import math
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    dayofweek,
    exp,
    greatest,
    hour,
    lit,
    log,
    median,
    posexplode,
    rint,
    try_divide,
    when,
    zeroifnull,
)

from loadwarden.functions.logs import Status, has_status, package, succeeded
from loadwarden.functions.times import (
    MICROS_PER_SECOND,
    epoch_micros,
    micros_between,
    timestamp_ntz_literal,
)
from loadwarden.operators.joins import lookup
from loadwarden.operators.ordered import LastNonNull, RunningTotal, with_preceding
from loadwarden.scratch import materialize

# Smoothing priors: a group's own rate or effect gets 50% weight at this many runs.
# Smaller groups shrink further toward the global estimate.
PACKAGE_PRIOR_RUNS = 8
FAILURE_PRIOR_RUNS = 100
DURATION_PRIOR_RUNS = 10

# Fallback prediction when no history is available.
DEFAULT_DURATION_SECONDS = 60.0

_RUN_COLUMNS = ("execution_id", "server_name", "start_time", "end_time")


def failure_risk(executions: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the ``failed`` label and ``failure_probability`` for runs started at or after ``cutoff``.

    Only runs that succeeded, failed or ended unexpectedly are included. The model is a logistic regression
    on the package's historical failure rate, its previous outcome, and the failure rates by server and
    hour of day.
    """
    labeled_runs = executions.filter(
        has_status(Status.FAILED, Status.ENDED_UNEXPECTEDLY, Status.SUCCEEDED)
        & col("start_time").isNotNull()
    ).select(
        *_RUN_COLUMNS,
        package(),
        hour("start_time").alias("hour"),
        (~succeeded()).alias("failed"),
    )
    runs = materialize(
        _with_history_features(labeled_runs, col("failed").cast("int")).drop("package")
    )
    is_training = (col("start_time") < timestamp_ntz_literal(cutoff)) & (
        col("end_time") < timestamp_ntz_literal(cutoff)
    )
    failure_count, run_count = (
        runs.filter(is_training).agg(count_if("failed"), count("*")).first()
    )
    base_rate = (failure_count + 1) / (run_count + 2)
    base_log_odds = math.log(base_rate / (1 - base_rate))

    def compute_log_odds_ratio(
        group_failures: Column, group_runs: Column, prior_runs: int
    ) -> Column:
        odds = (group_failures + prior_runs * base_rate) / (
            group_runs - group_failures + prior_runs * (1 - base_rate)
        )
        return log(odds) - base_log_odds

    features = [
        compute_log_odds_ratio(
            col("earlier_total"), col("earlier_runs"), PACKAGE_PRIOR_RUNS
        ),
        zeroifnull(col("previous_outcome") - base_rate),
    ]
    enriched_runs = runs
    for group_col in ("server_name", "hour"):
        log_odds_ratio = compute_log_odds_ratio(
            count_if("failed"), count("*"), FAILURE_PRIOR_RUNS
        )
        group_ratios = (
            runs.filter(is_training)
            .groupBy(group_col)
            .agg(log_odds_ratio.alias(f"{group_col}_odds"))
        )
        enriched_runs = lookup(enriched_runs, materialize(group_ratios), group_col)
        features.append(zeroifnull(f"{group_col}_odds"))

    has_both_classes = 0 < failure_count < run_count
    log_odds = (
        _fit_log_odds(enriched_runs.filter(is_training), features)
        if has_both_classes
        else lit(base_log_odds)
    )
    return enriched_runs.filter(
        col("start_time") >= timestamp_ntz_literal(cutoff)
    ).select(
        "execution_id",
        "failed",
        (1 / (1 + exp(-log_odds))).alias("failure_probability"),
    )


def _with_history_features(runs: DataFrame, outcome: Column) -> DataFrame:
    """Add the count, sum and last value of the package's integer outcomes known before each run started."""
    # Prevent target leakage when a run's logged end time precedes its start time.
    known_at = when(col("end_time").isNotNull(), greatest("start_time", "end_time"))
    events = runs.select(
        "*", posexplode(array("start_time", known_at)).alias("is_outcome", "at")
    )
    known_outcome = when(col("is_outcome") == 1, outcome)
    timeline = with_preceding(
        events.filter(col("at").isNotNull()),
        ["package"],
        [epoch_micros("at"), "is_outcome", "execution_id"],
        earlier_runs=RunningTotal(col("is_outcome")),
        earlier_total=RunningTotal(known_outcome),
        previous_outcome=LastNonNull(known_outcome),
    )
    return timeline.filter(col("is_outcome") == 0).drop("at", "is_outcome")


def _fit_log_odds(training_runs: DataFrame, features: list[Column]) -> Column:
    """Fit a logistic regression and return its log-odds as a column expression.

    Coefficients are rounded to suppress floating-point noise from the summation order across tasks.
    """
    examples = training_runs.select(
        array_to_vector(array(*features)).alias("features"),
        col("failed").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.01, maxIter=50).fit(examples)
    terms = (
        round(float(weight), 4) * feature
        for weight, feature in zip(model.coefficients, features)
    )
    return sum(terms, lit(round(model.intercept, 4)))


def expected_durations(executions: DataFrame, cutoff: datetime) -> DataFrame:
    """Return ``actual_s`` and ``predicted_s`` for each successful run started at or after ``cutoff``.

    Log duration is modeled as a package baseline plus server and weekday effects, all estimated with
    medians for robustness to outliers such as hung runs. A package unseen in training uses the global
    baseline until it has finished runs of its own, then uses their mean.
    """
    runs = executions.filter(
        succeeded() & (col("start_time") < col("end_time"))
    ).select(
        *_RUN_COLUMNS,
        package(),
        dayofweek("start_time").alias("weekday"),
        (micros_between("start_time", "end_time") / MICROS_PER_SECOND).alias(
            "actual_s"
        ),
    )
    training_runs = runs.filter(col("end_time") < timestamp_ntz_literal(cutoff))
    scoring_runs = runs.filter(col("start_time") >= timestamp_ntz_literal(cutoff))

    log_duration = log("actual_s")
    initial_baselines = training_runs.groupBy("package").agg(
        _approx_median(log_duration).alias("rough_level")
    )
    training_runs = materialize(lookup(training_runs, initial_baselines, "package"))
    enriched_runs = training_runs
    total_effect = lit(0.0)
    for group_col in ("server_name", "weekday"):
        group_weight = count("*") / (count("*") + DURATION_PRIOR_RUNS)
        effect = (
            group_weight * _approx_median(log_duration - col("rough_level"))
        ).alias(f"{group_col}_effect")
        effects = materialize(training_runs.groupBy(group_col).agg(effect))
        enriched_runs = lookup(enriched_runs, effects, group_col)
        scoring_runs = lookup(scoring_runs, effects, group_col)
        total_effect += zeroifnull(f"{group_col}_effect")

    baseline = _approx_median(log_duration - total_effect).alias("level")
    runs_with_baseline = lookup(
        scoring_runs, enriched_runs.groupBy("package").agg(baseline), "package"
    )
    scoring_runs = _with_history_features(
        materialize(runs_with_baseline), _to_hundredths(log_duration - total_effect)
    )
    resolved_baseline = coalesce(
        "level",
        try_divide("earlier_total", "earlier_runs") / 100,
        enriched_runs.agg(baseline).scalar(),
        lit(math.log(DEFAULT_DURATION_SECONDS)),
    )
    return scoring_runs.select(
        "execution_id",
        "actual_s",
        exp(resolved_baseline + total_effect).alias("predicted_s"),
    )


def _to_hundredths(log_value: Column) -> Column:
    return rint(log_value * 100).cast("int")


def _approx_median(log_value: Column) -> Column:
    """Return the median of log values, accurate to half a percent on the original scale.

    Spark keeps one counter per distinct value, so rounding bounds a group's state to a few thousand
    counters. Unlike a quantile sketch, the result does not depend on how the rows are partitioned.
    """
    return median(_to_hundredths(log_value)) / 100
