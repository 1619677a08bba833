"""Predict a run's failure probability from earlier runs.

The model is a logistic regression on the workflow's long-run failure rate, its latest outcome and
the day's failure rate so far across all workflows. History is aggregated by hour, and a run's
features use only earlier hours. This prevents target leakage and bounds each window by the number
of hours, regardless of how many runs a workflow has.
"""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hoplake.functions.clock import timestamp_ntz_literal, time_bucket_index
from hoplake.functions.logic import any_null
from hoplake.monitoring.states import FAILED, FINISHED, in_state, outcome_counts
from hoplake.operators.joins import skew_join

# Pseudo-counts that smooth rates toward a prior of one failure in ten runs.
_PRIOR_FAILURES, _PRIOR_SUCCESSES = 1.0, 9.0


def build_run_features(runs: DataFrame) -> DataFrame:
    """Return `id`, `dag_id`, `execution_date`, `failed` and `features` for each run.

    Runs with a null `dag_id` or `execution_date` are dropped.
    """
    runs = runs.filter(~any_null(["dag_id", "execution_date"])).withColumn(
        "hour", time_bucket_index("execution_date", timedelta(hours=1))
    )
    hourly_counts = runs.groupBy("dag_id", "hour").agg(*outcome_counts())

    def preceding_hours_window(*keys: Column | str) -> WindowSpec:
        return (
            Window.partitionBy(*keys)
            .orderBy("hour")
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    def failure_log_odds(window: WindowSpec) -> Column:
        failures = F.zeroifnull(F.sum("fail").over(window)) + _PRIOR_FAILURES
        return F.log(
            failures / (F.zeroifnull(F.sum("success").over(window)) + _PRIOR_SUCCESSES)
        )

    failure_rate = F.try_divide("fail", F.col("fail") + F.col("success"))
    workflow_features = hourly_counts.select(
        "dag_id",
        "hour",
        failure_log_odds(preceding_hours_window("dag_id")).alias("long_run"),
        F.zeroifnull(
            F.last(failure_rate, True).over(preceding_hours_window("dag_id"))
        ).alias("latest"),
    )
    global_features = (
        hourly_counts.groupBy("hour")
        .agg(F.sum("fail").alias("fail"), F.sum("success").alias("success"))
        .select(
            "hour",
            failure_log_odds(preceding_hours_window(F.floor(F.col("hour") / 24))).alias(
                "today"
            ),
        )
    )
    history_features = skew_join(workflow_features, global_features, ["hour"])
    is_manual = F.col("run_type").eqNullSafe("manual").cast("double")
    return skew_join(runs, history_features, ["dag_id", "hour"]).select(
        "id",
        "dag_id",
        "execution_date",
        F.when(in_state(*FINISHED), in_state(FAILED)).alias("failed"),
        F.array("long_run", "latest", "today", is_manual).alias("features"),
    )


def train(features: DataFrame, before: datetime, model_path: str) -> None:
    """Fit a model on finished runs dated earlier than `before` and save it to a new path."""
    finished_runs = features.filter(
        F.isnotnull("failed")
        & (F.col("execution_date") < timestamp_ntz_literal(before))
    )
    examples = finished_runs.groupBy("features", "failed").agg(
        F.count("*").cast("double").alias("runs")
    )
    # Add one low-weight example per class so the fit is defined even if a class is missing.
    pseudo_examples = features.sparkSession.range(2, numPartitions=1).select(
        F.array_repeat(F.lit(0.0), 4), F.col("id") == 1, F.lit(0.01)
    )
    examples = examples.union(pseudo_examples).select(
        array_to_vector(F.col("features")).alias("vector"),
        F.col("failed").cast("double").alias("label"),
        "runs",
    )
    estimator = LogisticRegression(
        featuresCol="vector", weightCol="runs", regParam=1e-3, tol=1e-4
    )
    estimator.fit(examples).save(model_path)


def score(features: DataFrame, since: datetime, model_path: str) -> DataFrame:
    """Return the saved model's `risk` and the actual outcome of each run dated `since` or later."""
    runs_to_score = features.filter(
        F.col("execution_date") >= timestamp_ntz_literal(since)
    )
    vectors = runs_to_score.withColumn("vector", array_to_vector(F.col("features")))
    predictions = LogisticRegressionModel.load(model_path).transform(vectors)
    risk = vector_to_array(F.col("probability"))[1]
    return predictions.select("id", "dag_id", "failed", risk.alias("risk"))
