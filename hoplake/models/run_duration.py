"""Forecast run duration as a per-workflow baseline scaled by a weekday effect.

Durations are long-tailed, so the model is fitted to medians on a log scale. It is stored as a
table of expected seconds per workflow and weekday. Rows with a null `dag_id` are the fallback for
workflows not seen in training.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoplake.functions.clock import timestamp_ntz_literal
from hoplake.functions.logic import any_null
from hoplake.monitoring.states import valid_duration_seconds
from hoplake.operators.joins import skew_join
from hoplake.schemas import DOUBLE, INT, STRING, build_schema
from hoplake.sources.scratch import materialize, scratch_scope

MODEL_SCHEMA = build_schema(dag_id=STRING, weekday=INT, seconds=DOUBLE)
_WEEKDAYS = range(7)


@scratch_scope()
def train(runs: DataFrame, before: datetime, model_path: str) -> None:
    """Fit a model on successful runs dated earlier than `before` and save it to a new path."""
    duration_stats = materialize(
        _prepare_runs(runs)
        .filter(
            F.isnotnull("actual_seconds")
            & (F.col("execution_date") < timestamp_ntz_literal(before))
        )
        .groupBy("dag_id", "weekday")
        .agg(
            F.log1p(F.percentile_approx("actual_seconds", 0.5, 1000)).alias("typical"),
            F.count("*").alias("runs"),
        )
    )

    def fit_baselines(effect: Column) -> DataFrame:
        return duration_stats.groupBy("dag_id").agg(
            _run_weighted_mean(F.col("typical") - effect).alias("level")
        )

    # Estimate weekday effects within each workflow, because not every workflow runs every day.
    stats_with_baseline = duration_stats.join(fit_baselines(F.lit(0)), "dag_id")
    weekday_stats = stats_with_baseline.groupBy("weekday").agg(
        _run_weighted_mean(F.col("typical") - F.col("level")).alias("effect"),
        F.percentile_approx("typical", 0.5).alias("typical"),
    )
    weekday_stats = {row.weekday: row for row in weekday_stats.collect()}
    weekday_effects = F.lit(
        [
            weekday_stats[day].effect if day in weekday_stats else 0.0
            for day in _WEEKDAYS
        ]
    )
    default_baseline = sum(
        row.typical - row.effect for row in weekday_stats.values()
    ) / max(len(weekday_stats), 1)

    fallback = runs.sparkSession.range(1, numPartitions=1).select(
        F.lit(None), F.lit(default_baseline)
    )
    seconds = F.greatest(F.expm1(F.col("level") + F.col("effect")), F.lit(0.0))
    (
        fit_baselines(F.get(weekday_effects, "weekday"))
        .union(fallback)
        .select("*", F.posexplode(weekday_effects).alias("weekday", "effect"))
        .select("dag_id", "weekday", seconds.alias("seconds"))
        .write.parquet(model_path)
    )


def score(runs: DataFrame, since: datetime, model_path: str) -> DataFrame:
    """Return the saved model's `predicted_seconds` for each run dated `since` or later."""
    model = runs.sparkSession.read.schema(MODEL_SCHEMA).parquet(model_path)
    # The fallback has only one row per weekday, so it is safe to broadcast.
    fallback = model.filter(F.isnull("dag_id")).select(
        "weekday", F.col("seconds").alias("usual")
    )
    runs_to_score = _prepare_runs(runs).filter(
        F.col("execution_date") >= timestamp_ntz_literal(since)
    )
    return (
        skew_join(runs_to_score, model, ["dag_id", "weekday"], "left")
        .join(F.broadcast(fallback), "weekday")
        .select(
            "id",
            "dag_id",
            "actual_seconds",
            F.coalesce("seconds", "usual").alias("predicted_seconds"),
        )
    )


def _prepare_runs(runs: DataFrame) -> DataFrame:
    return runs.filter(~any_null(["dag_id", "execution_date"])).withColumns(
        {
            "weekday": F.weekday("execution_date"),
            "actual_seconds": valid_duration_seconds().cast("double"),
        }
    )


def _run_weighted_mean(value: Column) -> Column:
    """Return the mean of `value`, weighted by each row's run count."""
    return F.sum(value * F.col("runs")) / F.sum("runs")
