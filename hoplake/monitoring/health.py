"""Workflow health metrics: run status, failures by owner, anomalies, streaks and missed days."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoplake.functions.clock import seconds_between, utc_day
from hoplake.functions.logic import any_null
from hoplake.monitoring.states import (
    FAILED,
    FINISHED,
    PENDING,
    SUCCESS,
    in_state,
    runs_in_state,
)
from hoplake.operators.ordered import next_value


def summarize_health(catalog: DataFrame, runs: DataFrame) -> DataFrame:
    """Summarize each workflow in either table to show failing, stuck, idle or uncatalogued ones."""

    def execution_date_if(*states: str) -> Column:
        return F.when(in_state(*states), F.col("execution_date"))

    run_stats = (
        runs.filter(F.isnotnull("dag_id"))
        .groupBy("dag_id")
        .agg(
            F.count("*").alias("runs"),
            F.count_if(in_state(SUCCESS)).alias("succeeded"),
            F.count_if(in_state(FAILED)).alias("failed"),
            F.count_if(in_state(*PENDING)).alias("pending"),
            F.max("execution_date").alias("last_execution_date"),
            F.max(execution_date_if(SUCCESS)).alias("last_success_date"),
            F.min(execution_date_if(*PENDING)).alias("oldest_pending_date"),
        )
    )
    catalog_entries = catalog.select(
        "dag_id", F.lit(True).alias("in_catalog"), "is_active", "owners"
    )
    defaults = {
        "in_catalog": False,
        "runs": 0,
        "succeeded": 0,
        "failed": 0,
        "pending": 0,
    }
    return catalog_entries.join(run_stats, "dag_id", "full").fillna(defaults)


def failures_by_owner(catalog: DataFrame, runs: DataFrame) -> DataFrame:
    """Count finished and failed runs per owning team. A shared workflow counts fully for each team.

    Workflows with no team are grouped under a null owner.
    """
    owners = F.array_distinct(F.array_remove(F.split(F.trim("owners"), " *+, *+"), ""))
    return (
        catalog.join(
            _count_finished_and_failed(runs, F.col("dag_id")), "dag_id", "left"
        )
        .withColumn("owner", F.explode_outer(owners))
        .groupBy("owner")
        .agg(
            F.count("*").alias("workflows"),
            F.zeroifnull(F.sum("finished")).alias("finished"),
            F.zeroifnull(F.sum("failed")).alias("failed"),
        )
        .withColumn("fail_rate", F.try_divide("failed", "finished"))
    )


def flag_anomalous_days(
    runs: DataFrame, baseline_days: int = 7, factor: float = 2
) -> DataFrame:
    """Compute daily failure rates and flag those above `factor` times the trailing baseline."""
    dated_runs = runs.filter(F.isnotnull("execution_date"))
    daily_counts = _count_finished_and_failed(
        dated_runs, utc_day("execution_date").alias("day")
    )

    # Each day contributes to its own totals and to the baselines of the following days.
    def sum_counts(col_name: str, current_day: bool) -> Column:
        return F.sum(F.when((F.col("age") == 0) == current_day, F.col(col_name)))

    is_anomaly = F.col("fail_rate") > factor * F.col("baseline_rate")
    return (
        daily_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(baseline_days)))
        )
        .groupBy(F.date_add("day", "age").alias("run_day"))
        .agg(
            sum_counts("finished", True).alias("finished"),
            sum_counts("failed", True).alias("failed"),
            (sum_counts("failed", True) / sum_counts("finished", True)).alias(
                "fail_rate"
            ),
            (sum_counts("failed", False) / sum_counts("finished", False)).alias(
                "baseline_rate"
            ),
        )
        .filter(F.isnotnull("finished"))
        .withColumn("is_anomaly", F.coalesce(is_anomaly, F.lit(False)))
    )


def find_failure_streaks(runs: DataFrame) -> DataFrame:
    """Find each workflow's streaks of consecutive failed runs and the success that ended each one.

    Unfinished runs neither extend nor break a streak. Failures are grouped into streaks by their
    next successful run.
    """
    order_cols = ["execution_date", "id"]
    sort_key = F.struct(*order_cols)
    finished_runs = (
        runs_in_state(runs, *FINISHED)
        .filter(~any_null(["dag_id", "execution_date"]))
        .select(
            "dag_id",
            *order_cols,
            "state",
            F.when(in_state(SUCCESS), sort_key).alias("recovery")
        )
    )
    failures = runs_in_state(
        next_value(finished_runs, ["dag_id"], order_cols, "recovery"), FAILED
    )
    return (
        failures.groupBy("dag_id", "recovery")
        .agg(
            F.min(sort_key).alias("first"),
            F.count("*").alias("failures"),
            F.max("execution_date").alias("last_failed"),
        )
        .select(
            F.col("first.id").alias("first_run_id"),
            "dag_id",
            "failures",
            F.col("first.execution_date").alias("first_failed"),
            "last_failed",
            F.col("recovery.execution_date").alias("recovered_at"),
        )
        .withColumn(
            "recovery_seconds",
            seconds_between("first_failed", "recovered_at").cast("double"),
        )
    )


def find_missed_days(catalog: DataFrame, runs: DataFrame) -> DataFrame:
    """Find the days on which an active, unpaused daily workflow has no successful run.

    Each workflow is checked from the day of its first run. The latest day across all runs is
    excluded because it is still in progress.
    """
    daily_workflows = catalog.filter(
        (F.col("schedule_interval") == "@daily")
        & F.col("is_active")
        & ~F.col("is_paused").eqNullSafe(True)
    )
    dated_runs = runs.withColumn("run_day", utc_day("execution_date")).filter(
        F.isnotnull("run_day")
    )
    daily_counts = dated_runs.groupBy("dag_id", F.col("run_day").alias("day")).agg(
        F.count("*").alias("runs"),
        F.count_if(in_state(FAILED)).alias("failed"),
        F.count_if(in_state(SUCCESS)).alias("succeeded"),
    )

    # Fill date gaps: each day with runs also generates rows for the following days without runs.
    next_day = F.lead("day").over(Window.partitionBy("dag_id").orderBy("day"))
    latest_day = dated_runs.select(F.max("run_day")).scalar()

    def zero_fill_gaps(col_name: str) -> Column:
        return (
            F.when(F.col("run_day") == F.col("day"), F.col(col_name))
            .otherwise(0)
            .alias(col_name)
        )

    return (
        daily_counts.join(daily_workflows, "dag_id", "left_semi")
        .withColumn("until", F.coalesce(next_day, latest_day))
        .withColumn("run_day", F.explode(F.sequence("day", "until")))
        .filter(
            (F.col("run_day") < F.col("until")) & (zero_fill_gaps("succeeded") == 0)
        )
        .select("dag_id", "run_day", zero_fill_gaps("runs"), zero_fill_gaps("failed"))
    )


def _count_finished_and_failed(runs: DataFrame, group_key: Column) -> DataFrame:
    return (
        runs_in_state(runs, *FINISHED)
        .groupBy(group_key)
        .agg(
            F.count("*").alias("finished"), F.count_if(in_state(FAILED)).alias("failed")
        )
    )
