"""Monitoring reports built from the tables in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hoplake.monitoring import health, tasks, timing
from hoplake.monitoring.states import FAILED, runs_in_state
from hoplake.operators.grouping import max_per_key
from hoplake.plans.lake import Lake
from hoplake.sources.scratch import materialize
from hoplake.sources.tables import load

# The dashboard's default reporting period, in UTC.
PERIOD_START = datetime(2025, 2, 5, 8, 4, 20, 290_000)
PERIOD_END = datetime(2025, 2, 13, 8, 4, 20, 290_000)


def max_time_per_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workflow's latest execution date."""
    latest = max_per_key(load(spark, data_dir, "dag_run"), ["dag_id"], "execution_date")
    return latest.withColumnRenamed("execution_date", "exec_date")


def dag_health_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per workflow to identify failing, stuck, never-run and uncatalogued ones."""
    return health.summarize_health(
        load(spark, data_dir, "dag"), load(spark, data_dir, "dag_run")
    )


def owner_failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failures per owning team."""
    return health.failures_by_owner(
        load(spark, data_dir, "dag"), load(spark, data_dir, "dag_run")
    )


def failure_rate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily failure rates and flag those above twice the rate of the preceding week."""
    return health.flag_anomalous_days(load(spark, data_dir, "dag_run"))


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workflow's streaks of consecutive failed runs and their time to recovery."""
    return health.find_failure_streaks(load(spark, data_dir, "dag_run"))


def missed_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the days to backfill: those on which an active daily workflow has no successful run."""
    return health.find_missed_days(
        load(spark, data_dir, "dag"), load(spark, data_dir, "dag_run")
    )


def run_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute typical and worst-case run durations and queue times per workflow."""
    return timing.duration_percentiles(load(spark, data_dir, "dag_run"))


def stuck_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find queued or running runs that have far exceeded their workflow's typical duration."""
    return timing.find_stuck_runs(load(spark, data_dir, "dag_run"))


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that overlapped their workflow's next run, with both writing to the same tables."""
    return timing.find_overlapping_runs(load(spark, data_dir, "dag_run"))


def run_concurrency_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent runs per hour, to identify scheduling contention."""
    return timing.concurrency_peaks(load(spark, data_dir, "dag_run"))


def task_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which tasks in each workflow account for its runtime, failures and retries."""
    return tasks.find_bottlenecks(load(spark, data_dir, "task_instance"))


def approx_task_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median and tail durations per task and day, across all workflows."""
    return tasks.duration_quantiles(load(spark, data_dir, "task_instance"))


def failed_run_restart_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tasks that a restart must execute for each run with a failed task."""
    task_instances = load(spark, data_dir, "task_instance")
    return tasks.find_tasks_to_restart(
        task_instances, load(spark, data_dir, "task_edges")
    )


def run_critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's critical path of dependent tasks, which more workers cannot shorten."""
    task_instances = load(spark, data_dir, "task_instance")
    return tasks.compute_critical_paths(
        task_instances, load(spark, data_dir, "task_edges")
    )
