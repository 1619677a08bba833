"""Task-level metrics: durations, bottlenecks and the downstream impact of failures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoplake.functions.clock import seconds_between, utc_day
from hoplake.monitoring.states import (
    FAILED,
    in_state,
    has_valid_duration,
    valid_duration_seconds,
)
from hoplake.operators.graphs import longest_path_weights, shortest_path_lengths
from hoplake.operators.ordered import rank_and_total

_MICROS_PER_SECOND = 1_000_000
_NODE_COLUMN_MAPPING = {"dag_run_id": "instance", "dag_id": "graph", "task_id": "node"}


def find_bottlenecks(task_instances: DataFrame) -> DataFrame:
    """Return each task's failures, retries, mean duration, and share and rank of DAG runtime."""
    task_stats = task_instances.groupBy("dag_id", "task_id").agg(
        F.count("*").alias("instances"),
        F.count_if(in_state(FAILED)).alias("failures"),
        F.count_if(F.col("try_number") > 1).alias("retried"),
        F.count_if(has_valid_duration()).alias("timed"),
        F.sum(valid_duration_seconds()).alias("seconds"),
    )
    seconds = F.col("seconds").cast("double")
    return rank_and_total(task_stats, ["dag_id"], "seconds").select(
        "dag_id",
        "task_id",
        "instances",
        "failures",
        "retried",
        F.try_divide(seconds, "timed").alias("mean_seconds"),
        F.try_divide(seconds, F.col("total").cast("double")).alias("time_share"),
        F.when(seconds.isNotNull(), F.col("rank").cast("int")).alias("time_rank"),
    )


def duration_quantiles(task_instances: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Return approximate p50, p95 and p99 durations per task ID and day.

    The relative rank error is at most 1 / `accuracy`.
    """
    percentiles = (50, 95, 99)
    quantiles = F.percentile_approx(
        valid_duration_seconds().cast("double"),
        [p / 100 for p in percentiles],
        accuracy,
    )
    return (
        task_instances.filter(has_valid_duration())
        .groupBy("task_id", utc_day("start_date").alias("start_day"))
        .agg(F.count("*").alias("instances"), quantiles.alias("quantiles"))
        .withColumns(
            {f"p{p}_seconds": F.col("quantiles")[i] for i, p in enumerate(percentiles)}
        )
        .drop("quantiles")
    )


def find_tasks_to_restart(task_instances: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each run's failed and downstream tasks, with the minimum `hops` from a failure."""
    failed = (
        task_instances.filter(in_state(FAILED))
        .select(*_NODE_COLUMN_MAPPING)
        .withColumnsRenamed(_NODE_COLUMN_MAPPING)
    )
    return shortest_path_lengths(failed, _to_graph_edges(edges)).toDF(
        *_NODE_COLUMN_MAPPING, "hops"
    )


def compute_critical_paths(task_instances: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the total task duration and the critical path duration of each run.

    Tasks without a valid duration count as zero. `critical_seconds` is null if there is a cycle.
    """
    seconds = F.greatest(seconds_between("start_date", "end_date"), F.lit(0))
    nodes = task_instances.select(
        *_NODE_COLUMN_MAPPING,
        (seconds * _MICROS_PER_SECOND).cast("long").alias("weight"),
    )
    return longest_path_weights(
        nodes.withColumnsRenamed(_NODE_COLUMN_MAPPING), _to_graph_edges(edges)
    ).select(
        F.col("instance").alias("dag_run_id"),
        F.col("graph").alias("dag_id"),
        F.col("nodes").alias("tasks"),
        (F.col("total") / _MICROS_PER_SECOND).alias("work_seconds"),
        (F.col("heaviest") / _MICROS_PER_SECOND).alias("critical_seconds"),
    )


def _to_graph_edges(edges: DataFrame) -> DataFrame:
    return edges.select("dag_id", "task_id", "downstream_task_id").toDF(
        "graph", "source", "target"
    )
