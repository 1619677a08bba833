"""Queries that replay input tables through the streaming jobs, each in its own temporary lake."""

from pyspark.sql import DataFrame, SparkSession

from hoplake.plans.lake import Lake
from hoplake.sources.tables import load_repartitioned
from hoplake.streaming import layers, runs
from hoplake.streaming.job import StreamJob
from hoplake.streaming.replay import replay


def _run_replay(
    job_cls: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    df = load_repartitioned(spark, data_dir, job_cls.feed)
    return replay(job_cls, Lake.temporary(spark), df).result()


def stream_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze pages into silver, quarantining invalid records."""
    return _run_replay(layers.BronzeToSilver, spark, data_dir)


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert listings from the change feed, handling duplicates, late updates and deletes."""
    return _run_replay(layers.SilverUpsert, spark, data_dir)


def stream_gold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate valid streamed records into the gold counts."""
    return _run_replay(layers.GoldCounts, spark, data_dir)


def stream_validation_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the update stream, counting total, invalid and late updates per hour."""
    return _run_replay(layers.ValidationWindows, spark, data_dir)


def stream_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the status panel from the stream of run state changes."""
    return _run_replay(runs.LatestStatus, spark, data_dir)


def stream_outcome_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures and successes over a one-hour sliding window for the trend panel."""
    return _run_replay(runs.OutcomeWindows, spark, data_dir)


def stream_run_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each run's start and end events, and flag runs that did not end within an hour."""
    return _run_replay(runs.RunCompletion, spark, data_dir)


def stream_failure_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each workflow's failures into incidents as they stream in."""
    return _run_replay(runs.FailureIncidents, spark, data_dir)
