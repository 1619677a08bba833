"""Run and task states. Matching is exact, so "FAILED" and null do not count as failures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoplake.functions.clock import seconds_between

QUEUED = "queued"
RUNNING = "running"
SUCCESS = "success"
FAILED = "failed"

PENDING = (QUEUED, RUNNING)
FINISHED = (SUCCESS, FAILED)


def in_state(*states: str) -> Column:
    return F.col("state").isin(*states)


def runs_in_state(runs: DataFrame, *states: str) -> DataFrame:
    return runs.filter(in_state(*states))


def has_valid_duration() -> Column:
    """Check that the run or task succeeded and has non-null dates with `end_date` >= `start_date`.

    Only these rows count toward duration metrics.
    """
    return in_state(SUCCESS) & (F.col("end_date") >= F.col("start_date"))


def valid_duration_seconds() -> Column:
    """Return the exact duration in seconds if `has_valid_duration` holds, otherwise null."""
    return F.when(has_valid_duration(), seconds_between("start_date", "end_date"))


def outcome_counts() -> list[Column]:
    """Return aggregate expressions for the `fail` and `success` counts."""
    return [
        F.count_if(in_state(FAILED)).alias("fail"),
        F.count_if(in_state(SUCCESS)).alias("success"),
    ]
