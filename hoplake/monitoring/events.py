"""Analyze the scheduler's state change events. `events` must be deduplicated by `event_id`."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoplake.functions.clock import time_bucket_index
from hoplake.monitoring.states import FINISHED, RUNNING, in_state
from hoplake.operators.joins import skew_join
from hoplake.operators.ordered import next_value

RUN_DEADLINE = timedelta(hours=1)
INCIDENT_GAP = timedelta(hours=6)
OPEN = "open"
OVERDUE = "overdue"


def match_run_completions(
    events: DataFrame, now: Column, deadline: timedelta = RUN_DEADLINE
) -> DataFrame:
    """Match each start event to the run's next end event within `deadline`.

    `outcome` is the end event's state. An unmatched start is 'overdue' once `now` is past the
    deadline, and 'open' until then.
    """
    is_end = in_state(*FINISHED)
    boundary_events = events.filter(is_end | in_state(RUNNING)).select(
        "event_id",
        "dag_run_id",
        "event_time",
        is_end.alias("is_end"),
        F.when(is_end, F.struct("event_time", "state")).alias("end"),
    )
    # Starts sort before ends on ties, so an end event with the same timestamp still matches.
    matched = next_value(
        boundary_events, ["dag_run_id"], ["event_time", "is_end", "event_id"], "end"
    )
    due_at = F.col("event_time") + deadline
    end_event = F.when(F.col("end.event_time") <= due_at, F.col("end"))
    return matched.filter(~F.col("is_end")).select(
        "event_id",
        "dag_run_id",
        F.col("event_time").alias("started_at"),
        end_event["event_time"].alias("ended_at"),
        F.coalesce(
            end_event["state"], F.when(now > due_at, OVERDUE).otherwise(OPEN)
        ).alias("outcome"),
    )


def incidents(failures: DataFrame, gap: timedelta = INCIDENT_GAP) -> DataFrame:
    """Sessionize each workflow's failure events into incidents, splitting on gaps over `gap`.

    Failures in the same time bucket of width `gap` always belong to the same incident, so the
    window processes one row per workflow and bucket, regardless of how often a workflow fails.
    """
    failures = failures.withColumn("slot", time_bucket_index("event_time", gap))
    window = Window.partitionBy("dag_id").orderBy("slot")
    continues_incident = F.col("first") <= F.lag("last").over(window) + gap
    buckets = (
        failures.groupBy("dag_id", "slot")
        .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
        .withColumn("opens", F.when(continues_incident, None).otherwise(F.col("first")))
        .select("dag_id", "slot", F.max("opens").over(window).alias("first_failure"))
    )
    return (
        skew_join(failures, buckets, ["dag_id", "slot"])
        .groupBy("dag_id", "first_failure")
        .agg(
            F.max("event_time").alias("last_failure"),
            F.count("*").alias("failures"),
            F.count_distinct("dag_run_id").alias("runs"),
        )
    )
