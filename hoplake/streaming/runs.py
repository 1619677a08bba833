"""Streaming jobs that update the dashboard tables from the scheduler's state change events."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoplake.functions.clock import timestamp_ntz_literal, time_bucket_index
from hoplake.monitoring.dashboard import latest_runs
from hoplake.monitoring.events import (
    INCIDENT_GAP,
    OPEN,
    OVERDUE,
    RUN_DEADLINE,
    match_run_completions,
    incidents,
)
from hoplake.monitoring.run_table import EVENT_ORDER
from hoplake.monitoring.states import (
    FAILED,
    FINISHED,
    RUNNING,
    in_state,
    outcome_counts,
)
from hoplake.operators.joins import skew_join
from hoplake.schemas import LONG, STRING, TIMESTAMP_NTZ, build_schema
from hoplake.sources import filesystem
from hoplake.sources.scratch import materialize
from hoplake.streaming.job import StreamJob, add_batch_counts, deduplicate_stream

_RUN_SCHEMA = build_schema(
    dag_run_id=LONG,
    dag_id=STRING,
    execution_date=TIMESTAMP_NTZ,
    state=STRING,
    event_time=TIMESTAMP_NTZ,
)


class LatestStatus(StreamJob):
    """Maintains each workflow's latest runs, using the most recent event for each run."""

    name = "latest_status"
    feed = "run_events"

    def declare_tables(self) -> None:
        self.runs = self.own_log("streamed_runs", _RUN_SCHEMA, "dag_run_id")
        self.status = self.own_log("latest_status", _RUN_SCHEMA, "dag_run_id")

    def transform(self, df: DataFrame) -> DataFrame:
        latest_event = F.max_by(F.struct(*_RUN_SCHEMA.names), F.struct(*EVENT_ORDER))
        return (
            df.groupBy("dag_run_id")
            .agg(latest_event.alias("newest"))
            .select("newest.*")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.runs.append(batch_id, batch_df)

        previous_latest = self.status.before(batch_id).read()
        candidates = previous_latest.join(batch_df, "dag_run_id", "left_anti").union(
            batch_df
        )
        # Correcting a latest run's workflow or execution date may make an older run the latest
        # again. This is the only case that requires reading the run history.
        join_keys = ["dag_run_id", "dag_id", "execution_date"]
        updated = previous_latest.join(batch_df, "dag_run_id", "left_semi")
        corrected = updated.join(batch_df, join_keys, "left_anti").select("dag_id")
        affected_dag_ids = batch_df.select("dag_id")
        if not corrected.isEmpty():
            run_history = skew_join(
                self.runs.read(), corrected.distinct(), ["dag_id"], "left_semi"
            )
            candidates = candidates.union(run_history).distinct()
            affected_dag_ids = affected_dag_ids.union(corrected)

        old_df, new_df = (
            skew_join(df, affected_dag_ids.distinct(), ["dag_id"], "left_semi")
            for df in (previous_latest, candidates)
        )
        self.status.exchange(batch_id, old_df, latest_runs(new_df))

    def result(self) -> DataFrame:
        return self.status.read()


class OutcomeWindows(StreamJob):
    """Counts failures and successes in one-hour windows that slide every 15 minutes."""

    name = "outcome_windows"
    feed = "run_events"

    def declare_tables(self) -> None:
        schema = build_schema(window_start=TIMESTAMP_NTZ, fail=LONG, success=LONG)
        self.counts = self.own_log("outcome_windows", schema, "window_start")

    def transform(self, df: DataFrame) -> DataFrame:
        end_events = df.filter(in_state(*FINISHED))
        return deduplicate_stream(end_events.select("event_id", "event_time", "state"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        window = F.window("event_time", "1 hour", "15 minutes")
        counts = batch_df.groupBy(window).agg(*outcome_counts())
        add_batch_counts(
            self.counts,
            batch_id,
            counts.withColumn("window_start", F.col("window.start")),
        )

    def result(self) -> DataFrame:
        return self.counts.read()


class RunCompletion(StreamJob):
    """Matches start events to end events, and flags runs that miss the deadline as overdue.

    Each batch re-evaluates the runs it has events for, so a late end event corrects an 'overdue'
    outcome. For all other runs, it only checks start events whose deadline has just passed.
    """

    name = "run_completion"
    feed = "run_events"

    def declare_tables(self) -> None:
        event_schema = build_schema(
            event_id=LONG, dag_run_id=LONG, state=STRING, event_time=TIMESTAMP_NTZ
        )
        outcome_schema = build_schema(
            event_id=LONG,
            dag_run_id=LONG,
            started_at=TIMESTAMP_NTZ,
            ended_at=TIMESTAMP_NTZ,
            outcome=STRING,
        )
        self.events = self.own_log("completion_events", event_schema, "event_id")
        self.outcomes = self.own_log("run_completions", outcome_schema, "event_id")

    def transform(self, df: DataFrame) -> DataFrame:
        return df.select(*self.events.schema.names)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        run_id = F.col("dag_run_id")
        max_time, min_id, max_id = batch_df.agg(
            F.max("event_time"), F.min(run_id), F.max(run_id)
        ).first()
        previous_time, current_time = self._advance_clock(batch_id, max_time)
        run_events = batch_df.filter(in_state(RUNNING, *FINISHED)).distinct()
        self.events.append(batch_id, run_events)

        # Run ids are sequential, so this range predicate lets Parquet skip most older files.
        run_ids = run_events.select(run_id)
        in_range = run_id.between(F.lit(min_id), F.lit(max_id))
        completions = match_run_completions(
            self.events.read(run_ids, in_range), current_time
        )
        start = F.col("started_at")
        newly_due = (start >= previous_time - RUN_DEADLINE) & (
            start < current_time - RUN_DEADLINE
        )
        overdue_candidates = self.outcomes.before(batch_id).read(where=newly_due)
        overdue = (
            skew_join(
                overdue_candidates, run_ids.distinct(), ["dag_run_id"], "left_anti"
            )
            .filter(F.col("outcome") == OPEN)
            .withColumn("outcome", F.lit(OVERDUE))
        )
        self.outcomes.append(batch_id, completions.union(overdue))

    def result(self) -> DataFrame:
        return self.outcomes.read()

    def _advance_clock(
        self, batch_id: int, max_time: datetime | None
    ) -> tuple[Column, Column]:
        """Update the maximum event time and return its values before and after the batch. Writes
        alternate between two files so that a retried batch can still read the previous value.
        """
        spark = self.lake.spark
        clock_dir = f"{self.checkpoint}/clock"
        stored = filesystem.read_text(spark, f"{clock_dir}/{(batch_id - 1) % 2}")
        previous_time = (
            datetime.fromisoformat(stored) if stored else datetime.min + RUN_DEADLINE
        )
        current_time = max(previous_time, max_time or previous_time)
        filesystem.write_text(
            spark, f"{clock_dir}/{batch_id % 2}", current_time.isoformat()
        )
        return timestamp_ntz_literal(previous_time), timestamp_ntz_literal(current_time)


class FailureIncidents(StreamJob):
    """Groups each workflow's failures into incidents, so that one outage raises one alert.

    Each batch regroups only its own failures and those of overlapping or adjacent incidents. A
    late failure can therefore extend an incident or merge two.
    """

    name = "failure_incidents"
    feed = "run_events"

    def declare_tables(self) -> None:
        failure_schema = build_schema(
            event_id=LONG,
            dag_run_id=LONG,
            dag_id=STRING,
            event_time=TIMESTAMP_NTZ,
            slot=LONG,
        )
        incident_schema = build_schema(
            dag_id=STRING,
            first_failure=TIMESTAMP_NTZ,
            last_failure=TIMESTAMP_NTZ,
            failures=LONG,
            runs=LONG,
        )
        self.failures = self.own_log("failure_events", failure_schema, "event_id")
        self.incidents = self.own_log(
            "failure_incidents", incident_schema, "dag_id", "first_failure"
        )

    def transform(self, df: DataFrame) -> DataFrame:
        failures = df.filter(in_state(FAILED) & F.isnotnull("dag_id"))
        time_bucket = time_bucket_index("event_time", INCIDENT_GAP)
        return failures.withColumn("slot", time_bucket).select(
            *self.failures.schema.names
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        def explode_buckets(df: DataFrame, margin: int) -> DataFrame:
            first, last = (
                time_bucket_index(f"{bound}_failure", INCIDENT_GAP)
                for bound in ("first", "last")
            )
            return df.withColumn(
                "slot", F.explode(F.sequence(first - margin, last + margin))
            )

        self.failures.append(batch_id, batch_df.distinct())
        # All of a workflow's failures in one time bucket (`slot`) belong to the same incident.
        join_keys = ["dag_id", "slot"]
        batch_keys = batch_df.select(*join_keys).distinct()
        candidates = explode_buckets(
            self.incidents.before(batch_id).read(batch_df.select("dag_id")), margin=1
        )
        affected = skew_join(candidates, batch_keys, join_keys, "left_semi").drop(
            "slot"
        )
        affected = materialize(affected.distinct())
        affected_keys = (
            explode_buckets(affected, margin=0).select(*join_keys).union(batch_keys)
        )
        time_buckets = [
            row.slot for row in affected_keys.select("slot").distinct().collect()
        ]
        failures = self.failures.read(affected_keys, F.col("slot").isin(time_buckets))
        self.incidents.exchange(batch_id, affected, incidents(failures))

    def result(self) -> DataFrame:
        return self.incidents.read()
