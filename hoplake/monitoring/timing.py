"""Duration and concurrency metrics for DAG runs."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoplake.functions.clock import hour_start, seconds_between, time_bucket_index
from hoplake.monitoring.states import (
    PENDING,
    RUNNING,
    in_state,
    has_valid_duration,
    runs_in_state,
)
from hoplake.operators.joins import skew_join
from hoplake.operators.ordered import next_value
from hoplake.operators.quantiles import exact_percentiles

_HOUR = timedelta(hours=1)


def duration_percentiles(runs: DataFrame) -> DataFrame:
    """Return exact duration statistics and the mean queue time of each DAG's successful runs."""
    durations = runs.filter(has_valid_duration() & F.isnotnull("dag_id")).select(
        "dag_id",
        seconds_between("start_date", "end_date").cast("double").alias("seconds"),
        seconds_between("queued_at", "start_date").cast("double").alias("wait"),
    )
    return exact_percentiles(
        durations,
        ["dag_id"],
        {"p50_seconds": ("seconds", 50), "p95_seconds": ("seconds", 95)},
        F.count("*").alias("runs"),
        F.avg("seconds").alias("mean_seconds"),
        F.max("seconds").alias("max_seconds"),
        F.avg(F.when(F.col("wait") >= 0, F.col("wait"))).alias("mean_wait_seconds"),
    ).select(
        "dag_id",
        "runs",
        "mean_seconds",
        "p50_seconds",
        "p95_seconds",
        "max_seconds",
        "mean_wait_seconds",
    )


def find_stuck_runs(
    runs: DataFrame, factor: float = 3, min_age: timedelta = _HOUR
) -> DataFrame:
    """Return pending runs older than both `min_age` and `factor` times their DAG's p95 duration.

    Age is measured at the latest `updated_at`, so a stale extract does not flag every run as stuck.
    """
    baseline = duration_percentiles(runs).select("dag_id", "p95_seconds")
    pending_since = F.coalesce("start_date", "queued_at")
    age = seconds_between(
        pending_since, runs.select(F.max("updated_at")).scalar()
    ).cast("double")
    pending = runs_in_state(runs, *PENDING).select(
        "id",
        "dag_id",
        "state",
        pending_since.alias("pending_since"),
        age.alias("pending_seconds"),
    )
    threshold = F.greatest(
        factor * F.col("p95_seconds"), F.lit(min_age.total_seconds())
    )
    return skew_join(pending, baseline, ["dag_id"], "left").filter(
        F.col("pending_seconds") > threshold
    )


def find_overlapping_runs(runs: DataFrame) -> DataFrame:
    """Return runs still active when their DAG's next run started, with the overlap in seconds.

    A running run with no end date is treated as active until the latest `updated_at`. Any other
    run whose end date is null or before its start has an unknown duration, but still counts as a
    next run.
    """
    order_by = ["start_date", "id"]
    end = F.col("end_date")
    is_open = in_state(RUNNING) & end.isNull()
    as_of = runs.select(F.max("updated_at")).scalar()
    effective_end = F.when(is_open, as_of).when(end >= F.col("start_date"), end)
    intervals = (
        runs.dropna(subset=["dag_id", "start_date"])
        .select(
            "dag_id", *order_by, is_open.alias("is_open"), effective_end.alias("until")
        )
        .withColumn("next", F.struct(*order_by, "until"))
    )
    overlap = seconds_between("next.start_date", F.least("until", "next.until"))
    overlaps_next = F.col("is_open") | (F.col("next.start_date") < F.col("until"))
    return (
        next_value(intervals, ["dag_id"], order_by, "next")
        .filter(F.isnotnull("next") & overlaps_next)
        .select(
            "id", "dag_id", "next.id", F.greatest(overlap.cast("double"), F.lit(0.0))
        )
        .toDF("id", "dag_id", "next_run_id", "overlap_seconds")
    )


def concurrency_peaks(runs: DataFrame) -> DataFrame:
    """Return each clock hour's active run count, peak concurrency and earliest time of the peak.

    A run is active over the half-open interval [start, end). Concurrency is a running sum of +1
    and -1 deltas. It is computed per second, then per hour, then per year, each from aggregates of
    the previous level, so window partitions do not grow with the number of runs.
    """
    hour_keys = ["year", "hour"]
    hourly = _roll_up_by_period(
        _roll_up_by_period(_concurrency_deltas(runs), [*hour_keys, "second"]), hour_keys
    )

    year_window = Window.partitionBy("year").orderBy("hour")
    next_event_hour = F.coalesce(
        F.lead("hour").over(year_window), _year_start(F.col("year") + 1)
    )
    active_after = F.col("after")
    active_before = active_after - F.col("net")
    active_at_start = active_before + F.col("net_at_start")
    peak = active_before + F.col("peak")
    event_hour_stats = F.struct(
        (active_at_start + F.col("later_starts")).alias("active_runs"),
        F.greatest(active_at_start, peak).alias("peak_runs"),
        F.when(peak > active_at_start, F.col("peak_at"))
        .otherwise(F.col("hour"))
        .alias("peak_at"),
    )
    gap_hour_stats = F.struct(
        active_after.alias("active_runs"),
        active_after.alias("peak_runs"),
        F.col("hour_start").alias("peak_at"),
    )
    fill_until = F.when(active_after > 0, F.col("next_eventful") - _HOUR).otherwise(
        F.col("hour")
    )
    return (
        hourly.withColumns(
            {"after": F.sum("net").over(year_window), "next_eventful": next_event_hour}
        )
        .withColumn(
            "hour_start", F.explode(F.sequence("hour", fill_until, F.lit(_HOUR)))
        )
        .withColumn(
            "load",
            F.when(F.col("hour_start") == F.col("hour"), event_hour_stats).otherwise(
                gap_hour_stats
            ),
        )
        .select("hour_start", "load.*")
        .filter(F.col("active_runs") > 0)
    )


def _concurrency_deltas(runs: DataFrame) -> DataFrame:
    """Return the net change in concurrency per timestamp, splitting runs at year boundaries."""
    start = F.col("start_date")
    end = F.col("end_date")
    year_start = _year_start(F.col("year"))
    events = F.stack(F.lit(2), F.greatest(start, year_start), F.lit(1), end, F.lit(-1))
    event_time = F.col("peak_at")
    delta = F.col("step")
    is_hour_start = event_time == F.col("hour")
    return (
        runs.filter(end > start)
        .withColumn("year", F.explode(F.sequence(F.year(start), F.year(end))))
        .filter(end > year_start)
        .select("year", events.alias("peak_at", "step"))
        .filter(F.year(event_time) == F.col("year"))
        .groupBy("year", event_time)
        .agg(F.sum(delta).alias("net"), F.count_if(delta > 0).alias("starts"))
        .withColumn("hour", hour_start(event_time))
        .withColumns(
            {
                "second": time_bucket_index(event_time, timedelta(seconds=1)),
                "peak": F.col("net"),
                "net_at_start": F.when(is_hour_start, F.col("net")).otherwise(0),
                "later_starts": F.when(is_hour_start, 0).otherwise(F.col("starts")),
            }
        )
    )


def _roll_up_by_period(deltas: DataFrame, period_keys: list[str]) -> DataFrame:
    """Aggregate deltas per period. `peak` is relative to the concurrency just before the period."""
    period_window = Window.partitionBy(*period_keys).orderBy("peak_at")
    level = F.sum("net").over(period_window) - F.col("net") + F.col("peak")
    is_highest = F.col("level") == F.max("level").over(Window.partitionBy(*period_keys))
    return (
        deltas.withColumn("level", level)
        .withColumn("is_highest", is_highest)
        .groupBy(*period_keys)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("net", "net_at_start", "later_starts")
            ),
            F.max("level").alias("peak"),
            F.min(F.when(F.col("is_highest"), F.col("peak_at"))).alias("peak_at"),
        )
    )


def _year_start(year: Column) -> Column:
    return F.make_date(year, F.lit(1), F.lit(1)).cast("timestamp_ntz")
