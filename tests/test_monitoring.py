"""Tests for the dashboard and run reports, using small inputs with hand-computed results."""

from hoplake.monitoring import health, timing
from tests.support import assert_same_rows, at, make_input_df


def runs(spark, columns, *rows):
    records = (
        {"id": n, **dict(zip(columns.split(), row))} for n, row in enumerate(rows, 1)
    )
    return make_input_df(spark, "dag_run", records)


def history(spark):
    return runs(
        spark,
        "dag_id execution_date state",
        ("a", at(1), "failed"),
        ("a", at(2), "success"),
        ("a", at(2), "failed"),
        ("b", at(1), "failed"),
        ("b", at(3), None),
        ("c", at(1), "FAILED"),
        ("undated", None, "failed"),
        (None, at(4), "success"),
    )


def collect_tuples(df):
    return [tuple(row) for row in df.collect()]


def test_overlaps_include_runs_that_have_not_ended(spark):
    def make_run(dag_id, state, start, end=None):
        return (
            dag_id,
            state,
            at(seconds=start),
            end and at(seconds=end),
            at(seconds=end or start),
        )

    runs_df = runs(
        spark,
        "dag_id state start_date end_date updated_at",
        make_run("still running", "running", 1),
        make_run("still running", "success", 10, 30),
        make_run("running successor", "success", 1, 50),
        make_run("running successor", "running", 10),
        make_run("both running", "running", 1),
        make_run("both running", "running", 40),
        make_run("end lost", "success", 1, 15),
        make_run("end lost", "failed", 10),
        make_run("end lost", "success", 20, 25),
        make_run("back to back", "success", 1, 10),
        make_run("back to back", "success", 10, 100),
    )
    assert_same_rows(
        timing.find_overlapping_runs(runs_df),
        [
            (1, "still running", 2, 20.0),
            (3, "running successor", 4, 40.0),
            (5, "both running", 6, 60.0),
            (7, "end lost", 8, 5.0),
        ],
    )


def test_health_summary_includes_idle_and_uncatalogued_workflows(spark):
    catalog = make_input_df(
        spark, "dag", [{"dag_id": "idle", "is_active": True, "owners": "x"}]
    )
    orphan_runs = [
        ("stray", at(1), "queued"),
        ("stray", at(2), "success"),
        ("stray", at(3), "failed"),
    ]
    assert_same_rows(
        health.summarize_health(
            catalog, runs(spark, "dag_id execution_date state", *orphan_runs)
        ),
        [
            ("idle", True, True, "x", 0, 0, 0, 0, None, None, None),
            ("stray", False, None, None, 3, 1, 1, 1, at(3), at(2), at(1)),
        ],
    )


def test_shared_workflow_counts_once_per_owner(spark):
    owners_by_dag = {"a": " x , y,x", "b": "y", "c": ""}
    catalog = make_input_df(
        spark,
        "dag",
        [
            {"dag_id": dag_id, "owners": owners}
            for dag_id, owners in owners_by_dag.items()
        ],
    )
    assert_same_rows(
        health.failures_by_owner(catalog, history(spark)),
        [("x", 1, 3, 2, 2 / 3), ("y", 2, 4, 3, 0.75), (None, 1, 0, 0, None)],
    )


def test_day_is_anomalous_when_failure_rate_exceeds_twice_prior_week(spark):
    failures_by_day = {0: 1, 1: 2, 7: 4, 15: 4}
    rows = [
        (at(day), "failed" if n < k else "success")
        for day, k in failures_by_day.items()
        for n in range(4)
    ]
    result = health.flag_anomalous_days(runs(spark, "execution_date state", *rows))
    assert collect_tuples(
        result.orderBy("run_day").select("baseline_rate", "is_anomaly")
    ) == [
        (None, False),
        (0.25, False),
        (0.375, True),
        (None, False),
    ]


def test_finds_failure_streaks_and_missed_days(spark):
    states = {0: "failed", 1: "running", 3: "failed", 4: "success", 5: "failed"}
    daily_runs = runs(
        spark,
        "dag_id execution_date state",
        *(("a", at(d), s) for d, s in states.items()),
    )
    assert_same_rows(
        health.find_failure_streaks(daily_runs),
        [
            (1, "a", 2, at(0), at(3), at(4), 4 * 86_400.0),
            (5, "a", 1, at(5), at(5), None, None),
        ],
    )
    catalog = make_input_df(
        spark,
        "dag",
        [{"dag_id": "a", "is_active": True, "schedule_interval": "@daily"}],
    )
    missed_days = [(0, 1, 1), (1, 1, 0), (2, 0, 0), (3, 1, 1)]
    assert_same_rows(
        health.find_missed_days(catalog, daily_runs),
        [("a", at(day).date(), *counts) for day, *counts in missed_days],
    )


def test_reports_duration_percentiles_stuck_runs_and_concurrency_peaks(spark):
    runs_df = runs(
        spark,
        "dag_id state queued_at start_date end_date updated_at",
        ("a", "success", at(hours=-1), at(), at(hours=2)),
        ("a", "success", None, at(hours=1.5), at(hours=3.5), at(hours=10)),
        ("a", "success", None, at(hours=5), at(hours=4)),
        ("a", "queued", at(hours=3)),
        ("a", "queued", at(hours=4)),
        ("new", "queued", at(hours=8)),
    )
    assert_same_rows(
        timing.duration_percentiles(runs_df), [("a", 2, *[7200.0] * 4, 3600.0)]
    )
    assert_same_rows(
        timing.find_stuck_runs(runs_df).select("id", "pending_seconds"),
        [(4, 25_200.0), (6, 7200.0)],
    )
    peaks = [(0, 1, 0), (1, 2, 1.5), (2, 1, 2), (3, 1, 3)]
    assert_same_rows(
        timing.concurrency_peaks(runs_df),
        [
            (at(hours=hour), active, active, at(hours=peak))
            for hour, active, peak in peaks
        ],
    )
