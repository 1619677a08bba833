"""Check streaming output tables after each micro-batch and after a mid-batch interruption."""

import io
from contextlib import redirect_stdout

import pytest
from hoplake.streaming import layers, runs
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    at,
    get_data_file_mtimes,
    make_input_df,
    record,
)

TABLES = generate_edge_case_tables(seed=3)


def deliver_rows(job, rows):
    input_dir = f"{job.lake.root}/inbox"
    make_input_df(job.lake.spark, job.feed, rows).coalesce(1).write.mode(
        "append"
    ).parquet(input_dir)
    job.start(input_dir, state_partitions=2).awaitTermination()
    return job.result()


def make_event(event_id, run_id, state, hours, **overrides):
    run_fields = {
        "dag_run_id": run_id,
        "dag_id": "etl",
        "execution_date": at(days=run_id),
        **overrides,
    }
    return {
        "event_id": event_id,
        "state": state,
        "event_time": at(hours=hours),
        **run_fields,
    }


@pytest.mark.parametrize(
    "job_type",
    [layers.SilverUpsert, runs.LatestStatus, runs.RunCompletion, runs.FailureIncidents],
)
def test_small_batch_appends_few_rows_without_rewriting_files(spark, lake, job_type):
    def make_row(event_id, entity_id):
        state = ["running", "failed"][event_id % 2]
        version_fields = {
            "update_id": event_id,
            "fetched_at": at(hours=event_id),
            "is_deleted": False,
        }
        event = make_event(
            event_id, entity_id, state, event_id % 90, dag_id=f"w{entity_id % 400}"
        )
        return {**record(str(entity_id)), **version_fields, **event}

    def get_output_mtimes():
        return {
            path: mtime
            for path, mtime in get_data_file_mtimes(lake.root).items()
            if not path.startswith("inbox")
        }

    deliver_rows(job_type(lake), [make_row(i, i) for i in range(2000)])
    mtimes_before = get_output_mtimes()
    deliver_rows(job_type(lake), [make_row(2000 + i, i * 7) for i in range(10)])
    assert mtimes_before.items() <= get_output_mtimes().items()
    new_files = [
        f"{lake.root}/{path}"
        for path in get_output_mtimes().keys() - mtimes_before.keys()
    ]
    assert 0 < spark.read.parquet(*new_files).count() <= 30


def test_duplicate_events_are_aggregated_before_shuffle_and_counted_once(spark, lake):
    job = runs.OutcomeWindows(lake)
    duplicates = [make_event(1, 1, "failed", 1)] * 500
    deliver_rows(job, duplicates)
    make_input_df(spark, job.feed, duplicates).write.mode("append").parquet(
        f"{lake.root}/inbox"
    )
    query = job.start(f"{lake.root}/inbox")
    query.awaitTermination()
    assert_same_rows(job.result().select("fail", "success"), [(1, 0)] * 4)
    with redirect_stdout(io.StringIO()) as plan:
        query.explain()
    assert "partial_min" in plan.getvalue().rpartition("Exchange")[2]


def test_running_job_picks_up_new_files(spark, lake):
    job = layers.GoldCounts(lake)
    input_dir = f"{lake.root}/inbox"
    input_df = make_input_df(spark, job.feed, [record(), record(country="")])
    input_df.limit(0).write.parquet(input_dir)
    query = job.start(input_dir, every="100 milliseconds", state_partitions=2)
    try:
        for expected_count in (1, 2):
            input_df.write.mode("append").parquet(input_dir)
            query.processAllAvailable()
            assert_same_rows(job.result(), [("C", "S", "T", "micro", expected_count)])
    finally:
        query.stop()


def test_invalid_records_are_quarantined_with_line_id(lake):
    job = layers.BronzeToSilver(lake)
    assert_same_rows(
        deliver_rows(job, [{"line_id": 4, "payload": '[{"id": "a"}]'}]), []
    )
    assert_same_rows(job.quarantine.read().select("line_id", "id"), [(4, "a")])


def test_stale_update_does_not_restore_deleted_record(lake):
    job = layers.SilverUpsert(lake)
    steps = [(1, False, ["1"]), (3, True, []), (2, False, []), (4, False, ["4"])]
    for hour, is_deleted, expected_names in steps:
        version_fields = {
            "update_id": hour,
            "fetched_at": at(hours=hour),
            "is_deleted": is_deleted,
        }
        stored_df = deliver_rows(job, [record(name=str(hour), **version_fields)])
        assert [row.name for row in stored_df.collect()] == expected_names


def test_latest_status_reverts_to_previous_run_after_correction(lake):
    job = runs.LatestStatus(lake)
    steps = [
        (
            [make_event(1, 1, "success", 1), make_event(2, 2, "running", 3)],
            (2, "running"),
        ),
        ([make_event(3, 2, "queued", 2)], (2, "running")),
        ([make_event(4, 2, "failed", 4, execution_date=None)], (1, "success")),
    ]
    for events, expected in steps:
        assert_same_rows(
            deliver_rows(job, events).select("dag_run_id", "state"), [expected]
        )


def test_run_transitions_from_open_to_overdue_to_ended(lake):
    job = runs.RunCompletion(lake)
    steps = [
        (
            [make_event(1, 1, "running", 23.5), make_event(2, 2, "queued", 24.5)],
            (None, "open"),
        ),
        ([make_event(3, 2, None, 100)], (None, "overdue")),
        ([make_event(4, 1, "failed", 24.5)], (at(hours=24.5), "failed")),
    ]
    for events, expected in steps:
        assert_same_rows(
            deliver_rows(job, events).select("ended_at", "outcome"), [expected]
        )


def test_late_arriving_failure_merges_two_incidents(lake):
    job = runs.FailureIncidents(lake)
    isolated_failures = [
        make_event(1, 1, "failed", 0),
        make_event(2, 1, "failed", 20),
        make_event(3, 2, "failed", 32),
    ]
    assert deliver_rows(job, isolated_failures).count() == 3
    assert_same_rows(
        deliver_rows(job, [make_event(4, 2, "failed", 26), isolated_failures[1]]),
        [("etl", at(), at(), 1, 1), ("etl", at(hours=20), at(hours=32), 3, 2)],
    )
