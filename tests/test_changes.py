import random
from datetime import date, timedelta

import pytest

from hoplake.changes import history, snapshots, updates
from hoplake.changes.queries import snapshot_diff
from hoplake.marts import star
from hoplake.sources.parquet import PartitionedTable
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    get_data_file_mtimes,
    make_input_df,
    record,
    stopping_after,
    write_tables,
)

TABLES = generate_edge_case_tables(seed=2)


def publish(spark, lake, records):
    lake.silver.overwrite(
        lake.dataset.refine(make_input_df(spark, "brewery_records", records))
    )
    lake.gold.overwrite(lake.dataset.aggregate(lake.silver.read()))


def update(update_id, id, deleted=False, **overrides):
    metadata = {"update_id": update_id, "fetched_at": at(hours=update_id)}
    return {**record(id, **overrides), **metadata, "is_deleted": deleted}


def assert_gold_counts_silver(lake):
    assert_same_rows(
        lake.gold.read(), lake.dataset.aggregate(lake.silver.read()).collect()
    )


@pytest.mark.parametrize("writes_before_stop", [1, 2, 3])
def test_updates_are_idempotent_after_partial_failure(spark, lake, writes_before_stop):
    publish(
        spark, lake, [record("a", country="X"), record("a", country="Y"), record("b")]
    )
    changes = [update(1, "a", deleted=True), update(2, "a"), update(3, "new", city="U")]
    changes = make_input_df(spark, "brewery_updates", changes)

    with stopping_after(PartitionedTable, "_write", writes_before_stop):
        updates.apply_updates(lake, changes)
    for _ in range(2):
        updates.apply_updates(lake, changes)
        silver_df = lake.silver.read().select("id", "country", "city")
        assert_same_rows(
            silver_df, [("a", "C", "T"), ("b", "C", "T"), ("new", "C", "U")]
        )
        assert_gold_counts_silver(lake)


def test_incremental_gold_updates_match_full_rebuild(spark, lake):
    publish(spark, lake, TABLES["brewery_records"])
    first_batch = TABLES["brewery_updates"][:70]
    second_batch = TABLES["brewery_updates"][70:]
    for changes in (first_batch, second_batch, first_batch):
        updates.apply_updates(lake, make_input_df(spark, "brewery_updates", changes))
        assert_gold_counts_silver(lake)


@pytest.mark.parametrize("calls", [["abc"], ["c", "a", "b"], ["b", "c", "ab"]])
def test_update_results_are_independent_of_batching_and_order(spark, lake, calls):
    batches = {
        "a": [update(1, "gone", city="U"), update(2, "back", deleted=True)],
        "b": [update(3, "gone", city="V"), update(4, "moved", city="U")],
        "c": [
            update(5, "gone", deleted=True),
            update(6, "back"),
            update(7, "moved", country="X"),
        ],
    }
    publish(spark, lake, [record("gone"), record("back", city="W"), record("moved")])
    for batch_ids in calls:
        changes = [change for batch_id in batch_ids for change in batches[batch_id]]
        updates.apply_updates(lake, make_input_df(spark, "brewery_updates", changes))
    assert_same_rows(
        lake.silver.read().select("id", "country"), [("back", "C"), ("moved", "X")]
    )
    assert_same_rows(
        lake.gold.read(), [(country, "S", "T", "micro", 1) for country in "CX"]
    )


def test_upsert_preserves_snapshot_date(spark, lake):
    snapshot = [record(id, snapshot_date=date(2025, 2, 3)) for id in "ab"]
    snapshots.replace_countries(
        lake, make_input_df(spark, "brewery_snapshots", snapshot)
    )
    changes = [update(1, "a"), update(2, "c", country="New")]
    updates.upsert_silver(lake, make_input_df(spark, "brewery_updates", changes))
    silver_df = (
        snapshots.dated_silver_table(lake).read().selectExpr("id", "day(snapshot_date)")
    )
    assert_same_rows(silver_df, [("a", 3), ("b", 3), ("c", None)])


def test_surrogate_keys_are_stable_across_snapshot_loads_and_reloads(spark, lake):
    def load_snapshot(day, *records):
        rows = [{**row, "snapshot_date": date(2025, 2, day)} for row in records]
        star.load_pulls(lake, make_input_df(spark, "brewery_snapshots", rows))
        return set(star.read_facts_with_dimensions(lake).collect())

    first_result = load_snapshot(1, record(), record(None), record(country=""))
    snapshot = record(brewery_type=None), record(country=None), record(city="t")
    second_result = load_snapshot(2, *snapshot)
    assert first_result < second_result == load_snapshot(2, *snapshot)
    facts = {
        (r[0].day, r.country, r.city, r.location_first_seen.day, r["count"])
        for r in second_result
    }
    assert facts == {
        (1, "C", "T", 1, 2),
        (1, None, "T", 1, 1),
        (2, "C", "T", 1, 1),
        (2, None, "T", 1, 1),
        (2, "C", "t", 2, 1),
    }
    assert [
        len({row[key] for row in second_result}) for key in ("location_key", "type_key")
    ] == [3, 2]


def test_gold_update_is_idempotent(spark, lake, tmp_path):
    publish(spark, lake, TABLES["brewery_records"])
    for _ in range(2):
        changes_df = make_input_df(spark, "brewery_updates", TABLES["brewery_updates"])
        updates.update_gold(lake, lake.silver.read(), changes_df)
    gold_df = updates.gold_with_previous_counts(lake)
    assert_matches_sql(
        gold_df, "gold_incremental_update", write_tables(tmp_path, **TABLES)
    )


def test_snapshot_load_does_not_rewrite_other_country_partitions(spark, lake):
    def load_snapshot(day, *countries):
        rows = [
            record(country=country, snapshot_date=date(2025, 2, day))
            for country in countries
        ]
        snapshots.replace_countries(
            lake, make_input_df(spark, "brewery_snapshots", rows)
        )

    load_snapshot(1, "X", "Y", "Y", None)
    mtimes_before = get_data_file_mtimes(f"{lake.silver.path}/country=X")
    for _ in range(2):
        load_snapshot(2, "Y", "")
        silver_df = (
            snapshots.dated_silver_table(lake)
            .read()
            .selectExpr("country", "day(snapshot_date)")
        )
        assert_same_rows(silver_df, [("X", 1), ("Y", 2), (None, 2)])
    assert get_data_file_mtimes(f"{lake.silver.path}/country=X") == mtimes_before


def test_incremental_snapshot_merges_match_full_history_rebuild(spark, lake):
    snapshots_df = make_input_df(
        spark, "brewery_snapshots", TABLES["brewery_snapshots"]
    )
    *earlier_dates, latest_date = snapshots.Pulls.of(snapshots_df).dates

    def merge(snapshot_date):
        history.merge_snapshot(
            lake,
            snapshots_df.filter(snapshots_df.snapshot_date == snapshot_date),
            snapshot_date,
        )

    for snapshot_date in earlier_dates:
        merge(snapshot_date)
    with stopping_after(PartitionedTable, "_write", 1):
        merge(latest_date)
    for _ in range(2):
        merge(latest_date)
        assert_same_rows(
            history.version_history(lake).read(),
            history.versions(snapshots_df).collect(),
        )
    with pytest.raises(ValueError, match="later than"):
        merge(earlier_dates[0])


def test_snapshot_diff_handles_more_snapshots_than_bits_per_word(spark, tmp_path):
    rng = random.Random(6)
    rows = [
        record(
            id,
            city=city,
            snapshot_date=date(2025, 1, 1) + timedelta(days=2 * snapshot_index),
        )
        for snapshot_index in range(140)
        for id, city, probability in (
            ("a", "T", 1),
            ("b", "T", 0.7),
            ("b", "U", 0.3),
            ("c", "T", 0.5),
        )
        if rng.random() < probability
    ]
    data_dir = write_tables(tmp_path, brewery_snapshots=rows)
    assert_matches_sql(snapshot_diff(spark, data_dir), "snapshot_diff", data_dir)
