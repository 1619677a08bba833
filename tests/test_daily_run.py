import json
from datetime import date

import pytest

from hoplake.changes.snapshots import replace_countries
from hoplake.errors import EmptyInputError, InvalidRowsError
from hoplake.plans import daily, stages
from hoplake.plans.lake import Dataset, Lake
from hoplake.plans.ledger import Ledger, Stage
from hoplake.plans.quarantine import publish_with_quarantine
from hoplake.schemas import INT, STRING, build_schema
from hoplake.sources.api import RecordedApi
from tests.support import assert_same_rows, get_data_file_mtimes, make_input_df, record

MONDAY = date(2025, 2, 10)
TUESDAY = date(2025, 2, 11)


def make_recorded_api(spark, run_date, payload, status=200):
    response = {"response_id": 1, "run_date": run_date, "url": "u", "status": status}
    return RecordedApi(
        make_input_df(
            spark, "api_responses", [{**response, "body": json.dumps(payload)}]
        )
    )


def get_layer_file_mtimes(lake):
    return {
        layer: get_data_file_mtimes(f"{lake.root}/{layer}")
        for layer in ("bronze", "silver", "gold")
    }


def find_rewritten_layers(lake, mtimes_before):
    return [
        layer
        for layer, mtimes in get_layer_file_mtimes(lake).items()
        if mtimes != mtimes_before[layer]
    ]


def test_stage_failure_leaves_its_layer_and_downstream_layers_unchanged(spark, lake):
    daily.refresh(lake, make_recorded_api(spark, MONDAY, [record()]), MONDAY)
    cases = [
        ([record()], 500, "bronze", None, []),
        ([], 200, "silver", None, ["bronze"]),
        ({"message": "busy"}, 200, "validation", 1, ["bronze", "silver"]),
        (
            [record(None, city=None), record(country="")],
            200,
            "validation",
            2,
            ["bronze", "silver"],
        ),
        (
            [record(city="", latitude="n/a")] * 2,
            200,
            None,
            0,
            ["bronze", "silver", "gold"],
        ),
    ]
    for payload, status, failed_stage, invalid_rows, expected_layers in cases:
        mtimes_before = get_layer_file_mtimes(lake)
        outcome = daily.refresh(
            lake, make_recorded_api(spark, TUESDAY, payload, status), TUESDAY
        )

        assert (outcome.failed_stage, outcome.invalid_rows) == (
            failed_stage,
            invalid_rows,
        )
        assert bool(outcome.reason) == bool(failed_stage)
        assert find_rewritten_layers(lake, mtimes_before) == expected_layers
    assert_same_rows(lake.gold.read(), [("C", "S", "", "micro", 2)])


def test_restart_skips_completed_stages_and_is_idempotent(spark, lake):
    daily.refresh(
        lake, make_recorded_api(spark, MONDAY, [record()]), MONDAY, until=Stage.SILVER
    )

    for expected_layers in (["gold"], []):
        mtimes_before = get_layer_file_mtimes(lake)
        assert daily.restart(Lake(spark, lake.root), MONDAY).failed_stage is None
        assert find_rewritten_layers(lake, mtimes_before) == expected_layers
    assert Ledger(lake).finished(MONDAY) == list(Stage)


def test_restart_does_not_publish_data_from_another_run_date(spark, lake):
    daily.refresh(
        lake, make_recorded_api(spark, MONDAY, [record()]), MONDAY, until=Stage.SILVER
    )
    daily.refresh(lake, make_recorded_api(spark, TUESDAY, [], status=500), TUESDAY)
    assert daily.restart(lake, TUESDAY).failed_stage == "bronze"

    daily.refresh(lake, make_recorded_api(spark, TUESDAY, []), TUESDAY)
    assert daily.restart(lake, TUESDAY).failed_stage == "silver"

    daily.refresh(
        lake,
        make_recorded_api(spark, TUESDAY, [record("b")]),
        TUESDAY,
        until=Stage.SILVER,
    )
    assert "no longer holds" in daily.restart(lake, MONDAY).reason
    assert not lake.gold.exists()
    failures_df = (
        Ledger(lake).entries().filter("NOT finished").select("run_date", "stage")
    )
    assert_same_rows(failures_df, [(MONDAY, "validation")])


def test_restart_rejects_silver_modified_by_another_writer(spark, lake):
    daily.refresh(
        lake, make_recorded_api(spark, TUESDAY, [record()]), TUESDAY, until=Stage.SILVER
    )
    replace_countries(
        lake,
        make_input_df(spark, "brewery_snapshots", [record("b", snapshot_date=MONDAY)]),
    )
    assert "no longer holds" in daily.restart(lake, TUESDAY).reason
    assert not lake.gold.exists()


def test_country_exceeding_directory_name_limit_is_published_unchanged(spark, lake):
    for run_date, country in ((MONDAY, "X" * 300), (TUESDAY, "Y/" * 150)):
        daily.refresh(
            lake,
            make_recorded_api(spark, run_date, [record(country=country)]),
            run_date,
        )
        assert_same_rows(lake.gold.read(), [(country, "S", "T", "micro", 1)])


def test_run_date_without_pages_fails_at_bronze(spark, lake):
    assert (
        "no pages"
        in daily.refresh(
            lake, make_recorded_api(spark, MONDAY, [record()]), TUESDAY
        ).reason
    )


def test_standalone_stages_raise_errors_with_table_name(spark, lake):
    with pytest.raises(EmptyInputError, match="bronze"):
        stages.build_silver(lake)

    invalid_df = lake.dataset.refine(
        make_input_df(spark, "brewery_records", [record(state=None)] * 3)
    )
    lake.silver.overwrite(invalid_df)
    with pytest.raises(InvalidRowsError, match="3 rows of .*silver"):
        stages.validate_silver(lake)

    stages.build_gold(lake)
    lake.silver.overwrite(invalid_df.limit(0))
    with pytest.raises(EmptyInputError, match="silver"):
        stages.build_gold(lake)
    assert_same_rows(lake.gold.read(), [("C", None, "T", "micro", 3)])


def test_quarantine_records_line_id_and_missing_fields(spark, lake):
    payloads = [json.dumps([record(), record("b", country="", city=None)]), "[1]"]
    pages_df = spark.createDataFrame(enumerate(payloads), ["line_id", "payload"])
    publish_with_quarantine(lake, pages_df)

    assert_same_rows(
        lake.quarantine.read().select("line_id", "id", "missing_fields"),
        [(0, "b", "country,city"), (1, None, "country,id,state,city,brewery_type")],
    )
    assert_same_rows(lake.gold.read(), [("C", "S", "T", "micro", 1)])


def test_daily_run_supports_custom_datasets(spark, tmp_path):
    taps_dataset = Dataset(
        schema=build_schema(bar=STRING, litres=STRING, note=STRING),
        required=("bar",),
        gold_keys=("bar", "litres"),
        partition_by="bar",
        casts={"litres": INT},
        dropped=("note",),
    )
    lake = Lake(spark, str(tmp_path), taps_dataset)
    payload = [
        {"bar": bar, "litres": litres} for bar, litres in zip("xxy", (30, "30", "?"))
    ]

    assert (
        daily.refresh(
            lake, make_recorded_api(spark, MONDAY, payload), MONDAY
        ).failed_stage
        is None
    )
    assert_same_rows(lake.gold.read(), [("x", 30, 2), ("y", None, 1)])
