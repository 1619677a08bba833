"""Tests for held-out model accuracy, data leakage, and behaviour on minimal input."""

import math
from collections import Counter
from datetime import datetime

import numpy as np
import pytest

from hoplake.geo.sites import sites
from hoplake.models import failure_risk, queries, run_duration
from hoplake.models.brewery_type import predict_types
from hoplake.models.folds import assign_fold
from hoplake.models.states import predict_states
from hoplake.models.territories import assign_territories
from hoplake.sources.tables import load
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    at,
    measure_io_bytes,
    make_input_df,
    record,
    write_tables,
)

EDGE_CASE_TABLES = generate_edge_case_tables(seed=6)


def test_type_predictions_beat_majority_baseline_with_calibrated_confidence(
    spark, data_dir
):
    result = queries.brewery_type_prediction(spark, data_dir).toPandas()
    labelled = result.dropna(subset="known_type")
    accuracy = (labelled.known_type == labelled.predicted_type).mean()

    assert accuracy > labelled.known_type.value_counts(normalize=True).max() + 0.25
    assert labelled.confidence.mean() == pytest.approx(accuracy, abs=0.05)
    assert result.predicted_type.isin(labelled.known_type).all()


def test_type_model_learns_many_classes_from_rare_tokens(spark):
    rows = [
        record(str(n), name=f"W{n % 120} Ales", brewery_type=f"t{n % 120}")
        for n in range(3000)
    ]
    result = predict_types(make_input_df(spark, "brewery_records", rows)).toPandas()
    assert (result.known_type == result.predicted_type).mean() > 0.95


def test_type_prediction_io_grows_sublinearly_with_class_count(spark, tmp_path):
    def measure_prediction_io(num_types):
        rows = [
            record(str(n), name="Ales", brewery_type=f"t{n % num_types}")
            for n in range(20_000)
        ]
        records = make_input_df(spark, "brewery_records", rows)
        return measure_io_bytes(
            spark, tmp_path / str(num_types), lambda: predict_types(records)
        )

    assert measure_prediction_io(40) < 2 * measure_prediction_io(2)


@pytest.mark.parametrize("broadcast_weights", [0, 70, 10_000])
def test_type_predictions_match_naive_bayes_regardless_of_broadcast_limit(
    spark, monkeypatch, broadcast_weights
):
    monkeypatch.setattr(
        "hoplake.models.brewery_type._BROADCAST_WEIGHTS", broadcast_weights
    )
    rows = [
        record(
            str(n), name=f"a{n % 7} b{n % 31} c{n}", brewery_type=f"t{n % 7 * n % 4}"
        )
        for n in range(150)
    ]
    records = make_input_df(spark, "brewery_records", rows)
    folds = dict(records.select("id", assign_fold("id")).collect())
    features = {row["id"]: {*row["name"].split(), "country", "details"} for row in rows}

    def predict_naive_bayes(row):
        train_rows = [r for r in rows if folds[r["id"]] != folds[row["id"]]]
        feature_counts = Counter(
            (feature, r["brewery_type"])
            for r in train_rows
            for feature in features[r["id"]]
        )
        scores = {}
        for label, count in sorted(
            Counter(r["brewery_type"] for r in train_rows).items()
        ):
            prior = count / len(train_rows)
            lifts = (
                1 + feature_counts[feature, label] / (30 * prior)
                for feature in features[row["id"]]
            )
            scores[label] = prior * math.prod(lifts)
        best_label = max(scores, key=scores.get)
        return (
            row["id"],
            row["brewery_type"],
            best_label,
            scores[best_label] / sum(scores.values()),
        )

    assert_same_rows(predict_types(records), map(predict_naive_bayes, rows))


def test_no_type_is_predicted_without_labels(spark):
    records = make_input_df(
        spark, "brewery_records", [record("a", name="Ales", brewery_type="")]
    )
    assert_same_rows(predict_types(records), [("a", None, None, None)])


def test_type_prediction_handles_edge_cases_without_label_leakage(spark):
    def predict(label):
        target_rows = [record("own", name="Unique Words", brewery_type=label)] * 50
        return predict_types(
            make_input_df(
                spark,
                "brewery_records",
                EDGE_CASE_TABLES["brewery_records"] + target_rows,
            )
        )

    result = predict("micro").toPandas()
    assert result.id.is_unique and result.confidence.between(0, 1).all()
    expected = result[result.id == "own"][
        ["predicted_type", "confidence"]
    ].values.tolist()
    assert_same_rows(
        predict("closed").where("id = 'own'").drop("id", "known_type"), expected
    )


def test_states_are_recovered_from_coordinates(spark, data_dir):
    result = queries.state_from_coordinates(spark, data_dir).toPandas()
    labelled = result.dropna(subset="known_state")
    same_country = labelled.known_country == labelled.predicted_country
    assert (
        same_country & (labelled.known_state == labelled.predicted_state)
    ).mean() > 0.9
    assert result.predicted_state.notna().all()


def test_state_prediction_has_no_label_leakage(spark):
    rows = [record(str(i), latitude="10", longitude="20") for i in range(20)]
    rows += [record("far", state="Own", latitude="-90", longitude="180")] * 50
    rows += [
        record("gap", state="", latitude="10", longitude="20"),
        record("unlocated"),
    ]
    result = predict_states(make_input_df(spark, "brewery_records", rows)).where(
        "length(id) > 2"
    )
    assert_same_rows(
        result, [("far", "C", "Own", "C", "S"), ("gap", None, None, "C", "S")]
    )


def to_unit_vectors(latitude, longitude):
    lat_rad = np.radians(latitude)
    lon_rad = np.radians(longitude)
    cos_lat = np.cos(lat_rad)
    return np.column_stack(
        [cos_lat * np.cos(lon_rad), cos_lat * np.sin(lon_rad), np.sin(lat_rad)]
    )


def assert_converged(sites_df, num_territories):
    result = assign_territories(sites_df).join(sites_df, "id").toPandas()
    assert len(result) == sites_df.count()
    centroids = result.groupby("territory").first()
    assert list(centroids.index) == list(range(num_territories))

    points = to_unit_vectors(result.latitude, result.longitude)
    labels = result.territory.to_numpy()
    centroids = to_unit_vectors(centroids.centre_latitude, centroids.centre_longitude)
    sq_dists = np.square(points[:, None] - centroids).sum(axis=2)
    assert np.allclose(
        sq_dists[np.arange(len(labels)), labels],
        sq_dists.min(axis=1),
        rtol=1e-6,
        atol=1e-24,
    )

    means = np.array(
        [
            points[labels == territory].sum(axis=0)
            for territory in range(num_territories)
        ]
    )
    means /= np.linalg.norm(means, axis=1, keepdims=True)
    assert (
        np.square(points - means[labels]).sum()
        >= 0.99 * sq_dists.min(axis=1).sum() - 1e-24
    )


def test_territories_converge(spark, data_dir):
    assert_converged(sites(load(spark, data_dir, "brewery_records")), 25)


def test_territories_converge_when_nearly_all_sites_share_one_town(spark):
    assert_converged(
        sites(
            make_input_df(spark, "brewery_records", EDGE_CASE_TABLES["brewery_records"])
        ),
        25,
    )


def test_territory_count_is_capped_by_distinct_points(spark):
    rows = [record(str(i), latitude=str(i % 3), longitude="5") for i in range(40)]
    assert_converged(sites(make_input_df(spark, "brewery_records", rows)), 3)


def test_failure_risk_has_high_roc_auc(spark, data_dir):
    result = queries.run_failure_risk(spark, data_dir).toPandas()
    failed, succeeded = (
        result.risk[result.failed.eq(label)].to_numpy() for label in (True, False)
    )
    assert np.sign(failed[:, None] - succeeded).mean() / 2 + 0.5 > 0.8
    assert result.risk.between(0, 1).all()


def test_risk_features_do_not_leak_current_or_future_run_states(spark):
    cutoff = datetime(2025, 3, 9, 2)

    def collect_features(later_state):
        runs = [
            (
                {**run, "state": later_state}
                if (run["execution_date"] or cutoff) >= cutoff
                else run
            )
            for run in EDGE_CASE_TABLES["dag_run"]
        ]
        rows = failure_risk.build_run_features(
            make_input_df(spark, "dag_run", runs)
        ).collect()
        assert any(row.execution_date == cutoff for row in rows)
        return {row.id: row.features for row in rows if row.execution_date <= cutoff}

    assert collect_features("failed") == collect_features("success")


def test_duration_forecasts_beat_median_baseline(spark, data_dir):
    result = queries.run_duration_forecast(spark, data_dir).toPandas().dropna()
    mae = (result.actual_seconds - result.predicted_seconds).abs().mean()
    assert (
        mae
        < 0.5 * (result.actual_seconds - result.actual_seconds.median()).abs().mean()
    )


def test_saved_duration_model_scores_later_runs_and_unseen_workflows(spark, tmp_path):
    def make_run(day, dag_id, seconds):
        times = dict(
            execution_date=at(day),
            start_date=at(day),
            end_date=at(day, seconds=seconds),
        )
        return {"id": day, "dag_id": dag_id, "state": "success", **times}

    model_path = str(tmp_path / "model")
    history = [make_run(day, "etl", 60) for day in range(5)] + [
        make_run(20, "etl", 9999)
    ]
    run_duration.train(make_input_df(spark, "dag_run", history), at(20), model_path)

    later_runs = make_input_df(
        spark, "dag_run", [make_run(30, "etl", 5), make_run(31, "new", -1)]
    )
    expected = [(30, "etl", 5.0, 60.0), (31, "new", None, 60.0)]
    assert_same_rows(run_duration.score(later_runs, at(20), model_path), expected)


@pytest.mark.parametrize("cutoff", [datetime(2000, 1, 1), datetime(2025, 3, 5)])
@pytest.mark.parametrize(
    "forecast", [queries.run_failure_risk, queries.run_duration_forecast]
)
def test_forecasts_cover_every_eligible_edge_case_run(
    spark, tmp_path, forecast, cutoff
):
    runs = EDGE_CASE_TABLES["dag_run"]
    result = forecast(spark, write_tables(tmp_path, dag_run=runs), cutoff).collect()
    valid_runs = [
        run for run in runs if run["dag_id"] is not None and run["execution_date"]
    ]
    expected = [run["id"] for run in valid_runs if run["execution_date"] >= cutoff]
    assert sorted(row.id for row in result) == expected
    assert all(0 <= row[-1] < float("inf") for row in result)
