"""Spatial searches against brute force, at the poles, across longitude 180 and in crowds."""

import itertools
import random
from collections import Counter

import pytest

from hoplake.geo.queries import map_stratified_sample
from hoplake.operators.nearest import nearest_neighbours
from hoplake.operators.proximity import cluster_within_radius, count_within_radius
from hoplake.statements import statement
from tests.support import (
    assert_same_rows,
    find_connected_components,
    connect_duckdb,
    great_circle_km,
    collect_task_metrics,
)


def generate_sites() -> dict[str, tuple[float, float]]:
    rng = random.Random(5)

    def generate_cluster(lat, lon, spread, count):
        return [
            (
                lat + rng.uniform(-spread, spread),
                (lon + rng.gauss(0, spread) + 180) % 360 - 180,
            )
            for _ in range(count)
        ]

    points = (
        generate_cluster(0, 0, 80, 60)
        + generate_cluster(-18, 180, 0.02, 120)
        + generate_cluster(50, 8, 0.004, 250)
    )
    points += generate_cluster(50, 8, 1e-7, 20) + [
        (89.998, rng.uniform(-180, 180)) for _ in range(15)
    ]
    points += [(10.0, 20.0)] * 40 + [(10.0, 20.001)]
    return {f"s{rng.random()}": point for point in points}


SITES = generate_sites()


def make_sites_df(spark, sites):
    rows = [(site_id, *point) for site_id, point in sites.items()]
    return spark.createDataFrame(rows, "id string, latitude double, longitude double")


def find_pairs_within_radius(radius_km):
    pairs = itertools.permutations(SITES, 2)
    return [
        (a, b) for a, b in pairs if great_circle_km(SITES[a], SITES[b]) <= radius_km
    ]


@pytest.mark.parametrize("max_broadcast_searches", [100, 10_000])
def test_nearest_neighbours_matches_brute_force(spark, max_broadcast_searches):
    expected = [
        (
            a,
            *reversed(
                min((great_circle_km(SITES[a], SITES[b]), b) for b in SITES if b != a)
            ),
        )
        for a in SITES
    ]
    assert_same_rows(
        nearest_neighbours(make_sites_df(spark, SITES), max_broadcast_searches),
        expected,
    )


@pytest.mark.parametrize(
    "sites, nearest",
    [
        ({"a": (1.0, 2.0)}, [None]),
        ({"a": (30.0, 10.0), "b": (-30.0, -170.0)}, "ba"),
        ({"a": (5.0, 180.0), "b": (5.0, -180.0), "c": (5.0, -180.0)}, "baa"),
        ({"a": (90.0, 7.0), "b": (90.0, 50.0), "c": (90.0, 50.0)}, "baa"),
        ({"m": (1.0, 2.0), "z": (1.0, 1.5), "k": (1.0, 2.5)}, "kmm"),
    ],
    ids=["alone", "opposite", "longitude 180", "pole", "tie"],
)
def test_nearest_neighbours_handles_geometric_edge_cases(spark, sites, nearest):
    expected = [
        (a, b, b and great_circle_km(sites[a], sites[b]))
        for a, b in zip(sites, nearest)
    ]
    assert_same_rows(nearest_neighbours(make_sites_df(spark, sites)), expected)


@pytest.mark.parametrize(
    "sites, expected",
    [
        ([], []),
        ([("a", 1.0, 2.0)] * 2, [("a", None, None)]),
        ([("a", 1.0, 2.0), (None, 1.0, 3.0)], [("a", None, None)]),
    ],
    ids=["empty", "repeated", "null id"],
)
def test_nearest_neighbours_handles_empty_input_duplicates_and_null_ids(
    spark, sites, expected
):
    sites_df = spark.createDataFrame(
        sites, "id string, latitude double, longitude double"
    )
    assert_same_rows(nearest_neighbours(sites_df), expected)


def test_nearest_neighbours_avoids_redundant_scans(spark, tmp_path):
    sites_df = make_sites_df(spark, SITES)
    task_metrics = collect_task_metrics(
        spark, tmp_path / "log", lambda: nearest_neighbours(sites_df, 100)
    )
    # Allow five scans: one for co-located points, plus one per side of the sparse- and dense-level joins.
    num_points = len(set(SITES.values()))
    assert (
        sum(task["Input Metrics"]["Records Read"] for task in task_metrics)
        <= 5 * num_points
    )


@pytest.mark.parametrize("max_points", [12, 2000])
def test_count_within_radius_matches_brute_force(spark, max_points):
    neighbour_counts = Counter(a for a, _ in find_pairs_within_radius(0.5))
    assert_same_rows(
        count_within_radius(make_sites_df(spark, SITES), 0.5, max_points),
        [(a, neighbour_counts[a]) for a in SITES],
    )


@pytest.mark.parametrize("radius_km, max_points", [(0.25, 4), (0.06, 2000)])
def test_cluster_within_radius_matches_brute_force(spark, radius_km, max_points):
    assert_same_rows(
        cluster_within_radius(make_sites_df(spark, SITES), radius_km, max_points),
        find_connected_components(SITES, find_pairs_within_radius(radius_km)),
    )


def test_map_sample_is_stratified_and_weighted_by_country(spark, data_dir):
    query_template = "SELECT nullif(country, ''), id, latitude, longitude FROM ({}) WHERE id IS NOT NULL"
    query = query_template.format(statement("located_records"))
    population = set(connect_duckdb(data_dir).execute(query).fetchall())
    country_counts = Counter(row[0] for row in population)

    sample = map_stratified_sample(spark, data_dir).collect()

    assert len(population & {row[:4] for row in sample}) == len(sample)
    assert Counter(row.country for row in sample) == {
        c: min(n, 100) for c, n in country_counts.items()
    }
    assert all(
        row.weight == max(country_counts[row.country] / 100, 1) for row in sample
    )
