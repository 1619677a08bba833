"""Compare approximate aggregations with exact results."""

import math
import random
from collections import defaultdict
from datetime import date

from pyspark.sql import functions as F

from hoplake.marts import sketches
from hoplake.marts.queries import approx_distinct_breweries
from hoplake.monitoring.tasks import duration_quantiles
from tests.awkward import generate_edge_case_tables
from tests.support import assert_same_rows, at, make_input_df, write_tables


def test_approx_distinct_counts_are_within_tolerance_for_each_scope(spark, tmp_path):
    rows = generate_edge_case_tables(seed=4)["brewery_snapshots"] + [
        {
            "snapshot_date": date(2025, 3, day),
            "country": "Large",
            "id": str(day * 20_000 + i),
        }
        for day in (1, 2)
        for i in range(40_000)
    ]
    distinct_ids = defaultdict(set)
    for row in (row for row in rows if row["id"] is not None):
        day, country = row["snapshot_date"], row["country"] or None
        distinct_ids["day_country", day, country].add(row["id"])
        distinct_ids["day", day, None].add(row["id"])
        distinct_ids["country", None, country].add(row["id"])
        distinct_ids["all", None, None].add(row["id"])

    result = approx_distinct_breweries(
        spark, write_tables(tmp_path, brewery_snapshots=rows)
    )

    estimates = {row[:3]: row.breweries for row in result.collect()}
    assert estimates.keys() == distinct_ids.keys()
    assert all(
        abs(estimates[key] - len(distinct_ids[key])) <= 0.05 * len(distinct_ids[key])
        for key in distinct_ids
    )


def test_frequent_cities_finds_heavy_hitters_in_long_tailed_data(spark):
    id_col = F.col("id")
    city = (
        F.when(id_col % 3 == 0, "hot")
        .when(id_col < 300, "just enough")
        .when(id_col < 520, "too few")
        .otherwise(id_col.cast("string"))
    )
    location_cols = {"country": F.lit("C"), "state": F.lit("S"), "city": city}
    result = sketches.frequent_cities(
        spark.range(40_000, numPartitions=9).withColumns(location_cols)
    )
    assert_same_rows(
        result, [("C", "S", "hot", 13_334), ("C", "S", "just enough", 200)]
    )


def test_duration_quantiles_rank_error_is_within_half_a_percent(spark):
    rng = random.Random(7)
    base_task = {"task_id": "busy", "state": "success", "start_date": at()}
    rows = generate_edge_case_tables(seed=4)["task_instance"]
    rows += [
        {**base_task, "end_date": at(seconds=rng.paretovariate(2))}
        for _ in range(30_000)
    ]
    durations = defaultdict(list)
    for row in rows:
        start, end = row["start_date"], row["end_date"]
        if row["state"] == "success" and start and end and end >= start:
            durations[row["task_id"], start.date()].append(
                (end - start).total_seconds()
            )

    result = duration_quantiles(make_input_df(spark, "task_instance", rows)).collect()

    assert {row[:2]: row.instances for row in result} == {
        k: len(v) for k, v in durations.items()
    }
    for row in result:
        sorted_durations = sorted(durations[row[:2]])
        n = row.instances
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[3:]):
            min_rank = math.floor((quantile - 0.005) * n)
            max_rank = math.ceil((quantile + 0.005) * n)
            assert (
                sorted_durations[max(min_rank, 1) - 1]
                <= estimate
                <= sorted_durations[min(max_rank, n) - 1]
            )
