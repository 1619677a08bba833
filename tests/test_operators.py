"""Test generic operators against brute-force results, with limits lowered to cover every path."""

import itertools
import random
from collections import Counter, defaultdict
from fractions import Fraction
from graphlib import CycleError, TopologicalSorter

import pytest
from pyspark.sql import functions as F

from hoplake.operators.columns import cast_columns, drop_columns
from hoplake.operators.components import components_by_joins, connected_components
from hoplake.operators.graphs import longest_path_weights, shortest_path_lengths
from hoplake.operators.ordered import (
    next_value,
    rank_and_total,
    with_exclusive_prefix_sums,
)
from hoplake.operators.quantiles import exact_percentiles
from hoplake.operators.sampling import stratified_sample
from hoplake.operators.similarity import find_similar_sets
from hoplake.schemas import DOUBLE
from hoplake.session import overridden
from tests.support import assert_same_rows, find_connected_components


def test_only_numeric_strings_cast_to_double(spark):
    cases = {
        "1.5": 1.5,
        "\t1.5 ": 1.5,
        "+.5": 0.5,
        "5.": 5.0,
        "-1E2": -100.0,
        "999": 999.0,
    }
    cases |= {"NaN": float("nan"), "-Infinity": float("-inf")}
    cases |= dict.fromkeys(["", "n/a", "1,5", "1.5d", "0x1p3", "1_0", "12.5° N", None])
    df = spark.createDataFrame(
        [(text, text) for text in cases], "raw string, value string"
    )
    assert_same_rows(cast_columns(df, {"value": DOUBLE}), cases.items())


def test_dropping_unknown_column_raises(spark):
    with pytest.raises(ValueError, match="stret"):
        drop_columns(spark.range(1), ["stret"])


@pytest.mark.parametrize("accuracy", [20, 10_000])
def test_percentiles_are_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = random.Random(1)
    groups = {
        size: [rng.expovariate(1) for _ in range(size)]
        for size in (*range(1, 45), 20_000)
    }
    groups[None] = [float(rng.randrange(3)) for _ in range(500)]
    df = spark.createDataFrame(
        [(key, value) for key, values in groups.items() for value in values],
        "key long, v double",
    )
    with_nulls = df.union(df.withColumn("v", F.lit(None)))
    percents = (1, 50, 95, 100)
    percentile_specs = {f"p{percent}": ("v", percent) for percent in percents}
    assert_same_rows(
        exact_percentiles(
            with_nulls.repartition(7), ["key"], percentile_specs, accuracy=accuracy
        ),
        [
            (
                key,
                *(sorted(values)[(len(values) * p + 99) // 100 - 1] for p in percents),
            )
            for key, values in groups.items()
        ],
    )


def test_next_value_propagates_across_partitions(spark):
    non_null_positions = {"hot": {5, 40, 1500}, "bare": set(), None: {3}}
    sizes = {"hot": 2000, "bare": 10, None: 6}
    rows = [
        (key, i, i if i in non_null_positions[key] else None)
        for key in sizes
        for i in range(sizes[key])
    ]
    df = spark.createDataFrame(rows, "key string, at int, mark int")

    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_same_rows(
            next_value(df, ["key"], ["at"], "mark"),
            [
                (
                    key,
                    i,
                    min((j for j in non_null_positions[key] if j > i), default=None),
                )
                for key, i, _ in rows
            ],
        )


def test_ranks_and_totals_span_partitions(spark):
    values = {"hot": [i // 3 for i in range(900)], None: [5, 5, 1]}
    rows = [(key, value) for key in values for value in values[key]]
    df = spark.createDataFrame(
        [*rows, ("hot", None), ("bare", None)], "key string, value long"
    )
    expected = [
        (key, value, 1 + sum(other > value for other in values[key]), sum(values[key]))
        for key, value in rows
    ]
    expected += [("hot", None, 901, sum(values["hot"])), ("bare", None, 1, None)]

    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_same_rows(rank_and_total(df, ["key"], "value"), expected)


@pytest.mark.parametrize("links_per_task", [150, 100_000])
def test_connected_components_on_chain_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(2)
    links = [(f"chain{i}", f"chain{i + 1}") for i in range(600)]
    links += [("hub", f"leaf{i}") for i in range(400)] * 2
    links += [(f"n{rng.randrange(300)}", f"m{rng.randrange(300)}") for _ in range(300)]
    df = spark.createDataFrame([*links, ("loop", "loop")], "a string, b string")

    members = defaultdict(list)
    for node, component in connected_components(df, links_per_task).collect():
        members[component].append(node)
    assert_same_rows(
        [
            (node, min(group), len(group))
            for group in members.values()
            for node in group
        ],
        find_connected_components(set(itertools.chain(*links)), links),
    )


@pytest.mark.parametrize(
    "threshold, max_bucket", [(Fraction(4, 5), 4), (Fraction(1, 2), 1000)]
)
def test_similar_sets_finds_every_pair(spark, threshold, max_bucket):
    rng = random.Random(3)
    base_sets = [rng.sample(range(40), size) for size in (1, 2, 4, 5, 10, 20, 21)] + [
        list(range(300))
    ]
    sets = [
        (
            item,
            item % 2,
            sorted({t for t in rng.choice(base_sets) if rng.random() < 0.93} or {0}),
        )
        for item in range(250)
    ]
    df = spark.createDataFrame(sets, "item long, block long, tokens array<long>")
    hashed = df.withColumn(
        "tokens", F.transform("tokens", lambda token: F.xxhash64(token))
    )

    jaccard_scores = [
        (a, b, Fraction(len({*s} & {*t}), len({*s, *t})))
        for (a, block, s), (b, other_block, t) in itertools.combinations(sets, 2)
        if block == other_block
    ]
    assert_same_rows(
        find_similar_sets(hashed, threshold, max_bucket),
        [(a, b, float(score)) for a, b, score in jaccard_scores if score >= threshold],
    )


GRAPHS = {
    "diamond": ["ab", "ab", "ac", "bd", "cd", "ad"],
    "loops": ["ab", "bc", "ca", "cd", "de", "ee"],
    "short": ["ab", "bc"],
    "none": [],
}


@pytest.fixture
def edges(spark):
    rows = [(graph, *edge) for graph, pairs in GRAPHS.items() for edge in pairs]
    return spark.createDataFrame(rows, "graph string, source string, target string")


def enumerate_node_subsets():
    subsets = [
        nodes for size in range(1, 6) for nodes in itertools.combinations("abcde", size)
    ]
    return [
        (instance, graph, nodes)
        for graph in GRAPHS
        for instance, nodes in enumerate(subsets)
    ]


@pytest.mark.parametrize("max_edges", [2, 100])
def test_shortest_paths_match_for_in_memory_and_join_strategies(
    spark, edges, max_edges
):
    start_nodes, expected = [], []
    for instance, graph, nodes in enumerate_node_subsets():
        hops = dict.fromkeys(nodes, 0)
        for step in range(1, 6):
            hops = {**{b: step for a, b in GRAPHS[graph] if a in hops}, **hops}
        start_nodes += [(instance, graph, node) for node in nodes]
        expected += [(instance, graph, *node_hops) for node_hops in hops.items()]

    start_nodes = spark.createDataFrame(
        start_nodes, "instance long, graph string, node string"
    )
    assert_same_rows(shortest_path_lengths(start_nodes, edges, max_edges), expected)


@pytest.mark.parametrize("max_edges", [2, 100])
def test_longest_paths_match_for_in_memory_and_join_strategies(spark, edges, max_edges):
    rng = random.Random(4)
    rows, expected = [], []
    for instance, graph, nodes in enumerate_node_subsets():
        weights = {node: rng.randrange(20) for node in nodes}
        upstream = {
            n: [a for a, b in GRAPHS[graph] if b == n and a in nodes] for n in nodes
        }
        path_weights = {}
        try:
            for node in TopologicalSorter(upstream).static_order():
                path_weights[node] = weights[node] + max(
                    map(path_weights.get, upstream[node]), default=0
                )
        except CycleError:
            path_weights = {}
        rows += [(instance, graph, *node_weight) for node_weight in weights.items()]
        max_path_weight = max(path_weights.values(), default=None)
        expected.append(
            (instance, graph, len(nodes), sum(weights.values()), max_path_weight)
        )

    nodes = spark.createDataFrame(
        rows, "instance long, graph string, node string, weight long"
    )
    assert_same_rows(longest_path_weights(nodes, edges, max_edges), expected)


@pytest.mark.parametrize("node", ["unconnected", "c"])
def test_longest_path_handles_batch_without_edges(spark, edges, node):
    nodes = spark.createDataFrame(
        [(1, "short", node, 7)], ["instance", "graph", "node", "weight"]
    )
    assert_same_rows(longest_path_weights(nodes, edges), [(1, "short", 1, 7, 7)])


def test_stratified_sample_is_exact_size_uniform_and_order_independent(spark):
    population = [
        (stratum, member) for stratum in range(400) for member in range(10)
    ] + [(None, 0)]
    df = spark.createDataFrame(population, "stratum int, member int")
    sample = stratified_sample(df, ["stratum"], size=4, seed=7).collect()

    assert Counter(row.stratum for row in sample) == {
        **dict.fromkeys(range(400), 4),
        None: 1,
    }
    assert {(row.stratum is None, row.weight) for row in sample} == {
        (False, 2.5),
        (True, 1.0),
    }
    assert all(
        120 < count < 200 for count in Counter(row.member for row in sample).values()
    )
    assert_same_rows(
        stratified_sample(df.union(df).repartition(5), ["stratum"], 4, seed=7), sample
    )
    assert set(stratified_sample(df, ["stratum"], 4, seed=8).collect()) != set(sample)


def test_components_by_joins_handles_chains_and_cycles(spark):
    rng = random.Random(11)
    links = [(rng.randrange(150), rng.randrange(150)) for _ in range(110)]
    result = components_by_joins(
        spark.createDataFrame(links, "a long, b long")
    ).collect()
    assert find_connected_components(range(150), result) == find_connected_components(
        range(150), links
    )
    assert all(dict(result)[a] == dict(result)[b] for a, b in links if a != b)


def test_exclusive_prefix_sums_span_partitions(spark):
    rows = [(None if number % 5 else "rare", number) for number in range(200)]
    df = spark.createDataFrame(rows, "key string, number long")
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        prefix_sums = with_exclusive_prefix_sums(
            df, ["key"], ["number"], total=F.col("number")
        )
    expected = [
        (key, n, sum(m for other_key, m in rows[:n] if other_key == key))
        for key, n in rows
    ]
    assert_same_rows(prefix_sums, expected)
