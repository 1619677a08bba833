"""Batch traversal of many independent directed graphs.

`edges` has the columns `graph`, `source` and `target`. Many `instance`s share a graph, as runs
share a DAG. Graphs with up to `max_edges` edges are traversed in executor memory, in a single pass
regardless of depth. Larger graphs are traversed with iterative joins, one hop at a time, so that
no row ever holds more than `max_edges` edges.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoplake.operators.joins import skew_join, union_all
from hoplake.sources.scratch import materialize

MAX_EDGES = 200_000
_STARTS_PER_SHARD = 10_000
# Iterations between materializations of the accumulated results, to keep query plans small.
_MATERIALIZE_INTERVAL = 16
_INSTANCE_KEYS = ["instance", "graph"]
_NODE_KEYS = [*_INSTANCE_KEYS, "node"]


def shortest_path_lengths(
    start_nodes: DataFrame, edges: DataFrame, max_edges: int = MAX_EDGES
) -> DataFrame:
    """Return every `node` reachable from an instance's start nodes, with the minimum `hops`.

    `start_nodes` must be unique on (`instance`, `graph`, `node`). Start nodes have 0 hops.
    """
    small_graphs, large_graphs = _split_by_size(edges, max_edges)
    results = [
        start_nodes.withColumn("hops", F.lit(0)),
        _hops_in_memory(start_nodes, small_graphs),
    ]
    if large_graphs is not None:
        results.append(
            _hops_by_joins(_filter_by_graphs(start_nodes, large_graphs), large_graphs)
        )
    return union_all(results)


def longest_path_weights(
    nodes: DataFrame, edges: DataFrame, max_edges: int = MAX_EDGES
) -> DataFrame:
    """Return the count of `nodes`, `total` weight and `heaviest` per `instance` and `graph`.

    `nodes` must be unique on (`instance`, `graph`, `node`) and have a non-negative integer
    `weight`. `heaviest` is the maximum weight of any path through the instance's own nodes, or
    null if they contain a cycle.
    """
    small_graphs, large_graphs = _split_by_size(edges, max_edges)
    if large_graphs is None:
        return _longest_paths_in_memory(nodes, small_graphs)
    small_graph_paths = _longest_paths_in_memory(
        _filter_by_graphs(nodes, large_graphs, "left_anti"), small_graphs
    )
    return small_graph_paths.unionByName(
        _longest_paths_by_joins(_filter_by_graphs(nodes, large_graphs), large_graphs)
    )


def _split_by_size(
    edges: DataFrame, max_edges: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the deduplicated edges of small graphs and of large graphs (None if there are none)."""
    edges = edges.distinct()
    large_graphs = edges.groupBy("graph").count().filter(F.col("count") > max_edges)
    if large_graphs.isEmpty():
        return edges, None
    return _filter_by_graphs(edges, large_graphs, "left_anti"), materialize(
        _filter_by_graphs(edges, large_graphs)
    )


def _filter_by_graphs(
    df: DataFrame, graphs: DataFrame, how: str = "left_semi"
) -> DataFrame:
    return skew_join(df, graphs.select("graph").distinct(), ["graph"], how)


def _build_adjacency_list(edges: DataFrame) -> DataFrame:
    """Return `graph`, `node` and `targets` for every node that is an endpoint of an edge."""
    endpoints = F.stack(F.lit(2), "source", "target", "target", F.lit(None)).alias(
        "node", "target"
    )
    targets = F.collect_list("target").alias("targets")
    return edges.select("graph", endpoints).groupBy("graph", "node").agg(targets)


def _hops_in_memory(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Run one BFS per graph and distinct set of start nodes, then join the results to instances."""
    adjacency = _build_adjacency_list(edges)
    graphs = adjacency.groupBy("graph").agg(
        F.map_from_entries(F.collect_list(F.struct("node", "targets"))).alias("targets")
    )
    # Collect only nodes that have an edge, so each instance's array is bounded by the graph size.
    instances = materialize(
        skew_join(start_nodes, adjacency, ["graph", "node"], "left_semi")
        .groupBy(*_INSTANCE_KEYS)
        .agg(F.sort_array(F.collect_list("node")).alias("nodes"))
        .withColumn("search", F.xxhash64("nodes"))
    )
    searches = instances.drop("instance").distinct()
    shard_counts = searches.groupBy("graph").agg(
        F.ceil(F.sum(F.size("nodes")) / _STARTS_PER_SHARD).alias("shards")
    )
    shards = (
        skew_join(searches, shard_counts, ["graph"])
        .groupBy("graph", F.pmod("search", "shards").alias("shard"))
        .agg(F.collect_list(F.struct("search", "nodes")).alias("searches"))
    )
    search_results = skew_join(shards, graphs, ["graph"]).mapInArrow(
        _search_shards, "search long, graph string, node string, hops int"
    )
    return skew_join(instances, search_results, ["graph", "search"]).select(
        *_NODE_KEYS, "hops"
    )


def _search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    string_type = pa.string()
    schema = pa.schema(
        {
            "search": pa.int64(),
            "graph": string_type,
            "node": string_type,
            "hops": pa.int32(),
        }
    )
    rows = (
        row
        for batch in batches
        for shard in batch.to_pylist()
        for row in _search_shard(shard)
    )
    while chunk := list(itertools.islice(rows, 50_000)):
        yield pa.record_batch(list(zip(*chunk)), schema=schema)


def _search_shard(shard: dict) -> Iterator[tuple]:
    adjacency = dict(shard["targets"])
    for search in shard["searches"]:
        for node, hops in _breadth_first_search(search["nodes"], adjacency).items():
            yield search["search"], shard["graph"], node, hops


def _breadth_first_search(
    start_nodes: list[str], adjacency: dict[str, list[str]]
) -> dict[str, int]:
    """Return the hop count of each reachable node, excluding the start nodes."""
    hops = dict.fromkeys(start_nodes, 0)
    queue = list(start_nodes)
    for node in queue:
        unvisited = [target for target in adjacency[node] if target not in hops]
        hops.update(dict.fromkeys(unvisited, hops[node] + 1))
        queue += unvisited
    return {node: count for node, count in hops.items() if count}


def _hops_by_joins(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    visited = frontier = materialize(start_nodes.withColumn("hops", F.lit(0)))
    for hops in itertools.count(1):
        unvisited = (
            _follow_edges(frontier, edges)
            .select(*_NODE_KEYS)
            .distinct()
            .join(visited, _NODE_KEYS, "left_anti")
        )
        frontier = materialize(unvisited.withColumn("hops", F.lit(hops)))
        if frontier.isEmpty():
            return visited.filter(F.col("hops") > 0)
        visited = visited.unionByName(frontier)
        if hops % _MATERIALIZE_INTERVAL == 0:
            visited = materialize(visited)


def _follow_edges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Join nodes to their outgoing edges, renaming `node` to `source` and `target` to `node`."""
    joined = nodes.withColumnRenamed("node", "source").join(edges, ["graph", "source"])
    return joined.withColumnRenamed("target", "node")


def _longest_paths_in_memory(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    # Collect only nodes that have an edge, so the array is bounded by the graph size.
    connected_node = F.when(
        F.col("targets").isNotNull(), F.struct("node", "weight", "targets")
    )
    instances = (
        skew_join(nodes, _build_adjacency_list(edges), ["graph", "node"], "left")
        .groupBy(*_INSTANCE_KEYS)
        .agg(
            F.count("*").alias("nodes"),
            F.sum("weight").alias("total"),
            F.max("weight").alias("single"),
            F.collect_list(connected_node).alias("linked"),
        )
        .withColumn("chain", F.arrow_udf(_longest_paths_for_batch, "long")("linked"))
    )
    max_path_weight = F.when(F.col("chain").isNotNull(), F.greatest("chain", "single"))
    return instances.select(
        *_INSTANCE_KEYS, "nodes", "total", max_path_weight.alias("heaviest")
    )


def _longest_paths_for_batch(instances: pa.Array) -> pa.Array:
    """Compute the longest path weights for a whole batch, layer by layer in topological order."""
    # If there are no edges, the nested lists arrive from the JVM with no buffers and cannot be read.
    if len(instances.values.field("targets").values) == 0:
        return pa.array(np.zeros(len(instances), np.int64))
    instance_index, weight, source, target = _build_disjoint_union(instances)
    edge_offsets = np.searchsorted(source, np.arange(len(weight) + 1))
    out_edges = pa.LargeListArray.from_arrays(edge_offsets, np.arange(len(source)))

    path_weight = weight.copy()
    in_degree = np.bincount(target, minlength=len(weight))
    frontier = np.flatnonzero(in_degree == 0)
    while len(frontier):
        edges = out_edges.take(frontier).flatten().to_numpy()
        successors = target[edges]
        np.maximum.at(
            path_weight, successors, path_weight[source[edges]] + weight[successors]
        )
        np.subtract.at(in_degree, successors, 1)
        frontier = np.unique(successors[in_degree[successors] == 0])

    max_path_weight = np.zeros(len(instances), np.int64)
    np.maximum.at(max_path_weight, instance_index, path_weight)
    # Nodes whose in-degree is still positive are in a cycle or downstream of one.
    return pa.array(
        max_path_weight,
        mask=np.isin(np.arange(len(instances)), instance_index[in_degree > 0]),
    )


def _build_disjoint_union(instances: pa.Array) -> tuple[np.ndarray, ...]:
    """Combine all instances into one graph with integer node indices.

    Return each node's instance index and weight, and each edge's source and target. Edges are
    sorted by source. Edges whose target is missing from the instance are dropped.
    """
    instance_index = pc.list_parent_indices(instances).to_numpy()
    node_ids, weights, targets = pc.list_flatten(instances).flatten()
    source = pc.list_parent_indices(targets).to_numpy()
    encoded = pa.concat_arrays([node_ids, pc.list_flatten(targets)]).dictionary_encode()
    keys = (
        np.concatenate([instance_index, instance_index[source]]) * len(encoded)
        + encoded.indices.to_numpy()
    )
    matches = pc.index_in(
        pa.array(keys[len(node_ids) :]), pa.array(keys[: len(node_ids)])
    )
    target = matches.fill_null(-1).to_numpy()
    return instance_index, weights.to_numpy(), source[target >= 0], target[target >= 0]


def _longest_paths_by_joins(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    instance_edges = materialize(
        _follow_edges(nodes.select(*_NODE_KEYS), edges).join(
            nodes, _NODE_KEYS, "left_semi"
        )
    )
    state = nodes.withColumns(
        {"finish": F.lit(None).cast("long"), "ready": F.lit(True)}
    )
    while not state.filter("ready").isEmpty():
        source_paths = state.select(
            *_INSTANCE_KEYS, F.col("node").alias("source"), "finish"
        )
        upstream = (
            instance_edges.join(source_paths, [*_INSTANCE_KEYS, "source"])
            .groupBy(*_NODE_KEYS)
            .agg(
                F.bool_or(F.isnull("finish")).alias("waiting"),
                F.max("finish").alias("start"),
            )
        )
        is_ready = F.isnull("finish") & ~F.coalesce("waiting", F.lit(False))
        path_weight = F.when(F.col("ready"), F.zeroifnull("start") + F.col("weight"))
        state = materialize(
            state.join(upstream, _NODE_KEYS, "left")
            .withColumn("ready", is_ready)
            .select(
                *_NODE_KEYS,
                "weight",
                "ready",
                F.coalesce("finish", path_weight).alias("finish"),
            )
        )
    is_acyclic = F.bool_and(F.isnotnull("finish"))
    return state.groupBy(*_INSTANCE_KEYS).agg(
        F.count("*").alias("nodes"),
        F.sum("weight").alias("total"),
        F.when(is_acyclic, F.max("finish")).alias("heaviest"),
    )
