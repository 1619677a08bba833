"""Connected components by iterative graph contraction."""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoplake.operators.joins import skew_join
from hoplake.schemas import LONG, build_schema
from hoplake.sources.scratch import materialize

LINKS_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return `node` and `component` for each node that `edges` (`a`, `b`) connects to another.

    A component is labelled with one of its nodes. Each iteration partitions the edges evenly by
    both endpoints, so high-degree nodes cause no skew. Each task computes the local components of
    its partition. Every node then takes its lowest-ranked label across partitions, and only
    conflicting labels remain as edges for the next iteration. Labels are ranked by a hash that is
    reseeded on each iteration, which shrinks the graph by a constant factor in expectation even on
    long paths (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    node_type = edges.schema["a"].dataType
    root_schema = build_schema(node=node_type, root=node_type, root_rank=LONG)
    label_mappings = []
    for seed in itertools.count():
        edges = materialize(_distinct_links(edges))
        num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
        partitioned = (
            edges.repartition(num_partitions, "a", "b")
            if num_partitions > 1
            else edges.coalesce(1)
        )
        ranked = partitioned.withColumns(
            {f"{endpoint}_rank": F.xxhash64(endpoint, F.lit(seed)) for endpoint in "ab"}
        )
        local_roots = materialize(
            ranked.mapInArrow(_find_local_components, root_schema)
        )
        if num_partitions == 1:
            components = local_roots.select("node", F.col("root").alias("component"))
            break
        labels = materialize(
            local_roots.groupBy("node").agg(F.min_by("root", "root_rank").alias("name"))
        )
        label_mappings.append(labels)
        edges = local_roots.join(labels, "node").select(
            F.col("root").alias("a"), F.col("name").alias("b")
        )
    return _resolve_original_nodes(components, label_mappings)


def components_by_joins(edges: DataFrame) -> DataFrame:
    """Compute `connected_components` without Python on executors, at the cost of more iterations.

    In each iteration, every node takes the lowest-ranked label among itself and its neighbours.
    """
    pairs = [
        F.struct(F.col(x).alias("node"), F.col(y).alias("name"))
        for x in "ab"
        for y in "ab"
    ]
    label_mappings = []
    edges = materialize(_distinct_links(edges))
    while not edges.isEmpty():
        min_label = F.min_by(
            "name", F.xxhash64("name", F.lit(len(label_mappings)))
        ).alias("name")
        labels = materialize(
            edges.select(F.inline(F.array(*pairs))).groupBy("node").agg(min_label)
        )
        label_mappings.append(labels)
        for endpoint in "ab":
            relabelled = skew_join(
                edges, labels.withColumnRenamed("node", endpoint), [endpoint]
            )
            edges = relabelled.drop(endpoint).withColumnRenamed("name", endpoint)
        edges = materialize(_distinct_links(edges))
    return _resolve_original_nodes(edges.toDF("node", "component"), label_mappings)


def links_by_key(keyed_ids: DataFrame) -> DataFrame:
    """Build edges that connect all `id` values sharing a `key`.

    Each id is linked to its key's minimum id, so n ids produce n - 1 edges rather than all pairs.
    """
    shared_keys = (
        keyed_ids.groupBy("key")
        .agg(F.min("id").alias("b"), F.max("id").alias("last"))
        .filter(F.col("b") != F.col("last"))
    )
    return skew_join(keyed_ids, shared_keys, ["key"]).select(
        F.col("id").alias("a"), "b"
    )


def label_clusters(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Return `id`, `cluster_id` (the cluster's minimum id) and `cluster_size` for each member.

    `members` has one row per `id` with the `node` it belongs to, and `edges` connects nodes.
    """
    member_components = materialize(
        skew_join(members, connected_components(edges), ["node"], "left").select(
            "id", F.coalesce("component", "node").alias("component")
        )
    )
    clusters = member_components.groupBy("component").agg(
        F.min("id").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return skew_join(member_components, clusters, ["component"]).drop("component")


def _resolve_original_nodes(
    components: DataFrame, label_mappings: list[DataFrame]
) -> DataFrame:
    """Map components back to the original nodes by applying the label mappings in reverse."""
    for labels in reversed(label_mappings):
        joined = skew_join(
            labels, components.withColumnRenamed("node", "name"), ["name"], "left"
        )
        components = joined.select(
            "node", F.coalesce("component", "name").alias("component")
        )
    return components


def _distinct_links(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each node in the partition with the lowest-ranked node of its local component."""
    batches = list(batches)
    if not batches:
        return
    endpoints = pa.concat_arrays(
        [batch[endpoint] for endpoint in "ab" for batch in batches]
    ).dictionary_encode()
    endpoint_ranks = np.concatenate(
        [batch[f"{endpoint}_rank"] for endpoint in "ab" for batch in batches]
    )
    nodes = endpoints.dictionary
    codes = endpoints.indices.to_numpy()
    ranks = np.empty(len(nodes), np.int64)
    ranks[codes] = endpoint_ranks

    rank_order = np.argsort(ranks)
    positions = np.argsort(rank_order)
    roots = rank_order[
        min_component_labels(len(nodes), *np.split(positions[codes], 2))[positions]
    ]
    yield pa.record_batch(
        {"node": nodes, "root": nodes.take(roots), "root_rank": ranks[roots]}
    )


def min_component_labels(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label nodes 0 to `num_nodes` - 1 with their component's minimum node, given edges a-b."""
    parent = np.arange(num_nodes)
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[a] != parent[b]
        a = parent[a[roots_differ]]
        b = parent[b[roots_differ]]
    return parent
