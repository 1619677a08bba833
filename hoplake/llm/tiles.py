"""Pairwise comparison within arbitrarily large buckets, using tasks of bounded size.

Each bucket is split into slices, and each pair of slices forms a tile. Candidate pairs are generated
only inside the task that processes their tile, and a task emits no more edges than it has members.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoplake.llm.arrays import (
    lengths_to_offsets,
    owners,
    concat_ranges,
    slices_by_weight,
)
from hoplake.operators.components import connected_components, min_component_labels
from hoplake.operators.joins import broadcast_if_small, skew_join
from hoplake.sources.scratch import materialize, materialize_large

EDGE_SCHEMA = "a long, b long"
PAIRS_PER_BATCH = 1 << 16
_MAX_BROADCAST_BUCKETS = 500_000

# Takes two arrays of member positions and returns the indices of the matching pairs.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


def build_tiles(
    members: DataFrame, slice_size: int, contents: DataFrame | None = None
) -> DataFrame:
    """Build tiles covering every `member` pair in a `bucket`, except pairs where both are `settled`.

    Each tile has a `members` array and a `split` index. Members before `split` are to be compared
    with the rest; a `split` of 0 marks a single slice to be compared with itself. If `contents` maps
    each `member` to a large `content` payload, tiles hold the payloads instead, which are shuffled
    only once.
    """

    def count_slices(condition: Column) -> Column:
        return F.ceil(F.count_if(condition) / slice_size)

    is_settled = F.col("settled")
    member_hash = F.xxhash64("member")
    open_slices = F.col("open_slices")
    settled_slices = F.col("settled_slices")
    bucket_sizes = (
        members.groupBy("bucket")
        .agg(
            count_slices(~is_settled).alias("open_slices"),
            count_slices(is_settled).alias("settled_slices"),
            F.count("*").alias("size"),
        )
        .filter((F.col("size") > 1) & (open_slices > 0))
    )
    settled_slice_id = F.when(
        is_settled, open_slices + F.pmod(member_hash, settled_slices)
    )
    num_paired_slices = open_slices + F.when(is_settled, 0).otherwise(settled_slices)
    assignments = skew_join(members, bucket_sizes, ["bucket"]).select(
        "bucket",
        "member",
        settled_slice_id.otherwise(F.pmod(member_hash, open_slices)).alias("own"),
        F.explode(F.sequence(F.lit(0), num_paired_slices - 1)).alias("other"),
    )
    if contents is not None:
        assignments = assignments.join(contents, "member").withColumn(
            "member", F.col("content")
        )
    is_lower = F.col("own") < F.col("other")
    lower, upper = (
        F.collect_list(F.when(side, F.col("member"))) for side in (is_lower, ~is_lower)
    )
    return (
        assignments.groupBy(
            "bucket", F.least("own", "other"), F.greatest("own", "other")
        )
        .agg(F.concat(lower, upper).alias("members"), F.size(lower).alias("split"))
        .select("members", "split")
    )


def find_edges_in_buckets(
    members: DataFrame,
    slice_size: int,
    compare_tiles: Callable[[DataFrame], DataFrame],
    known: DataFrame | None = None,
) -> DataFrame:
    """Return edges giving the same components as comparing every `member` pair in each `bucket`.

    `compare_tiles` maps tiles to edges. The first pass compares each slice with itself at linear
    cost, which connects most of a large near-duplicate cluster. The second pass compares across
    slices, skipping pairs where both members already belong to the bucket's largest component.
    `known` is a materialized DataFrame of previously found edges. They help prune the second pass
    and are included in the result.
    """
    num_slices = F.col("slices")
    component = F.col("component")
    bucket_sizes = members.groupBy("bucket").agg(
        F.ceil(F.count("*") / slice_size).alias("slices")
    )
    oversized_buckets = materialize_large(bucket_sizes.filter(num_slices > 1))
    oversized_lookup = broadcast_if_small(oversized_buckets, _MAX_BROADCAST_BUCKETS)
    single_slices = (
        skew_join(members, oversized_lookup, ["bucket"], "left")
        .groupBy("bucket", F.pmod(F.xxhash64("bucket", "member"), num_slices))
        .agg(F.collect_list("member").alias("members"))
        .filter(F.size("members") > 1)
        .select("members", F.lit(0).alias("split"))
    )
    edges = materialize_large(compare_tiles(single_slices))
    if known is not None:
        edges = known.union(edges)
    if oversized_buckets.isEmpty():
        return edges

    oversized_members = materialize(
        skew_join(members, oversized_lookup, ["bucket"], "left_semi")
        .join(connected_components(edges).toDF("member", "component"), "member", "left")
        .withColumn("component", F.coalesce(component, "member"))
    )
    largest_components = (
        oversized_members.groupBy("bucket", component)
        .count()
        .groupBy("bucket")
        .agg(F.max(F.struct("count", component))["component"].alias("home"))
    )
    is_settled = (component == F.col("home")).alias("settled")
    flagged = materialize(
        skew_join(oversized_members, largest_components, ["bucket"]).select(
            "bucket", "member", is_settled
        )
    )
    return edges.union(compare_tiles(build_tiles(flagged, slice_size)))


def find_spanning_edges(
    batch: pa.RecordBatch, member_ids: np.ndarray, predicate: PairPredicate
) -> pa.RecordBatch:
    """Return edges between `member_ids` that span the components of matching pairs in a tile batch.

    Uses union-find to avoid evaluating `predicate` for members that are already connected.
    """
    nodes, node_indices = np.unique(member_ids, return_inverse=True)
    roots = np.arange(len(nodes))
    member_roots = node_indices
    for left, right in _iter_pair_batches(batch):
        is_disconnected = member_roots[left] != member_roots[right]
        left = left[is_disconnected]
        right = right[is_disconnected]
        if len(matches := predicate(left, right)):
            endpoints = member_roots[left[matches]], member_roots[right[matches]]
            roots = min_component_labels(len(nodes), *endpoints)[roots]
            member_roots = roots[node_indices]
    is_merged = roots != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[is_merged], "b": nodes[roots[is_merged]]})


def _iter_pair_batches(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    offsets = lengths_to_offsets(batch["members"].value_lengths().to_numpy())
    tile_idx = owners(offsets)
    member_idx = np.arange(offsets[-1])
    start = offsets[tile_idx]
    stop = offsets[tile_idx + 1]
    split = batch["split"].to_numpy()[tile_idx]
    cross_slice_start = np.where(member_idx < start + split, start + split, stop)
    right_start = np.where(split == 0, member_idx + 1, cross_slice_start)
    pair_counts = stop - right_start
    for chunk in slices_by_weight(pair_counts, PAIRS_PER_BATCH):
        yield np.repeat(member_idx[chunk], pair_counts[chunk]), concat_ranges(
            right_start[chunk], pair_counts[chunk]
        )
