"""Blocking: compare listings that share a field value or a grid cell.

A listing falls in four overlapping cells, but its profile is shuffled only once per area (coarse
blocking key) containing any of them. Areas are as large as the listing limit allows, down to a
single block. Pairs are generated and compared within the area's partition. Oversized blocks, which
exceed the limit on their own, are split across partitions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoplake.functions.sphere import AXES
from hoplake.matching import evidence
from hoplake.operators.joins import (
    broadcast_if_small,
    skew_join,
    split_by_bloom_filter,
    union_all,
)
from hoplake.sources.scratch import materialize_large

_AREA_LISTINGS = 10_000
# Areas are 64, 8, 2 or 1 cells wide.
_DOUBLINGS = (6, 3, 1, 0)
_LISTINGS_PER_TASK = 50_000
_MAX_BROADCAST_AREAS = 200_000
# A listing is shuffled once per slice of its oversized block, so prefer larger slices to more.
_SLICES = 8
_MAX_SLICE_SIZE = 20_000


@dataclass(frozen=True)
class Blocks:
    """Block assignments for a set of profiles.

    `areas` has one row per profile and `area`, with a `kinds` bitmask of its blocks in that area.
    `crowds` lists each oversized `block`, if any, and `crowded` holds the profiles in those blocks.
    """

    areas: DataFrame
    tasks: int
    crowds: DataFrame | None = None
    crowded: DataFrame | None = None


def build_blocks(profiles: DataFrame) -> Blocks:
    """Assign each block of the materialized profiles to the largest area within the size limit."""
    # Fix the partition count, or Spark would coalesce dense areas because they are small in bytes.
    min_partitions = int(profiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(min_partitions, profiles.count() // _LISTINGS_PER_TASK)
    areas = []
    unassigned = profiles.withColumn("kinds", F.lit(-1))
    for shift_bits in _DOUBLINGS:
        assignments = _assign_areas(unassigned, shift_bits)
        oversized_areas = (
            assignments.groupBy("area").count().filter(F.col("count") > _AREA_LISTINGS)
        )
        oversized_areas = materialize_large(oversized_areas.select("area"))
        if oversized_areas.isEmpty():
            return Blocks(union_all([*areas, assignments]), num_partitions)
        oversized_areas = broadcast_if_small(oversized_areas, _MAX_BROADCAST_AREAS)
        areas.append(skew_join(assignments, oversized_areas, ["area"], "left_anti"))
        unassigned = materialize_large(
            skew_join(assignments, oversized_areas, ["area"], "left_semi")
        )
    oversized_block_profiles = materialize_large(
        unassigned.select(profiles.columns).dropDuplicates(["id"])
    )
    return Blocks(
        union_all(areas),
        num_partitions,
        oversized_areas.toDF("block"),
        oversized_block_profiles,
    )


def compare_neighbours(blocks: Blocks, prefilter: Column) -> DataFrame:
    """Compare the sorted-neighbourhood `candidate_pairs`. The result may contain duplicates.

    Pairs whose signatures fail `prefilter` may be skipped.
    """
    window = Window.partitionBy("block", "area", "kind", "sort").orderBy(
        "by", "of.name", "of.id"
    )
    pairs = evidence.explode_sort_keys(
        _get_block_members(blocks.areas, blocks.tasks)
    ).select(F.col("of").alias("of_a"), F.lead("of").over(window).alias("of_b"))
    comparisons = _compare_pairs(pairs.filter(F.isnotnull("of_b") & prefilter))
    if blocks.crowds is None:
        return comparisons
    oversized_block_pairs = evidence.candidate_pairs(blocks.crowded, blocks.crowds)
    return comparisons.union(evidence.compare(oversized_block_pairs, blocks.crowded))


def compare_unconnected(
    blocks: Blocks, components: DataFrame, prefilter: Column
) -> DataFrame:
    """Compare each pair once that passes `prefilter` and shares a block but not a component.

    `components` is a materialized mapping from each already linked `node` to its `component`.
    """
    components = components.withColumnRenamed("node", "id")
    pair_dfs = [
        _pairs_in_areas(_with_component(blocks.areas, components), blocks.tasks)
    ]
    if blocks.crowds is not None:
        oversized_block_profiles = materialize_large(
            _with_component(blocks.crowded, components)
        )
        pair_dfs.append(
            _pairs_in_oversized_blocks(
                oversized_block_profiles, blocks.crowds, blocks.tasks
            )
        )

    a, b = F.col("of_a"), F.col("of_b")
    block_matches = F.zip_with(
        a["blocks"], b["blocks"], lambda left, right: left == right
    )
    is_first_shared_block = F.array_position(block_matches, True) == F.col("kind") + 1
    # A generator with a lambda breaks whole-stage codegen, keeping the all-pairs loop small.
    deduplicated_pair = F.inline(F.when(is_first_shared_block, F.array(F.struct(a, b))))
    is_candidate = (a["component"] != b["component"]) & prefilter
    return _compare_pairs(
        union_all(
            pairs.filter(is_candidate).select(deduplicated_pair) for pairs in pair_dfs
        )
    )


def _assign_areas(profiles: DataFrame, shift_bits: int) -> DataFrame:
    """Assign the blocks in each profile's `kinds` bitmask to areas `2**shift_bits` cells wide."""
    keys = [
        F.when(_has_block_kind(F.lit(n)), key)
        for n, key in enumerate(evidence.coarse_blocking_keys(shift_bits))
    ]
    kind_bits = (
        F.when(F.col("keys")[n] == F.col("area"), 2**n).otherwise(0)
        for n in range(len(keys))
    )
    return (
        profiles.withColumns(evidence.unit_vector_columns())
        .withColumn("keys", F.array(*keys))
        .withColumn("area", F.explode(F.array_distinct(F.array_compact("keys"))))
        .withColumn("kinds", sum(kind_bits))
        .drop("keys", *AXES)
    )


def _has_block_kind(kind: Column) -> Column:
    return F.getbit("kinds", kind) == 1


def _with_component(profiles: DataFrame, components: DataFrame) -> DataFrame:
    maybe_linked, unlinked = split_by_bloom_filter(profiles, components, ["id"])
    labelled = union_all([maybe_linked.join(components, "id", "left"), unlinked])
    return labelled.withColumn("component", F.coalesce("component", "id"))


def _with_profile_summary(
    profiles: DataFrame, passthrough_cols: list[str]
) -> DataFrame:
    """Add signatures, then nest all columns except `passthrough_cols` in the `of` struct."""
    profiles = evidence.with_signatures(profiles)
    return profiles.select(
        *passthrough_cols,
        F.struct(*profiles.drop(*passthrough_cols).columns).alias("of"),
    )


def _get_block_members(areas: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition by area, add signatures and emit one row per profile, `kind` and `block`."""
    return (
        _with_profile_summary(
            areas.repartition(num_partitions, "area"), ["area", "kinds"]
        )
        .select("*", F.posexplode_outer("of.blocks").alias("kind", "block"))
        .filter(_has_block_kind(F.col("kind")))
    )


def _pairs_in_areas(areas: DataFrame, num_partitions: int) -> DataFrame:
    members = F.col("members")
    index = F.col("at")
    size = F.size("members")
    return (
        _get_block_members(areas, num_partitions)
        .groupBy("block", "area", "kind")
        .agg(F.collect_list("of").alias("members"))
        .filter(F.array_min("members.component") != F.array_max("members.component"))
        .withColumn("at", F.explode(F.sequence(F.lit(1), size - 1)))
        .select(
            "kind",
            members[index].alias("of_a"),
            F.slice(members, 1, index).alias("earlier"),
        )
        .select("kind", "of_a", F.explode_outer("earlier").alias("of_b"))
    )


def _pairs_in_oversized_blocks(
    profiles: DataFrame, oversized_blocks: DataFrame, num_partitions: int
) -> DataFrame:
    """Generate pairs with a salted self-join that splits each oversized block into hash slices.

    Listings in a block's largest component (`settled`) are paired only with listings outside it,
    so a block that is already connected takes linear time.
    """
    component = F.col("component")
    in_largest_component = F.col("settled")
    size = F.col("size")
    members = evidence.assign_blocks(profiles, oversized_blocks).select(
        "kind", "block", "of.*"
    )
    multi_component_blocks = materialize_large(
        members.groupBy("kind", "block", component)
        .count()
        .groupBy("kind", "block")
        .agg(
            F.sum("count").alias("size"),
            F.max(F.struct("count", component)).alias("home"),
        )
        .filter(size > F.col("home.count"))
    )
    slice_size = F.least(F.ceil(size / _SLICES), F.lit(_MAX_SLICE_SIZE))
    members = materialize_large(
        skew_join(members, multi_component_blocks, ["kind", "block"]).withColumns(
            {
                "settled": component == F.col("home.component"),
                "slices_a": F.ceil((size - F.col("home.count")) / slice_size),
                "slices_b": F.ceil(size / slice_size),
            }
        )
    )
    join_keys = ["kind", "block", "slice_a", "slice_b"]

    def salt_and_replicate(df: DataFrame, side: str, other_side: str) -> DataFrame:
        replicated = df.select(
            "kind",
            "block",
            F.pmod(F.xxhash64("id"), f"slices_{side}").alias(f"slice_{side}"),
            F.explode(F.sequence(F.lit(0), F.col(f"slices_{other_side}") - 1)).alias(
                f"slice_{other_side}"
            ),
            in_largest_component.alias(f"settled_{side}"),
            *profiles.columns,
        ).repartition(num_partitions, *join_keys)
        return _with_profile_summary(
            replicated, [*join_keys, f"settled_{side}"]
        ).withColumnRenamed("of", f"of_{side}")

    return (
        salt_and_replicate(members.filter(~in_largest_component), "a", "b")
        .join(salt_and_replicate(members, "b", "a").hint("merge"), join_keys)
        .filter(F.col("settled_b") | (F.col("of_a.id") < F.col("of_b.id")))
    )


def _compare_pairs(pairs: DataFrame) -> DataFrame:
    ids = "of_a.id", "of_b.id"
    return evidence.compare_profiles(
        pairs.withColumns({"a": F.least(*ids), "b": F.greatest(*ids)})
    )
