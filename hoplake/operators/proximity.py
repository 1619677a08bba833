"""Fixed-radius neighbour search and clustering for geographic sites.

Sites are deduplicated into distinct points, which are indexed in a grid of cubes. Pairs of nearby
cubes are classified by their bounding boxes as out of range, fully in range, or undecided.
Undecided cubes with at most `max_points` points are compared as arrays within a task; denser cubes
are subdivided and classified again. Typical data needs no subdivision, dense regions are mostly
resolved at cube level, and point pairs are never expanded into rows.
"""

import itertools
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoplake.functions.sphere import AXES, km_to_chord_length, squared_norm, unit_vector
from hoplake.operators.components import label_clusters
from hoplake.operators.joins import skew_join, union_all
from hoplake.sources.scratch import materialize

MAX_POINTS = 2000
# Cube edge length at level 0, in multiples of the radius. Each level halves it.
_INITIAL_CUBE_EDGE = 8
# At this level cubes are smaller than the coordinate precision, so further splitting cannot help.
_MAX_LEVEL = 40
_PATCH_BITS = 21
_MAX_DISTANCES_PER_BATCH = 1 << 20
_CUBE_KEYS = tuple(f"cube_{axis}" for axis in AXES)

_Box = tuple[list[Column], list[Column]]
_Arrays = dict[str, np.ndarray]
# Maps the points of a batch of cube pairs and their within-radius mask to output columns.
_SummaryFn = Callable[[_Arrays, _Arrays, np.ndarray], _Arrays]


def count_within_radius(
    sites: DataFrame, radius_km: float, max_points: int = MAX_POINTS
) -> DataFrame:
    """Return each site's `id` and `neighbours`, the number of other sites at most `radius_km` away.

    `sites` must have a unique `id`, plus `latitude` and `longitude` columns.
    """
    chord_radius = km_to_chord_length(radius_km)
    sites, points = _index_sites(sites, chord_radius)
    partial_counts = []
    for level in _iter_grid_levels(points, chord_radius, max_points):
        cube_counts = level.within_reach.groupBy(*_cube_key_columns("a")).agg(
            F.sum("b_sites").alias("reached")
        )
        partial_counts.append(
            level.points.join(cube_counts, list(_CUBE_KEYS)).select(*AXES, "reached")
        )
        partial_counts.append(
            level.compare(
                _count_sites_in_range, "x double, y double, z double, reached long"
            )
        )
    # Subtract 1 to exclude each site's match with itself.
    counts = (
        union_all(partial_counts)
        .groupBy(*AXES)
        .agg((F.sum("reached") - 1).alias("neighbours"))
    )
    return skew_join(sites, counts, AXES).select("id", "neighbours")


def cluster_within_radius(
    sites: DataFrame, radius_km: float, max_points: int = MAX_POINTS
) -> DataFrame:
    """Find the connected components formed by linking sites at most `radius_km` apart.

    Returns `id`, `cluster_id` and `cluster_size`. All points in a patch (a cube half a radius wide)
    are connected by construction. The graph therefore has one node per patch and a bounded degree,
    regardless of site density.
    """
    chord_radius = km_to_chord_length(radius_km)
    sites, points = _index_sites(sites, chord_radius)
    edges = []
    for level in _iter_grid_levels(points, chord_radius, max_points, links_only=True):
        # Every point in cube a is in range of all of cube b, so one patch can represent cube b.
        representatives = level.within_reach.select(
            *_cube_key_columns("a"), "b_first_patch"
        ).distinct()
        patches = (
            level.points.select(*_CUBE_KEYS, "patch")
            .distinct()
            .join(representatives, list(_CUBE_KEYS))
        )
        edges.append(patches.select("patch", "b_first_patch").toDF("a", "b"))
        edges.append(level.compare(_find_patch_links, "a long, b long"))
    return label_clusters(
        sites.select("id", F.col("patch").alias("node")), union_all(edges)
    )


def _count_sites_in_range(a: _Arrays, b: _Arrays, close: np.ndarray) -> _Arrays:
    valid_mask = a["sites"] > 0
    counts = np.einsum("kij,kj->ki", close, b["sites"])
    return {
        **{axis: a[axis][valid_mask] for axis in AXES},
        "reached": counts[valid_mask],
    }


def _find_patch_links(a: _Arrays, b: _Arrays, close: np.ndarray) -> _Arrays:
    is_patch_start = np.diff(b["patch"], prepend=-1) != 0
    patch_starts = np.flatnonzero(np.broadcast_to(is_patch_start[:, None], close.shape))
    matched_starts = patch_starts[np.logical_or.reduceat(close.ravel(), patch_starts)]
    pair_idx, a_idx, b_idx = np.unravel_index(matched_starts, close.shape)
    edges = pa.table(
        {"a": a["patch"][pair_idx, a_idx], "b": b["patch"][pair_idx, b_idx]}
    )
    distinct_edges = edges.group_by(["a", "b"], use_threads=False).aggregate([])
    return {side: distinct_edges[side].to_numpy() for side in "ab"}


@dataclass(frozen=True)
class _GridLevel:
    """The cube pairs resolved at one grid level. Each pair appears in both directions."""

    points: DataFrame
    within_reach: DataFrame
    to_compare: DataFrame
    reach: float

    def compare(self, summary_fn: _SummaryFn, schema: str) -> DataFrame:
        """Apply `summary_fn` to the undecided cube pairs, passing their points sorted by patch."""
        points_by_cube = (
            self.points.join(
                self.to_compare.select(*_cube_key_columns("a")),
                list(_CUBE_KEYS),
                "left_semi",
            )
            .groupBy(*_CUBE_KEYS)
            .agg(F.sort_array(F.collect_list(F.struct("patch", *AXES, "sites"))))
        )
        pairs = self.to_compare
        for side in "ab":
            # Comparisons cost far more than the shuffle, so partition even small inputs by cube.
            join_keys = _prefix_names(side, _CUBE_KEYS)
            pairs = pairs.join(
                points_by_cube.toDF(*join_keys, side).hint("merge"), join_keys
            )
        chord_radius = self.reach
        return pairs.select("a", "b").mapInArrow(
            lambda batches: (
                _compare_batch(batch, chord_radius, summary_fn) for batch in batches
            ),
            schema,
        )


def _compare_batch(
    pairs: pa.RecordBatch, chord_radius: float, summary_fn: _SummaryFn
) -> pa.RecordBatch:
    results = []
    for row_indices in _batch_by_size(
        *(pairs[side].value_lengths().to_numpy() for side in "ab")
    ):
        a, b = _to_padded_arrays(pairs["a"], row_indices), _to_padded_arrays(
            pairs["b"], row_indices
        )
        # Translate to a nearby origin so that |p - q|^2 = |p|^2 + |q|^2 - 2pq is numerically stable.
        p, q = (side["position"] - a["position"][:, :1] for side in (a, b))
        partial_sq_dist = p @ (-2 * q.mT)
        partial_sq_dist += (q * q).sum(axis=2)[:, None]
        results.append(
            summary_fn(
                a,
                b,
                partial_sq_dist <= chord_radius**2 - (p * p).sum(axis=2, keepdims=True),
            )
        )
    return pa.record_batch(
        {
            name: np.concatenate([result[name] for result in results])
            for name in results[0]
        }
    )


def _batch_by_size(a_sizes: np.ndarray, b_sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the row indices of similarly sized cube pairs, batched for vectorized comparison."""
    log2_shapes, shape_ids = np.unique(
        np.ceil(np.log2([a_sizes, b_sizes])).astype(int), axis=1, return_inverse=True
    )
    for shape_id, log2_shape in enumerate(log2_shapes.T):
        row_indices = np.flatnonzero(shape_ids == shape_id)
        batch_size = max(1, _MAX_DISTANCES_PER_BATCH >> log2_shape.sum())
        yield from np.split(
            row_indices, range(batch_size, len(row_indices), batch_size)
        )


def _to_padded_arrays(cubes: pa.ListArray, row_indices: np.ndarray) -> _Arrays:
    """Return arrays with one row per cube, padded by repeating the last point with `sites` = 0."""
    offsets = cubes.offsets.to_numpy()
    points = cubes.values
    start = offsets[row_indices, None]
    stop = offsets[row_indices + 1, None]
    point_indices = start + np.arange((stop - start).max())
    clamped_indices = np.minimum(point_indices, stop - 1)
    columns = {
        field.name: points.field(field.name).to_numpy()[clamped_indices]
        for field in points.type
    }
    columns["sites"] *= point_indices < stop
    return {**columns, "position": np.stack([columns[axis] for axis in AXES], axis=2)}


def _index_sites(sites: DataFrame, chord_radius: float) -> tuple[DataFrame, DataFrame]:
    """Return the sites with unit vector and patch ID, and the distinct points with a `sites` count."""
    offset = 1 << (_PATCH_BITS - 1)
    if chord_radius / 2 * offset <= 1:
        raise ValueError("the radius must be at least 13 metres")
    x, y, z = (F.floor(F.col(axis) * (2 / chord_radius)) + offset for axis in AXES)
    patch_id = F.shiftleft(x, 2 * _PATCH_BITS) + F.shiftleft(y, _PATCH_BITS) + z
    sites = sites.withColumns(unit_vector("latitude", "longitude")).withColumn(
        "patch", patch_id
    )
    return sites, materialize(
        sites.groupBy(*AXES, "patch").agg(F.count("*").alias("sites"))
    )


def _iter_grid_levels(
    points: DataFrame, chord_radius: float, max_points: int, links_only: bool = False
) -> Iterator[_GridLevel]:
    """Yield successively finer grid levels, resolving each point pair at exactly one level.

    With `links_only`, pairs that cannot add an edge between patches are pruned once cubes are as
    small as patches.
    """
    pairs_to_split = known_edges = None
    for depth in itertools.count():
        cubes_per_unit = 2**depth / (_INITIAL_CUBE_EDGE * chord_radius)
        points = points.withColumns(
            {
                name: F.floor(F.col(axis) * cubes_per_unit)
                for name, axis in zip(_CUBE_KEYS, AXES)
            }
        )
        if pairs_to_split is None:
            pairs = _neighbouring_cubes(
                _aggregate_cubes(points), cubes_per_unit, chord_radius
            )
        else:
            pairs = _subdivide_pairs(pairs_to_split, _aggregate_cubes(points))

        is_oversized = F.greatest("a_points", "b_points") > max_points
        pairs = materialize(
            pairs.filter(
                _min_squared_distance(_bounding_box("a"), _bounding_box("b"))
                <= chord_radius**2
            )
            .withColumn(
                "whole",
                _max_squared_distance(_bounding_box("a"), _bounding_box("b"))
                <= chord_radius**2,
            )
            .withColumn(
                "split", ~F.col("whole") & is_oversized & F.lit(depth < _MAX_LEVEL)
            )
        )
        in_range_pairs = pairs.filter("whole")
        undecided_pairs = pairs.filter(~F.col("whole"))
        if links_only and 2**depth > _INITIAL_CUBE_EDGE:
            new_edges = in_range_pairs.select("a_first_patch", "b_first_patch")
            known_edges = (
                new_edges if known_edges is None else known_edges.union(new_edges)
            )
            undecided_pairs = materialize(
                _filter_unlinked_pairs(undecided_pairs, known_edges)
            )

        yield _GridLevel(
            points,
            in_range_pairs,
            undecided_pairs.filter(~F.col("split")),
            chord_radius,
        )
        pairs_to_split = undecided_pairs.filter("split")
        if pairs_to_split.isEmpty():
            return
        points = materialize(
            points.join(
                pairs_to_split.select(*_cube_key_columns("a")),
                list(_CUBE_KEYS),
                "left_semi",
            )
        )


def _aggregate_cubes(points: DataFrame) -> DataFrame:
    return points.groupBy(*_CUBE_KEYS).agg(
        F.count("*").alias("points"),
        F.sum("sites").alias("sites"),
        F.min("patch").alias("first_patch"),
        F.max("patch").alias("last_patch"),
        *(F.min(axis).alias(f"low_{axis}") for axis in AXES),
        *(F.max(axis).alias(f"high_{axis}") for axis in AXES),
    )


def _neighbouring_cubes(
    cubes: DataFrame, cubes_per_unit: float, chord_radius: float
) -> DataFrame:
    """Pair each cube with itself and with any of its 26 neighbours that may be in range."""
    margin = chord_radius * (1 + 1e-9)
    pairs = _prefix_columns("a", cubes)
    for axis in AXES:
        min_index = F.floor((F.col(f"a_low_{axis}") - margin) * cubes_per_unit)
        max_index = F.floor((F.col(f"a_high_{axis}") + margin) * cubes_per_unit)
        pairs = pairs.withColumn(
            f"b_cube_{axis}", F.explode(F.sequence(min_index, max_index))
        )
    return pairs.join(_prefix_columns("b", cubes), _prefix_names("b", _CUBE_KEYS))


def _subdivide_pairs(parent_pairs: DataFrame, child_cubes: DataFrame) -> DataFrame:
    """Expand each parent cube pair into at most 8 x 8 pairs of child cubes."""
    parent_keys = [f"parent_{axis}" for axis in AXES]
    children = child_cubes.withColumns(
        {p: F.shiftright(c, 1) for p, c in zip(parent_keys, _CUBE_KEYS)}
    )
    pairs = parent_pairs.select(
        *_prefix_names("a", _CUBE_KEYS), *_prefix_names("b", _CUBE_KEYS)
    )
    pairs = pairs.toDF(
        *_prefix_names("a", parent_keys), *_prefix_names("b", parent_keys)
    )
    for side in "ab":
        pairs = pairs.join(
            _prefix_columns(side, children), _prefix_names(side, parent_keys)
        ).drop(*_prefix_names(side, parent_keys))
    return pairs


def _filter_unlinked_pairs(pairs: DataFrame, known_edges: DataFrame) -> DataFrame:
    """Drop pairs of single-patch cubes whose patches are identical or already linked."""
    a_patch = F.col("a_first_patch")
    b_patch = F.col("b_first_patch")
    spans_multiple_patches = (a_patch != F.col("a_last_patch")) | (
        b_patch != F.col("b_last_patch")
    )
    flagged_pairs = pairs.join(
        known_edges.distinct().withColumn("linked", F.lit(True)),
        known_edges.columns,
        "left",
    )
    return flagged_pairs.filter(
        spans_multiple_patches | ((a_patch != b_patch) & F.isnull("linked"))
    )


def _prefix_names(side: str, names: Iterable[str]) -> list[str]:
    return [f"{side}_{name}" for name in names]


def _cube_key_columns(side: str) -> list[Column]:
    """Return the cube key columns for one side of a pair, aliased without the side prefix."""
    return [F.col(f"{side}_{name}").alias(name) for name in _CUBE_KEYS]


def _prefix_columns(side: str, df: DataFrame) -> DataFrame:
    return df.toDF(*_prefix_names(side, df.columns))


def _bounding_box(side: str) -> _Box:
    low, high = (
        [F.col(f"{side}_{bound}_{axis}") for axis in AXES] for bound in ("low", "high")
    )
    return low, high


def _min_squared_distance(a: _Box, b: _Box) -> Column:
    """Return the squared distance between the closest corners or faces of two bounding boxes."""
    return squared_norm(
        [
            F.greatest(a_low - b_high, b_low - a_high, F.lit(0.0))
            for a_low, a_high, b_low, b_high in zip(*a, *b)
        ]
    )


def _max_squared_distance(a: _Box, b: _Box) -> Column:
    """Return the squared distance between the farthest corners of two bounding boxes."""
    return squared_norm(
        [
            F.greatest(a_high - b_low, b_high - a_low)
            for a_low, a_high, b_low, b_high in zip(*a, *b)
        ]
    )
