"""Exact nearest-neighbour search on the globe, with no distance limit."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from hoplake.functions.sphere import (
    AXES,
    canonical_longitude,
    great_circle_km,
    squared_norm,
    unit_vector,
)
from hoplake.operators.grouping import first_per_key
from hoplake.operators.joins import skew_join, union_all
from hoplake.schemas import DOUBLE, build_schema
from hoplake.sources.scratch import materialize

# Grid cubes at level n have edge length 4 ** (1 - n), from the whole globe to a few micrometres.
_FINEST_LEVEL = 21
_LEVELS = range(-1, _FINEST_LEVEL + 1)
# Tolerance for floating-point error in a search radius; about 0.1 micrometres.
_EPSILON = 2e-14
_Z_ORDER_BITS = 21
MAX_BROADCAST_SEARCHES = 50_000


def nearest_neighbours(
    sites: DataFrame, max_broadcast_searches: int = MAX_BROADCAST_SEARCHES
) -> DataFrame:
    """Return `id`, `nearest_id` and `distance_km` for each site.

    `sites` must have `latitude`, `longitude` and a unique `id`. Ties are broken by the smallest
    id. If there is only one site, its neighbour and distance are null.

    Co-located sites are each other's nearest neighbours and need no search. Every other point uses
    the distance to its neighbours on a space-filling curve as a search radius, and probes the grid
    cubes of matching size that this radius intersects (at most eight). Two points that share a
    much smaller cube get a much smaller radius, so each cube is probed by a bounded number of
    searches. The cost is therefore linear in the number of points, regardless of clustering.
    """
    coord_columns = ["latitude", "longitude"]
    sites = sites.withColumn("longitude", canonical_longitude(*coord_columns))
    points = (
        first_per_key(sites, coord_columns, ["id"], rows=2)
        .groupBy(*coord_columns)
        .agg(F.min("id").alias("first_id"), F.max("id").alias("second_id"))
        .withColumns(unit_vector(*coord_columns))
    )
    is_colocated = F.col("first_id") != F.col("second_id")
    points, searches_per_level = _materialize_and_count(
        _with_search_radius(points), ~is_colocated
    )

    other_id = F.when(F.col("id") == F.col("first_id"), F.col("second_id")).otherwise(
        F.col("first_id")
    )
    colocated_results = skew_join(
        sites, points.filter(is_colocated), coord_columns
    ).select("id", other_id.alias("nearest_id"), F.lit(0.0).alias("distance_km"))
    if not searches_per_level:
        return colocated_results

    query_points = points.filter(~is_colocated).withColumnRenamed("first_id", "id")
    search_results = (
        union_all(
            _find_candidates(
                query_points, points, searches_per_level, max_broadcast_searches
            )
        )
        .groupBy("id")
        .agg(F.min("candidate").alias("best"))
        .select("id", "best.nearest_id", "best.distance_km")
    )
    return colocated_results.union(search_results)


def _materialize_and_count(
    points: DataFrame, needs_search: Column
) -> tuple[DataFrame, dict[int, int]]:
    """Materialize `points` and count those matching `needs_search` per level in use, in one pass."""
    counts = F.array(
        *(F.count_if(needs_search & (F.col("level") == n)) for n in _LEVELS)
    )
    observation = Observation()
    materialized = materialize(points.observe(observation, counts.alias("sizes")))
    return materialized, {
        level: count for level, count in zip(_LEVELS, observation.get["sizes"]) if count
    }


def _with_search_radius(points: DataFrame) -> DataFrame:
    """Add `radius`, an upper bound on the chord to the nearest point, and its grid `level`."""
    z_order_columns = ["_coarse", "_fine"]
    z_ordered = (
        points.withColumns(dict(zip(z_order_columns, _z_order())))
        .repartitionByRange(*z_order_columns)
        .sortWithinPartitions(*z_order_columns)
        .drop(*z_order_columns)
    )
    with_radius = z_ordered.mapInArrow(
        _add_radius, build_schema(points.schema, radius=DOUBLE)
    )
    level = F.floor(1 - F.log(4.0, 2 * F.col("radius"))).cast("int")
    return with_radius.withColumn("level", F.least(level, F.lit(_FINEST_LEVEL)))


def _add_radius(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append `radius`: the chord to the nearer adjacent point, or the globe's diameter if none."""
    previous = sentinel = np.full((1, len(AXES)), np.inf)
    for batch in batches:
        points = np.column_stack([batch[axis] for axis in AXES])
        distances = np.linalg.norm(
            np.diff(np.vstack([previous, points, sentinel]), axis=0), axis=1
        )
        radius = np.minimum(distances[:-1], distances[1:]).clip(max=2) + _EPSILON
        previous = points[-1:]
        yield batch.append_column("radius", pa.array(radius))


def _z_order() -> tuple[Column, Column]:
    """Return the Z-order index as two words that each interleave 21 bits per axis."""
    base = 1 << _Z_ORDER_BITS
    quantized = [F.floor((F.col(axis) + 1) / 2 * (base * base - 1)) for axis in AXES]

    def interleave_bits(coords: list[Column]) -> Column:
        # Parsing binary digits as octal spreads the bits three positions apart.
        x, y, z = (F.conv(F.bin(coord), 8, 10).cast("long") for coord in coords)
        return x * 4 + y * 2 + z

    return (
        interleave_bits([F.shiftright(coord, _Z_ORDER_BITS) for coord in quantized]),
        interleave_bits([coord % base for coord in quantized]),
    )


def _find_candidates(
    query_points: DataFrame,
    points: DataFrame,
    searches_per_level: dict[int, int],
    max_broadcast: int,
) -> list[DataFrame]:
    """Return the points within each query point's radius, as `id` and `candidate`.

    Points must be replicated once per level in use, but most levels serve only a few outliers.
    Those query points are broadcast, up to `max_broadcast` in total, so that `points` is shuffled
    only for the few dense levels.
    """
    sparse_levels = []
    dense_levels = []
    cumulative_count = 0
    for level, count in sorted(searches_per_level.items(), key=lambda item: item[1]):
        cumulative_count += count
        (sparse_levels if cumulative_count <= max_broadcast else dense_levels).append(
            level
        )
    return [
        _search_within_radius(query_points, points, levels, join_hint)
        for levels, join_hint in ((sparse_levels, "broadcast"), (dense_levels, "merge"))
        if levels
    ]


def _search_within_radius(
    query_points: DataFrame, points: DataFrame, levels: list[int], join_hint: str
) -> DataFrame:
    def to_cube_index(position: Column) -> Column:
        return F.floor(position * F.col("cubes_per_unit"))

    cubes_per_unit = F.pow(4.0, F.col("level") - 1)
    probes = query_points.filter(F.col("level").isin(levels))
    probes = probes.withColumn("cubes_per_unit", cubes_per_unit)
    for axis in AXES:
        cube_range = F.sequence(
            to_cube_index(F.col(axis) - F.col("radius")),
            to_cube_index(F.col(axis) + F.col("radius")),
        )
        probes = probes.withColumn(f"cube_{axis}", F.explode(cube_range))
    # The join key is a hash of the cube. Collisions only add candidates that the radius filter drops.
    probes = probes.withColumn(
        "cube", F.xxhash64("level", *(f"cube_{axis}" for axis in AXES))
    )

    indexed_points = (
        points.withColumn("level", F.explode(F.lit(levels)))
        .withColumn("cubes_per_unit", cubes_per_unit)
        .select(
            F.xxhash64("level", *(to_cube_index(F.col(axis)) for axis in AXES)).alias(
                "cube"
            ),
            F.col("first_id").alias("nearest_id"),
            *(
                F.col(name).alias(f"other_{name}")
                for name in (*AXES, "latitude", "longitude")
            ),
        )
    )
    squared_chord = squared_norm(
        [F.col(axis) - F.col(f"other_{axis}") for axis in AXES]
    )
    distance = great_circle_km(
        "latitude", "longitude", "other_latitude", "other_longitude"
    )
    candidate = F.struct(distance.alias("distance_km"), "nearest_id")
    is_other_point = (F.col("latitude") != F.col("other_latitude")) | (
        F.col("longitude") != F.col("other_longitude")
    )
    # Only a whole-globe search can fail to find another point. Keep its self-match as a null
    # candidate so that the site stays in the result.
    should_keep = is_other_point | (F.col("radius") >= 2)
    return (
        indexed_points.join(probes.hint(join_hint), "cube")
        .filter((squared_chord <= F.col("radius") * F.col("radius")) & should_keep)
        .select(
            "id",
            F.when(F.col("id") != F.col("nearest_id"), candidate).alias("candidate"),
        )
    )
