"""Cluster sites into compact territories using spherical k-means.

Each k-means iteration is a full scan. To limit the number of scans, the centroids are first
fitted to the sites aggregated on a one-degree grid (at most 65,341 rows), and the full data is
only used to refine them.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoplake.functions.sphere import AXES, unit_vector
from hoplake.geo.sites import POINT

_KMEANS_NUM_INITS = 4
_KMEANS_MAX_ITERATIONS = 100


def assign_territories(
    sites: DataFrame, num_territories: int = 25, tolerance: float = 0.005, seed: int = 0
) -> DataFrame:
    """Return the zero-based `territory` and its centroid in degrees for each site `id`.

    No territory is empty, and each site is assigned to its nearest centroid. Fitting stops when
    another iteration would reduce the total squared distance by at most the fraction `tolerance`.
    With fewer distinct points than `num_territories`, each point gets its own territory.
    `sites` is scanned once per iteration.
    """
    sites = sites.withColumns(unit_vector(*POINT))
    distinct_points = (
        sites.select(*AXES).distinct().limit(num_territories + 1).collect()
    )
    if len(distinct_points) <= num_territories:
        centroids = np.array(sorted(distinct_points) or [(1.0, 0.0, 0.0)])
    else:
        centroids = _refine_centroids(
            sites,
            _fit_initial_centroids(sites, num_territories, seed),
            num_territories,
            tolerance,
        )

    x, y, z = centroids.T
    coords_radians = {
        "latitude": np.arctan2(z, np.hypot(x, y)),
        "longitude": np.arctan2(y, x),
    }
    return _with_nearest_centroid(sites, centroids).select(
        "id",
        "territory",
        *(
            F.get(F.lit(np.degrees(values).tolist()), "territory").alias(
                f"centre_{name}"
            )
            for name, values in coords_radians.items()
        ),
    )


def _with_nearest_centroid(sites: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the nearest centroid's index as `territory` and the squared distance to it as `gap`."""
    distance_exprs = (
        " + ".join(
            f"pow({axis} - ({value!r}D), 2)" for axis, value in zip(AXES, centroid)
        )
        for centroid in centroids.tolist()
    )
    return (
        sites.withColumn("gaps", F.expr(f"array({', '.join(distance_exprs)})"))
        .withColumn("gap", F.array_min("gaps"))
        .withColumn("territory", F.array_position("gaps", F.col("gap")).cast("int") - 1)
    )


def _refine_centroids(
    sites: DataFrame, centroids: np.ndarray, num_territories: int, tolerance: float
) -> np.ndarray:
    """Run k-means on all sites until no territory is empty and it converges within `tolerance`."""
    while True:
        assigned = _with_nearest_centroid(sites, centroids)
        totals = assigned.groupBy("territory").agg(
            *(F.sum(name) for name in (*AXES, "gap"))
        )
        totals = np.array(sorted(totals.collect()))
        active_centroids = centroids[totals[:, 0].astype(int)]
        sums = totals[:, 1:4]
        cost = totals[:, 4].sum()
        if len(active_centroids) < num_territories:
            # Reseed empty clusters with the sites farthest from their centroids.
            farthest = assigned.filter(F.col("gap") > 0).select("gap", *AXES).distinct()
            farthest = farthest.orderBy(F.desc("gap"), *AXES).limit(
                num_territories - len(active_centroids)
            )
            centroids = np.vstack([active_centroids, *farthest.select(*AXES).collect()])
            if len(centroids) == len(active_centroids):
                return active_centroids
            continue
        updated_centroids = _normalize_vectors(sums, active_centroids)
        cost_reduction = np.linalg.norm(sums, axis=1) @ np.square(
            updated_centroids - active_centroids
        ).sum(axis=1)
        if cost_reduction <= tolerance * cost:
            return active_centroids
        centroids = updated_centroids


def _fit_initial_centroids(
    sites: DataFrame, num_territories: int, seed: int
) -> np.ndarray:
    """Return the best of several k-means++ fits to the site vectors summed per one-degree cell."""
    cells = sites.groupBy(*(F.floor(name) for name in POINT)).agg(
        *(F.sum(axis) for axis in AXES)
    )
    sums = np.array(sorted(cells.collect()))[:, 2:]
    weights = np.linalg.norm(sums, axis=1)
    points = sums / weights[:, None]
    rng = np.random.default_rng(seed)

    def fit_kmeans() -> np.ndarray:
        centroids = []
        sq_distances = np.full(len(points), 4.0)
        while len(centroids) < num_territories and sq_distances.any():
            centroids.append(
                rng.choice(points, p=weights * sq_distances / (weights @ sq_distances))
            )
            sq_distances = np.minimum(
                sq_distances, np.square(points - centroids[-1]).sum(axis=1)
            )
        centroids = np.array(centroids)
        for _ in range(_KMEANS_MAX_ITERATIONS):
            totals = np.zeros_like(centroids)
            np.add.at(totals, (points @ centroids.T).argmax(axis=1), sums)
            centroids, previous_centroids = (
                _normalize_vectors(totals, centroids),
                centroids,
            )
            if np.array_equal(centroids, previous_centroids):
                break
        return centroids

    candidates = (fit_kmeans() for _ in range(_KMEANS_NUM_INITS))
    return max(candidates, key=lambda centroids: (sums @ centroids.T).max(axis=1).sum())


def _normalize_vectors(vectors: np.ndarray, fallback: np.ndarray) -> np.ndarray:
    """Scale each vector to unit length. Zero vectors have no direction and use `fallback`."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, norms, out=fallback.copy(), where=norms > 0)
