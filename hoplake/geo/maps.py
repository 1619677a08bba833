"""Aggregations and samples for map layers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoplake.functions.logic import all_non_empty
from hoplake.geo.sites import POINT, located, with_point
from hoplake.operators.columns import null_if_empty
from hoplake.operators.quantiles import exact_percentiles
from hoplake.operators.sampling import stratified_sample
from hoplake.schemas import CITY_KEYS


def grid_density(records: DataFrame, zooms: Sequence[int] = (0, 3, 6)) -> DataFrame:
    """Count geocoded records per grid cell. At zoom z, each side of a cell is 2 ** -z degrees."""
    max_zoom = max(zooms)
    axes = {"cell_y": "latitude", "cell_x": "longitude"}
    cell_cols = [
        F.floor(F.col(coord) * 2**max_zoom).alias(axis) for axis, coord in axes.items()
    ]
    cell_counts = located(records).groupBy(*cell_cols).count()
    # Roll up coarser zoom levels from the finest grid so the records are counted only once.
    scale = F.pow(2, max_zoom - F.col("zoom"))
    return (
        cell_counts.withColumn("zoom", F.explode(F.lit(list(zooms))))
        .groupBy(
            "zoom",
            *(F.floor(F.col(axis) / scale).cast("int").alias(axis) for axis in axes),
        )
        .agg(F.sum("count").alias("count"))
    )


def city_markers(records: DataFrame) -> DataFrame:
    """Return each city's record `count`, geocoded record count (`located`) and median position.

    The median is used because, unlike the mean, it is robust to outlier coordinates.
    """
    return exact_percentiles(
        with_point(records.filter(all_non_empty(CITY_KEYS))),
        CITY_KEYS,
        {axis: (f"point.{axis}", 50) for axis in POINT},
        F.count("*").alias("count"),
        F.count("point").alias("located"),
    )


def sample_by_country(records: DataFrame, size: int = 100, seed: int = 0) -> DataFrame:
    """Sample up to `size` geocoded listings per country, each with its sampling `weight`."""
    listings = located(null_if_empty(records, "country").filter(F.isnotnull("id")))
    return stratified_sample(
        listings.select("country", "id", *POINT), ["country"], size, seed
    )
