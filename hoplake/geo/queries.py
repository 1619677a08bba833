"""Geospatial queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hoplake.geo import maps, misplaced
from hoplake.geo.sites import sites
from hoplake.operators.nearest import nearest_neighbours
from hoplake.operators.proximity import cluster_within_radius, count_within_radius
from hoplake.sources.scratch import materialize
from hoplake.sources.tables import load


def _materialize_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize one point per geocoded brewery, since spatial searches read them repeatedly."""
    return materialize(sites(load(spark, data_dir, "brewery_records")))


def map_grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count breweries on a latitude/longitude grid at three zoom levels, for heat maps."""
    return maps.grid_density(load(spark, data_dir, "brewery_records"))


def city_map_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one map marker per city, with its brewery count and median position."""
    return maps.city_markers(load(spark, data_dir, "brewery_records"))


def misplaced_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records over 100 km from their city's median position, e.g. due to swapped axes."""
    return misplaced.find_coordinate_outliers(load(spark, data_dir, "brewery_records"))


def coordinate_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid and outlier coordinates and correct those caused by simple data entry errors."""
    return misplaced.suggest_coordinate_corrections(
        load(spark, data_dir, "brewery_records")
    )


def map_stratified_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return a weighted sample of up to 100 geocoded breweries per country, sized for a BI map."""
    return maps.sample_by_country(load(spark, data_dir, "brewery_records"), seed=seed)


def nearest_brewery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each geocoded brewery's nearest neighbour and the distance to it."""
    return nearest_neighbours(_materialize_sites(spark, data_dir))


def breweries_within_radius(
    spark: SparkSession, data_dir: str, radius_km: float = 0.5
) -> DataFrame:
    """Count competitors within a radius of each geocoded brewery (500 metres by default)."""
    return count_within_radius(_materialize_sites(spark, data_dir), radius_km)


def brewery_districts(
    spark: SparkSession, data_dir: str, radius_km: float = 0.25
) -> DataFrame:
    """Cluster breweries into districts by linking those within a radius (250 metres by default)."""
    districts = cluster_within_radius(_materialize_sites(spark, data_dir), radius_km)
    return districts.toDF("id", "district_id", "district_size")
