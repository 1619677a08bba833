"""Input DataFrames and temporary lakes shared by queries across packages."""

from pyspark.sql import DataFrame, SparkSession

from hoplake.plans.lake import BREWERIES, Lake
from hoplake.sources.tables import load


def silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform the full extract into silver rows without writing them."""
    return BREWERIES.refine(load(spark, data_dir, "brewery_records"))


def gold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the full extract into gold counts without writing them."""
    return BREWERIES.aggregate(silver_rows(spark, data_dir))


def lake_with_bronze(spark: SparkSession, data_dir: str) -> Lake:
    """Create a temporary lake with the raw pages loaded into bronze."""
    lake = Lake.temporary(spark)
    lake.bronze.land(load(spark, data_dir, "bronze_pages").select("line_id", "payload"))
    return lake


def lake_with_silver(spark: SparkSession, data_dir: str) -> Lake:
    """Create a temporary lake with the full extract loaded into silver."""
    lake = Lake.temporary(spark)
    lake.silver.overwrite(silver_rows(spark, data_dir))
    return lake
