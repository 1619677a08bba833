"""Data quality reports over the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hoplake.plans import stages
from hoplake.plans.inputs import lake_with_bronze
from hoplake.plans.lake import BREWERIES, Lake
from hoplake.quality import addresses, bronze, records, repair
from hoplake.sources.tables import load, load_repartitioned


def bronze_payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each bronze payload to trace invalid silver rows back to their source page."""
    return bronze.audit_payloads(load_repartitioned(spark, data_dir, "bronze_pages"))


def bronze_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types returned by the API against the expected schema."""
    return bronze.detect_schema_drift(
        load_repartitioned(spark, data_dir, "bronze_pages")
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile record counts per country across bronze, silver and gold."""
    lake = lake_with_bronze(spark, data_dir)
    stages.build_silver(lake)
    stages.build_gold(lake)
    return bronze.reconcile_layers(lake)


def record_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, cardinality and length of each raw field."""
    return records.profile_columns(load(spark, data_dir, "brewery_records"))


def coordinate_cast_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit coordinates per country for cast failures and invalid positions."""
    return records.audit_coordinates(load(spark, data_dir, "brewery_records"))


def street_address_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that lose information when silver drops `street`."""
    return records.find_street_mismatches(load(spark, data_dir, "brewery_records"))


def duplicate_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids that gold counts more than once, as exact duplicates or conflicting versions."""
    return records.find_duplicate_ids(load(spark, data_dir, "brewery_records"))


def silver_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a silver table deduplicated by id, keeping the most complete record."""
    silver = Lake.temporary(spark).silver
    deduplicated = repair.deduplicate_by_completeness(
        load(spark, data_dir, "brewery_records")
    )
    silver.overwrite(BREWERIES.refine(deduplicated))
    return silver.read()


def location_repair_by_postal_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing states and cities from records with the same postal code."""
    return repair.repair_locations(load(spark, data_dir, "brewery_records"))


def address_standardization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse addresses and standardize postal codes and phone numbers to each country's format."""
    return addresses.standardize_addresses(
        load_repartitioned(spark, data_dir, "brewery_records")
    )
