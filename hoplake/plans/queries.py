"""Queries that run the layer jobs on a data directory's tables, each in its own temporary lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoplake.operators import gates
from hoplake.operators.columns import cast_columns, drop_columns
from hoplake.plans import daily, stages
from hoplake.plans.inputs import (
    gold_rows,
    lake_with_bronze,
    lake_with_silver,
    silver_rows,
)
from hoplake.plans.lake import BREWERIES, Lake
from hoplake.plans.ledger import Stage
from hoplake.plans.quarantine import publish_with_quarantine, quarantine_summary
from hoplake.schemas import DATE, RECORD_SCHEMA, REQUIRED_FIELDS, build_schema
from hoplake.sources.api import RecordedApi
from hoplake.sources.scratch import materialize
from hoplake.sources.tables import load, load_repartitioned


def _recorded_api(spark: SparkSession, data_dir: str) -> RecordedApi:
    return RecordedApi(load(spark, data_dir, "api_responses"))


def api_fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome and attempt count of each page request in each run."""
    pages = _recorded_api(spark, data_dir).fetch_all_dates()
    return pages.select("run_date", "url", "attempts", "status", "outcome")


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run bronze ingestion for every date and return the latest complete set of pages."""
    lake = Lake.temporary(spark)
    api = _recorded_api(spark, data_dir)
    for run_date in api.run_dates():
        daily.refresh(lake, api, run_date, until=Stage.BRONZE)
    pages = lake.bronze.pages_with_origin(stages.PAGE_ORIGIN_SCHEMA)
    return pages.withColumn("elements", F.json_array_length("payload").cast("long"))


def silver_refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table from the bronze pages and return it."""
    lake = lake_with_bronze(spark, data_dir)
    stages.build_silver(lake)
    return lake.silver.read()


def silver_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether the silver table passes the required-field check, and its invalid row count."""
    silver_table = lake_with_silver(spark, data_dir).silver
    validation_df = materialize(
        gates.check_fields(silver_table.read(), REQUIRED_FIELDS)
    )
    gates.log_invalid_rows(validation_df, silver_table.path)
    return validation_df


def silver_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that fail the required-field check, with their missing fields."""
    silver_df = silver_rows(spark, data_dir).select(*REQUIRED_FIELDS, "name")
    return gates.filter_invalid_rows(silver_df, REQUIRED_FIELDS)


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish with invalid records quarantined and return each table's row count per country."""
    lake = Lake.temporary(spark)
    publish_with_quarantine(lake, load_repartitioned(spark, data_dir, "bronze_pages"))
    return quarantine_summary(lake)


def gold_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the gold table: silver row counts by country, state, city and brewery type."""
    lake = lake_with_silver(spark, data_dir)
    stages.build_gold(lake)
    return lake.gold.read()


def medallion_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline for every date and return gold from the latest successful run."""
    lake = Lake.temporary(spark)
    api = _recorded_api(spark, data_dir)
    for run_date in api.run_dates():
        daily.refresh(lake, api, run_date)
    return lake.gold.read()


def medallion_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily run's failed stage, if any, and the layer row counts after the run."""
    lake = Lake.temporary(spark)
    api = _recorded_api(spark, data_dir)
    daily.backfill(lake, api, api.run_dates())
    return daily.run_reports(lake).read().drop("reason")


def medallion_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold rows that each daily run publishes when stopped after silver and restarted."""
    lake = Lake.temporary(spark)
    api = _recorded_api(spark, data_dir)
    schema = build_schema(build_schema(run_date=DATE), lake.dataset.gold_schema)
    archive_table = lake.table("gold_archive", schema, partition_by="run_date")
    for run_date in api.run_dates():
        daily.refresh(lake, api, run_date, until=Stage.SILVER)
        if daily.restart(lake, run_date).failed_stage is None:
            archive_table.overwrite_partitions(
                lake.gold.read().withColumn("run_date", F.lit(run_date))
            )
    return archive_table.read()


def count_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gold counts directly from the full extract, with no intermediate writes."""
    return gold_rows(spark, data_dir)


def scan_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw records from the bronze JSON files using the fixed record schema."""
    return lake_with_bronze(spark, data_dir).bronze.records(RECORD_SCHEMA)


def sink_parquet_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full extract to a Parquet table partitioned by country and read it back."""
    return lake_with_silver(spark, data_dir).silver.read()


def cast_to_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the full extract's coordinates to double. Non-numeric values become null."""
    return cast_columns(load(spark, data_dir, "brewery_records"), BREWERIES.casts)


def drop_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full extract without the columns excluded from silver."""
    return drop_columns(load(spark, data_dir, "brewery_records"), BREWERIES.dropped)


def count_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the full extract that would fail validation, without overwriting silver."""
    return gates.check_fields(silver_rows(spark, data_dir), REQUIRED_FIELDS).select(
        "invalid_rows"
    )


def gate_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full extract's row count and whether there is any data to publish."""
    return gates.check_non_empty(load(spark, data_dir, "brewery_records"))
