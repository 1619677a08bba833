"""BI queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoplake.marts import locations, sketches, star
from hoplake.operators.grouping import roll_up_counts
from hoplake.plans.inputs import gold_rows
from hoplake.plans.lake import Lake
from hoplake.schemas import GOLD_KEYS
from hoplake.sources.tables import load


def location_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up counts by city and type, with city, state and country subtotals and a grand total."""
    return roll_up_counts(gold_rows(spark, data_dir), GOLD_KEYS)


def gold_sql_drill_down(
    spark: SparkSession, data_dir: str, country: str = "Veldoria"
) -> DataFrame:
    """Write the gold table and query it with SQL for one country's city shares."""
    lake = Lake.temporary(spark)
    lake.gold.overwrite(gold_rows(spark, data_dir))
    locations.register_gold_view(lake)
    return locations.city_shares(spark, country)


def gold_normalized_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold counts with spelling variants merged and ids deduplicated."""
    return locations.normalized_counts(load(spark, data_dir, "brewery_records"))


def gold_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill earlier snapshots, load the latest, and return daily facts joined to dimensions."""
    lake = Lake.temporary(spark)
    snapshots = load(spark, data_dir, "brewery_snapshots")
    snapshot_date = F.col("snapshot_date")
    latest_date = F.lit(snapshots.agg(F.max(snapshot_date)).first()[0])
    for batch_filter in (snapshot_date < latest_date, snapshot_date == latest_date):
        star.load_pulls(lake, snapshots.filter(batch_filter))
    return star.read_facts_with_dimensions(lake)


def type_mix_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a pivot table with one row per state and one count column per brewery type."""
    return locations.type_mix(gold_rows(spark, data_dir))


def top_cities_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's top ten cities by brewery count and the most common type in each."""
    return locations.top_cities(gold_rows(spark, data_dir))


def shared_website_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize hosts used by multiple listings, such as brewery groups and shared platforms."""
    return locations.shared_hosts(load(spark, data_dir, "brewery_records"))


def approx_distinct_breweries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct breweries per day and country from stored, mergeable sketches."""
    lake = Lake.temporary(spark)
    sketches.store_id_sketches(lake, load(spark, data_dir, "brewery_snapshots"))
    return sketches.distinct_ids_by_scope(sketches.id_sketches(lake).read())


def approx_frequent_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cities with at least 0.5% of records, as a quick check on a very large snapshot."""
    return sketches.frequent_cities(load(spark, data_dir, "brewery_records"))
