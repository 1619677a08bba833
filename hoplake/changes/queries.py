"""Incremental loads and change reports over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoplake.changes import history, snapshots, updates
from hoplake.plans.inputs import lake_with_silver, silver_rows
from hoplake.plans.lake import BREWERIES, Lake
from hoplake.quality.repair import deduplicate_by_completeness
from hoplake.sources.tables import load


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge re-fetched and deleted listings into silver and return the table."""
    lake = lake_with_silver(spark, data_dir)
    updates.upsert_silver(lake, load(spark, data_dir, "brewery_updates"))
    return lake.silver.read()


def gold_incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update gold incrementally from changed listings and return it with its previous counts."""
    lake = Lake.temporary(spark)
    listings = silver_rows(spark, data_dir)
    lake.gold.overwrite(lake.dataset.aggregate(listings))
    updates.update_gold(lake, listings, load(spark, data_dir, "brewery_updates"))
    return updates.gold_with_previous_counts(lake)


def update_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields that updates would fill, clear or alter, to catch a bad feed pre-merge."""
    existing_df = deduplicate_by_completeness(load(spark, data_dir, "brewery_records"))
    latest_df = updates.get_latest_updates(load(spark, data_dir, "brewery_updates"))
    upserts_df = latest_df.filter(~F.col("is_deleted"))
    return updates.count_field_changes(
        BREWERIES.refine(existing_df), BREWERIES.refine(upserts_df)
    )


def silver_replace_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the country partitions present in each daily snapshot and return silver."""
    lake = Lake.temporary(spark)
    snapshots_df = load(spark, data_dir, "brewery_snapshots")
    for day in snapshots.Pulls.of(snapshots_df).dates:
        snapshots.replace_countries(
            lake, snapshots_df.filter(F.col("snapshot_date") == day)
        )
    return snapshots.dated_silver_table(lake).read()


def silver_compaction(
    spark: SparkSession, data_dir: str, rows_per_file: int = 5000
) -> DataFrame:
    """Append each snapshot to silver separately, compact, and return rows with their `file`."""
    lake = Lake.temporary(spark)
    snapshots_df = load(spark, data_dir, "brewery_snapshots")
    silver = snapshots.dated_silver_table(lake)
    for day in snapshots.Pulls.of(snapshots_df).dates:
        silver.append(
            lake.dataset.refine(snapshots_df.filter(F.col("snapshot_date") == day))
        )
    silver.compact(rows_per_file)
    return silver.read_with_files()


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings added, removed or changed in each daily snapshot."""
    return snapshots.diff_snapshots(load(spark, data_dir, "brewery_snapshots"))


def silver_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD type 2 history by bulk loading earlier snapshots, then merging the latest."""
    lake = Lake.temporary(spark)
    snapshots_df = load(spark, data_dir, "brewery_snapshots")
    table = history.version_history(lake)
    date_col = F.col("snapshot_date")
    latest_date = snapshots_df.agg(F.max(date_col)).first()[0]
    if latest_date is not None:
        table.overwrite(history.versions(snapshots_df.filter(date_col < latest_date)))
        history.merge_snapshot(
            lake, snapshots_df.filter(date_col == latest_date), latest_date
        )
    return table.read()


def gold_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings per snapshot, country and type, with the change from the previous snapshot."""
    return snapshots.daily_trend(load(spark, data_dir, "brewery_snapshots"))


def incomplete_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshots missing over half of a country's rows, which a silver overwrite would lose."""
    return snapshots.find_incomplete_pulls(load(spark, data_dir, "brewery_snapshots"))


def type_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between brewery types, such as planned to open or open to closed."""
    return snapshots.transitions(load(spark, data_dir, "brewery_snapshots"))
