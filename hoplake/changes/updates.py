"""Incrementally apply re-fetched and deleted listings to the silver and gold tables."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoplake.changes.snapshots import dated_silver_table
from hoplake.functions.clock import utc_day
from hoplake.operators.grouping import first_per_key, max_per_key
from hoplake.operators.joins import skew_join
from hoplake.plans.lake import Lake
from hoplake.schemas import DATE, LONG, STRING, TIMESTAMP_NTZ, build_schema
from hoplake.sources.parquet import PartitionedTable
from hoplake.sources.scratch import materialize, scratch_scope

# The latest update for an id is the one with the highest values in these columns, in this order.
UPDATE_ORDER = ("fetched_at", "update_id")


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each non-null id, regardless of arrival order."""
    keyed_df = updates.filter(F.isnotnull("id"))
    return first_per_key(keyed_df, ["id"], [F.desc(name) for name in UPDATE_ORDER])


@scratch_scope()
def apply_updates(lake: Lake, updates: DataFrame) -> None:
    """Apply updates to gold and silver. Idempotent and safe to retry after a partial failure.

    Applied versions, including deletes, are recorded and stale updates are ignored, so updates
    may be split across any number of calls, in any order.
    """
    schema = build_schema(id=STRING, fetched_at=TIMESTAMP_NTZ, update_id=LONG, day=DATE)
    update_log = lake.table("applied_updates", schema, "day")
    version = F.struct(*UPDATE_ORDER)
    applied_df = update_log.read().groupBy("id").agg(F.max(version).alias("known"))
    latest_df = get_latest_updates(updates).join(applied_df, "id", "left")
    latest_df = materialize(
        latest_df.filter(F.isnull("known") | (version >= F.col("known")))
    )
    new_df = latest_df.filter(~version.eqNullSafe(F.col("known")))
    update_log.append(new_df.withColumn("day", utc_day("fetched_at")))
    # Update gold first, because it needs the silver rows that are about to be replaced.
    update_gold(lake, lake.silver.recovered().read(), latest_df)
    upsert_silver(lake, latest_df)


@scratch_scope()
def upsert_silver(lake: Lake, updates: DataFrame) -> None:
    """Merge the latest update per id, replacing or deleting its rows in all country partitions.

    A country loaded from a dated snapshot keeps its `snapshot_date`, and new rows inherit it.
    """
    silver = dated_silver_table(lake).recovered()
    partition_cols = [lake.dataset.partition_by]
    dated_df = silver.read().filter(F.isnotnull("snapshot_date"))
    latest_df = lake.dataset.refine(get_latest_updates(updates))
    latest_df = skew_join(
        latest_df,
        max_per_key(dated_df, partition_cols, "snapshot_date"),
        partition_cols,
        "left",
    )
    silver.merge(materialize(latest_df), ["id"], deleted="is_deleted")


@scratch_scope()
def update_gold(lake: Lake, listings: DataFrame, updates: DataFrame) -> None:
    """Apply count deltas from `updates` to gold. `listings` holds the silver rows it aggregates.

    Only changed listings are aggregated, and groups that reach 0 are deleted. Adding deltas is not
    idempotent, so each updated group stores a fingerprint of its last change and skips a replay.
    """
    gold = _tracked_gold_table(lake).recovered()
    keys = list(lake.dataset.gold_keys)
    latest_df = lake.dataset.refine(get_latest_updates(updates))
    replaced_df = skew_join(listings, latest_df.select("id", "update_id"), ["id"])
    row_deltas = replaced_df.select(*keys, "update_id", F.lit(-1).alias("move")).union(
        latest_df.filter(~F.col("is_deleted")).select(*keys, "update_id", F.lit(1))
    )
    fingerprint = F.xxhash64(
        F.sum(F.xxhash64("update_id", "move").cast("decimal(28,0)"))
    )
    group_deltas = row_deltas.groupBy(*keys).agg(
        F.sum("move").alias("delta"), fingerprint.alias("change")
    )

    previous_count = F.when(F.col("delta") == 0, F.col("previous_count")).otherwise(
        F.zeroifnull("count")
    )
    changes = (
        skew_join(group_deltas, gold.read(), keys, "left")
        .filter(~F.col("change").eqNullSafe(F.col("last_change")))
        .select(
            *keys,
            (F.zeroifnull("count") + F.col("delta")).alias("count"),
            previous_count.alias("previous_count"),
            F.col("change").alias("last_change"),
        )
        .withColumn("emptied", F.col("count") <= 0)
    )
    gold.merge(materialize(changes), keys, deleted="emptied")


def gold_with_previous_counts(lake: Lake) -> DataFrame:
    """Read gold with each group's count before the last update that changed it."""
    gold_df = _tracked_gold_table(lake).read().drop("last_change")
    return gold_df.withColumn("previous_count", F.coalesce("previous_count", "count"))


def count_field_changes(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Count filled, cleared and altered values per field for ids present in both DataFrames.

    Each input must have one row per `id`, and `after_df` must have all columns of `before_df`.
    """

    def compare_field(name: str) -> Column:
        old = F.col(f"before.{name}")
        new = F.col(f"after.{name}")
        return F.struct(
            F.lit(name).alias("field_name"),
            (old.isNull() & new.isNotNull()).alias("filled"),
            (old.isNotNull() & new.isNull()).alias("cleared"),
            (old != new).alias("altered"),
        )

    change_counts = (
        F.count_if(flag).alias(flag) for flag in ("filled", "cleared", "altered")
    )
    return (
        before_df.alias("before")
        .join(after_df.alias("after"), "id")
        .select(
            F.inline(
                F.array(
                    *(compare_field(name) for name in before_df.columns if name != "id")
                )
            )
        )
        .groupBy("field_name")
        .agg(F.count("*").alias("listings"), *change_counts)
    )


def _tracked_gold_table(lake: Lake) -> PartitionedTable:
    """Return gold with change-tracking columns, null after a rebuild and ignored by other readers."""
    gold = lake.gold
    return replace(
        gold, schema=build_schema(gold.schema, previous_count=LONG, last_change=LONG)
    )
