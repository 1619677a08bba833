"""Type 2 slowly changing dimension (SCD) that preserves the history lost to daily overwrites.

A version stays open while an id's tracked fields are unchanged across consecutive snapshots.
`valid_to` is the date of the first snapshot without that version, or null while it is open. The
table is partitioned by `valid_to`, so a merge touches only open versions whatever the history size.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoplake.changes.snapshots import Pulls
from hoplake.errors import OutOfOrderError
from hoplake.operators.gates import require_non_empty
from hoplake.operators.grouping import first_per_key
from hoplake.plans.lake import Lake
from hoplake.schemas import DATE, STRING, build_schema
from hoplake.sources.parquet import PartitionedTable
from hoplake.sources.scratch import materialize, scratch_scope

TRACKED = ("country", "state", "city", "brewery_type", "name")
VERSION_SCHEMA = build_schema(
    id=STRING, valid_from=DATE, valid_to=DATE, **dict.fromkeys(TRACKED, STRING)
)


def version_history(lake: Lake) -> PartitionedTable:
    return lake.table("version_history", VERSION_SCHEMA, partition_by="valid_to")


def versions(snapshots: DataFrame) -> DataFrame:
    """Build the version history from any number of snapshots in one pass, for an initial load."""
    pulls = Pulls.of(snapshots)
    daily_df = _deduplicate_daily_rows(snapshots).withColumn(
        "pull", pulls.number_of("snapshot_date")
    )
    id_window = Window.partitionBy("id").orderBy("pull")
    tracked_fields = F.struct(*TRACKED)

    def matches_adjacent(offset: int):
        is_adjacent = (
            F.lag("pull", offset).over(id_window).eqNullSafe(F.col("pull") - offset)
        )
        return is_adjacent & F.lag(tracked_fields, offset).over(id_window).eqNullSafe(
            tracked_fields
        )

    opened_on = F.when(~matches_adjacent(1), F.col("snapshot_date"))
    return (
        daily_df.withColumns({"opened_on": opened_on, "closes": ~matches_adjacent(-1)})
        .withColumn("valid_from", F.max("opened_on").over(id_window))
        .filter("closes")
        .withColumn("valid_to", pulls.date_of(F.col("pull") + 1))
        .select(*VERSION_SCHEMA.names)
    )


@scratch_scope()
def merge_snapshot(lake: Lake, snapshot: DataFrame, snapshot_date: date) -> None:
    """Merge the latest snapshot, closing versions it no longer contains and opening new ones.

    The merge is idempotent and safe to retry after a partial failure.
    """
    history = version_history(lake).recovered()
    merge_date = F.lit(snapshot_date)
    require_non_empty(snapshot, f"the pull of {snapshot_date}")
    recent_df = history.read().filter(
        F.isnull("valid_to") | (F.col("valid_to") >= merge_date)
    )
    if not recent_df.filter(
        F.greatest("valid_from", "valid_to") > merge_date
    ).isEmpty():
        raise OutOfOrderError(
            f"{history.path} already holds a pull later than {snapshot_date}"
        )

    # Ignore opens and closes on the merge date to get the state as of the previous snapshot.
    previous_df = recent_df.filter(F.col("valid_from") < merge_date).select(
        "id", *TRACKED, "valid_from"
    )
    incoming_df = _deduplicate_daily_rows(
        snapshot.withColumn("snapshot_date", merge_date)
    )
    merged_df = materialize(
        previous_df.union(incoming_df.select("id", *TRACKED, "snapshot_date"))
        .groupBy("id", *TRACKED)
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.when(F.max("valid_from") < merge_date, merge_date).alias("valid_to"),
        )
    )
    # Write closed versions before replacing the open partition, so an interruption loses no data.
    for valid_to in (snapshot_date, None):
        history.replace_partitions(merged_df, [valid_to])


def _deduplicate_daily_rows(snapshots: DataFrame) -> DataFrame:
    """Keep the first row per non-null id and snapshot date, ordered by the tracked fields."""
    keyed_df = snapshots.filter(F.isnotnull("id")).select(
        "id", "snapshot_date", *TRACKED
    )
    order = [F.asc_nulls_last(name) for name in TRACKED]
    return first_per_key(keyed_df, ["id", "snapshot_date"], order)
