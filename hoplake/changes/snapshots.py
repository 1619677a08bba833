"""Compare and load daily full snapshots (pulls). Days without a snapshot are skipped."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoplake.functions.logic import constant_array, bit_mask
from hoplake.operators.columns import null_if_empty
from hoplake.plans.lake import Lake
from hoplake.schemas import DATE, RECORD_FIELDS, build_schema
from hoplake.sources.parquet import PartitionedTable

_PULLS_PER_WORD = 64


@dataclass(frozen=True)
class Pulls:
    """Snapshot dates in ascending order, indexed from 0. There is at most one snapshot per day."""

    dates: tuple[date, ...]

    @classmethod
    def of(cls, snapshots: DataFrame) -> "Pulls":
        date_rows = snapshots.select("snapshot_date").distinct().collect()
        return cls(tuple(sorted(row.snapshot_date for row in date_rows)))

    def number_of(self, date_col: str) -> Column:
        first_date = min(self.dates, default=date(1970, 1, 1))
        index_by_offset = {
            (day - first_date).days: index for index, day in enumerate(self.dates)
        }
        lookup = map(index_by_offset.get, range(max(index_by_offset, default=0) + 1))
        return F.get(
            constant_array(lookup, "int"), F.datediff(date_col, F.lit(first_date))
        )

    def as_array(self) -> Column:
        return constant_array(self.dates, "date")

    def date_of(self, index: Column) -> Column:
        """Return the snapshot date at `index`, or null if the index is out of range."""
        return F.get(self.as_array(), index)


def diff_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the ids 'added', 'removed' or 'changed' between consecutive snapshots.

    Each id is compared by its set of distinct rows, so exact duplicates have no effect. Rows are
    shuffled as hashes and snapshot membership as bitmaps, so an unchanged listing collapses to
    one small row per 64-bit word in the first aggregation.
    """
    pulls = Pulls.of(snapshots)
    pull = F.col("pull")

    def word_index(index: Column) -> Column:
        return F.floor(index / _PULLS_PER_WORD).cast("int")

    def pull_mask(index: Column) -> Column:
        return F.when(word_index(index) == F.col("word"), bit_mask(index)).otherwise(0)

    row_hash = F.unhex(F.sha2(F.to_json(F.array(*RECORD_FIELDS)), 256))
    bitmaps_by_hash = (
        snapshots.filter(F.isnotnull("id"))
        .select(
            "id",
            row_hash.alias("content"),
            pulls.number_of("snapshot_date").alias("pull"),
        )
        .withColumn(
            "word", F.explode(F.sequence(word_index(pull), word_index(pull + 1)))
        )
        .groupBy("id", "word", "content")
        .agg(
            F.bit_or(pull_mask(pull)).alias("now"),
            F.bit_or(pull_mask(pull + 1)).alias("before"),
        )
    )
    bitmaps_by_id = bitmaps_by_hash.groupBy("id", "word").agg(
        F.bit_or(F.col("now").bitwiseXOR(F.col("before"))).alias("differs"),
        F.bit_or("now").alias("now"),
        F.bit_or("before").alias("before"),
    )
    change_type = (
        F.when(F.getbit("before", "bit") == 0, "added")
        .when(F.getbit("now", "bit") == 0, "removed")
        .otherwise("changed")
    )
    return (
        bitmaps_by_id.withColumn(
            "bit", F.explode(F.sequence(F.lit(0), F.lit(_PULLS_PER_WORD - 1)))
        )
        .withColumn("pull", F.col("word") * _PULLS_PER_WORD + F.col("bit"))
        .filter(
            (F.getbit("differs", "bit") == 1) & pull.between(1, len(pulls.dates) - 1)
        )
        .select(
            pulls.date_of(pull).alias("snapshot_date"),
            "id",
            pulls.date_of(pull - 1).alias("previous_date"),
            change_type.alias("change_type"),
        )
    )


def daily_trend(snapshots: DataFrame) -> DataFrame:
    """Return zero-filled counts per snapshot, country and type, with changes between snapshots."""
    keys = ["country", "brewery_type"]
    previous_count = F.lag("count").over(
        Window.partitionBy(*keys).orderBy("snapshot_date")
    )
    count_change = F.col("count") - previous_count
    return _count_per_pull(snapshots, keys).withColumns(
        {
            "count_change": count_change,
            "change_rate": F.try_divide(count_change, previous_count),
        }
    )


def find_incomplete_pulls(
    snapshots: DataFrame, min_ratio: float = 0.5, lookback: int = 7
) -> DataFrame:
    """Find snapshots where a country's row count is below `min_ratio` of its recent maximum.

    Unlike a comparison with only the previous snapshot, this also flags consecutive bad snapshots.
    """
    lookback_window = (
        Window.partitionBy("country")
        .orderBy("snapshot_date")
        .rowsBetween(-lookback, -1)
    )
    return (
        _count_per_pull(snapshots, ["country"])
        .withColumnRenamed("count", "records")
        .withColumn("expected_records", F.max("records").over(lookback_window))
        .filter(F.col("records") < min_ratio * F.col("expected_records"))
    )


def transitions(snapshots: DataFrame) -> DataFrame:
    """Count occurrences and distinct ids for each transition between brewery types."""
    # Deduplicate by id and date, so each window partition has at most one row per snapshot.
    daily_df = (
        snapshots.filter(F.isnotnull("id") & F.isnotnull("brewery_type"))
        .groupBy("id", "snapshot_date")
        .agg(F.min("brewery_type").alias("to_type"))
    )
    previous_type = F.lag("to_type").over(
        Window.partitionBy("id").orderBy("snapshot_date")
    )
    return (
        daily_df.withColumn("from_type", previous_type)
        .filter(F.col("from_type") != F.col("to_type"))
        .groupBy("from_type", "to_type")
        .agg(
            F.count("*").alias("transitions"), F.count_distinct("id").alias("breweries")
        )
    )


def dated_silver_table(lake: Lake) -> PartitionedTable:
    """Return the silver table with the `snapshot_date` each country was last loaded from."""
    return lake.table(
        "silver", build_schema(build_schema(snapshot_date=DATE), lake.silver.schema)
    )


def replace_countries(lake: Lake, snapshot: DataFrame) -> None:
    """Overwrite the country partitions present in `snapshot`, leaving the others untouched."""
    dated_silver_table(lake).overwrite_partitions(lake.dataset.refine(snapshot))


def _count_per_pull(snapshots: DataFrame, keys: list[str]) -> DataFrame:
    """Return a zero-filled `count` per snapshot for every observed combination of `keys`."""
    counts_df = (
        null_if_empty(snapshots, "country")
        .groupBy(*keys, "snapshot_date")
        .count()
        .groupBy(*keys)
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("snapshot_date", "count"))
            ).alias("counts")
        )
    )
    count = F.zeroifnull(F.try_element_at("counts", "snapshot_date"))
    dense_df = counts_df.withColumn(
        "snapshot_date", F.explode(Pulls.of(snapshots).as_array())
    )
    return dense_df.select("snapshot_date", *keys, count.alias("count"))
