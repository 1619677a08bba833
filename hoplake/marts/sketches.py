"""Aggregations backed by bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from hoplake.functions.logic import all_non_empty
from hoplake.operators.columns import null_if_empty
from hoplake.plans.lake import Lake
from hoplake.schemas import CITY_KEYS, DATE, STRING, build_schema
from hoplake.sources.parquet import PartitionedTable

ID_SKETCH_SCHEMA = build_schema(snapshot_date=DATE, country=STRING, sketch=BinaryType())
# 2 ** 14 registers: at most 16 kB per sketch and a standard error of 0.8%.
_REGISTER_BITS = 14


def id_sketches(lake: Lake) -> PartitionedTable:
    return lake.table("id_sketches", ID_SKETCH_SCHEMA, partition_by="snapshot_date")


def store_id_sketches(lake: Lake, snapshots: DataFrame) -> None:
    """Write a HyperLogLog sketch of ids per date and country, preserving other date partitions."""
    # Hash the id first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("id"), _REGISTER_BITS)
    records_with_id = null_if_empty(snapshots, "country").filter(F.isnotnull("id"))
    sketches = records_with_id.groupBy("snapshot_date", "country").agg(
        sketch.alias("sketch")
    )
    id_sketches(lake).overwrite_partitions(sketches)


def distinct_ids_by_scope(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ids per day and country, per day, per country and overall.

    Filter `sketches` by date first to restrict the estimates to a period.
    """
    scope = F.lit(["day_country", "day", "country", "all"])[F.grouping_id().cast("int")]
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        sketches.cube("snapshot_date", "country")
        .agg(scope.alias("scope"), estimate.alias("breweries"))
        .select("scope", "snapshot_date", "country", "breweries")
    )


def frequent_cities(records: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return cities that account for at least `min_share` of the records with a complete location.

    A frequent-items sketch yields a few hundred candidates with no false negatives. A second
    scan counts only those, so the long tail of cities is never shuffled.
    """
    cities = records.filter(all_non_empty(CITY_KEYS)).withColumn(
        "key", F.xxhash64(*CITY_KEYS)
    )
    candidates = cities.freqItems(["key"], support=min_share * 0.8).first()[0]
    city = F.when(F.col("key").isin(candidates), F.struct(*CITY_KEYS))
    counts = cities.groupBy(city.alias("place")).agg(
        F.count("*").alias("estimated_count")
    )
    summary = counts.agg(
        F.sum("estimated_count").alias("total"),
        F.collect_list(F.struct("place", "estimated_count")).alias("candidates"),
    )
    return (
        summary.select("total", F.inline("candidates"))
        .filter(
            F.isnotnull("place")
            & (F.col("estimated_count") / F.col("total") >= min_share)
        )
        .select("place.*", "estimated_count")
    )
