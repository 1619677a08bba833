"""Tests for the physical plan properties that the jobs depend on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from hoplake.operators.joins import skew_join, split_by_match
from hoplake.quality.repair import deduplicate_by_completeness
from hoplake.reports import all_reports
from hoplake.schemas import LONG, STRING, build_schema
from hoplake.session import overridden
from hoplake.sources.scratch import materialize
from hoplake.sources.tables import load
from tests.support import assert_same_rows, get_data_file_mtimes, get_physical_plan

# Makes a few megabytes behave like a table that is far too large for one task.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    "spark.sql.shuffle.partitions": "64",
}


def get_report_plan(spark, data_dir, name):
    return get_physical_plan(all_reports()[name](spark, data_dir))


def make_skewed_df(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 2000)
    return spark.range(90_000, numPartitions=8).select(
        key.alias("key"), F.sha2(F.col("id").cast("string"), 256).alias("text")
    )


def test_count_by_location_reads_only_grouping_columns(spark, data_dir):
    plan = get_report_plan(spark, data_dir, "count_by_location")
    assert (
        "ReadSchema: struct<country:string,brewery_type:string,state:string,city:string>"
        in plan
    )
    assert "partial_count" in plan


@pytest.mark.parametrize(
    "name, expected",
    [
        ("gold_sql_drill_down", r"PartitionFilters: .*= Veldoria"),
        ("top_cities_per_country", r"rank\(.*, 10, Partial"),
        ("map_stratified_sample", r"row_number\(\), 100, Partial"),
        ("api_fetch_outcomes", r"row_number\(\), 3, Partial"),
    ],
)
def test_partition_filters_and_window_limits_are_pushed_down(
    spark, data_dir, name, expected
):
    assert re.search(expected, get_report_plan(spark, data_dir, name))


def test_ids_are_partially_deduplicated_before_shuffle(spark, data_dir):
    deduplicated = deduplicate_by_completeness(load(spark, data_dir, "brewery_records"))
    assert "row_number(), 1, Partial" in get_physical_plan(deduplicated)


def test_bronze_is_parsed_once_and_in_the_jvm(spark, data_dir):
    plan = get_report_plan(spark, data_dir, "scan_json_schema")
    assert plan.count("from_json") == 1
    assert not re.search("Exchange|Python|Arrow", plan)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_splits_hot_key_between_aggregations(spark, how):
    with overridden(spark, LARGE_TABLE_CONF):
        df = make_skewed_df(spark)
        key_counts = df.groupBy("key").count()
        joined = skew_join(df, key_counts, ["key"], how)
        result = joined.groupBy("key").agg(F.max(F.struct(*joined.columns)))
        assert len(result.collect()) == 2000
        assert "skew=true" in get_physical_plan(result)


@pytest.mark.parametrize("word_bits", [20, 4])
def test_only_rows_that_pass_the_bloom_filter_are_shuffled(
    spark, monkeypatch, word_bits
):
    monkeypatch.setattr("hoplake.operators.joins._FILTER_WORD_BITS", word_bits)
    rows = [(number % 1000 or None, number) for number in range(2000)]
    df = materialize(spark.createDataFrame(rows, "id long, number long"))
    changed_ids = materialize(
        df.filter("number % 4 = 0").select(F.col("id").cast("int"))
    )
    with overridden(spark, LARGE_TABLE_CONF):
        matched, unmatched = split_by_match(df, changed_ids, ["id"], filter_from=1)
        assert_same_rows(matched, rows[::4])
        assert_same_rows(unmatched, [row for row in rows if row[1] % 4])
        join_subplan = (
            get_physical_plan(unmatched)
            .partition("SortMergeJoin")[2]
            .partition("FileScan")[0]
        )
    assert re.search("Exchange.*Filter.*BroadcastHashJoin", join_subplan, re.DOTALL)


def test_skewed_partition_is_written_by_multiple_tasks(spark, lake):
    table = lake.table("skewed", build_schema(key=LONG, text=STRING), "key")
    with overridden(spark, LARGE_TABLE_CONF):
        table.overwrite(make_skewed_df(spark).filter("key < 6"))

    # A small partition that hashes to the same task as the skewed one is split along with it.
    task_by_key = dict(spark.range(6).selectExpr("id", "pmod(hash(id), 64)").collect())
    file_counts = {
        key: len(get_data_file_mtimes(f"{table.path}/key={key}")) for key in task_by_key
    }
    assert file_counts[0] > 3
    assert {
        file_counts[key] for key in file_counts if task_by_key[key] != task_by_key[0]
    } == {1}
