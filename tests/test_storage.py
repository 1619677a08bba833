from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from hoplake.schemas import LONG, STRING, build_schema
from hoplake.session import overridden
from hoplake.sources.changelog import ChangeLog
from hoplake.sources.parquet import PartitionedTable
from hoplake.sources.raw import RawSnapshot, parse_pages
from hoplake.sources.scratch import (
    CHECKPOINT_DIR,
    materialize,
    materialize_bucketed,
    scratch_scope,
)
from tests.support import (
    assert_same_rows,
    get_data_file_mtimes,
    get_physical_plan,
    stopping_after,
)

NULL_ROWS = [(None, None)]
# Synthetic payloads mapped to their expected rows. Most are intentionally malformed.
PAYLOADS = {
    '[{"k":"a","v":1},{"k":"b","v":true}]': [("a", "1"), ("b", "true")],
    ' {"K":"a","v":"\\u00e4","extra":{}}': [(None, "ä")],
    '[\r\n  {"k": "a"}\n]': [("a", None)],
    '{"k":"a","k":"b"}': [("b", None)],
    '{"k": 15551234567.0,"v":1234.50}': [("15551234567.0", "1234.50")],
    '{"k":"a\\":1.0","x":[1.0],"v":-1E+2}': [('a":1.0', "-1E+2")],
    '{"k":01}': NULL_ROWS,
    '[{"k":"b"}]],"x":[[1]': NULL_ROWS,
    '[{"k":"b"}]]},"x":{"y":[1': NULL_ROWS,
    '1]},"envelope":{"x":[[{"k":"b"}]': NULL_ROWS,
    "[]": [],
    " ": [],
    "": [],
    "null": NULL_ROWS,
    "[1,2]": NULL_ROWS,
    '[{"k":"a"},null]': NULL_ROWS,
    '[{"k":"a"},{"k":': NULL_ROWS,
    '[{"k":"a"}][{"k":"b"}]': NULL_ROWS,
    '[{"k":"a"}],[{"k":"b"}]': NULL_ROWS,
    '{"k":"a"},{"k":"b"}': NULL_ROWS,
    '{"k":"raw\nbreak"}': NULL_ROWS,
    "{'k':'a'}": NULL_ROWS,
}
KEY_VALUE_SCHEMA = build_schema(k=STRING, v=STRING)


@pytest.fixture
def table(spark, tmp_path):
    return PartitionedTable(
        spark, str(tmp_path / "a table"), build_schema(part=STRING, id=LONG), "part"
    )


def rows(spark, *values):
    return spark.createDataFrame(values, "part string, id long")


def changes(spark, *values):
    return spark.createDataFrame(values, "part string, id long, gone boolean")


def test_payloads_parse_identically_from_column_and_files(spark, tmp_path):
    pages_df = spark.createDataFrame(
        list(enumerate(PAYLOADS)), "line long, payload string"
    )
    expected = [
        (line, *row)
        for line, records in enumerate(PAYLOADS.values())
        for row in records
    ]
    assert_same_rows(parse_pages(pages_df, KEY_VALUE_SCHEMA), expected)

    snapshot = RawSnapshot(spark, str(tmp_path / "new" / "bronze"))
    snapshot.land(pages_df)
    assert_same_rows(snapshot.records(KEY_VALUE_SCHEMA), [row[1:] for row in expected])
    assert snapshot.pages_with_origin(build_schema(line=LONG)).count() == len(PAYLOADS)


def test_failed_write_preserves_previous_snapshot(spark, tmp_path):
    snapshot = RawSnapshot(spark, str(tmp_path))
    snapshot.land(spark.range(3).withColumn("payload", F.lit("[]")))
    failing_col = F.when(F.col("id") < 7, "{}").otherwise(F.raise_error("disk full"))

    with pytest.raises(Exception, match="disk full"):
        snapshot.land(spark.range(8).withColumn("payload", failing_col))

    stored_df = snapshot.pages_with_origin(build_schema(id=LONG))
    assert_same_rows(stored_df, [(0, "[]"), (1, "[]"), (2, "[]")])


def test_partition_values_round_trip_except_empty_string(spark, table):
    partition_values = ["01", "2", "A B", "x/y", " pad", "Ö", "50%", "d'U", None]
    partition_values += ["長" * 300, "__HIVE_DEFAULT_PARTITION__"]
    table.overwrite(rows(spark, ("", 0), *((value, 1) for value in partition_values)))
    assert_same_rows(
        table.read(), [(None, 0), *((value, 1) for value in partition_values)]
    )
    table.merge(changes(spark, ("new", 1, False)), ["id"], deleted="gone")
    assert_same_rows(table.read(), [(None, 0), ("new", 1)])


def test_failed_overwrite_preserves_existing_data(spark, table, monkeypatch):
    table.overwrite(rows(spark, ("a", 1), ("b", 2)))
    # Skip the pre-write shuffle so that the error is raised inside the write tasks.
    monkeypatch.setattr(PartitionedTable, "_balanced", lambda self, df: df)
    failing_col = F.when(F.col("id") < 7, "a").otherwise(F.raise_error("disk full"))
    with pytest.raises(Exception, match="disk full"):
        table.overwrite(spark.range(8).withColumn("part", failing_col))
    assert_same_rows(table.recovered().read(), [("a", 1), ("b", 2)])


def test_compaction_balances_file_sizes_and_is_idempotent(spark, table):
    batches = [[("many", n), ("many", n), (None, n)] for n in range(3)]
    batches.append([("tidy", 1), *[("large", 7)] * 23])
    for batch in batches:
        table.append(rows(spark, *batch))
    unaffected_mtimes = get_data_file_mtimes(f"{table.path}/part=tidy")

    with stopping_after(PartitionedTable, "_write", 1):
        table.compact(rows_per_file=4)
    compacted_mtimes = get_data_file_mtimes(table.path)
    table.compact(rows_per_file=4)
    assert (
        get_data_file_mtimes(table.path) == compacted_mtimes
        and get_data_file_mtimes(f"{table.path}/part=tidy") == unaffected_mtimes
    )
    assert_same_rows(table.read(), [row for batch in batches for row in batch])
    assert_same_rows(
        table.read_with_files().groupBy("part", "file").count().drop("file"),
        [
            ("many", 4),
            ("many", 2),
            (None, 3),
            ("tidy", 1),
            ("large", 3),
            *[("large", 4)] * 5,
        ],
    )


def test_change_log_returns_latest_rows_after_replays_and_compaction(spark, table):
    log, current_state = (
        ChangeLog(spark, table.path, table.schema, ["part"], fan_in=2),
        {},
    )
    for batch_id, (key, is_deleted) in enumerate(
        [("a", 0), (None, 0), ("a", 1), (None, 0), ("b", 0)]
    ):
        previous_state = dict(current_state)
        current_state = {
            k: v
            for k, v in {**current_state, key: batch_id}.items()
            if k != key or not is_deleted
        }
        for _ in range(2):
            log.append(batch_id, rows(spark, (key, batch_id)), F.lit(bool(is_deleted)))
        assert_same_rows(log.read(), current_state.items())
        assert_same_rows(log.before(batch_id).read(), previous_state.items())
    assert len(get_data_file_mtimes(table.path)) == 2


def test_overwrite_drops_stale_partitions_even_in_dynamic_mode(spark, table):
    table.overwrite(rows(spark, ("a", 1), ("b", 2)))
    with overridden(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        table.overwrite(rows(spark, ("a", 3)))
    assert_same_rows(table.read(), [("a", 3)])


def test_merge_upserts_and_deletes_rows_and_rewrites_only_affected_partitions(
    spark, table
):
    initial_rows = [
        ("x/y %", 1),
        ("x/y %", 1),
        (None, 2),
        ("b", 3),
        ("b", None),
        ("quiet", 4),
    ]
    table.overwrite(rows(spark, *initial_rows))
    unaffected_mtimes = get_data_file_mtimes(f"{table.path}/part=quiet")

    for _ in range(2):
        updates_df = changes(
            spark, ("b", 1, False), (None, 2, True), ("c", 5, False), ("d", 6, True)
        )
        table.merge(updates_df, ["id"], deleted="gone")
        assert_same_rows(
            table.read(), [("b", 1), ("b", 3), ("b", None), ("quiet", 4), ("c", 5)]
        )
    assert get_data_file_mtimes(f"{table.path}/part=quiet") == unaffected_mtimes


def test_merge_can_empty_and_repopulate_table(spark, table):
    table.merge(changes(spark, ("a", 1, False)), ["id"], deleted="gone")
    table.merge(changes(spark, (None, 1, True)), ["id"], deleted="gone")
    assert_same_rows(table.read(), [])
    table.merge(changes(spark, ("a", 2, False)), ["id"], deleted="gone")
    assert_same_rows(table.read(), [("a", 2)])


def test_append_batch_is_idempotent(spark, table):
    for batch_id in (0, 1, 1):
        table.append_batch(rows(spark, ("a", batch_id)), batch_id)
    assert_same_rows(table.read(), [("a", 0), ("a", 1)])


def test_recovery_restores_partition_after_crash_between_drop_and_rename(spark, table):
    table.overwrite(rows(spark, ("waiting", 1)))
    staged_df = rows(spark, ("dropped", 2), ("waiting", 3))
    staged_df.write.partitionBy("part").parquet(f"{table.path}/.spark-staging-1")
    uncommitted_df = rows(spark, ("unfinished", 4)).drop("part")
    uncommitted_df.write.parquet(f"{table.path}/.spark-staging-2/part=unfinished")

    assert_same_rows(
        table.recovered().recovered().read(), [("dropped", 2), ("waiting", 1)]
    )


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    outer_file = get_first_input_file(materialize(spark.range(5)))
    with scratch_scope():
        inner_file = get_first_input_file(materialize(spark.range(5)))
        assert inner_file.exists()
    assert outer_file.exists() and not inner_file.exists()

    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    assert outer_file.is_relative_to(urlparse(checkpoint_dir).path)


def test_bucketed_scratch_tables_join_without_shuffle_and_leave_catalog_unchanged(
    spark,
):
    tables_before = spark.sql("SHOW TABLES").collect()
    left_df, right_df = (
        materialize_bucketed(spark.range(start, 50), "id") for start in (0, 47)
    )
    joined_df = left_df.join(right_df.hint("merge"), "id")
    assert "Exchange" not in get_physical_plan(joined_df)
    assert_same_rows(joined_df, [(47,), (48,), (49,)])
    assert spark.sql("SHOW TABLES").collect() == tables_before
