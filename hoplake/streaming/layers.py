"""Streaming versions of the silver, validation and gold stages."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoplake.changes.updates import UPDATE_ORDER
from hoplake.functions.clock import hour_start
from hoplake.functions.logic import any_null
from hoplake.operators.gates import filter_valid_rows, filter_invalid_rows
from hoplake.schemas import LONG, TIMESTAMP_NTZ, build_schema
from hoplake.sources.raw import parse_pages
from hoplake.streaming.job import StreamJob, add_batch_counts, deduplicate_stream

LATENESS_THRESHOLD = timedelta(minutes=10)


class BronzeToSilver(StreamJob):
    """Appends each landed page's valid records to silver and its invalid records to quarantine."""

    name = "bronze_to_silver"
    feed = "bronze_pages"

    def declare_tables(self) -> None:
        silver = self.lake.silver
        quarantine = self.lake.quarantine
        schema_with_line_id = build_schema(build_schema(line_id=LONG), silver.schema)
        self.silver = self.own_table(
            "streamed_silver", schema_with_line_id, silver.partition_by
        )
        self.quarantine = self.own_table(
            "streamed_quarantine", quarantine.schema, quarantine.partition_by
        )

    def transform(self, df: DataFrame) -> DataFrame:
        dataset = self.lake.dataset
        return dataset.refine(
            parse_pages(df.select("line_id", "payload"), dataset.schema)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        required_cols = self.lake.dataset.required
        self.silver.append_batch(filter_valid_rows(batch_df, required_cols), batch_id)
        self.quarantine.append_batch(
            filter_invalid_rows(batch_df, required_cols), batch_id
        )

    def result(self) -> DataFrame:
        return self.silver.read()


class SilverUpsert(StreamJob):
    """Upserts the latest row per listing from the change feed of re-fetched and deleted listings.

    The state store holds the latest update per id, including deletes, so an out-of-order update
    can neither overwrite a newer listing nor restore a deleted one.
    """

    name = "silver_upsert"
    feed = "brewery_updates"

    def declare_tables(self) -> None:
        schema = build_schema(
            self.lake.silver.schema, update_id=LONG, fetched_at=TIMESTAMP_NTZ
        )
        self.listings = self.own_log("current_silver", schema, "id")

    def transform(self, df: DataFrame) -> DataFrame:
        updates = self.lake.dataset.refine(
            df.filter(F.isnotnull("id")).drop("published_at")
        )
        latest_update = F.max_by(F.struct(*updates.columns), F.struct(*UPDATE_ORDER))
        return (
            updates.groupBy("id").agg(latest_update.alias("newest")).select("newest.*")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.listings.append(batch_id, batch_df, gone=F.col("is_deleted"))

    def result(self) -> DataFrame:
        return self.listings.read()


class GoldCounts(StreamJob):
    """Incrementally updates the gold counts as records arrive, excluding invalid records."""

    name = "gold_counts"
    feed = "brewery_records"

    def declare_tables(self) -> None:
        gold = self.lake.gold
        self.table = self.own_table("streamed_gold", gold.schema, gold.partition_by)

    def transform(self, df: DataFrame) -> DataFrame:
        dataset = self.lake.dataset
        return dataset.aggregate(
            filter_valid_rows(dataset.refine(df), dataset.required)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.merge(batch_df, self.lake.dataset.gold_keys)

    def result(self) -> DataFrame:
        return self.table.read()


class ValidationWindows(StreamJob):
    """Counts total, invalid and late updates per fetch hour, excluding duplicates and deletes."""

    name = "validation_windows"
    feed = "brewery_updates"

    def declare_tables(self) -> None:
        count_fields = dict.fromkeys(
            ("records", "invalid_records", "late_records"), LONG
        )
        schema = build_schema(hour_start=TIMESTAMP_NTZ, **count_fields)
        self.counts = self.own_log("validation_windows", schema, "hour_start")

    def transform(self, df: DataFrame) -> DataFrame:
        dataset = self.lake.dataset
        return deduplicate_stream(
            dataset.refine(df.filter(~F.col("is_deleted"))).select(
                "update_id",
                hour_start("fetched_at").alias("hour_start"),
                any_null(dataset.required).alias("invalid"),
                (
                    F.col("published_at") > F.col("fetched_at") + LATENESS_THRESHOLD
                ).alias("late"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        counts = batch_df.groupBy("hour_start").agg(
            F.count("*").alias("records"),
            F.count_if("invalid").alias("invalid_records"),
            F.count_if("late").alias("late_records"),
        )
        add_batch_counts(self.counts, batch_id, counts)

    def result(self) -> DataFrame:
        return self.counts.read().withColumn("passed", F.col("invalid_records") == 0)
