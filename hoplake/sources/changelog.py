"""A keyed table stored as a log of per-batch upserts and deletes."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hoplake.operators.grouping import first_per_key
from hoplake.operators.joins import skew_join
from hoplake.schemas import BOOLEAN, LONG, build_schema
from hoplake.sources.parquet import PartitionedTable


@dataclass(frozen=True)
class ChangeLog:
    """A merge-on-read table where each key resolves to its latest row, which may be a tombstone.

    Each batch writes only its changes to its own segment, which a retry overwrites. Every
    `fan_in` segments are compacted into one, then every `fan_in` of those, and so on. This keeps
    the segment count low, and each row is rewritten about log n times over n batches.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    fan_in: int = 16
    horizon: int | None = None

    def before(self, batch_id: int) -> "ChangeLog":
        """Return a view of the table before `batch_id`, even if that batch was already written."""
        return replace(self, horizon=batch_id)

    def read(
        self, matching: DataFrame | None = None, where: Column | None = None
    ) -> DataFrame:
        """Return the current rows, optionally filtered by `where` and semi-joined to `matching`.

        Both filters are applied before deduplication, so they must reference only columns that are
        immutable for a given key.
        """
        entries = self._segments.read()
        if self.horizon is not None:
            entries = entries.filter(F.col("segment") < self.horizon)
        if where is not None:
            entries = entries.filter(where)
        if matching is not None:
            entries = skew_join(
                entries, matching.distinct(), matching.columns, "left_semi"
            )
        return self._newest(entries).filter(~F.col("gone")).select(*self.schema.names)

    def append(
        self, batch_id: int, changes: DataFrame, gone: Column | None = None
    ) -> None:
        """Write `changes` (at most one row per key). Rows where `gone` is true are tombstones."""
        self._merge_before(batch_id)
        batch = F.lit(batch_id).cast("long")
        meta = {
            "gone": F.lit(False) if gone is None else gone,
            "batch": batch,
            "segment": batch,
        }
        self._segments.overwrite_partitions(changes.withColumns(meta))

    def exchange(self, batch_id: int, old: DataFrame, new: DataFrame) -> None:
        """Replace the current rows `old` with `new`, writing only the diff."""
        cols = self.schema.names
        unioned = old.select(*cols, F.lit(True).alias("gone")).union(
            new.select(*cols, F.lit(False))
        )
        changes = (
            unioned.groupBy(*self.keys)
            .agg(
                F.max_by(F.struct(*cols), F.when(F.col("gone"), 0)).alias("old"),
                F.max_by(F.struct(*cols), F.when(~F.col("gone"), 0)).alias("new"),
            )
            .filter(~F.col("old").eqNullSafe(F.col("new")))
            .select(
                F.coalesce("new", "old").alias("row"), F.isnull("new").alias("gone")
            )
        )
        self.append(batch_id, changes.select("row.*", "gone"), F.col("gone"))

    def recovered(self) -> "ChangeLog":
        self._segments.recovered()
        return self

    @property
    def _segments(self) -> PartitionedTable:
        schema = build_schema(self.schema, gone=BOOLEAN, batch=LONG, segment=LONG)
        return PartitionedTable(self.spark, self.path, schema, "segment")

    def _newest(self, entries: DataFrame) -> DataFrame:
        return first_per_key(entries, self.keys, [F.desc("batch")])

    def _merge_before(self, batch_id: int) -> None:
        """Compact earlier segments when due. If interrupted, reads ignore any duplicates left."""
        span = 1
        while batch_id and batch_id % (span * self.fan_in) == 0:
            span *= self.fan_in
        if span > 1:
            start_id = batch_id - span
            entries = self._segments.read().filter(
                F.col("segment").between(start_id, batch_id - 1)
            )
            compacted = self._newest(entries).withColumn(
                "segment", F.lit(start_id).cast("long")
            )
            partitions = {start_id, *self._segments.partitions_of(entries)}
            self._segments.replace_partitions(compacted, partitions)
