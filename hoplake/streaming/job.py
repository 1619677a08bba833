"""Shared base for streaming jobs: a file source, a checkpoint and an idempotent sink."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hoplake.plans.lake import Lake
from hoplake.schemas import INPUT_TABLES
from hoplake.session import overridden
from hoplake.sources.changelog import ChangeLog
from hoplake.sources.parquet import PartitionedTable
from hoplake.sources.scratch import materialize, scratch_scope

# Process a backlog in micro-batches of this size to limit the work lost on an interruption.
MAX_BATCH_BYTES = 256 << 30
_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB_SETTINGS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Base class for jobs that read Parquet files as they arrive and update lake tables.

    Spark retries the last batch after an interruption and every `store` is idempotent, which gives
    exactly-once semantics. Late rows are processed no matter how late they arrive, which rules out
    watermarks. State therefore grows without bound, and is kept in RocksDB unless the session
    configures another state store.

    Tables that are updated by key are change logs, so a batch writes only the rows it changes.
    """

    name: ClassVar[str]
    feed: ClassVar[str]

    def __init__(self, lake: Lake):
        self.lake = lake
        self.checkpoint = f"{lake.root}/checkpoints/{self.name}"
        self._tables: list[PartitionedTable | ChangeLog] = []
        self.declare_tables()

    @abstractmethod
    def declare_tables(self) -> None:
        """Declare each table the job writes as an attribute, using `own_table` or `own_log`."""

    def transform(self, df: DataFrame) -> DataFrame:
        """Apply the streaming transformations. New and updated output rows form each batch."""
        return df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current output."""

    def start(
        self,
        input_path: str,
        every: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume from the checkpoint, reading `input_path` with the schema of `feed`.

        If `every` sets a trigger interval, such as "1 minute", the job keeps running. Otherwise it
        stops after processing all available data. `state_partitions` only affects the first start.
        """
        spark = self.lake.spark
        for table in self._tables:
            table.recovered()
        reader = spark.readStream.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
        stream_df = reader.schema(INPUT_TABLES[self.feed]).parquet(input_path)
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", self.checkpoint)
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(self._store_batch)
        )
        settings = {
            key: spark.conf.get(key, value) for key, value in _ROCKSDB_SETTINGS.items()
        }
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        with overridden(spark, settings):
            return writer.start()

    def own_table(
        self, name: str, schema: StructType, partition_by: str
    ) -> PartitionedTable:
        """Register and return a partitioned lake table for which this job is the only writer."""
        self._tables.append(self.lake.table(name, schema, partition_by))
        return self._tables[-1]

    def own_log(self, name: str, schema: StructType, *keys: str) -> ChangeLog:
        """Register and return a keyed change log for which this job is the only writer."""
        self._tables.append(
            ChangeLog(self.lake.spark, f"{self.lake.root}/{name}", schema, keys)
        )
        return self._tables[-1]

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch first, or every action on it would rerun its stateful operators.
        with scratch_scope():
            self.store(materialize(batch_df, self.lake.spark), batch_id)


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each row only in the batch where it first appears.

    `dropDuplicates` would send all copies of a row to one task. An aggregation combines them before
    the shuffle, and the batch timestamp, which is stable across retries, identifies new rows.
    """
    batch_time = F.col("_batch_time")
    return (
        df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*df.columns)
        .agg((F.min(batch_time) == F.max(batch_time)).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def add_batch_counts(totals: ChangeLog, batch_id: int, counts: DataFrame) -> None:
    """Add a batch's counts to the totals from before that batch, so that retries are idempotent."""
    previous_totals = totals.before(batch_id).read(counts.select(*totals.keys))
    sums = [
        F.sum(name).alias(name)
        for name in previous_totals.columns
        if name not in totals.keys
    ]
    combined = previous_totals.union(counts.select(*previous_totals.columns))
    totals.append(batch_id, combined.groupBy(*totals.keys).agg(*sums))
