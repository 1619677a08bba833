"""Partitioned Parquet tables: whole-table and per-partition overwrites, and keyed merges."""

import hashlib
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hoplake.functions.text import empty_to_null
from hoplake.operators.columns import empty_dataframe
from hoplake.operators.joins import split_by_match
from hoplake.operators.ordered import with_exclusive_prefix_sums
from hoplake.schemas import STRING, build_schema
from hoplake.session import overridden
from hoplake.sources import filesystem
from hoplake.sources.scratch import scratch_scope

# Optional metadata file describing the rows a job wrote. Any later write clears it first.
SIGNATURE_FILE = "_SIGNATURE"

# Opening a file has a fixed overhead regardless of its size, so avoid coalescing all small
# partitions into one task.
_PARALLEL_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k"
}
_MAX_NAME_BYTES = 255
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_RESERVED_PREFIX = "__"
_HASHED_PARTITION_PREFIX = f"{_RESERVED_PREFIX}sha256_"


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table with one partition directory per value of `partition_by`.

    Directory names cannot distinguish empty strings from null, so both are read back as null. The
    schema is always explicit, because inference would turn the partition value "01" into the
    integer 1. Strings that may be too long for a directory name, or that start with the reserved
    prefix, are hashed, and the original value is stored in the `<partition_by>_in_full` column.

    A write only changes the table after all of its tasks have succeeded.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str

    def exists(self) -> bool:
        return filesystem.exists(self.spark, self.path)

    def read(self, *extra_cols: Column) -> DataFrame:
        """Read the schema's columns, then `extra_cols`. Return no rows if the table is missing."""
        if not self.exists():
            return empty_dataframe(self.spark, self.schema).select("*", *extra_cols)
        df = self._scan()
        columns = [*self.schema.names, *extra_cols]
        if not self._folders(f"{_HASHED_PARTITION_PREFIX}*"):
            return df.select(*columns)
        # Use two branches so that partition pruning still applies to the unhashed partitions.
        is_hashed = (
            F.col(self.partition_by)
            .startswith(_HASHED_PARTITION_PREFIX)
            .eqNullSafe(True)
        )
        restored_df = df.filter(is_hashed).withColumn(
            self.partition_by, F.col(self._in_full)
        )
        return (
            df.filter(~is_hashed).select(*columns).union(restored_df.select(*columns))
        )

    def read_with_files(self) -> DataFrame:
        """Read the table with each row's source file path in a `file` column."""
        return self.read(F.input_file_name().alias("file"))

    def read_partitions(self, values: Collection) -> DataFrame:
        """Read the given partitions without opening files in any other partition."""
        return self.read().filter(self._partition_in(values))

    def partitions_of(self, df: DataFrame) -> list:
        """Collect the distinct partition values in `df`."""
        return [row[0] for row in df.select(self.partition_by).distinct().collect()]

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table, removing partitions that are absent from `df`."""
        self._replace(df, self._folders())

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, leaving all others untouched.

        `df` may be derived from this same table.
        """
        self._write(self._balanced(df))

    def replace_partitions(self, df: DataFrame, values: Collection) -> None:
        """Overwrite the given partitions from `df`, truncating those with no matching rows."""
        existing_partitions = self._folders().intersection(map(self._folder_of, values))
        self._replace(df.filter(self._partition_in(values)), existing_partitions)

    def append_batch(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently by writing it to its own subpartition.

        A table that is written this way cannot also be overwritten, merged into or compacted.
        """
        self._write(self._balanced(df).withColumn("batch", F.lit(batch_id)), "batch")

    def append(self, df: DataFrame) -> None:
        """Append rows as new files."""
        self._write(self._balanced(df), mode="append")

    @scratch_scope()
    def compact(self, rows_per_file: int) -> None:
        """Rewrite partitions that have too many files or a file over twice `rows_per_file`.

        Each partition directory is swapped as a whole, so rerunning after an interruption neither
        loses nor duplicates rows.
        """
        files = (
            self.recovered()
            .read_with_files()
            .groupBy(self.partition_by, "file")
            .count()
        )
        too_many_files = F.count("*") > F.ceil(F.sum("count") / rows_per_file)
        rewrite = (too_many_files | (F.max("count") > 2 * rows_per_file)).alias(
            "untidy"
        )
        values = self.partitions_of(
            files.groupBy(self.partition_by).agg(rewrite).filter("untidy")
        )
        if not values:
            return
        df = self.read_partitions(values).withColumn(
            "_row", F.monotonically_increasing_id()
        )
        numbered = with_exclusive_prefix_sums(
            df, [self.partition_by], ["_row"], _number=F.lit(1)
        )
        file_keys = [self.partition_by, F.floor(F.col("_number") / rows_per_file)]
        # Each task receives whole files' worth of rows and rolls to a new file at the limit.
        with overridden(
            self.spark, {"spark.sql.files.maxRecordsPerFile": str(rows_per_file)}
        ):
            self._write(numbered.repartition(*file_keys).select(*self.schema.names))

    @scratch_scope()
    def merge(
        self, changes: DataFrame, keys: Sequence[str], deleted: str | None = None
    ) -> None:
        """Upsert `changes`: delete all existing rows that match on `keys`, then insert `changes`.

        Rows with the `deleted` flag set are deletes and are not inserted. Only partitions that lose
        or gain a row are rewritten. If the partition column is one of the keys, no other partition
        is read; otherwise the key columns are scanned to locate the existing rows. The merge is
        idempotent. `changes` is read several times, so it should be materialized, and it must
        represent empty partition values as null.
        """
        upserts = (changes.filter(~F.col(deleted)) if deleted else changes).select(
            *self.schema.names
        )
        if not self.exists():
            self.overwrite_partitions(upserts)
            return
        matched, unmatched = split_by_match(self.read(), changes, keys)
        affected = self.partitions_of(
            changes if self.partition_by in keys else matched.union(upserts)
        )
        if affected:
            self.replace_partitions(unmatched.union(upserts), affected)

    def recovered(self) -> "PartitionedTable":
        """Recover interrupted partition overwrites and return this table. Requires a single writer.

        Call this before rewriting the table from its own rows. Spark commits a partition by
        deleting the old directory and then renaming the staged one. If the application crashed
        between those steps, the staged directory is the only copy and is moved into place here.
        Every partition is then complete, in either its old or its new state.
        """
        for staging_name in filesystem.list_names(
            self.spark, self.path, ".spark-staging-*"
        ):
            staging = f"{self.path}/{staging_name}"
            if not filesystem.exists(self.spark, f"{staging}/_SUCCESS"):
                continue
            for folder in filesystem.list_names(
                self.spark, staging, f"{self.partition_by}=*"
            ):
                if not filesystem.exists(self.spark, f"{self.path}/{folder}"):
                    filesystem.rename(
                        self.spark, f"{staging}/{folder}", f"{self.path}/{folder}"
                    )
            filesystem.rename(
                self.spark, f"{staging}/_SUCCESS", f"{staging}/_RECOVERED"
            )
        return self

    @property
    def _in_full(self) -> str | None:
        """The column storing hashed partitions' original values; None for non-string partitions."""
        is_string = self.schema[self.partition_by].dataType == STRING
        return f"{self.partition_by}_in_full" if is_string else None

    @property
    def _max_value_bytes(self) -> int:
        """The partition value size limit, given that Spark may percent-encode any byte as three."""
        return (_MAX_NAME_BYTES - len(f"{self.partition_by}=".encode())) // 3

    def _folders(self, pattern: str = "*") -> set[str | None]:
        """Return the partition values parsed from the existing directory names."""
        names = filesystem.list_names(
            self.spark, self.path, f"{self.partition_by}={pattern}"
        )
        values = (unquote(name.partition("=")[2]) for name in names)
        return {None if value == _NULL_PARTITION else value for value in values}

    def _folder_of(self, value: object) -> str | None:
        text = "" if value is None else str(value)
        if len(text.encode()) > self._max_value_bytes or text.startswith(
            _RESERVED_PREFIX
        ):
            return _HASHED_PARTITION_PREFIX + hashlib.sha256(text.encode()).hexdigest()
        return text or None

    def _in_folders(self, df: DataFrame) -> DataFrame:
        """Encode the partition column using the same rules as `_folder_of`."""
        if not self._in_full:
            return df
        value = F.col(self.partition_by)
        unsafe = (F.octet_length(value) > self._max_value_bytes) | value.startswith(
            _RESERVED_PREFIX
        )
        hashed = F.concat(F.lit(_HASHED_PARTITION_PREFIX), F.sha2(value, 256))
        encoded = F.when(unsafe, hashed).otherwise(empty_to_null(value))
        return df.withColumns(
            {self.partition_by: encoded, self._in_full: F.when(unsafe, value)}
        )

    def _scan(self) -> DataFrame:
        schema = build_schema(
            self.schema, **({self._in_full: STRING} if self._in_full else {})
        )
        return self.spark.read.schema(schema).parquet(self.path)

    def _partition_in(self, values: Collection) -> Column:
        column = F.col(self.partition_by)
        non_null_match = column.isin([value for value in values if value is not None])
        return non_null_match | column.isNull() if None in values else non_null_match

    def _balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance so that small partitions get one file and skewed ones span multiple tasks."""
        return df.select(*self.schema.names).hint("rebalance", self.partition_by)

    def _replace(self, df: DataFrame, partitions: set[str | None]) -> None:
        """Write `df`, then truncate any of the existing `partitions` that received no rows."""
        if not partitions:
            self.overwrite_partitions(df)
            return
        observation = Observation()
        value = F.col(self.partition_by).cast("string")
        values = F.collect_set(F.coalesce(value, F.lit(""))).alias("values")
        self._write(self._balanced(df).observe(observation, values))
        self._truncate(
            partitions.difference(map(self._folder_of, observation.get["values"]))
        )

    def _write(
        self, df: DataFrame, *subpartition_cols: str, mode: str = "overwrite"
    ) -> None:
        """Write `df` to its partition directories.

        In dynamic mode Spark writes to a staging directory and swaps the partitions in at commit,
        whereas a static overwrite clears the table first and is therefore only safe for new tables.
        """
        signature_path = f"{self.path}/{SIGNATURE_FILE}"
        if filesystem.read_text(self.spark, signature_path):
            filesystem.write_text(self.spark, signature_path, "")
        writer = self._in_folders(df).write.mode(mode)
        writer = writer.option(
            "partitionOverwriteMode", "dynamic" if self.exists() else "static"
        )
        with overridden(df.sparkSession, _PARALLEL_WRITE_SETTINGS):
            writer.partitionBy(self.partition_by, *subpartition_cols).parquet(self.path)

    def _truncate(self, partitions: Collection[str | None]) -> None:
        """Truncate the given partitions, which a dynamic overwrite cannot do."""
        if not partitions:
            return
        table = self._scan()
        for partition in partitions:
            self.spark.sql(
                f"INSERT OVERWRITE {{table}} PARTITION (`{self.partition_by}` = :folder)"
                " SELECT * FROM {nothing}",
                args={"folder": partition},
                table=table,
                nothing=empty_dataframe(self.spark, table.schema).drop(
                    self.partition_by
                ),
            )
