"""Schemas, transformations and storage locations for a dataset's medallion layers."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from hoplake.operators.columns import cast_columns, drop_columns, null_if_empty
from hoplake.operators.grouping import count_by
from hoplake.schemas import (
    DOUBLE,
    GOLD_KEYS,
    LONG,
    RECORD_SCHEMA,
    REQUIRED_FIELDS,
    STRING,
    build_schema,
)
from hoplake.sources.parquet import PartitionedTable
from hoplake.sources.raw import RawSnapshot
from hoplake.sources.scratch import scratch_folder


@dataclass(frozen=True)
class Dataset:
    """The schema and bronze-to-gold transformation rules for one record type.

    `partition_by` is the string column that partitions silver and gold. It must be in `gold_keys`.
    """

    schema: StructType
    required: tuple[str, ...]
    gold_keys: tuple[str, ...]
    partition_by: str
    casts: Mapping[str, DataType] = field(default_factory=dict)
    dropped: tuple[str, ...] = ()

    def __post_init__(self):
        if self.partition_by not in self.gold_keys:
            raise ValueError("the partition column must be one of the gold keys")

    @property
    def silver_schema(self) -> StructType:
        retained_fields = (
            column for column in self.schema if column.name not in self.dropped
        )
        return build_schema(
            **{c.name: self.casts.get(c.name, c.dataType) for c in retained_fields}
        )

    @property
    def gold_schema(self) -> StructType:
        silver_schema = self.silver_schema
        return build_schema(
            StructType([silver_schema[key] for key in self.gold_keys]), count=LONG
        )

    def refine(self, raw_df: DataFrame) -> DataFrame:
        """Transform raw records into silver rows, preserving all rows and any extra columns."""
        typed_df = cast_columns(drop_columns(raw_df, self.dropped), self.casts)
        return null_if_empty(typed_df, self.partition_by)

    def aggregate(self, silver_df: DataFrame) -> DataFrame:
        """Count silver rows by `gold_keys` to produce the gold rows."""
        return count_by(silver_df, self.gold_keys)


BREWERIES = Dataset(
    schema=RECORD_SCHEMA,
    required=REQUIRED_FIELDS,
    gold_keys=GOLD_KEYS,
    partition_by="country",
    # Map plots need numeric coordinates, and street duplicates address_1.
    casts={"latitude": DOUBLE, "longitude": DOUBLE},
    dropped=("street",),
)


@dataclass(frozen=True)
class Lake:
    """The layers and tables of one dataset under a common root directory."""

    spark: SparkSession
    root: str
    dataset: Dataset = BREWERIES

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake that exists for the lifetime of the application."""
        return cls(spark, scratch_folder(spark, "lake"))

    @property
    def bronze(self) -> RawSnapshot:
        return RawSnapshot(self.spark, f"{self.root}/bronze")

    @property
    def silver(self) -> PartitionedTable:
        return self.table("silver", self.dataset.silver_schema)

    @property
    def gold(self) -> PartitionedTable:
        return self.table("gold", self.dataset.gold_schema)

    @property
    def quarantine(self) -> PartitionedTable:
        schema = build_schema(
            self.dataset.silver_schema, line_id=LONG, missing_fields=STRING
        )
        return self.table("quarantine", schema, partition_by="missing_fields")

    def table(
        self, name: str, schema: StructType, partition_by: str | None = None
    ) -> PartitionedTable:
        """Return a table in this lake, using the dataset's partition column by default."""
        partition_by = partition_by or self.dataset.partition_by
        return PartitionedTable(self.spark, f"{self.root}/{name}", schema, partition_by)
