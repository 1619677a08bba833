"""Readers for the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hoplake.schemas import INPUT_TABLES
from hoplake.sources import filesystem

_MEGABYTE = 1 << 20


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<data_dir>/<table>.parquet`, a file or a directory, with its declared schema."""
    return spark.read.schema(INPUT_TABLES[table]).parquet(f"{data_dir}/{table}.parquet")


def load_repartitioned(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load a table for a CPU-intensive job, repartitioning medium-sized tables across all cores.

    A medium-sized table may be a single row group, which only one task can read. Smaller tables
    are not worth the shuffle, and larger ones already have enough input splits.
    """
    df = load(spark, data_dir, table)
    num_cores = spark.sparkContext.defaultParallelism
    size = filesystem.size_in_bytes(spark, f"{data_dir}/{table}.parquet")
    return (
        df.repartition(num_cores)
        if 4 * _MEGABYTE < size < num_cores * 32 * _MEGABYTE
        else df
    )
