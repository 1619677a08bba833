"""Intermediate tables in the shared directory configured by `spark.checkpoint.dir`."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from hoplake.session import overridden, is_local_mode
from hoplake.sources.filesystem import make_temporary_folder, qualify_path

CHECKPOINT_DIR = "spark.checkpoint.dir"
_LOW_DISK_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hoplake-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty scratch directory accessible to all executors and return its path.

    It is removed when the enclosing `scratch_scope` exits, or otherwise when the application ends.
    """
    temp_dir = make_temporary_folder(
        spark, _get_checkpoint_dir(spark), f"hoplake-{label}"
    )
    if (scope := _scope.get()) is not None:
        scope.callback(temp_dir.remove)
    return temp_dir.path


def app_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch directory that lasts until the application ends, regardless of scope."""
    return make_temporary_folder(
        spark, _get_checkpoint_dir(spark), f"hoplake-{label}"
    ).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the scratch directories created in the block on exit. Also works as a decorator.

    Intended for jobs that write their output: a DataFrame backed by one of these directories must
    not be used outside the block.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `df` to a scratch table and read it back, using the `spark` session if given.

    This truncates the lineage in a way that survives executor loss. Unlike with
    `checkpoint()`, later reads are columnar and the optimizer sees the actual size.
    """
    spark = spark or df.sparkSession
    path = f"{scratch_folder(spark, 'step')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_large(df: DataFrame) -> DataFrame:
    """Materialize a step that processes about as much data as the full input.

    Uses stronger compression and has Spark delete the step's shuffle files immediately rather than
    at the next garbage collection, so a chain of such steps needs only one step's disk space.
    """
    with overridden(df.sparkSession, _LOW_DISK_SETTINGS):
        return materialize(df)


def materialize_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Like `materialize_large`, but bucket by `key` so joins and aggregations on it skip a shuffle.

    Creates one bucket per shuffle partition. Buckets cannot be split, so `key` must not be skewed.
    """
    spark = df.sparkSession
    path = qualify_path(spark, f"{scratch_folder(spark, 'step')}/rows")
    table_name = f"spark_catalog.default.hoplake_step_{uuid4().hex}"
    num_buckets = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    # Bucketing requires a catalog table. This one is external, so dropping it keeps its files.
    try:
        with overridden(spark, _LOW_DISK_SETTINGS):
            df.write.bucketBy(num_buckets, key).saveAsTable(
                table_name, "parquet", path=path
            )
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
