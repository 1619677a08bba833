"""Replay a static table through a streaming job, as in a backfill."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoplake.functions.clock import time_bucket_index
from hoplake.plans.lake import Lake
from hoplake.sources import filesystem
from hoplake.streaming.job import StreamJob

NUM_DELIVERIES = 3
# Arrival time column for each source. Sources not listed here have no defined arrival order.
_ARRIVAL_TIME_COLUMNS = {
    "bronze_pages": "landed_at",
    "brewery_updates": "published_at",
    "run_events": "published_at",
}
_ROWS_PER_PARTITION = 100_000


def replay(
    job_cls: type[StreamJob],
    lake: Lake,
    df: DataFrame,
    num_deliveries: int = NUM_DELIVERIES,
) -> StreamJob:
    """Replay `df` through a new job in arrival order, split into deliveries of roughly equal size.

    The job stops after each delivery and resumes from its checkpoint for the next. The number of
    state partitions scales with the row count.
    """
    row_count, delivery_id = _plan_deliveries(
        df, _ARRIVAL_TIME_COLUMNS.get(job_cls.feed), num_deliveries
    )
    num_partitions = max(2, math.ceil(row_count / _ROWS_PER_PARTITION))
    state_partitions = min(
        num_partitions, int(lake.spark.conf.get("spark.sql.shuffle.partitions"))
    )
    job = job_cls(lake)
    staging_dir, input_dir = (
        f"{lake.root}/{subdir}/{job.name}" for subdir in ("deliveries", "inbox")
    )
    df.withColumn("delivery", delivery_id).write.partitionBy("delivery").parquet(
        staging_dir
    )
    filesystem.make_folder(lake.spark, input_dir)
    for i in range(num_deliveries):
        if filesystem.exists(lake.spark, delivery_dir := f"{staging_dir}/delivery={i}"):
            filesystem.rename(lake.spark, delivery_dir, f"{input_dir}/{i}")
            job.start(
                f"{input_dir}/*", state_partitions=state_partitions
            ).awaitTermination()
    return job


def _plan_deliveries(
    df: DataFrame, arrival_col: str | None, num_deliveries: int
) -> tuple[int, Column]:
    """Return the row count and an expression that assigns each row a delivery index."""
    if arrival_col is None:
        return df.count(), F.pmod(F.xxhash64(*df.columns), F.lit(num_deliveries))
    seconds = F.zeroifnull(time_bucket_index(arrival_col, timedelta(seconds=1)))
    percentiles = [(i + 1) / num_deliveries for i in range(num_deliveries)]
    count, bounds = df.agg(
        F.count("*"), F.percentile_approx(seconds, percentiles, 100)
    ).first()
    return count, sum(
        ((seconds > bound).cast("int") for bound in (bounds or [])[:-1]), F.lit(0)
    )
