"""Skew-tolerant window functions for tables in which one key may hold most of the rows.

A window partitioned by key would send all rows of a hot key to one task. Instead, the rows are
range-partitioned into evenly sized chunks and the window is evaluated per chunk. Cross-chunk
values are computed from one summary row per key and chunk.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hoplake.operators.joins import skew_join
from hoplake.sources.scratch import materialize


def next_value(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], column: str
) -> DataFrame:
    """Replace `column` with its first non-null value in the following rows of the same key.

    `order_by` must be unique within a key.
    """
    chunked_df = _with_range_chunks(df, [*keys, *order_by])
    chunk_keys = [*keys, "_chunk"]
    sort_key = F.when(F.isnotnull(column), F.struct(*order_by))
    next_chunk_values = (
        chunked_df.groupBy(*chunk_keys)
        .agg(F.min_by(column, sort_key).alias("_first"))
        .select(
            *chunk_keys,
            F.last("_first", True)
            .over(_following_window(keys, ["_chunk"]))
            .alias("_carried"),
        )
        .filter(F.isnotnull("_carried"))
    )
    within_chunk_df = chunked_df.withColumn(
        column, F.last(column, True).over(_following_window(chunk_keys, order_by))
    )
    return (
        skew_join(within_chunk_df, next_chunk_values, chunk_keys, "left")
        .withColumn(column, F.coalesce(column, "_carried"))
        .drop("_chunk", "_carried")
    )


def rank_and_total(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Add the per-key `rank` by `column` (descending, nulls last) and the per-key `total`."""
    chunked_df = _with_range_chunks(df, [*keys, column])
    chunk_keys = [*keys, "_chunk"]
    chunk_summaries = (
        chunked_df.groupBy(*chunk_keys)
        .agg(F.count("*").alias("_rows"), F.sum(column).alias("total"))
        .select(
            *chunk_keys,
            F.zeroifnull(
                F.sum("_rows").over(_following_window(keys, ["_chunk"]))
            ).alias("_greater"),
            F.sum("total").over(Window.partitionBy(*keys)).alias("total"),
        )
    )
    local_rank = F.rank().over(Window.partitionBy(*chunk_keys).orderBy(F.desc(column)))
    return (
        skew_join(
            chunked_df.withColumn("rank", local_rank), chunk_summaries, chunk_keys
        )
        .withColumn("rank", F.col("rank") + F.col("_greater"))
        .drop("_chunk", "_greater")
    )


def with_exclusive_prefix_sums(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **amounts: Column
) -> DataFrame:
    """Add one column per amount with its sum over the key's preceding rows (0 for the first row).

    Ties in `order_by` are broken arbitrarily.
    """
    chunked_df = _with_range_chunks(df, [*keys, *order_by])
    chunk_keys = [*keys, "_chunk"]
    preceding_chunks = _preceding_window(keys, ["_chunk"])
    preceding_rows = _preceding_window(chunk_keys, order_by)
    chunk_offsets = F.struct(
        *(F.sum(name).over(preceding_chunks).alias(name) for name in amounts)
    )
    chunk_summaries = (
        chunked_df.groupBy(*chunk_keys)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(*chunk_keys, chunk_offsets.alias("_carried"))
    )
    local_sums = {
        name: F.sum(amount).over(preceding_rows) for name, amount in amounts.items()
    }
    prefix_sums = {
        name: F.zeroifnull(name) + F.zeroifnull(f"_carried.{name}") for name in amounts
    }
    return (
        skew_join(
            chunked_df.withColumns(local_sums), materialize(chunk_summaries), chunk_keys
        )
        .withColumns(prefix_sums)
        .drop("_chunk", "_carried")
    )


def _with_range_chunks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add `_chunk`, a range partition ID that increases with `order_by`. Ties share a chunk."""
    # Range boundaries are sampled, so materialize to give every consumer the same chunk IDs.
    return materialize(
        df.repartitionByRange(*order_by).withColumn("_chunk", F.spark_partition_id())
    )


def _preceding_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _following_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    """Return a window over a key's following rows, with the nearest row last.

    The sort is reversed because Spark evaluates unbounded preceding frames in linear time, but
    not unbounded following frames.
    """
    descending_window = Window.partitionBy(*keys).orderBy(*map(F.desc, order_by))
    return descending_window.rowsBetween(Window.unboundedPreceding, -1)
