"""Shuffle billions of small entries by packing them into binary columns.

A Spark row costs several times more than a 64-bit hash. To amortize that overhead, each task sorts
its entries by target shard and emits one row per shard, with each array packed as a binary value.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from hoplake.llm.arrays import raw_bytes, is_run_start

ENTRIES_PER_SHARD = 500_000


def shard_count(spark: SparkSession, num_entries: int) -> int:
    """Return a shard count high enough to keep shards small and use all cores."""
    return max(
        math.ceil(num_entries / ENTRIES_PER_SHARD),
        8 * spark.sparkContext.defaultParallelism,
    )


def hash_to_shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Map hashes to shard ids by equal-width ranges, using the smallest dtype for fast sorting."""
    scaled = (hashes >> np.uint64(32)) * np.uint64(shards)
    return (scaled >> np.uint64(32)).astype(np.min_scalar_type(2 * shards))


def argsort_by_shard(shards: np.ndarray) -> np.ndarray:
    return np.argsort(shards, kind="stable")


def partition_by_shard(
    shards: np.ndarray, **columns: np.ndarray
) -> dict[str, pa.Array]:
    """Pack the columns into one row per shard, with entries in `argsort_by_shard` order."""
    order = argsort_by_shard(shards)
    shards = shards[order]
    starts = np.flatnonzero(is_run_start(shards))
    offsets = np.append(starts, len(shards))
    packed = {name: pack(values[order], offsets) for name, values in columns.items()}
    return {"shard": pa.array(shards[starts], pa.int64()), **packed}


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each slice between consecutive offsets into one binary value."""
    buffers = (offsets * values.itemsize).astype(np.int32), np.ascontiguousarray(values)
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def unpack(packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode a packed binary column into one flat array of `dtype`."""
    parts = [
        np.frombuffer(raw_bytes(chunk), dtype) for chunk in packed.chunks if len(chunk)
    ]
    return np.concatenate([np.empty(0, dtype), *parts])
