"""Join operators that handle skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoplake.functions.logic import bit_mask
from hoplake.sources.scratch import materialize

# A Bloom filter has at most 2 ** 20 words. False positives rise beyond about ten million keys.
_FILTER_WORD_BITS = 20


def skew_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe join on `keys`, splitting hot keys of `df` across tasks.

    Adaptive query execution (AQE) broadcasts `lookup` if its runtime size is small, and otherwise
    splits skewed partitions of `df`. However, it skips the split when the join shares its
    partitioning with an upstream or downstream aggregation, which is typical when `lookup` is an
    aggregate of `df`. Packing the join keys into a struct forces a separate shuffle, so the split
    always applies. Unlike salting, this also distributes exact duplicate rows.

    Materialize `lookup` if it is usually small: Spark then knows its size at planning time and
    avoids shuffling `df`.

    `how` is "inner", "left", "left_semi" or "left_anti". The columns of `df` come first.
    """
    # The hash does not affect the result, but sorting by a number is much faster than by a struct.
    join_keys = {"_key_hash": _key_hash(df, lookup, keys), "_key": F.struct(*keys)}
    keyed_lookup = lookup.withColumns(join_keys).drop(*keys)
    return (
        df.withColumns(join_keys)
        .join(keyed_lookup, list(join_keys), how)
        .drop(*join_keys)
    )


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame with at most `max_rows` rows."""
    return F.broadcast(df) if df.count() <= max_rows else df


def split_by_match(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], filter_from: int = 100_000
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into (matched, unmatched) by a null-safe join to a materialized `lookup`.

    A lookup with `filter_from` rows or more may be too large to broadcast. A Bloom filter of its
    keys is broadcast instead, and only the rows that pass it are shuffled for the exact check.
    """
    lookup_keys = lookup.select(*keys).distinct()
    if lookup.count() < filter_from:
        return tuple(
            skew_join(df, lookup_keys, keys, how) for how in ("left_semi", "left_anti")
        )

    candidates, rejected = split_by_bloom_filter(df, lookup, keys)
    # Use an outer join because Spark would push a semi or anti join below the Bloom filter.
    joined = skew_join(
        candidates, lookup_keys.withColumn("_found", F.lit(1)), keys, "left"
    )
    matched = joined.filter(F.isnotnull("_found"))
    false_positives = joined.filter(F.isnull("_found"))
    return matched.drop("_found"), rejected.union(false_positives.drop("_found"))


def split_by_bloom_filter(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches and definite non-matches against a materialized `lookup`.

    The Bloom filter is broadcast, so `df` is not shuffled. Equal keys always get the same result.
    """
    key_hash = _key_hash(df, lookup, keys)
    word_index = F.shiftrightunsigned(key_hash, 64 - _FILTER_WORD_BITS).alias("_word")
    mask = bit_mask(key_hash).bitwiseOR(bit_mask(F.shiftright(key_hash, 6)))
    bloom_filter = materialize(
        lookup.groupBy(word_index).agg(F.bit_or(mask).alias("_bits"))
    )
    probed = df.select("*", word_index).join(F.broadcast(bloom_filter), "_word", "left")
    might_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return tuple(
        probed.filter(condition).drop("_word", "_bits")
        for condition in (might_match, ~might_match)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _key_hash(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys, casting to a common type if needed so that both sides hash equally."""
    left = left.select(*keys)
    right = right.select(*keys)
    if left.dtypes == right.dtypes:
        return F.xxhash64(*keys)
    common_schema = left.union(right).schema
    return F.xxhash64(
        *(F.col(key).cast(field.dataType) for key, field in zip(keys, common_schema))
    )
