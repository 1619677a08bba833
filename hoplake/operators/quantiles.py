"""Exact per-key quantiles, computed without sorting an entire group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoplake.operators.joins import skew_join
from hoplake.sources.scratch import materialize

SKETCH_ACCURACY = 10_000


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    wanted: Mapping[str, tuple[str, int]],
    *aggregates: Column,
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Return one row per key with any extra `aggregates`, followed by the `wanted` percentiles.

    `wanted` maps each output column name to a (double column, percent) pair. The p-th percentile
    of n ascending values is the one at position ceil(n * p / 100) (nearest-rank method). Nulls are
    ignored.

    The first pass uses a quantile sketch to find guaranteed lower and upper bounds for each
    percentile. Clamping values to those bounds preserves the percentile but maps almost all of
    the group to the two bounds, so the second pass ranks only a few distinct values and their
    counts per key: less than 8 / `accuracy` of the group.
    """
    margin = 3 / accuracy
    sketches, stack_args = [], []
    for name, (column, percent) in wanted.items():
        quantile_range = [
            max(0.0, percent / 100 - margin),
            min(1.0, percent / 100 + margin),
        ]
        sketches.append(
            F.percentile_approx(column, quantile_range, accuracy).alias(name)
        )
        lower_bound, upper_bound = (F.col("_brackets")[name][i] for i in (0, 1))
        clamped_value = F.when(
            F.isnotnull(column), F.least(F.greatest(column, lower_bound), upper_bound)
        )
        stack_args += [F.lit(name), F.lit(percent), clamped_value]

    group_stats = materialize(
        df.groupBy(*keys).agg(*aggregates, F.struct(*sketches).alias("_brackets"))
    )
    value_counts = (
        skew_join(df, group_stats.select(*keys, "_brackets"), keys)
        .select(
            *keys,
            F.stack(F.lit(len(wanted)), *stack_args).alias(
                "_name", "_percent", "_value"
            ),
        )
        .groupBy(*keys, "_name", "_percent", "_value")
        .agg(F.count("_value").alias("_rows"))
    )
    window = Window.partitionBy(*keys, "_name")
    scaled_cumulative_count = F.sum("_rows").over(window.orderBy("_value")) * 100
    scaled_target_rank = F.sum("_rows").over(window) * F.col("_percent")
    percentile_exprs = [
        F.min(F.when(F.col("_name") == name, F.col("_value"))).alias(name)
        for name in wanted
    ]
    ranked_df = value_counts.repartition(*keys).withColumn(
        "_enough", scaled_cumulative_count >= scaled_target_rank
    )
    percentiles = ranked_df.filter("_enough").groupBy(*keys).agg(*percentile_exprs)
    return skew_join(group_stats.drop("_brackets"), percentiles, keys)
