"""Reproducible stratified sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoplake.operators.grouping import first_per_key
from hoplake.operators.joins import skew_join


def stratified_sample(
    df: DataFrame, strata: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Uniformly sample exactly `size` distinct rows per stratum, or all of them if there are fewer.

    `weight` is the number of distinct rows that a sampled row represents. Rows are selected by a
    seeded hash of their values, so row order, duplicates and retries do not affect the sample.
    """
    population = df.distinct()
    row_hash = F.xxhash64(F.lit(seed), *df.columns)
    sampled_df = first_per_key(population, strata, [row_hash, *df.columns], rows=size)
    stratum_size = F.count("*")
    weights = population.groupBy(*strata).agg(
        (stratum_size / F.least(stratum_size, F.lit(size))).alias("weight")
    )
    return skew_join(sampled_df, weights, strata)
