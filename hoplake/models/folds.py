"""Cross-fitting for count-based models.

Ids are hashed into folds, and each id is scored by a model trained only on the other folds. That
model's counts are the totals minus the held-out fold's counts, so one pass trains all the models.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_FOLDS = 5


def assign_fold(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(NUM_FOLDS)).cast("int")


def out_of_fold_counts(examples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum `count` over all other folds, per `keys` and `fold`, keeping only positive totals."""
    out_of_fold_sums = [
        F.sum(F.when(F.col("fold") != fold, F.col("count")))
        for fold in range(NUM_FOLDS)
    ]
    return (
        examples.groupBy(*keys)
        .agg(F.array(*out_of_fold_sums).alias("counts"))
        .select(*keys, F.posexplode("counts").alias("fold", "count"))
        .filter(F.col("count") > 0)
    )
