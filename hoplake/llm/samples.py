"""Size-limited stratified sampling of labelled rows, for fitting classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoplake.operators.joins import skew_join
from hoplake.sources.scratch import materialize


def sample_by_label(
    examples: DataFrame, value_col: str, max_rows: int, max_bytes: int | None = None
) -> DataFrame:
    """Sample up to `max_rows` distinct rows of `value_col` and `label`, by hashing `value_col`.

    The expected total size of the sampled values is at most `max_bytes`. Both limits are split
    evenly across labels, so rare labels are kept in full. Null labels are excluded. `weight`, the
    number of rows each row represents, is divided by the sampling rate. Row order is deterministic.
    """
    examples = examples.filter(F.isnotnull("label"))
    size = F.zeroifnull(F.octet_length(F.col(value_col).cast("string"))) + 1
    label_stats = examples.groupBy("label").agg(
        F.count("*").alias("rows"), F.sum(size).alias("bytes")
    )
    label_stats = materialize(label_stats)
    num_labels = max(1, label_stats.count())

    def max_rate(limit: int | None, total_col: str) -> Column:
        return F.lit(limit) / num_labels / F.col(total_col)

    rate = F.least(F.lit(1.0), max_rate(max_rows, "rows"), max_rate(max_bytes, "bytes"))
    scaled_hash = (F.xxhash64(value_col) / 2.0**64 + 0.5) / rate
    return (
        skew_join(examples, label_stats, ["label"])
        .select(
            value_col,
            "label",
            (F.col("weight") / rate).alias("weight"),
            scaled_hash.alias("draw"),
        )
        .filter(F.col("draw") <= 1)
        .distinct()
        .orderBy("draw", "label")
        .limit(max_rows)
        .drop("draw")
    )
