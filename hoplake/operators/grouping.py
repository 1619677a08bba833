"""Per-key aggregation and row selection. All operators reduce rows before the shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoplake.functions.logic import ColumnOrName, any_null
from hoplake.operators.joins import skew_join, union_all
from hoplake.sources.scratch import materialize


def count_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row `count` per combination of `keys`. Null keys form their own groups."""
    return df.groupBy(*keys).count()


def roll_up_counts(counts: DataFrame, hierarchy: Sequence[str]) -> DataFrame:
    """Return subtotals of `count` for every prefix of `hierarchy`.

    `level` has one bit set per rolled-up column, which distinguishes subtotals from null keys.
    """
    level = F.grouping_id().cast("int").alias("level")
    return counts.rollup(*hierarchy).agg(level, F.sum("count").alias("count"))


def count_tables_by(
    tables: Mapping[str, DataFrame], keys: Sequence[str] = ()
) -> DataFrame:
    """Count the rows of several tables by `keys` in a single job, with one column per table."""
    tagged = union_all(
        df.select(*keys, F.lit(True).alias(name)) for name, df in tables.items()
    )
    return tagged.groupBy(*keys).agg(*(F.count(name).alias(name) for name in tables))


def max_per_key(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the maximum non-null value of `column` per key, keeping the column name."""
    return df.groupBy(*keys).agg(F.max(column).alias(column))


def latest_per_key(df: DataFrame, keys: Sequence[str], time_column: str) -> DataFrame:
    """Return the latest rows per key, including ties. Rows with a null key or time are dropped.

    A ranking window would send all tied rows of a key to one task, whereas a skew join can split
    them across tasks.
    """
    non_null = df.filter(~any_null([*keys, time_column]))
    latest_times = materialize(max_per_key(non_null, keys, time_column))
    return skew_join(non_null, latest_times, [*keys, time_column], "left_semi")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], rows: int = 1
) -> DataFrame:
    """Return the first `rows` rows per key according to `order_by`, keeping all columns.

    For limits of up to 1000, Spark applies the limit within each input partition before the
    shuffle, so a hot key shuffles at most `rows` rows per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number)
        .filter(F.col("_place") <= rows)
        .drop("_place")
    )
