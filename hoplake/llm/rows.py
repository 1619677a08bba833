"""Join operator results back to their input rows.

Operators work on narrow tables with a `key` column and join the results to their input once, at
the end. Texts are therefore shuffled at most once, and never if the caller does not select them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoplake.operators.joins import skew_join


def document_key(*columns: str) -> Column:
    """Build a join key from `doc_id` and a hash of `columns` ("*" for all). Null ids sort last."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        F.col("doc_id").alias("doc_id"),
        F.xxhash64(F.struct(*columns).cast("string")).alias("digest"),
    ).alias("key")


def left_join_by_key(df: DataFrame, key: Column, results: DataFrame) -> DataFrame:
    """Left join `df` with `results`, which must have at most one row per key."""
    return _restore_column_names(
        skew_join(_prepare_for_join(df, key), results, ["key"], "left").drop("key"), df
    )


def select_by_key(
    df: DataFrame, key: Column, results: DataFrame, order: str | None = None
) -> DataFrame:
    """Deduplicate `df` by key and inner join it with `results`, giving one row per result.

    Rows of `df` that share a key must be identical. `order` names a column of `results` to sort
    by, which is dropped from the output.
    """
    # With identical key types on both sides, the join reuses the deduplication shuffle.
    key = key.cast(results.schema["key"].dataType)
    joined = (
        _prepare_for_join(df, key)
        .dropDuplicates(["key"])
        .join(results, "key")
        .drop("key")
    )
    return _restore_column_names(
        joined.orderBy(order).drop(order) if order else joined, df
    )


def anti_join_by_key(df: DataFrame, key: Column, results: DataFrame) -> DataFrame:
    """Return the rows of `df` whose key has no match in `results`."""
    unmatched = skew_join(_prepare_for_join(df, key), results, ["key"], "left_anti")
    return _restore_column_names(unmatched.drop("key"), df)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns."""
    return _restore_column_names(
        _prepare_for_join(df, struct).select(*_positional_column_names(df), "key.*"), df
    )


def _prepare_for_join(df: DataFrame, key: Column) -> DataFrame:
    """Append `key` and rename the other columns by position to avoid name collisions in a join."""
    return df.select("*", key).toDF(*_positional_column_names(df), "key")


def _restore_column_names(extended_df: DataFrame, original_df: DataFrame) -> DataFrame:
    """Restore the column names of `original_df` on the leading columns of `extended_df`.

    The remaining columns are additions, which replace any original columns of the same name.
    """
    added_columns = extended_df.columns[len(original_df.columns) :]
    names = [
        None if name.lower() in added_columns else name for name in original_df.columns
    ] + added_columns
    rename_map = {
        alias: name
        for alias, name in zip(_positional_column_names(extended_df), names)
        if name is not None
    }
    return (
        extended_df.toDF(*_positional_column_names(extended_df))
        .select(*rename_map)
        .toDF(*rename_map.values())
    )


def _positional_column_names(df: DataFrame) -> list[str]:
    return [f"_{i}" for i in range(len(df.columns))]
