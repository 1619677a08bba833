"""Column-level DataFrame transformations."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from hoplake.functions.text import empty_to_null, to_double
from hoplake.schemas import DOUBLE


def cast_columns(df: DataFrame, column_types: Mapping[str, DataType]) -> DataFrame:
    """Cast string columns to the given types. Invalid values become null; no rows are dropped."""

    def cast_column(name: str, dtype: DataType) -> Column:
        return to_double(name) if dtype == DOUBLE else F.col(name).try_cast(dtype)

    return df.withColumns(
        {name: cast_column(name, dtype) for name, dtype in column_types.items()}
    )


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop columns, raising on unknown names, which `DataFrame.drop` silently ignores."""
    columns = set(columns)
    if unknown := columns.difference(df.columns):
        raise ValueError(f"cannot drop unknown columns: {sorted(unknown)}")
    return df.drop(*columns)


def null_if_empty(df: DataFrame, column: str) -> DataFrame:
    """Replace empty strings in `column` with null, matching how partition values are read back."""
    return df.withColumn(column, empty_to_null(column))


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with `schema` that the optimizer can recognize as empty."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)
