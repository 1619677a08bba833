"""Data quality gates: `check_*` returns a one-row summary and `require_*` raises on failure."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoplake.errors import EmptyInputError, InvalidRowsError
from hoplake.functions.logic import any_null, null_column_names

log = logging.getLogger(__name__)


def filter_invalid_rows(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return rows with null required fields, listing those fields in `missing_fields`."""
    return df.filter(any_null(required)).withColumn(
        "missing_fields", null_column_names(required)
    )


def filter_valid_rows(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return rows whose required fields are all non-null. Empty strings count as present."""
    return df.filter(~any_null(required))


def check_non_empty(df: DataFrame) -> DataFrame:
    """Return a one-row summary with `total_rows` and `passed`."""
    return df.agg(F.count("*").alias("total_rows")).withColumn(
        "passed", F.col("total_rows") > 0
    )


def require_non_empty(df: DataFrame, table_name: str) -> None:
    """Raise `EmptyInputError` if `df` is empty. The scan stops at the first row."""
    if df.isEmpty():
        raise EmptyInputError(f"{table_name} is empty")


def check_fields(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return a one-row summary with `total_rows`, `invalid_rows` and `passed`.

    A row with several null required fields is counted once.
    """
    counts = df.agg(
        F.count("*").alias("total_rows"),
        F.count_if(any_null(required)).alias("invalid_rows"),
    )
    return counts.withColumn("passed", F.col("invalid_rows") == 0)


def log_invalid_rows(summary: DataFrame, table_name: str) -> int:
    """Log a `check_fields` summary and return the number of invalid rows."""
    result = summary.first()
    level = logging.INFO if result.passed else logging.WARNING
    log.log(
        level,
        "%d of %d rows of %s are invalid",
        result.invalid_rows,
        result.total_rows,
        table_name,
    )
    return result.invalid_rows


def require_fields(df: DataFrame, required: Sequence[str], table_name: str) -> None:
    """Raise `InvalidRowsError` with the count and table name if any required field is null."""
    if invalid_count := log_invalid_rows(check_fields(df, required), table_name):
        raise InvalidRowsError(invalid_count, table_name)
