"""Audit raw records for data the silver transform would drop and errors it would not catch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoplake.functions.logic import any_null
from hoplake.functions.sphere import in_range, is_valid_point
from hoplake.functions.text import lower_trimmed, to_double
from hoplake.operators.columns import null_if_empty
from hoplake.operators.joins import skew_join
from hoplake.schemas import GOLD_KEYS, RECORD_FIELDS
from hoplake.sources.scratch import materialize


def profile_columns(records: DataFrame) -> DataFrame:
    """Return the completeness, exact cardinality and min/max length of each string column."""
    value, row_count = F.col("value"), F.col("rows")
    value_counts = (
        records.unpivot([], records.columns, "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("rows"))
    )
    # Keep every column in the profile even when the input is empty.
    placeholders = records.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(records.columns)), F.lit(None), F.lit(0)
    )
    return (
        value_counts.union(placeholders)
        .groupBy("column_name")
        .agg(
            F.sum(row_count).alias("total_rows"),
            F.sum(F.when(value.isNull(), row_count).otherwise(0)).alias("nulls"),
            F.sum(F.when(F.trim(value) == "", row_count).otherwise(0)).alias("blanks"),
            F.count(value).alias("distinct_values"),
            F.min(F.length(value)).alias("min_length"),
            F.max(F.length(value)).alias("max_length"),
        )
    )


def audit_coordinates(records: DataFrame) -> DataFrame:
    """Count missing, unparseable, out-of-range, (0, 0) and valid coordinates per country."""
    status = (
        F.when(any_null(["latitude", "longitude"]), "missing")
        .when(any_null(["north", "east"]), "unparseable")
        .when(~in_range("north", "east"), "out_of_range")
        .when(~is_valid_point("north", "east"), "zero")
        .otherwise("valid")
    )
    return (
        null_if_empty(records, "country")
        .withColumns({"north": to_double("latitude"), "east": to_double("longitude")})
        .groupBy("country", status.alias("verdict"))
        .agg(F.count("*").alias("records"))
    )


def find_street_mismatches(records: DataFrame) -> DataFrame:
    """Return records whose non-null `street` differs from `address_1`, with the mismatch type."""
    street = F.col("street")
    address = F.col("address_1")
    mismatch_type = (
        F.when(address.isNull(), "address_missing")
        .when(lower_trimmed(street) == lower_trimmed(address), "spelling")
        .otherwise("different")
    )
    mismatches = records.filter(street.isNotNull() & ~street.eqNullSafe(address))
    return mismatches.select(
        "id", "country", street, address, mismatch_type.alias("kind")
    )


def find_duplicate_ids(records: DataFrame) -> DataFrame:
    """Return duplicate ids with their counts of `records`, distinct `versions` and `gold_groups`."""
    with_id = records.filter(F.col("id").isNotNull())
    # Duplicates are rare, so find them by id first to avoid grouping all records on every column.
    dup_ids = materialize(with_id.groupBy("id").count().filter(F.col("count") > 1))
    versions = (
        skew_join(with_id, dup_ids, ["id"], "left_semi").groupBy(*RECORD_FIELDS).count()
    )
    groups = (
        null_if_empty(versions, "country")
        .groupBy("id", *GOLD_KEYS)
        .agg(F.sum("count").alias("records"), F.count("*").alias("versions"))
    )
    return groups.groupBy("id").agg(
        F.sum("records").alias("records"),
        F.sum("versions").alias("versions"),
        F.count("*").alias("gold_groups"),
    )
