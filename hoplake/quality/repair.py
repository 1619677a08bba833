"""Deduplication and imputation to prepare records for silver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoplake.functions.logic import all_non_empty, any_null, null_count
from hoplake.operators.grouping import first_per_key
from hoplake.operators.joins import skew_join
from hoplake.schemas import RECORD_FIELDS


def deduplicate_by_completeness(records: DataFrame) -> DataFrame:
    """Return the raw record with the fewest nulls for each non-null id.

    Ties are broken by sorting on each field ascending, so the result is independent of row order.
    """
    order = [
        null_count(RECORD_FIELDS),
        *(F.asc_nulls_last(name) for name in RECORD_FIELDS),
    ]
    return first_per_key(records.filter(F.col("id").isNotNull()), ["id"], order)


def repair_locations(records: DataFrame) -> DataFrame:
    """Return records missing a state or city, imputed by country and postal code.

    Uses the most frequent (state, city) pair among complete records that also match any state or
    city already present. `repaired` is false when there is no match.
    """
    keys = ["country", "postal_code"]
    location_cols = ["state", "city"]
    counts = (
        records.filter(all_non_empty(keys + location_cols))
        .groupBy(*keys, *location_cols)
        .count()
    )

    # Expand each candidate into three lookup keys: state only, city only, and neither.
    null = F.lit(None)
    lookup_keys = F.stack(F.lit(3), "state", null, null, "city", null, null)
    candidate = F.struct((-F.col("count")).alias("rarity"), *location_cols)
    lookup = (
        counts.select(
            *keys, candidate.alias("answer"), lookup_keys.alias(*location_cols)
        )
        .groupBy(*keys, *location_cols)
        .agg(F.min("answer").alias("answer"))
    )

    incomplete = records.filter(any_null(location_cols)).select(
        "id", *keys, *location_cols
    )
    return skew_join(incomplete, lookup, keys + location_cols, "left").select(
        "id",
        *keys,
        *(F.coalesce(name, f"answer.{name}").alias(name) for name in location_cols),
        F.col("answer").isNotNull().alias("repaired"),
    )
