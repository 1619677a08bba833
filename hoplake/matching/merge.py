"""Merge duplicate listings into one canonical record per brewery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoplake.functions.logic import null_count
from hoplake.functions.text import phone_digits, website_host
from hoplake.geo.sites import POINT
from hoplake.operators.joins import split_by_bloom_filter
from hoplake.sources.scratch import materialize

_FIELD_GROUPS = (
    ("name",),
    ("brewery_type",),
    ("country",),
    ("state", "state_province"),
    ("city",),
    ("address_1", "address_2", "address_3"),
    ("postal_code",),
    ("phone",),
    ("website_url",),
    POINT,
)


def merge_listings(listings: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each brewery's most complete listing, filling missing values from its duplicates.

    Related fields, such as address lines, are always taken from the same listing.
    """
    validity_checks = {
        primary_field: F.trim(primary_field) != ""
        for primary_field, *_ in _FIELD_GROUPS
        if primary_field != "latitude"
    }
    validity_checks["phone"] = phone_digits("phone").isNotNull()
    validity_checks["website_url"] = website_host("website_url").isNotNull()
    cleaned = listings.withColumns(
        {
            name: F.when(is_valid, F.col(name))
            for name, is_valid in validity_checks.items()
        }
    )

    fields = [name for group in _FIELD_GROUPS for name in group]
    duplicates = materialize(matches.filter(F.col("listings") > 1))
    maybe_duplicates, unique = split_by_bloom_filter(cleaned, duplicates, ["id"])
    joined = maybe_duplicates.join(duplicates, "id", "left")
    singletons = unique.unionByName(
        joined.filter(F.isnull("listings")).select(*unique.columns)
    )
    survivorship_aggs = [
        F.min_by(F.struct(*group), F.struct(F.isnull(group[0]), "gaps", "id")).alias(
            group[0]
        )
        for group in _FIELD_GROUPS
    ]
    return (
        joined.filter(F.isnotnull("listings"))
        .withColumn("gaps", null_count(fields))
        .groupBy("brewery_id", "listings")
        .agg(*survivorship_aggs)
        .select(
            "brewery_id",
            "listings",
            *(f"{primary_field}.*" for primary_field, *_ in _FIELD_GROUPS),
        )
        .union(singletons.select("id", F.lit(1), *fields))
    )
