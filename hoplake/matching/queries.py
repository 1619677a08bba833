"""Duplicate listing reports built from the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hoplake.matching import model, rules
from hoplake.matching.evidence import build_listings
from hoplake.matching.merge import merge_listings
from hoplake.sources.scratch import materialize_large
from hoplake.sources.tables import load


def duplicate_listing_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find breweries listed under multiple ids by clustering on shared phones and addresses."""
    return rules.cluster_by_contact(load(spark, data_dir, "brewery_records"))


def similar_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicates: pairs of ids in the same city with near-identical names."""
    return rules.find_similar_names(load(spark, data_dir, "brewery_records"))


def listing_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a matching model to the listings and return one merged record per brewery."""
    listings = materialize_large(
        build_listings(load(spark, data_dir, "brewery_records"))
    )
    return merge_listings(listings, model.fit_and_match(listings))


def listing_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each listing id to its merged brewery, for re-keying other tables."""
    return model.fit_and_match(build_listings(load(spark, data_dir, "brewery_records")))
