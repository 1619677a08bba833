"""Aggregate views of brewery counts by location and type."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoplake.functions.logic import all_non_empty
from hoplake.functions.text import empty_to_null, normalize_text, website_host
from hoplake.operators.joins import skew_join
from hoplake.plans.lake import Lake
from hoplake.schemas import CITY_KEYS, GOLD_KEYS
from hoplake.sources.scratch import materialize

GOLD_VIEW = "gold_brewery_counts"

# The directory's brewery types: producers by size, venues, brands, then inactive breweries.
BREWERY_TYPES = (
    "micro",
    "nano",
    "regional",
    "large",
    "brewpub",
    "taproom",
    "bar",
    "contract",
    "proprietor",
    "planning",
    "closed",
)

_CITY_SHARES_SQL = """
WITH cities AS (
    SELECT state, city, sum(count) AS count
    FROM IDENTIFIER(:gold)
    WHERE country = :country
    GROUP BY state, city
),
states AS (SELECT state, sum(count) AS total FROM cities GROUP BY state)
SELECT
    cities.state,
    city,
    count,
    count / total AS state_share,
    count / (SELECT sum(count) FROM cities) AS country_share
FROM cities JOIN states ON cities.state <=> states.state
"""


def register_gold_view(lake: Lake, view: str = GOLD_VIEW) -> None:
    """Register the gold table as a temp view. Call again after the table is overwritten."""
    lake.gold.read().createOrReplaceTempView(view)


def city_shares(spark: SparkSession, country: str, view: str = GOLD_VIEW) -> DataFrame:
    """Return each city's share of its state and country, reading only the `country` partition."""
    return spark.sql(_CITY_SHARES_SQL, args={"gold": view, "country": country})


def type_mix(gold: DataFrame, types: Sequence[str] = BREWERY_TYPES) -> DataFrame:
    """Pivot counts by type into one row per country and state, with `other_types` and `total`."""
    brewery_type = F.col("brewery_type")

    def sum_counts_where(condition):
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return gold.groupBy("country", "state").agg(
        *(sum_counts_where(brewery_type == name).alias(name) for name in types),
        sum_counts_where(brewery_type.isNull() | ~brewery_type.isin(*types)).alias(
            "other_types"
        ),
        F.sum("count").alias("total"),
    )


def top_cities(gold: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top cities per country, including ties, with their most common non-null type."""
    type_sort_key = F.when(
        F.isnotnull("brewery_type"), F.struct(-F.col("count"), "brewery_type")
    )
    cities = (
        gold.filter(all_non_empty(CITY_KEYS))
        .groupBy(*CITY_KEYS)
        .agg(
            F.sum("count").alias("count"),
            F.min(type_sort_key)["brewery_type"].alias("leading_type"),
        )
    )
    # Spark applies the rank limit before the shuffle, which avoids fully ranking a large country.
    rank = F.rank().over(Window.partitionBy("country").orderBy(F.desc("count")))
    ranked = cities.select(*CITY_KEYS, "count", rank.alias("city_rank"), "leading_type")
    return ranked.filter(F.col("city_rank") <= top_n)


def normalized_counts(records: DataFrame) -> DataFrame:
    """Count `records`, distinct `breweries` and `spellings` per normalized gold key."""
    normalized_key = F.struct(*(normalize_text(name).alias(name) for name in GOLD_KEYS))
    # Normalization is expensive, so run it once per distinct spelling rather than per record.
    spellings = materialize(
        records.groupBy(*GOLD_KEYS).count().withColumn("group", normalized_key)
    )
    group_counts = spellings.groupBy("group").agg(
        F.sum("count").alias("records"), F.count("*").alias("spellings")
    )
    brewery_counts = (
        skew_join(records, spellings, GOLD_KEYS)
        .groupBy("group")
        .agg(F.count_distinct("id").alias("breweries"))
    )
    return group_counts.join(brewery_counts, "group").select(
        "group.*", "records", "breweries", "spellings"
    )


def shared_hosts(records: DataFrame) -> DataFrame:
    """Return website hosts used by multiple ids, with distinct id, country and city counts."""
    city = F.when(all_non_empty(CITY_KEYS), F.struct(*CITY_KEYS))
    return (
        records.filter(F.isnotnull("id") & F.isnotnull("website_url"))
        .withColumn("host", website_host("website_url"))
        .groupBy("host")
        .agg(
            # A filter on the host would be pushed down and parse every URL a second time.
            F.count_distinct(F.when(F.isnotnull("host"), F.col("id"))).alias(
                "breweries"
            ),
            F.count_distinct(empty_to_null("country")).alias("countries"),
            F.count_distinct(city).alias("cities"),
        )
        .filter(F.col("breweries") > 1)
    )
