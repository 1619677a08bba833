"""Rule-based duplicate detection using shared contact details and name similarity."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoplake.functions.logic import all_non_empty
from hoplake.functions.text import lower_trimmed, phone_digits, trigram_hashes
from hoplake.operators.components import label_clusters, links_by_key
from hoplake.operators.joins import skew_join
from hoplake.operators.similarity import find_similar_sets
from hoplake.schemas import CITY_KEYS
from hoplake.sources.scratch import materialize

_ADDRESS_KEYS = ("address_1", *CITY_KEYS)
_IDS_PER_SLICE = 128


def cluster_by_contact(records: DataFrame) -> DataFrame:
    """Cluster ids into connected components linked by shared phone numbers or addresses."""
    valid_records = records.filter(F.isnotnull("id"))
    address_key = F.when(
        all_non_empty(_ADDRESS_KEYS), F.unhex(F.md5(F.to_json(F.array(*_ADDRESS_KEYS))))
    )
    phone_key = phone_digits("phone").cast("binary")
    match_keys = (
        valid_records.withColumns({name: lower_trimmed(name) for name in _ADDRESS_KEYS})
        .select("id", F.stack(F.lit(2), phone_key, address_key).alias("key"))
        .filter(F.isnotnull("key"))
    )
    members = valid_records.select("id").distinct().withColumn("node", F.col("id"))
    return label_clusters(members, links_by_key(materialize(match_keys)))


def find_similar_names(
    records: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Return same-city id pairs whose names' trigram Jaccard `similarity` is at least `threshold`.

    An id with multiple names is scored by its best match. Each distinct name in a city is
    compared once, regardless of how many ids share it.
    """
    listings = (
        records.filter(F.isnotnull("id") & all_non_empty(CITY_KEYS))
        .select(
            "id", F.struct(*CITY_KEYS).alias("block"), F.lower("name").alias("name")
        )
        .filter(F.length("name") >= 3)
        .withColumn("item", F.unhex(F.md5(F.to_json(F.struct("block", "name")))))
    )
    listings = materialize(listings.distinct())
    names = materialize(
        listings.groupBy("item", "block", "name")
        .agg(F.count("*").alias("ids"), F.split("name", "").alias("characters"))
        .select("item", "block", "ids", trigram_hashes("characters").alias("tokens"))
    )
    similar_pairs = find_similar_sets(names, threshold)
    exact_pairs = names.filter(F.col("ids") > 1).select("item", "item", F.lit(1.0))
    pairs = expand_to_id_pairs(
        similar_pairs.union(exact_pairs),
        listings.select("item", "id"),
        names.select("item", "ids"),
    )
    return pairs.groupBy("id_a", "id_b").agg(F.max("similarity").alias("similarity"))


def expand_to_id_pairs(
    pairs: DataFrame, members: DataFrame, id_counts: DataFrame
) -> DataFrame:
    """Expand each item pair (`a`, `b`, `similarity`) into all id pairs with `id_a` < `id_b`.

    `members` maps each `item` to its `id`s, and `id_counts` holds their count in `ids`. A common
    name causes a large fan-out that adaptive query execution cannot predict. To avoid skew, its
    ids are split into slices, and the slice pairs are repartitioned evenly before being exploded.
    """
    slice_counts = id_counts.select(
        "item", F.ceil(F.col("ids") / _IDS_PER_SLICE).alias("slices")
    )
    multi_slice_items = materialize(slice_counts.filter(F.col("slices") > 1))
    id_slices = (
        skew_join(members, multi_slice_items, ["item"], "left")
        .groupBy("item", F.zeroifnull(F.pmod(F.xxhash64("id"), "slices")))
        .agg(F.collect_list("id"))
    )
    num_partitions = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_keys = ["a", "b"]
    for side in "ab":
        partition_keys.append(f"{side}_slice")
        pairs = skew_join(
            pairs, id_slices.toDF(side, partition_keys[-1], f"{side}_ids"), [side]
        )
        pairs = pairs.repartition(num_partitions, *partition_keys)
    is_same_item = F.col("a") == F.col("b")
    a_id = F.col("a_id")
    b_id = F.col("b_id")
    is_same_slice = is_same_item & (F.col("a_slice") == F.col("b_slice"))
    return (
        pairs.filter(~is_same_item | (F.col("a_slice") <= F.col("b_slice")))
        .withColumn("a_id", F.explode("a_ids"))
        .withColumn("b_id", F.explode("b_ids"))
        .filter(F.when(is_same_slice, a_id < b_id).otherwise(a_id != b_id))
        .select(
            F.least(a_id, b_id).alias("id_a"),
            F.greatest(a_id, b_id).alias("id_b"),
            "similarity",
        )
    )
