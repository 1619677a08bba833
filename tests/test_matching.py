"""Tests for the probabilistic matcher, using synthetic listings with ground-truth breweries."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from hoplake.matching import evidence
from hoplake.matching.blocks import (
    build_blocks,
    compare_neighbours,
    compare_unconnected,
)
from hoplake.matching.evidence import (
    blocking_keys,
    candidate_pairs,
    compare,
    build_listings,
    build_profiles,
)
from hoplake.matching.merge import merge_listings
from hoplake.matching.model import fit, fit_and_match, is_plausible_match
from hoplake.matching.queries import listing_crosswalk, listing_match_model
from hoplake.matching.rules import expand_to_id_pairs
from hoplake.operators.components import label_clusters
from hoplake.session import overridden
from hoplake.sources.scratch import materialize
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    measure_io_bytes,
    make_input_df,
    record,
    write_tables,
)


def make_labeled_listings():
    """Yield listings with ids of the form "<brewery>.<listing>".

    Chains share a website, and other breweries share a hosting platform or a building.
    """
    rng = random.Random(8)
    for brewery in range(600):
        own_domain = f"b{brewery}.example"
        chain_domain = f"chain{brewery % 9}.example"
        website = rng.choice([own_domain, chain_domain, f"platform.example/{brewery}"])
        spellings = ["N{} Ales", "The N{} Ales", "N{} ALES LTD", "N{} Als"]
        for listing in range(rng.choice([1, 1, 2, 3])):
            details = {
                "phone": rng.choice(["555{:07}", "(555) {:07}", "0000000"]).format(
                    brewery
                ),
                "address_1": rng.choice(["{} Mill St", "{} MILL ST."]).format(brewery),
                "website_url": rng.choice(["http://www.", "https://"]) + website,
                "latitude": str(40.001 + brewery // 2 * 0.01 + rng.uniform(0, 1e-4)),
            }
            yield record(
                f"{brewery}.{listing}",
                name=rng.choice(spellings).format(brewery),
                longitude="8.001",
                **{
                    name: value
                    for name, value in details.items()
                    if rng.random() < 0.85
                },
            )


def make_single_town_listings(count, width_degrees):
    """Yield `count` unrelated listings at random points in a square `width_degrees` wide."""
    rng = random.Random(3)
    for i in range(count):
        word = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=12))
        yield record(
            f"town{i}.0",
            name=f"{word} Brewing",
            address_1=f"{i} Mill St",
            phone=f"888{i:07}",
            website_url=f"{word}.example",
            latitude=str(50 + rng.uniform(0, width_degrees)),
            longitude=str(5 + rng.uniform(0, width_degrees)),
        )


def get_pairs_within_groups(groups):
    return {
        pair for group in groups for pair in itertools.combinations(sorted(group), 2)
    }


def test_matching_has_high_precision_and_recall(spark, tmp_path):
    defaults = {"phone": "5559999000", "latitude": "1", "longitude": "1"}
    unrelated = [record(f"s{i}.0", name=f"S{i}", **defaults) for i in range(700)]
    duplicates = [
        record(f"c.{i}", name="Copy", address_1="1 Copy St") for i in range(120)
    ]
    chain = {"name": "Chain", "website_url": "chain.example"}
    outlets = [record(f"o{i}.0", city=f"T{i}", **chain) for i in range(30)]
    records = [*make_labeled_listings(), *unrelated, *duplicates, *outlets]
    input_dir = write_tables(tmp_path, brewery_records=records)
    crosswalk = listing_crosswalk(spark, input_dir).toPandas()
    is_duplicate = crosswalk.id.str.startswith("c.")
    assert set(crosswalk[is_duplicate].listings) == {len(duplicates)}

    crosswalk = crosswalk[~is_duplicate]
    predicted_pairs = get_pairs_within_groups(
        crosswalk.groupby("brewery_id").id.agg(list)
    )
    true_pairs = get_pairs_within_groups(
        crosswalk.groupby(crosswalk.id.str.partition(".")[0]).id.agg(list)
    )
    assert len(predicted_pairs & true_pairs) / len(predicted_pairs) > 0.97
    assert len(predicted_pairs & true_pairs) / len(true_pairs) > 0.9


def test_cross_source_matches_agree_with_held_out_reviews(spark, data_dir):
    def read_tables(*tables):
        return spark.read.parquet(*(f"{data_dir}/{table}.parquet" for table in tables))

    listings = materialize(
        build_listings(read_tables("brewery_records", "regional_records"))
    )
    crosswalk = dict(fit_and_match(listings).select("id", "brewery_id").collect())
    reviews = read_tables("listing_reviews").where("id_a <> id_b").toPandas()
    is_match = reviews.id_a.map(crosswalk) == reviews.id_b.map(crosswalk)
    match_rate = is_match.groupby(reviews.verdict).mean()
    assert match_rate["same"] > 0.85 and match_rate["different"] < 0.05


def test_matching_handles_large_blocks_near_duplicates_and_name_collisions(
    spark, tmp_path
):
    def make_contact_fields(number):
        return {
            "phone": f"777{number:07}",
            "address_1": f"{number} High Street",
            "website_url": f"own{number}.example",
            "latitude": str(number / 100),
            "longitude": "20",
        }

    large_blocks = [
        record(
            f"crowd{size}.{i}", name=f"Tap {i % num_names}", **make_contact_fields(size)
        )
        for size, num_names in ((100, 100), (101, 101), (5000, 5000), (3000, 1))
        for i in range(size)
    ]
    crown = {"name": "Crown Brewery", "address_1": "1 High Street", "city": "Newport"}
    pairs = [
        record("crown1.0", **{**make_contact_fields(1), **crown, "country": "Here"}),
        record(
            "crown2.0", **{**make_contact_fields(4000), **crown, "country": "There"}
        ),
        record("misspelt.0", name="Copper Kettle Brewing", phone="5551234567"),
        record("misspelt.1", name="Coper Ketle Brewing", phone="+1 555 123 4567"),
        record("border.0", name="Edge Ales", latitude="9.99999", longitude="179.99999"),
        record(
            "border.1", name="Edge Ales", latitude="10.00001", longitude="-179.99999"
        ),
    ]
    input_dir = write_tables(
        tmp_path, brewery_records=[*make_labeled_listings(), *large_blocks, *pairs]
    )
    crosswalk = dict(
        listing_crosswalk(spark, input_dir).select("id", "brewery_id").collect()
    )
    mismatched_ids = [
        r["id"]
        for r in large_blocks + pairs
        if crosswalk[r["id"]] != r["id"].partition(".")[0] + ".0"
    ]
    assert not mismatched_ids


def test_clusters_match_exhaustive_pair_scoring_within_blocks(spark, monkeypatch):
    monkeypatch.setattr("hoplake.matching.evidence._SLICE_SIZE", 2, raising=False)
    # In both blocks, unrelated listings sort between the duplicates by name and by rarest token.
    phone_block = enumerate(["Copperkettle", "Kopperkettle", "Dunmore"])
    geo_block = enumerate(
        ["Barleyhouse", "Varleyhouse", "Foxglove", "Hillside", "Oakwood"]
    )
    records = [
        *make_labeled_listings(),
        *(
            record(f"phone.{n}", name=name, phone="5551234567")
            for n, name in phone_block
        ),
        *(
            record(f"spot.{n}", name=name, latitude=f"9.0000{n}", longitude="9")
            for n, name in geo_block
        ),
    ]
    listings = materialize(
        build_listings(make_input_df(spark, "brewery_records", records))
    )
    crosswalk = dict(fit_and_match(listings).select("id", "brewery_id").collect())
    assert (crosswalk["phone.1"], crosswalk["spot.1"]) == ("phone.0", "spot.0")

    profiles = build_profiles(listings)
    model = fit(
        materialize(compare(candidate_pairs(profiles), profiles)).where(
            is_plausible_match()
        )
    )
    members = materialize(profiles.select("id", F.explode(F.array(*blocking_keys()))))
    pairs = (
        members.toDF("a", "block")
        .join(members.toDF("b", "block"), "block")
        .where("a < b")
    )
    links = materialize(compare(pairs.select("a", "b").distinct(), profiles))
    links = links.where(is_plausible_match() & (model.probability() >= 0.5)).select(
        "a", "b"
    )
    clusters = label_clusters(listings.selectExpr("id", "id node"), links)
    assert crosswalk == dict(clusters.select("id", "cluster_id").collect())


@pytest.mark.parametrize("area_listings", [12, 10_000])
def test_blocking_yields_exact_pairs_regardless_of_area_size_limit(
    spark, monkeypatch, area_listings
):
    monkeypatch.setattr("hoplake.matching.blocks._AREA_LISTINGS", area_listings)
    records = [*make_labeled_listings(), *make_single_town_listings(200, 0.025)]
    profiles = build_profiles(
        build_listings(make_input_df(spark, "brewery_records", records))
    )
    blocks = build_blocks(profiles)
    assert (blocks.crowds is None) == (area_listings > len(records))

    neighbours = compare_neighbours(blocks, F.lit(True)).distinct()
    assert_same_rows(neighbours, compare(candidate_pairs(profiles), profiles).collect())

    components = profiles.where("id LIKE 'town1%'").selectExpr(
        "id node", "'town1.0' component"
    )
    members = materialize(
        profiles.select("id", F.posexplode(F.array(*blocking_keys())))
    )
    join_keys = ["kind", "block"]
    pairs = (
        members.toDF("a", *join_keys)
        .join(members.toDF("b", *join_keys), join_keys)
        .select("a", "b")
    )
    pairs = pairs.where(
        "a < b AND NOT (a LIKE 'town1%' AND b LIKE 'town1%')"
    ).distinct()
    result = compare_unconnected(blocks, materialize(components), F.lit(True))
    assert_same_rows(result, compare(pairs, profiles).collect())


def test_signature_prefilter_has_no_false_negatives(spark):
    rng = random.Random(5)

    def choose_with_typos(*texts):
        """Pick one of the synthetic strings and apply up to three random character edits."""
        chars = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randrange(2)] = rng.choice(["", *"xé港𠮷7 "])
        return "".join(chars)

    records = [
        record(
            str(i),
            name=choose_with_typos("Copper Kettle Brewing", "Kettle", "Q", "Tap 7", ""),
            address_1=choose_with_typos("12 Mill Street", "Mill St", "7 12 Quay", ""),
            city=rng.choice(["T", "T", "U", None]),
            phone=rng.choice(["5551234567", "+1 555 123 4567", "5557654321", None]),
            website_url=rng.choice(["a.example", "a.example/b", "c.example", None]),
            latitude=rng.choice([str(9 + rng.uniform(0, 0.003)), "12", None]),
            longitude="9",
        )
        for i in range(250)
    ]
    profiles = build_profiles(
        build_listings(make_input_df(spark, "brewery_records", records))
    )
    signatures = materialize(
        evidence.with_signatures(profiles).select("id", F.struct("*").alias("of"))
    )
    pairs = signatures.toDF("a", "of_a").crossJoin(signatures.toDF("b", "of_b"))
    # Owner counts of 1 remove the discount for shared values, maximizing each match probability.
    undiscounted = evidence.compare_profiles(pairs).withColumn("owners", F.lit([1] * 6))
    comparisons = materialize(undiscounted)
    upper_bounds = evidence.level_upper_bounds()
    # Fit on no rows to keep the priors, which separate pairs well. A fit on random rows would not.
    model = fit(comparisons.limit(0))
    predicates = [(is_plausible_match(), is_plausible_match(upper_bounds))]
    predicates += [
        (model.probability() >= p, model.may_reach(p, upper_bounds))
        for p in (0.01, 0.5, 0.99)
    ]
    joined = materialize(comparisons.join(pairs, ["a", "b"]))
    for exact, prefilter in predicates:
        outcomes = joined.select(
            exact.eqNullSafe(True), prefilter.eqNullSafe(True)
        ).distinct()
        assert set(map(tuple, outcomes.collect())) - {(False, True)} == {
            (True,) * 2,
            (False,) * 2,
        }


def measure_bytes_per_listing(spark, work_dir, report, count):
    """Return the I/O bytes per listing for `report` on `count` listings in a fixed-size town."""
    work_dir.mkdir()
    data_dir = write_tables(
        work_dir, brewery_records=make_single_town_listings(count, 0.01)
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        return (
            measure_io_bytes(spark, work_dir / "log", lambda: report(spark, data_dir))
            / count
        )


def test_merge_io_per_listing_is_bounded_in_dense_town(spark, tmp_path):
    assert (
        measure_bytes_per_listing(spark, tmp_path / "town", listing_match_model, 1500)
        < 2000
    )


def test_crosswalk_io_per_listing_does_not_grow_with_density(spark, tmp_path):
    sparse_bytes, dense_bytes = (
        measure_bytes_per_listing(
            spark, tmp_path / str(count), listing_crosswalk, count
        )
        for count in (500, 2500)
    )
    assert dense_bytes <= min(sparse_bytes, 1500)


def test_common_name_pairs_are_generated_once_without_skew(spark):
    members = spark.range(3000).select(F.lit("name").alias("item"), "id")
    sizes = members.groupBy("item").agg(F.count("*").alias("ids"))
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        pairs = expand_to_id_pairs(
            sizes.selectExpr("item a", "item b", "1.0 similarity"), members, sizes
        )
        partition_sizes = dict(
            pairs.groupBy(F.spark_partition_id()).count().collect()
        ).values()
    assert sum(partition_sizes) == 3000 * 2999 // 2
    assert max(partition_sizes) < sum(partition_sizes) / 5


def test_merge_prefers_most_complete_listing_and_fills_missing_fields(spark):
    details = {"address_1": "1 Mill St", "postal_code": "1", "website_url": "b.example"}
    records = [
        record(
            "a",
            name="Short",
            phone="5550100",
            address_2="Unit 9",
            latitude="0",
            longitude="0",
        ),
        record("b", name="Full", phone="n/a", city="U", **details),
        record("c", state=None, city=None, latitude="1.5", longitude="2.5"),
        record("d", name="Alone"),
    ]
    matches = [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1)]
    merged = merge_listings(
        build_listings(make_input_df(spark, "brewery_records", records)),
        spark.createDataFrame(matches, "id string, brewery_id string, listings long"),
    )
    assert_same_rows(
        merged.select(
            "brewery_id", "listings", "name", "city", "address_2", "phone", "latitude"
        ),
        [
            ("a", 3, "Full", "U", None, "5550100", 1.5),
            ("d", 1, "Alone", "T", None, None, None),
        ],
    )


def test_every_edge_case_id_is_merged_exactly_once(spark, tmp_path):
    records = generate_edge_case_tables(seed=5)["brewery_records"]
    merged = listing_match_model(
        spark, write_tables(tmp_path, brewery_records=records)
    ).toPandas()
    assert merged.brewery_id.is_unique
    assert merged.listings.sum() == len({row["id"] for row in records} - {None})
