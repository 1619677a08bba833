import itertools
import random
from functools import partial

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from hoplake.llm import simhash
from hoplake.llm.simhash import SimHashConfig
from hoplake.llm.tiles import find_edges_in_buckets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    tokenize_ascii,
    make_corpus_df,
    perturb_text,
    collect_sorted,
    generate_text,
)
from tests.support import assert_same_rows, measure_io_bytes, find_connected_components


def reference_fingerprint(text, width=4):
    tokens = tokenize_ascii(text)
    starts = range(max(len(tokens) - width + 1, bool(tokens)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(tokens[i : i + width]).encode(), 42)
        for i in starts
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def find_pairs_within_hamming_distance(fingerprints, max_distance):
    pairs = itertools.combinations(range(len(fingerprints)), 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def test_components_match_brute_force(spark):
    originals = [generate_text(seed, 400) for seed in range(6)]
    near_duplicates = [
        perturb_text(text, seed, 1 + seed % 3)
        for text in originals
        for seed in range(12)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "A b  C",
        "a B c\n",
        "a b c d e",
        *near_duplicates,
        *originals,
        *originals,
    ]
    fingerprints = [reference_fingerprint(text) for text in texts]
    component_ids = [
        min_id
        for _, min_id, _ in find_connected_components(
            range(len(texts)), find_pairs_within_hamming_distance(fingerprints, 4)
        )
    ]
    assert len(set(component_ids)) < len(set(fingerprints))

    rows = collect_sorted(simhash.label_near_duplicates(make_corpus_df(spark, texts)))
    assert [row.fingerprint % 2**64 for row in rows] == fingerprints
    assert [row.component_id for row in rows] == component_ids
    deduplicated_df = simhash.drop_near_duplicates(make_corpus_df(spark, texts))
    assert [row.doc_id for row in collect_sorted(deduplicated_df)] == sorted(
        set(component_ids)
    )


@pytest.mark.parametrize("distance, segments", [(0, 1), (3, 6), (4, 5), (4, 8)])
def test_slicing_large_buckets_preserves_components(spark, distance, segments):
    rng, fingerprints = random.Random(segments), [0x0123456789ABCDEF]
    for _ in range(300):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << b for b in rng.sample(range(64), rng.randint(3, 5)))
        )
    fingerprints = (
        np.array(sorted(set(fingerprints)), np.uint64).view(np.int64).tolist()
    )
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )

    config = SimHashConfig(max_distance=distance, chain_length=segments, slice_size=8)
    edges = simhash.close_fingerprints(fingerprints_df, config, segments).collect()
    expected = [
        (fingerprints[a], fingerprints[b])
        for a, b in find_pairs_within_hamming_distance(fingerprints, distance)
    ]
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, expected
    )


def test_edge_case_labels_match_brute_force_with_longer_keys_and_split_groups(
    spark, monkeypatch
):
    monkeypatch.setattr(simhash, "segment_count", lambda fingerprints, max_distance: 6)
    monkeypatch.setattr(simhash, "_GROUP_SIZE", 4)
    near_duplicates = [
        perturb_text(generate_text(seed % 3, 400), seed, 1 + seed % 2)
        for seed in range(60)
    ]
    docs = list(enumerate([*EDGE_CASE_TEXTS, *near_duplicates]))
    docs += [
        docs[20],
        docs[0],
        (None, near_duplicates[0]),
        (None, generate_text("alone", 50)),
        (9, None),
    ]
    fingerprints = [reference_fingerprint(text) for _, text in docs]
    components = find_connected_components(
        range(len(docs)), find_pairs_within_hamming_distance(fingerprints, 4)
    )

    docs_df = spark.createDataFrame(docs, "doc_id long, text string")
    assert_same_rows(
        simhash.label_near_duplicates(docs_df).drop("fingerprint"),
        [(*docs[index], docs[min_index][0]) for index, min_index, _ in components],
    )


def test_tripling_key_count_keeps_io_roughly_constant(spark, tmp_path):
    fingerprints_df = spark.range(100_000, numPartitions=2).select(
        F.xxhash64("id").alias("fingerprint")
    )

    def measure_search_io(segments):
        search = partial(
            simhash.close_fingerprints, fingerprints_df, SimHashConfig(), segments
        )
        return measure_io_bytes(spark, tmp_path / str(segments), search)

    assert measure_search_io(6) < 1.5 * measure_search_io(5)


def test_comparison_count_is_linear_for_large_near_duplicate_cluster(spark):
    cluster_size = 3000
    outlier_id = -1
    slice_size = 20
    compared_pairs = []
    members_df = spark.range(outlier_id, cluster_size).select(
        F.explode(F.array(F.lit(0), F.lit(1))).alias("bucket"),
        F.col("id").alias("member"),
    )

    def compare_tiles(tiles_df):
        pairs = [
            pair
            for members, split in tiles_df.collect()
            for pair in (
                itertools.product(members[:split], members[split:])
                if split
                else itertools.combinations(members, 2)
            )
        ]
        compared_pairs.extend(pairs)
        return spark.createDataFrame(
            [p for p in pairs if outlier_id not in p], "a long, b long"
        )

    edges = find_edges_in_buckets(members_df, slice_size, compare_tiles).collect()
    assert {
        min_id for _, min_id, _ in find_connected_components(range(cluster_size), edges)
    } == {0}
    assert {max(pair) for pair in compared_pairs if outlier_id in pair} == set(
        range(cluster_size)
    )
    assert len(compared_pairs) < 2 * cluster_size * slice_size


def test_chains_prune_pairs_that_share_a_segment():
    segment_masks = [0xFF << shift for shift in range(0, 64, 8)]
    near_diff = 0x0001000100010001
    far_diff = 0x0003000300030003
    differences = np.array([near_diff, far_diff], np.uint64)
    assert simhash.find_viable_chain_pairs(
        differences, segment_masks, SimHashConfig(chain_length=1)
    ).tolist() == [0, 1]
    assert simhash.find_viable_chain_pairs(
        differences, segment_masks, SimHashConfig(chain_length=2)
    ).tolist() == [0]


def test_segment_count_grows_with_corpus_size():
    assert [simhash.segment_count(10**power, 4) for power in (3, 6, 9, 10)] == [
        5,
        6,
        7,
        8,
    ]
