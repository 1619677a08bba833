"""Near-duplicate detection with SimHash, using pigeonring filtering to prune candidate pairs.

Split two fingerprints into m segments arranged in a ring. If their Hamming distance is at most d,
there is a starting segment from which every chain of l consecutive segments differs in at most
l * d / m bits (Qin and Xiao, "Pigeonring: a principle for faster thresholded similarity search",
2018). Candidate pairs match exactly on m - d segments. Pairs without such a chain are pruned, and
the rest are verified against the full Hamming distance. No step drops a pair within the threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoplake.functions.logic import constant_array
from hoplake.llm.arrays import (
    tokenize_lowercase,
    lengths_to_offsets,
    map_text_chunks,
    concat_ranges,
    raw_bytes,
    slices_by_weight,
    is_run_start,
)
from hoplake.llm.rows import left_join_by_key, document_key, select_by_key
from hoplake.llm.tiles import EDGE_SCHEMA, find_edges_in_buckets, find_spanning_edges
from hoplake.operators.components import connected_components
from hoplake.operators.joins import broadcast_if_small, skew_join
from hoplake.sources.scratch import materialize, materialize_large

BITS = 64
HASH_SEED = 42
# Maximum expected bucket size for random fingerprints. Segments are added, which lengthens the
# bucket keys, until this limit is met.
CHANCE_BUCKET_SIZE = 16
_BUCKET_ENTRIES_PER_TASK = 250_000
# Each task searches about 1 MB of fingerprints at a time.
_GROUP_SIZE = 1 << 17
_MAX_BROADCAST_GROUPS = 500_000


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for SimHash near-duplicate detection.

    Documents match if the Hamming distance between their fingerprints is at most `max_distance`.
    `chain_length` and `slice_size` affect performance only, not the results.
    """

    shingle_words: int = 4
    max_distance: int = 4
    chain_length: int = 3
    slice_size: int = 1024

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance < BITS:
            raise ValueError(
                f"shingles need a word, and the distance must be 0 to {BITS - 1}"
            )


def fingerprint(shingle_words: int) -> Column:
    """Compute the SimHash of the `text` column as a long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Text is tokenized on
    ASCII whitespace with A-Z lowercased, and every occurrence of a shingle counts. A text with
    fewer than `shingle_words` words forms a single shingle, and a text with no words hashes to 0.
    """
    return map_text_chunks(partial(_compute_fingerprints, width=shingle_words), "long")


def label_near_duplicates(
    docs: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Add `fingerprint` and `component_id`, the smallest `doc_id` in the connected component.

    Null, empty and blank texts have fingerprint 0 and are matched like any other text. Duplicate
    rows get identical results. `component_id` is null only if every `doc_id` in the component is
    null. Long texts are not truncated, and a tied bit vote resolves to 0. Empty input produces
    empty output, and existing columns with the same names are overwritten.
    """
    key = document_key("text")
    components = _find_components(docs, key, settings)
    labels = components.select(
        "key", "fingerprint", F.col("first.doc_id").alias("component_id")
    )
    return left_join_by_key(docs, key, labels)


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per component, choosing the smallest `doc_id` and breaking ties by hash."""
    key = document_key("*")
    representatives = _find_components(docs, key, settings).filter(
        F.col("key") == F.col("first")
    )
    return select_by_key(docs, key, representatives.select("key"))


def close_fingerprints(
    fingerprints: DataFrame, settings: SimHashConfig, segments: int
) -> DataFrame:
    """Return edges (`a`, `b`) that connect similar values among the distinct `fingerprint` values.

    The edges yield the same connected components as the set of all pairs within `max_distance`.
    Bucket keys that differ only in their last segment share a prefix. Each fingerprint is shuffled
    once per prefix, and the task that receives a prefix group builds its buckets locally. Only
    members of oversized buckets or groups are shuffled once per key.
    """
    ring = _segment_masks(segments)
    prefix_masks = constant_array(
        _key_masks_by_prefix(ring, settings.max_distance), "long"
    )
    members = _get_bucket_members(
        fingerprints.withColumn("mask", F.explode(prefix_masks))
    )

    def compare_tiles(tiles: DataFrame) -> DataFrame:
        return tiles.mapInArrow(
            partial(_find_edges_in_tiles, ring=ring, settings=settings), EDGE_SCHEMA
        )

    if segments == settings.max_distance + 1:
        return find_edges_in_buckets(members, settings.slice_size, compare_tiles)
    search = partial(_search_groups, ring=ring, settings=settings)
    results = materialize_large(
        _group_by_prefix(members).mapInArrow(search, f"{EDGE_SCHEMA}, mask long")
    )
    edges = results.filter(F.isnull("mask")).drop("mask")
    deferred = results.filter(F.isnotnull("mask")).select(
        "mask", F.col("a").alias("fingerprint")
    )
    repartitioned = deferred.repartition(
        deferred.count() // _BUCKET_ENTRIES_PER_TASK + 1, "fingerprint"
    )
    return find_edges_in_buckets(
        _get_bucket_members(repartitioned),
        settings.slice_size,
        compare_tiles,
        known=edges,
    )


def segment_count(fingerprints: int, max_distance: int) -> int:
    """Return the minimum segment count whose keys are selective enough for this many fingerprints."""
    for segments in range(max_distance + 1, BITS):
        if fingerprints <= CHANCE_BUCKET_SIZE * 2 ** (
            BITS * (1 - max_distance / segments)
        ):
            return segments
    return BITS


def find_viable_chain_pairs(
    differences: np.ndarray, ring: list[int], settings: SimHashConfig
) -> np.ndarray:
    """Return the indices of the XORed pairs that pass the pigeonring filter.

    A pair passes if it has a chain of segments whose every prefix is within its distance threshold.
    """
    is_viable = np.zeros(len(differences), bool)
    for start, chain_mask in enumerate(ring):
        candidates = np.flatnonzero(differences & np.uint64(chain_mask) == 0)
        for length in range(2, min(settings.chain_length, len(ring)) + 1):
            chain_mask |= ring[(start + length - 1) % len(ring)]
            threshold = length * settings.max_distance // len(ring)
            candidates = candidates[
                np.bitwise_count(differences[candidates] & np.uint64(chain_mask))
                <= threshold
            ]
        is_viable[candidates] = True
    return np.flatnonzero(is_viable)


def _find_components(
    docs: DataFrame, key: Column, settings: SimHashConfig
) -> DataFrame:
    """Return each distinct `key` with its `fingerprint` and its component's smallest key, `first`."""
    fingerprints = docs.select(
        key, fingerprint(settings.shingle_words).alias("fingerprint")
    )
    fingerprints = materialize(fingerprints.distinct())
    distinct_fingerprints = materialize(fingerprints.select("fingerprint").distinct())
    num_fingerprints = distinct_fingerprints.count()
    segments = segment_count(num_fingerprints, settings.max_distance)
    # Fingerprints are small but fan out to many buckets, so size-based partitioning gives too few tasks.
    num_entries = num_fingerprints * len(
        _key_masks_by_prefix(_segment_masks(segments), settings.max_distance)
    )
    repartitioned = distinct_fingerprints.repartition(
        num_entries // _BUCKET_ENTRIES_PER_TASK + 1, "fingerprint"
    )
    components = connected_components(
        close_fingerprints(repartitioned, settings, segments)
    )
    labeled = skew_join(
        fingerprints,
        components.toDF("fingerprint", "component"),
        ["fingerprint"],
        "left",
    )
    labeled = labeled.withColumn("component", F.coalesce("component", "fingerprint"))
    representatives = labeled.groupBy("component").agg(F.min("key").alias("first"))
    return skew_join(labeled, representatives, ["component"])


def _segment_masks(segments: int) -> list[int]:
    """Return the bit mask of each segment."""
    boundaries = [BITS * n // segments for n in range(segments + 1)]
    return [(1 << high) - (1 << low) for low, high in pairwise(boundaries)]


def _key_masks_by_prefix(ring: list[int], max_distance: int) -> dict[int, list[int]]:
    """Map each prefix mask to its key masks, as longs. A single-segment key is its own prefix."""
    key_masks = {}
    for segment_masks in combinations(ring, len(ring) - max_distance):
        prefix, key = (
            np.array(
                [sum(segment_masks[:-1] or segment_masks), sum(segment_masks)],
                np.uint64,
            )
            .view(np.int64)
            .tolist()
        )
        key_masks.setdefault(prefix, []).append(key)
    return key_masks


def _get_bucket_members(fingerprints: DataFrame) -> DataFrame:
    """Return (`bucket`, `member`) rows, bucketing each `fingerprint` by the bits `mask` selects."""
    fingerprint_col = F.col("fingerprint")
    bucket = F.struct("mask", fingerprint_col.bitwiseAND(F.col("mask")).alias("bits"))
    return fingerprints.select(bucket.alias("bucket"), fingerprint_col.alias("member"))


def _group_by_prefix(members: DataFrame) -> DataFrame:
    """Collect the `members` that share a key prefix, with the prefix mask in `stem`.

    Oversized groups are split by hash into multiple rows, each with `whole` set to false.
    """
    num_parts = F.col("parts")
    group_sizes = members.groupBy("bucket").agg(
        F.ceil(F.count("*") / _GROUP_SIZE).alias("parts")
    )
    oversized = broadcast_if_small(
        materialize_large(group_sizes.filter(num_parts > 1)), _MAX_BROADCAST_GROUPS
    )
    return (
        skew_join(members, oversized, ["bucket"], "left")
        .groupBy("bucket", F.pmod(F.xxhash64("member"), num_parts).alias("part"))
        .agg(F.collect_list("member").alias("members"))
        .select(
            F.col("bucket.mask").alias("stem"),
            F.isnull("part").alias("whole"),
            "members",
        )
    )


def _search_groups(
    batches: Iterator[pa.RecordBatch], ring: list[int], settings: SimHashConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for prefix_mask, key_masks in _key_masks_by_prefix(
            ring, settings.max_distance
        ).items():
            groups = batch.filter(pc.equal(batch["stem"], prefix_mask))
            sizes = groups["members"].value_lengths().to_numpy()
            for chunk in slices_by_weight(sizes, _GROUP_SIZE):
                fingerprints = groups["members"][chunk].flatten().to_numpy()
                in_complete_group = np.repeat(
                    groups["whole"][chunk].to_numpy(False), sizes[chunk]
                )
                for key in key_masks:
                    yield from _search_buckets(
                        fingerprints, in_complete_group, key, ring, settings
                    )


def _search_buckets(
    fingerprints: np.ndarray,
    in_complete_group: np.ndarray,
    key: int,
    ring: list[int],
    settings: SimHashConfig,
) -> Iterator[pa.RecordBatch]:
    """Yield the edges within the buckets of one key mask, with `mask` set to null.

    A bucket is deferred if it exceeds `slice_size` or may have members in another part of a split
    group. Each of its members is emitted as a self-loop, with `mask` set to `key`.
    """
    order = np.argsort(fingerprints & key)
    fingerprints = fingerprints[order]
    sizes = np.diff(
        np.flatnonzero(is_run_start(fingerprints & key)), append=len(fingerprints)
    )
    is_local = (sizes <= settings.slice_size) & in_complete_group[
        order[lengths_to_offsets(sizes)[:-1]]
    ]
    should_compare = is_local & (sizes > 1)
    members = pa.ListArray.from_arrays(
        lengths_to_offsets(sizes[should_compare]).astype(np.int32),
        fingerprints[np.repeat(should_compare, sizes)],
    )
    tiles = pa.record_batch(
        {"members": members, "split": np.zeros(len(members), np.int32)}
    )
    for edges in _find_edges_in_tiles([tiles], ring, settings):
        yield edges.append_column("mask", pa.nulls(len(edges), pa.int64()))
    deferred = fingerprints[np.repeat(~is_local, sizes)]
    yield pa.record_batch(
        {"a": deferred, "b": deferred, "mask": np.full(len(deferred), key, np.int64)}
    )


def _find_edges_in_tiles(
    batches: Iterator[pa.RecordBatch], ring: list[int], settings: SimHashConfig
) -> Iterator[pa.RecordBatch]:
    def find_matches(
        fingerprints: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        differences = (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
        candidates = find_viable_chain_pairs(differences, ring, settings)
        return candidates[
            np.bitwise_count(differences[candidates]) <= settings.max_distance
        ]

    for batch in batches:
        fingerprints = batch["members"].flatten().to_numpy()
        yield find_spanning_edges(
            batch, fingerprints, partial(find_matches, fingerprints)
        )


def _compute_fingerprints(texts: pa.Array, width: int) -> pa.Array:
    words = tokenize_lowercase(texts)
    # Append a space to every word so that each shingle is a contiguous slice of the buffer.
    padded_words = pc.binary_join_element_wise(words.values, "", " ")
    buffer = raw_bytes(padded_words).to_pybytes()
    word_starts = lengths_to_offsets(pc.binary_length(padded_words))

    offsets = words.offsets.to_numpy()
    shingle_counts = np.maximum(np.diff(offsets) - (width - 1), np.diff(offsets) > 0)
    starts = concat_ranges(offsets[:-1], shingle_counts)
    stops = np.minimum(starts + width, np.repeat(offsets[1:], shingle_counts))
    spans = map(slice, word_starts[starts].tolist(), (word_starts[stops] - 1).tolist())
    hashes = map(
        xxhash.xxh64_intdigest, map(buffer.__getitem__, spans), repeat(HASH_SEED)
    )

    bits = np.unpackbits(np.fromiter(hashes, np.uint64, len(starts)).view(np.uint8))
    bits_by_text = np.split(
        bits.reshape(-1, BITS), lengths_to_offsets(shingle_counts)[1:-1]
    )
    votes = np.array([rows.sum(axis=0, dtype=np.int32) for rows in bits_by_text])
    return pa.array(np.packbits(votes > shingle_counts[:, None] // 2).view(np.int64))
