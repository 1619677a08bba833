"""Fuzzy line deduplication: MinHash banding, exact Jaccard verification, then union-find.

Lines that share a signature band hash to the same LSH bucket. Each is first verified against the
bucket's pivot (its most frequent line), which resolves large near-duplicate clusters in linear
time. Only lines outside the pivot's component are then compared with the rest of their bucket, so
no connectivity is lost.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoplake.llm import arrays, minhash, parcels
from hoplake.llm.rows import left_join_by_key, document_key
from hoplake.llm.text import WHITESPACE, lines, sanitized_text, remove_lines
from hoplake.llm.tiles import EDGE_SCHEMA, find_spanning_edges, build_tiles
from hoplake.operators.components import connected_components
from hoplake.operators.joins import skew_join
from hoplake.sources.scratch import materialize, materialize_large

_CHUNK_BYTES = 4 << 20
# Spark's xxhash64 seed, so line IDs computed in Python match those computed in Spark.
_SPARK_SEED = 42


@dataclass(frozen=True)
class LineMinHashConfig:
    """MinHash LSH settings for line deduplication.

    Two lines match if their sets of `shingle_chars`-character shingles have a Jaccard similarity of
    at least `threshold`. A pair with similarity j is found with probability about
    1 - (1 - j ** band_rows) ** bands: by default over 0.99 at the threshold and over 0.999 at 0.85
    and above. `slice_size` affects performance only.
    """

    shingle_chars: int = 5
    threshold: float = 0.8
    bands: int = 24
    band_rows: int = 7
    slice_size: int = 512


def dedup_lines(
    docs: DataFrame, settings: LineMinHashConfig = LineMinHashConfig()
) -> DataFrame:
    """Deduplicate lines in `text`, keeping each component's first by `doc_id`, then line number.

    Adds `removed_lines`, the zero-based numbers of the removed lines, and the parallel array
    `kept_in`, the `doc_id` of the document that holds the retained line for each.

    Lines are split on "\\n" and compared without normalisation. Blank lines are always kept, and a
    line shorter than a shingle matches only exact duplicates. Null text stays null, and a document
    with all lines removed is kept with empty text. Rows with the same id and text count as one
    document and get the same result. Long lines are not truncated. Empty input gives empty output,
    and existing columns with the same names as the added ones are overwritten.
    """
    duplicates = line_components(docs, settings).filter(F.col("place") != F.col("kept"))
    removals = F.sort_array(F.collect_set(F.struct("place.line_no", "kept.key.doc_id")))
    removals_by_doc = duplicates.groupBy(F.col("place.key").alias("key")).agg(
        removals["line_no"].alias("removed_lines"), removals["doc_id"].alias("kept_in")
    )
    return (
        left_join_by_key(docs, document_key("text"), removals_by_doc)
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("removed_lines", "kept_in")}
        )
        .withColumn("text", remove_lines(F.col("text"), F.col("removed_lines")))
    )


def line_components(
    docs: DataFrame, settings: LineMinHashConfig = LineMinHashConfig()
) -> DataFrame:
    """Return each duplicated line's location (`place`), `component` and `kept` location."""
    candidates = _find_candidate_lines(docs, settings)
    all_lines = (
        docs.select(document_key("text"), lines(sanitized_text()).alias("lines"))
        .select("key", F.posexplode_outer("lines").alias("line_no", "text"))
        .select(
            F.struct("key", "line_no").alias("place"),
            F.xxhash64("text").alias("line"),
            "text",
        )
    )
    occurrences = materialize_large(all_lines.join(candidates, "line", "left_semi"))
    distinct_lines = materialize(
        occurrences.groupBy("line")
        .agg(F.first("text").alias("text"), F.count("*").alias("copies"))
        .join(candidates.filter(F.size("buckets") > 0), "line")
    )
    components = connected_components(_find_verified_edges(distinct_lines, settings))
    labelled = _with_component(occurrences.drop("text"), components)
    representatives = (
        labelled.groupBy("component")
        .agg(F.min("place").alias("kept"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    return skew_join(labelled, representatives, ["component"]).select(
        "place", "component", "kept"
    )


def _find_candidate_lines(docs: DataFrame, settings: LineMinHashConfig) -> DataFrame:
    """Return each `line` that has an exact duplicate or shares `buckets` with other lines."""
    text = F.col("text")
    newline_count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))
    line_count = docs.agg(F.zeroifnull(F.sum(newline_count + 1))).first()[0]
    shards = parcels.shard_count(docs.sparkSession, line_count * settings.bands)
    banded = docs.select(sanitized_text().alias("text")).mapInArrow(
        partial(_partition_bands, shards=shards, settings=settings),
        "shard long, buckets binary, lines binary",
    )
    collisions = banded.groupBy("shard").applyInArrow(
        _find_shared_buckets, "bucket long, line long"
    )
    buckets = F.collect_set(F.nullif("bucket", "line")).alias("buckets")
    return materialize_large(collisions.groupBy("line").agg(buckets))


def _get_bucket_members(distinct_lines: DataFrame) -> DataFrame:
    """Return `bucket`, `line` and `pivot` rows, deduplicating buckets with identical members."""
    members = distinct_lines.select(
        "line", "copies", F.explode("buckets").alias("bucket")
    )
    most_frequent_line = F.max_by("line", F.col("copies") + F.col("line") / 2.0**65)
    pivots = (
        members.groupBy("bucket")
        .agg(most_frequent_line.alias("pivot"), F.bit_xor("line").alias("digest"))
        .groupBy("pivot", "digest")
        .agg(F.min("bucket").alias("bucket"))
    )
    return materialize(
        skew_join(members, pivots, ["bucket"]).select("bucket", "line", "pivot")
    )


def _find_verified_edges(
    distinct_lines: DataFrame, settings: LineMinHashConfig
) -> DataFrame:
    def verify(candidates: DataFrame, labelled_lines: DataFrame) -> DataFrame:
        content = F.struct("component", "text").alias("content")
        contents = labelled_lines.select(F.col("line").alias("member"), content)
        candidates = materialize(candidates.toDF("bucket", "member", "settled"))
        tiles = build_tiles(candidates, settings.slice_size, contents)
        edges = tiles.mapInArrow(
            partial(_find_edges_in_tiles, settings=settings), EDGE_SCHEMA
        )
        return materialize_large(edges)

    members = _get_bucket_members(distinct_lines)
    is_non_pivot = F.col("line") != F.col("pivot")
    pivot_candidates = members.select("pivot", "line", is_non_pivot).distinct()
    pivot_edges = verify(
        pivot_candidates, distinct_lines.withColumn("component", F.col("line"))
    )

    components = connected_components(pivot_edges)
    labelled = materialize(_with_component(members, components))
    non_pivot_component = F.when(is_non_pivot, F.col("component"))
    unresolved_buckets = (
        labelled.groupBy("bucket")
        .agg(
            F.max(F.when(~is_non_pivot, F.col("component"))).alias("home"),
            (F.min(non_pivot_component) != F.max(non_pivot_component)).alias("divided"),
        )
        .filter("divided")
    )
    remaining = skew_join(labelled.filter(is_non_pivot), unresolved_buckets, ["bucket"])
    remaining = remaining.select("bucket", "line", F.col("component") == F.col("home"))
    return pivot_edges.union(
        verify(remaining, _with_component(distinct_lines, components))
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.toDF("line", "component"), "line", "left")
    return joined.withColumn("component", F.coalesce("component", "line"))


def _partition_bands(
    batches: Iterator[pa.RecordBatch], shards: int, settings: LineMinHashConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in arrays.chunk_slices(batch["text"], _CHUNK_BYTES):
            texts = pc.split_pattern(batch["text"][chunk], "\n").flatten()
            texts = texts.filter(pc.not_equal(pc.ascii_ltrim(texts, WHITESPACE), ""))
            if not len(texts):
                continue
            encoded = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
            line_ids = np.fromiter(
                map(xxhash.xxh64_intdigest, encoded, repeat(_SPARK_SEED)), np.uint64
            )
            distinct_ids, first_indices = np.unique(line_ids, return_index=True)
            # Each line ID is also used as a bucket ID, so exact duplicates collide.
            buckets = np.append(
                line_ids, _band_buckets(texts.take(first_indices), settings)
            )
            member_ids = np.append(line_ids, np.tile(distinct_ids, settings.bands))
            yield _pack_band_buckets(buckets, member_ids, shards)


def _band_buckets(texts: pa.Array, settings: LineMinHashConfig) -> np.ndarray:
    """Hash each signature band to a bucket ID, returning an array of shape (bands, lines)."""
    signatures = minhash.compute_signatures(
        texts, settings.shingle_chars, settings.band_rows * settings.bands
    )
    buckets = arrays.mix_hashes(np.arange(1, settings.bands + 1, dtype=np.uint64))[
        :, None
    ]
    for row in signatures.reshape(settings.band_rows, settings.bands, -1):
        buckets = (buckets ^ row) * arrays.HASH_MULTIPLIER
    return buckets


def _pack_band_buckets(
    buckets: np.ndarray, line_ids: np.ndarray, shards: int
) -> pa.RecordBatch:
    """Route one line per bucket to the bucket's shard. Lines that collide within this chunk need no
    match from other chunks, so they go to a salted shard together to reduce hot-bucket skew.
    """
    order = np.argsort(buckets)
    buckets = buckets[order]
    line_ids = line_ids[order]
    base_shards = parcels.hash_to_shard(buckets, shards)
    collision_indices = np.flatnonzero(_is_duplicated(buckets))
    first_indices = np.flatnonzero(arrays.is_run_start(buckets))
    salt = int(line_ids.sum()) % shards
    targets = np.concatenate(
        [base_shards[first_indices], (base_shards[collision_indices] + salt) % shards]
    )
    indices = np.concatenate([first_indices, collision_indices])
    return pa.record_batch(
        parcels.partition_by_shard(
            targets, buckets=buckets[indices], lines=line_ids[indices]
        )
    )


def _is_duplicated(sorted_values: np.ndarray) -> np.ndarray:
    is_first = arrays.is_run_start(sorted_values)
    return ~(is_first & np.roll(is_first, -1))


def _find_shared_buckets(shard: pa.Table) -> pa.Table:
    buckets, line_ids = (
        parcels.unpack(shard[name], np.int64) for name in ("buckets", "lines")
    )
    order = np.argsort(buckets)
    order = order[_is_duplicated(buckets[order])]
    buckets = buckets[order]
    line_ids = line_ids[order]
    is_first = arrays.is_run_start(buckets)
    run_ids = np.cumsum(is_first) - 1
    has_different_lines = (
        np.bincount(run_ids, line_ids != line_ids[is_first][run_ids])[run_ids] > 0
    )
    is_shared = has_different_lines | (buckets == line_ids)
    return pa.table({"bucket": buckets[is_shared], "line": line_ids[is_shared]})


def _find_edges_in_tiles(
    batches: Iterator[pa.RecordBatch], settings: LineMinHashConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = pc.binary_length(batch["members"].flatten().field("text")).to_numpy()
        tile_offsets = arrays.lengths_to_offsets(lengths)[
            arrays.lengths_to_offsets(batch["members"].value_lengths())
        ]
        for chunk in arrays.slices_by_weight(np.diff(tile_offsets), _CHUNK_BYTES):
            yield _verify_tiles(batch[chunk], settings)


def _verify_tiles(batch: pa.RecordBatch, settings: LineMinHashConfig) -> pa.RecordBatch:
    components, texts = batch["members"].flatten().flatten()
    texts = texts.dictionary_encode()
    shingle_sets = minhash.ShingleSets(texts.dictionary, settings.shingle_chars)
    text_indices = texts.indices.to_numpy()

    def find_similar_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return shingle_sets.similar(
            text_indices[left], text_indices[right], settings.threshold
        )

    return find_spanning_edges(batch, components.to_numpy(), find_similar_pairs)
