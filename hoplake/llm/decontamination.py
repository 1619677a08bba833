"""Finding benchmark items inside documents by SimHash of windows, in built-in functions only.

A window as long as an item slides over the document. Its SimHash is cut into blocks that are
looked up in an index of the items. Two fingerprints within the radius have a block that differs
in at most radius // blocks bits, and the index lists every such variant, so none is missed
(Norouzi et al., "Fast search in Hamming space with multi-index hashing", 2012). Candidates are
then verified by the exact weighted Jaccard similarity of their shingles.

A shingle weighs the more, the fewer items have it, so a template that many items share counts for
little. One that no item has weighs the most. So a window in which items know under a share t of
the shingles cannot reach a similarity of t, and such windows need no fingerprint.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoplake.functions.logic import constant_array, let
from hoplake.llm.rows import left_join_by_key, document_key, anti_join_by_key
from hoplake.llm.text import shingle_hashes, sanitized_text, words
from hoplake.operators.joins import broadcast_if_small, skew_join
from hoplake.sources.scratch import materialize, materialize_large

BLOCKS, BLOCK_BITS = 8, 8
_LANES = 0x0001_0001_0001_0001
_LANE_BITS = 16
_LANE_TOP = 14


@dataclass(frozen=True)
class DecontaminationConfig:
    """A window matches an item within `radius` bits whose similarity reaches `threshold`.

    At a similarity of 0.8, fingerprints differ in 10 bits on average. An item of more than
    `max_window` shingles is sought in equal parts, any of which gives it away.

    The benchmark's shingles and index, and the keys of suspect documents, are broadcast up to
    `max_broadcast_rows`. Beyond that they are joined by shuffling, with the same result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 15
    max_window: int = 128
    max_broadcast_rows: int = 2_000_000

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        if not 0 < self.max_window <= 1 << _LANE_TOP:
            raise ValueError(f"a window holds 1 to {1 << _LANE_TOP} shingles")

    @property
    def block_radius(self) -> int:
        return self.radius // BLOCKS


class _BenchmarkIndex(NamedTuple):
    items: DataFrame
    shingles: DataFrame
    index: DataFrame
    top_weight: float
    is_small: bool

    def join(self, rows: DataFrame, table: DataFrame, *keys: str) -> DataFrame:
        if self.is_small:
            return rows.join(F.broadcast(table), list(keys))
        return skew_join(rows, table, keys)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    search: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Add `contaminated` and `matches`, each with `item_id`, `similarity` and `first_word`.

    `benchmark` has `item_id` and `text`. Words are runs of letters and digits in any case, counted
    from 0. Of equally good windows the first is reported. Places of a window beyond the end of
    the text count as shingles that no item has.

    Null and wordless texts match nothing, on either side. An item with fewer words than a shingle
    matches only documents of just those words. Repeated rows get equal results, and rows of the
    benchmark that share an id are reported as one item. Long texts are searched whole. An empty
    table stays empty, and columns named like the added ones are replaced.
    """
    found = left_join_by_key(
        docs, document_key("text"), _find_matches(docs, benchmark, search)
    )
    return found.withColumns(
        {
            "matches": F.coalesce("matches", F.array()),
            "contaminated": F.isnotnull("matches"),
        }
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    search: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """The rows in which `find_contamination` finds nothing, with no columns added."""
    keys = _find_matches(docs, benchmark, search).select("key")
    keys = broadcast_if_small(keys, search.max_broadcast_rows)
    return anti_join_by_key(docs, document_key("text"), keys)


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, search: DecontaminationConfig
) -> DataFrame:
    known = _build_benchmark_index(benchmark, search)
    windows = _build_windows(docs.select(document_key("text"), "text"), known, search)
    verified = (
        known.join(_find_candidate_pairs(windows, known, search), known.items, "item")
        .withColumn("similarity", _weighted_jaccard())
        .filter(F.col("similarity") >= search.threshold)
    )
    best = F.max_by(
        F.struct("item_id", "similarity", F.col("start").alias("first_word")),
        F.struct("similarity", -F.col("start")),
    )
    return materialize_large(
        verified.groupBy("key", "item_id")
        .agg(best.alias("best"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("best")).alias("matches"))
    )


def _simhash(hashes: Column) -> Column:
    """The bits that are set in over half of an array's 64-bit hashes.

    Four bits are counted at once, each in a lane of its own within one long.
    """
    # Counting on from here, a lane reaches `_LANE_TOP` just when its count is over half.
    head_start = ((1 << _LANE_TOP) - 1 - F.shiftright(F.size(hashes), 1)) * _LANES

    def vote(fingerprint: Column, shift: Column) -> Column:
        def count(lanes: Column, value: Column) -> Column:
            return lanes + F.call_function("shiftright", value, shift).bitwiseAND(
                _LANES
            )

        won = F.shiftright(
            F.aggregate(hashes, head_start, count), _LANE_TOP
        ).bitwiseAND(_LANES)
        return fingerprint.bitwiseOR(F.call_function("shiftleft", won, shift))

    return F.aggregate(
        F.sequence(F.lit(0), F.lit(_LANE_BITS - 1)), F.lit(0).cast("long"), vote
    )


def _shingles(search: DecontaminationConfig) -> Column:
    # Upper case folds more than lower case does: it equates "ß" with "SS".
    tokens = words(F.upper(sanitized_text()), r"[\p{L}\p{M}\p{N}]+")
    return shingle_hashes(tokens, search.shingle_words)


def _split_fingerprint(fingerprint: Column) -> Column:
    shifted = (F.shiftrightunsigned(fingerprint, n * BLOCK_BITS) for n in range(BLOCKS))
    return F.array(*(bits.bitwiseAND((1 << BLOCK_BITS) - 1) for bits in shifted))


def _split_evenly(values: Column, longest: int) -> Column:
    size = F.size(values)
    length = F.ceil(size / F.ceil(size / longest)).cast("int")
    starts = F.sequence(F.lit(1), size, length)
    return F.when(
        size > 0, F.transform(starts, lambda start: F.slice(values, start, length))
    )


def _build_benchmark_index(
    benchmark: DataFrame, search: DecontaminationConfig
) -> _BenchmarkIndex:
    parts = let(
        _shingles(search), lambda whole: _split_evenly(whole, search.max_window)
    )
    items = materialize(
        benchmark.select("item_id", F.explode(parts).alias("shingles"))
        .distinct()
        .withColumns(
            {"size": F.size("shingles"), "item": F.monotonically_increasing_id()}
        )
    )
    count, length = items.agg(F.count("*"), F.zeroifnull(F.sum("size"))).first()
    terms = (
        items.select("item", "item_id", "size", F.explode("shingles").alias("shingle"))
        .groupBy("item", "item_id", "size", "shingle")
        .agg(F.count("*").alias("times"))
    )
    shingles = materialize(
        terms.groupBy("shingle").agg(
            F.log1p(count / F.count("*")).alias("weight"),
            F.collect_set("size").alias("sizes"),
        )
    )
    weighted = (
        skew_join(terms, shingles, ["shingle"])
        .groupBy("item", "item_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("shingle", "times", "weight"))).alias(
                "terms"
            )
        )
    )
    flips = [
        bits
        for bits in range(1 << BLOCK_BITS)
        if bits.bit_count() <= search.block_radius
    ]
    index = (
        items.select(
            "item", "size", _simhash(F.col("shingles")).alias("item_fingerprint")
        )
        .select(
            "*",
            F.posexplode(_split_fingerprint(F.col("item_fingerprint"))).alias(
                "block", "bits"
            ),
        )
        .withColumn("flip", F.explode(constant_array(flips, "long")))
        .withColumn("bits", F.col("bits").bitwiseXOR(F.col("flip")))
        .drop("flip")
    )
    is_small = length + count * BLOCKS * len(flips) <= search.max_broadcast_rows
    return _BenchmarkIndex(weighted, shingles, index, math.log1p(count), is_small)


def _build_windows(
    texts: DataFrame, known: _BenchmarkIndex, search: DecontaminationConfig
) -> DataFrame:
    """Each `window` of shingles that could match, with `key`, `size`, `start`, `window_weight`."""
    shingles = texts.select(
        "key", F.posexplode(_shingles(search)).alias("at", "shingle")
    )
    places = _find_viable_windows(
        F.col("hits"), F.col("size"), search.threshold, known.top_weight
    )
    suspects = materialize(
        known.join(shingles, known.shingles, "shingle")
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set(F.struct("at", "weight", "sizes"))).alias("hits")
        )
        .withColumn("size", F.explode(F.array_distinct(F.flatten("hits.sizes"))))
        .select("key", F.explode(places).alias("place"))
        .groupBy("key")
        .agg(F.collect_list("place").alias("places"))
    )
    if suspects.count() <= search.max_broadcast_rows:
        texts = texts.join(F.broadcast(suspects.select("key")), "key", "left_semi")
    return (
        skew_join(texts, suspects, ["key"])
        .select("key", "places", _shingles(search).alias("window"))
        .select("key", "window", F.inline("places"))
        .withColumn("window", F.slice("window", F.col("start") + 1, F.col("size")))
    )


def _find_viable_windows(
    hits: Column, size: Column, threshold: float, top_weight: float
) -> Column:
    """The windows in which items of `size` know enough shingles, given a text's ascending hits."""
    needed = F.greatest(F.ceil(size * threshold - 1e-6), F.lit(1)).cast("int")

    def weighed(start: Column, first_hit: Column) -> Column:
        nearby = F.slice(hits, F.greatest(first_hit - size, F.lit(0)) + 1, 2 * size)
        inside = F.filter(
            nearby, lambda hit: hit["at"].between(start, start + size - 1)
        )
        weight = F.aggregate(
            inside,
            size * top_weight,
            lambda total, hit: total - top_weight + hit["weight"],
        )
        return F.struct(size, start.alias("start"), weight.alias("window_weight"))

    def covering(ranks: Column) -> Column:
        def place(number: Column) -> Column:
            return F.get(hits, F.get(ranks, number))["at"]

        def opening_with(rank: Column, number: Column) -> Column:
            last = place(number + needed - 1)
            earliest = F.greatest(last - size + 1, place(number - 1) + 1, F.lit(0))
            windows = F.transform(
                F.sequence(earliest, place(number)), lambda at: weighed(at, rank)
            )
            return F.when(last.isNotNull() & (earliest <= place(number)), windows)

        return F.flatten(F.array_compact(F.transform(ranks, opening_with)))

    ranks = F.transform(
        hits, lambda hit, rank: F.when(F.array_contains(hit["sizes"], size), rank)
    )
    return let(F.array_compact(ranks), covering)


def _find_candidate_pairs(
    windows: DataFrame, known: _BenchmarkIndex, search: DecontaminationConfig
) -> DataFrame:
    """Each window once with every `item` of its size whose fingerprint is within the radius."""
    probes = windows.withColumn("fingerprint", _simhash(F.col("window"))).select(
        "*",
        F.posexplode(_split_fingerprint(F.col("fingerprint"))).alias("block", "bits"),
    )
    difference = F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))
    close = F.transform(
        _split_fingerprint(difference),
        lambda bits: F.bit_count(bits) <= search.block_radius,
    )
    is_first_meeting = F.array_position(close, True) == F.col("block") + 1
    found = known.join(probes, known.index, "size", "block", "bits")
    return found.filter((F.bit_count(difference) <= search.radius) & is_first_meeting)


def _weighted_jaccard() -> Column:
    """Of a `window` and an item's `terms`, as multisets, rounded so that equal ones give 1."""
    window = F.col("window")

    def add_shared(total: Column, term: Column) -> Column:
        times = F.size(window) - F.size(F.array_remove(window, term["shingle"]))
        return total + term["weight"] * F.least(times, term["times"])

    both = F.aggregate(
        "terms",
        F.col("window_weight"),
        lambda total, term: total + term["weight"] * term["times"],
    )
    shared = F.aggregate("terms", F.lit(0.0), add_shared)
    return F.round(let(shared, lambda weight: weight / (both - weight)), 9)
