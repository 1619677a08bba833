"""An exact Jaccard self-join on token sets.

It builds on prefix filtering (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near
duplicate detection", 2008). With tokens sorted by ascending frequency, only a bounded number of a
set's tokens (its slack) can precede the first one it shares with a similar set. Each set is
therefore assigned to one bucket for each of its first slack + 1 tokens, and only sets in the same
bucket are compared. The same bound applies to subsequent shared tokens, so oversized buckets can
be split without false negatives.

Within a bucket, a 64-bit signature prunes almost every dissimilar pair during the join (Sandes,
Teodoro and Melo, "Bitmap filter", 2020), so the join emits very few false positives.
"""

import itertools
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoplake.functions.logic import constant_array, bit_mask
from hoplake.operators.joins import skew_join, union_all
from hoplake.sources.scratch import materialize

MAX_BUCKET_SIZE = 1000
_MAX_SHARED_TOKENS = 4
# Approximate cost of replicating a set to one more bucket, relative to a full bucket's comparisons.
_REPLICATION_COST = 1 / 8
# Token frequencies are counted in 2**_SLOT_BITS hash slots. Collisions only affect performance.
_SLOT_BITS = 14
_TOKEN_BITS = 63 - _SLOT_BITS


def find_similar_sets(
    token_sets: DataFrame, threshold: Fraction, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return all pairs `a` < `b` within a block whose Jaccard `similarity` is at least `threshold`.

    `token_sets` must have a unique `item`, a `block` and `tokens`, a non-empty array of distinct
    64-bit hashes. The input is scanned twice.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    signature = F.aggregate(
        "tokens",
        F.lit(0).cast("long"),
        lambda acc, token: acc.bitwiseXOR(bit_mask(token)),
    )
    token_sets = materialize(
        token_sets.select(
            "item",
            "block",
            _sort_tokens_by_frequency(token_sets).alias("tokens"),
            signature.alias("bits"),
        )
    )
    candidates = materialize(
        union_all(
            _find_candidate_pairs(token_sets, threshold, max_bucket_size)
        ).distinct()
    )

    for side in "ab":
        lookup_df = token_sets.select("item", "block", "tokens")
        candidates = candidates.join(
            lookup_df.toDF(side, f"{side}_block", f"{side}_tokens"), side
        )
    overlap = F.col("shared")
    total_size = F.size("a_tokens") + F.size("b_tokens")
    return (
        candidates.withColumn(
            "shared", F.size(F.array_intersect("a_tokens", "b_tokens"))
        )
        .filter(
            _meets_threshold(threshold, overlap, total_size)
            & (F.col("a_block") == F.col("b_block"))
        )
        .select("a", "b", (overlap / (total_size - overlap)).alias("similarity"))
    )


def _meets_threshold(
    threshold: Fraction, overlap: Column, total_size: Column
) -> Column:
    """Check whether two sets meet the Jaccard `threshold`, given their overlap and summed sizes."""
    return (
        overlap * threshold.denominator >= (total_size - overlap) * threshold.numerator
    )


def _sort_tokens_by_frequency(token_sets: DataFrame) -> Column:
    """Replace each token's high bits with its frequency rank and sort `tokens` ascending."""

    def get_hash_slot(token: Column) -> Column:
        return F.shiftrightunsigned(token, 64 - _SLOT_BITS).cast("int")

    tokens = token_sets.select(F.explode("tokens").alias("token"))
    slot_counts = dict(tokens.groupBy(get_hash_slot(F.col("token"))).count().collect())
    slot_ranks = [0] * (1 << _SLOT_BITS)
    for rank, slot in enumerate(
        sorted(slot_counts, key=lambda key: (slot_counts[key], key))
    ):
        slot_ranks[slot] = rank

    def prefix_with_rank(token: Column) -> Column:
        rank = F.get(constant_array(slot_ranks, "long"), get_hash_slot(token))
        return F.shiftleft(rank, _TOKEN_BITS) + token.bitwiseAND((1 << _TOKEN_BITS) - 1)

    return F.sort_array(F.transform("tokens", prefix_with_rank))


def _find_candidate_pairs(
    token_sets: DataFrame, threshold: Fraction, max_bucket_size: int
) -> list[DataFrame]:
    """Return the candidate pairs that share a bucket, as one DataFrame per split depth."""
    set_size = F.size("tokens")
    slack = F.floor(
        set_size * (threshold.denominator - threshold.numerator) / threshold.denominator
    )
    pending_df = token_sets.select(
        "item",
        "tokens",
        "bits",
        F.xxhash64("block").alias("bucket"),
        set_size.alias("size"),
        slack.cast("int").alias("slack"),
        F.lit(0).alias("skipped"),
    )
    candidates = []
    for depth in itertools.count():
        # An out-of-range index yields a null token, which is shared by all sets that end there.
        next_token = F.get("tokens", F.col("skipped") + depth)
        entries = (
            pending_df.withColumn("skipped", F.explode(F.sequence("skipped", "slack")))
            .withColumn("bucket", F.xxhash64("bucket", next_token))
            .drop("tokens")
        )
        # Splitting replicates a set once per token it can still skip. For very large sets, that
        # costs more than the comparisons it saves.
        bucket_size = F.count("*")
        replication_factor = F.avg(F.col("slack") - F.col("skipped") + 1)
        split_reduces_cost = (
            bucket_size > replication_factor * max_bucket_size * _REPLICATION_COST
        )
        should_split = split_reduces_cost & F.lit(depth + 1 < _MAX_SHARED_TOKENS)
        oversized_buckets = materialize(
            entries.groupBy("bucket")
            .agg(
                F.ceil(bucket_size / max_bucket_size).alias("slices"),
                should_split.alias("split"),
            )
            .filter(F.col("slices") > 1)
        )
        entries = skew_join(entries, oversized_buckets, ["bucket"], "left")
        entries = entries.fillna({"slices": 1, "split": False})
        candidates.append(_pairs_in_buckets(entries.filter(~F.col("split")), threshold))
        if oversized_buckets.filter("split").isEmpty():
            return candidates
        pending_df = entries.filter("split").drop("slices", "split")
        pending_df = materialize(
            pending_df.join(token_sets.select("item", "tokens"), "item")
        )


def _pairs_in_buckets(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs in each bucket that pass the bitmap and positional filters.

    Oversized buckets that could not be split are salted to spread their comparisons across tasks.
    """

    def build_join_side(side: str, salt: Column) -> DataFrame:
        return entries.select(
            "bucket",
            salt.alias("slice"),
            F.col("item").alias(side),
            F.col("bits").alias(f"{side}_bits"),
            F.col("size").alias(f"{side}_size"),
            (F.col("size") - F.col("skipped")).alias(f"{side}_left"),
        )

    a_df = build_join_side("a", F.pmod(F.xxhash64("item"), "slices"))
    b_df = build_join_side(
        "b", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1))
    )
    total_size = F.col("a_size") + F.col("b_size")
    # The signatures' Hamming distance is a lower bound on the size of the symmetric difference.
    hamming_distance = F.bit_count(F.col("a_bits").bitwiseXOR(F.col("b_bits")))
    max_overlap = F.least(
        F.shiftright(total_size - hamming_distance, 1), "a_left", "b_left"
    )
    return (
        b_df.join(a_df.hint("merge"), ["bucket", "slice"])
        .filter(
            _meets_threshold(threshold, max_overlap, total_size)
            & (F.col("a") < F.col("b"))
        )
        .select("a", "b")
    )
