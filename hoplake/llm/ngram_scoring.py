"""Score documents with a corpus-wide n-gram model, represented as a weighted backoff automaton.

The model grows with the corpus, so it stays distributed and is not pruned. Documents are packed
into blocks. Each block sends its distinct n-grams and their local training counts to shards, which
aggregate them and reply with the global counts. From those, each block builds and traverses the
part of the automaton reachable from its texts. Blocks are bucketed, so only the replies are
shuffled when the two are joined.

Smoothing is interpolated absolute discounting (Ney, Essen and Kneser, 1994), backing off to
unigrams with add-0.5 smoothing over the vocabulary plus one unknown token.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hoplake.llm import arrays, parcels
from hoplake.llm.automaton import ROOT, Arcs, FailureArcs, traverse
from hoplake.llm.rows import left_join_by_key, document_key
from hoplake.llm.text import sanitized_text
from hoplake.operators.columns import empty_dataframe
from hoplake.operators.joins import union_all
from hoplake.sources.scratch import materialize_bucketed, materialize_large

# Token 0 marks the end of a text. It is also the history of the next text's first token.
_END_TOKEN = 0
# The largest shuffles are split into this many passes to limit peak disk usage.
_PASSES = 3
_BLOCK_SCHEMA = (
    "training array<boolean>, lengths array<long>, tokens binary, vocabulary binary"
)
_REQUEST_SCHEMA = "shard long, grams binary, counts binary, repeats binary, block long"
_REPLY_SCHEMA = (
    "shard long, block long, counts binary, repeats binary, owned binary, types long"
)
_REPEAT_COUNTS_SCHEMA = "block long, places array<int>, repeats array<int>"
_SCORES_SCHEMA = "n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class BackoffConfig:
    """Settings for the backoff n-gram model.

    `order` is the maximum n-gram length. `discount` is subtracted from each n-gram count and
    redistributed to lower orders. `block_bytes` is the amount of text a task holds at once; it
    affects performance only.
    """

    order: int = 3
    discount: float = 0.9
    block_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if self.order < 1 or not 0 < self.discount <= 1:
            raise ValueError(
                "the order must be positive, and the discount above 0 and at most 1"
            )


class _TokenStream(NamedTuple):
    """The concatenated tokens of a block's texts, preceded by one end token.

    `vocabulary` maps block-local token ids to global hashes, and `learned` masks training tokens.
    """

    tokens: np.ndarray
    vocabulary: np.ndarray
    learned: np.ndarray
    lengths: np.ndarray


class _NgramLevel(NamedTuple):
    """A block's distinct n-grams of one order, each with one end position and its global counts.

    `ending_at` maps each token position to the id of the n-gram that ends there.
    """

    ending_at: np.ndarray
    places: np.ndarray
    counts: np.ndarray
    followers: np.ndarray


def score_documents(
    docs: DataFrame, is_training: Column, model: BackoffConfig = BackoffConfig()
) -> DataFrame:
    """Train on the rows where `is_training` is true, and add these columns to every row:

    - `n_tokens`: the word count (ASCII whitespace split, ASCII lowercased) plus one end token;
    - `n_known`: how many of those tokens occur in the training data;
    - `train_tokens`: the total number of training tokens;
    - `base_score` and `score`: the text's log10 probability under the unigram and full models.

    A null or empty text is just the end token. A null `is_training` is treated as false. Duplicate
    rows each count toward training and get identical results. Without training data, both scores
    are 0. Tokens and n-grams are identified by 64-bit hashes, and counts have seven significant
    digits. A text larger than the block size gets its own block. Empty input gives empty output,
    and existing columns with the same names as the added ones are replaced.
    """
    key = document_key("text")
    is_training = is_training.eqNullSafe(True).alias("training")
    texts = docs.select(key, sanitized_text().alias("text"), is_training)
    key_type = texts.schema["key"].dataType.simpleString()
    blocks = texts.mapInArrow(
        partial(_pack_blocks, model=model), f"keys array<{key_type}>, {_BLOCK_SCHEMA}"
    )
    blocks = blocks.withColumn("block", F.monotonically_increasing_id())
    blocks = materialize_bucketed(blocks, "block")
    total_tokens, train_tokens = (
        blocks.select(F.inline(F.arrays_zip("lengths", "training")))
        .agg(F.sum("lengths"), F.sum(F.when(F.col("training"), F.col("lengths"))))
        .fillna(0)
        .first()
    )
    shards = parcels.shard_count(docs.sparkSession, total_tokens)
    replies = _count_corpus_ngrams(blocks.drop("keys"), shards, model.order)
    vocab_size = (
        replies.filter(F.col("n") == 1).agg(F.zeroifnull(F.sum("types"))).first()[0]
    )

    def score_group(block: pa.Table, block_replies: pa.Table) -> pa.Table:
        return _score_block(
            block, block_replies, shards, model, train_tokens + 0.5 * (vocab_size + 1)
        )

    pass_scores = []
    for pass_index in range(_PASSES):
        in_pass = F.pmod(F.xxhash64("block"), F.lit(_PASSES)) == pass_index
        grouped_blocks, grouped_replies = (
            df.filter(in_pass).groupBy("block") for df in (blocks, replies)
        )
        scored = grouped_blocks.cogroup(grouped_replies).applyInArrow(
            score_group, f"key {key_type}, {_SCORES_SCHEMA}"
        )
        pass_scores.append(materialize_large(scored))
    scores = union_all(pass_scores).dropDuplicates(["key"])
    return left_join_by_key(
        docs, key, scores.withColumn("train_tokens", F.lit(train_tokens).cast("long"))
    )


def _count_corpus_ngrams(blocks: DataFrame, shards: int, order: int) -> DataFrame:
    """Return the shard replies holding the global counts of each block's n-grams, per order `n`.

    Higher orders are counted first, since they provide the distinct follower counts of lower ones.
    """
    level_replies = empty_dataframe(
        blocks.sparkSession, StructType.fromDDL(_REPLY_SCHEMA)
    )
    replies = []
    repeat_counts = empty_dataframe(
        blocks.sparkSession, StructType.fromDDL(_REPEAT_COUNTS_SCHEMA)
    )
    for n in range(order, 0, -1):
        if n > 1:
            pass_requests = _requests(blocks, repeat_counts, n, shards)
        else:
            pass_requests = [
                _apply_per_block(
                    blocks,
                    level_replies,
                    partial(_build_unigram_request, shards=shards),
                    _REQUEST_SCHEMA,
                )
            ]
        level_replies = union_all(
            materialize_large(
                requests.groupBy("shard").applyInArrow(_aggregate_counts, _REPLY_SCHEMA)
            )
            for requests in pass_requests
        )
        replies.append(level_replies.drop("owned").withColumn("n", F.lit(n)))
        if n > 2:
            repeat_counts = _apply_per_block(
                blocks,
                level_replies,
                partial(_sum_repeats_by_history, n=n, shards=shards),
                _REPEAT_COUNTS_SCHEMA,
            )
            repeat_counts = materialize_bucketed(repeat_counts, "block")
    return union_all(replies)


def _requests(
    blocks: DataFrame, repeat_counts: DataFrame, n: int, shards: int
) -> Iterator[DataFrame]:
    """Yield the blocks' n-gram count requests, one range of shards per pass."""
    # Force a sort-merge join: repeat counts are far larger in memory than on disk, so their
    # estimated size must not trigger a broadcast.
    blocks_with_repeats = blocks.join(
        repeat_counts.hint("merge"), "block", "left"
    ).withColumns({name: F.coalesce(name, F.array()) for name in ("places", "repeats")})
    for pass_index in range(_PASSES):
        shard_range = range(
            shards * pass_index // _PASSES, shards * (pass_index + 1) // _PASSES
        )
        yield blocks_with_repeats.mapInArrow(
            partial(_build_ngram_requests, n=n, shards=shards, wanted=shard_range),
            _REQUEST_SCHEMA,
        )


def _apply_per_block(
    blocks: DataFrame,
    replies: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func` to each block, cogrouped with the n-gram ownership flags from its replies."""
    ownership = replies.select("block", "shard", "owned").groupBy("block")
    cogrouped = blocks.groupBy("block").cogroup(ownership)
    return cogrouped.applyInArrow(
        lambda block, block_replies: func(block, block_replies), schema
    )


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], model: BackoffConfig
) -> Iterator[pa.RecordBatch]:
    def to_list_array(values: pa.Array) -> pa.ListArray:
        return pa.ListArray.from_arrays([0, len(values)], values)

    for batch in batches:
        for block_slice in arrays.chunk_slices(batch["text"], model.block_bytes):
            # Sorting training texts first creates runs of equal counts, aiding shuffle compression.
            texts = batch[block_slice].sort_by([("training", "descending")])
            words = arrays.tokenize_lowercase(texts["text"])
            encoded = words.values.cast(pa.binary()).dictionary_encode()
            offsets = words.offsets.to_numpy()
            tokens = np.insert(encoded.indices.to_numpy() + 1, offsets, _END_TOKEN)
            hashes = map(
                xxhash.xxh3_64_intdigest, [b"", *encoded.dictionary.to_numpy(False)]
            )
            yield pa.record_batch(
                {
                    "keys": to_list_array(texts["key"]),
                    "training": to_list_array(texts["training"]),
                    "lengths": to_list_array(
                        pa.array(np.diff(offsets) + 1, pa.int64())
                    ),
                    "tokens": [pa.compress(tokens, "zstd", asbytes=True)],
                    "vocabulary": [np.fromiter(hashes, np.uint64).tobytes()],
                }
            )


def _unpack_token_stream(blocks: pa.RecordBatch | pa.Table, row: int) -> _TokenStream:
    lengths = blocks["lengths"][row].values.to_numpy()
    compressed = blocks["tokens"][row].as_buffer()
    tokens = np.frombuffer(
        pa.decompress(compressed, 4 * (lengths.sum() + 1), "zstd"), np.int32
    )
    vocabulary = np.frombuffer(blocks["vocabulary"][row].as_py(), np.uint64)
    is_training = blocks["training"][row].values.to_numpy(zero_copy_only=False)
    training_mask = np.append(False, np.repeat(is_training, lengths))
    return _TokenStream(tokens, vocabulary, training_mask, lengths)


def _hash_ngrams(
    stream: _TokenStream, n: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a validity mask, n-gram hashes and history hashes, indexed by end position.

    A position is valid if the n-gram ending there lies within a single text.
    """
    is_valid = np.ones(len(stream.tokens), bool)
    token_hashes = stream.vocabulary.take(stream.tokens)
    ngrams = token_hashes
    histories = np.zeros(len(is_valid), np.uint64)
    for lag in range(1, n):
        histories = np.roll(ngrams, 1)
        ngrams = arrays.mix_hashes(histories)
        ngrams += token_hashes
        if lag < n - 1:
            is_valid[lag:] &= stream.tokens[:-lag] != _END_TOKEN
    is_valid[: n - 1] = False
    return is_valid, ngrams, histories


def _build_ngram_requests(
    batches: Iterator[pa.RecordBatch], n: int, shards: int, wanted: range
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            stream = _unpack_token_stream(batch, row)
            is_valid, ngrams, _ = _hash_ngrams(stream, n)
            shard_ids = parcels.hash_to_shard(ngrams, shards)
            in_pass = is_valid & (shard_ids >= wanted.start) & (shard_ids < wanted.stop)
            positions = np.flatnonzero(in_pass)
            ngram_ids, first_indices = arrays.factorize_hashes(ngrams[positions])
            counts = np.bincount(
                ngram_ids[stream.learned[positions]], minlength=len(first_indices)
            )

            repeat_positions, repeat_counts = (
                batch[name][row].values.to_numpy() for name in ("places", "repeats")
            )
            repeat_positions, repeat_counts = (
                repeat_positions[in_pass[repeat_positions]],
                repeat_counts[in_pass[repeat_positions]],
            )
            repeats = np.zeros(len(first_indices), np.uint32)
            repeats[ngram_ids[np.searchsorted(positions, repeat_positions)]] = (
                repeat_counts
            )
            yield _pack_request(
                batch["block"][row],
                ngrams[positions[first_indices]],
                counts,
                repeats,
                shards,
            )


def _build_unigram_request(
    block: pa.Table, bigram_replies: pa.Table, shards: int
) -> pa.Table:
    """Build the request for a block's vocabulary, which is small enough to send in one pass."""
    stream = _unpack_token_stream(block, 0)
    positions, _, repeats = _count_repeats(stream, 2, bigram_replies, shards)
    counts = np.bincount(
        stream.tokens[stream.learned], minlength=len(stream.vocabulary)
    )
    repeats = np.bincount(stream.tokens[positions], repeats, len(stream.vocabulary))
    return pa.table(
        _pack_request(block["block"][0], stream.vocabulary, counts, repeats, shards)
    )


def _pack_request(
    block: pa.Scalar,
    ngrams: np.ndarray,
    counts: np.ndarray,
    repeats: np.ndarray,
    shards: int,
) -> pa.RecordBatch:
    stats = {"counts": counts.astype(np.uint32), "repeats": repeats.astype(np.uint32)}
    partitioned = parcels.partition_by_shard(
        parcels.hash_to_shard(ngrams, shards), grams=ngrams, **stats
    )
    return pa.record_batch(
        {**partitioned, "block": pa.repeat(block, len(partitioned["shard"]))}
    )


def _aggregate_counts(requests: pa.Table) -> pa.Table:
    """Reply to each request with the global counts of its n-grams, in request order.

    Each training n-gram is marked `owned` for exactly one block that has it in a training text.
    """
    ngram_ids, first_indices = arrays.factorize_hashes(
        parcels.unpack(requests["grams"], np.uint64)
    )
    local_counts = parcels.unpack(requests["counts"], np.uint32)
    counts = np.bincount(ngram_ids, local_counts)
    repeats = np.bincount(ngram_ids, parcels.unpack(requests["repeats"], np.uint32))
    owners = np.full(len(first_indices), -1)
    training_indices = np.flatnonzero(local_counts)
    owners[ngram_ids[training_indices]] = training_indices
    offsets = arrays.lengths_to_offsets(
        pc.binary_length(requests["grams"]).to_numpy() // 8
    )
    distinct_counts = np.zeros(requests.num_rows, np.int64)
    distinct_counts[:1] = np.count_nonzero(counts)
    return pa.table(
        {
            "shard": requests["shard"],
            "block": requests["block"],
            "counts": parcels.pack(counts.astype(np.float32)[ngram_ids], offsets),
            "repeats": parcels.pack(repeats.astype(np.float32)[ngram_ids], offsets),
            "owned": parcels.pack(
                owners[ngram_ids] == np.arange(len(ngram_ids)), offsets
            ),
            "types": distinct_counts,
        }
    )


def _count_repeats(
    stream: _TokenStream, n: int, replies: pa.Table, shards: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the history position, history hash and repeat count of each repeated training n-gram.

    Every occurrence of an n-gram is a repeat, except for one in the block that owns it. Summed over
    all blocks, a history's distinct follower count is therefore its count minus its repeats, which
    avoids shuffling each n-gram's history along with it.
    """
    if not replies.num_rows:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64)
    is_valid, ngrams, histories = _hash_ngrams(stream, n)
    ending_at, positions = _index_ngrams(is_valid, ngrams)
    request_order = parcels.argsort_by_shard(
        parcels.hash_to_shard(ngrams[positions], shards)
    )
    repeats = np.bincount(
        ending_at[is_valid & stream.learned], minlength=len(positions)
    )
    repeats[request_order] -= parcels.unpack(
        replies.sort_by("shard")["owned"], np.bool_
    )
    repeated_ids = np.flatnonzero(repeats)
    positions = positions[repeated_ids]
    return positions - 1, histories[positions], repeats[repeated_ids]


def _sum_repeats_by_history(
    block: pa.Table, replies: pa.Table, n: int, shards: int
) -> pa.Table:
    """Sum a block's repeats per history, for use in its requests at the next lower order."""
    positions, histories, repeats = _count_repeats(
        _unpack_token_stream(block, 0), n, replies, shards
    )
    history_ids, first_indices = arrays.factorize_hashes(histories)
    return pa.table(
        {
            "block": block["block"],
            "places": [positions[first_indices].astype(np.int32)],
            "repeats": [np.bincount(history_ids, repeats).astype(np.int32)],
        }
    )


def _score_block(
    block: pa.Table,
    replies: pa.Table,
    shards: int,
    model: BackoffConfig,
    normalizer: float,
) -> pa.Table:
    stream = _unpack_token_stream(block, 0)
    levels = [
        _build_level(stream, n, replies, shards) for n in range(1, model.order + 1)
    ]
    unigrams = levels[0]
    unigram_probs = (unigrams.counts + 0.5) / normalizer
    arcs, failure_arcs = _build_automaton(
        stream.tokens, levels, unigram_probs, model.discount
    )
    per_token = {
        "n_known": (unigrams.counts > 0).astype(np.int64)[unigrams.ending_at],
        "base_score": np.log10(unigram_probs)[unigrams.ending_at],
        "score": traverse(stream.tokens, arcs, failure_arcs, model.order - 1),
    }
    starts = arrays.lengths_to_offsets(stream.lengths)[:-1] + 1
    sums = {name: np.add.reduceat(values, starts) for name, values in per_token.items()}
    return pa.table(
        {"key": block["keys"][0].values, "n_tokens": stream.lengths, **sums}
    )


def _index_ngrams(
    is_valid: np.ndarray, ngrams: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a level's `ending_at` and `places`, assigning n-gram ids by first occurrence."""
    ngram_ids, first_indices = arrays.factorize_hashes(ngrams[is_valid])
    ending_at = np.zeros(len(is_valid), np.int32)
    ending_at[is_valid] = ngram_ids
    return ending_at, np.flatnonzero(is_valid)[first_indices]


def _build_level(
    stream: _TokenStream, n: int, replies: pa.Table, shards: int
) -> _NgramLevel:
    """Build the level of order `n` from a block's replies.

    Replies omit the n-gram hashes, so counts are matched by reconstructing the request order.
    """
    if n > 1:
        is_valid, ngrams, _ = _hash_ngrams(stream, n)
        ending_at, positions = _index_ngrams(is_valid, ngrams)
        ngrams = ngrams[positions]
    else:
        # Token ids are already assigned in order of first occurrence.
        ending_at = stream.tokens
        ngrams = stream.vocabulary
        positions = np.flatnonzero(
            arrays.is_run_start(np.maximum.accumulate(ending_at))
        )

    level_replies = replies.filter(pc.equal(replies["n"], n)).sort_by("shard")
    request_order = parcels.argsort_by_shard(parcels.hash_to_shard(ngrams, shards))
    counts, repeats = np.empty((2, len(ngrams)))
    counts[request_order] = parcels.unpack(level_replies["counts"], np.float32)
    repeats[request_order] = parcels.unpack(level_replies["repeats"], np.float32)
    return _NgramLevel(ending_at, positions, counts, np.maximum(counts - repeats, 1))


def _build_automaton(
    tokens: np.ndarray,
    levels: list[_NgramLevel],
    unigram_probs: np.ndarray,
    discount: float,
) -> tuple[Arcs, FailureArcs]:
    """Build an arc for each known n-gram, and a state for each n-gram below the highest order.

    States are numbered level by level after the root.
    """
    level_offsets = (
        ROOT + 1 + arrays.lengths_to_offsets([len(level.places) for level in levels])
    )
    states = (
        np.arange(*level_offsets[:2])
        if len(levels) > 1
        else np.full(len(unigram_probs), ROOT)
    )
    start_state = states[levels[0].ending_at[0]]
    probs = unigram_probs
    backoff_states = np.full(len(unigram_probs), ROOT)
    arcs = [(backoff_states, tokens[levels[0].places], states, np.log10(unigram_probs))]
    failure_arcs = [([ROOT], [0.0])]
    for i, (lower_level, level) in enumerate(pairwise(levels)):
        history_counts = np.maximum(lower_level.counts, 1)
        backoff_weights = np.where(
            lower_level.counts > 0, discount * lower_level.followers / history_counts, 1
        )
        failure_arcs.append((backoff_states, np.log10(backoff_weights)))

        history = lower_level.ending_at[level.places - 1]
        suffix = lower_level.ending_at[level.places]
        discounted_probs = (level.counts - discount).clip(min=0) / history_counts[
            history
        ]
        probs = discounted_probs + backoff_weights[history] * probs[suffix]
        backoff_states = level_offsets[i] + suffix
        token = tokens[level.places]
        states = (
            backoff_states
            if level is levels[-1]
            else np.arange(*level_offsets[i + 1 : i + 3])
        )
        target = np.where(token == _END_TOKEN, start_state, states)
        is_known = level.counts > 0
        source = level_offsets[i] + history[is_known]
        arcs.append(
            (source, token[is_known], target[is_known], np.log10(probs[is_known]))
        )
    return Arcs(*map(np.concatenate, zip(*arcs))), FailureArcs(
        *map(np.concatenate, zip(*failure_arcs))
    )
