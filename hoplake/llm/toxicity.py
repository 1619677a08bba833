"""Sentence-level toxicity detection, trained on document labels with multiple-instance learning.

A document is a bag of sentences and is toxic if any sentence is. Its probability is the noisy-OR,
1 - prod(1 - p), of the sentences' logistic scores. The sentence model is trained by maximising the
likelihood of the document labels and can then identify the toxic sentences.

A sentence's features are its words and their prefixes, which approximate stems. Weights are
non-negative, so adding benign text cannot mask toxic content.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoplake.llm import arrays
from hoplake.llm.rows import with_struct_fields
from hoplake.llm.samples import sample_by_label
from hoplake.llm.text import sanitized_text
from hoplake.sources.scratch import materialize

SENTENCE_TERMINATORS = ".!?…。！？\n"
STEM_LENGTHS = range(3, 9)

_RESULT_SCHEMA = (
    "score double, offending array<struct<start: long, stop: long, score: double>>"
)
_FILTER_BITS = np.uint64(20)
_FIRST_WEIGHT, _FIRST_BIAS = 0.01, -7.0
# All features of a word are updated together, so the weight step size must be small.
_WEIGHT_STEP, _BIAS_STEP = 0.05, 0.25


@dataclass(frozen=True)
class NoisyOrConfig:
    """Training settings for the noisy-OR toxicity model.

    Training uses at most `max_examples` texts, capped at roughly `max_example_bytes` in total.
    A feature is a candidate if it is at least `min_lift` times as frequent in toxic examples as in
    clean ones. `penalty` is the L1 penalty on the log-likelihood, which keeps the model sparse.
    """

    min_lift: float = 4.0
    penalty: float = 0.05
    steps: int = 500
    max_examples: int = 20_000
    max_example_bytes: int = 64 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """Sentence-level logistic model.

    A sentence's logit is `bias` plus the `weights` of the features it contains. `features` holds
    the feature hashes in ascending order.
    """

    features: np.ndarray
    weights: np.ndarray
    bias: float


class _SentenceFeatures(NamedTuple):
    """Sentence spans and hashed features for a batch of texts.

    `text`, `start` and `stop` give each sentence's text index and span. `owners` and `features`
    give each feature occurrence's sentence index and hash.
    """

    text: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    owners: np.ndarray
    features: np.ndarray


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: NoisyOrConfig = NoisyOrConfig()
) -> ToxicityModel:
    """Train a model on `docs` joined to `labels` on `doc_id`, with `toxic` (1 or true) as the target.

    Null labels and labels without a matching document are ignored. Examples are deduplicated by
    text and label. If there are no toxic examples, the model scores everything near 0.
    """
    label = F.col("toxic").cast("boolean").alias("label")
    labels = labels.select("doc_id", label, F.lit(1).alias("weight"))
    sampled_labels = F.broadcast(
        materialize(sample_by_label(labels, "doc_id", settings.max_examples))
    )
    examples = docs.select("doc_id", sanitized_text().alias("text")).join(
        sampled_labels, "doc_id"
    )
    sample = sample_by_label(
        examples, "text", settings.max_examples, settings.max_example_bytes
    )
    num_partitions = docs.sparkSession.sparkContext.defaultParallelism
    sample = materialize(sample.repartition(num_partitions, "text"))
    candidates = _select_candidate_features(sample, settings.min_lift)
    bags = sample.select(
        "label",
        "weight",
        F.xxhash64("text").alias("order"),
        arrays.map_text_chunks(
            partial(_build_bags, candidates=candidates),
            "sentences long, owners array<long>, features array<long>",
        ).alias("bag"),
    ).toArrow()
    bags = bags.sort_by([("order", "ascending"), ("label", "ascending")]).flatten()
    weights, bias = _maximise_likelihood(bags, len(candidates), settings)
    return ToxicityModel(candidates[weights > 0], weights[weights > 0], bias)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, offending_from: float = 0.5
) -> DataFrame:
    """Add `score`, the document's toxicity probability, and `offending`, its toxic sentences.

    `offending` lists the sentences scoring at least `offending_from`, each with its `score` and its
    span `text[start:stop]` in code points. Text that is null or has no words has no sentences and
    scores 0. Rows are scored independently, so duplicate rows get identical results. Long texts are
    not truncated. Empty input produces empty output, and existing columns with the same names are
    overwritten.
    """
    score_batch = partial(_score_texts, model=model, offending_from=offending_from)
    return with_struct_fields(docs, arrays.map_text_chunks(score_batch, _RESULT_SCHEMA))


def _extract_sentence_features(texts: pa.Array) -> _SentenceFeatures:
    code_points, offsets = arrays.code_points(pc.utf8_lower(texts), after="\n")
    word_boundaries = np.flatnonzero(
        np.diff(arrays.in_unicode_categories(code_points, "LMN"), prepend=False)
    )
    starts = word_boundaries[::2]
    stops = word_boundaries[1::2]
    sentence_ends = np.flatnonzero(
        np.isin(code_points, [*map(ord, SENTENCE_TERMINATORS)], kind="sort")
    )
    is_first_word = arrays.is_run_start(np.searchsorted(sentence_ends, starts))
    text_idx = np.searchsorted(offsets, starts[is_first_word], "right") - 1
    spans = (
        starts[is_first_word] - offsets[text_idx],
        stops[np.roll(is_first_word, -1)] - offsets[text_idx],
    )

    # Compute the polynomial hash of each word and prefix as a difference of cumulative sums.
    lengths = stops - starts
    sentence_idx = np.cumsum(is_first_word) - 1
    char_positions = arrays.concat_ranges(np.zeros_like(lengths), lengths)
    powers = np.cumprod(np.full(lengths.max(initial=0), arrays.HASH_MULTIPLIER))
    terms = (
        code_points[char_positions + np.repeat(starts, lengths)]
        * powers[char_positions]
    )
    sums = np.append(np.uint64(0), terms.cumsum())
    word_offsets = arrays.lengths_to_offsets(lengths)
    feature_sentences = [sentence_idx]
    features = [~np.diff(sums[word_offsets])]
    for length in STEM_LENGTHS:
        eligible_words = np.flatnonzero(lengths >= length)
        feature_sentences.append(sentence_idx[eligible_words])
        features.append(
            sums[word_offsets[eligible_words] + length]
            - sums[word_offsets[eligible_words]]
        )
    return _SentenceFeatures(
        text_idx, *spans, np.concatenate(feature_sentences), np.concatenate(features)
    )


def _lookup_features(
    sentences: _SentenceFeatures, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (sentence index, feature index) pairs for hashes found in `features`."""
    prefilter = np.zeros(1 << _FILTER_BITS, bool)
    prefilter[features >> (64 - _FILTER_BITS)] = True
    candidates = np.flatnonzero(
        prefilter[(sentences.features >> (64 - _FILTER_BITS)).view(np.int64)]
    )
    feature_idx = np.searchsorted(features, sentences.features[candidates], "right") - 1
    is_match = features[feature_idx] == sentences.features[candidates]
    pairs = arrays.sorted_distinct(
        sentences.owners[candidates][is_match] << 32 | feature_idx[is_match]
    )
    return np.divmod(pairs, 1 << 32)


def _select_candidate_features(sample: DataFrame, min_lift: float) -> np.ndarray:
    """Select the features that occur in at least two toxic examples and meet `min_lift`."""
    num_toxic, num_clean = sample.agg(
        F.count_if("label"), F.count_if(~F.col("label"))
    ).first()
    counts = (
        sample.mapInArrow(_count_features, "feature long, toxic long, clean long")
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    meets_min_lift = F.col("toxic") * (num_clean + 1) >= min_lift * num_toxic * (
        F.col("clean") + 0.5
    )
    selected = (
        counts.filter((F.col("toxic") >= 2) & meets_min_lift)
        .select("feature")
        .toArrow()
    )
    return np.sort(selected["feature"].to_numpy().view(np.uint64))


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in arrays.chunk_slices(batch["text"], 16 * arrays.CHUNK_BYTES):
            sentences = _extract_sentence_features(batch["text"][chunk])
            features, inverse = np.unique(sentences.features, return_inverse=True)
            pairs = arrays.sorted_distinct(
                sentences.text[sentences.owners] << 32 | inverse
            )
            text_idx, feature_idx = np.divmod(pairs, 1 << 32)
            is_toxic = batch["label"][chunk].to_numpy(zero_copy_only=False)[text_idx]
            toxic_counts = np.bincount(feature_idx[is_toxic], minlength=len(features))
            counts = {
                "toxic": toxic_counts,
                "clean": np.bincount(feature_idx) - toxic_counts,
            }
            yield pa.record_batch({"feature": features.view(np.int64), **counts})


def _build_bags(texts: pa.Array, candidates: np.ndarray) -> pa.Array:
    """Build one bag per text, with its sentence count and (sentence, candidate feature) index pairs."""
    sentences = _extract_sentence_features(texts)
    sentence_idx, feature_idx = _lookup_features(sentences, candidates)
    bag_sizes = np.bincount(sentences.text, minlength=len(texts))
    text_idx = sentences.text[sentence_idx]
    local_sentence_idx = sentence_idx - arrays.lengths_to_offsets(bag_sizes)[text_idx]
    list_arrays = (
        _group_by_text(values, text_idx, len(texts))
        for values in (local_sentence_idx, feature_idx)
    )
    return pa.StructArray.from_arrays(
        [bag_sizes, *list_arrays], ["sentences", "owners", "features"]
    )


def _group_by_text(
    values: np.ndarray | pa.Array, text_idx: np.ndarray, texts: int
) -> pa.ListArray:
    offsets = arrays.lengths_to_offsets(np.bincount(text_idx, minlength=texts))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _maximise_likelihood(
    bags: pa.Table, num_features: int, settings: NoisyOrConfig
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias by maximising the L1-penalised log-likelihood.

    Uses multiplicative updates, which keep the weights non-negative. Each step scales a weight
    according to the ratio of its positive gradient term (toxic bags) to its negative gradient term
    (clean bags plus the penalty).
    """
    is_toxic = bags["label"].to_numpy()
    bag_sizes = bags["bag.sentences"].to_numpy()
    sample_weights = bags["weight"].to_numpy()
    sample_weights = sample_weights / sample_weights.min(initial=np.inf)
    bag_idx = arrays.owners(
        arrays.lengths_to_offsets(pc.list_value_length(bags["bag.owners"]).to_numpy())
    )
    feature_idx = pc.list_flatten(bags["bag.features"]).to_numpy()
    sentence_keys, sentence_idx = np.unique(
        bag_idx << 32 | pc.list_flatten(bags["bag.owners"]).to_numpy(),
        return_inverse=True,
    )
    # Sentences without candidate features score the same, so collapse them into one instance per bag.
    instance_bags = np.concatenate([sentence_keys >> 32, np.arange(len(bag_sizes))])
    featureless_counts = bag_sizes - np.bincount(
        sentence_keys >> 32, minlength=len(bag_sizes)
    )
    multiplicity = np.concatenate([np.ones(len(sentence_keys)), featureless_counts])

    weights = np.full(num_features, _FIRST_WEIGHT)
    bias = _FIRST_BIAS
    for _ in range(settings.steps):
        hazard = np.logaddexp(
            0,
            bias + np.bincount(sentence_idx, weights[feature_idx], len(instance_bags)),
        )
        odds = np.expm1(
            np.bincount(instance_bags, multiplicity * hazard).clip(1e-12, 500)
        )
        hazard_grad = -np.expm1(-hazard) * multiplicity * sample_weights[instance_bags]
        pos_grad, neg_grad = (
            hazard_grad * (is_toxic / odds)[instance_bags],
            hazard_grad * ~is_toxic[instance_bags],
        )
        pos_sums, neg_sums = (
            np.bincount(feature_idx, grad[sentence_idx], num_features)
            for grad in (pos_grad, neg_grad)
        )
        weights *= (pos_sums / (neg_sums + settings.penalty)).clip(
            0.01, 100
        ) ** _WEIGHT_STEP
        # A pseudocount of 0.5 toxic bags keeps the bias finite when all labels are the same.
        ratio = (pos_grad.sum() + 0.5) / (
            neg_grad.sum() + 0.5 * np.exp(bias - _FIRST_BIAS)
        )
        bias += _BIAS_STEP * np.log(ratio)
    return np.where(weights > _FIRST_WEIGHT, weights, 0), float(bias)


def _score_texts(
    texts: pa.Array, model: ToxicityModel, offending_from: float
) -> pa.Array:
    sentences = _extract_sentence_features(texts)
    sentence_idx, feature_idx = _lookup_features(sentences, model.features)
    logits = model.bias + np.bincount(
        sentence_idx, model.weights[feature_idx], len(sentences.text)
    )
    # With hazard = -log(1 - p), the noisy-OR of probabilities reduces to a sum of hazards.
    hazards = np.logaddexp(0, logits)
    doc_scores = 1 - np.exp(
        -np.bincount(sentences.text, hazards, len(texts)).astype(float)
    )
    sentence_scores = 1 - np.exp(-hazards)
    is_offending = sentence_scores >= offending_from
    spans = pa.StructArray.from_arrays(
        [
            sentences.start[is_offending],
            sentences.stop[is_offending],
            sentence_scores[is_offending],
        ],
        ["start", "stop", "score"],
    )
    offending = _group_by_text(spans, sentences.text[is_offending], len(texts))
    return pa.StructArray.from_arrays([doc_scores, offending], ["score", "offending"])
