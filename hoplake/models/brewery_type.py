"""Predict a brewery's type from its name tokens, country and populated detail fields.

The model is naive Bayes. Each feature's type distribution is smoothed toward the class prior, so
rare words have little influence. A feature then gives the same weight to all types it was never
observed with, so weights are stored sparsely, for observed (feature, type) pairs only.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoplake.functions.text import empty_to_null, lower_trimmed, words
from hoplake.models.folds import NUM_FOLDS, out_of_fold_counts, assign_fold
from hoplake.operators.joins import skew_join
from hoplake.sources.scratch import materialize_large

# Pseudo-count added to each feature, distributed across types according to the class prior.
_SMOOTHING = 30.0
# Present in every listing. It makes the most frequent type a candidate but adds no evidence.
_BIAS_FEATURE = ""
_DETAIL_FIELDS = ("address_1", "phone", "website_url", "latitude")
# Size limits for the broadcast part of the model. The remaining weights are joined to listings.
_MAX_BROADCAST_FEATURES = 10_000
_BROADCAST_WEIGHTS = 200_000
# Number of scores (one per listing and type) that a task computes at a time.
_MAX_SCORES_PER_BATCH = 200_000
_PREDICTION_SCHEMA = (
    "id string, known_type string, predicted_type string, confidence double"
)


def predict_types(records: DataFrame) -> DataFrame:
    """Return `known_type`, `predicted_type` and `confidence` for each non-null id.

    Predictions are out-of-fold: an id's rows are excluded from the model that scores it, so a
    confident prediction that differs from the known type suggests a mislabeled listing.
    """
    listings = materialize_large(_build_examples(records))
    features = listings.select(
        "id", "known_type", "fold", F.explode("features").alias("feature")
    )
    weights = materialize_large(
        _fit_weights(features.filter(F.isnotnull("known_type")))
    )
    # Common features occur with nearly all types. Joining them would shuffle one row per
    # listing and type, so broadcast their weights instead.
    common_features = F.broadcast(_common_features(weights))
    broadcast_weights = records.sparkSession.sparkContext.broadcast(
        weights.join(common_features, "feature", "left_semi").toArrow()
    )
    rare_weights = (
        skew_join(
            features.join(common_features, "feature", "left_anti"),
            weights,
            ["feature", "fold"],
        )
        .groupBy("id")
        .agg(F.collect_list(F.struct("type", "prior", "lift")).alias("rare"))
    )
    return listings.join(rare_weights, "id", "left").mapInArrow(
        lambda batches: _predict(batches, broadcast_weights.value), _PREDICTION_SCHEMA
    )


def _build_examples(records: DataFrame) -> DataFrame:
    """Build one row per id with its label, fold and features."""
    per_id = (
        records.filter(F.isnotnull("id"))
        .groupBy("id")
        .agg(
            F.min(empty_to_null("brewery_type")).alias("known_type"),
            F.max("name").alias("name"),
            F.max("country").alias("country"),
            *(F.bool_or(F.isnotnull(name)).alias(name) for name in _DETAIL_FIELDS),
        )
    )
    # Detail fields are correlated (a planned brewery has none), so combine them into one feature.
    details = F.concat_ws(
        " ", F.lit("has:"), *(F.when(F.col(name), name) for name in _DETAIL_FIELDS)
    )
    country = F.concat_ws(" ", F.lit("in:"), lower_trimmed("country"))
    features = F.array_union(
        F.coalesce(words("name"), F.array()),
        F.array(F.lit(_BIAS_FEATURE), country, details),
    )
    return per_id.select(
        "id", "known_type", assign_fold("id").alias("fold"), features.alias("features")
    )


def _fit_weights(examples: DataFrame) -> DataFrame:
    """Compute the `count`, `prior` and log-odds `lift` per `feature`, `fold` and `type`."""
    examples = examples.withColumns({"type": F.col("known_type"), "count": F.lit(1)})
    counts = materialize_large(out_of_fold_counts(examples, ["feature", "type"]))
    is_bias = F.col("feature") == _BIAS_FEATURE
    count = F.col("count")
    fold_stats = (
        counts.filter(is_bias)
        .groupBy("fold")
        .agg(
            F.sum(count).alias("total"),
            F.min_by("type", F.struct(-count, "type")).alias("top"),
        )
    )
    priors = materialize_large(
        counts.filter(is_bias)
        .join(F.broadcast(fold_stats), "fold")
        .select("fold", "type", "top", (count / F.col("total")).alias("prior"))
    )
    lift = F.when(is_bias, 0.0).otherwise(
        F.log1p(count / (_SMOOTHING * F.col("prior")))
    )
    return (
        skew_join(counts, priors, ["fold", "type"])
        .filter(~is_bias | (F.col("type") == F.col("top")))
        .select("feature", "fold", "type", count, "prior", lift.alias("lift"))
    )


def _common_features(weights: DataFrame) -> DataFrame:
    """Return the most frequent features whose weights all fit within the broadcast limits."""
    top_features = (
        weights.groupBy("feature")
        .agg(F.sum("count").alias("uses"), F.count("*").alias("weights"))
        .orderBy(F.desc("uses"), "feature")
        .limit(_MAX_BROADCAST_FEATURES)
        .toArrow()
    )
    within_limit = pc.less_equal(
        pc.cumulative_sum(top_features["weights"]), _BROADCAST_WEIGHTS
    )
    return weights.sparkSession.createDataFrame(
        top_features.filter(within_limit).select(["feature"])
    )


def _predict(
    batches: Iterator[pa.RecordBatch], common_weights: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Score listings using the `common_weights` of their `features` plus their `rare` weights."""
    vocabulary = pc.unique(common_weights["feature"])
    buckets = (
        _lookup_indices(common_weights["feature"], vocabulary) * NUM_FOLDS
        + common_weights["fold"].to_numpy()
    )
    common_weights = common_weights.take(np.argsort(buckets)).select(
        ["type", "prior", "lift"]
    )
    bucket_sizes = np.bincount(buckets, minlength=(len(vocabulary) + 1) * NUM_FOLDS)
    bucket_ends = np.cumsum(bucket_sizes)

    for batch in batches:
        rare_weights = pa.Table.from_struct_array(batch["rare"].flatten()).cast(
            common_weights.schema
        )
        weights = pa.concat_tables([common_weights, rare_weights])
        types = pc.unique(weights["type"]).sort()
        type_indices = _lookup_indices(weights["type"], types)
        priors = weights["prior"].to_numpy()
        lifts = weights["lift"].to_numpy()
        chunk_size = _MAX_SCORES_PER_BATCH // (len(types) + 1) + 1
        rare_offset = len(common_weights)
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size)
            row_indices, rare_row_indices = (
                pc.list_parent_indices(chunk[name]).to_numpy()
                for name in ("features", "rare")
            )
            buckets = (
                _lookup_indices(chunk["features"].flatten(), vocabulary) * NUM_FOLDS
            )
            buckets += chunk["fold"].to_numpy()[row_indices]
            sizes = bucket_sizes[buckets]
            weight_indices = np.repeat(
                bucket_ends[buckets] - np.cumsum(sizes), sizes
            ) + np.arange(sizes.sum())
            weight_indices = np.append(
                weight_indices, rare_offset + np.arange(len(rare_row_indices))
            )
            rare_offset += len(rare_row_indices)
            score_indices = (
                np.append(np.repeat(row_indices, sizes), rare_row_indices),
                type_indices[weight_indices],
            )
            predictions = _most_likely_types(
                len(chunk),
                types,
                score_indices,
                priors[weight_indices],
                lifts[weight_indices],
            )
            column_names = ["id", "known_type", "predicted_type", "confidence"]
            yield pa.record_batch(
                [chunk["id"], chunk["known_type"], *predictions], column_names
            )


def _most_likely_types(
    num_listings: int,
    types: pa.Array,
    score_indices: tuple,
    priors: np.ndarray,
    lifts: np.ndarray,
) -> tuple[pa.Array, pa.Array]:
    """Return each listing's most likely type and its probability, or nulls if it has no weights.

    `score_indices` holds the listing index and type index of each prior and lift.
    """
    prior_matrix, scores = np.zeros((2, num_listings, max(len(types), 1)))
    prior_matrix[score_indices] = priors
    np.add.at(scores, score_indices, lifts)
    scores += np.log(
        prior_matrix, where=prior_matrix > 0, out=np.full_like(prior_matrix, -np.inf)
    )
    is_unscored = ~prior_matrix.any(axis=1)
    max_scores = np.where(is_unscored, 0, scores.max(axis=1))
    # Types with no weight for any of the listing's features contribute only their prior mass.
    remaining_mass = np.maximum(1 - prior_matrix.sum(axis=1), 0) * np.exp(-max_scores)
    confidence = 1 / (np.exp(scores - max_scores[:, None]).sum(axis=1) + remaining_mass)
    predicted_indices = pa.array(scores.round(9).argmax(axis=1), mask=is_unscored)
    return types.take(predicted_indices), pa.array(confidence, mask=is_unscored)


def _lookup_indices(
    values: pa.Array | pa.ChunkedArray, vocabulary: pa.Array
) -> np.ndarray:
    """Return each value's index in `vocabulary`, or `len(vocabulary)` if it is missing."""
    return pc.index_in(values, vocabulary).fill_null(len(vocabulary)).to_numpy()
