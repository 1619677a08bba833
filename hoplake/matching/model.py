"""Unsupervised record linkage for brewery listings.

Uses the Fellegi-Sunter model ("A theory for record linkage", 1969): each field of a pair is equal,
similar or different, with separate probabilities for matches (m) and non-matches (u). Disagreements
count against a match, and missing values have zero weight. Agreement weights are frequency-adjusted
by the number of breweries that share the value.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoplake.functions.logic import any_of, constant_array
from hoplake.matching.blocks import (
    build_blocks,
    compare_neighbours,
    compare_unconnected,
)
from hoplake.matching.evidence import (
    EVIDENCE_FIELDS,
    ComparisonLevel,
    level_upper_bounds,
    build_profiles,
)
from hoplake.operators.components import connected_components, label_clusters
from hoplake.operators.joins import split_by_bloom_filter
from hoplake.sources.scratch import materialize_large

log = logging.getLogger(__name__)

# Only model pairs that agree on one of these fields. Pairs that are merely nearby would dominate.
_ENTITY_FIELDS = ("name", "address", "phone", "website")
_FIT_ITERATIONS = 100
_EPSILON = 1e-9
# Priors are weighted as a fixed pseudo-count plus a fraction of the observed pairs. Without them
# the two classes would drift, for example to "same building" and "different building".
_PRIOR_PAIRS = 100
_PRIOR_FRACTION = 0.2
_PRIOR_MATCH_RATE = 0.03
# Prior probabilities of (different, similar, equal) per field: for matches, then non-matches.
_PRIOR_LEVEL_PROBS = {
    "name": ((0.05, 0.25, 0.7), (0.96, 0.01, 0.03)),
    "address": ((0.1, 0.2, 0.7), (0.96, 0.01, 0.03)),
    "phone": ((0.15, 0.15, 0.7), (0.96, 0.01, 0.03)),
    "website": ((0.2, 0.1, 0.7), (0.92, 0.05, 0.03)),
    "position": ((0.02, 0.08, 0.9), (0.26, 0.7, 0.04)),
    "town": ((0.001, 0.029, 0.97), (0.05, 0.15, 0.8)),
}


@dataclass(frozen=True)
class MatchModel:
    """Fellegi-Sunter model parameters.

    `match_share` is the match rate among candidate pairs. `chances` holds the m and u
    probabilities, indexed by field, class (match first) and comparison level.
    """

    match_share: float
    chances: np.ndarray

    def weights(self) -> np.ndarray:
        """Return the match weights, log(m / u), by field and comparison level."""
        return np.log(self.chances[:, 0] / self.chances[:, 1])

    def prior_log_odds(self) -> float:
        return float(np.log(self.match_share / (1 - self.match_share)))

    def probability(self) -> Column:
        """Return a pair's match probability from its `levels` and `owners` columns."""
        log_odds = F.lit(self.prior_log_odds())
        for field_index, level_weights in enumerate(self.weights().tolist()):
            weight = F.zeroifnull(
                F.get(
                    constant_array(level_weights, "double"),
                    F.col("levels")[field_index],
                )
            )
            adjusted_weight = F.greatest(
                weight - F.log(F.col("owners")[field_index]), F.lit(0.0)
            )
            log_odds += F.least(weight, adjusted_weight)
        return 1 / (1 + F.exp(-log_odds))

    def may_reach(self, threshold: float, upper_bounds: Sequence[Column]) -> Column:
        """Return false only if these `level_upper_bounds` keep `probability` below `threshold`."""
        max_weights = np.maximum.accumulate(self.weights(), axis=1)
        max_weights[:, ComparisonLevel.EQUAL] = max_weights[
            :, ComparisonLevel.EQUAL
        ].clip(min=0)
        log_odds = F.lit(self.prior_log_odds())
        for level, level_weights in zip(upper_bounds, max_weights.tolist()):
            log_odds += F.coalesce(
                F.get(constant_array(level_weights, "double"), level), F.lit(0.0)
            )
        min_prob = min(threshold, 1) - _EPSILON
        return log_odds >= (
            float(np.log(min_prob / (1 - min_prob))) if min_prob > 0 else -np.inf
        )


def fit(comparisons: DataFrame) -> MatchModel:
    """Fit the model by expectation maximisation over pairs grouped by comparison vector.

    Each pair is weighted by the inverse of its largest `owners` count, so common values cannot
    dominate the fit.
    """
    patterns = (
        comparisons.groupBy("levels").agg(F.sum(1 / F.array_max("owners"))).collect()
    )
    levels = np.array([levels for levels, _ in patterns], float).reshape(
        -1, len(EVIDENCE_FIELDS), 1
    )
    one_hot_levels = levels == np.array(list(ComparisonLevel))
    pair_counts = np.array([count for _, count in patterns])

    priors = np.array([_PRIOR_LEVEL_PROBS[kind] for kind in EVIDENCE_FIELDS])
    model = MatchModel(_PRIOR_MATCH_RATE, priors)
    prior_strength = _PRIOR_PAIRS + _PRIOR_FRACTION * pair_counts.sum()
    for _ in range(_FIT_ITERATIONS):
        log_odds = model.prior_log_odds() + np.einsum(
            "pkl,kl", one_hot_levels, model.weights()
        )
        expected_matches = pair_counts / (1 + np.exp(-log_odds))
        level_counts = (
            np.einsum(
                "cp,pkl->kcl",
                [expected_matches, pair_counts - expected_matches],
                one_hot_levels,
            )
            + prior_strength * priors
        )
        match_rate = (expected_matches.sum() + prior_strength * _PRIOR_MATCH_RATE) / (
            pair_counts.sum() + prior_strength
        )
        model = MatchModel(
            match_rate, level_counts / level_counts.sum(axis=2, keepdims=True)
        )
    return model


def is_plausible_match(levels: Sequence[Column] | None = None) -> Column:
    """Check whether any entity field is similar or equal. Uses the `levels` column by default."""
    levels = levels or F.col("levels")
    return any_of(levels[EVIDENCE_FIELDS.index(kind)] > 0 for kind in _ENTITY_FIELDS)


def fit_and_match(listings: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return each `id` with its cluster's smallest id (`brewery_id`) and size (`listings`).

    The model is fitted on sorted-neighbourhood pairs, which also link most duplicates. The final
    clusters are the same as if all pairs sharing a field value or location had been scored.
    """
    profiles = build_profiles(listings)
    blocks = build_blocks(profiles)
    upper_bounds = level_upper_bounds()
    neighbours = compare_neighbours(blocks, is_plausible_match(upper_bounds))
    comparisons = materialize_large(_filter_plausible_matches(neighbours).distinct())
    model = fit(comparisons)
    log.info(
        "Match weights by level: %s",
        dict(zip(EVIDENCE_FIELDS, model.weights().round(1).tolist())),
    )
    components = materialize_large(
        connected_components(_predict_links(comparisons, model, threshold))
    )
    cross_component_pairs = compare_unconnected(
        blocks, components, model.may_reach(threshold, upper_bounds)
    )
    links = materialize_large(
        components.toDF("a", "b").union(
            _predict_links(cross_component_pairs, model, threshold)
        )
    )

    linked_nodes = links.select(F.explode(F.array("a", "b")).alias("node"))
    maybe_linked, unlinked = split_by_bloom_filter(
        profiles.selectExpr("id", "id AS node"), linked_nodes, ["node"]
    )
    clusters = label_clusters(maybe_linked, links).union(unlinked.select("*", F.lit(1)))
    return clusters.toDF("id", "brewery_id", "listings")


def _filter_plausible_matches(comparisons: DataFrame) -> DataFrame:
    # The generator blocks predicate pushdown, which would recompute the levels for each reference.
    with_barrier = comparisons.select(
        "a", "b", F.inline(F.array(F.struct("levels", "owners")))
    )
    return with_barrier.filter(is_plausible_match())


def _predict_links(
    comparisons: DataFrame, model: MatchModel, threshold: float
) -> DataFrame:
    return (
        _filter_plausible_matches(comparisons)
        .filter(model.probability() >= threshold)
        .select("a", "b")
    )
