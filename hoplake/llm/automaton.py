"""A weighted backoff automaton and its traversal over a token stream.

A state represents a history, an arc a smoothed n-gram, and a failure arc a backoff to the
history without its oldest token (Allauzen, Mohri and Roark, "Generalized algorithms for
constructing statistical language models", 2003).
"""

from typing import NamedTuple

import numpy as np
import pandas as pd

ROOT = 0
_LANE_TOKENS = 64


class Arcs(NamedTuple):
    """Transitions: reading `token` in state `source` moves to `target` and adds `weight`."""

    source: np.ndarray
    token: np.ndarray
    target: np.ndarray
    weight: np.ndarray


class FailureArcs(NamedTuple):
    """The backoff target and weight of each state, used when no arc matches the token."""

    target: np.ndarray
    weight: np.ndarray


def traverse(
    tokens: np.ndarray, arcs: Arcs, failures: FailureArcs, max_history: int
) -> np.ndarray:
    """Traverse the tokens from left to right, starting at the root, and return each one's weight.

    The root must have an arc for every token. A state depends on at most `max_history` tokens, so
    the stream is split into vectorized lanes that each start that many tokens early. Every lane
    then reaches the same states as a sequential traversal.
    """
    arc_index = pd.Index(arcs.source.astype(np.int64) << 32 | arcs.token)
    steps = np.arange(-max_history, _LANE_TOKENS)
    lanes = tokens.take(
        np.arange(0, len(tokens), _LANE_TOKENS)[:, None] + steps, mode="clip"
    )
    states = np.full(len(lanes), ROOT)
    step_weights = []
    for step, step_tokens in zip(steps, lanes.T):
        if step == 0:
            states[0] = ROOT
        states, weights = _advance_states(
            states, step_tokens, arc_index, arcs, failures
        )
        step_weights.append(weights)
    return np.array(step_weights[max_history:]).T.ravel()[: len(tokens)]


def _advance_states(
    states: np.ndarray,
    tokens: np.ndarray,
    arc_index: pd.Index,
    arcs: Arcs,
    failures: FailureArcs,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the next state and total weight for each token, following failure arcs as needed."""
    arc_ids = arc_index.get_indexer(states << 32 | tokens)
    targets = arcs.target[arc_ids]
    weights = arcs.weight[arc_ids]
    if len(missing := np.flatnonzero(arc_ids < 0)):
        backoff_states = failures.target[states[missing]]
        targets[missing], weights[missing] = _advance_states(
            backoff_states, tokens[missing], arc_index, arcs, failures
        )
        weights[missing] += failures.weight[states[missing]]
    return targets, weights
