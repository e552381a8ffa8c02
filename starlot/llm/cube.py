"""The cube method of balanced sampling (Deville and Tillé, 2004), balancing on document count and total size."""

from __future__ import annotations

import numpy as np

_TOLERANCE = 1e-9


def undecided_indices(probabilities: np.ndarray) -> np.ndarray:
    """Return the indices of the probabilities strictly between 0 and 1."""
    return np.flatnonzero((probabilities > 0) & (probabilities < 1))


def run_flight_phase(
    probabilities: np.ndarray,
    sizes: np.ndarray,
    max_undecided: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Move inclusion probabilities to 0 or 1 until at most ``max_undecided`` (two or more) remain undecided.

    For any three documents, there is a direction in which their probabilities can move without changing the expected
    count or total size. Each triple steps along or against it until one document is decided, with the sign drawn so
    that every expected value is preserved. Disjoint triples are updated together. Documents at geometrically spaced
    size ranks are reserved so that the landing phase has a range of sizes with which to match the remaining total.
    """
    probabilities = probabilities.copy()
    undecided = undecided_indices(probabilities)
    if len(undecided) <= max_undecided:
        return probabilities
    undecided = undecided[np.argsort(-sizes[undecided], kind="stable")]
    reserved = np.geomspace(
        1, len(undecided) - max_undecided + 2, max_undecided - 2
    ).astype(int) + np.arange(max_undecided - 2)
    undecided = np.delete(undecided, reserved)

    while len(undecided := undecided[undecided_indices(probabilities[undecided])]) > 2:
        # Group two long documents of similar size with a short one, so that a long one gets decided.
        n_triples = len(undecided) // 3
        triples = np.column_stack(
            [undecided[: 2 * n_triples].reshape(-1, 2), undecided[-n_triples:]]
        )
        current = probabilities[triples]
        triple_sizes = sizes[triples]
        direction = np.cross(triple_sizes, np.ones(3))
        direction[~direction.any(axis=1)] = 1, -1, 0

        forward = _max_step_size(current, direction)
        backward = _max_step_size(current, -direction)
        step = np.where(
            rng.random(len(triples)) * (forward + backward) < backward,
            forward,
            -backward,
        )
        updated = current + step[:, None] * direction
        probabilities[triples] = np.where(
            np.abs(updated - updated.round()) < _TOLERANCE, updated.round(), updated
        )
    return probabilities


def run_landing_phase(probabilities: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Enumerate all outcomes for the few undecided documents and return the best-balanced one.

    Total size takes priority: each document over or under the expected count costs only 1% of their mean size.
    """
    undecided = undecided_indices(probabilities)
    if not len(undecided):
        return probabilities
    outcomes = np.arange(1 << len(undecided))[:, None] >> np.arange(len(undecided)) & 1
    delta = outcomes - probabilities[undecided]
    cost = (
        np.abs(delta @ sizes[undecided])
        + np.abs(delta.sum(axis=1)) * max(sizes[undecided].mean(), 1) / 100
    )
    selection = probabilities.copy()
    selection[undecided] = outcomes[np.argmin(cost)]
    return selection


def _max_step_size(probabilities: np.ndarray, direction: np.ndarray) -> np.ndarray:
    """Return each triple's largest step along ``direction`` that keeps its probabilities within [0, 1]."""
    slack = np.where(direction > 0, 1 - probabilities, probabilities)
    return np.divide(
        slack, np.abs(direction), out=np.full(slack.shape, np.inf), where=direction != 0
    ).min(axis=1)
