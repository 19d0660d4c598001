"""A linear-chain conditional random field (CRF) with batched training and decoding."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from shelfspark.llm.arrays import (
    find_true_runs,
    lengths_to_offsets,
    offsets_to_segment_ids,
)


class PackedSequences:
    """Sequences packed in time-major order, longest first, so one array operation advances all active sequences."""

    def __init__(self, offsets: np.ndarray):
        lengths = np.diff(offsets)
        starts = offsets[:-1][np.argsort(-lengths, kind="stable")]
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        step_offsets = lengths_to_offsets(batch_sizes)
        step_ids = offsets_to_segment_ids(step_offsets)
        # Indices of the first item of every sequence, then of every second item, and so on.
        self.order = (
            starts[np.arange(len(step_ids)) - step_offsets[step_ids]] + step_ids
        )
        self._firsts = step_offsets.tolist()

    def moves(self, backwards: bool = False) -> Iterator[tuple[slice, slice]]:
        """Yield the (previous, current) slices of ``order`` for each time step after the first."""
        steps = range(1, len(self._firsts) - 1)
        for step in reversed(steps) if backwards else steps:
            prev_start, start, end = self._firsts[step - 1 : step + 2]
            yield slice(prev_start, prev_start + end - start), slice(start, end)


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the labels on each sequence's best path, given (item, label) emission and (from, to) transition scores.

    Where label 0 leads by more than any transitions could offset, the best path must use it. These items split a
    sequence into short segments that are decoded as a batch, so even a very long sequence takes few steps.
    """
    max_gains = (transitions - transitions[:, :1]).max(0, initial=0) + (
        transitions - transitions[0]
    ).max(1, initial=0)
    is_ambiguous = (emissions + max_gains).argmax(axis=1) > 0
    starts, ends = find_true_runs(is_ambiguous, offsets)
    scores = emissions[is_ambiguous]
    segment_offsets = lengths_to_offsets(ends - starts)
    scores[segment_offsets[:-1][~np.isin(starts, offsets)]] += transitions[0]
    scores[segment_offsets[1:][~np.isin(ends, offsets)] - 1] += transitions[:, 0]
    labels = np.zeros(len(emissions), np.int64)
    labels[is_ambiguous] = _decode_best_paths(scores, transitions, segment_offsets)
    return labels


def _decode_best_paths(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    packed = PackedSequences(offsets)
    best_scores = np.ascontiguousarray(emissions.take(packed.order, axis=0).T)
    for prev, curr in packed.moves():
        best_scores[:, curr] += (
            best_scores[:, None, prev] + transitions[:, :, None]
        ).max(axis=0)
    best_labels = best_scores.argmax(axis=0)
    for prev, curr in packed.moves(backwards=True):
        best_labels[prev] = (
            best_scores[:, prev] + transitions[:, best_labels[curr]]
        ).argmax(axis=0)
    labels = np.empty_like(best_labels)
    labels[packed.order] = best_labels
    return labels


def compute_marginals(
    emissions: np.ndarray, transitions: np.ndarray, packed: PackedSequences
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-item label marginals and expected transition counts with the forward-backward algorithm."""
    potentials = np.exp(emissions - emissions.max(axis=1, keepdims=True))[packed.order]
    exp_transitions = np.exp(transitions)
    forward = _normalize_rows(potentials)
    backward = np.ones_like(potentials)
    expected_counts = np.zeros_like(exp_transitions)
    for prev, curr in packed.moves():
        forward[curr] = _normalize_rows(
            forward[prev] @ exp_transitions * potentials[curr]
        )
    for prev, curr in packed.moves(backwards=True):
        message = potentials[curr] * backward[curr]
        message /= (forward[prev] @ exp_transitions * message).sum(
            axis=1, keepdims=True
        )
        expected_counts += forward[prev].T @ message * exp_transitions
        backward[prev] = message @ exp_transitions.T
    marginals = np.empty_like(forward)
    marginals[packed.order] = _normalize_rows(forward * backward)
    return marginals, expected_counts


def fit(
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    shape: tuple[int, int],
    iterations: int = 80,
    l2_penalty: float = 0.1,
    learning_rate: float = 0.4,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and transition scores with RMSProp, maximizing the L2-regularized likelihood of ``labels``.

    ``features`` has one row of feature IDs per item. ``shape`` is the (features, labels) shape of the weight matrix.
    """
    packed = PackedSequences(offsets)
    num_labels = shape[1]
    one_hot = np.eye(num_labels)[labels]
    observed_counts = np.zeros((num_labels, num_labels))
    for prev, curr in packed.moves():
        observed_counts += one_hot[packed.order[prev]].T @ one_hot[packed.order[curr]]
    parameters = np.zeros((shape[0] + num_labels, num_labels))
    weights = parameters[:-num_labels]
    transitions = parameters[-num_labels:]
    squared_grads = np.ones_like(parameters)
    for step_size in np.linspace(learning_rate, 0, iterations, endpoint=False):
        marginals, expected_counts = compute_marginals(
            sum(weights.take(column, axis=0) for column in features.T),
            transitions,
            packed,
        )
        errors = (
            np.repeat(error, features.shape[1]) for error in (marginals - one_hot).T
        )
        weight_grads = np.stack(
            [np.bincount(features.ravel(), error, shape[0]) for error in errors], axis=1
        )
        gradient = (
            np.concatenate([weight_grads, expected_counts - observed_counts])
            + l2_penalty * parameters
        )
        squared_grads = 0.8 * squared_grads + gradient**2
        parameters -= step_size * gradient / np.sqrt(squared_grads + 1)
    return weights, transitions


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
