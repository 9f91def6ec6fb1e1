"""Batched forward-backward algorithm for a linear-chain conditional random field (CRF).

Sequences are concatenated into one chain, with no transition applied at the first position of each
sequence. The chain is split into about sqrt(n) segments that are processed as a batch. One pass
computes each segment's transfer matrix, which yields the exact messages at segment boundaries. Two
more passes compute the messages within segments. A million-word text therefore takes thousands of
vectorized steps rather than millions.
"""

import math
from typing import NamedTuple

import numpy as np

from staylens.distributed.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Prevents underflow in products of potentials. A label this far below the best score has negligible probability.
_MIN_SCORE = -30.0


class Posterior(NamedTuple):
    """Marginal label probabilities at each position and expected transition counts."""

    marginals: np.ndarray
    transitions: np.ndarray


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, is_sequence_start: np.ndarray
) -> Posterior:
    """Compute the posterior from the scores ``emissions[position, label]`` and ``transitions[previous, next]``."""
    num_positions, num_labels = emissions.shape
    segment_length = math.isqrt(num_positions) + 1
    num_segments = num_positions // segment_length + 1
    scores = _stack_segments(
        emissions.astype(np.float32, copy=False), segment_length, num_segments, 0
    )
    potentials = np.exp(
        np.maximum(scores - scores.max(axis=1, keepdims=True), _MIN_SCORE)
    )
    start_mask = _stack_segments(
        is_sequence_start[:, None], segment_length, num_segments, True
    )
    transition_matrix = np.exp(transitions - transitions.max()).astype(np.float32)

    def propagate(matrix: np.ndarray, messages: np.ndarray, step: int) -> np.ndarray:
        propagated = matrix @ messages
        np.copyto(
            propagated, messages.sum(axis=-2, keepdims=True), where=start_mask[step]
        )
        return propagated

    transfer_matrices = np.repeat(
        np.eye(num_labels, dtype=np.float32)[:, :, None], num_segments, axis=2
    )
    for step in range(segment_length):
        transfer_matrices = (
            propagate(transition_matrix.T, transfer_matrices, step) * potentials[step]
        )
        transfer_matrices /= transfer_matrices.sum(axis=(0, 1))

    forward = np.full(
        (segment_length + 1, num_labels, num_segments), 1 / num_labels, np.float32
    )
    backward = np.ones((num_labels, num_segments), np.float32)
    for segment in range(1, num_segments):
        forward[0, :, segment] = _normalise_messages(
            forward[0, :, segment - 1] @ transfer_matrices[:, :, segment - 1]
        )
        backward[:, -segment - 1] = _normalise_messages(
            transfer_matrices[:, :, -segment] @ backward[:, -segment]
        )

    for step in range(segment_length):
        forward[step + 1] = _normalise_messages(
            propagate(transition_matrix.T, forward[step], step) * potentials[step]
        )
    expected_counts = np.zeros((num_labels, num_labels))
    for step in reversed(range(segment_length)):
        forward[step + 1] *= backward
        incoming = _normalise_messages(backward * potentials[step])
        backward = propagate(transition_matrix, incoming, step)
        expected_counts += (
            forward[step] * (~start_mask[step] / (forward[step] * backward).sum(axis=0))
        ) @ incoming.T

    marginals = forward[1:] / forward[1:].sum(axis=1, keepdims=True)
    return Posterior(
        marginals.transpose(2, 0, 1).reshape(-1, num_labels)[:num_positions],
        expected_counts * transition_matrix,
    )


def _stack_segments(
    values: np.ndarray, segment_length: int, num_segments: int, pad_value: float
) -> np.ndarray:
    """Pad and reshape ``[position, column]`` to ``[step, column, segment]``."""
    padded = np.pad(
        values,
        ((0, segment_length * num_segments - len(values)), (0, 0)),
        constant_values=pad_value,
    )
    return np.ascontiguousarray(
        padded.reshape(num_segments, segment_length, -1).transpose(1, 2, 0)
    )


def _normalise_messages(messages: np.ndarray) -> np.ndarray:
    return messages / messages.sum(axis=0)
