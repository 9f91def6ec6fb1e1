"""A causal self-attention language model in NumPy, small enough to score a whole corpus on CPUs.

One masked attention layer over token and position embeddings feeds a two-level hierarchical softmax,
which predicts one of ``branches`` groups, then one of that group's ``branches`` slots. Frequent tokens
get a dedicated slot, while rare tokens split a slot's probability in proportion to their counts. Token
probabilities therefore sum to 1, at a fraction of the cost of a full-vocabulary softmax.

Groups and shared slots cluster tokens by prefix, since such tokens tend to be likely in the same
contexts. Rare tokens share an embedding with tokens that have a similar suffix.

There is a single head, so the key projection is folded into the query projection and the embeddings are the keys.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

from staylens.distributed.tasks import register_pickle_by_value
from staylens.llm.arrays import Ragged, lengths_to_offsets, concat_ranges

register_pickle_by_value(__name__)

# Scores are clipped to this magnitude to prevent overflow and underflow in exp.
_SCORE_LIMIT = 30.0
# Scores are scaled by this factor so that they form the leading bits of their own exponential; see _exp.
_SCORE_UNIT = 2**15 / math.log(2)
# Adding this applies the exponent bias and rounds the score into the low bits of a float.
_EXPONENT_SHIFT = 127 * 2.0**15 + 2.0**23


@dataclass(frozen=True)
class Architecture:
    """Hyperparameters: embedding ``width``, ``context`` length, ``branches`` per softmax, number of ``embeddings``."""

    width: int = 16
    context: int = 32
    branches: int = 32
    embeddings: int = 2048


class Windows(NamedTuple):
    """A batch of context windows: input tokens, target tokens, loss mask and source text indices."""

    inputs: np.ndarray
    targets: np.ndarray
    scored: np.ndarray
    owners: np.ndarray

    def take(self, indices: np.ndarray | slice) -> "Windows":
        """Select the windows at ``indices``."""
        return Windows(*[array[indices] for array in self])


def build_context_windows(
    texts: Ragged, eos_id: int, context_length: int, overlap: int
) -> Windows:
    """Build sliding windows that score each token, and the EOS token after each text, exactly once.

    ``eos_id`` is also the input for a text's first prediction. Each subsequent window starts with the
    last ``overlap`` positions of the previous one, which provide context but are not scored.
    """
    stride = context_length - overlap
    target_counts = texts.lengths + 1
    text_starts = lengths_to_offsets(target_counts)
    stream = np.full(text_starts[-1] + context_length + 1, eos_id, np.int32)
    stream[concat_ranges(text_starts[:-1] + 1, texts.lengths)] = texts.items

    num_windows = np.maximum(-(-(target_counts - overlap) // stride), 1)
    text_indices = np.repeat(np.arange(len(num_windows)), num_windows)
    offsets = stride * concat_ranges(0, num_windows)
    tokens = np.lib.stride_tricks.sliding_window_view(stream, context_length + 1)[
        text_starts[text_indices] + offsets
    ]
    loss_mask = (
        np.arange(context_length) < (target_counts[text_indices] - offsets)[:, None]
    )
    loss_mask[offsets > 0, :overlap] = False
    return Windows(tokens[:, :-1], tokens[:, 1:], loss_mask, text_indices)


class Weights(NamedTuple):
    """Views into a flat vector. ``outputs`` holds one slot-level matrix per group, then the group-level matrix."""

    outputs: np.ndarray
    tokens: np.ndarray
    positions: np.ndarray
    query: np.ndarray
    value: np.ndarray


class _AttentionActivations(NamedTuple):
    """Attention activations, shaped ``[window, position, ...]``. Attention weights are ``affinities * scales``."""

    embedded: np.ndarray
    queries: np.ndarray
    values: np.ndarray
    affinities: np.ndarray
    scales: np.ndarray
    attended: np.ndarray


class _SoftmaxOutputs(NamedTuple):
    """Outputs of both softmax levels at the scored positions (``places``), sorted by target group."""

    places: np.ndarray
    by_group: list[slice]
    hidden: np.ndarray
    odds: np.ndarray
    totals: np.ndarray
    correct: np.ndarray


class AttentionModel:
    """A language model over ``vocab``, initialized close to the unigram distribution of the training ``counts``."""

    def __init__(
        self,
        vocab: Sequence[bytes],
        counts: np.ndarray,
        architecture: Architecture,
        seed: int = 0,
    ):
        self.context = architecture.context
        width = architecture.width
        branches = min(architecture.branches, math.isqrt(len(counts)))
        num_embeddings = min(architecture.embeddings, len(counts))
        self._shapes = [
            (branches + 1, width, branches),
            (num_embeddings, width),
            (self.context, width),
        ]
        self._shapes += [(width, width)] * 2
        self._causal_mask = np.tri(self.context, dtype=np.float32)

        smoothed_counts = counts + 0.1
        self._embeddings = assign_slots(
            [token[::-1] for token in vocab], smoothed_counts, num_embeddings
        )
        slots = assign_slots(vocab, smoothed_counts, branches**2)
        self._groups, self._members = (
            indices.astype(np.uint16) for indices in np.divmod(slots, branches)
        )
        slot_counts = np.bincount(slots, smoothed_counts)
        self._log_share_of_slot = np.log(smoothed_counts / slot_counts[slots])

        num_parameters = sum(map(math.prod, self._shapes))
        self.parameters = (
            np.random.default_rng(seed)
            .normal(0, width**-0.5, num_parameters)
            .astype(np.float32)
        )
        counts_by_group = slot_counts.reshape(branches, branches)
        branch_counts = np.vstack([counts_by_group, counts_by_group.sum(axis=1)])
        weights = self._views(self.parameters)
        weights.outputs[:] = 0
        weights.outputs[:, 0] = np.log(
            branch_counts / branch_counts.mean(axis=1, keepdims=True)
        )
        # Scale these down so that the current token's embedding dominates at initialization.
        for matrix in (weights.positions, weights.query, weights.value):
            matrix *= 0.2

    def log_probabilities(self, windows: Windows) -> np.ndarray:
        """Return the natural log probability of the target at each scored position, and 0 elsewhere."""
        weights = self._views(self.parameters)
        softmax = self._predict(weights, self._attend(weights, windows.inputs), windows)
        log_probs = self._log_share_of_slot.take(windows.targets) * windows.scored
        log_probs.reshape(-1)[softmax.places] += np.log(
            softmax.odds.take(softmax.correct) / softmax.totals
        ).sum(axis=0)
        return log_probs

    def gradient(self, windows: Windows, outputs_only: bool = False) -> np.ndarray:
        """Compute the gradient of the mean loss over scored targets with respect to ``parameters``.

        With ``outputs_only``, return only the output layer's gradient, which is the leading slice of the vector.
        """
        weights = self._views(self.parameters)
        flat_grad = np.zeros_like(self.parameters)
        grads = self._views(flat_grad)
        attn = self._attend(weights, windows.inputs)
        softmax = self._predict(weights, attn, windows)

        # Leave the errors unnormalized: dividing by the totals is cheaper on the narrow side of each matmul.
        errors = softmax.odds
        scales = (1 / len(softmax.places) / softmax.totals)[:, :, None]
        errors.reshape(-1)[softmax.correct] -= softmax.totals
        scaled = softmax.hidden * scales
        np.dot(scaled[0].T, errors[0], out=grads.outputs[-1])
        for matrix, rows in zip(grads.outputs, softmax.by_group, strict=False):
            np.dot(scaled[1, rows].T, errors[1, rows], out=matrix)
        if outputs_only:
            return grads.outputs.reshape(-1)

        np.dot(errors[0], weights.outputs[-1].T, out=scaled[0])
        for matrix, rows in zip(weights.outputs, softmax.by_group, strict=False):
            np.dot(errors[1, rows], matrix.T, out=scaled[1, rows])
        scaled *= scales
        d_hidden = np.zeros_like(attn.embedded)
        _rows(d_hidden)[softmax.places] = (scaled[0] + scaled[1]) * (
            np.abs(softmax.hidden) < 1
        )
        self._back_through_attention(weights, attn, windows.inputs, d_hidden, grads)
        return flat_grad

    def _attend(self, weights: Weights, inputs: np.ndarray) -> _AttentionActivations:
        embedded = weights.tokens.take(self._embeddings.take(inputs), axis=0)
        embedded += weights.positions
        queries = _project(
            embedded, weights.query * (_SCORE_UNIT / math.sqrt(len(weights.query)))
        )
        values = _project(embedded, weights.value)
        affinities = _exp(queries @ _batch_transpose(embedded))
        affinities *= self._causal_mask
        scales = 1 / _row_sums(affinities)[:, :, None]
        attended = affinities @ values
        attended *= scales
        return _AttentionActivations(
            embedded, queries, values, affinities, scales, attended
        )

    def _predict(
        self, weights: Weights, attn: _AttentionActivations, windows: Windows
    ) -> _SoftmaxOutputs:
        branches = weights.outputs.shape[-1]
        groups = np.where(
            windows.scored, self._groups.take(windows.targets), branches
        ).reshape(-1)
        offsets = lengths_to_offsets(
            np.bincount(groups, minlength=branches)[:branches]
        ).tolist()
        positions = np.argsort(groups, kind="stable")[: offsets[-1]]
        group_slices = [slice(*pair) for pair in pairwise(offsets)]
        hidden = _rows(attn.embedded + attn.attended).take(positions, axis=0)
        hidden.clip(-1, 1, out=hidden)
        # Fix the first feature at 1 so that its weights act as the biases.
        hidden[:, 0] = 1

        output_weights = weights.outputs * _SCORE_UNIT
        logits = np.empty((2, len(positions), branches), hidden.dtype)
        np.matmul(hidden, output_weights[-1], out=logits[0])
        for matrix, rows in zip(output_weights, group_slices, strict=False):
            np.dot(hidden[rows], matrix, out=logits[1, rows])
        target_indices = np.arange(0, logits.size, branches).reshape(2, -1)
        target_indices[0] += groups.take(positions)
        target_indices[1] += self._members.take(windows.targets).take(positions)
        exp_logits = _exp(logits)
        return _SoftmaxOutputs(
            positions,
            group_slices,
            hidden,
            exp_logits,
            _row_sums(exp_logits),
            target_indices,
        )

    def _back_through_attention(
        self,
        weights: Weights,
        attn: _AttentionActivations,
        inputs: np.ndarray,
        d_hidden: np.ndarray,
        grads: Weights,
    ) -> None:
        d_sums = d_hidden * attn.scales
        d_scores = d_sums @ _batch_transpose(attn.values)
        d_scores -= _row_sums(d_sums * attn.attended)[:, :, None]
        d_scores *= attn.affinities
        d_queries = d_scores @ attn.embedded / math.sqrt(len(weights.query))
        d_values = _batch_transpose(attn.affinities) @ d_sums
        grads.query[:] = _rows(attn.embedded).T @ _rows(d_queries)
        grads.value[:] = _rows(attn.embedded).T @ _rows(d_values)

        d_embedded = _batch_transpose(d_scores) @ attn.queries / _SCORE_UNIT
        for term in (
            d_hidden,
            _project(d_queries, weights.query.T),
            _project(d_values, weights.value.T),
        ):
            d_embedded += term
        grads.positions[:] = d_embedded.sum(axis=0)
        flat_indices = np.arange(grads.tokens.size).reshape(grads.tokens.shape)
        scatter_indices = flat_indices.take(self._embeddings.take(inputs), axis=0)
        np.add.at(
            grads.tokens.reshape(-1),
            scatter_indices.reshape(-1),
            d_embedded.reshape(-1),
        )

    def _views(self, flat: np.ndarray) -> Weights:
        spans = pairwise(accumulate(map(math.prod, self._shapes), initial=0))
        return Weights(
            *[
                flat[slice(*span)].reshape(shape)
                for span, shape in zip(spans, self._shapes, strict=True)
            ]
        )


def assign_slots(vocab: Sequence[bytes], counts: np.ndarray, slots: int) -> np.ndarray:
    """Assign tokens to ``slots`` non-empty slots, balanced by ``counts``, which must be positive.

    A token whose count exceeds an even share gets a dedicated slot. The rest are sorted lexicographically
    and split into ranges of roughly equal total count. Slot indices follow the same order.
    """
    by_count = np.argsort(-counts, kind="stable")
    even_shares = np.cumsum(counts[by_count][::-1])[::-1][: slots - 1] / np.arange(
        slots, 1, -1
    )
    frequent = by_count[: np.count_nonzero(counts[by_count[: slots - 1]] > even_shares)]

    lexical_order = np.array(sorted(range(len(counts)), key=vocab.__getitem__))
    rare = np.flatnonzero(~np.isin(lexical_order, frequent))
    cumulative_counts = np.cumsum(counts[lexical_order[rare]])
    shared_slots = np.arange(slots - len(frequent))
    even_splits = np.searchsorted(
        cumulative_counts,
        cumulative_counts[-1] * shared_slots / len(shared_slots),
        "right",
    )
    # Keep split points strictly increasing, since rounding could produce duplicates.
    splits = shared_slots + np.maximum.accumulate(even_splits - shared_slots).clip(
        0, len(rare) - len(shared_slots)
    )
    slot_starts = np.arange(len(counts))
    slot_starts[rare] = np.repeat(rare[splits], np.diff(splits, append=len(rare)))
    return np.unique(slot_starts, return_inverse=True)[1][np.argsort(lexical_order)]


def _exp(scores: np.ndarray) -> np.ndarray:
    """Approximate exp in place with Schraudolph's method, which is linear between powers of two.

    It is four times as fast as exp and accurate to within 6%. A softmax built on it is still exactly normalized.
    """
    scores.clip(-_SCORE_LIMIT * _SCORE_UNIT, _SCORE_LIMIT * _SCORE_UNIT, out=scores)
    scores += _EXPONENT_SHIFT
    bits = scores.view(np.uint32)
    bits <<= np.uint32(8)
    return scores


def _rows(values: np.ndarray) -> np.ndarray:
    return values.reshape(-1, values.shape[-1])


def _project(values: np.ndarray, projection: np.ndarray) -> np.ndarray:
    return (_rows(values) @ projection).reshape(values.shape)


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum along the last axis using a matrix product, which is much faster than ``sum`` for short rows."""
    return (_rows(values) @ np.ones(values.shape[-1], values.dtype)).reshape(
        values.shape[:-1]
    )


def _batch_transpose(matrices: np.ndarray) -> np.ndarray:
    return matrices.transpose(0, 2, 1)
