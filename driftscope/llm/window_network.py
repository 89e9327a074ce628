"""A small neural network that predicts a masked token (unit) from its left and right context.

The context embeddings are concatenated and passed through one hidden layer. The output is a two-level hierarchical
softmax (Goodman, 2001) that selects one of ``branching`` groups and then one of the group's ``branching`` tokens.
It is exactly normalized at the square root of a flat softmax's cost.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from driftscope.llm.batches import lengths_to_offsets

# Logits are clipped to this magnitude to keep exp() within the float32 range.
_MAX_LOGIT = np.float32(60)


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions. The context is ``reach`` tokens on each side; token ID ``n_units`` marks a text boundary."""

    reach: int = 2
    dimensions: int = 8
    hidden: int = 24
    branching: int = 24

    @property
    def n_units(self) -> int:
        return self.branching**2

    @property
    def layers(self) -> list[tuple[int, ...]]:
        """Shapes of the embedding, hidden, group softmax and within-group softmax weights.

        The last hidden unit is the bias.
        """
        return [
            (self.n_units + 1, self.dimensions),
            (2 * self.reach * self.dimensions, self.hidden),
            (self.hidden, self.branching),
            (self.branching, self.hidden, self.branching),
        ]

    def split(self, params: np.ndarray) -> list[np.ndarray]:
        """Split a flat parameter vector into one view per layer."""
        offsets = lengths_to_offsets([math.prod(shape) for shape in self.layers])
        return [
            params[start:end].reshape(shape)
            for shape, (start, end) in zip(self.layers, pairwise(offsets))
        ]


def initial_weights(
    shape: NetworkShape, token_counts: np.ndarray, seed: int
) -> np.ndarray:
    """Initialize weights that predict the smoothed unigram distribution regardless of context."""
    rng = np.random.default_rng(seed)
    weights = np.zeros(sum(map(math.prod, shape.layers)), np.float32)
    embeddings, w_hidden, w_coarse, w_fine = shape.split(weights)
    embeddings[:] = rng.normal(0, 0.3, embeddings.shape)
    w_hidden[:] = rng.normal(0, len(w_hidden) ** -0.5, w_hidden.shape)
    smoothed_counts = token_counts.reshape(shape.branching, shape.branching) + 1.0
    w_coarse[-1] = np.log(smoothed_counts.sum(axis=1) / smoothed_counts.sum())
    w_fine[:, -1] = np.log(smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True))
    return weights


def log_probabilities(
    shape: NetworkShape,
    weights: np.ndarray,
    tokens: np.ndarray,
    positions: np.ndarray,
    gradient: np.ndarray | None = None,
) -> np.ndarray:
    """Return the log probability of the token at each of ``positions``, given its context.

    If provided, ``gradient`` is filled in place with the gradient of the summed log probabilities.
    """
    embeddings, w_hidden, w_coarse, w_fine = shape.split(weights)
    sort_order = np.argsort(tokens[positions], kind="stable")
    positions = positions[sort_order]
    targets = np.stack(np.divmod(tokens[positions], shape.branching))
    group_slices = [
        slice(*bounds)
        for bounds in pairwise(
            np.searchsorted(targets[0], np.arange(shape.branching + 1)).tolist()
        )
    ]

    context_ids = np.stack(
        [
            tokens[positions + offset]
            for offset in range(-shape.reach, shape.reach + 1)
            if offset
        ],
        1,
        dtype=np.intp,
    )
    inputs = embeddings.take(context_ids, axis=0).reshape(len(positions), -1)
    activations = np.maximum(
        inputs @ w_hidden, np.zeros((len(positions), shape.hidden), weights.dtype)
    )
    activations[:, -1] = 1
    logits = np.empty((2, len(positions), shape.branching), weights.dtype)
    np.dot(activations, w_coarse, out=logits[0])
    for rows, w_group in zip(group_slices, w_fine):
        np.dot(activations[rows], w_group, out=logits[1, rows])
    if max(logits.max(), -logits.min()) > _MAX_LOGIT:
        np.clip(logits, -_MAX_LOGIT, _MAX_LOGIT, out=logits)

    target_indices = np.arange(targets.size) * shape.branching + targets.ravel()
    target_logits = logits.ravel()[target_indices]
    exp_logits = np.exp(logits, out=logits).reshape(-1, shape.branching)
    normalizers = exp_logits @ np.ones(shape.branching, weights.dtype)
    log_probs = np.empty(len(positions))
    log_probs[sort_order] = (
        (target_logits - np.log(normalizers)).reshape(2, -1).sum(axis=0)
    )

    if gradient is not None:
        exp_logits *= (-1 / normalizers)[:, None]
        exp_logits.ravel()[target_indices] += 1
        _backpropagate(
            shape,
            weights,
            gradient,
            context_ids,
            inputs,
            activations,
            group_slices,
            exp_logits.reshape(logits.shape),
        )
    return log_probs


def _backpropagate(
    shape: NetworkShape,
    weights: np.ndarray,
    gradient: np.ndarray,
    context_ids: np.ndarray,
    inputs: np.ndarray,
    activations: np.ndarray,
    group_slices: list[slice],
    grad_logits: np.ndarray,
) -> None:
    _, w_hidden, w_coarse, w_fine = shape.split(weights)
    grad_embeddings, grad_hidden, grad_coarse, grad_fine = shape.split(gradient)
    grad_activations = np.empty_like(activations)
    for rows, w_group, grad_group in zip(group_slices, w_fine, grad_fine):
        np.dot(activations[rows].T, grad_logits[1, rows], out=grad_group)
        np.dot(grad_logits[1, rows], w_group.T, out=grad_activations[rows])
    np.dot(activations.T, grad_logits[0], out=grad_coarse)
    grad_activations += grad_logits[0] @ w_coarse.T
    grad_activations *= activations > 0
    grad_activations[:, -1] = 0
    np.dot(inputs.T, grad_activations, out=grad_hidden)
    grad_inputs = (grad_activations @ w_hidden.T).reshape(-1, shape.dimensions)
    for dim in range(shape.dimensions):
        grad_embeddings[:, dim] = np.bincount(
            context_ids.ravel(), grad_inputs[:, dim], len(grad_embeddings)
        )
