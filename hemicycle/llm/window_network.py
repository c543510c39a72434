"""A small neural network that predicts a masked token from its left and right context.

The context embeddings feed one tanh layer. The output is a two-level softmax (Goodman 2001):
tokens are arranged in a square grid, and the network predicts first the row and then the column.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from hemicycle.llm.tasks import sizes_to_offsets

# Adam's decay rates (beta1, beta2) and the epsilon that prevents division by zero.
_MOMENTUM = 0.9
_SCALE_DECAY = 0.99
_EPSILON = 1e-7
# Logits are clipped to this bound so that their exponentials and row sums fit in float32.
_MAX_LOGIT = 50.0
_TILE_SIZE = 1024

Groups = list[tuple[int, slice]]


@dataclass(frozen=True)
class WindowNetwork:
    """The network architecture. Parameters are one flat vector so that they can be averaged."""

    side: int = 64
    radius: int = 2
    embedding: int = 12
    hidden: int = 24

    @property
    def tokens(self) -> int:
        """The vocabulary size, which is also the padding id for positions outside the text."""
        return self.side**2

    def initial(self, counts: np.ndarray, seed: int) -> np.ndarray:
        """Initialize parameters to predict the unigram distribution of `counts` in any context."""
        parameters = np.zeros(sum(map(math.prod, self._shapes())), np.float32)
        embeddings, weights, _, row_weights, col_weights = self._split(parameters)
        rng = np.random.default_rng(seed)
        embeddings[:] = rng.normal(0, 0.3, embeddings.shape)
        weights[:] = rng.normal(0, len(weights) ** -0.5, weights.shape)
        grid = counts.reshape(self.side, self.side) + 0.1
        row_weights[0, -1] = np.log(grid.sum(1) / grid.sum())
        col_weights[:, -1] = np.log(grid / grid.sum(1, keepdims=True))
        return parameters

    def log_probabilities(
        self, parameters: np.ndarray, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log-probability of each target, given its row of `contexts`."""
        embeddings, weights, bias, *output_weights = self._split(parameters)
        log_probs = np.empty(len(targets))
        for tile in _split_into_tiles(targets):
            inputs = embeddings.take(contexts.take(tile, 0), 0).reshape(len(tile), -1)
            state = _append_bias_column(_compute_hidden_layer(inputs, weights, bias))
            exp_logits = np.empty((len(tile), self.side), state.dtype)
            probs = np.ones(len(tile))
            for matrices, (groups, label_indices) in zip(
                output_weights, self._levels(targets[tile])
            ):
                probs /= _fill_unnormalized_probs(exp_logits, state, matrices, groups)
                probs *= exp_logits.take(label_indices)
            log_probs[tile] = np.log(probs)
        return log_probs

    def gradient(
        self, parameters: np.ndarray, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the targets' mean negative log-likelihood."""
        gradient = np.zeros_like(parameters)
        tiles = _split_into_tiles(targets)
        d_inputs = []
        embeddings, weights, bias, *output_weights = self._split(parameters)
        d_embeddings, d_weights, d_bias, *d_output_weights = self._split(gradient)
        for tile in tiles:
            inputs = embeddings.take(contexts.take(tile, 0), 0).reshape(len(tile), -1)
            hidden = _compute_hidden_layer(inputs, weights, bias)
            state = _append_bias_column(hidden)
            d_logits = np.empty((len(tile), self.side), hidden.dtype)
            d_hidden = np.zeros_like(hidden)
            d_level = np.empty_like(hidden)
            levels = zip(output_weights, d_output_weights, self._levels(targets[tile]))
            for matrices, d_matrices, (groups, label_indices) in levels:
                row_sums = _fill_unnormalized_probs(d_logits, state, matrices, groups)
                d_logits.ravel()[label_indices] -= row_sums
                # Scale `state` and `d_level` instead of `d_logits`, as they have fewer columns.
                scale = (1 / len(targets) / row_sums)[:, None]
                scaled_state = state * scale
                for index, group_slice in groups:
                    d_matrices[index] += (
                        scaled_state[group_slice].T @ d_logits[group_slice]
                    )
                    np.matmul(
                        d_logits[group_slice],
                        matrices[index, :-1].T,
                        out=d_level[group_slice],
                    )
                d_level *= scale
                d_hidden += d_level
            hidden *= hidden
            d_hidden *= np.subtract(1, hidden, out=hidden)
            d_weights += inputs.T @ d_hidden
            d_bias += np.ones(len(tile), hidden.dtype) @ d_hidden
            d_inputs.append(
                (weights @ d_hidden.T).reshape(-1, self.embedding, len(tile))
            )

        context_ids = contexts.take(np.concatenate(tiles), 0).T.ravel().astype(np.intp)
        for dim in range(self.embedding):
            dim_grads = np.concatenate(
                [d_tile[:, dim] for d_tile in d_inputs], 1, dtype=np.float64
            )
            d_embeddings[:, dim] = np.bincount(
                context_ids, dim_grads.ravel(), len(d_embeddings)
            )
        return gradient

    def train(
        self,
        parameters: np.ndarray,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        lr: float,
    ) -> tuple[np.ndarray, int]:
        """Run one Adam step per batch; return the new parameters and the number of targets seen."""
        parameters, num_targets = parameters.copy(), 0
        first_moment = np.zeros_like(parameters)
        second_moment = np.zeros_like(parameters)
        bias_correction1 = bias_correction2 = 0.0
        for contexts, targets in batches:
            buffer = self.gradient(parameters, contexts, targets)
            # The tiny offset keeps unused entries from decaying into slow subnormal numbers.
            buffer += 1e-15
            first_moment *= _MOMENTUM
            first_moment += buffer
            second_moment *= _SCALE_DECAY
            second_moment += np.square(buffer, out=buffer)
            bias_correction1 = bias_correction1 * _MOMENTUM + 1
            bias_correction2 = bias_correction2 * _SCALE_DECAY + 1
            np.sqrt(second_moment, out=buffer)
            buffer += _EPSILON
            np.divide(first_moment, buffer, out=buffer)
            buffer *= lr * math.sqrt(bias_correction2) / bias_correction1
            parameters -= buffer
            num_targets += len(targets)
        return parameters, num_targets

    def _levels(self, targets: np.ndarray) -> list[tuple[Groups, np.ndarray]]:
        """Return each softmax level's matrix groups and flat label indices for sorted targets."""
        rows, cols = np.divmod(targets, self.side)
        bounds = np.searchsorted(rows, np.arange(self.side + 1)).tolist()
        row_groups = [
            (row, slice(a, b)) for row, (a, b) in enumerate(pairwise(bounds)) if a < b
        ]
        offsets = np.arange(len(targets)) * self.side
        return [([(0, slice(None))], offsets + rows), (row_groups, offsets + cols)]

    def _shapes(self) -> list[tuple[int, ...]]:
        return [
            (self.tokens + 1, self.embedding),
            (2 * self.radius * self.embedding, self.hidden),
            (self.hidden,),
            (1, self.hidden + 1, self.side),
            (self.side, self.hidden + 1, self.side),
        ]

    def _split(self, parameters: np.ndarray) -> list[np.ndarray]:
        shapes = self._shapes()
        parts = np.split(
            parameters, sizes_to_offsets(list(map(math.prod, shapes)))[1:-1]
        )
        return [part.reshape(shape) for part, shape in zip(parts, shapes)]


def _split_into_tiles(targets: np.ndarray) -> list[np.ndarray]:
    """Return the indices that sort `targets`, in tiles whose arrays fit in a core's CPU cache."""
    order = np.argsort(targets, kind="stable")
    return [
        order[start : start + _TILE_SIZE] for start in range(0, len(order), _TILE_SIZE)
    ]


def _compute_hidden_layer(
    inputs: np.ndarray, weights: np.ndarray, bias: np.ndarray
) -> np.ndarray:
    pre_activation = inputs @ weights
    pre_activation += bias
    return np.tanh(pre_activation, out=pre_activation)


def _append_bias_column(hidden: np.ndarray) -> np.ndarray:
    """Append a column of ones so that the last row of each output matrix acts as its bias."""
    state = np.empty((len(hidden), hidden.shape[1] + 1), hidden.dtype)
    state[:, :-1], state[:, -1] = hidden, 1
    return state


def _fill_unnormalized_probs(
    out: np.ndarray, state: np.ndarray, matrices: np.ndarray, groups: Groups
) -> np.ndarray:
    """Write one softmax level's unnormalized probabilities to `out` and return the row sums."""
    for index, group_slice in groups:
        np.matmul(state[group_slice], matrices[index], out=out[group_slice])
    np.exp(out.clip(-_MAX_LOGIT, _MAX_LOGIT, out=out), out=out)
    return out @ np.ones(out.shape[1], out.dtype)
