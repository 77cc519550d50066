"""A one-layer causal self-attention network in NumPy, with backpropagation and an optimiser.

The network takes a batch of windows of embedding indices and predicts the next token's class at the
last ``stride`` positions of each. Logits are base 2. The embeddings are used directly as keys, since
with a single head the key matrix can be absorbed into the query matrix.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise
from math import log, prod
from typing import NamedTuple

import numpy as np

# The float32 bit pattern of 1.0, and the increment to a bit pattern that doubles its value.
_ONE = np.float32(127 * 2**23)
_DOUBLING = np.float32(2**23)

# Within this limit, powers of two and their sums cannot overflow or underflow, so softmax needs no max subtraction.
_LOGIT_LIMIT = 60


def linear_exp2(pattern: np.ndarray) -> np.ndarray:
    """Approximate ``2 ** x`` from ``approx_exp2_bits(x)``, interpolating linearly between integer exponents.

    This method (Schraudolph, 1999) is many times faster than ``np.exp2``. The network is trained and
    normalised with the same function, so its probabilities still sum to 1.
    """
    return pattern.astype(np.int32).view(np.float32)


def approx_exp2_bits(x: np.ndarray | int) -> np.ndarray:
    """Return the approximate float32 bit pattern of ``2 ** x``. The map is affine, so it folds into the weights."""
    return _ONE + _DOUBLING * x


class Weights(NamedTuple):
    """Named views into a flat parameter vector."""

    embeddings: np.ndarray
    query: np.ndarray
    distance: np.ndarray
    value: np.ndarray
    output: np.ndarray
    prior: np.ndarray


class _Activations(NamedTuple):
    inputs: np.ndarray
    current: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    context: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray


@dataclass(frozen=True)
class Network:
    """The network architecture. Windows overlap by ``window - stride`` tokens, the minimum context of a token."""

    rows: int = 2048
    width: int = 16
    classes: int = 32
    window: int = 16
    stride: int = 12
    exp2: Callable[[np.ndarray], np.ndarray] = linear_exp2

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.window or not 0 < self.classes < self.rows:
            raise ValueError(
                "the stride must fit the window, and there must be more embedding rows than classes"
            )

    def initial(self, seed: int = 0) -> np.ndarray:
        """Return a parameter vector initialised with small random values."""
        size = sum(map(prod, self._shapes))
        return (
            np.random.default_rng(seed)
            .normal(0, self.width**-0.5, size)
            .astype(np.float32)
        )

    def probabilities(
        self, parameters: np.ndarray, windows: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the target class probability at each scored position. ``targets`` has shape ``(windows, stride)``."""
        exp_logits = self._forward(self._weights(parameters), windows).odds
        return (exp_logits.take(self._cells(targets)) / _row_sums(exp_logits)).reshape(
            targets.shape
        )

    def gradient(
        self, parameters: np.ndarray, windows: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the summed cross-entropy loss in bits, ignoring targets of -1."""
        weights = self._weights(parameters)
        flat_grads = np.zeros_like(parameters)
        grads = self._weights(flat_grads)
        activations = self._forward(weights, windows)
        batch_shape = (len(windows), self.stride, -1)
        loss_mask = (targets.ravel() >= 0).astype(parameters.dtype)

        d_logits = activations.odds
        d_logits *= (loss_mask / _row_sums(d_logits))[:, None]
        d_logits.ravel()[self._cells(targets)] -= loss_mask
        grads.output[:] = activations.hidden.T @ d_logits
        grads.prior[:] = _row_sums(d_logits.T)
        d_hidden = d_logits @ weights.output.T
        d_hidden *= activations.hidden > 0
        grads.value[:] = activations.context.T @ d_hidden

        d_context = d_hidden @ weights.value.T
        # Rescale because the scores, and therefore the queries, are in float32 bit-pattern units.
        d_context_scaled = d_context * (log(2) / float(_DOUBLING))
        d_scores = d_context_scaled.reshape(batch_shape) @ activations.inputs.mT
        d_scores -= _row_sums(d_context_scaled * activations.context).reshape(
            batch_shape
        )
        d_scores *= activations.attention
        d_position_bias = _row_sums(d_scores.reshape(len(windows), -1).T)
        grads.distance[:] = _DOUBLING * np.bincount(
            self._distances.clip(0).ravel(), d_position_bias, self.window
        )
        d_queries = np.zeros_like(weights.embeddings)
        _scatter_add_rows(
            d_queries, windows[:, -self.stride :], d_scores @ activations.inputs
        )
        grads.query[:] = self._query_scale * (weights.embeddings.T @ d_queries)
        grads.embeddings[:] = d_queries @ (self._query_scale * weights.query.T)

        d_inputs = activations.attention.mT @ d_context.reshape(batch_shape)
        d_inputs += d_scores.mT @ activations.queries
        d_inputs[:, -self.stride :] += d_hidden.reshape(batch_shape)
        _scatter_add_rows(grads.embeddings, windows, d_inputs)
        return flat_grads

    def _forward(self, weights: Weights, windows: np.ndarray) -> _Activations:
        inputs = weights.embeddings.take(windows, axis=0)
        residual = inputs[:, -self.stride :].reshape(-1, self.width)
        # A query depends only on its token, so it is computed per embedding row rather than per position.
        queries = (weights.embeddings @ (self._query_scale * weights.query)).take(
            windows[:, -self.stride :], axis=0
        )
        scores = queries @ inputs.mT
        scores += approx_exp2_bits(weights.distance)[self._distances]
        attention = self._powers(scores)
        attention *= (self._distances >= 0).astype(attention.dtype)
        attention *= 1 / _row_sums(attention.reshape(-1, self.window)).reshape(
            len(windows), -1, 1
        )
        context = (attention @ inputs).reshape(-1, self.width)

        hidden = context @ weights.value
        hidden += residual
        np.maximum(hidden, 0, out=hidden)
        logits = hidden @ (_DOUBLING * weights.output)
        # Add the bias over wider rows so that NumPy runs fewer, longer inner loops.
        logits.reshape(len(windows), -1)[:] += np.tile(
            approx_exp2_bits(weights.prior), self.stride
        )
        return _Activations(
            inputs, residual, queries, attention, context, hidden, self._powers(logits)
        )

    def _powers(self, patterns: np.ndarray) -> np.ndarray:
        return self.exp2(
            patterns.clip(
                approx_exp2_bits(-_LOGIT_LIMIT),
                approx_exp2_bits(_LOGIT_LIMIT),
                out=patterns,
            )
        )

    def _weights(self, flat: np.ndarray) -> Weights:
        spans = pairwise(accumulate(map(prod, self._shapes), initial=0))
        return Weights(
            *(
                flat[slice(*span)].reshape(shape)
                for span, shape in zip(spans, self._shapes, strict=True)
            )
        )

    def _cells(self, targets: np.ndarray) -> np.ndarray:
        """Return the index of each position's target in the flattened ``odds`` array."""
        return np.arange(0, targets.size * self.classes, self.classes) + np.maximum(
            targets.ravel(), 0
        )

    @cached_property
    def _query_scale(self) -> float:
        """The query scale factor. Small scores keep attention diffuse until the network learns to use the context."""
        return float(_DOUBLING) / self.width

    @cached_property
    def _shapes(self) -> list[tuple[int, ...]]:
        square = (self.width, self.width)
        return [
            (self.rows, self.width),
            square,
            (self.window,),
            square,
            (self.width, self.classes),
            (self.classes,),
        ]

    @cached_property
    def _distances(self) -> np.ndarray:
        """Relative positions (query minus key) within a window. The causal mask excludes negative values."""
        return np.arange(self.window - self.stride, self.window)[:, None] - np.arange(
            self.window
        )


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates its own copy of ``parameters``."""

    def __init__(self, parameters: np.ndarray) -> None:
        self.parameters, self.steps = parameters.copy(), 0
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        """Apply one parameter update using ``gradient``."""
        self.steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        bias_corrected_rate = (
            learning_rate * (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        )
        self.parameters -= (
            bias_corrected_rate * self._mean / (np.sqrt(self._square) + 1e-3)
        )


def _scatter_add_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Scatter-add rows using the 1-D fast path of ``np.add.at``. A complex view adds two columns at once."""
    packed_dtype = np.result_type(table, 1j) if table.shape[1] % 2 == 0 else table.dtype
    table = table.view(packed_dtype)
    values = values.view(packed_dtype)
    np.add.at(
        table.ravel(),
        np.arange(table.size).reshape(table.shape).take(rows, axis=0).ravel(),
        values.ravel(),
    )


def _row_sums(matrix: np.ndarray) -> np.ndarray:
    """Sum each row. For short rows, multiplying by a vector of ones is much faster than ``sum``."""
    return matrix @ np.ones(matrix.shape[1], matrix.dtype)
