"""Linear support vector machine with hinge loss, trained by dual coordinate descent (Hsieh et al., 2008)."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PREDICTION_SCHEMA = "score double, predicted int"

# Slope of the sigmoid that maps margins to scores. Margins of -1 and 1 score about 0.05 and 0.95.
SCORE_SLOPE = 3.0


class Example(NamedTuple):
    """A feature vector stored as non-zero ``values`` and their ``columns`` (a slice for dense vectors)."""

    columns: np.ndarray | slice
    values: np.ndarray


class Hyperplane(NamedTuple):
    """A linear decision boundary. The margin of a vector ``x`` is ``weights @ x + bias``."""

    weights: np.ndarray
    bias: float


def fit_hyperplane(
    examples: Sequence[Example],
    labels: np.ndarray,
    n_features: int,
    cost: float,
    epochs: int = 100,
    tolerance: float = 0.05,
) -> Hyperplane:
    """Minimise half the squared L2 norm (including the bias) plus ``cost`` times the hinge loss on 0/1 ``labels``.

    Each step solves exactly for one example's dual variable. Examples that stay at a bound leave the
    active set and are rechecked only every tenth epoch and before declaring convergence. With fewer than
    two classes, returns a constant model that predicts the only class, or 0 if there are no examples.
    """
    weights, bias = np.zeros(n_features), 0.0
    if len(set(labels.tolist())) < 2:
        return Hyperplane(weights, 1.0 if labels.any() else -1.0)
    signs = (2.0 * labels - 1).tolist()
    hessian_diag = [float(values @ values) + 1 for _, values in examples]
    alphas = [0.0] * len(examples)
    all_indices = range(len(examples))
    active_indices = all_indices
    rng = np.random.default_rng(0)
    for epoch in range(1, epochs + 1):
        updated_indices, max_gradient = [], 0.0
        for i in rng.permutation(active_indices).tolist():
            columns, values = examples[i]
            gradient = signs[i] * (float(weights[columns] @ values) + bias) - 1
            step = (
                min(max(alphas[i] - gradient / hessian_diag[i], 0.0), cost) - alphas[i]
            )
            if step:
                alphas[i] += step
                weights[columns] += step * signs[i] * values
                bias += step * signs[i]
                updated_indices.append(i)
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient < tolerance and active_indices is all_indices:
            break
        active_indices = (
            all_indices
            if max_gradient < tolerance or epoch % 10 == 0
            else updated_indices
        )
    return Hyperplane(weights, bias)


def predictions(margins: np.ndarray) -> pa.RecordBatch:
    """Convert margins to ``PREDICTION_SCHEMA`` columns: a score in [0, 1] and a label that is 1 if score >= 0.5."""
    scores = 0.5 + 0.5 * np.tanh(SCORE_SLOPE * margins.astype(np.float64) / 2)
    return pa.record_batch(
        {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)}
    )
