"""Vocabulary clustering into few enough token classes for a small network to predict.

The network predicts only a token's class from its context, so contextual information about the token
within that class is lost. This loss is minimised when the tokens in a class have similar predecessors. The
predictive exchange algorithm of Uszkoreit and Brants (2008) finds such classes.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from tierfold.llm.attention import Network

# Number of reassignment passes over the vocabulary. Few tokens change class after this many.
SWEEPS = 4

# Additive smoothing for token counts, so that unseen ids have non-zero probability.
PSEUDO_COUNT = 0.1


@dataclass(frozen=True)
class TokenClasses:
    """The embedding row, class and within-class log10 probability of each token id.

    The first id past the end of the vocabulary marks both the start and the end of a text.
    """

    rows: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, bigram_counts: np.ndarray, network: Network
    ) -> Self:
        """Build classes from per-id ``counts``. ``bigram_counts[a, b]`` counts embedding row ``a`` following ``b``."""
        rows = embedding_rows(counts, network)
        smoothed_counts = counts + PSEUDO_COUNT
        classes = cluster_tokens(bigram_counts, network.classes)[rows]
        return cls(
            rows,
            classes.astype(np.int16),
            np.log10(smoothed_counts / np.bincount(classes, smoothed_counts)[classes]),
        )

    @property
    def boundary(self) -> int:
        """The token id that marks the start and end of every text (BOS/EOS)."""
        return len(self.rows) - 1


def embedding_rows(counts: np.ndarray, network: Network) -> np.ndarray:
    """Map ids to embedding rows. The most frequent get dedicated rows; the rest share the last few round-robin."""
    ranks = np.argsort(np.argsort(-counts, kind="stable"))
    top_k = network.rows - network.classes
    return np.where(
        ranks < top_k, ranks, top_k + (ranks - top_k) % network.classes
    ).astype(np.min_scalar_type(network.rows))


def cluster_tokens(bigram_counts: np.ndarray, n_classes: int) -> np.ndarray:
    """Assign a class to each token, where ``bigram_counts[a, b]`` is how often ``a`` follows ``b``.

    Each token is greedily reassigned to the class that maximises the bigram likelihood under the model
    ``P(class | previous token) * P(token | class)``. A move never leaves a class empty.
    """
    assignments = np.arange(len(bigram_counts)) % n_classes
    transitions = np.stack(
        [
            bigram_counts[class_id::n_classes].sum(axis=0)
            for class_id in range(n_classes)
        ],
        axis=1,
    )
    class_counts = transitions.sum(axis=0)
    token_counts = bigram_counts.sum(axis=1)
    for token in np.tile(np.flatnonzero(token_counts), SWEEPS):
        count = token_counts[token]
        prev_tokens = np.flatnonzero(bigram_counts[token])
        if class_counts[assignments[token]] == count:
            continue
        prev_counts = bigram_counts[token, prev_tokens]
        transitions[prev_tokens, assignments[token]] -= prev_counts
        class_counts[assignments[token]] -= count
        assignments[token] = np.argmax(
            _n_log_n_delta(transitions[prev_tokens], prev_counts[:, None]).sum(axis=0)
            - _n_log_n_delta(class_counts, count)
        )
        transitions[prev_tokens, assignments[token]] += prev_counts
        class_counts[assignments[token]] += count
    return assignments


def _n_log_n_delta(counts: np.ndarray, increment: np.ndarray) -> np.ndarray:
    """Return the element-wise increase in ``n log n`` when a positive ``increment`` is added to ``counts``."""
    return (counts + increment) * np.log(counts + increment) - counts * np.log(
        np.maximum(counts, 1)
    )
