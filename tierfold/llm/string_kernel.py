"""The gap-weighted subsequence kernel of Lodhi et al. (2002) for words, and its Nystroem approximation.

Two words are similar if they share four-character subsequences. An occurrence's weight decays with
each skipped character, so ``idxiot`` is still close to ``idiot``.
"""

from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple, Self

import numpy as np

from tierfold.llm.arrays import concat_ranges, row_indices, run_starts, splitmix64

LENGTH = 4
DECAY = 0.7

# Word boundary markers. The start of a word best identifies its stem, so it gets the most weight.
OPENING, CLOSING = "^^^", "$"

# Occurrences that skip more characters are ignored, which keeps the cost linear in word length.
MAX_SKIPPED = 2

# Exponent applied to the normalised kernel so that the many weakly similar words in a sentence contribute little.
DEGREE = 2

_CODE_BITS, _SKIP_BITS = 40, 4


class SubsequenceFeatures(NamedTuple):
    """Sparse unit vectors in coordinate (COO) format: word row index, subsequence hash code and weight per entry."""

    rows: np.ndarray
    codes: np.ndarray
    weights: np.ndarray


def extract_subsequence_features(words: list[bytes]) -> SubsequenceFeatures:
    """Return the kernel feature vectors, ordered by row. Supports up to half a million UTF-8 words."""
    padded_words = [OPENING + word.decode() + CLOSING for word in words]
    char_hashes = splitmix64(
        np.frombuffer("".join(padded_words).encode("utf-32-le"), "<u4")
    )
    rows = row_indices(np.fromiter(map(len, padded_words), np.int64)).astype(np.uint64)
    keys = []
    for offsets in combinations(range(1, LENGTH + MAX_SKIPPED), LENGTH - 1):
        span = offsets[-1]
        codes = char_hashes[:-span]
        for offset in offsets:
            codes = (
                codes * np.uint64(0x9E3779B97F4A7C15)
                + char_hashes[offset : offset + len(codes)]
            )
        entries = rows[:-span] << _CODE_BITS | codes >> (64 - _CODE_BITS)
        keys.append(
            entries[rows[:-span] == rows[span:]] << _SKIP_BITS | span + 1 - LENGTH
        )
    keys = np.sort(np.concatenate(keys)).view(np.int64)
    entries = keys >> _SKIP_BITS
    starts = run_starts(entries)
    weights = np.bincount(
        np.cumsum(starts) - 1,
        (DECAY ** np.arange(MAX_SKIPPED + 1))[keys & (2**_SKIP_BITS - 1)],
    )
    rows = entries[starts] >> _CODE_BITS
    codes = entries[starts] & (2**_CODE_BITS - 1)
    return SubsequenceFeatures(
        rows,
        codes,
        (weights / np.sqrt(np.bincount(rows, weights**2))[rows]).astype(np.float32),
    )


@dataclass(frozen=True)
class Landmarks:
    """A small set of basis words for the kernel approximation, with an inverted index of their subsequences."""

    words: list[bytes]
    codes: np.ndarray
    bounds: np.ndarray
    postings: SubsequenceFeatures

    @classmethod
    def of(cls, words: list[bytes]) -> Self:
        """Build the inverted index for ``words``."""
        features = extract_subsequence_features(words)
        order = np.argsort(features.codes, kind="stable")
        postings = SubsequenceFeatures(*(column[order] for column in features))
        posting_starts = np.flatnonzero(run_starts(postings.codes))
        # Append a sentinel code, larger than all others and with no postings, so lookups need no bounds check.
        codes = np.append(postings.codes[posting_starts], 2**_CODE_BITS)
        bounds = np.append(posting_starts, [len(order)] * 2)
        return cls(words, codes, bounds, postings)

    def kernel(self, words: list[bytes]) -> np.ndarray:
        """Compute the kernel matrix between ``words`` and the landmarks."""
        rows, codes, weights = extract_subsequence_features(words)
        code_idx = np.searchsorted(self.codes, codes)
        matches = np.flatnonzero(self.codes[code_idx] == codes)
        posting_starts = self.bounds[code_idx[matches]]
        counts = self.bounds[code_idx[matches] + 1] - posting_starts
        feature_idx = np.repeat(matches, counts)
        posting_idx = concat_ranges(posting_starts, counts)
        flat_idx = rows[feature_idx] * len(self.words) + self.postings.rows[posting_idx]
        dot_products = np.bincount(
            flat_idx,
            weights[feature_idx] * self.postings.weights[posting_idx],
            len(words) * len(self.words),
        )
        return (
            dot_products.astype(np.float32).reshape(len(words), len(self.words))
            ** DEGREE
        )

    def whitening(self) -> np.ndarray:
        """Return the matrix that maps ``kernel`` rows to Nystroem features, whose dot products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.kernel(self.words).astype(np.float64)
        )
        above_tolerance = eigenvalues > 1e-5
        return (
            eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
        ).astype(np.float32)
