"""A signature tree for set similarity self-joins within a single task.

Each leaf stores one set as a token bitmap. An internal node stores the bitwise OR of its children's
bitmaps and the range of their sizes, which bound the overlap between any two sets from a pair of
subtrees. Node pairs that cannot reach the threshold are pruned along with all their descendant pairs.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from tierfold.llm.arrays import row_indices

FANOUT = 4
MAX_BITMAP_WORDS = 512

# Number of node pairs whose bounds are evaluated per batch.
BATCH_PAIRS = 512


class Link(NamedTuple):
    """The labels of two similar sets (smaller label first) and the sizes of their intersection and union."""

    doc_id: int
    other_id: int
    n_common: int
    n_either: int


class Level(NamedTuple):
    """The nodes at one tree level. The children of node ``i`` start at index ``FANOUT * i`` in the level below.

    Both ``shared`` and ``hidden`` are maxima over the sets in a node's subtree. ``shared`` counts a set's
    tokens that also occur in other sets, and ``hidden`` counts those lost to collisions in its bitmap.
    """

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    shared: np.ndarray
    hidden: np.ndarray

    def parents(self) -> "Level":
        """Build the parent level."""
        child_offsets = np.arange(0, len(self.bitmaps), FANOUT)
        reducers = np.bitwise_or, np.minimum, np.maximum, np.maximum, np.maximum
        return Level(
            *(
                reducer.reduceat(values, child_offsets)
                for reducer, values in zip(reducers, self, strict=True)
            )
        )

    def may_link(
        self, left: np.ndarray, right: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Return whether each pair's Jaccard upper bound (max overlap / min union) reaches ``threshold``."""
        common_bits = np.bitwise_count(self.bitmaps[left] & self.bitmaps[right]).sum(
            axis=1, dtype=np.int64
        )
        overlap = np.minimum(
            common_bits + np.minimum(self.hidden[left], self.hidden[right]),
            np.minimum(self.shared[left], self.shared[right]),
        )
        union = (
            np.maximum(self.smallest[left], overlap)
            + np.maximum(self.smallest[right], overlap)
            - overlap
        )
        smaller_size = np.minimum(self.largest[left], self.largest[right])
        larger_size = np.maximum(self.smallest[left], self.smallest[right])
        return _meets_threshold(
            smaller_size, larger_size, threshold
        ) & _meets_threshold(overlap, union, threshold)


def build_tree(sets: Sequence[np.ndarray]) -> list[Level]:
    """Build the levels from leaves to root. Tokens unique to one set cannot overlap, so they are not assigned a bit."""
    sizes = np.array([len(tokens) for tokens in sets])
    _, token_ids, token_counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = (token_counts > 1)[token_ids]
    leaf_ids = row_indices(sizes)[is_shared]
    shared_ids = (np.cumsum(token_counts > 1) - 1)[token_ids[is_shared]]
    n_words = min(np.count_nonzero(token_counts > 1) // 64 + 1, MAX_BITMAP_WORDS)
    bitmaps = np.zeros(len(sets) * n_words, np.uint64)
    np.bitwise_or.at(
        bitmaps,
        leaf_ids * n_words + shared_ids // 64 % n_words,
        np.uint64(1) << (shared_ids % 64).astype(np.uint64),
    )
    bitmaps = bitmaps.reshape(-1, n_words)
    n_shared = np.bincount(leaf_ids, minlength=len(sets))
    levels = [
        Level(
            bitmaps,
            sizes,
            sizes,
            n_shared,
            n_shared - np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64),
        )
    ]
    while len(levels[-1].bitmaps) > 1:
        levels.append(levels[-1].parents())
    return levels


def find_links(
    sets: Sequence[np.ndarray], labels: np.ndarray, threshold: Fraction, spanning: bool
) -> Iterator[Link]:
    """Yield links between similar sets with different labels. Each set is an ascending array of distinct tokens.

    With ``spanning``, each link merges two connected components, so only a spanning forest is returned.
    A group of near-duplicates then needs about one exact comparison per member.
    """
    order = np.lexsort(([len(tokens) for tokens in sets], -_group_sizes(labels)))
    sets, labels = [sets[i] for i in order], labels[order]
    components = labels.copy()
    for left, right in _candidate_pairs(build_tree(sets), components, threshold):
        overlap = _overlap(sets[left], sets[right])
        union = len(sets[left]) + len(sets[right]) - overlap
        if _meets_threshold(overlap, union, threshold):
            yield Link(*sorted(labels[[left, right]].tolist()), overlap, union)
            if spanning:
                components[components == components[right]] = components[left]


def _candidate_pairs(
    levels: Sequence[Level], components: np.ndarray, threshold: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield unpruned leaf pairs by dual-tree traversal, skipping any merged in ``components`` by the time they are visited."""
    stack = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        height, left, right = stack.pop()
        leaf_offsets = np.arange(0, len(components), FANOUT**height)
        min_label = np.minimum.reduceat(components, leaf_offsets)
        max_label = np.maximum.reduceat(components, leaf_offsets)
        spans_components = np.minimum(min_label[left], min_label[right]) != np.maximum(
            max_label[left], max_label[right]
        )
        left, right = left[spans_components], right[spans_components]
        is_candidate = levels[height].may_link(left, right, threshold)
        left, right = left[is_candidate], right[is_candidate]
        if height:
            stack += [
                (height - 1, *pairs)
                for pairs in _child_pairs(left, right, len(levels[height - 1].bitmaps))
            ]
        else:
            leaf_pairs = zip(left.tolist(), right.tolist(), strict=True)
            yield from ((i, j) for i, j in leaf_pairs if components[i] != components[j])


def _group_sizes(labels: np.ndarray) -> np.ndarray:
    _, group_ids, sizes = np.unique(labels, return_inverse=True, return_counts=True)
    return sizes[group_ids]


def _child_pairs(
    left: np.ndarray, right: np.ndarray, n_nodes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand node pairs into batches of child pairs, emitting each unordered pair once."""
    left_child, right_child = np.divmod(np.arange(FANOUT**2), FANOUT)
    left, right = (FANOUT * left[:, None] + left_child).ravel(), (
        FANOUT * right[:, None] + right_child
    ).ravel()
    is_valid = (left <= right) & (right < n_nodes)
    left, right = left[is_valid], right[is_valid]
    return (
        (left[i : i + BATCH_PAIRS], right[i : i + BATCH_PAIRS])
        for i in range(0, len(left), BATCH_PAIRS)
    )


def _overlap(one: np.ndarray, other: np.ndarray) -> int:
    return len(np.intersect1d(one, other, assume_unique=True))


def _meets_threshold(
    numerator: np.ndarray | int, denominator: np.ndarray | int, threshold: Fraction
) -> np.ndarray | bool:
    return numerator * threshold.denominator >= denominator * threshold.numerator
