"""Batch word tokenization and caching, so that expensive work runs once per distinct word."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tierfold.llm.arrays import row_sums


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: the vocabulary, each token's vocabulary index and the token count per text."""

    vocabulary: pa.BinaryArray
    ids: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace: the space and the control characters from tab to carriage return."""
    token_lists = pc.ascii_split_whitespace(texts)
    words = token_lists.flatten().cast(pa.binary())
    counts = pc.list_value_length(token_lists).to_numpy()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    encoded = (
        words if is_nonempty.all() else words.filter(is_nonempty)
    ).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), row_sums(is_nonempty, counts)
    )


def to_bytes_list(column: pa.Array) -> list[bytes]:
    """Convert a string or binary column to a list of bytes via NumPy, which is several times faster than ``to_pylist``."""
    return column.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def hashes_of(column: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each value in a string or binary column."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_bytes_list(column)), np.uint64, len(column)
    )


class WordCache:
    """A per-word value cache that is cleared once its words and values exceed ``capacity`` bytes.

    Entries are stored in flat arrays with a sorted hash index, using a quarter of the memory of a ``dict``.
    """

    BATCH_WORDS = 4096

    def __init__(self, kind: pa.DataType, capacity: int = 2**25) -> None:
        self._kind, self._capacity = kind, capacity
        self._forget()

    def look_up(
        self, vocabulary: pa.BinaryArray, compute: Callable[[list[bytes]], pa.Array]
    ) -> pa.Array:
        """Return the value for each word, passing cache misses to ``compute`` in batches."""
        hashes = hashes_of(vocabulary)
        order = np.argsort(hashes)
        hashes = hashes[order]
        words = vocabulary.take(order)
        positions = np.searchsorted(self._hashes, hashes)
        slots = self._slots[positions]
        is_miss = (
            pc.not_equal(self._words.take(slots), words)
            .fill_null(True)
            .to_numpy(zero_copy_only=False)
        )

        misses = words.filter(is_miss)
        slots[is_miss] = len(self._words) + np.arange(len(misses))
        batches = (
            to_bytes_list(misses[start : start + self.BATCH_WORDS])
            for start in range(0, len(misses), self.BATCH_WORDS)
        )
        self._values = pa.concat_arrays([self._values, *map(compute, batches)])
        self._words = pa.concat_arrays([self._words, misses])
        self._hashes = np.insert(self._hashes, positions[is_miss], hashes[is_miss])
        self._slots = np.insert(self._slots, positions[is_miss], slots[is_miss])

        slots[order] = slots.copy()
        values = self._values.take(slots)
        if self._words.nbytes + self._values.nbytes > self._capacity:
            self._forget()
        return values

    def _forget(self) -> None:
        """Clear the cache, leaving a null sentinel at the maximum hash so that every search stays in bounds."""
        self._words, self._values = pa.nulls(1, pa.binary()), pa.nulls(1, self._kind)
        self._hashes, self._slots = np.array([2**64 - 1], np.uint64), np.zeros(
            1, np.int32
        )
