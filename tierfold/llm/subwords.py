"""Subword tokenization using a vocabulary file from the ``tokenizers`` library."""

import os
import re
import string
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tierfold.llm.arrays import binary_rows, flat_bytes, lengths_to_offsets
from tierfold.llm.words import WordCache, split_words

# Lowercase ASCII and Latin-1 letters. In UTF-8 the latter have lead byte 0xC3, and 0x20 is the case bit for both.
_LOWERCASE_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_PLAIN_WORD = re.compile(f"[{_LOWERCASE_LETTERS}]+")

# Per-word encoding is only used if it matches full-text encoding on these texts and the tokenizer's special tokens.
_PROBE_TEXTS = (
    "The cat, The Dog.\nIt's  3.14\tor 'A'... Élan vital\r\n",
    f" {_LOWERCASE_LETTERS} {_LOWERCASE_LETTERS.upper()} ",
    "x".join(string.punctuation),
)


class EncodedTexts(NamedTuple):
    """Flattened token ids for a batch of texts, and the token count of each text."""

    ids: np.ndarray
    counts: np.ndarray


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


@dataclass(frozen=True)
class SubwordEncoder:
    """Encodes full texts with the same output as ``Tokenizer.encode(text, add_special_tokens=False)``.

    If the tokenizer ignores whitespace and case, a word's token ids do not depend on context. Each process
    then encodes a word once and caches the result, which is several times faster.
    """

    definition: str

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Load the vocabulary on the driver so that executors do not need access to the file."""
        return cls(Path(path).read_text("utf-8"))

    def __getstate__(self) -> dict[str, str]:
        return {"definition": self.definition}

    @cached_property
    def size(self) -> int:
        """The vocabulary size, defined as the maximum token id plus one."""
        return max(self._tokenizer.get_vocab().values()) + 1

    @cached_property
    def id_type(self) -> np.dtype:
        """The smallest little-endian dtype (uint16 or uint32) that fits every token id."""
        return np.dtype("<u2" if self.size <= 2**16 else "<u4")

    def encode(self, texts: pa.Array) -> EncodedTexts:
        """Encode ``texts`` as token ids. The texts must be non-null, valid UTF-8."""
        return self._by_word(texts) if self._words_stand_alone else self._whole(texts)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(pa.binary())

    @cached_property
    def _spelling(self) -> dict[int, str]:
        """A translation table from each lowercase letter to its pre-tokenized form."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letters = "" if pre_tokenizer is None else _LOWERCASE_LETTERS
        return {
            ord(letter): pre_tokenizer.pre_tokenize_str(letter)[0][0]
            for letter in letters
        }

    @cached_property
    def _words_stand_alone(self) -> bool:
        probes = pa.array(
            [
                *_PROBE_TEXTS,
                *(
                    token.content
                    for token in self._tokenizer.get_added_tokens_decoder().values()
                ),
            ]
        )
        return all(map(np.array_equal, self._by_word(probes), self._whole(probes)))

    def _whole(self, texts: pa.Array) -> EncodedTexts:
        return self._flat(
            [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
        )

    def _by_word(self, texts: pa.Array) -> EncodedTexts:
        words = split_words(_normalise_texts(texts))
        encoded_words = self._memo.look_up(words.vocabulary, self._encode_words)
        data, offsets = flat_bytes(encoded_words.take(words.ids))
        return EncodedTexts(
            data.view(self.id_type),
            np.diff(offsets[lengths_to_offsets(words.counts)]) // self.id_type.itemsize,
        )

    def _encode_words(self, words: list[bytes]) -> pa.Array:
        """Encode each word. Lowercase Latin words are a single pre-token, so they are passed directly to the model."""
        tokenizer = self._tokenizer
        char_map = self._spelling
        tokenize = tokenizer.model.tokenize
        id_lists = [
            (
                [
                    token.id
                    for token in tokenize(
                        word if word.isascii() else word.translate(char_map)
                    )
                ]
                if _PLAIN_WORD.fullmatch(word)
                else tokenizer.encode(word, add_special_tokens=False).ids
            )
            for word in map(bytes.decode, words)
        ]
        ids, counts = self._flat(id_lists)
        return binary_rows(ids, lengths_to_offsets(counts))

    def _flat(self, id_lists: list[list[int]]) -> EncodedTexts:
        return EncodedTexts(
            np.fromiter(chain.from_iterable(id_lists), self.id_type),
            np.fromiter(map(len, id_lists), np.int64),
        )


def _normalise_texts(texts: pa.Array) -> pa.Array:
    """Lowercase Latin letters and insert a space between a letter and trailing punctuation.

    An uppercase letter is preserved if it may combine with the next character or its text may contain a special token.
    """
    data, offsets = flat_bytes(texts)
    is_accented = np.append(False, data == 0xC3)[:-1] & ((data | 0x20) != 0xB7)
    is_letter = is_accented | ((data | 0x20) - np.uint8(ord("a")) < 26)
    upper_positions = np.flatnonzero(
        is_letter[:-1]
        & (data[:-1] & 0x20 == 0)
        & (data[:-1] != 0x9F)
        & (data[1:] <= 0xC3)
    )
    special_token_rows = np.searchsorted(
        offsets, np.flatnonzero((data == ord("<")) | (data == ord("["))), "right"
    )
    lowercased = data.copy()
    lowercased[
        upper_positions[
            ~np.isin(
                np.searchsorted(offsets, upper_positions, "right"), special_token_rows
            )
        ]
    ] |= 0x20

    split_points = 1 + np.flatnonzero(
        is_letter[:-1] & (data[1:] - np.uint8(ord("!")) < 15) & (data[1:] != ord("'"))
    )
    return binary_rows(
        np.insert(lowercased, split_points, ord(" ")),
        offsets + np.searchsorted(split_points, offsets),
        pa.string(),
    )
