"""Sentence-level toxicity classifier: a support vector machine (SVM) with a subsequence string kernel.

The kernel of two sentences is the sum of their word kernels. A Nystroem approximation maps it to
explicit features, so a sentence's margin is a sum over its words and each distinct word is scored
once. A document's score is the maximum over its sentences.

Labels may apply to single sentences or to longer documents (multiple-instance learning). Every
sentence of a clean document is treated as clean. In a toxic document, the highest-scoring sentences
under the current model are treated as toxic, and they are reselected in each training round.
"""

import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial
from itertools import batched
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, xxhash64

from tierfold.frames import aggregate, with_columns
from tierfold.llm.arrays import (
    binary_rows,
    distinct,
    flat_bytes,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    row_indices,
)
from tierfold.llm.corpus import labelled_sample, valid_utf8_text
from tierfold.llm.string_kernel import Landmarks, extract_subsequence_features
from tierfold.llm.svm import PREDICTION_SCHEMA, Example, fit_hyperplane, predictions
from tierfold.llm.tasks import map_chunks, broadcast_model, with_computed_columns
from tierfold.llm.words import WordCache, to_bytes_list, split_words
from tierfold.workspace import materialise, materialise_with_metrics

# Longer sentences are split so that many small word weights cannot add up to a false positive.
MAX_SENTENCE_WORDS = 12

# Maximum number of sentences per document used in a training round.
NUM_EVIDENCE_WORDS = 4

# Words longer than this many bytes are still scored but are excluded from training.
MAX_WORD_LENGTH = 64

_NUM_HASH_BUCKETS = 2**20


def _build_byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_SPACES = _build_byte_mask(string.whitespace)
_STOPS = _build_byte_mask(".!?")
_ALLOWED_BYTES = (
    _build_byte_mask(string.ascii_lowercase) | _SPACES | (np.arange(256) >= 0x80)
)


class TokenizedSentences(NamedTuple):
    """The vocabulary, each sentence's distinct word ids, the id count per sentence and the sentence count per text."""

    vocabulary: pa.Array
    ids: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """Additive model: a sentence's margin is ``bias`` plus the sum of ``weigh`` over its distinct words."""

    weigh: Callable[[list[bytes]], np.ndarray]
    bias: float
    memo: WordCache = field(default_factory=partial(WordCache, pa.float32()))

    def classify(self, texts: pa.Array) -> pa.RecordBatch:
        """Return ``score`` and ``predicted`` for each text."""
        sentences = split_sentences(texts)
        weight_sums = row_sums(self._weights(sentences), sentences.lengths)
        return predictions(
            np.maximum.reduceat(weight_sums, lengths_to_offsets(sentences.counts)[:-1])
            + self.bias
        )

    def worst_sentences(self, texts: pa.Array) -> pa.RecordBatch:
        """Return ``row``, ``place`` (rank), ``margin`` and ``words`` for each text's top sentences, most toxic first."""
        sentences = split_sentences(texts)
        weights = self._weights(sentences)
        rows = row_indices(sentences.counts)
        ranks = concat_ranges(0, sentences.counts)
        margins = row_sums(weights, sentences.lengths) + self.bias
        top_indices = np.lexsort((-margins, rows))[ranks < NUM_EVIDENCE_WORDS]
        lengths = sentences.lengths[top_indices]
        positions = concat_ranges(
            lengths_to_offsets(sentences.lengths)[top_indices], lengths
        )
        positions = positions[np.lexsort((-weights[positions], row_indices(lengths)))]
        words = pa.ListArray.from_arrays(
            lengths_to_offsets(lengths),
            sentences.vocabulary.take(sentences.ids[positions]),
        )
        return pa.record_batch(
            {
                "row": rows[top_indices],
                "place": ranks[ranks < NUM_EVIDENCE_WORDS],
                "margin": margins[top_indices],
                "words": words,
            }
        )

    def _weights(self, sentences: TokenizedSentences) -> np.ndarray:
        weights = self.memo.look_up(
            sentences.vocabulary,
            lambda words: pa.array(self.weigh(words), pa.float32()),
        )
        return weights.to_numpy()[sentences.ids]


def split_sentences(texts: pa.Array) -> TokenizedSentences:
    """Split texts at newlines and sentence-ending punctuation. Each text yields at least one sentence, possibly empty.

    Words are lower-cased, ASCII punctuation and digits are stripped, and spaced-out letters are
    joined. This normalises obfuscations such as ``I.d.1i*ot`` and ``i d i o t``.
    """
    data, offsets = flat_bytes(
        pc.binary_join_element_wise(
            "  ", pc.utf8_lower(texts).cast(pa.string()), "  ", ""
        )
    )
    sentence_ends = np.flatnonzero(
        (data[:-1] == ord("\n")) | (_STOPS[data[:-1]] & _SPACES[data[1:]])
    )
    bounds = distinct(np.concatenate([offsets, sentence_ends]))
    keep_mask = _ALLOWED_BYTES[data] & ~_find_letter_spacing(data)
    words = split_words(
        binary_rows(
            data[keep_mask],
            lengths_to_offsets(row_sums(keep_mask, np.diff(bounds))),
            pa.string(),
        )
    )

    split_offsets = lengths_to_offsets(
        np.maximum(1, -(-words.counts // MAX_SENTENCE_WORDS))
    )
    sentence_ids = (
        np.repeat(split_offsets[:-1], words.counts)
        + concat_ranges(0, words.counts) // MAX_SENTENCE_WORDS
    )
    packed_ids = distinct(sentence_ids << 32 | words.ids)
    lengths = np.bincount(packed_ids >> 32, minlength=split_offsets[-1])
    return TokenizedSentences(
        words.vocabulary,
        packed_ids & 0xFFFFFFFF,
        lengths,
        np.diff(split_offsets[np.searchsorted(bounds, offsets)]),
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 12_000,
    sentences: int = 2_000,
    landmarks: int = 512,
    rounds: int = 3,
    cost: float = 3.0,
) -> ToxicityModel:
    """Train on a sample of up to ``sample_rows`` documents listed in ``labels`` (``doc_id``, ``label``).

    In each of the ``rounds``, Spark finds the highest-scoring sentences of every sampled document. The
    SVM is then fitted on the driver, using up to ``sentences`` toxic sentences and up to that many clean
    ones from each round so far. Null labels are ignored, and conflicting labels resolve to the maximum.
    If only one class remains, the model always predicts it; if none remains, it predicts 0.
    """
    sample_df = labelled_sample(docs, labels, sample_rows).withColumn(
        "text", valid_utf8_text()
    )
    model, clean = _fit_initial_model(sample_df), []
    for _ in range(rounds):
        new_clean, toxic = _select_training_sentences(sample_df, model, sentences)
        clean = new_clean + clean
        model = fit_sentence_classifier(toxic, clean, landmarks, cost)
    return model


def fit_sentence_classifier(
    toxic: list[list[bytes]], clean: list[list[bytes]], landmarks: int, cost: float
) -> ToxicityModel:
    """Fit the SVM on sentences that list their highest-scoring word first.

    The most frequent first words become the landmarks. For robustness to obfuscation, each toxic sentence
    is augmented with a copy that has a random letter inserted into its first word. Empty sentences are
    added as clean examples so that the bias alone cannot make a sentence toxic.
    """
    toxic_words = [
        word
        for word, _ in Counter(words[0] for words in toxic if words).most_common(
            landmarks // 2
        )
    ]
    clean_words = [
        word
        for word, _ in Counter(words[0] for words in clean if words).most_common(
            landmarks
        )
    ]
    basis = Landmarks.of(list(dict.fromkeys(toxic_words + clean_words))[:landmarks])
    whitening = basis.whitening()
    rng = np.random.default_rng(0)

    toxic = toxic + [
        [_insert_random_letter(words[0], rng), *words[1:]] for words in toxic if words
    ]
    examples = []
    for batch in batched(toxic + clean + [[]] * (len(clean) // 4), 256):
        kernel = basis.kernel([word for words in batch for word in words])
        kernel_sums = [
            rows.sum(axis=0)
            for rows in np.split(
                kernel, lengths_to_offsets([len(words) for words in batch])[1:-1]
            )
        ]
        examples += [
            Example(slice(None), features)
            for features in np.array(kernel_sums) @ whitening
        ]
    hyperplane = fit_hyperplane(
        examples, np.arange(len(examples)) < len(toxic), whitening.shape[1], cost
    )
    return ToxicityModel(
        partial(
            _kernel_expansion, basis, whitening @ hyperplane.weights.astype(np.float32)
        ),
        hyperplane.bias,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher is more toxic) and ``predicted`` (1 if ``score >= 0.5``) to ``docs``.

    Requires no shuffle, and scores every sentence regardless of text length. Null and blank texts get
    the score of an empty sentence. All rows are scored, including duplicates and rows with a null id.
    Existing columns are preserved unless they share an output column's name. Empty input gives empty output.
    """
    return with_computed_columns(
        docs, valid_utf8_text(), model.classify, PREDICTION_SCHEMA
    )


def _kernel_expansion(
    basis: Landmarks, coefficients: np.ndarray, words: list[bytes]
) -> np.ndarray:
    return basis.kernel(words) @ coefficients


def _find_letter_spacing(data: np.ndarray) -> np.ndarray:
    """Return a mask of the separators within runs of four or more single ASCII letters."""
    is_letter = data - np.uint8(ord("a")) < 26
    in_word = is_letter | (data >= 0x80)
    single_letters = 1 + np.flatnonzero(is_letter[1:-1] & ~in_word[:-2] & ~in_word[2:])
    run_starts = single_letters[:-3][single_letters[3:] - single_letters[:-3] == 6]
    is_separator = np.zeros(len(data), bool)
    is_separator[run_starts[:, None] + [1, 3, 5]] = True
    return is_separator


def _insert_random_letter(word: bytes, rng: np.random.Generator) -> bytes:
    letters = word.decode()
    position = rng.integers(1, max(2, len(letters)))
    return (
        letters[:position]
        + rng.choice(list(string.ascii_lowercase))
        + letters[position:]
    ).encode()


def _fit_initial_model(sample_df: DataFrame) -> ToxicityModel:
    """Fit a rough initial model that scores a word by how overrepresented its subsequences are in toxic texts."""

    def count_doc_frequencies(chunk: pa.RecordBatch) -> pa.RecordBatch:
        sentences = split_sentences(chunk["text"])
        doc_word_pairs = distinct(
            np.repeat(row_indices(sentences.counts), sentences.lengths) << 32
            | sentences.ids
        )
        word_ids = doc_word_pairs & 0xFFFFFFFF
        vocab_size = len(sentences.vocabulary)
        toxic_counts = np.bincount(
            word_ids, chunk["label"].to_numpy()[doc_word_pairs >> 32], vocab_size
        ).astype(np.int64)
        return pa.record_batch(
            {
                "text": sentences.vocabulary,
                "texts": np.bincount(word_ids, None, vocab_size),
                "toxic": toxic_counts,
            }
        )

    def sum_by_hash_bucket(words: pa.RecordBatch) -> pa.RecordBatch:
        rows, codes, weights = extract_subsequence_features(
            to_bytes_list(words["text"])
        )
        sums = (
            np.bincount(
                codes % _NUM_HASH_BUCKETS, weights * words[name].to_numpy()[rows]
            )
            for name in ("texts", "toxic")
        )
        counts, toxic_counts = (values.astype(np.float64) for values in sums)
        return pa.record_batch(
            {
                "bin": np.flatnonzero(counts),
                "texts": counts[counts > 0],
                "toxic": toxic_counts[counts > 0],
            }
        )

    agg_exprs = {"texts": "sum(texts)", "toxic": "sum(toxic)"}
    words_df = aggregate(
        map_chunks(
            sample_df, count_doc_frequencies, "text binary, texts long, toxic long"
        ),
        ["text"],
        **agg_exprs,
    )
    buckets_df = aggregate(
        map_chunks(
            words_df, sum_by_hash_bucket, "bin long, texts double, toxic double", 2**20
        ),
        ["bin"],
        **agg_exprs,
    )
    buckets, counts, toxic_counts = (
        column.to_numpy() for column in buckets_df.toArrow().columns
    )
    expected = counts * toxic_counts.sum() / max(counts.sum(), 1)
    bucket_scores = np.zeros(_NUM_HASH_BUCKETS, np.float32)
    bucket_scores[buckets] = np.maximum(np.log((toxic_counts + 1) / (expected + 1)), 0)
    return ToxicityModel(partial(_score_words, bucket_scores), 0.0)


def _score_words(suspicion: np.ndarray, words: list[bytes]) -> np.ndarray:
    """Return each word's mean subsequence score to the fourth power, so one toxic word outweighs many borderline ones."""
    rows, codes, weights = extract_subsequence_features(words)
    return (
        np.bincount(rows, weights**2 * suspicion[codes % _NUM_HASH_BUCKETS], len(words))
        ** 4
    )


def _select_training_sentences(
    sample_df: DataFrame, model: ToxicityModel, max_sentences: int
) -> tuple[list[list[bytes]], ...]:
    """Return clean and likely toxic training sentences, up to ``max_sentences`` distinct ones of each.

    Half the clean sentences are hard negatives (the highest-scoring) and half are sampled at random. The toxic
    sentences are each toxic document's top sentence, plus any that outscore nearly all clean documents and
    10% of the toxic ones. A sentence that also appears in a clean document is never selected as toxic.
    """
    model_broadcast = broadcast_model(sample_df.sparkSession, model)

    def extract_top_sentences(chunk: pa.RecordBatch) -> pa.RecordBatch:
        top = model_broadcast.value.worst_sentences(chunk["text"])
        doc_labels = chunk.select(["doc_id", "label"]).take(top["row"])
        return pa.record_batch(
            [*doc_labels.columns, *top.columns],
            names=[*doc_labels.column_names, *top.column_names],
        )

    schema = "doc_id long, label int, row long, place long, margin double, words array<binary>"
    candidates_df = map_chunks(sample_df, extract_top_sentences, schema)
    candidates_df = materialise(
        with_columns(
            candidates_df,
            words=f"filter(words, word -> length(word) <= {MAX_WORD_LENGTH})",
        )
    )

    # A sentence shared by thousands of documents should weigh more than a rare one without dominating the sample.
    agg_exprs = {
        "place": "min(place)",
        "margin": "max(margin)",
        "clean_texts": "count(*)",
    }
    clean_df = aggregate(candidates_df.filter("label = 0"), ["words"], **agg_exprs)
    toxic_only_df = candidates_df.filter("label = 1").join(
        clean_df, "words", "left_anti"
    )
    toxic_df = toxic_only_df.selectExpr(
        "words", "rank() OVER (PARTITION BY doc_id ORDER BY place) - 1", "margin", "0L"
    )
    sentences_df, metrics = materialise_with_metrics(
        clean_df.union(toxic_df),
        bar="""coalesce(greatest(
            percentile(IF(place = 0 AND clean_texts > 0, margin, NULL), 0.99),
            percentile(IF(place = 0 AND clean_texts = 0, margin, NULL), 0.1)), 0)""",
    )
    clean_df = sentences_df.filter("clean_texts > 0")
    positives_df = sentences_df.filter(
        f"clean_texts = 0 AND (place = 0 OR margin > {metrics['bar']}D)"
    ).dropDuplicates(["words"])

    def collect_sentences(
        df: DataFrame, limit: int, *sort_cols: Column
    ) -> list[list[bytes]]:
        rows = df.orderBy(*sort_cols, xxhash64("words")).limit(limit).collect()
        return [
            [*map(bytes, row.words)]
            for row in rows
            for _ in range(isqrt(row.clean_texts) or 1)
        ]

    return collect_sentences(
        clean_df, max_sentences // 2, desc("margin")
    ) + collect_sentences(clean_df, max_sentences // 2), collect_sentences(
        positives_df, max_sentences
    )
