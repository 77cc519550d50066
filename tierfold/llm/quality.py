"""Text quality classification with the naive Bayes SVM (NBSVM) of Wang and Manning (2012).

Each text is represented as a set of hashed n-grams. Features are scaled by their log-count ratio
between the two classes, and a linear hinge-loss model is fitted on the resulting vectors.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tierfold.frames import aggregate, with_columns
from tierfold.llm.arrays import (
    distinct,
    flat_bytes,
    lengths_to_offsets,
    row_sums,
    row_indices,
    run_lengths,
    run_starts,
    splitmix64,
)
from tierfold.llm.corpus import labelled_sample, valid_utf8_text
from tierfold.llm.svm import (
    PREDICTION_SCHEMA,
    Example,
    Hyperplane,
    fit_hyperplane,
    predictions,
)
from tierfold.llm.tasks import map_chunks, with_computed_columns
from tierfold.llm.words import hashes_of, split_words
from tierfold.workspace import materialise

FEATURE_BITS = 20

# Relative frequency thresholds: a shape n-gram emits one feature for each threshold it reaches in a text.
SHARES = (0, 1 / 32, 1 / 8, 1 / 4, 1 / 2)

_SMALL, _CAPITAL, _DIGIT, _SYMBOL = 1, 2, 4, 8
_BYTE_KINDS = np.zeros(256, np.uint64)
_BYTE_KINDS[:128] = _SYMBOL
_BYTE_KINDS[ord("a") : ord("z") + 1] = _SMALL
_BYTE_KINDS[ord("A") : ord("Z") + 1] = _CAPITAL
_BYTE_KINDS[ord("0") : ord("9") + 1] = _DIGIT


@dataclass(frozen=True)
class QualityModel:
    """Per-feature log-count ratios and the hyperplane fitted on the scaled features."""

    ratios: np.ndarray
    plane: Hyperplane

    def classify(self, texts: pa.Array) -> pa.RecordBatch:
        """Return the ``score`` and ``predicted`` label for each text."""
        features, counts = ngram_indicators(texts)
        values = _normalise_features(self.ratios, features, counts)
        return predictions(
            row_sums(self.plane.weights[features] * values, counts) + self.plane.bias
        )


def ngram_indicators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct features, and the feature count per text.

    Features are unigrams and bigrams of words and of word *shapes*, which generalise to unseen
    vocabularies. Shapes capture a word's character classes and whether it repeats the previous word
    or an earlier trigram.
    """
    words = split_words(texts)
    rows = row_indices(words.counts).astype(np.uint64)
    is_first_word = run_starts(rows)

    def lag(values: np.ndarray) -> np.ndarray:
        return np.where(is_first_word, np.uint64(0), np.roll(values, 1))

    def pack_keys(ngrams: np.ndarray) -> np.ndarray:
        return rows << FEATURE_BITS | ngrams >> (64 - FEATURE_BITS)

    unigrams = hashes_of(words.vocabulary)[words.ids]
    bigrams = splitmix64(lag(unigrams)) + unigrams
    repeat_flags = 2 * _duplicate_mask(splitmix64(lag(bigrams) + rows) + unigrams) + (
        unigrams == lag(unigrams)
    )
    shapes = splitmix64(_shapes(words.vocabulary) << 2 | 2**32)[words.ids]

    keys = [pack_keys(unigrams), pack_keys(bigrams)]
    for ngrams in (shapes, splitmix64(lag(shapes)) + shapes, splitmix64(repeat_flags)):
        sorted_keys = np.sort(pack_keys(ngrams))
        starts = run_starts(sorted_keys)
        unique_keys, feature_mask = sorted_keys[starts], np.uint64(2**FEATURE_BITS - 1)
        frequencies = run_lengths(starts) / words.counts[unique_keys >> FEATURE_BITS]
        salts = splitmix64(np.arange(len(SHARES))) & feature_mask
        keys += [
            unique_keys[frequencies >= threshold] ^ salt
            for threshold, salt in zip(SHARES, salts, strict=True)
        ]
    feature_rows, features = np.divmod(
        distinct(np.concatenate(keys)).view(np.int64), 2**FEATURE_BITS
    )
    return features, np.bincount(feature_rows, minlength=len(texts))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 20_000,
    sample_features: int = 6_000_000,
    cost: float = 10.0,
) -> QualityModel:
    """Train on a sample of at most ``sample_rows`` labelled texts. ``labels`` has ``doc_id`` and ``label``.

    Spark extracts and counts the sample's features. Coordinate descent is sequential, so it runs on
    the driver, on a subset with at most ``sample_features`` features in total. Null labels are
    ignored, and conflicting labels resolve to the maximum. If only one class remains the model always
    predicts it, and with no training data it predicts 0.
    """

    def extract_features(chunk: pa.RecordBatch) -> pa.RecordBatch:
        features, counts = ngram_indicators(chunk["text"])
        feature_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(counts), features.astype(np.int32)
        )
        return pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "label": chunk["label"],
                "features": feature_lists,
            }
        )

    sample = labelled_sample(docs, labels, sample_rows)
    doc_features = materialise(
        map_chunks(
            sample, extract_features, "doc_id long, label int, features array<int>"
        )
    )
    ratios = _log_count_ratios(doc_features)

    doc_sizes = doc_features.selectExpr(
        "xxhash64(doc_id) AS lot", "size(features) AS size"
    )
    within_budget = with_columns(
        doc_sizes, total="sum(size) OVER (ORDER BY lot)"
    ).filter(f"total <= {sample_features}")
    hash_cutoff = within_budget.selectExpr("string(max(lot))").first()[0] or "NULL"
    train_table = (
        doc_features.filter(f"xxhash64(doc_id) <= {hash_cutoff}")
        .toArrow()
        .sort_by("doc_id")
    )

    feature_lists = train_table["features"].combine_chunks()
    features = feature_lists.flatten().to_numpy()
    counts = feature_lists.value_lengths().to_numpy()
    values = _normalise_features(ratios, features, counts)
    offsets = lengths_to_offsets(counts)
    examples = [
        Example(features[start:stop], values[start:stop])
        for start, stop in pairwise(offsets)
    ]
    return QualityModel(
        ratios,
        fit_hyperplane(examples, train_table["label"].to_numpy(), len(ratios), cost),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a quality ``score`` from 0 to 1 (higher is better) and ``predicted``, which is 1 if the score is at least 0.5.

    Requires no shuffle and never truncates texts. Null and blank texts have no features, so their
    score depends only on the bias. Every row is scored, including duplicates and rows with a null id.
    Existing columns are preserved unless they share an output name. Empty input produces an empty result.
    """
    return with_computed_columns(
        docs, valid_utf8_text(), model.classify, PREDICTION_SCHEMA
    )


def _log_count_ratios(doc_features: DataFrame) -> np.ndarray:
    """Compute each feature's log ratio of relative document frequency in good versus bad texts; 0 if unseen."""
    exploded = doc_features.selectExpr(
        "label", "explode(array_append(features, -1)) AS feature"
    )
    count_table = aggregate(
        exploded, ["feature"], bad="count_if(label = 0)", good="count_if(label = 1)"
    ).toArrow()
    counts = np.zeros((2, 2**FEATURE_BITS + 1))
    counts[:, count_table["feature"].to_numpy()] = (
        count_table["bad"],
        count_table["good"],
    )
    # Sentinel feature -1 counts the documents per class. Smoothing in proportion to class size keeps rare features near 0.
    doc_counts = counts[:, -1:] + 1
    log_freq_bad, log_freq_good = np.log(
        counts[:, :-1] / doc_counts + 10 / doc_counts.sum()
    )
    return (log_freq_good - log_freq_bad).astype(np.float32)


def _normalise_features(
    ratios: np.ndarray, features: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Scale each text's feature ratios to an L2 norm just under 1, so long texts carry no extra weight."""
    values = ratios[features]
    return values / np.repeat(
        np.sqrt(row_sums(values**2, counts) + 1).astype(np.float32), counts
    )


def _shapes(vocabulary: pa.Array) -> np.ndarray:
    """Encode each word's ASCII character classes, plus its last character if that is a symbol."""
    data, offsets = flat_bytes(vocabulary)
    last_bytes = data[offsets[1:] - 1]
    trailing_symbols = np.where(
        _BYTE_KINDS[last_bytes] == _SYMBOL, last_bytes, 0
    ).astype(np.uint64)
    return trailing_symbols << 4 | np.bitwise_or.reduceat(
        _BYTE_KINDS[data], offsets[:-1]
    )


def _duplicate_mask(hashes: np.ndarray) -> np.ndarray:
    """Flag hashes that also occur earlier. Each hash's low bits are replaced by its index to avoid an argsort."""
    index_bits = len(hashes).bit_length()
    sorted_keys = np.sort(
        hashes >> index_bits << index_bits | np.arange(len(hashes), dtype=np.uint64)
    )
    is_duplicate = np.empty(len(hashes), bool)
    is_duplicate[sorted_keys & (2**index_bits - 1)] = ~run_starts(
        sorted_keys >> index_bits
    )
    return is_duplicate
