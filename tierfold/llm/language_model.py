"""Text scoring with a causal self-attention model over subword ids, trained on the corpus itself.

A full-vocabulary softmax would cost a thousand times more than the rest of this small network. Token
probabilities are therefore factored as in Goodman (2001): the network predicts the token's *class*
from the context, and corpus counts give the token's probability within that class.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import cycle, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tierfold.frames import aggregate
from tierfold.llm.arrays import (
    binary_rows,
    flat_bytes,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)
from tierfold.llm.attention import Adam, Network
from tierfold.llm.corpus import bounded_sample, valid_utf8_text
from tierfold.llm.subwords import EncodedTexts, SubwordEncoder
from tierfold.llm.tasks import (
    Batches,
    chunk_slices,
    map_batches,
    broadcast_model,
    with_computed_columns,
)
from tierfold.llm.token_classes import TokenClasses, embedding_rows

# Batch size in windows for scoring and the full training pass, and the learning rate for that pass.
BATCH_WINDOWS, PASS_RATE = 1024, 0.005

# Warm-up uses smaller batches and a higher learning rate, on a sample limited by text count and encoded bytes per text.
WARM_UP_WINDOWS, WARM_UP_RATE = 256, 0.03
WARM_UP_DOCUMENTS, WARM_UP_BYTES = 2_000, 8_192

DEFAULT_NETWORK = Network()


class ContextWindows(NamedTuple):
    """Input windows of embedding indices, their target classes (-1 for padding), and the window count per text."""

    inputs: np.ndarray
    targets: np.ndarray
    per_text: np.ndarray

    def batches(
        self, batch_size: int, rng: np.random.Generator | None = None
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield inputs and targets in batches of ``batch_size`` windows, shuffled if ``rng`` is given."""
        order = (
            rng.permutation(len(self.inputs)) if rng else np.arange(len(self.inputs))
        )
        for start in range(0, len(order), batch_size):
            indices = order[start : start + batch_size]
            yield self.inputs.take(indices, axis=0), self.targets.take(indices, axis=0)


@dataclass(frozen=True)
class AttentionModel:
    """An attention network and its parameters, for token ids of dtype ``id_type``."""

    network: Network
    tokens: TokenClasses
    id_type: np.dtype
    parameters: np.ndarray

    def windows(self, encoded: pa.Array) -> ContextWindows:
        """Build overlapping windows in which each token, including end-of-text, is a target exactly once."""
        ids, counts = _unpack_ids(encoded, self.id_type)
        window = self.network.window
        stride = self.network.stride
        windows_per_text = counts // stride + 1
        # Align each text to a row of ``stride`` tokens, left-padded with enough rows of boundary ids to fill a window.
        padding_rows = -(-(window - stride + 1) // stride)
        first_rows = lengths_to_offsets(windows_per_text + padding_rows) + padding_rows
        stream = np.full(first_rows[-1] * stride, self.tokens.boundary)
        stream[concat_ranges(first_rows[:-1] * stride, counts)] = ids
        target_rows = concat_ranges(first_rows[:-1], windows_per_text)
        embedding_indices = np.pad(
            self.tokens.rows.take(stream), (window - stride + 1, window)
        )
        targets = (
            self.tokens.classes.take(stream)
            .reshape(-1, stride)
            .take(target_rows, axis=0)
        )
        trailing_padding = stride - 1 - counts % stride
        targets.ravel()[
            concat_ranges(
                np.cumsum(windows_per_text) * stride - trailing_padding,
                trailing_padding,
            )
        ] = -1
        return ContextWindows(
            sliding_window_view(embedding_indices, window)[target_rows * stride],
            targets,
            windows_per_text,
        )

    def score(self, encoded: pa.Array) -> pa.RecordBatch:
        """Return the log10 probability of each text and the number of tokens scored."""
        windows, (ids, counts) = self.windows(encoded), _unpack_ids(
            encoded, self.id_type
        )
        batches = windows.batches(BATCH_WINDOWS)
        class_log_probs = [
            np.log10(self.network.probabilities(self.parameters, *batch))
            for batch in batches
        ]
        target_mask = windows.targets.ravel() >= 0
        lengths = windows.per_text * self.network.stride
        class_scores = row_sums(
            np.concatenate(class_log_probs, axis=None) * target_mask, lengths
        )
        token_log_probs = self.tokens.log_shares
        within_class_scores = (
            row_sums(token_log_probs.take(ids), counts)
            + token_log_probs[self.tokens.boundary]
        )
        return pa.record_batch(
            {
                "score": class_scores + within_class_scores,
                "n_subwords": row_sums(target_mask, lengths),
            }
        )


def with_subwords(docs: DataFrame, encoder: SubwordEncoder) -> DataFrame:
    """Add a binary ``subwords`` column with each text's token ids, untruncated. Null texts are treated as empty."""
    return with_computed_columns(
        docs, valid_utf8_text(), partial(_encode_batch, encoder), "subwords binary"
    )


def train_attention_model(
    encoded: DataFrame,
    encoder: SubwordEncoder,
    network: Network = DEFAULT_NETWORK,
    warm_up_steps: int = 600,
) -> AttentionModel:
    """Train on all of ``encoded``, the output of ``with_subwords``. It is read five times, so materialise it first.

    Token classes are learned from unigram and bigram counts. A warm-up on a bounded sample gives all tasks the
    same initial parameters. Each task then trains on its full partition, and the results are averaged, weighted
    by token count. Duplicate rows count each time they occur. Empty input returns an untrained model.
    """
    model = AttentionModel(
        network,
        _learn_token_classes(encoded, encoder, network),
        encoder.id_type,
        network.initial(),
    )
    model = replace(model, parameters=_warm_up(model, encoded, warm_up_steps))
    model_broadcast = broadcast_model(encoded.sparkSession, model)

    def train_partition(batches: Batches) -> Batches:
        initial_model = model_broadcast.value
        num_tokens = 0
        optimiser = Adam(initial_model.parameters)
        rng = np.random.default_rng(0)
        for texts in _iter_subword_chunks(batches):
            windows = initial_model.windows(texts)
            for batch in windows.batches(BATCH_WINDOWS, rng):
                optimiser.step(
                    network.gradient(optimiser.parameters, *batch), PASS_RATE
                )
            num_tokens += np.count_nonzero(windows.targets >= 0)
        if num_tokens:
            yield pa.record_batch(
                {"seen": [num_tokens], "parameters": [optimiser.parameters]}
            )

    partition_results = map_batches(
        encoded.select("subwords"),
        train_partition,
        "seen long, parameters array<float>",
    )
    parameter_values = partition_results.selectExpr(
        "seen", "posexplode(parameters) AS (at, value)"
    )
    means = (
        aggregate(
            parameter_values,
            ["at"],
            mean="float(sum(double(value) * seen) / sum(seen))",
        )
        .toArrow()
        .sort_by("at")
    )
    return replace(model, parameters=means["mean"].to_numpy()) if len(means) else model


def score_with_attention(encoded: DataFrame, model: AttentionModel) -> DataFrame:
    """Add each text's log10 probability as ``score`` and token count as ``n_subwords``, both including end-of-text.

    Requires no shuffle and does not truncate long texts. For null or empty texts, only the end-of-text
    token is scored. Every row is scored, including duplicates and rows with a null id. Existing columns
    are preserved unless they share a name with an output column. Empty input returns an empty result.
    """
    return with_computed_columns(
        encoded, col("subwords"), model.score, "score double, n_subwords long"
    )


def _encode_batch(encoder: SubwordEncoder, texts: pa.Array) -> pa.RecordBatch:
    ids, counts = encoder.encode(texts)
    return pa.record_batch({"subwords": binary_rows(ids, lengths_to_offsets(counts))})


def _unpack_ids(encoded: pa.Array, id_type: np.dtype) -> EncodedTexts:
    data, offsets = flat_bytes(encoded)
    return EncodedTexts(data.view(id_type), np.diff(offsets) // id_type.itemsize)


def _learn_token_classes(
    encoded: DataFrame, encoder: SubwordEncoder, network: Network
) -> TokenClasses:
    """Learn token classes. Bigrams are counted by embedding index, so their table is bounded for any corpus size."""
    boundary_id = encoder.size
    id_type = encoder.id_type

    def extract_token_ids(texts: pa.Array) -> np.ndarray:
        ids, lengths = _unpack_ids(texts, id_type)
        return np.insert(ids.astype(np.intp), np.cumsum(lengths), boundary_id)

    token_counts = _histogram(encoded, extract_token_ids, boundary_id + 1)
    embedding_indices = embedding_rows(token_counts, network).astype(np.intp)

    def extract_bigram_keys(texts: pa.Array) -> np.ndarray:
        # np.roll wraps around, so the last text's boundary token precedes the first text.
        stream = embedding_indices.take(extract_token_ids(texts))
        return stream * network.rows + np.roll(stream, 1)

    bigram_counts = _histogram(encoded, extract_bigram_keys, network.rows**2).reshape(
        network.rows, network.rows
    )
    return TokenClasses.from_counts(token_counts, bigram_counts, network)


def _histogram(
    encoded: DataFrame, extract_keys: Callable[[pa.Array], np.ndarray], num_bins: int
) -> np.ndarray:
    """Count each key below ``num_bins`` across all texts. Tasks pre-aggregate, emitting each key at most once."""

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(num_bins, np.int64)
        for texts in _iter_subword_chunks(batches):
            np.add.at(counts, extract_keys(texts), 1)
        keys = np.flatnonzero(counts)
        yield pa.record_batch({"key": keys, "count": counts[keys]})

    partial_counts = map_batches(
        encoded.select("subwords"), count_partition, "key long, count long"
    )
    totals = aggregate(partial_counts, ["key"], count="sum(count)").toArrow()
    counts = np.zeros(num_bins, np.int64)
    counts[totals["key"].to_numpy()] = totals["count"]
    return counts


def _iter_subword_chunks(batches: Batches) -> Iterator[pa.Array]:
    return (
        batch["subwords"][row_slice]
        for batch in batches
        for row_slice in chunk_slices(batch["subwords"])
    )


def _warm_up(model: AttentionModel, encoded: DataFrame, steps: int) -> np.ndarray:
    """Pre-train on a sample. Parameter averaging needs similar models, which random initialisation does not ensure."""
    short_docs = encoded.select("doc_id", "subwords").filter(
        f"length(subwords) <= {WARM_UP_BYTES}"
    )
    windows = model.windows(
        bounded_sample(short_docs, WARM_UP_DOCUMENTS).toArrow()["subwords"]
    )
    optimiser = Adam(model.parameters)
    for batch in islice(
        cycle(windows.batches(WARM_UP_WINDOWS, np.random.default_rng(0))), steps
    ):
        learning_rate = WARM_UP_RATE * (1 - optimiser.steps / steps)
        optimiser.step(
            model.network.gradient(optimiser.parameters, *batch), learning_rate
        )
    return optimiser.parameters
