"""Unigram word model with add-one (Laplace) smoothing, used as a baseline for language model scores."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tierfold.llm.arrays import row_sums
from tierfold.llm.corpus import TEXT_VERSION_SQL, select_texts
from tierfold.llm.fingerprint_exchange import (
    MAX_BITS,
    Exchange,
    SenderItems,
    DuplicateItems,
    total_text_bytes,
)
from tierfold.llm.words import hashes_of, split_words
from tierfold.workspace import materialise_with_metrics

# Bytes of text per sender, and estimated bytes of text per distinct word within a sender.
SENDER_BYTES, BYTES_PER_ITEM = 2**24, 32

_SCHEMA = "doc_id long, version long, learned boolean, words long, known long, log_counts double, types double"


def compute_unigram_scores(docs: DataFrame, train_condition: str) -> DataFrame:
    """Count the words in rows matching the SQL predicate ``train_condition``, then score all rows by those counts.

    Returns ``doc_id``, ``version`` (a hash of the text), ``n_tokens``, ``n_known``, ``train_tokens`` and
    ``base_score``, a log10 probability. Text is split on ASCII whitespace, A to Z are lower-cased, and one
    end-of-text token is added. The vocabulary is never collected: each chunk fetches its word totals from
    the partitions that own the words' 62-bit fingerprints, so frequent words do not cause skew.

    A null text has only the end token, and long texts are not truncated. Duplicate rows are counted and
    returned once per occurrence. With no training rows, every score is 0. Rows with a null id and all
    other columns are dropped. Empty input gives empty output.
    """
    texts_df = select_texts(docs, f"({train_condition}) IS TRUE AS learned").selectExpr(
        "*", TEXT_VERSION_SQL
    )
    exchange = Exchange.sized(
        total_text_bytes(texts_df) // BYTES_PER_ITEM, MAX_BITS, np.add, np.int64
    )
    counts_df, metrics = materialise_with_metrics(
        exchange.run(texts_df, _count_words, _sum_by_document, _SCHEMA, SENDER_BYTES),
        ends="count_if(learned)",
        tokens="coalesce(sum(IF(learned, words + 1, 0)), 0)",
        types="coalesce(bigint(round(sum(IF(learned, types, 0)))), 0)",
    )
    end_token_known = int(metrics["ends"] > 0)
    denominator = metrics["tokens"] + metrics["types"] + end_token_known + 1
    return counts_df.selectExpr(
        "doc_id",
        "version",
        "words + 1 AS n_tokens",
        f"known + {end_token_known} AS n_known",
        f"{metrics['tokens']}L AS train_tokens",
        f"log_counts + log10({metrics['ends'] + 1}) - (words + 1) * log10({denominator}) AS base_score",
    )


def _count_training_words(
    word_ids: np.ndarray, lengths: np.ndarray, is_training: np.ndarray
) -> np.ndarray:
    return np.bincount(
        word_ids[np.repeat(is_training, lengths)],
        minlength=word_ids.max(initial=-1) + 1,
    )


def _count_words(chunk: pa.RecordBatch) -> SenderItems:
    words = split_words(pc.ascii_lower(chunk["text"]))
    doc_ids = chunk["doc_id"].to_numpy()
    versions = chunk["version"].to_numpy()
    is_training = chunk["learned"].to_numpy(zero_copy_only=False)
    counts = _count_training_words(words.ids, words.counts, is_training)
    sender_state = doc_ids, versions, is_training, words.counts, words.ids
    return SenderItems(
        hashes_of(words.vocabulary),
        np.arange(len(counts), dtype=np.uint32),
        counts,
        sender_state,
    )


def _sum_by_document(repeats: DuplicateItems) -> pa.Table:
    """Sum word statistics per document. Across all training documents, ``1 / count`` sums to the vocabulary size."""
    doc_ids, versions, is_training, lengths, word_ids = repeats.kept
    counts = _count_training_words(word_ids, lengths, is_training)
    counts[repeats.labels] = repeats.notes
    word_stats = {
        "known": counts > 0,
        "log_counts": np.log10(counts + 1),
        "types": 1 / np.maximum(counts, 1),
    }
    sums = {
        name: row_sums(values[word_ids], lengths) for name, values in word_stats.items()
    }
    return pa.table(
        {
            "doc_id": doc_ids,
            "version": versions,
            "learned": is_training,
            "words": lengths,
            **sums,
        }
    )
