"""Exact deduplication that shuffles only the texts with a duplicate fingerprint."""

from dataclasses import replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tierfold.frames import aggregate, with_columns
from tierfold.llm.corpus import prefilter_by_ids, select_texts
from tierfold.llm.fingerprint_exchange import Exchange, SenderItems, DuplicateItems
from tierfold.llm.tasks import map_chunks
from tierfold.llm.words import hashes_of
from tierfold.operators.joins import salted_join
from tierfold.workspace import materialise

# A sender stores only one hash per text, so it can cover more input than the default and send fewer messages.
SENDER_BYTES, HOP_BITS = 2**25, 8


def exact_duplicates(docs: DataFrame, extra_bits: int = 10) -> DataFrame:
    """Group texts that are identical after ASCII lower-casing, marking the largest ``doc_id`` of each as kept.

    Returns ``doc_id``, the normalised ``text``, ``keep_id``, ``group_size`` and ``kept`` for every row.
    A Golomb-coded fingerprint exchange finds duplicate candidates, and only those are shuffled and
    compared byte by byte. About one in ``2 ** extra_bits`` unique texts is a false positive; the result
    is exact regardless of that rate.

    Null text is treated as empty, and empty texts are duplicates of each other. Long texts are not
    truncated. Duplicate rows each count towards ``group_size``, and every row whose id is ``keep_id``
    is ``kept``. Rows with a null id and all other columns are dropped. Empty input gives an empty result.
    """
    texts = select_texts(docs)
    exchange = replace(Exchange.sized(texts.count(), extra_bits), hop_bits=HOP_BITS)
    candidate_ids = materialise(
        exchange.run(
            texts, _fingerprints, _duplicate_candidates, "doc_id long", SENDER_BYTES
        )
    )
    candidate_texts, unique_texts = prefilter_by_ids(texts, candidate_ids)

    candidates = materialise(_normalise_texts(candidate_texts))
    groups = aggregate(
        candidates, ["text"], keep_id="max(doc_id)", group_size="count(*)"
    )
    singletons = with_columns(
        _normalise_texts(unique_texts), keep_id="doc_id", group_size="1L"
    )
    return with_columns(
        singletons.unionByName(salted_join(candidates, groups, ["text"])),
        kept="doc_id = keep_id",
    )


def _fingerprints(chunk: pa.RecordBatch) -> SenderItems:
    return SenderItems(
        hashes_of(pc.ascii_lower(chunk["text"])), chunk["doc_id"].to_numpy()
    )


def _duplicate_candidates(repeats: DuplicateItems) -> pa.Table:
    return pa.table({"doc_id": repeats.labels})


def _normalise_texts(texts: DataFrame) -> DataFrame:
    """Lower-case ASCII in Arrow. Spark's ``lower`` also changes non-ASCII letters, and ``translate`` is much slower."""
    return map_chunks(
        texts,
        lambda chunk: chunk.set_column(1, "text", pc.ascii_lower(chunk["text"])),
        "doc_id long, text string",
    )
