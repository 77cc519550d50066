"""Helpers for selecting documents and their labels without shuffling the text of unselected documents."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from tierfold.frames import aggregate, with_columns, require_columns
from tierfold.workspace import materialise

# Size of the id prefilter bitmap in 64-bit words. Adjacent ids share a word. Beyond a hundred million
# documents, a growing number of false positives reach the exact join.
BITMAP_WORDS = 2**21

# Content hash that distinguishes rows with the same id but different text.
TEXT_VERSION_SQL = "xxhash64(text) AS version"

# Deterministic pseudo-random sampling key in [0, 1) for each document.
SAMPLE_HASH_SQL = "pmod(xxhash64(doc_id, 'sample'), 1000000007) / 1000000007"


class PrefilterResult(NamedTuple):
    """Documents split into possible matches and definite non-matches for a list of ids."""

    possible: DataFrame
    unlisted: DataFrame


def drop_null_ids(docs: DataFrame) -> DataFrame:
    """Drop documents with a null ``doc_id``, since results could not reference them."""
    require_columns(docs, ["doc_id", "text"], "the table of documents")
    return docs.filter("doc_id IS NOT NULL")


def select_texts(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_columns``, dropping null ids and treating null text as empty."""
    return drop_null_ids(docs).selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(text, '') AS text", *extra_columns
    )


def valid_utf8_text() -> Column:
    """Return ``text`` sanitised for decoding: null becomes empty and malformed UTF-8 becomes U+FFFD."""
    return expr("make_valid_utf8(coalesce(text, ''))")


def prefilter_by_ids(docs: DataFrame, ids: DataFrame) -> PrefilterResult:
    """Split ``docs`` without shuffling them, by broadcasting a fixed-size bitmap of the materialised ``ids``."""
    word = f"pmod(xxhash64(shiftright(bigint(doc_id), 6)), {BITMAP_WORDS})"
    bit = "shiftleft(1L, int(doc_id & 63))"
    words = aggregate(
        ids.selectExpr(f"{word} AS word", f"{bit} AS bit"),
        ["word"],
        present="bit_or(bit)",
    )
    bitmap = broadcast(words)
    in_bitmap = (bitmap["word"] == expr(word)) & (
        bitmap["present"].bitwiseAND(expr(bit)) != 0
    )
    return PrefilterResult(
        docs.join(bitmap, in_bitmap, "left_semi"),
        docs.join(bitmap, in_bitmap, "left_anti"),
    )


def join_with_prefilter(
    docs: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Inner join ``docs`` to the materialised ``lookup_df``, shuffling only documents that pass the prefilter."""
    return prefilter_by_ids(docs, lookup_df).possible.join(
        lookup_df.hint("merge"), list(join_keys)
    )


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose id is non-null and not in ``ids``, keeping all columns."""
    excluded_ids = materialise(ids.select("doc_id"))
    candidates, unmatched = prefilter_by_ids(drop_null_ids(docs), excluded_ids)
    join_ids = excluded_ids.toDF("doc_id").hint("merge")
    return unmatched.union(
        candidates.join(
            join_ids, candidates["doc_id"] == join_ids["doc_id"], "left_anti"
        )
    )


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by lowest ``doc_id`` hash, which is uniform and independent of partitioning."""
    # Prefilter so that the final sort sees on the order of ``max_rows`` rows, regardless of the partition count.
    candidates = df.filter(
        f"{SAMPLE_HASH_SQL} <= {(2 * max_rows + 100) / max(df.count(), 1)}D"
    )
    return candidates.orderBy(expr(SAMPLE_HASH_SQL), "doc_id").limit(max_rows)


def labelled_sample(docs: DataFrame, labels: DataFrame, max_docs: int) -> DataFrame:
    """Materialise ``doc_id``, ``text`` and ``label`` for a sample of at most ``max_docs`` labelled documents.

    ``labels`` has ``doc_id`` and ``label`` columns. Labels other than 0 and 1 are ignored. If a document
    has multiple labels, the maximum is used.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND int(label) IN (0, 1)")
    doc_labels = aggregate(
        with_columns(valid_labels, doc_id="bigint(doc_id)"),
        ["doc_id"],
        label="max(int(label))",
    )
    return materialise(
        select_texts(docs).join(
            broadcast(bounded_sample(doc_labels, max_docs)), "doc_id"
        )
    )
