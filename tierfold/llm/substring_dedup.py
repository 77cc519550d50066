"""Exact substring deduplication of a corpus using distributed difference-cover suffix sorting.

A *window* is the substring of ``min_bytes`` bytes at a given position. Identical windows are adjacent in a
suffix array, so comparing adjacent prefixes finds all duplicates. A global suffix array would shuffle about
100 bytes per byte of text, so the suffixes are instead partitioned to co-locate identical windows:

1. *Anchors* are content-defined positions, and each window is assigned to the first anchor it contains.
   Identical windows therefore have anchors with the same fingerprint.
2. A fingerprint exchange drops unique anchors and assigns the rest a *family*, or partition key: the minimum
   tag of the documents containing the anchor. Consecutive windows in a family are shuffled as one *piece* of text.
3. The suffixes of each family's pieces are sorted, and adjacent suffixes are compared byte by byte. Small
   families share a task. A skewed family, such as a passage found in many documents, is repartitioned with an
   anchor at every position. Any that are still too large use a distributed version of the same sort.

Fingerprints are only used for partitioning. Window equality is always checked on the actual bytes.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tierfold.frames import aggregate, with_columns
from tierfold.llm.arrays import (
    flat_bytes,
    lengths_to_offsets,
    concat_ranges,
    row_indices,
    run_lengths,
    run_starts,
    splitmix64,
)
from tierfold.llm.corpus import (
    TEXT_VERSION_SQL,
    join_with_prefilter,
    prefilter_by_ids,
    select_texts,
)
from tierfold.llm.difference_cover import suffix_order, build_suffix_array
from tierfold.llm.fingerprint_exchange import (
    BYTES_PER_SENDER,
    Exchange,
    SenderItems,
    DuplicateItems,
    total_text_bytes,
)
from tierfold.operators.joins import skew_aware_join, salted_join
from tierfold.workspace import (
    materialise,
    materialise_with_metrics,
    materialise_with_size,
)

# Maximum windows per piece, and target size in bytes of a bundle of small families sorted together.
PIECE_WINDOWS = 2**15
BUNDLE_BYTES = 2**18

# Bytes of text per sender when every position is an anchor.
DENSE_SENDER_BYTES = 2**19

# Batch size for comparing adjacent suffixes.
COMPARED_ROWS = 2**14

_GRAM_BYTES = 4
_DOCUMENT_KEY = ("doc_id", "version")


class Anchors(NamedTuple):
    """Parallel arrays of each anchor's text row index, assigned window count and hash."""

    rows: np.ndarray
    windows: np.ndarray
    hashes: np.ndarray


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 200, task_bytes: int = 2**22
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-byte substring that occurs more than once in the corpus.

    Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (``start`` and exclusive ``stop``) and the
    ``kept`` bytes, which may end mid-character. Texts are UTF-8, and matches never cross document
    boundaries. All occurrences are removed, even if they overlap or are in the same document. ``task_bytes``
    caps the size of a family sorted in a single task; it affects the plan but not the result.

    Null texts are treated as empty, texts shorter than ``min_bytes`` are unchanged, and long texts are
    searched in full. Duplicate rows match each other, and each produces an output row. Rows with a null id
    and all other columns are dropped. Empty input returns an empty result.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    texts = select_texts(docs).selectExpr(
        "doc_id", TEXT_VERSION_SQL, "binary(text) AS text"
    )
    runs = _repeated_windows(
        texts, min_bytes, max_anchor_distance(min_bytes), task_bytes
    )
    spans = materialise(
        _merge_spans(with_columns(runs, start="first", stop=f"last + {min_bytes}"))
    )

    candidates, unmatched = prefilter_by_ids(texts, spans)
    annotated = candidates.join(spans.hint("merge"), list(_DOCUMENT_KEY), "left")
    annotated = with_columns(
        annotated.unionByName(unmatched, allowMissingColumns=True),
        spans="coalesce(spans, array())",
    )
    gaps_sql = """zip_with(
        array_prepend(spans.stop, 0L), array_append(spans.start, bigint(length(text))),
        (start, stop) -> string(substring(text, int(start) + 1, int(stop - start))))"""
    return annotated.selectExpr(
        "doc_id",
        "bigint(length(text)) AS n_bytes",
        "spans",
        f"binary(array_join({gaps_sql}, '')) AS kept",
    )


def max_anchor_distance(min_bytes: int) -> int:
    """Return a power-of-two anchor distance such that each window contains an anchor and the bytes that select it."""
    return 2 ** ((min(min_bytes // 3, min_bytes - 7)).bit_length() - 1)


def find_anchors(texts: pa.Array, min_bytes: int, reach: int) -> Anchors:
    """Return the anchors of all windows in ``texts``, ordered by position.

    Anchors are closed syncmers: among the ``reach + 1`` four-byte hashes starting at an anchor, the minimum
    is the first or the last. Any ``reach`` consecutive positions contain an anchor.
    """
    data, offsets = flat_bytes(texts)
    padded = np.concatenate([data, np.zeros(min_bytes, np.uint8)])
    gram_hashes = np.ndarray(
        len(padded) - _GRAM_BYTES + 1, "<u4", padded, strides=1
    ) * np.uint32(0x9E3779B1)
    rolling_min = gram_hashes
    for step in 2 ** np.arange(reach.bit_length() - 1):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
    size = len(data)
    positions = np.flatnonzero(
        np.minimum(gram_hashes[:size], gram_hashes[reach : reach + size])
        <= rolling_min[:size]
    )

    rows = np.searchsorted(offsets, positions, "right") - 1
    first_windows = np.maximum(np.append(-1, positions)[:-1] + 1, offsets[rows])
    window_counts = (
        np.minimum(positions, offsets[rows + 1] - min_bytes) - first_windows + 1
    )
    has_windows = window_counts > 0
    n_words = (min_bytes - reach + 1) // 8
    words = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    hashes = np.zeros(has_windows.sum(), np.uint64)
    for word in (words[positions[has_windows] + 8 * i] for i in range(n_words)):
        hashes = (hashes ^ (hashes >> 29) ^ word) * np.uint64(0x9E3779B97F4A7C15)
    return Anchors(rows[has_windows], window_counts[has_windows], splitmix64(hashes))


def _route_pieces(texts: DataFrame, min_bytes: int, reach: int) -> DataFrame:
    """Return the ``start`` offset, number of ``windows`` and ``family`` of each piece."""

    def emit_fingerprints(chunk: pa.RecordBatch) -> SenderItems:
        anchors = find_anchors(chunk["text"], min_bytes, reach)
        versions = chunk["version"].to_numpy()
        anchor_counts = np.bincount(anchors.rows, minlength=len(chunk))
        sender_state = (
            chunk["doc_id"].to_numpy(),
            versions,
            anchor_counts,
            anchors.windows.astype(np.uint32),
        )
        tags = versions.astype(np.uint32)[anchors.rows]
        return SenderItems(
            anchors.hashes, np.arange(len(tags), dtype=np.uint32), tags, sender_state
        )

    def build_routes(duplicates: DuplicateItems) -> pa.Table:
        doc_ids, versions, anchor_counts, window_counts = duplicates.kept
        order = np.argsort(duplicates.labels)
        offsets = lengths_to_offsets(window_counts)
        anchors = duplicates.labels[order].astype(np.int64)
        families = duplicates.notes[order].astype(np.int64)
        rows = row_indices(anchor_counts)[anchors]
        starts = offsets[anchors] - offsets[lengths_to_offsets(anchor_counts)[rows]]
        boundaries = run_starts(
            anchors - np.arange(len(anchors)), rows, families, starts // PIECE_WINDOWS
        )
        return pa.table(
            {
                "doc_id": doc_ids[rows[boundaries]],
                "version": versions[rows[boundaries]],
                "start": starts[boundaries],
                "windows": offsets[anchors[boundaries] + run_lengths(boundaries)]
                - offsets[anchors[boundaries]],
                "family": families[boundaries],
            }
        )

    exchange = Exchange.sized(
        2 * total_text_bytes(texts) // (reach + 1), spare_bits=10, combine=np.minimum
    )
    schema = "doc_id long, version long, start long, windows long, family long"
    return exchange.run(
        texts,
        emit_fingerprints,
        build_routes,
        schema,
        min(BYTES_PER_SENDER, reach * DENSE_SENDER_BYTES),
    )


def _repeated_windows(
    texts: DataFrame, min_bytes: int, reach: int, task_bytes: int
) -> DataFrame:
    """Return the ``first`` and ``last`` offset of each run of duplicate windows per document."""
    routes = materialise(_route_pieces(texts, min_bytes, reach).distinct())
    content_sql = f"substring(text, int(start) + 1, int(windows) + {min_bytes - 1})"
    substrings = with_columns(
        join_with_prefilter(texts, routes, _DOCUMENT_KEY), content=content_sql
    ).drop("text")
    pieces = materialise(with_columns(substrings, piece="unhex(sha2(content, 256))"))
    runs = materialise(_runs_in_pieces(pieces, min_bytes, reach, task_bytes))
    matches = salted_join(
        pieces.select("piece", *_DOCUMENT_KEY, "start"), runs, ["piece"]
    )
    return matches.selectExpr(
        *_DOCUMENT_KEY, "start + first AS first", "start + last AS last"
    )


def _runs_in_pieces(
    pieces: DataFrame, min_bytes: int, reach: int, task_bytes: int
) -> DataFrame:
    """Return the ``first`` and ``last`` offset of each run of duplicate windows per distinct ``piece``.

    Identical pieces share a family, so they are deduplicated before sorting and counted in ``copies``.
    """
    piece_sizes = pieces.selectExpr(
        "family", "piece", "length(content) AS size"
    ).distinct()
    family_sizes, metrics = materialise_with_metrics(
        aggregate(piece_sizes, ["family"], size="sum(size)"),
        total="coalesce(sum(size), 0)",
        largest="coalesce(max(size), 0)",
    )
    distinct_pieces = aggregate(
        pieces, ["family", "piece", "content"], copies="count(*)"
    )

    def find_runs_by_bundle(df: DataFrame) -> DataFrame:
        def find_runs(bundle: pa.Table) -> pa.Table:
            return _find_runs_locally(bundle, min_bytes)

        bundled = with_columns(
            df, bundle=f"pmod(xxhash64(family), {metrics['total'] // BUNDLE_BYTES + 1})"
        )
        return bundled.groupBy("bundle").applyInArrow(
            find_runs, "piece binary, first long, last long"
        )

    # Splitting a family is cheap, so also split those that fit in a task but would cause a straggler.
    avg_partition_bytes = metrics["total"] // int(
        pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    max_family_bytes = (
        min(task_bytes, max(avg_partition_bytes, 2 * BUNDLE_BYTES))
        if reach > 1
        else task_bytes
    )
    if metrics["largest"] <= max_family_bytes:
        return find_runs_by_bundle(distinct_pieces)
    oversized = materialise_with_size(
        family_sizes.filter(f"size > {max_family_bytes}").select("family")
    )
    small, large = (
        skew_aware_join(distinct_pieces, oversized, ["family"], how)
        for how in ("left_anti", "left_semi")
    )
    large, large_metrics = materialise_with_metrics(
        with_columns(large, doc_id="monotonically_increasing_id()"),
        size="sum(length(content))",
    )
    large = large.coalesce(large_metrics["size"] // DENSE_SENDER_BYTES + 1)
    large_runs = (
        _divide_again(large, min_bytes, task_bytes)
        if reach > 1
        else _compare_across_cluster(large, min_bytes)
    )
    return materialise(find_runs_by_bundle(small)).unionByName(large_runs)


def _divide_again(pieces: DataFrame, min_bytes: int, task_bytes: int) -> DataFrame:
    """Reprocess pieces as documents with one anchor per window. Two copies are enough to detect a duplicate."""
    replicated = with_columns(
        pieces, text="explode(array_repeat(content, int(least(copies, 2))))"
    )
    runs = _repeated_windows(
        replicated.selectExpr("doc_id", TEXT_VERSION_SQL, "text"),
        min_bytes,
        1,
        task_bytes,
    )
    return runs.join(pieces.hint("merge"), "doc_id").select("piece", "first", "last")


def _find_runs_locally(pieces: pa.Table, min_bytes: int) -> pa.Table:
    data, offsets = flat_bytes(pieces["content"])
    window_counts = np.diff(offsets) - min_bytes + 1
    starts = concat_ranges(offsets[:-1], window_counts)
    is_window_start = np.zeros(len(data), bool)
    is_duplicate = np.zeros(len(data), bool)
    is_window_start[starts], is_duplicate[starts] = True, np.repeat(
        pieces["copies"].to_numpy() > 1, window_counts
    )

    order = suffix_order(data.astype(np.int64) + 1, min_bytes)
    for matches in _equal_neighbours(
        sliding_window_view(data, min_bytes), order[is_window_start[order]]
    ):
        is_duplicate[matches] = True

    duplicate_positions = np.flatnonzero(is_duplicate)
    boundaries = run_starts(duplicate_positions - np.arange(len(duplicate_positions)))
    rows = np.searchsorted(offsets, duplicate_positions[boundaries], "right") - 1
    first = duplicate_positions[boundaries] - offsets[rows]
    return pa.table(
        {
            "piece": pieces["piece"].take(rows),
            "first": first,
            "last": first + run_lengths(boundaries) - 1,
        }
    )


def _equal_neighbours(prefixes: np.ndarray, order: np.ndarray) -> Iterator[np.ndarray]:
    """Yield batches of positions whose prefix matches that of an adjacent position in ``order``."""
    for batch_start in range(0, len(order), COMPARED_ROWS):
        positions = order[batch_start : batch_start + COMPARED_ROWS + 1]
        batch = prefixes[positions]
        matches = np.flatnonzero((batch[1:] == batch[:-1]).all(axis=1))
        yield positions[np.concatenate([matches, matches + 1])]


def _compare_across_cluster(pieces: DataFrame, min_bytes: int) -> DataFrame:
    windows = with_columns(
        pieces, offset=f"explode(sequence(0, length(content) - {min_bytes}))"
    ).selectExpr(
        "piece",
        "offset",
        "copies",
        f"substring(content, offset + 1, {min_bytes}) AS prefix",
    )
    ranked = windows.join(
        build_suffix_array(pieces, min_bytes).hint("merge"), ["piece", "offset"]
    )
    # Overlap slices by one suffix so that adjacent pairs on a slice boundary are also compared.
    slices_sql = f"sequence(slot DIV {COMPARED_ROWS}, (slot + 1) DIV {COMPARED_ROWS})"
    over_clause = "OVER (PARTITION BY slice ORDER BY slot)"
    flagged = with_columns(
        with_columns(ranked, slice=f"explode({slices_sql})"),
        repeated=f"copies > 1 OR prefix IN (lag(prefix) {over_clause}, lead(prefix) {over_clause})",
    )
    runs = with_columns(
        flagged.filter("repeated"),
        run="offset - dense_rank() OVER (PARTITION BY piece ORDER BY offset)",
    )
    return aggregate(
        runs, ["piece", "run"], first="bigint(min(offset))", last="bigint(max(offset))"
    ).drop("run")


def _merge_spans(covered: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent intervals into a sorted ``spans`` array per document."""
    window_spec = f"PARTITION BY {', '.join(_DOCUMENT_KEY)} ORDER BY start, stop"
    prev_max_stop = f"max(stop) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    numbered = with_columns(
        with_columns(covered, opens=f"start > {prev_max_stop}"),
        span=f"count_if(opens) OVER ({window_spec})",
    )
    spans = aggregate(
        numbered, [*_DOCUMENT_KEY, "span"], start="min(start)", stop="max(stop)"
    )
    return aggregate(
        spans, _DOCUMENT_KEY, spans="sort_array(collect_list(struct(start, stop)))"
    )
