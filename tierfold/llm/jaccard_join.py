"""Exact Jaccard self-join and near-duplicate clustering on word shingles, using signature trees.

A single tree over the whole corpus would saturate its bitmaps a few levels above the leaves. Documents are
therefore blocked into *cells*, such that every similar pair shares a cell, and each cell has its own tree:

1. A fingerprint exchange computes each shingle's document frequency. Similar sets must overlap in their
   rarest shingles, their *prefixes*, and a set with too many unique shingles cannot match any other.
2. Documents with identical shingle sets are deduplicated to one representative.
3. A prefix shingle's cell is the smallest id with it in its prefix. A document is assigned to all its prefix's cells.
4. Trees are built and traversed per cell. A large cell is randomly split into parts twice, which connects
   its near duplicates. Components that remain separate are compared tile by tile, so no link is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tierfold.frames import aggregate, with_columns
from tierfold.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    row_indices,
    run_starts,
    splitmix64,
)
from tierfold.llm.components import connected_components
from tierfold.llm.corpus import (
    drop_null_ids,
    join_with_prefilter,
    prefilter_by_ids,
    select_texts,
    exclude_ids,
)
from tierfold.llm.fingerprint_exchange import (
    Exchange,
    SenderItems,
    DuplicateItems,
    total_text_bytes,
)
from tierfold.llm.signature_tree import Link, find_links
from tierfold.llm.tasks import Batches, chunk_slices, map_batches
from tierfold.llm.words import hashes_of, split_words
from tierfold.operators.joins import salted_join
from tierfold.workspace import materialise, materialise_with_metrics

BYTES_PER_WORD = 6

# Larger tiles reduce how often each document is replicated.
PARTS_PER_TILE = 4

_SET_KEY = ("n_shingles", "digest", "second_digest")
_PROFILE_SCHEMA = (
    "doc_id long, n_shingles long, digest long, second_digest long, prefix array<long>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``threshold``.

    ``part_documents`` and ``part_shingles`` limit the size of each tree and do not affect the result.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)
    part_documents: int = 128
    part_shingles: int = 2**18

    def __post_init__(self) -> None:
        if (
            not isinstance(self.threshold, Fraction)
            or not 0 < self.threshold <= 1
            or self.shingle_words < 1
        ):
            raise ValueError(
                "the threshold must be a Fraction above 0 and at most 1, and a shingle needs a word"
            )


DEFAULT_SIMILARITY = SimilarityConfig()


class SimilarPairs(NamedTuple):
    """The complete join result, with identical shingle sets represented by their smallest document id.

    ``links`` has ``doc_id``, a larger ``other_id``, the intersection size ``n_common`` and the union size ``n_either``.
    ``copies`` maps each duplicate's ``doc_id`` to the ``original_id`` of its representative.
    """

    links: DataFrame
    copies: DataFrame


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its component.

    Texts are split on ASCII whitespace, with A to Z lower-cased, and shingles are compared by 64-bit
    hash. A text shorter than the shingle width yields one shingle. Null and blank texts yield none
    and never match. Long texts are not truncated, and the threshold is inclusive. Rows with the same
    id share a component, and each produces an output row. Rows with a null id and all other columns
    are dropped. Empty input returns an empty result.
    """
    texts = select_texts(docs)
    profiles, duplicates, members = _assign_to_cells(texts, config)

    def compute_components(
        tree_assignments: DataFrame, known_links: DataFrame
    ) -> DataFrame:
        links = _tree_links(texts, tree_assignments, config, spanning=True)
        return connected_components(
            links.select("doc_id", "other_id").union(known_links)
        )

    components = compute_components(_assign_random_parts(members), duplicates)
    unresolved, metrics = materialise_with_metrics(
        _unresolved_members(members, components), rows="count(*)"
    )
    if metrics["rows"]:
        components = compute_components(_tile_pairs(unresolved, config), components)

    labelled = profiles.join(components.hint("merge"), "doc_id", "left")
    return labelled.selectExpr(
        "doc_id", "n_shingles", "coalesce(component_id, doc_id) AS component_id"
    )


def similar_pairs(
    docs: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY
) -> SimilarPairs:
    """Return all similar pairs of distinct shingle sets, for when group membership is not enough.

    The pair count is quadratic in group size, a cost that ``near_duplicate_groups`` avoids. Tokenisation,
    ties and edge cases are handled as in that function. Rows with the same id are never paired.
    """
    texts = select_texts(docs)
    _, duplicates, members = _assign_to_cells(texts, config)
    tree_assignments = _tile_pairs(
        with_columns(members, label="doc_id", is_joined="false"), config
    )
    links = _tree_links(texts, tree_assignments, config, spanning=False)
    return SimilarPairs(links.distinct(), duplicates.filter("doc_id <> original_id"))


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    If several rows share that id, keep one whose text sorts first in code-point order. See
    ``near_duplicate_groups`` for other edge cases.
    """
    groups = near_duplicate_groups(docs, config)
    ids = aggregate(
        groups, ["doc_id"], leads="min(component_id) = doc_id", rows="count(*)"
    )
    ids, metrics = materialise_with_metrics(
        ids.filter("NOT leads OR rows > 1"), repeated="count_if(leads)"
    )
    unique_docs = exclude_ids(docs, ids)
    if not metrics["repeated"]:
        return unique_docs
    representative_ids = ids.filter("leads")
    candidates = prefilter_by_ids(
        drop_null_ids(docs), representative_ids
    ).possible.selectExpr("doc_id", "text", "struct(*) AS row")
    deduplicated = aggregate(
        candidates, ["doc_id"], row="min_by(row, coalesce(text, ''))"
    )
    return unique_docs.union(
        deduplicated.join(
            representative_ids.hint("merge"), "doc_id", "left_semi"
        ).select("row.*")
    )


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, and the count per text."""
    words = split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that a short one still yields a full shingle.
    offsets = lengths_to_offsets(words.counts + width)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = hashes_of(words.vocabulary)[
        words.ids
    ]
    window_hashes = np.zeros(offsets[-1], np.uint64)
    for i in range(width):
        window_hashes = (window_hashes ^ (window_hashes >> 29)) * np.uint64(
            0x9E3779B97F4A7C15
        ) + padded[i : i + len(window_hashes)]
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = splitmix64(window_hashes[concat_ranges(offsets[:-1], counts)])
    for row in np.split(shingles, lengths_to_offsets(counts)[1:-1]):
        row.sort()
    is_first = run_starts(shingles, row_indices(counts))
    return shingles[is_first], row_sums(is_first, counts)


def _assign_to_cells(
    texts: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all document profiles, the ``original_id`` of each match candidate, and the cell memberships."""
    profiles = materialise(_build_profiles(texts, config))
    candidates = profiles.filter("size(prefix) > 0")
    distinct_sets = materialise(
        aggregate(
            candidates, _SET_KEY, doc_id="min(doc_id)", prefix="any_value(prefix)"
        )
    )
    duplicates = salted_join(
        candidates.drop("prefix"),
        distinct_sets.selectExpr(*_SET_KEY, "doc_id AS original_id"),
        _SET_KEY,
    )
    return (
        profiles,
        duplicates.select("doc_id", "original_id"),
        materialise(_cell_members(distinct_sets, config)),
    )


def _build_profiles(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each shingle set's size, 128-bit digest and prefix. Prefixes omit shingles unique to one set."""
    threshold = config.threshold

    def build_shingle_items(chunk: pa.RecordBatch) -> SenderItems:
        shingles, sizes = shingle_sets(chunk["text"], config.shingle_words)
        digests = (
            row_sums(values, sizes).view(np.int64)
            for values in (shingles, splitmix64(shingles))
        )
        passthrough = chunk["doc_id"].to_numpy(), sizes, *digests
        return SenderItems(
            shingles,
            row_indices(sizes).astype(np.uint32),
            np.ones(len(shingles), np.uint32),
            passthrough,
        )

    def build_profile_rows(duplicates: DuplicateItems) -> pa.Table:
        sizes = duplicates.kept[1]
        shared_counts = np.bincount(duplicates.labels, minlength=len(sizes))
        min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
        prefix_lengths = np.clip(shared_counts - min_overlap + 1, 0, shared_counts)
        # The sort is stable and duplicates arrive in fingerprint order, so all senders break ties the same way.
        rarest_first = duplicates.fingerprints[
            np.lexsort((duplicates.notes, duplicates.labels))
        ]
        prefixes = rarest_first[
            concat_ranges(lengths_to_offsets(shared_counts)[:-1], prefix_lengths)
        ]
        columns = [
            *duplicates.kept,
            pa.ListArray.from_arrays(lengths_to_offsets(prefix_lengths), prefixes),
        ]
        return pa.table(columns, names=["doc_id", *_SET_KEY, "prefix"])

    exchange = Exchange.sized(
        total_text_bytes(texts) // BYTES_PER_WORD, spare_bits=7, combine=np.add
    )
    return exchange.run(texts, build_shingle_items, build_profile_rows, _PROFILE_SCHEMA)


def _parts_needed(
    config: SimilarityConfig, predicate: str = "true", scale: int = 1
) -> str:
    """Build a SQL aggregate for the parts needed by rows matching ``predicate``, at ``scale`` times the part size."""
    by_count = f"count_if({predicate}) / {scale * config.part_documents}"
    by_size = f"sum(IF({predicate}, n_shingles, 0)) / {scale * config.part_shingles}"
    return f"least(count_if({predicate}), ceil(greatest({by_count}, {by_size})))"


def _cell_members(distinct_sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``cell``, ``doc_id`` and ``n_shingles`` for each cell member, with the cell's number of ``parts``."""
    postings = distinct_sets.selectExpr(
        "explode(prefix) AS shingle", "doc_id", "n_shingles"
    )
    shingle_cells = aggregate(
        postings, ["shingle"], cell="min(doc_id)", last="max(doc_id)"
    ).filter("cell < last")
    members = materialise(
        salted_join(postings, shingle_cells, ["shingle"])
        .select("cell", "doc_id", "n_shingles")
        .distinct()
    )
    return salted_join(
        members, aggregate(members, ["cell"], parts=_parts_needed(config)), ["cell"]
    )


def _assign_random_parts(members: DataFrame) -> DataFrame:
    """Assign one ``tree`` per small cell, and one per part of two independent random splits of a large cell."""
    replicated = with_columns(
        members, division="explode(IF(parts = 1, array(0), array(0, 1)))"
    )
    tree_expr = "concat_ws('/', cell, division, pmod(xxhash64(doc_id, division), parts)) AS tree"
    return replicated.selectExpr(tree_expr, "doc_id", "doc_id AS label")


def _unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return members of split cells with multiple components, with ``label`` and ``is_joined`` (in the largest one)."""
    labelled = members.filter("parts > 1").join(
        components.hint("merge"), "doc_id", "left"
    )
    labelled = materialise(
        with_columns(labelled, label="coalesce(component_id, doc_id)")
    )
    component_sizes = aggregate(labelled, ["cell", "label"], members="count(*)")
    cell_stats = aggregate(
        component_sizes,
        ["cell"],
        main="max_by(label, struct(members, label))",
        groups="count(*)",
    )
    return with_columns(
        salted_join(labelled, cell_stats.filter("groups > 1"), ["cell"]),
        is_joined="label = main",
    )


def _tile_pairs(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign one ``tree`` per pair of tiles in a cell, skipping pairs that contain only ``is_joined`` members."""
    tile_counts = aggregate(
        members,
        ["cell"],
        loose=_parts_needed(config, "NOT is_joined", PARTS_PER_TILE),
        joined=_parts_needed(config, "is_joined", PARTS_PER_TILE),
    )
    tiled = with_columns(
        salted_join(members, tile_counts, ["cell"]),
        tile="IF(is_joined, loose + pmod(xxhash64(doc_id), joined), pmod(xxhash64(doc_id), loose))",
        other="explode(sequence(0L, IF(is_joined, loose, loose + joined) - 1))",
    )
    tree_expr = (
        "concat_ws('/', cell, least(tile, other), greatest(tile, other)) AS tree"
    )
    return materialise(tiled.selectExpr(tree_expr, "doc_id", "label"))


def _tree_links(
    texts: DataFrame,
    tree_assignments: DataFrame,
    config: SimilarityConfig,
    spanning: bool,
) -> DataFrame:
    """Repartition texts by ``tree`` and return links between the labels of similar texts in each tree."""

    def iter_shingle_sets(batches: Batches) -> Iterator[tuple[str, int, np.ndarray]]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in chunk_slices(batch["text"])
        ):
            shingles, sizes = shingle_sets(chunk["text"], config.shingle_words)
            sets = np.split(shingles, lengths_to_offsets(sizes)[1:-1])
            yield from zip(
                chunk["tree"].to_pylist(), chunk["label"].to_pylist(), sets, strict=True
            )

    def iter_links(batches: Batches) -> Iterator[Link]:
        for _, rows in groupby(iter_shingle_sets(batches), itemgetter(0)):
            _, labels, sets = zip(*rows, strict=True)
            yield from find_links(sets, np.array(labels), config.threshold, spanning)

    def iter_link_batches(batches: Batches) -> Batches:
        return (
            pa.record_batch([*np.array(links).T], names=Link._fields)
            for links in batched(iter_links(batches), 10_000)
        )

    partitioned = (
        join_with_prefilter(texts, tree_assignments)
        .select("tree", "label", "text")
        .repartition("tree")
    )
    schema = ", ".join(f"{name} long" for name in Link._fields)
    return map_batches(
        partitioned.sortWithinPartitions("tree"), iter_link_batches, schema
    )
