"""Mix data sources according to target weights using only Spark SQL.

Each source's documents are shuffled and repeated once per epoch to form a stream of words. The
stream is truncated to the source's target word count and split into blocks.
A hypergeometric splitting tree allocates each source's block count across shards, a permutation
selects the blocks for each shard, and every shard is shuffled independently.
Planning reads the texts only to count their words.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import isqrt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    get,
    isnull,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)

from tierfold.frames import aggregate, with_columns, require_columns
from tierfold.llm.corpus import TEXT_VERSION_SQL, select_texts
from tierfold.llm.splitting_tree import split_quotas
from tierfold.workspace import materialise, materialise_with_metrics

# Limited because the sources table is broadcast and each splitting tree node holds one entry per source.
MAX_SOURCES = 100_000

_WORD_PATTERN = r"r'[^\x20\x09-\x0D]+'"

# A prime larger than any block count, so multiplying by it modulo that count permutes the block indices.
_PRIME = 7_046_029_254_386_353_139


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a weighted mix of ``volume`` times the corpus word count.

    ``weights`` is either a mapping from source to weight (missing sources get 0) or a sequence cycled
    over the sources in code-point order, nulls last. Each source is capped at ``max_epochs`` times its
    own word count, and any shortfall is redistributed among the other sources.
    """

    weights: Sequence[float] | Mapping[str | None, float]
    volume: float = 1.0
    max_epochs: int = 1
    block_words: int = 2048
    shard_blocks: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.volume) < 0:
            raise ValueError(
                "there must be weights, and neither they nor the volume may be negative"
            )
        if min(self.max_epochs, self.block_words, self.shard_blocks) < 1:
            raise ValueError(
                "max_epochs, block_words and shard_blocks must be at least 1"
            )


class MixPlan(NamedTuple):
    """The sampled word counts and block layout of a mix.

    ``documents`` has ``doc_id``, ``source`` and the word counts ``size``, ``source_size``, ``target`` and ``taken``.
    ``layout`` has one row per document segment in a block: the block's ``shard`` and ``position`` in the shard,
    and the segment's ``offset`` in the block, ``doc_id``, ``version``, ``epoch``, ``first_word`` and ``n_words``.
    """

    documents: DataFrame
    layout: DataFrame


def mix_sources(docs: DataFrame, config: MixConfig) -> MixPlan:
    """Plan a mix that meets each source's target word count exactly. Deterministic for a given config.

    At most one document per source is truncated. A null source is treated as a separate source.
    Null and blank texts have size 0 and are never sampled; very long texts span several blocks.
    Duplicate rows are treated as separate documents. Rows with a null id and all other columns
    are dropped. Empty input produces an empty mix.
    """
    require_columns(docs, ["source"], "the table of documents")
    doc_sizes, corpus_metrics = materialise_with_metrics(
        select_texts(docs, "string(source) AS source").selectExpr(
            "monotonically_increasing_id() AS row",
            "doc_id",
            TEXT_VERSION_SQL,
            "source",
            f"bigint(regexp_count(text, {_WORD_PATTERN})) AS size",
        ),
        rows="count(*)",
    )
    sources, source_metrics = materialise_with_metrics(
        _compute_targets(doc_sizes, config), blocks="sum(blocks)"
    )
    source_lookup = broadcast(sources.withColumnRenamed("source", "name"))
    docs_with_targets = doc_sizes.join(source_lookup, expr("source <=> name"))

    n_shards = max(1, -(-(source_metrics["blocks"] or 0) // config.shard_blocks))
    segments = _split_at_block_boundaries(
        _with_stream_offsets(docs_with_targets, corpus_metrics["rows"], config.seed),
        config,
    )
    layout = segments.join(
        _assign_blocks_to_shards(sources, n_shards, config.seed).hint("merge"),
        ["source_no", "block"],
    )
    sampled_counts = aggregate(layout, ["row"], taken="sum(n_words)")
    return MixPlan(
        docs_with_targets.join(sampled_counts.hint("merge"), "row", "left").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        ),
        layout.select(
            "shard",
            "position",
            "offset",
            "doc_id",
            "version",
            "epoch",
            "first_word",
            "n_words",
        ),
    )


def mixed_blocks(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the training blocks, each with its ``shard``, ``position`` and document segments (``texts``).

    ``plan`` must have been built from ``docs``. Rows are partitioned by shard and sorted by position.
    Segments preserve the whitespace that follows each word.
    """
    join_keys = ["doc_id", "version"]
    doc_segments = aggregate(
        plan.layout,
        join_keys,
        parts="collect_list(struct(shard, position, offset, first_word, n_words))",
    )
    # Duplicate rows are interchangeable, so one copy supplies the segments for all of them.
    texts = (
        select_texts(docs)
        .selectExpr("*", TEXT_VERSION_SQL)
        .dropDuplicates(join_keys)
        .join(doc_segments.hint("merge"), join_keys)
    )
    tokenized = texts.selectExpr(
        rf"regexp_extract_all(text, {_WORD_PATTERN} || r'[\x20\x09-\x0D]*', 0) AS words",
        "parts",
    )
    segments = tokenized.selectExpr("words", "inline(parts)").selectExpr(
        "shard",
        "position",
        "offset",
        "array_join(slice(words, int(first_word) + 1, int(n_words)), '') AS text",
    )
    sorted_texts_sql = "sort_array(collect_list(struct(offset, text))).text"
    blocks = aggregate(
        segments.repartition("shard"), ["shard", "position"], texts=sorted_texts_sql
    )
    return blocks.sortWithinPartitions("shard", "position")


def mixed_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row of ``docs``, with all its columns, once for every time the mix samples it.

    A truncated copy (at most one per source) counts if at least half of it is sampled. Rows with
    the same id split their copies equally. See ``mix_sources`` for other edge cases.
    """
    nonempty_docs = mix_sources(docs, config).documents.filter("size > 0")
    copy_counts = aggregate(
        nonempty_docs, ["doc_id"], copies="int(round(sum(taken) / sum(size)))"
    ).filter("copies > 0")
    sampled_ids = materialise(
        copy_counts.selectExpr("explode(array_repeat(doc_id, copies)) AS chosen")
    ).hint("merge")
    return docs.join(sampled_ids, docs["doc_id"] == sampled_ids["chosen"]).select(
        docs["*"]
    )


def _compute_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``source_no``, ``source_size`` and ``target``, plus the target in ``words`` and ``blocks``."""
    source_sizes, metrics = materialise_with_metrics(
        aggregate(doc_sizes, ["source"], source_size="sum(size)"), sources="count(*)"
    )
    if metrics["sources"] > MAX_SOURCES:
        raise ValueError(
            f"{metrics['sources']} sources are too many to weigh; group them into at most {MAX_SOURCES}"
        )
    numbered = with_columns(
        source_sizes, source_no="row_number() OVER (ORDER BY source NULLS LAST) - 1"
    )
    weighted = with_columns(
        numbered, cap=f"{config.max_epochs}D * source_size"
    ).withColumn("weight", _source_weight(config))
    # Water-filling: sources reach their caps in this order. Assuming only the preceding sources are capped
    # gives each row a lower bound on the words per unit of weight, and the bound is exact for one row.
    window_prefix = (
        "ORDER BY try_divide(cap, weight) NULLS LAST, source_no ROWS BETWEEN"
    )
    level_sql = f"""try_divide(
        {config.volume}D * sum(source_size) OVER ()
            - coalesce(sum(cap) OVER ({window_prefix} UNBOUNDED PRECEDING AND 1 PRECEDING), 0),
        sum(weight) OVER ({window_prefix} CURRENT ROW AND UNBOUNDED FOLLOWING))"""
    targets = with_columns(
        with_columns(weighted, level=level_sql),
        target="least(cap, weight * coalesce(max(level) OVER (), 0))",
    )
    targets = with_columns(
        targets.drop("cap", "weight", "level"), words="bigint(round(target))"
    )
    return with_columns(
        targets, blocks=f"(words + {config.block_words - 1}) DIV {config.block_words}"
    )


def _source_weight(config: MixConfig) -> Column:
    if not isinstance(config.weights, Mapping):
        return get(
            lit([float(weight) for weight in config.weights]),
            col("source_no") % len(config.weights),
        )
    source_weights = {
        name: float(weight)
        for name, weight in config.weights.items()
        if name is not None
    }
    weight_map = map_from_arrays(
        lit(list(source_weights)).cast("array<string>"),
        lit(list(source_weights.values())),
    )
    null_source_weight = when(isnull("source"), float(config.weights.get(None, 0)))
    return coalesce(null_source_weight, try_element_at(weight_map, "source"), lit(0.0))


def _with_stream_offsets(docs: DataFrame, n_rows: int, seed: int) -> DataFrame:
    """Add ``start``, the word offset of each document in its source's shuffled stream.

    The stream is split into about ``sqrt(n_rows)`` buckets. One window runs within each bucket and another
    over the bucket totals, so neither pulls a large source into a single task.
    """
    hashed = with_columns(docs.filter("size > 0"), lot=f"xxhash64({seed}L, doc_id)")
    hashed = with_columns(
        hashed, bucket=f"shiftright(lot, {64 - max(1, isqrt(n_rows).bit_length())})"
    )
    bucket_offsets = aggregate(
        hashed, ["source_no", "bucket"], total="sum(size)"
    ).selectExpr(
        "source_no",
        "bucket",
        "sum(total) OVER (PARTITION BY source_no ORDER BY bucket) - total AS before",
    )
    cumsum_sql = "sum(size) OVER (PARTITION BY source_no, bucket ORDER BY lot, doc_id, size, row)"
    return with_columns(
        hashed.join(bucket_offsets.hint("merge"), ["source_no", "bucket"]),
        start=f"before + {cumsum_sql} - size",
    )


def _split_at_block_boundaries(streams: DataFrame, config: MixConfig) -> DataFrame:
    """Split each epoch's copy of a document into segments at block boundaries, truncating at the source's target."""
    block_size = config.block_words
    copies = with_columns(
        streams, epoch=f"explode(sequence(0, {config.max_epochs - 1}))"
    )
    copies = with_columns(copies, start="start + epoch * source_size").filter(
        "start < words"
    )
    copies = with_columns(copies, stop="least(start + size, words)")
    segments = with_columns(
        copies,
        block=f"explode(sequence(start DIV {block_size}, (stop - 1) DIV {block_size}))",
    )
    segment_start_sql = f"greatest(start, block * {block_size})"
    return with_columns(
        segments,
        offset=f"{segment_start_sql} % {block_size}",
        first_word=f"{segment_start_sql} - start",
        n_words=f"least(stop, (block + 1) * {block_size}) - {segment_start_sql}",
    )


def _assign_blocks_to_shards(sources: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Assign a ``shard`` and ``position`` to each ``block`` of each ``source_no``."""
    shard_quotas = split_quotas(sources, n_shards, seed).repartition("shard")
    slots = shard_quotas.selectExpr(
        "shard",
        "source_no",
        "explode(sequence(first_slot, first_slot + blocks - 1)) AS slot",
    )
    shuffle_window = (
        f"PARTITION BY shard ORDER BY xxhash64({seed}L, source_no, slot), source_no"
    )
    return slots.join(
        broadcast(sources.select("source_no", "blocks")), "source_no"
    ).selectExpr(
        "source_no",
        f"bigint(pmod(CAST(slot AS decimal(18)) * {_PRIME}BD + xxhash64({seed}L, source_no), blocks)) AS block",
        "shard",
        f"row_number() OVER ({shuffle_window}) - 1 AS position",
    )
