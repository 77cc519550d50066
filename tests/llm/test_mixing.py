"""Tests for the hypergeometric splitting tree and weighted source mixing."""

import random
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import cycle
from math import comb

import pytest

from tests.llm.corpora import (
    Document,
    edge_case_documents,
    frame,
    filter_valid_documents,
    generate_text,
    sorted_rows,
    split_words,
)
from tierfold.llm.mixing import MixConfig, mix_sources, mixed_blocks, mixed_documents
from tierfold.llm.splitting_tree import hypergeometric, split_quotas

RECIPE = MixConfig((3, 1, 2), volume=1.5, max_epochs=2, block_words=50, shard_blocks=16)


def make_corpus():
    rng = random.Random(8)
    sources = rng.choices(["web", "Books", "code", "é", None], [20, 2, 8, 1, 3], k=300)
    documents = [
        Document(doc_id, generate_text(rng, rng.randint(1, 60)), source=name)
        for doc_id, name in enumerate(sources)
    ]
    return documents + edge_case_documents(700)


def expected_targets(sizes, config):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = dict(zip(names, cycle(config.weights)))
    capped_targets = {}
    while True:
        remaining = config.volume * sum(sizes.values()) - sum(capped_targets.values())
        shares = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        over_cap = [
            name for name in weights if shares[name] > config.max_epochs * sizes[name]
        ]
        if not over_cap:
            return capped_targets | shares
        for name in over_cap:
            capped_targets[name] = config.max_epochs * sizes[name]
            del weights[name]


@pytest.mark.parametrize(
    "population, marked, draws",
    [(20, 7, 12), (10, 9, 8), (5000, 2000, 1500), (6, 6, 0)],
)
def test_draws_follow_hypergeometric_distribution(spark, population, marked, draws):
    samples_df = spark.range(20_000).selectExpr(
        hypergeometric(f"{population}L", f"{marked}L", f"{draws}L", "id")
    )
    counts = Counter(samples_df.toArrow().column(0).to_pylist())
    cdf_error = 0
    for k in range(min(marked, draws) + 1):
        cdf_error += counts[k] / 20_000 - comb(marked, k) * comb(
            population - marked, draws - k
        ) / comb(population, draws)
        assert abs(cdf_error) < 0.015


def test_split_quotas_assigns_each_slot_once_and_balances_shards(spark):
    quotas = {0: 5000, 1: 1, 2: 0, 3: 777}
    allocations = split_quotas(
        spark.createDataFrame(quotas.items(), "source_no int, blocks long"), 150, seed=1
    ).collect()
    slots = [
        (row.source_no, row.first_slot + offset)
        for row in allocations
        for offset in range(row.blocks)
    ]
    assert sorted(slots) == [
        (source, slot) for source, blocks in quotas.items() for slot in range(blocks)
    ]
    shard_sizes = Counter(row.shard for row in allocations for _ in range(row.blocks))
    assert (sorted(shard_sizes), set(shard_sizes.values())) == (
        list(range(150)),
        {38, 39},
    )
    assert len({row.blocks for row in allocations if row.source_no == 3}) > 5


def test_each_source_meets_target_in_full_disjoint_blocks(spark):
    mix = mix_sources(frame(spark, make_corpus()), RECIPE)
    source_sizes = Counter()
    sampled_sizes = Counter()
    for document in filter_valid_documents(make_corpus()):
        source_sizes[document.source] += len(split_words(document.text))
    targets = expected_targets(source_sizes, RECIPE)
    rows = mix.documents.collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (d.doc_id, len(split_words(d.text)))
        for d in filter_valid_documents(make_corpus())
    )
    for row in rows:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 2 * row.size
        sampled_sizes[row.source] += row.taken
    assert sampled_sizes == pytest.approx(targets, abs=0.5)

    blocks = defaultdict(list)
    for segment in mix.layout.collect():
        blocks[segment.shard, segment.position] += range(
            segment.offset, segment.offset + segment.n_words
        )
    assert all(
        sorted(offsets) == list(range(len(offsets))) for offsets in blocks.values()
    )
    assert sum(
        len(offsets) != RECIPE.block_words for offsets in blocks.values()
    ) <= len(source_sizes)
    assert all(
        position == 0 or (shard, position - 1) in blocks for shard, position in blocks
    )
    assert sum(map(len, blocks.values())) == sampled_sizes.total()


def test_blocks_for_two_epochs_contain_every_word_twice(spark):
    docs = frame(spark, make_corpus())
    mix = mix_sources(docs, replace(RECIPE, volume=2))
    blocks = [
        split_words(" ".join(row.texts)) for row in mixed_blocks(docs, mix).collect()
    ]
    assert max(map(len, blocks)) == RECIPE.block_words
    expected = [
        word
        for document in filter_valid_documents(make_corpus())
        for word in split_words(document.text)
    ]
    assert Counter(word for block in blocks for word in block) == Counter(expected * 2)


def test_mix_depends_on_seed_but_not_partitioning(spark):
    def collect_layout(docs, config):
        return sorted_rows(mix_sources(docs, config).layout, "*")

    docs = frame(spark, make_corpus())
    assert (
        collect_layout(docs.repartition(7), RECIPE)
        == collect_layout(docs, RECIPE)
        != collect_layout(docs, replace(RECIPE, seed=1))
    )


def test_named_weights_upsample_and_downsample_whole_documents(spark):
    sources = ["rare"] * 10 + ["common"] * 80 + [None] * 20 + ["unwanted"] * 10
    docs = frame(
        spark,
        [
            Document(doc_id, "five words in each text", source=name)
            for doc_id, name in enumerate(sources)
        ],
    )
    mixed_df = mixed_documents(
        docs, MixConfig({"rare": 5, "common": 3, None: 1}, volume=0.5, max_epochs=2)
    )
    assert mixed_df.columns == docs.columns
    assert Counter(row.source for row in mixed_df.collect()) == {
        "rare": 20,
        "common": 30,
        None: 10,
    }


@pytest.mark.parametrize(
    "documents", [[], [Document(1, None), Document(2, " ")]], ids=["empty", "blank"]
)
def test_empty_or_blank_corpus_yields_empty_mix(spark, documents):
    mix = mix_sources(frame(spark, documents), RECIPE)
    assert sorted_rows(mix.documents, "doc_id", "target", "taken") == [
        (row.doc_id, 0, 0) for row in documents
    ]
    assert mix.layout.collect() == []
