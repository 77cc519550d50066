"""Tests for signature trees, connected components and near-duplicate grouping."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    Document,
    edge_case_documents,
    replace_random_words,
    frame,
    filter_valid_documents,
    ascii_lower,
    generate_text,
    sorted_rows,
    split_words,
)
from tierfold.llm import signature_tree
from tierfold.llm.components import connected_components
from tierfold.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)


def brute_force_components(nodes, edges):
    groups = {node: {node} for node in nodes}
    for src, dst, *_ in edges:
        if groups[src] is not groups[dst]:
            merged = groups[src] | groups[dst]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def brute_force_similar_pairs(sets, threshold):
    pairs = (
        (a, b, len(x & y), len(x | y)) for (a, x), (b, y) in combinations(sets, 2) if x
    )
    return [
        (a, b, overlap, union_size)
        for a, b, overlap, union_size in pairs
        if overlap >= threshold * union_size
    ]


def shingle_sets(documents, similarity):
    def extract_shingles(text):
        words = split_words(ascii_lower(text))
        width = similarity.shingle_words
        return frozenset(
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        )

    return [
        (document.doc_id, extract_shingles(document.text))
        for document in filter_valid_documents(documents)
    ]


def brute_force(documents, similarity):
    sets = shingle_sets(documents, similarity)
    components = brute_force_components(
        dict(sets), brute_force_similar_pairs(sets, similarity.threshold)
    )
    return sorted(
        (doc_id, len(shingles), components[doc_id]) for doc_id, shingles in sets
    )


def make_corpus():
    rng = random.Random(5)
    frequent_text = generate_text(rng, 120)
    template = generate_text(rng, 80)
    chain = [generate_text(rng, 150)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 3))
    # A Jaccard similarity of 40/50 shingles is exactly at the threshold; 40/51 is just below it.
    at_threshold, below_threshold = (
        [f"{prefix}{i}" for i in range(55)] for prefix in "pq"
    )
    texts = [
        " ".join(at_threshold[:44]),
        " ".join(at_threshold[:54]),
        " ".join(below_threshold[:44]),
        " ".join(below_threshold),
        *chain,
        *[frequent_text] * 30,
    ]
    texts += [
        replace_random_words(rng, frequent_text, rng.randint(1, 4)) for _ in range(70)
    ]
    texts += [f"{template} {generate_text(rng, rng.randint(6, 18))}" for _ in range(50)]
    texts += [generate_text(rng, rng.randint(1, 60)) for _ in range(40)]
    return [
        Document(*row) for row in enumerate(rng.sample(texts, len(texts)))
    ] + edge_case_documents(5_000)


@settings(deadline=None)
@given(
    st.randoms(use_true_random=True),
    st.integers(1, 60),
    st.sampled_from([1, 512]),
    st.integers(3, 10),
)
def test_signature_tree_matches_brute_force(
    rng, num_sets, bitmap_words, threshold_tenths
):
    threshold = Fraction(threshold_tenths, 10)
    bases = [rng.sample(range(300), rng.randint(1, 120)) for _ in range(4)]
    sampled_bases = rng.choices(bases, k=num_sets)
    sets = [
        {token for token in base if rng.random() < 0.9} | {rng.randrange(999)}
        for base in sampled_bases
    ]
    args = [np.array(sorted(tokens)) for tokens in sets], np.arange(num_sets), threshold
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(signature_tree, "MAX_BITMAP_WORDS", bitmap_words)
        spanning_edges, all_edges = (
            list(signature_tree.find_links(*args, spanning))
            for spanning in (True, False)
        )
    expected = brute_force_similar_pairs(enumerate(sets), threshold)
    assert sorted(all_edges) == expected
    assert brute_force_components(
        range(num_sets), spanning_edges
    ) == brute_force_components(range(num_sets), expected)


def test_signature_tree_prunes_most_comparisons(monkeypatch):
    comparisons = []
    original_overlap = signature_tree._overlap
    monkeypatch.setattr(
        signature_tree,
        "_overlap",
        lambda *pair: comparisons.append(1) or original_overlap(*pair),
    )
    sets = [np.append(np.arange(100) + 1000 * (i % 10), 50_000 + i) for i in range(500)]
    assert (
        len(list(signature_tree.find_links(sets, np.arange(500), Fraction(4, 5), True)))
        == len(comparisons)
        == 490
    )


def test_connected_components_of_path_and_star_graphs_across_partitions(strained):
    nodes = random.Random(6).sample(range(1000), 400)
    edges = [*zip(nodes[:40], nodes[1:41]), *((nodes[50], node) for node in nodes[50:])]
    edges_df = strained.createDataFrame(edges, "one long, other long").repartition(8)
    expected = [
        pair
        for pair in brute_force_components(nodes, edges).items()
        if pair[0] != pair[1]
    ]
    assert sorted_rows(
        connected_components(edges_df, task_links=20), "doc_id", "component_id"
    ) == sorted(expected)


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(part_documents=3),
        SimilarityConfig(2, Fraction(1, 2), part_shingles=500),
    ],
    ids=["usual", "tiny_trees", "loose_bigrams"],
)
def test_near_duplicate_groups_match_brute_force(spark, similarity):
    result_df = near_duplicate_groups(frame(spark, make_corpus()), similarity)
    assert sorted_rows(
        result_df, "doc_id", "n_shingles", "component_id"
    ) == brute_force(make_corpus(), similarity)


def test_similar_pairs_returns_all_edges_between_distinct_sets(spark):
    documents = [
        document for document in make_corpus() if document.doc_id not in (9007, 9010)
    ]
    sets = sorted(shingle_sets(documents, SimilarityConfig()))
    canonical_ids = {
        shingles: doc_id for doc_id, shingles in reversed(sets) if shingles
    }
    expected = brute_force_similar_pairs(
        [pair for pair in sets if canonical_ids.get(pair[1]) == pair[0]], Fraction(4, 5)
    )

    edges_df, duplicates_df = similar_pairs(
        frame(spark, documents), SimilarityConfig(part_documents=5)
    )
    assert sorted_rows(edges_df, "*") == expected
    assert sorted_rows(duplicates_df, "*") == [
        (doc_id, canonical_ids[shingles])
        for doc_id, shingles in sets
        if canonical_ids.get(shingles, doc_id) != doc_id
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = frame(spark, make_corpus())
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted_rows(deduplicated_df, "doc_id") == sorted(
        {row[2:] for row in brute_force(make_corpus(), SimilarityConfig())}
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(frame(spark, [])).collect() == []
