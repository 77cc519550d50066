"""Tests for the self-attention language model and the unigram baseline."""

import random
from collections import Counter
from dataclasses import replace
from itertools import pairwise
from math import log10

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    Document,
    edge_case_documents,
    frame,
    filter_valid_documents,
    ascii_lower,
    generate_text,
    sorted_rows,
    split_words,
)
from tierfold.llm.attention import Network, approx_exp2_bits, linear_exp2
from tierfold.llm.language_model import (
    AttentionModel,
    score_with_attention,
    train_attention_model,
    with_subwords,
)
from tierfold.llm.subwords import SubwordEncoder, tokenizer_file
from tierfold.llm.token_classes import TokenClasses, embedding_rows, cluster_tokens
from tierfold.llm.unigram import compute_unigram_scores

TINY_NETWORK = Network(rows=9, width=5, classes=4, window=6, stride=4)
VOCABULARY_SIZE = 11


def tiny_model():
    bigram_counts = np.random.default_rng(13).integers(
        0, 9, (TINY_NETWORK.rows, TINY_NETWORK.rows)
    )
    token_classes = TokenClasses.from_counts(
        np.array([5, 0, 90, 3, 3, 40, 1, 0, 7, 2, 9, 4]), bigram_counts, TINY_NETWORK
    )
    return AttentionModel(
        TINY_NETWORK, token_classes, np.dtype("<u2"), TINY_NETWORK.initial()
    )


def next_token_probability(model, context, token):
    """Compute the reference probability of a single token given ``context``, using plain loops and no attention mask."""
    weights = model.network._weights(model.parameters)
    inputs = [
        weights.embeddings[model.tokens.rows[prev_token]]
        for prev_token in reversed(context)
    ]
    query = inputs[0] @ weights.query / model.network.width
    scores = [
        query @ key + weights.distance[distance] for distance, key in enumerate(inputs)
    ]
    attention_output = np.average(
        inputs, axis=0, weights=linear_exp2(approx_exp2_bits(np.array(scores)))
    )
    hidden = np.maximum(attention_output @ weights.value + inputs[0], 0)
    exp_logits = linear_exp2(approx_exp2_bits(hidden @ weights.output + weights.prior))
    return (
        exp_logits[model.tokens.classes[token]]
        / exp_logits.sum()
        * 10 ** model.tokens.log_shares[token]
    )


def test_batched_windows_score_each_token_once_with_causal_context():
    model, rng = tiny_model(), random.Random(14)
    sequences = [
        rng.choices(range(VOCABULARY_SIZE), k=size)
        for size in (0, 1, 3, 4, 5, 8, 0, 1300)
    ]
    expected = []
    for sequence in sequences:
        padded = [VOCABULARY_SIZE] * 3 + sequence + [VOCABULARY_SIZE]
        contexts = (padded[i - i % 4 : i + 3] for i in range(len(sequence) + 1))
        expected.append(
            sum(
                log10(next_token_probability(model, *pair))
                for pair in zip(contexts, padded[3:])
            )
        )
    scored = model.score(
        pa.array([np.array(sequence, "<u2").tobytes() for sequence in sequences])
    )
    assert scored["score"].to_pylist() == pytest.approx(expected, rel=2e-5)
    assert scored["n_subwords"].to_pylist() == [
        len(sequence) + 1 for sequence in sequences
    ]


def test_probabilities_sum_to_one():
    total = sum(
        next_token_probability(tiny_model(), [2, 5, 1], token)
        for token in range(VOCABULARY_SIZE + 1)
    )
    assert total == pytest.approx(1)


def test_gradient_matches_finite_differences():
    network = replace(TINY_NETWORK, exp2=lambda bits: np.exp2(bits / 2**23 - 127))
    rng = np.random.default_rng(15)
    parameters = network.initial().astype(float)
    batch = (rng.integers(0, 9, (3, 6)), rng.integers(-1, 4, (3, 4)))

    def compute_loss(perturbed_parameters):
        return -np.log2(network.probabilities(perturbed_parameters, *batch))[
            batch[1] >= 0
        ].sum()

    numerical_gradient = [
        (compute_loss(parameters + step) - compute_loss(parameters - step)) / 2e-6
        for step in 1e-6 * np.eye(len(parameters))
    ]
    assert network.gradient(parameters, *batch) == pytest.approx(
        numerical_gradient, abs=1e-5
    )


def test_clusters_tokens_by_shared_predecessors():
    rng = np.random.default_rng(18)
    true_classes = rng.integers(0, 4, 60)
    bigram_counts = rng.poisson(30 * (true_classes[:, None] == (true_classes + 1) % 4))
    classes = cluster_tokens(bigram_counts, 8)
    assert all(
        len(set(true_classes[classes == class_id])) == 1 for class_id in range(8)
    )


@pytest.mark.parametrize("count", [0, 7], ids=["unseen", "tied"])
def test_clustering_produces_no_empty_classes(count):
    assert set(cluster_tokens(np.full((12, 12), count), 4)) == {0, 1, 2, 3}


def test_token_classes_use_bigram_counts_from_all_documents(spark):
    rng = random.Random(19)
    network = Network(rows=64, classes=8)
    documents = [
        Document(doc_id, generate_text(rng, 30)) for doc_id in range(60)
    ] + edge_case_documents(2_000)
    encoder = SubwordEncoder.from_file(tokenizer_file("word_bpe_49k.json"))
    encoded_df = with_subwords(frame(spark, documents), encoder).checkpoint()
    sequences = [
        np.frombuffer(row.subwords, encoder.id_type).tolist()
        for row in encoded_df.collect()
    ]
    bigrams = [
        pair
        for sequence in sequences
        for pair in pairwise([encoder.size, *sequence, encoder.size])
    ]

    counts = np.bincount([token for _, token in bigrams])
    rows = embedding_rows(counts, network)
    bigram_counts = np.zeros((64, 64), np.int64)
    for prev_token, token in bigrams:
        bigram_counts[rows[token], rows[prev_token]] += 1
    expected = TokenClasses.from_counts(counts, bigram_counts, network)
    actual = train_attention_model(encoded_df, encoder, network, warm_up_steps=1).tokens
    assert np.array_equal(actual.classes, expected.classes)
    assert np.array_equal(actual.log_shares, expected.log_shares)


def test_attention_learns_non_adjacent_dependencies(spark):
    """The last word of each synthetic clause is determined by the subject two words earlier, which requires attention."""
    rng = random.Random(16)
    object_by_subject = {"cat": "milk", "dog": "bone", "bird": "seed", "cow": "grass"}

    def generate_clauses(is_regular):
        subjects = rng.choices(list(object_by_subject), k=40)
        return " ".join(
            f"{subject} likes {object_by_subject[subject if is_regular else rng.choice(list(object_by_subject))]}"
            for subject in subjects
        )

    documents = [
        Document(doc_id, generate_clauses(doc_id < 220)) for doc_id in range(240)
    ] + edge_case_documents()
    encoder = SubwordEncoder.from_file(tokenizer_file("word_bpe_49k.json"))
    encoded_df = with_subwords(frame(spark, documents), encoder).checkpoint()
    model = train_attention_model(
        encoded_df.filter("doc_id BETWEEN 0 AND 199"), encoder
    )
    rows = score_with_attention(encoded_df, model).collect()

    assert len(rows) == len(documents)
    assert all(-np.inf < row.score < 0 for row in rows)
    scores = {row.doc_id: row.score for row in rows}
    assert scores[9000] == scores[9001] == scores[9002]
    regular_scores, shuffled_scores = (
        [scores[doc_id] for doc_id in range(start, start + 20)] for start in (200, 220)
    )
    assert min(regular_scores) > max(-40 * log10(4) * 1.3, *shuffled_scores)


def test_training_and_scoring_handle_empty_input(spark):
    encoder = SubwordEncoder.from_file(tokenizer_file("word_bpe_49k.json"))
    empty_df, single_row_df = (
        with_subwords(frame(spark, documents), encoder)
        for documents in ([], [Document(1, "a text")])
    )
    model = train_attention_model(empty_df, encoder)
    assert score_with_attention(empty_df, model).collect() == []
    assert -99 < score_with_attention(single_row_df, model).first().score < 0
    assert compute_unigram_scores(frame(spark, []), "true").collect() == []


@pytest.mark.parametrize("learned_below", [9006, -(2**63)], ids=["most", "none"])
def test_unigram_scores_match_brute_force(spark, learned_below):
    rng = random.Random(17)
    documents = [
        Document(doc_id, generate_text(rng, 30).title()) for doc_id in range(90)
    ] + edge_case_documents(2_000)
    tokenized_docs = [
        (document.doc_id, [*split_words(ascii_lower(document.text)), None])
        for document in filter_valid_documents(documents)
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if doc_id < learned_below
        for token in tokens
    )
    total = counts.total()

    def log_probability(token):
        return log10((counts[token] + 1) / (total + len(counts) + 1))

    expected = [
        (
            doc_id,
            len(tokens),
            sum(counts[token] > 0 for token in tokens),
            total,
            sum(map(log_probability, tokens)),
        )
        for doc_id, tokens in tokenized_docs
    ]
    scores_df = compute_unigram_scores(
        frame(spark, documents), f"doc_id < {learned_below}"
    )
    actual = sorted_rows(
        scores_df, "doc_id", "n_tokens", "n_known", "train_tokens", "base_score"
    )
    assert actual == [(*row[:4], pytest.approx(row[4])) for row in sorted(expected)]
