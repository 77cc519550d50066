"""Held-out accuracy tests for the language, quality and toxicity classifiers, using synthetic insults and junk."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from tests.llm.corpora import (
    SYLLABLES,
    Document,
    edge_case_documents,
    frame,
    generate_text,
)
from tierfold.llm import string_kernel
from tierfold.llm.language_id import (
    LanguageDictionaries,
    build_dictionaries,
    identify_languages,
)
from tierfold.llm.quality import score_quality, train_quality_model
from tierfold.llm.svm import Example, fit_hyperplane
from tierfold.llm.toxicity import score_toxicity, train_toxicity_model

INSULTS = ["idiot", "moron", "pathetic", "worthless", "stupid"]
TRAIN_SIZE = 400


def insert_word(chance, text, word):
    words = text.split()
    words.insert(chance.randint(0, len(words)), word)
    return " ".join(words)


def junk(chance, text):
    words = text.split()
    return chance.choice(
        [
            " | ".join(words),
            "!! ".join(words).upper(),
            " ".join([words[0]] * len(words)),
        ]
    )


def make_labelled_corpus(spark, corrupt_fn, corrupted_label):
    """Build 600 documents, corrupting every fifth. Label the first ``TRAIN_SIZE`` and add edge-case labels."""
    rng = random.Random(11)
    texts = [generate_text(rng, rng.randint(10, 150)) for _ in range(600)]
    documents = [
        Document(doc_id, corrupt_fn(rng, text) if doc_id % 5 == 0 else text)
        for doc_id, text in enumerate(texts)
    ]
    true_labels = {
        doc_id: int((doc_id % 5 == 0) == corrupted_label) for doc_id in range(600)
    }
    labels = [
        *list(true_labels.items())[:TRAIN_SIZE],
        (1, true_labels[1]),
        (2, None),
        (None, 1),
        (5555, 1),
        (9000, 1 - true_labels[0]),
    ]
    return (
        frame(spark, documents + edge_case_documents()),
        spark.createDataFrame(labels, "doc_id long, label int"),
        true_labels,
    )


def assert_accurate(scored_df, docs, true_labels):
    rows = scored_df.collect()
    assert len(rows) == docs.count()
    assert sorted(scored_df.columns) == sorted(docs.columns)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert len({row.score for row in rows if row.doc_id in (9000, 9001, 9002)}) == 1
    assert (
        np.mean(
            [
                row.predicted == true_labels[row.doc_id]
                for row in rows
                if row.doc_id in range(TRAIN_SIZE, 600)
            ]
        )
        >= 0.98
    )


def predictions(model, *texts):
    return model.classify(pa.array(texts))["predicted"].to_pylist()


@pytest.fixture(scope="module")
def toxicity(spark):
    docs, labels, true_labels = make_labelled_corpus(
        spark,
        lambda chance, text: insert_word(chance, text, chance.choice(INSULTS)),
        True,
    )
    return train_toxicity_model(docs, labels), docs, true_labels


def test_toxicity_is_accurate_on_held_out_documents(toxicity):
    model, docs, true_labels = toxicity
    assert_accurate(score_toxicity(docs, model), docs, true_labels)


@pytest.mark.parametrize(
    "disguise",
    ["I.d.i.o.t", "m o r o n", "pathxetic", "worth-less", "stuupid", "wo3rthlqess"],
)
def test_detects_obfuscated_insults(toxicity, disguise):
    assert predictions(toxicity[0], f"ther {disguise} oning.", "ther oning.") == [1, 0]


def test_detects_single_insult_at_end_of_long_text(toxicity):
    text = generate_text(random.Random(12), 50_000)
    assert predictions(toxicity[0], text, text.replace(".", ""), f"{text} idiot") == [
        0,
        0,
        1,
    ]


def test_boilerplate_does_not_dominate_clean_sentence_sample(spark):
    docs, labels, true_labels = make_labelled_corpus(
        spark,
        lambda chance, text: insert_word(chance, text, chance.choice(INSULTS)),
        True,
    )
    docs = docs.withColumn(
        "text",
        expr("IF(doc_id BETWEEN 0 AND 599, text || '. idiom morons worth', text)"),
    )
    assert_accurate(
        score_toxicity(docs, train_toxicity_model(docs, labels, sentences=200)),
        docs,
        true_labels,
    )


def test_kernel_and_nystroem_features_match_brute_force():
    def extract_features(word):
        padded = string_kernel.OPENING + word + string_kernel.CLOSING
        weights = Counter()
        for positions in combinations(range(len(padded)), string_kernel.LENGTH):
            if (
                skipped := positions[-1] - positions[0] + 1 - len(positions)
            ) <= string_kernel.MAX_SKIPPED:
                weights["".join(padded[i] for i in positions)] += (
                    string_kernel.DECAY**skipped
                )
        return Counter(
            {
                key: weight / np.linalg.norm(list(weights.values()))
                for key, weight in weights.items()
            }
        )

    words = ["idiot", "idxiot", "a", "aaaaaa", "été", "😀x", "moron"]
    vectors = [extract_features(word) for word in words]
    dot_products = [
        [sum(x[key] * y[key] for key in x) for y in vectors[:5]] for x in vectors
    ]
    expected = np.array(dot_products) ** string_kernel.DEGREE
    landmarks = string_kernel.Landmarks.of([word.encode() for word in words[:5]])
    kernel = landmarks.kernel([word.encode() for word in words])
    assert kernel == pytest.approx(expected, abs=1e-5)
    nystroem_features = kernel @ landmarks.whitening()
    assert nystroem_features @ nystroem_features[:5].T == pytest.approx(
        expected, abs=1e-4
    )


def test_quality_is_accurate_on_held_out_documents(spark):
    docs, labels, true_labels = make_labelled_corpus(spark, junk, False)
    assert_accurate(
        score_quality(docs, train_quality_model(docs, labels, sample_features=50_000)),
        docs,
        true_labels,
    )


def test_coordinate_descent_finds_max_margin_hyperplane():
    points = np.array([[2.0, 0], [3, 5], [4, -3], [-2, 0], [-5, 1]])
    hyperplane = fit_hyperplane(
        [Example(slice(None), point) for point in points],
        points[:, 0] > 0,
        2,
        100,
        tolerance=1e-9,
    )
    assert (*hyperplane.weights, hyperplane.bias) == pytest.approx(
        (0.5, 0, 0), abs=1e-6
    )


@pytest.mark.parametrize(
    "train, score",
    [(train_quality_model, score_quality), (train_toxicity_model, score_toxicity)],
)
@pytest.mark.parametrize(
    "labels, expected", [([], 0), ([(1, 1)], 1)], ids=["no_labels", "one_class"]
)
def test_prediction_is_constant_with_fewer_than_two_classes(
    spark, train, score, labels, expected
):
    docs = frame(spark, [Document(1, "some text"), Document(2, None)])
    model = train(docs, spark.createDataFrame(labels, "doc_id long, label int"))
    assert [row.predicted for row in score(docs, model).collect()] == [expected] * 2
    assert score(frame(spark, []), model).collect() == []


def test_language_id_is_accurate_on_held_out_documents(spark):
    rng = random.Random(13)
    languages = rng.choices(list(SYLLABLES), [6, 3, 1], k=600)
    documents = [
        Document(doc_id, generate_text(rng, rng.randint(8, 200), lang), lang)
        for doc_id, lang in enumerate(languages)
    ]
    docs = frame(spark, documents + edge_case_documents())
    dictionaries = build_dictionaries(
        docs.filter(f"doc_id NOT BETWEEN {TRAIN_SIZE} AND 600"), excerpts=50
    )
    rows = identify_languages(docs, dictionaries).collect()

    assert len(rows) == docs.count()
    assert all(0 <= row.score <= 1 for row in rows)
    assert {row.doc_id for row in rows if row.lang_pred == "und" and row.rejected} == {
        9000,
        9001,
        9002,
        9003,
    }
    eval_rows = [
        row for row in rows if row.doc_id in (*range(TRAIN_SIZE, 600), 9005, 9007, None)
    ]
    assert (
        np.mean([row.lang_pred == row.lang and not row.rejected for row in eval_rows])
        >= 0.99
    )


def test_tie_predicts_first_language_and_is_rejected():
    identical_dictionaries = LanguageDictionaries(
        {"a": b"the same words " * 9, "b": b"the same words " * 9}, min_margin=0.005
    )
    assert identical_dictionaries.classify(pa.array(["the same"])).to_pylist() == [
        {"lang_pred": "a", "score": 0, "rejected": True}
    ]


def test_empty_dictionaries_predict_undetermined(spark):
    empty_dictionaries = build_dictionaries(frame(spark, []))
    assert (
        identify_languages(frame(spark, [Document(1, "text")]), empty_dictionaries)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_languages(frame(spark, []), empty_dictionaries).collect() == []
