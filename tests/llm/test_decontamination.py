"""Tests for benchmark overlap detection with spaced seeds, using synthetic benchmark items."""

import random
from itertools import combinations

import pytest
import regex

from tests.llm.corpora import (
    Document,
    edge_case_documents,
    replace_random_words,
    frame,
    filter_valid_documents,
    generate_text,
    sorted_rows,
)
from tierfold.llm.decontamination import (
    OverlapRule,
    contamination_report,
    decontaminate,
    find_overlaps,
)

RNG = random.Random(9)
BENCHMARK_ITEMS = [
    *enumerate(generate_text(RNG, size, "east") for size in (13, 40, 25, 9, 6)),
    (5, None),
    (6, ""),
]


def make_benchmark(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id long, text string")


def brute_force(documents):
    def tokenize(text):
        return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())

    for doc_id, text, *_ in filter_valid_documents(documents):
        doc_tokens = tokenize(text)
        for item_id, item_tokens in (
            (item_id, tokenize(item))
            for item_id, item in BENCHMARK_ITEMS
            if len(tokenize(item)) >= 7
        ):
            windows = []
            offsets = {
                pos - item_pos
                for item_pos, token in enumerate(item_tokens)
                for pos, doc_token in enumerate(doc_tokens)
                if doc_token == token
            }
            for offset in offsets:
                matches = [
                    pos
                    for pos, token in enumerate(item_tokens, offset)
                    if 0 <= pos < len(doc_tokens) and doc_tokens[pos] == token
                ]
                windows += [
                    [pos for pos in matches if start <= pos < start + 13]
                    for start in matches
                ]
            if overlaps := [
                window for window in windows if len(window) >= min(11, len(item_tokens))
            ]:
                yield doc_id, item_id, min(map(min, overlaps)), max(
                    map(max, overlaps)
                ), max(map(len, overlaps))


def make_corpus():
    rng = random.Random(10)
    words = BENCHMARK_ITEMS[0][1].split()
    gap_positions = combinations(range(13), 2)
    leaks = [
        " ".join("x" if i in gaps else word for i, word in enumerate(words))
        for gaps in gap_positions
    ]
    leaks += [
        replace_random_words(rng, text, min(num_edits, 6 * len(text) // 99))
        for _, text in BENCHMARK_ITEMS[:5]
        for num_edits in range(0, 16)
    ]
    leaks += [
        BENCHMARK_ITEMS[2][1].upper().replace(" ", " -\n"),
        " ".join(BENCHMARK_ITEMS[1][1].split()[5:15]),
    ]
    texts = [
        f"{generate_text(rng, rng.randint(0, 9))} {leak} {generate_text(rng, rng.randint(0, 9))}"
        for leak in leaks
    ]
    texts.append(f"{generate_text(rng, 20_000)} {BENCHMARK_ITEMS[1][1]}")
    return [Document(*row) for row in enumerate(texts)] + edge_case_documents(500)


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_overlaps_match_brute_force_with_and_without_broadcast(request, session):
    spark = request.getfixturevalue(session)
    actual = sorted_rows(
        find_overlaps(
            frame(spark, make_corpus()),
            make_benchmark(spark, BENCHMARK_ITEMS + BENCHMARK_ITEMS[:2]),
        ),
        "*",
    )
    assert actual == sorted(brute_force(make_corpus()))
    assert {row[0] for row in actual} >= set(range(78))


def test_clean_documents_are_reported_and_kept(spark):
    docs = frame(spark, make_corpus())
    contaminated_ids = {row[0] for row in brute_force(make_corpus())}
    expected = sorted(
        (document.doc_id, document.doc_id in contaminated_ids)
        for document in filter_valid_documents(make_corpus())
    )
    assert (
        sorted_rows(
            contamination_report(docs, make_benchmark(spark)), "doc_id", "contaminated"
        )
        == expected
    )
    clean_df = decontaminate(docs, make_benchmark(spark))
    assert clean_df.columns == docs.columns
    assert sorted_rows(clean_df, "doc_id") == [
        (doc_id,) for doc_id, is_contaminated in expected if not is_contaminated
    ]


def test_empty_tables(spark):
    assert contamination_report(frame(spark, []), make_benchmark(spark)).collect() == []
    report_df = contamination_report(
        frame(spark, make_corpus()[:1]), make_benchmark(spark, [])
    )
    assert sorted_rows(report_df, "*") == [(0, False, 0, 0)]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        OverlapRule(masks=("######",))
