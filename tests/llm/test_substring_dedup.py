"""Tests for difference-cover suffix sorting and substring deduplication."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    Document,
    edge_case_documents,
    replace_random_words,
    frame,
    filter_valid_documents,
    generate_text,
)
from tierfold.llm import substring_dedup
from tierfold.llm.difference_cover import suffix_order, build_suffix_array
from tierfold.llm.substring_dedup import (
    max_anchor_distance,
    find_anchors,
    remove_repeated_substrings,
)


def brute_force(documents, width):
    texts = [
        (document.doc_id, document.text.encode())
        for document in filter_valid_documents(documents)
    ]
    window_counts = Counter(
        text[offset : offset + width]
        for _, text in texts
        for offset in range(len(text) - width + 1)
    )
    for doc_id, text in texts:
        duplicate_mask = np.zeros(len(text), bool)
        for offset in range(len(text) - width + 1):
            duplicate_mask[offset : offset + width] |= (
                window_counts[text[offset : offset + width]] > 1
            )
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(text)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        retained_bytes = np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes()
        yield doc_id, len(text), [(run[0], run[-1] + 1) for run in runs], retained_bytes


def assert_equals_brute_force(spark, documents, width, **options):
    rows = remove_repeated_substrings(
        frame(spark, documents), width, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, [*map(tuple, row.spans)], bytes(row.kept))
        for row in rows
    ]
    assert sorted(actual) == sorted(brute_force(documents, width))


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.integers(1, 3), min_size=1, max_size=12),
    st.integers(1, 12),
    st.randoms(),
    st.integers(1, 200),
)
def test_suffixes_are_sorted_to_given_depth(pattern, repeats, rng, depth):
    symbols = [symbol if rng.random() < 0.95 else 2 for symbol in pattern * repeats]
    order = suffix_order(np.array(symbols), depth).tolist()
    assert sorted(order) == list(range(len(symbols)))
    assert [symbols[offset : offset + depth] for offset in order] == sorted(
        symbols[offset : offset + depth] for offset in order
    )


def test_distributed_suffix_array_is_sorted(spark):
    rng = random.Random(0)
    contents = [
        b"a" * 40,
        b"\x00\xff",
        b"b",
        *(bytes(rng.choices(b"ab", k=size)) for size in range(60, 66)),
    ]
    suffixes = build_suffix_array(
        spark.createDataFrame(enumerate(contents), "piece int, content binary"), 20
    ).collect()
    assert sorted(row.slot for row in suffixes) == list(range(sum(map(len, contents))))
    prefixes = [
        contents[row.piece][row.offset :][:20]
        for row in sorted(suffixes, key=lambda row: row.slot)
    ]
    assert prefixes == sorted(prefixes)


@settings(deadline=None)
@given(
    st.lists(st.text("abé", max_size=90), max_size=5), st.integers(8, 50), st.booleans()
)
def test_every_window_has_content_defined_anchor(texts, width, is_dense):
    max_distance = 1 if is_dense else max_anchor_distance(width)
    anchors = find_anchors(pa.array(texts * 2, pa.string()), width, max_distance)
    encoded = [text.encode() for text in texts * 2]
    windows = [
        text[offset : offset + width]
        for text in encoded
        for offset in range(len(text) - width + 1)
    ]
    assert anchors.windows.max(initial=0) <= max_distance
    assert len(
        set(zip(windows, np.repeat(anchors.hashes, anchors.windows), strict=True))
    ) == len(set(windows))


def test_removes_only_repeats_meeting_minimum_length(spark):
    rng = random.Random(3)
    passage = generate_text(rng, 90, "south")
    original = generate_text(rng, 600)
    texts = [
        original,
        replace_random_words(rng, original, 9),
        "ab" * 100,
        "ab" * 99 + "cc",
        "z" * 201,
        "y" * 200,
    ]
    texts += [
        generate_text(rng, 20) + passage[rng.randrange(99) :] + generate_text(rng, 20)
        for _ in range(40)
    ]
    for size in (199, 200, 201):
        shared_text = generate_text(rng, 90)[:size]
        texts += [f"1{shared_text}2", f"3{shared_text}4"]
    # A string split across adjacent documents is not a duplicate, and a span may split a multi-byte character.
    full_text = generate_text(rng, 90)[:300]
    texts += [
        full_text[:150],
        full_text[150:],
        full_text,
        full_text[::-1] + "é",
        full_text[::-1] + "è",
    ]
    assert_equals_brute_force(
        spark, [Document(*row) for row in enumerate(texts)] + edge_case_documents(), 200
    )


def record_calls(monkeypatch, name):
    calls = []
    original = getattr(substring_dedup, name)
    monkeypatch.setattr(
        substring_dedup, name, lambda *args: calls.append(1) or original(*args)
    )
    return calls


def test_frequent_passage_is_split_across_tasks(spark, monkeypatch):
    rng = random.Random(18)
    split_calls, distributed_sort_calls = (
        record_calls(monkeypatch, name)
        for name in ("_divide_again", "_compare_across_cluster")
    )
    passage = generate_text(rng, 50, "east")
    texts = [
        f"{generate_text(rng, 20)} {passage} {generate_text(rng, 20)}"
        for _ in range(300)
    ]
    assert_equals_brute_force(
        spark,
        [Document(*row) for row in enumerate(texts + texts[:9])],
        200,
        task_bytes=20_000,
    )
    assert split_calls and not distributed_sort_calls


def test_oversized_groups_fall_back_to_distributed_sort(strained, monkeypatch):
    distributed_sort_calls = record_calls(monkeypatch, "_compare_across_cluster")
    rng = random.Random(4)
    texts = [
        f"{generate_text(rng, 3)} a passage that most share {generate_text(rng, 3)}"
        for _ in range(60)
    ] + ["twice over"] * 2
    assert_equals_brute_force(
        strained, [Document(*row) for row in enumerate(texts)], 9, task_bytes=60
    )
    assert distributed_sort_calls


@pytest.mark.parametrize(
    "documents",
    [[], [Document(1, None)], [Document(1, "short")]],
    ids=["empty", "null", "short"],
)
def test_handles_input_with_no_full_window(spark, documents):
    assert_equals_brute_force(spark, documents, 200)
