"""Tests for Golomb coding, the fingerprint exchange and exact deduplication."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    Document,
    edge_case_documents,
    frame,
    filter_valid_documents,
    ascii_lower,
    generate_text,
    sorted_rows,
)
from tierfold.llm import golomb
from tierfold.llm.arrays import splitmix64
from tierfold.llm.exact_dedup import exact_duplicates
from tierfold.llm.fingerprint_exchange import Exchange, SenderItems

SORTED_LISTS = st.lists(
    st.integers(0, 2**62 - 1) | st.integers(0, 9), min_size=1, max_size=30
).map(sorted)


def encode_lists(lists):
    values = np.array([value for row in lists for value in row], np.int64)
    return pa.table(
        golomb.encode(values, np.array([len(row) for row in lists], np.int64))
    )


@settings(deadline=None)
@given(st.lists(SORTED_LISTS, max_size=5), st.lists(SORTED_LISTS, max_size=5))
def test_golomb_round_trip_with_multiple_senders(first, second):
    decoded = golomb.decode(
        pa.concat_tables([encode_lists(first), encode_lists(second)])
    )
    assert decoded.tolist() == [value for row in first + second for value in row]


def test_bits_per_fingerprint_are_close_to_entropy():
    values = np.sort(np.random.default_rng(0).integers(0, 2**30, 2**14))
    (message,) = encode_lists([values.tolist()]).to_pylist()
    assert (
        8 * len(message["remainders"] + message["quotients"]) / len(values)
        < 30 - 14 + 1.7
    )


@pytest.mark.parametrize("hop_bits", [5, 2], ids=["directly", "through_two_relays"])
@pytest.mark.parametrize("combine", [np.add, None], ids=["with_notes", "bitmaps_only"])
def test_exchange_reports_exactly_the_duplicates_and_sums_payloads(
    spark, combine, hop_bits
):
    rng = random.Random(0)
    values = [7] * 300 + [rng.randrange(900) for _ in range(600)]
    docs = frame(
        spark, [Document(value, "") for value in rng.sample(values, len(values))]
    ).select("doc_id", "text")

    def send(chunk):
        return SenderItems(
            splitmix64(chunk["doc_id"].to_numpy()),
            chunk["doc_id"].to_numpy(),
            np.ones(len(chunk), np.uint32),
        )

    def receive(duplicates):
        if combine is None:
            return pa.table(
                {
                    "value": duplicates.labels,
                    "total": pa.nulls(len(duplicates.labels), pa.int64()),
                }
            )
        np.testing.assert_array_equal(
            duplicates.fingerprints, splitmix64(duplicates.labels) >> 14
        )
        return pa.table(
            {"value": duplicates.labels, "total": duplicates.notes.astype(np.int64)}
        )

    result_df = Exchange(50, 5, combine, hop_bits=hop_bits).run(
        docs, send, receive, "value long, total long", 4096
    )
    counts = Counter(values)
    expected = [
        (value, combine and counts[value])
        for value in sorted(values)
        if counts[value] > 1
    ]
    assert sorted_rows(result_df, "value", "total") == expected


@pytest.mark.parametrize("spare_bits", [0, 10], ids=["fingerprints_collide", "usual"])
def test_duplicate_groups_match_brute_force(strained, spare_bits):
    rng = random.Random(2)
    texts = (
        ["Hot É"] * 250
        + ["hot É", "hot é"]
        + [generate_text(rng, rng.randint(1, 3)) for _ in range(500)]
    )
    documents = [
        Document(*row) for row in enumerate(rng.sample(texts, len(texts)))
    ] + edge_case_documents()
    groups = defaultdict(list)
    for document in filter_valid_documents(documents):
        groups[ascii_lower(document.text)].append(document.doc_id)
    expected = [
        (doc_id, text, max(ids), len(ids), doc_id == max(ids))
        for text, ids in groups.items()
        for doc_id in ids
    ]

    result_df = exact_duplicates(frame(strained, documents), spare_bits)
    assert sorted_rows(
        result_df, "doc_id", "text", "keep_id", "group_size", "kept"
    ) == sorted(expected)


def test_empty_input_returns_no_groups(spark):
    assert exact_duplicates(frame(spark, [])).collect() == []
