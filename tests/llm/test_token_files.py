"""Tests for subword encoding and seekable token files."""

import io
import random
import struct

import numpy as np
import pyarrow as pa
import pytest
import xxhash
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.corpora import (
    Document,
    edge_case_documents,
    frame,
    filter_valid_documents,
    generate_text,
)
from tierfold.llm import words
from tierfold.llm.seekable import CorruptFileError, SeekableReader, SeekableWriter
from tierfold.llm.subwords import SubwordEncoder, tokenizer_file
from tierfold.llm.token_files import (
    TOKENS_PER_FRAME,
    read_token_files,
    write_token_files,
)

VOCABULARIES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
CHARACTERS = " \n\t\x0b\x1c\x00\xa0.,'!-/<aAsSzIJ1éÉß×÷ÞÿΣİ\u030c\u0307😀"
FRAGMENTS = [*CHARACTERS, "'ll", "'S", "The", "<|endoftext|>", "<|ENDOFTEXT|>"]


@pytest.fixture(scope="module", params=VOCABULARIES)
def both_ways(request):
    path = tokenizer_file(request.param)
    return SubwordEncoder.from_file(path), Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def encoder():
    return SubwordEncoder.from_file(tokenizer_file(VOCABULARIES[0]))


def read_back(spark, directory, doc_ids_df=None):
    rows = (
        read_token_files(spark, str(directory), doc_ids_df).orderBy("start").collect()
    )
    return [
        (row.doc_id, row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist())
        for row in rows
    ]


@settings(deadline=None, max_examples=500)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_encoding_matches_reference_tokenizer(both_ways, texts):
    subword_encoder, reference_tokenizer = both_ways
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    ids, counts = subword_encoder.encode(pa.array(texts))
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        [len(row) for row in expected],
    )


def test_word_cache_handles_overflow_and_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        words,
        "hashes_of",
        lambda column: np.array([*map(len, column.to_pylist())], np.uint64),
    )
    cache = words.WordCache(pa.binary(), capacity=900)
    rng = random.Random(19)
    for _ in range(30):
        keys = [
            word.encode() for word in set(generate_text(rng, rng.randrange(30)).split())
        ]
        actual = cache.look_up(
            pa.array(keys, pa.binary()),
            lambda misses: pa.array([word.upper() for word in misses]),
        )
        assert actual.to_pylist() == [word.upper() for word in keys]


def test_files_round_trip_in_order_and_are_valid_zstandard(spark, both_ways, tmp_path):
    subword_encoder, reference_tokenizer = both_ways
    rng = random.Random(7)
    output_dir = tmp_path / "with space"
    documents = [
        Document(doc_id, generate_text(rng, 50))
        for doc_id in rng.sample(range(999), 90)
    ] + edge_case_documents()
    write_token_files(
        frame(spark, documents),
        str(output_dir),
        subword_encoder,
        end_id=1,
        file_tokens=2_000,
    )

    expected, token_stream = [], []
    for doc_id, text, *_ in sorted(filter_valid_documents(documents)):
        ids = [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 1]
        expected.append((doc_id, len(token_stream), len(ids), ids))
        token_stream += ids
    assert read_back(spark, output_dir) == expected

    files = sorted((output_dir / "tokens").iterdir())
    concatenated = io.BytesIO(b"".join(file.read_bytes() for file in files))
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(concatenated, read_across_frames=True)
        .readall()
    )
    assert len(files) > 3
    assert np.frombuffer(decompressed, "<u2").tolist() == token_stream


def test_reads_only_requested_frames_and_detects_corruption(spark, encoder, tmp_path):
    output_dir = tmp_path / "files"
    documents = [
        Document(1, "the first text"),
        Document(2, "a " * (TOKENS_PER_FRAME + 5)),
        Document(3, "the last"),
    ]
    write_token_files(frame(spark, documents), str(output_dir), encoder, end_id=1)
    all_rows = read_back(spark, output_dir)
    assert [row[2] for row in all_rows] == [4, TOKENS_PER_FRAME + 6, 3]

    # Deliberately corrupt the first document's frame.
    file = min((output_dir / "tokens").iterdir())
    corrupted = bytearray(file.read_bytes())
    corrupted[12] ^= 1
    file.write_bytes(corrupted)
    assert (
        read_back(
            spark,
            output_dir,
            spark.createDataFrame([(3,), (2,), (3,), (77,)], "doc_id long"),
        )
        == all_rows[1:]
    )
    with pytest.raises(PythonException, match="CorruptFileError"):
        read_back(spark, output_dir)


def test_seek_table_matches_format_spec():
    stream = pa.BufferOutputStream()
    writer = SeekableWriter(stream)
    writer.add(b"first frame")
    writer.finish(b"note")
    content = stream.getvalue().to_pybytes()
    assert struct.unpack("<IBI", content[-9:]) == (2, 0x80, 0x8F92EAB1)
    magic, table_size, compressed_size, decompressed_size, checksum = struct.unpack(
        "<5I", content[-41:-21]
    )
    assert (magic, table_size, decompressed_size, checksum) == (
        0x184D2A5E,
        33,
        11,
        xxhash.xxh64_intdigest(b"first frame") % 2**32,
    )
    assert zstandard.decompress(content[:compressed_size]) == b"first frame"

    # Deliberately corrupted copies: truncated at either end, empty, or with a bad checksum in the seek table.
    for corrupted in (
        content[:-1],
        content[1:],
        b"",
        content[:-25] + b"0000" + content[-21:],
    ):
        with pytest.raises(CorruptFileError):
            SeekableReader(pa.BufferReader(corrupted)).frame(0)


def test_empty_table_round_trips_and_existing_directory_is_not_overwritten(
    spark, encoder, tmp_path
):
    write_token_files(frame(spark, []), str(tmp_path / "files"), encoder, end_id=1)
    assert read_back(spark, tmp_path / "files") == []
    with pytest.raises(FileExistsError):
        write_token_files(frame(spark, []), str(tmp_path / "files"), encoder, end_id=1)
