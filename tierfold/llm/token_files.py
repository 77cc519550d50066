"""Token id storage in seekable Zstandard files, so that readers decompress only the requested documents.

A token folder contains:

- ``tokens/*.zst``: little-endian 16-bit ids, or 32-bit if the vocabulary requires it. Each document has
  its own frames. A skippable frame stores the token id width and each document's id and length.
- ``index``: a Parquet table mapping each document to its ``file``.
- ``files``: a Parquet table of each file's global token offset. It is written last.

Executors read and write the ``.zst`` files through Arrow, so the folder must be on a shared mount,
HDFS or an object store that Arrow supports.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tierfold.frames import aggregate, with_columns
from tierfold.llm.arrays import (
    binary_rows,
    lengths_to_offsets,
    concat_ranges,
    batch_slices,
)
from tierfold.llm.corpus import valid_utf8_text, select_texts
from tierfold.llm.seekable import SeekableReader, SeekableWriter
from tierfold.llm.subwords import SubwordEncoder
from tierfold.llm.tasks import Batches, chunk_slices, map_batches, broadcast_model
from tierfold.sources.files import Folder

# Maximum number of tokens per frame, and per batch of documents returned by a reader.
TOKENS_PER_FRAME = 2**20

_INDEX_SCHEMA = "doc_id long, n_tokens long, file string"
_FILES_SCHEMA = "file string, start long, n_tokens long"


class _TokenizedDocument(NamedTuple):
    doc_id: int
    start: int
    ids: np.ndarray


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: SubwordEncoder,
    end_id: int,
    file_tokens: int = 2**26,
) -> None:
    """Tokenize each text, append ``end_id`` and write the ids to a new folder in ascending ``doc_id`` order.

    Each task writes one ``doc_id`` range to files of about ``file_tokens`` tokens, named to sort in the same
    order. Files are renamed into place only when complete, and a retried task writes identical bytes.

    A null or empty text produces only ``end_id``, and a very long text spans multiple frames. Duplicate
    rows are preserved, and rows with the same id are ordered by text. Rows with a null id and
    all other columns are dropped. Empty input produces a folder with no token files.
    """
    spark = docs.sparkSession
    if not 0 <= end_id <= np.iinfo(encoder.id_type).max:
        raise ValueError(
            f"the end id {end_id} does not fit the vocabulary's {encoder.id_type.name}"
        )
    target = Folder(spark, folder)
    if target.exists():
        raise FileExistsError(f"{folder} exists already")
    target.make("tokens")
    tokens_uri = _resolve_token_uri(spark, folder)
    broadcast_encoder = broadcast_model(spark, encoder)

    def write_partition(batches: Batches) -> Batches:
        documents = _encode_documents(batches, broadcast_encoder.value, end_id)
        for file_number, file_docs in groupby(
            documents, lambda document: document.start // file_tokens
        ):
            yield _write_file(
                tokens_uri,
                f"{TaskContext.get().partitionId():08d}-{file_number:08d}.zst",
                file_docs,
            )

    sorted_docs = (
        select_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    index = map_batches(
        sorted_docs.withColumn("text", valid_utf8_text()),
        write_partition,
        _INDEX_SCHEMA,
    )
    index.write.parquet(target.path("index"))
    file_sizes = aggregate(
        _read_index(spark, folder), ["file"], n_tokens="sum(n_tokens)"
    )
    # An unpartitioned window is acceptable here because the input has only one row per file.
    files = file_sizes.selectExpr(
        "file", "sum(n_tokens) OVER (ORDER BY file) - n_tokens AS start", "n_tokens"
    )
    files.write.parquet(target.path("files"))


def read_token_files(
    spark: SparkSession, folder: str, requested_docs: DataFrame | None = None
) -> DataFrame:
    """Read all documents, or only the frames of those whose ``doc_id`` is in ``requested_docs``.

    Returns ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids``, a binary column of
    little-endian 32-bit integers. Unknown document ids are ignored. A corrupt frame fails the job.
    """
    files = spark.read.schema(_FILES_SCHEMA).parquet(f"{folder}/files")
    if requested_docs is None:
        requests = with_columns(files, doc_ids="CAST(NULL AS array<bigint>)")
    else:
        matches = _read_index(spark, folder).join(
            requested_docs.select("doc_id"), "doc_id", "left_semi"
        )
        requests = files.join(
            aggregate(matches, ["file"], doc_ids="collect_set(doc_id)"), "file"
        )
    tokens_uri = _resolve_token_uri(spark, folder)

    def read_partition(batches: Batches) -> Batches:
        for batch in batches:
            for request in batch.to_pylist():
                yield from _read_file(
                    tokens_uri, request["file"], request["start"], request["doc_ids"]
                )

    repartitioned = requests.repartition(max(1, files.count()))
    return map_batches(
        repartitioned,
        read_partition,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def _resolve_token_uri(spark: SparkSession, folder: str) -> str:
    """Return the tokens directory as a qualified URI for Arrow, resolved against Spark's default file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/tokens")
    uri = (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toUri()
        .toASCIIString()
    )
    return uri.replace("s3a://", "s3://", 1)


def _encode_documents(
    batches: Batches, encoder: SubwordEncoder, end_id: int
) -> Iterator[_TokenizedDocument]:
    """Yield each tokenized document with its token offset within the partition."""
    token_offset = 0
    for batch in batches:
        for chunk in chunk_slices(batch["text"]):
            ids, counts = encoder.encode(batch["text"][chunk])
            terminated_ids = np.insert(ids, np.cumsum(counts), end_id)
            offsets = lengths_to_offsets(counts + 1).tolist()
            for doc_id, start, stop in zip(
                batch["doc_id"][chunk].to_pylist(), offsets, offsets[1:], strict=False
            ):
                yield _TokenizedDocument(
                    doc_id, token_offset + start, terminated_ids[start:stop]
                )
            token_offset += len(terminated_ids)


def _write_file(
    tokens_uri: str, file_name: str, documents: Iterable[_TokenizedDocument]
) -> pa.RecordBatch:
    """Write one token file and return its index rows."""
    fs, folder = FileSystem.from_uri(tokens_uri)
    temp_path = f"{folder}/.{file_name}.{uuid.uuid4().hex}"
    doc_ids, lengths = [], []
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        writer = SeekableWriter(stream)
        for doc_id, _, ids in documents:
            for frame_start in range(0, len(ids), TOKENS_PER_FRAME):
                writer.add(ids[frame_start : frame_start + TOKENS_PER_FRAME].tobytes())
            doc_ids.append(doc_id)
            lengths.append(len(ids))
        writer.finish(np.array([ids.itemsize, *doc_ids, *lengths], "<i8").tobytes())
    fs.move(temp_path, f"{folder}/{file_name}")
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "n_tokens": lengths,
            "file": pa.repeat(file_name, len(doc_ids)),
        }
    )


def _read_file(
    tokens_uri: str, file_name: str, token_offset: int, requested_ids: list[int] | None
) -> Batches:
    fs, folder = FileSystem.from_uri(tokens_uri)
    with fs.open_input_file(f"{folder}/{file_name}") as file:
        reader = SeekableReader(file)
        metadata = np.frombuffer(reader.note(), "<i8")
        id_bytes, (doc_ids, lengths) = metadata[0], metadata[1:].reshape(2, -1)
        frame_counts = -(-lengths // TOKENS_PER_FRAME)
        first_frames = lengths_to_offsets(frame_counts)
        starts = token_offset + lengths_to_offsets(lengths)
        selected_rows = (
            np.arange(len(doc_ids))
            if requested_ids is None
            else np.flatnonzero(np.isin(doc_ids, requested_ids))
        )
        for chunk in batch_slices(lengths[selected_rows], TOKENS_PER_FRAME):
            rows = selected_rows[chunk]
            content = b"".join(
                map(
                    reader.frame,
                    concat_ranges(first_frames[rows], frame_counts[rows]).tolist(),
                )
            )
            ids = binary_rows(
                np.frombuffer(content, f"<u{id_bytes}").astype("<u4"),
                lengths_to_offsets(lengths[rows]),
            )
            columns = [doc_ids[rows], starts[rows], lengths[rows], ids]
            yield pa.record_batch(columns, names=["doc_id", "start", "n_tokens", "ids"])
