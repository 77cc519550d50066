"""Helpers for running this package's NumPy code in Spark tasks on size-bounded chunks of text."""

import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkContext, SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, inline
from pyspark.sql.types import StructType

from tierfold.llm.arrays import batch_slices

# Bytes of text a task processes at a time. Intermediate arrays are tens of times larger.
CHUNK_BYTES = 2**21

# Per-row overhead added to the text size, so that chunks of empty texts are also bounded.
ROW_BYTES = 64

Batches = Iterator[pa.RecordBatch]

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to executors, like ``--py-files``, so it need not be installed on them."""
    sc = spark.sparkContext
    if sc in _shipped_contexts:
        return
    package_dir = Path(__file__).resolve().parents[1]
    if package_dir.is_dir():
        # Spark manages this directory, serves the archive to each new executor and deletes it on exit.
        archive = Path(
            SparkFiles.getRootDirectory(),
            uuid.uuid4().hex,
            f"{package_dir.name}-{uuid.uuid4().hex}.zip",
        )
        archive.parent.mkdir(parents=True)
        with zipfile.ZipFile(archive, "w") as zip_file:
            for source in package_dir.rglob("*.py"):
                zip_file.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        sc.addPyFile(str(archive))
    _shipped_contexts.add(sc)


def broadcast_model[T](spark: SparkSession, model: T) -> Broadcast[T]:
    """Broadcast a model once to each executor. Its size must be bounded by its parameters."""
    ship_library(spark)
    return spark.sparkContext.broadcast(model)


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive rows totalling about ``chunk_bytes``. A longer text gets its own slice, unsplit."""
    return batch_slices(pc.binary_length(texts).to_numpy() + ROW_BYTES, chunk_bytes)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` after making this library importable on the executors."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to ``df`` in batches containing about ``chunk_bytes`` bytes of ``text``."""

    def process_chunks(batches: Batches) -> Batches:
        return (
            func(batch[chunk])
            for batch in batches
            for chunk in chunk_slices(batch["text"], chunk_bytes)
        )

    return map_batches(df, process_chunks, schema)


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Add the columns that ``func`` computes from ``input_col``, replacing existing columns with the same names.

    Only ``input_col``, a non-null string or binary column, is serialised to Python. ``func`` is broadcast,
    so it can be a bound method of a model, and that model's caches persist across tasks.
    """
    broadcast_func = broadcast_model(df.sparkSession, func)
    output_type = StructType.fromDDL(schema)

    @arrow_udf(output_type)
    def compute_columns(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                broadcast_func.value(values[chunk]).to_struct_array()
                for chunk in chunk_slices(values)
            ]
        )

    # The generator blocks predicate pushdown on the new columns, which would otherwise re-evaluate the UDF.
    return df.select(
        df.colRegex(f"`(?!({'|'.join(output_type.names)})$).*`"),
        inline(array(compute_columns(input_col))),
    )
