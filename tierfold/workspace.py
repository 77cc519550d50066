"""Checkpointing of intermediate results to shared storage so that they survive executor loss."""

import atexit
import tempfile
import uuid
from functools import cache
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import BinaryType, StringType, StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
FIELD_BYTES = 8
ROW_OVERHEAD_BYTES = 32


class SizedDataFrame(NamedTuple):
    """A materialised DataFrame and its estimated in-memory size in bytes. The size is 0 only if it is empty."""

    frame: DataFrame
    size: int


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or _get_local_temp_folder().name)
    return configured_dir or sc.getCheckpointDir()


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return the fallback checkpoint directory for local sessions. It is removed when the process exits."""
    temp_dir = tempfile.TemporaryDirectory(
        prefix="tierfold-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage with a reliable checkpoint."""
    get_shared_folder(df.sparkSession)
    # toDF assigns new expression IDs, without which Spark may fail to join the result back to its own input.
    return df.checkpoint().toDF(*df.columns)


def materialise_with_metrics(
    df: DataFrame, /, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialise ``df`` and collect global aggregate metrics without running a second job."""
    observation = Observation()
    observed = df.observe(
        observation, *(expr(f"{sql} AS {name}") for name, sql in metrics.items())
    )
    return materialise(observed), observation.get


def row_bytes_sql(schema: StructType) -> str:
    """Return a SQL expression estimating a row's size in a hash table, in bytes. Assumes a flat schema."""
    length_exprs = [
        f"coalesce(octet_length(`{field.name}`), 0)"
        for field in schema
        if isinstance(field.dataType, (StringType, BinaryType))
    ]
    return " + ".join(
        [str(ROW_OVERHEAD_BYTES + FIELD_BYTES * len(schema)), *length_exprs]
    )


def materialise_with_size(df: DataFrame | SizedDataFrame) -> SizedDataFrame:
    """Materialise ``df`` and estimate its size. A ``SizedDataFrame`` is returned unchanged."""
    if isinstance(df, SizedDataFrame):
        return df
    materialised, metrics = materialise_with_metrics(
        df, size=f"sum({row_bytes_sql(df.schema)})"
    )
    return SizedDataFrame(materialised, metrics["size"] or 0)
