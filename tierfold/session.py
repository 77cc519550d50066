"""Spark session setup tuned for the jobs. The tuning does not affect their results."""

import re
from collections.abc import Mapping
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tierfold.settings import SCAN_BYTES

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"

RECOMMENDED_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Windows are small, so a task can hash thousands of them before falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "16384",
    # The services rerun one large plan, so keep all of its generated classes cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The services checkpoint on every pass, so let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state grows with the feed, so it is kept on disk rather than on the heap.
    STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording a Python call site for every column costs more than planning a small pass.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("tierfold").config(
        map={**RECOMMENDED_CONFIG, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_scan_session(spark: SparkSession) -> SparkSession:
    """Create a session with the configuration of ``spark`` and input partitions capped at ``SCAN_BYTES``.

    A stored reading takes about five bytes, so Spark's default split holds tens of millions of them,
    more than a task can sort or aggregate without spilling.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # Spark rejects changes to static configs, which the new session already inherits.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    session.conf.set(
        MAX_PARTITION_BYTES_KEY,
        min(
            _parse_byte_size(spark.conf.get(MAX_PARTITION_BYTES_KEY)),
            SCAN_BYTES.of(spark),
        ),
    )
    return session


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
