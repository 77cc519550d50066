"""Streaming ingestion of raw text lines from loggers."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, TimestampNTZType

from tierfold.frames import aggregate
from tierfold.plans.ingest import stage_lines
from tierfold.schemas import build_schema
from tierfold.sources.store import Transaction, TableStore
from tierfold.streaming.sinks import EVERY_SECOND, start_committing

# One entry per batch, file and series. A file's invalid lines are counted under a null id.
LEDGER_SCHEMA = build_schema(
    file_name=StringType(),
    id=StringType(),
    lines=LongType(),
    earliest=TimestampNTZType(),
    latest=TimestampNTZType(),
)


def start_ingestion(
    lines: DataFrame, store: TableStore, every: timedelta = EVERY_SECOND
) -> StreamingQuery:
    """Append valid lines to ``readings`` and invalid lines to ``quarantine``, recording both in the ledger."""
    store.declare(ledger_entries=LEDGER_SCHEMA)

    def stage_batch(batch: DataFrame) -> Transaction:
        parsed, txn = stage_lines(store, batch)
        time_range_aggs = {"earliest": "min(datetime)", "latest": "max(datetime)"}
        return txn.append(
            "ledger_entries",
            aggregate(parsed, ["file_name", "id"], lines="count(*)", **time_range_aggs),
        )

    return start_committing(lines, store, stage_batch, every)


def read_file_ledger(store: TableStore) -> DataFrame:
    """Return ingestion statistics for each file, aggregated across all batches so far."""
    return aggregate(
        store.read("ledger_entries"),
        ["file_name"],
        n="sum(lines)",
        accepted="sum(IF(id IS NULL, 0L, lines))",
        quarantined="sum(IF(id IS NULL, lines, 0L))",
        series="count(DISTINCT id)",
        earliest="min(earliest)",
        latest="max(latest)",
    )
