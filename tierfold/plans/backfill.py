"""Backfilling historical readings one calendar day at a time."""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType

from tierfold import schemas
from tierfold.frames import with_columns
from tierfold.plans.compaction import stage_pass
from tierfold.policy import STANDARD_POLICY, Policy
from tierfold.sources.files import Folder
from tierfold.sources.store import TableStore
from tierfold.workspace import new_folder_path

APPENDED_SCHEMA = schemas.build_schema(*schemas.SUMMARIES_SCHEMA, load_day=DateType())
UNDATED = "undated"


def backfill_days(
    store: TableStore,
    readings: DataFrame,
    summaries: DataFrame,
    policy: Policy = STANDARD_POLICY,
) -> Iterator[date]:
    """Load each day's readings into ``store``, run a compaction pass, and yield the day once it is committed.

    Days already committed to ``store`` are skipped, so rerunning an interrupted backfill resumes
    it. The ``appended`` table records every generated summary with the ``load_day`` of its pass.
    The backlog is first partitioned by day, so each pass reads only its own data.
    """
    store.declare(appended=APPENDED_SCHEMA)
    backlog = Folder(store.spark, new_folder_path(store.spark, "backlog"))
    with_day = with_columns(
        readings, day=f"coalesce(string(date(datetime)), '{UNDATED}')"
    )
    with_day.filter(
        with_day["day"] > store.progress.get("load_day", "")
    ).write.partitionBy("day").parquet(backlog.location)

    available_partitions = set(backlog.partition_values("", "day"))
    for day in sorted(available_partitions - {UNDATED}):
        is_first_load = "load_day" not in store.progress
        # Readings with a null timestamp are never consumed, but must still be stored.
        partitions = available_partitions & {day, UNDATED} if is_first_load else {day}
        batch = store.spark.read.schema(schemas.READINGS_SCHEMA).parquet(
            *(backlog.path(f"day={name}") for name in partitions)
        )
        result, txn = stage_pass(
            store, batch, summaries if is_first_load else None, policy
        )
        txn.append(
            "appended", with_columns(result.appended, load_day=f"DATE '{day}'")
        ).commit(load_day=day)
        yield date.fromisoformat(day)


def backfill(
    store: TableStore,
    readings: DataFrame,
    summaries: DataFrame,
    policy: Policy = STANDARD_POLICY,
) -> int:
    """Run ``backfill_days`` to completion and return the number of days loaded."""
    return sum(1 for _ in backfill_days(store, readings, summaries, policy))
