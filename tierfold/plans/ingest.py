"""Ingesting raw logger lines and the recorded feed into a store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tierfold.frames import with_columns
from tierfold.operators.repeats import merge_feed
from tierfold.operators.retention import add_retention_status
from tierfold.operators.row_keys import with_row_keys
from tierfold.operators.windows import unusable
from tierfold.plans.compaction import get_tier_partition, stage_first_tier
from tierfold.plans.passes import run_tier
from tierfold.policy import FIVE_MINUTES, Tier
from tierfold.sources.lines import (
    IS_VALID,
    parse_lines,
    read_dumps,
    get_rejected_lines,
    get_valid_readings,
)
from tierfold.sources.store import Transaction, TableStore
from tierfold.sources.tables import TIME_FORMAT, parse_time
from tierfold.workspace import materialise


def stage_lines(store: TableStore, lines: DataFrame) -> tuple[DataFrame, Transaction]:
    """Parse ``lines`` once and return them with a transaction that appends to ``readings`` and ``quarantine``."""
    parsed = materialise(_parse_and_drop_valid_text(lines))
    return parsed, store.begin().append("readings", get_valid_readings(parsed)).append(
        "quarantine", get_rejected_lines(parsed)
    )


def summarise_dumps(
    store: TableStore, dumps_path: str, tier: Tier = FIVE_MINUTES
) -> None:
    """Read a directory of text dumps, append its summaries to ``store`` and quarantine invalid lines.

    Readings in open windows remain in the store's ``readings`` table, so the next batch of dumps
    can complete those windows.
    """
    keyed = with_row_keys(
        _parse_and_drop_valid_text(read_dumps(store.spark, dumps_path)),
        store.progress.get("last_line", 0),
    )
    parsed = keyed.frame.withColumnRenamed("reference", "line_id")
    _, txn = stage_first_tier(store, get_valid_readings(parsed), tier)
    txn.append("quarantine", get_rejected_lines(parsed)).commit(
        last_line=keyed.last_key
    )


def compact_with_text_times(
    store: TableStore,
    df: DataFrame,
    time_col: str,
    formats: str | Sequence[str] = TIME_FORMAT,
    tier: Tier = FIVE_MINUTES,
) -> DataFrame:
    """Run the first tier on rows with an ``id``, a ``temperature`` and a string timestamp in ``time_col``.

    Summaries are appended to ``summaries``. Pending rows, and rows whose timestamp matches none of
    ``formats``, remain in ``text_readings`` with their original text and are reprocessed on the next
    call. Returns every row with its ``datetime`` and retention status (``fate``): ``unparsed``,
    ``waiting``, ``summarised`` or ``discarded``.
    """
    if "datetime" in df.columns:
        raise ValueError(
            "the name datetime is needed for the parsed time; rename that column"
        )
    pending_readings = store.declare(text_readings=df.schema).read("text_readings")
    parsed = materialise(
        parse_time(pending_readings.unionByName(df), time_col, formats, into="datetime")
    )
    run = run_tier(parsed, tier, last_key=store.progress.get("last_key", 0))
    txn = store.begin().append("summaries", run.summaries, get_tier_partition(tier))
    txn.replace("text_readings", run.retained.select(*df.columns)).commit(
        last_key=run.last_key
    )

    with_status = add_retention_status(parsed, run.windows, tier).drop("window_start")
    classified = with_columns(
        with_status, fate="IF(fate IN ('gap', 'short'), 'discarded', fate)"
    )
    return classified.unionByName(
        with_columns(
            unusable(parsed), fate="IF(datetime IS NULL, 'unparsed', 'waiting')"
        )
    )


def merge_feed_into_store(
    store: TableStore, feed: DataFrame, readings: DataFrame
) -> DataFrame:
    """Merge ``feed`` into the store's ``readings`` table by row key and return that table.

    ``readings`` seeds a new store. A feed with no new keys, such as one that was already merged,
    leaves the table unchanged.
    """
    if store.version:
        readings = store.read("readings")
        if (
            feed.select("reference")
            .distinct()
            .join(readings, "reference", "left_anti")
            .isEmpty()
        ):
            return readings
    store.begin().replace("readings", merge_feed(readings, feed)).commit()
    return store.read("readings")


def _parse_and_drop_valid_text(lines: DataFrame) -> DataFrame:
    """Parse ``lines``, keeping the raw text only for invalid lines because it accounts for most of a row's size."""
    return with_columns(parse_lines(lines), line=f"IF({IS_VALID}, NULL, line)")
