"""Streaming first-tier jobs that close windows based on each series' own event time.

Spark's watermark is global, so one sensor with a fast clock would close the windows of all others.
Instead, rows in each series' open window are buffered in the ``held`` table and unioned with each
new poll. Unlike keyed state, this distributes even a single very large series across the cluster.
Closed windows keep no state, so late rows reopen their window and must meet the minimum row count
on their own.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, TimestampNTZType

from tierfold.frames import aggregate, with_columns
from tierfold.functions.tiers import window_end
from tierfold.operators.joins import skew_aware_join
from tierfold.operators.retention import add_retention_status
from tierfold.operators.rollup import summarise_windows
from tierfold.operators.windows import count_windows, drop_null_keys
from tierfold.plans.passes import TierRun, WindowBuilder, run_tier
from tierfold.policy import FIVE_MINUTES, Tier
from tierfold.schemas import ARRIVALS_SCHEMA, SUMMARY_FIELDS, build_schema
from tierfold.sources.store import Transaction, TableStore
from tierfold.streaming.sinks import EVERY_SECOND, start_committing_per_poll

RELEASED = build_schema(ARRIVALS_SCHEMA["poll"], *SUMMARY_FIELDS)
CLOSURES = build_schema(
    poll=IntegerType(),
    id=StringType(),
    window_start=TimestampNTZType(),
    n=LongType(),
    status=StringType(),
    deleted=LongType(),
)
DEAD_LETTERS = build_schema(
    *ARRIVALS_SCHEMA, dropped_poll=IntegerType(), reason=StringType()
)
PROGRESS = build_schema(id=StringType(), reached=TimestampNTZType())


def start_series_rollup(
    arrivals: DataFrame,
    store: TableStore,
    tier: Tier = FIVE_MINUTES,
    every: timedelta = EVERY_SECOND,
) -> StreamingQuery:
    """Append to ``summaries`` as windows close, tagging each summary with the ``poll`` that closed its window."""
    store.declare(summaries=RELEASED)

    def append_summaries(txn: Transaction, tier_run: TierRun, poll: int) -> Transaction:
        return txn.append(
            "summaries",
            with_columns(tier_run.summaries, poll=str(poll)).select(*RELEASED.names),
        )

    return _start_buffering(
        arrivals, store, tier, summarise_windows, append_summaries, every
    )


def start_closure_audit(
    arrivals: DataFrame,
    store: TableStore,
    tier: Tier = FIVE_MINUTES,
    every: timedelta = EVERY_SECOND,
) -> StreamingQuery:
    """Append the outcome of every window closed by each ``poll`` to ``audit``."""
    store.declare(audit=CLOSURES)

    def append_audit(txn: Transaction, tier_run: TierRun, poll: int) -> Transaction:
        return txn.append(
            "audit",
            with_columns(tier_run.audit, poll=str(poll)).select(*CLOSURES.names),
        )

    return _start_buffering(arrivals, store, tier, count_windows, append_audit, every)


def start_dead_letters(
    arrivals: DataFrame,
    store: TableStore,
    tier: Tier = FIVE_MINUTES,
    every: timedelta = EVERY_SECOND,
) -> StreamingQuery:
    """Append rows that are dropped without being summarised to ``dead_letters``.

    The reason is ``gap`` for a row between windows, ``late`` if its series had passed the end of
    its window before it arrived, and otherwise ``short`` (too few rows in the window).
    """
    store.declare(
        dead_letters=DEAD_LETTERS,
        progress=PROGRESS,
        held=build_schema(*ARRIVALS_SCHEMA, PROGRESS["reached"]),
    )
    is_late = f"reached >= {window_end('window_start', tier)}"

    def stage_poll(poll_df: DataFrame, poll: int) -> Transaction:
        progress = store.scan("progress")
        buffered = store.scan("held")
        valid_arrivals = drop_null_keys(poll_df)
        tier_run = run_tier(
            buffered.unionByName(
                skew_aware_join(valid_arrivals, progress, ["id"], "left")
            ),
            tier,
            count_windows,
        )
        discarded = add_retention_status(
            tier_run.inputs, tier_run.windows, tier
        ).filter("fate IN ('gap', 'short')")
        discarded = with_columns(
            discarded,
            dropped_poll=str(poll),
            reason=f"IF(fate = 'short' AND {is_late}, 'late', fate)",
        )
        event_times = progress.unionByName(
            valid_arrivals.selectExpr("id", "datetime AS reached")
        )

        txn = store.begin().replace("held", tier_run.retained)
        txn.replace("progress", aggregate(event_times, ["id"], reached="max(reached)"))
        return txn.append("dead_letters", discarded.select(*DEAD_LETTERS.names))

    return start_committing_per_poll(arrivals, store, stage_poll, every)


def _start_buffering(
    arrivals: DataFrame,
    store: TableStore,
    tier: Tier,
    build_windows: WindowBuilder,
    append_output: Callable[[Transaction, TierRun, int], Transaction],
    every: timedelta,
) -> StreamingQuery:
    store.declare(held=ARRIVALS_SCHEMA)

    def stage_poll(poll_df: DataFrame, poll: int) -> Transaction:
        tier_run = run_tier(
            store.scan("held").unionByName(drop_null_keys(poll_df)), tier, build_windows
        )
        return append_output(
            store.begin().replace("held", tier_run.retained), tier_run, poll
        )

    return start_committing_per_poll(arrivals, store, stage_poll, every)
