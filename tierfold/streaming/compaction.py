"""Streaming compaction service that runs one pass after each poll."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tierfold.plans.compaction import has_committed_pass, stage_pass
from tierfold.policy import STANDARD_POLICY, Policy
from tierfold.sources.store import Transaction, TableStore
from tierfold.streaming.sinks import EVERY_SECOND, start_committing_per_poll


def seed(
    store: TableStore,
    readings: DataFrame,
    summaries: DataFrame,
    policy: Policy = STANDARD_POLICY,
) -> None:
    """Bootstrap a new store by compacting existing tables. Do nothing if a pass has already been committed."""
    if not has_committed_pass(store):
        _, txn = stage_pass(store, readings, summaries, policy)
        txn.commit()


def start_compaction(
    arrivals: DataFrame,
    store: TableStore,
    policy: Policy = STANDARD_POLICY,
    every: timedelta = EVERY_SECOND,
) -> StreamingQuery:
    """Maintain the store's ``readings``, ``summaries`` and ``audit`` tables from the ``arrivals`` stream.

    All state is kept in the stored tables, so the query is safe to stop at any time: an uncommitted
    pass has no visible effect and is rerun after a restart.
    """

    def stage_poll(poll_df: DataFrame, _poll: int) -> Transaction:
        _, txn = stage_pass(store, poll_df, policy=policy)
        return txn

    return start_committing_per_poll(arrivals, store, stage_poll, every)
