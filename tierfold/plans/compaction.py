"""The compaction job: run a pass and commit its tables atomically.

A compacted store has the tables ``readings``, ``summaries`` and ``audit``. Summaries are
partitioned by tier, so a later pass rewrites only the partitions it deletes rows from and never
reads the permanently retained summaries.
"""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from tierfold import schemas
from tierfold.frames import with_columns, empty_frame, union
from tierfold.functions.tiers import type_literal
from tierfold.operators.windows import HAS_NULL_KEY, unusable, drop_null_keys
from tierfold.plans.passes import CompactionPass, TierRun, run_pass, run_tier
from tierfold.policy import FIVE_MINUTES, STANDARD_POLICY, Policy, Tier
from tierfold.sources.store import Transaction, TableStore
from tierfold.sources.tables import open_table

# Partitions of the ``readings`` table.
WAITING = "waiting"
UNUSABLE = "unusable"


def get_tier_partition(tier: Tier) -> str:
    """Return the name of the ``summaries`` partition for ``tier``."""
    return f"tier-{tier.code}"


def has_committed_pass(store: TableStore) -> bool:
    """Return whether any pass has been committed to ``store``."""
    return "last_key" in store.progress


def stage_first_tier(
    store: TableStore, readings: DataFrame, tier: Tier = FIVE_MINUTES
) -> tuple[TierRun, Transaction]:
    """Run one tier over ``readings`` and the pending readings in ``store``. The caller commits the transaction."""
    inputs, txn = _prepare_first_tier(store, readings)
    run = run_tier(inputs, tier, last_key=store.progress.get("last_key", 0))
    txn.append("summaries", run.summaries, get_tier_partition(tier)).replace(
        "readings", run.retained, WAITING
    )
    return run, txn.record(last_key=run.last_key)


def stage_pass(
    store: TableStore,
    readings: DataFrame,
    summaries: DataFrame | None = None,
    policy: Policy = STANDARD_POLICY,
) -> tuple[CompactionPass, Transaction]:
    """Run a pass over ``readings`` and the pending readings in ``store``. The caller commits the transaction.

    ``summaries`` seeds an empty store with historical summaries.
    """
    widths = [[tier.code, str(tier.width)] for tier in policy]
    if store.progress.get("widths", widths) != widths:
        raise ValueError(
            f"the store at {store.folder.location} holds other tiers: {store.progress['widths']}"
        )
    store.declare(summaries=schemas.SUMMARIES_SCHEMA)
    use_stored_summaries = summaries is None
    if use_stored_summaries:
        summaries = _read_pending_summaries(store, policy)
    elif has_committed_pass(store):
        raise ValueError(
            f"the store at {store.folder.location} has its own summaries already"
        )

    inputs, txn = _prepare_first_tier(store, readings)
    result = run_pass(inputs, summaries, policy, store.progress.get("last_key"))
    txn.append("audit", result.audit)
    for producer, consumer in pairwise(result.runs):
        if consumer.deletes or not use_stored_summaries:
            txn.replace(
                "summaries", consumer.retained, get_tier_partition(producer.tier)
            )
        elif producer.inserts:
            txn.append(
                "summaries", producer.summaries, get_tier_partition(producer.tier)
            )
    if result.runs[-1].inserts or not use_stored_summaries:
        txn.append(
            "summaries",
            result.permanent.unionByName(result.runs[-1].summaries),
            get_tier_partition(policy.last),
        )
    if has_committed_pass(store):
        txn.divide("readings", result.readings, WAITING, UNUSABLE, HAS_NULL_KEY).record(
            divided=store.version + 1
        )
    else:
        txn.replace("readings", result.readings, WAITING)
    return result, txn.record(last_key=result.last_key, widths=widths)


def compact(
    spark: SparkSession,
    readings_location: str,
    summaries_location: str | None,
    target: str,
    policy: Policy = STANDARD_POLICY,
) -> TableStore:
    """Run one pass over Parquet sources and write the results and a ``report`` table to the store at ``target``.

    The sources are validated before anything is written and are never modified. To load more
    readings into an existing store, pass ``None`` for ``summaries_location``.
    """
    readings = open_table(spark, readings_location, schemas.READINGS_SCHEMA)
    summaries = (
        open_table(spark, summaries_location, schemas.SUMMARIES_SCHEMA)
        if summaries_location
        else None
    )
    store = TableStore(spark, target)
    result, txn = stage_pass(store, readings, summaries, policy)
    txn.replace("report", result.report).commit()
    return store


def _read_pending_summaries(store: TableStore, policy: Policy) -> DataFrame:
    """Read the stored summaries that a tier may consume. A literal ``type`` lets filters on it prune whole partitions."""
    partitions = (
        with_columns(
            store.scan("summaries", [get_tier_partition(child)]),
            type=type_literal(child.code),
        )
        for child, _ in policy.steps
    )
    return union([empty_frame(store.spark, schemas.SUMMARIES_SCHEMA), *partitions])


def _prepare_first_tier(
    store: TableStore, readings: DataFrame
) -> tuple[DataFrame, Transaction]:
    """Return the first tier's input and a transaction for its results.

    Readings with a null id or timestamp are retained indefinitely. They are moved to a separate
    partition so that later passes do not keep rewriting them as they accumulate. An incremental pass
    splits them out on write and records its version as ``divided``, so the pending readings are only
    scanned for null keys after an initial pass or another job's commit.
    """
    new_readings = readings.select(*schemas.READING_COLUMNS)
    if not has_committed_pass(store):
        return new_readings, store.begin()
    pending_readings = store.scan("readings", [WAITING])
    txn = store.begin()
    if store.progress.get("divided") != store.version:
        txn.append("readings", unusable(pending_readings), UNUSABLE)
    return drop_null_keys(pending_readings).unionByName(new_readings), txn
