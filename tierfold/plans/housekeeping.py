"""First-tier maintenance jobs: archiving purged readings and handling late arrivals and stale series."""

from datetime import timedelta

from pyspark.sql import DataFrame

from tierfold.frames import aggregate, with_columns
from tierfold.functions.tiers import window_status, last_closed_end, window_end
from tierfold.functions.time import MICROSECOND, epoch_micros
from tierfold.operators.joins import skew_aware_join
from tierfold.operators.retention import add_retention_status
from tierfold.operators.rollup import to_stored_summaries, summarise_windows
from tierfold.operators.row_keys import with_row_keys
from tierfold.operators.sketches import build_digests, merge_digests
from tierfold.operators.windows import count_windows, drop_null_keys
from tierfold.plans.compaction import WAITING, get_tier_partition, stage_first_tier
from tierfold.plans.passes import TierRun, run_tier
from tierfold.policy import FIVE_MINUTES, STANDARD_POLICY, Policy, Tier
from tierfold.schemas import READING_COLUMNS, STATISTICS, SUMMARY_COLUMNS, WINDOW_KEY
from tierfold.sources.store import TableStore
from tierfold.workspace import (
    materialise,
    materialise_with_metrics,
    materialise_with_size,
)


def archive_purged(
    store: TableStore, readings: DataFrame, tier: Tier = FIVE_MINUTES
) -> None:
    """Split ``readings`` between the store's ``archive`` table, partitioned by day, and its ``readings`` table.

    Readings that a pass deletes are archived with their retention status in ``fate``. Both tables
    are committed atomically, so every reading is in exactly one of them.
    """
    run = run_tier(readings, tier, count_windows)
    archived = with_columns(
        add_retention_status(readings, run.windows, tier).filter("fate <> 'waiting'"),
        day="date(datetime)",
    )
    txn = store.begin().append("archive", archived, partition_by=["day"])
    txn.replace("readings", run.retained, WAITING).commit()


def summarise_late_arrivals(
    store: TableStore,
    readings: DataFrame,
    late_readings: DataFrame,
    tier: Tier = FIVE_MINUTES,
) -> DataFrame:
    """Run ``tier`` over ``readings``, then again with ``late_readings`` added, and return the second run's summaries.

    Window closure is not persisted, so late rows reopen a window and must meet the minimum row count
    on their own. ``reopened`` flags windows that the first run closed, and ``second_summary`` flags
    those that it also summarised.
    """
    first_run = _run_and_commit_tier(store, readings, tier)
    second_run = _run_and_commit_tier(store, late_readings, tier)
    summarised_keys = first_run.summaries.selectExpr(
        "id", "datetime", "true AS summarised"
    )
    return (
        skew_aware_join(second_run.summaries, first_run.cutoffs, ["id"], "left")
        .join(summarised_keys, ["id", "datetime"], "left")
        .selectExpr(
            *SUMMARY_COLUMNS,
            f"({window_end('datetime', tier)} <= cutoff) IS TRUE AS reopened",
            "summarised IS TRUE AS second_summary",
        )
    )


def _run_and_commit_tier(store: TableStore, readings: DataFrame, tier: Tier) -> TierRun:
    run, txn = stage_first_tier(store, readings, tier)
    txn.commit()
    return run


def flush_stale(
    store: TableStore,
    readings: DataFrame,
    stale_after: timedelta = timedelta(hours=24),
    tier: Tier = FIVE_MINUTES,
) -> DataFrame:
    """Close the open window of each series that lags the latest reading by more than ``stale_after``.

    A window only closes on a later reading from the same series, so an offline sensor's last window
    would stay open indefinitely. Windows that meet the minimum row count are appended to the store's
    ``summaries``, and the unflushed ``readings`` replace its pending readings. Returns the outcome per
    series. To flush a compacted store, pass the ``WAITING`` partition of its own readings.
    """
    last_seen_by_series, metrics = materialise_with_metrics(
        aggregate(drop_null_keys(readings), ["id"], last_seen="max(datetime)"),
        newest=epoch_micros("max(last_seen)"),
    )
    stale_threshold_us = (metrics["newest"] or 0) - stale_after // MICROSECOND
    stale_series = last_seen_by_series.filter(
        f"{epoch_micros('last_seen')} < {stale_threshold_us}"
    )
    cutoffs = materialise_with_size(
        stale_series.selectExpr("id", f"{last_closed_end('last_seen', tier)} AS cutoff")
    )
    flagged = with_columns(
        skew_aware_join(readings, cutoffs, ["id"], "left"),
        stranded="(datetime > cutoff) IS TRUE",
    )

    stale_readings = materialise(flagged.filter("stranded").select(*READING_COLUMNS))
    windows = with_row_keys(
        summarise_windows(stale_readings, tier), store.progress.get("last_key", 0)
    )
    has_min_rows = f"n >= {tier.gate}"
    summaries = to_stored_summaries(windows.frame.filter(has_min_rows), tier)
    txn = store.begin().append("summaries", summaries, get_tier_partition(tier))
    txn.replace(
        "readings", flagged.filter("NOT stranded").select(*READING_COLUMNS), WAITING
    )
    txn.commit(last_key=windows.last_key)
    return windows.frame.selectExpr(
        *WINDOW_KEY,
        "n",
        "consumed AS deleted",
        f"{window_status('n', tier)} AS status",
        *(f"IF({has_min_rows}, {name}, NULL) AS {name}" for name in STATISTICS),
    )


def store_digests(
    store: TableStore, readings: DataFrame, policy: Policy = STANDARD_POLICY
) -> None:
    """Append quantile digests of ``readings`` to the ``digests`` table and rebuild the coarser tiers.

    Each tier is derived from the stored digests of the tier below, so true hourly and daily
    quartiles can still be estimated after the readings are purged.
    """
    store.begin().append(
        "digests",
        build_digests(readings, policy.first),
        get_tier_partition(policy.first),
    ).commit()
    for child, parent in policy.steps:
        merged = merge_digests(
            store.read("digests", [get_tier_partition(child)]), parent
        )
        store.begin().replace("digests", merged, get_tier_partition(parent)).commit()
