"""Retention: purge the rows of closed windows, whether or not those windows were summarised.

A series' *cutoff* is the end of its last closed window. Everything at or before it is deleted.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tierfold.frames import aggregate, with_columns
from tierfold.functions.tiers import last_closed_end
from tierfold.operators.joins import skew_aware_join, can_broadcast
from tierfold.operators.windows import assign_tier_windows, drop_null_keys
from tierfold.policy import Tier
from tierfold.schemas import WINDOW_KEY
from tierfold.workspace import SizedDataFrame, materialise_with_size

# If the cutoffs are too large to broadcast, hash series into this many buckets and keep the earliest cutoff in each.
CUTOFF_BUCKETS = 2**20


def compute_cutoffs_from_rows(df: DataFrame, tier: Tier) -> DataFrame:
    """Compute each series' ``cutoff`` from the input rows of ``tier``."""
    latest = aggregate(drop_null_keys(df), ["id"], last_seen="max(datetime)")
    return latest.selectExpr("id", f"{last_closed_end('last_seen', tier)} AS cutoff")


def compute_cutoffs_from_windows(windows: DataFrame, tier: Tier) -> DataFrame:
    """Compute each series' ``cutoff`` from a window table, without an additional shuffle."""
    return windows.filter("is_last").selectExpr(
        "id", f"{last_closed_end('last_seen', tier)} AS cutoff"
    )


def retained(df: DataFrame, cutoffs: DataFrame | SizedDataFrame) -> DataFrame:
    """Return the rows to retain: those after their series' cutoff and those with no id, timestamp or cutoff."""
    sized_cutoffs = materialise_with_size(cutoffs)
    candidates = (
        df
        if can_broadcast(sized_cutoffs)
        else _prefilter_by_cutoff(df, sized_cutoffs.frame)
    )
    return (
        skew_aware_join(candidates, sized_cutoffs, ["id"], "left")
        .filter("(datetime <= cutoff) IS NOT TRUE")
        .select(*df.columns)
    )


def _prefilter_by_cutoff(df: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Drop rows at or before the earliest cutoff in their hash bucket, without shuffling ``df``."""
    bucket_sql = f"pmod(xxhash64(id), {CUTOFF_BUCKETS})"
    bucket_cutoffs = aggregate(
        with_columns(cutoffs, _bucket=bucket_sql), ["_bucket"], _earliest="min(cutoff)"
    )
    joined = with_columns(df, _bucket=bucket_sql).join(
        broadcast(bucket_cutoffs), "_bucket", "left"
    )
    return joined.filter("id IS NULL OR (datetime <= _earliest) IS NOT TRUE").select(
        *df.columns
    )


def purged(df: DataFrame, cutoffs: DataFrame | SizedDataFrame) -> DataFrame:
    """Return the rows to delete: the complement of ``retained``."""
    return (
        skew_aware_join(drop_null_keys(df), cutoffs, ["id"])
        .filter("datetime <= cutoff")
        .select(*df.columns)
    )


def add_retention_status(df: DataFrame, windows: DataFrame, tier: Tier) -> DataFrame:
    """Return the valid rows with their assigned ``window_start`` and their retention status, ``fate``.

    A row is ``waiting`` while its window is open. Otherwise it is deleted: as ``gap`` if it falls
    between two windows, as ``short`` if its window is below the minimum row count, or else as ``summarised``.
    Most windows are accepted, so only the unaccepted ones are joined.
    """
    unaccepted_windows = windows.filter("NOT accepted").select(*WINDOW_KEY, "closed")
    status_sql = """CASE
        WHEN NOT closed THEN 'waiting'
        WHEN NOT is_member THEN 'gap'
        WHEN closed THEN 'short'
        ELSE 'summarised' END"""
    joined = skew_aware_join(
        assign_tier_windows(df, tier), unaccepted_windows, WINDOW_KEY, "left"
    )
    return joined.selectExpr(*df.columns, "window_start", f"{status_sql} AS fate")
