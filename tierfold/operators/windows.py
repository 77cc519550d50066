"""Assigning rows to windows and determining which windows are closed and complete.

The central structure is the *window table*: one row per series and window that consumes at least
one input row. It is about sixty times smaller than the readings, and its size per series is
bounded by the time range, regardless of the input row count. Its columns are:

``id``, ``window_start``, ``window_end``
    The series id and the window's inclusive bounds.
``n``
    Number of rows inside the window, including duplicates and null values.
``consumed``
    Number of rows deleted when the window closes: those inside it and those in the preceding gap.
``last_seen``
    The latest timestamp among the consumed rows.
``empty_before``
    Number of closed windows immediately before this one that consume no rows.
``is_last``, ``closed``, ``accepted``
    Whether it is the series' last window, whether the series has reached the window's end, and
    whether it is closed and meets the minimum row count (``tier.gate``). Only a series' last
    window can be open.
"""

from pyspark.sql import DataFrame

from tierfold.frames import aggregate, with_columns
from tierfold.functions.tiers import window_end
from tierfold.functions.time import EPOCH, MICROSECOND, time_window, periods_between
from tierfold.policy import DAY, FIVE_MINUTES, HOUR, Tier
from tierfold.schemas import WINDOW_KEY

HAS_NULL_KEY = "id IS NULL OR datetime IS NULL"
SERIES_WINDOW_SPEC = "PARTITION BY id ORDER BY window_start"
WINDOW_COUNTS = {
    "n": "count_if(is_member)",
    "consumed": "count(*)",
    "last_seen": "max(datetime)",
}


def drop_null_keys(rows: DataFrame) -> DataFrame:
    """Filter out rows with a null id or timestamp. No job summarises or deletes those rows."""
    return rows.filter("id IS NOT NULL AND datetime IS NOT NULL")


def unusable(rows: DataFrame) -> DataFrame:
    """Return the rows with a null id or timestamp."""
    return rows.filter(HAS_NULL_KEY)


def filter_by_tier(summaries: DataFrame, tier: Tier) -> DataFrame:
    """Return the summaries that belong to ``tier``."""
    return summaries.filter(f"type = {tier.code}")


def assign_tier_windows(
    rows: DataFrame, tier: Tier, time_col: str = "datetime"
) -> DataFrame:
    """Assign each row with non-null keys to the first window that ends at or after its timestamp.

    Adds ``window_start`` and ``is_member``. ``is_member`` is false for a row in the gap between two
    windows; such a row is deleted with the later window but is included in neither summary.
    """
    offset_window = time_window(time_col, tier.width, offset=tier.span + MICROSECOND)
    return (
        drop_null_keys(rows)
        .selectExpr("*", f"{time_window(time_col, tier.width)} AS _clock")
        .selectExpr("*", f"{offset_window}.start < _clock.start AS is_member")
        .selectExpr(
            "* EXCEPT (_clock)",
            "IF(is_member, _clock.start, _clock.end) AS window_start",
        )
    )


def close_windows(window_counts: DataFrame, tier: Tier) -> DataFrame:
    """Build a window table from the per-window ``WINDOW_COUNTS`` aggregates.

    A window closes when its own series' event time reaches the window's end. Closure is independent
    of other series and wall-clock time, so a sensor whose clock lags by hours loses no data.
    """
    windows = with_columns(
        window_counts,
        window_end=window_end("window_start", tier),
        is_last=f"lead(window_start) OVER ({SERIES_WINDOW_SPEC}) IS NULL",
        _previous=f"lag(window_start) OVER ({SERIES_WINDOW_SPEC})",
    )
    is_closed = "(NOT is_last OR last_seen = window_end)"
    # A series that starts in a gap is already past the preceding window, which counts as closed and empty.
    empty_before_first = "IF(consumed > n, 1L, 0L)"
    return windows.selectExpr(
        "* EXCEPT (_previous)",
        f"{is_closed} AS closed",
        f"{is_closed} AND n >= {tier.gate} AS accepted",
        f"coalesce({periods_between('_previous', 'window_start', tier.width)} - 1, {empty_before_first}) AS empty_before",
    )


def count_windows(rows: DataFrame, tier: Tier, /, **extra: str) -> DataFrame:
    """Build the window table for ``rows``, with any ``extra`` aggregates over each window's consumed rows."""
    return close_windows(
        aggregate(
            assign_tier_windows(rows, tier), WINDOW_KEY, **WINDOW_COUNTS, **extra
        ),
        tier,
    )


def add_window_bounds(rows: DataFrame) -> DataFrame:
    """Add the bounds of each row's clock-aligned 5-minute, hourly and daily windows.

    ``is_member`` is false for a row after the end of its 5-minute window. All rows are kept; the
    new columns are null where the timestamp is null.
    """
    with_bounds = rows
    for prefix, tier in (("window", FIVE_MINUTES), ("hour", HOUR), ("day", DAY)):
        window_expr = time_window(f"coalesce(datetime, {EPOCH})", tier.width)
        with_bounds = with_bounds.selectExpr(
            "*", f"IF(datetime IS NULL, NULL, {window_expr}.start) AS {prefix}_start"
        )
        with_bounds = with_bounds.selectExpr(
            "*", f"{window_end(f'{prefix}_start', tier)} AS {prefix}_end"
        )
    return with_columns(with_bounds, is_member="datetime <= window_end")
