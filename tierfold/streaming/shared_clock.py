"""Streaming rollups using Spark's global watermark, for sensors with synchronised clocks.

A window is emitted once the latest event time across all series is ``delay`` past the window's start
plus its full width. Rows that arrive after that are dropped as late.
"""

from datetime import timedelta

from pyspark.sql import DataFrame

from tierfold.frames import aggregate, with_columns
from tierfold.functions.statistics import merged_statistics
from tierfold.functions.tiers import type_literal
from tierfold.functions.time import (
    MICROSECOND,
    format_duration,
    epoch_micros,
    from_epoch_micros,
)
from tierfold.operators.rollup import aggregate_streaming_windows
from tierfold.operators.windows import drop_null_keys
from tierfold.policy import FIVE_MINUTES, STANDARD_POLICY, Policy, Tier
from tierfold.schemas import STATISTICS

DEFAULT_DELAY = timedelta(minutes=10)

# ``start`` is the window start in epoch microseconds. ``due`` is the event time at which the window is complete.
STATE_KEY = ("id", "type", "start", "due")

# The watermark starts at the Unix epoch and would drop earlier rows as late, so event time is shifted forward
# by exactly 2,000 years. A watermark in 4024 in a progress report corresponds to the same instant in 2024.
EVENT_TIME_OFFSET_MICROS = timedelta(days=730_485) // MICROSECOND


def stream_rollup(
    readings: DataFrame, tier: Tier = FIVE_MINUTES, delay: timedelta = DEFAULT_DELAY
) -> DataFrame:
    """Aggregate streaming readings into an append-mode stream of first-tier summaries."""
    return stream_tiers(readings, Policy((tier,)), delay)


def stream_tiers(
    readings: DataFrame,
    policy: Policy = STANDARD_POLICY,
    delay: timedelta = DEFAULT_DELAY,
) -> DataFrame:
    """Return an append-mode stream of summaries for every tier.

    The tiers are chained aggregations sharing one watermark. Each summary enters the next aggregation
    twice: as a child of its parent window, and as a pass-through group that is emitted immediately.
    Every tier therefore reaches the sink and is computed only once.
    """
    # Watermarks need timezone-aware timestamps. Converting via epoch microseconds bypasses the session time zone.
    timestamped = with_columns(
        drop_null_keys(readings), due=_event_time(epoch_micros("datetime"))
    )
    summaries = _summarise(
        timestamped.withWatermark("due", format_duration(delay)), policy.first
    )
    for child_tier, parent_tier in policy.steps:
        summaries = _roll_up_tier(summaries, child_tier, parent_tier)
    return summaries.selectExpr(
        f"{from_epoch_micros('start')} AS datetime", "id", *STATISTICS, "type"
    )


def _summarise(watermarked: DataFrame, tier: Tier) -> DataFrame:
    micros = f"(unix_micros(due) - {EVENT_TIME_OFFSET_MICROS})"
    # Event-time filters are not pushed down below the watermark, so rows between windows still advance it.
    in_window = watermarked.filter(
        f"pmod({micros}, {tier.width // MICROSECOND}) <= {tier.span // MICROSECOND}"
    )
    start, end = _window_bounds(micros, tier)
    windowed = _copy_watermark_metadata(
        with_columns(in_window, type=type_literal(tier.code), start=start, due=end),
        watermarked,
    )
    return aggregate_streaming_windows(windowed, STATE_KEY, tier)


def _roll_up_tier(
    summaries: DataFrame, child_tier: Tier, parent_tier: Tier
) -> DataFrame:
    start, end = _window_bounds("start", parent_tier)
    exploded = summaries.selectExpr(
        "*",
        f"explode(IF(type = {child_tier.code}, array(false, true), array(false))) AS as_child",
    )
    windowed = with_columns(
        exploded,
        type=f"IF(as_child, {type_literal(parent_tier.code)}, type)",
        start=f"IF(as_child, {start}, start)",
        due=f"IF(as_child, {end}, due)",
    )
    windows = aggregate(
        _copy_watermark_metadata(windowed, summaries),
        STATE_KEY,
        n="count(*)",
        **merged_statistics(),
    )
    return windows.filter(f"type < {parent_tier.code} OR n >= {parent_tier.gate}")


def _window_bounds(micros: str, tier: Tier) -> tuple[str, str]:
    width = tier.width // MICROSECOND
    start = f"({micros} - pmod({micros}, {width}))"
    return start, _event_time(f"{start} + {width}")


def _event_time(micros: str) -> str:
    return f"timestamp_micros({micros} + {EVENT_TIME_OFFSET_MICROS})"


def _copy_watermark_metadata(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Copy the ``due`` column's watermark metadata from ``source_df``, since recomputing the column drops it."""
    return target_df.withMetadata("due", source_df.schema["due"].metadata)
