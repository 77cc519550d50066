"""Roll up readings into summaries, and summaries into coarser tiers."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tierfold.frames import aggregate, with_columns, union
from tierfold.functions.statistics import (
    fractions_array,
    merged_statistics,
    moments,
    rounded_statistics,
    unpack_array,
)
from tierfold.functions.tiers import type_literal
from tierfold.functions.time import MICROSECOND, epoch_micros, from_epoch_micros
from tierfold.operators.distributions import compute_group_stats, add_group_stats
from tierfold.operators.groups import GroupSizeProfile, profile_group_sizes
from tierfold.operators.windows import (
    WINDOW_COUNTS,
    close_windows,
    count_windows,
    assign_tier_windows,
)
from tierfold.policy import FIVE_MINUTES, STANDARD_POLICY, Policy, Tier
from tierfold.schemas import QUARTILES, READING_COLUMNS, STATISTICS, WINDOW_KEY
from tierfold.workspace import materialise

MEMBER_TEMPERATURE = "IF(is_member, temperature, NULL)"

# Maximum number of series with oversized windows to list in a pushed-down filter.
MAX_SCOPE_SERIES = 100


def profile_window_sizes(readings: DataFrame, tier: Tier) -> GroupSizeProfile:
    """Find the windows that are too large for one task, and the series and time range that contain them."""
    groups = profile_group_sizes(assign_tier_windows(readings, tier), WINDOW_KEY)
    if groups.oversized is None:
        return groups
    start_micros = epoch_micros("window_start")
    series_bounds = aggregate(
        groups.oversized.frame,
        ["id"],
        first=f"min({start_micros})",
        last=f"max({start_micros})",
    )
    collected_bounds = series_bounds.take(MAX_SCOPE_SERIES + 1)
    if len(collected_bounds) > MAX_SCOPE_SERIES:
        return groups
    series_ids, first_starts, last_starts = zip(*collected_bounds, strict=True)
    width_micros = tier.width // MICROSECOND
    earliest, latest = (
        from_epoch_micros(f"{micros}L")
        for micros in (
            min(first_starts) - width_micros,
            max(last_starts) + width_micros,
        )
    )
    return groups._replace(
        scope=col("id").isin(*series_ids)
        & expr(f"datetime BETWEEN {earliest} AND {latest}")
    )


def compute_window_stats(
    readings: DataFrame,
    tier: Tier,
    groups: GroupSizeProfile | None = None,
    /,
    **extra: str,
) -> DataFrame:
    """Compute counts and unrounded temperature statistics for every window, open or closed.

    Pass ``groups`` if ``readings`` is expensive to compute and a superset is cheaper to profile.
    """
    groups = groups or profile_window_sizes(readings, tier)
    return compute_group_stats(
        assign_tier_windows(readings, tier),
        groups,
        MEMBER_TEMPERATURE,
        **WINDOW_COUNTS,
        **extra,
    )


def add_window_stats(
    readings: DataFrame, tier: Tier, transform_stats: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return each in-window reading with its window's ``n`` and unrounded statistics, after ``transform_stats``."""
    window_readings = (
        assign_tier_windows(readings, tier)
        .filter("is_member")
        .select(*READING_COLUMNS, "window_start")
    )
    return add_group_stats(
        window_readings,
        profile_window_sizes(readings, tier),
        "temperature",
        transform_stats,
        n="count(*)",
    )


def summarise_windows(
    readings: DataFrame,
    tier: Tier,
    groups: GroupSizeProfile | None = None,
    /,
    **extra: str,
) -> DataFrame:
    """Build the window table for ``readings``, with statistics rounded as in stored summaries."""
    return close_windows(
        with_columns(
            compute_window_stats(readings, tier, groups, **extra),
            **rounded_statistics(),
        ),
        tier,
    )


def aggregate_streaming_windows(
    window_readings: DataFrame, keys: Sequence[str], tier: Tier, /, **extra: str
) -> DataFrame:
    """Compute the count ``n`` and statistics of windows with at least ``tier.gate`` rows, in one aggregation.

    Intended for streams, where window sizes cannot be profiled in advance. The state is a count
    per distinct temperature, combined before the shuffle, so a window's state is bounded by the
    sensors' resolution rather than by its number of readings.
    """
    quartiles_sql = f"percentile(temperature, {fractions_array(QUARTILES)})"
    windows = aggregate(
        window_readings,
        keys,
        n="count(*)",
        **moments("temperature"),
        quartiles=quartiles_sql,
        **extra,
    )
    accepted = with_columns(
        windows.filter(f"n >= {tier.gate}"), **unpack_array("quartiles", QUARTILES)
    )
    return with_columns(accepted, **rounded_statistics()).drop("quartiles")


def merge_windows(children: DataFrame, tier: Tier, /, **extra: str) -> DataFrame:
    """Build the window table for ``tier`` by merging the statistics of its child tier's summaries."""
    return count_windows(children, tier, **merged_statistics("is_member"), **extra)


def to_summaries(windows: DataFrame, type_code: int, *extra: str) -> DataFrame:
    """Convert windows to summaries of type ``type_code``, timestamped by window start, plus ``extra`` columns."""
    return windows.selectExpr(*_summary_columns(type_code), *extra)


def to_stored_summaries(windows: DataFrame, tier: Tier) -> DataFrame:
    """Convert windows that have a ``reference`` to the summary table schema."""
    return windows.selectExpr("reference", *_summary_columns(tier.code))


def rollup_readings(readings: DataFrame, tier: Tier = FIVE_MINUTES) -> DataFrame:
    """Return one summary per series and closed window with enough readings."""
    return to_summaries(summarise_windows(readings, tier).filter("accepted"), tier.code)


def rollup_summaries(children: DataFrame, tier: Tier) -> DataFrame:
    """Return one summary per series and closed window with enough child-tier summaries."""
    return to_summaries(merge_windows(children, tier).filter("accepted"), tier.code)


def rollup_cascade(readings: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Return summaries for every tier of ``policy``, each rolled up from the tier below. Nothing is deleted."""
    completed_tiers = []
    summaries = rollup_readings(readings, policy.first)
    for _, parent_tier in policy.steps:
        completed_tiers.append(materialise(summaries))
        summaries = rollup_summaries(completed_tiers[-1], parent_tier)
    return union([*completed_tiers, summaries])


def _summary_columns(type_code: int) -> list[str]:
    return [
        "window_start AS datetime",
        "id",
        *STATISTICS,
        f"{type_literal(type_code)} AS type",
    ]
