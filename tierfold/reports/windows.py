"""Reports on how a rollup pass would handle each window and on data lost to the completeness threshold."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tierfold.frames import aggregate, with_columns, union
from tierfold.functions.statistics import round_half_up, rounded_statistics
from tierfold.functions.tiers import type_literal
from tierfold.functions.time import MICROSECOND, interval_literal, time_window
from tierfold.operators.distributions import compute_group_stats
from tierfold.operators.groups import profile_group_sizes
from tierfold.operators.joins import skew_aware_join
from tierfold.operators.retention import compute_cutoffs_from_rows, purged
from tierfold.operators.rollup import (
    add_window_stats,
    rollup_summaries,
    summarise_windows,
)
from tierfold.operators.sequences import PRECEDING_ROWS_FRAME
from tierfold.operators.windows import (
    SERIES_WINDOW_SPEC,
    count_windows,
    assign_tier_windows,
    filter_by_tier,
    drop_null_keys,
)
from tierfold.plans.passes import dry_run, run_tier
from tierfold.policy import (
    FIVE_MINUTES,
    HOUR,
    STANDARD_POLICY,
    Policy,
    Tier,
    compute_min_rows,
)
from tierfold.schemas import READING_COLUMNS, STATISTICS, WINDOW_KEY
from tierfold.workspace import materialise

COMPLETENESS_PERCENTS = (50, 60, 70, 80, 90, 95, 100)
COMPARED_STATISTICS = ("average", "variance", "median")

# Prevents floating-point error from flagging a value that lies exactly on an outlier bound.
FENCE_TOLERANCE = 1e-6


def preview_windows(readings: DataFrame, tier: Tier = FIVE_MINUTES) -> DataFrame:
    """Return the statistics and state (``open``, ``complete`` or ``short``) of each non-empty window."""
    state_expr = (
        "CASE WHEN accepted THEN 'complete' WHEN closed THEN 'short' ELSE 'open' END"
    )
    windows = summarise_windows(readings, tier).filter("n > 0")
    return windows.selectExpr(
        *WINDOW_KEY, "n", "n_values", f"{state_expr} AS state", *STATISTICS
    )


def with_window_statistics(readings: DataFrame, tier: Tier = FIVE_MINUTES) -> DataFrame:
    """Return each reading that falls within a window, with that window's row count and statistics."""
    enriched = add_window_stats(
        readings, tier, lambda windows: with_columns(windows, **rounded_statistics())
    )
    return enriched.select(*READING_COLUMNS, "window_start", "n", *STATISTICS)


def detect_outliers(
    readings: DataFrame, tier: Tier = FIVE_MINUTES, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return readings in accepted windows that are more than ``iqr_multiplier`` * IQR below Q1 or above Q3."""
    margin = (
        f"({iqr_multiplier}D * (third_quartile - first_quartile) + {FENCE_TOLERANCE}D)"
    )

    def filter_windows_with_outliers(windows: DataFrame) -> DataFrame:
        with_bounds = with_columns(
            windows, low=f"first_quartile - {margin}", high=f"third_quartile + {margin}"
        )
        return with_bounds.filter(
            f"n >= {tier.gate} AND (minimum < low OR maximum > high)"
        )

    outliers = (
        add_window_stats(readings, tier, filter_windows_with_outliers)
        .filter("temperature < low OR temperature > high")
        .selectExpr(
            *READING_COLUMNS,
            "window_start",
            "IF(temperature < low, 'low', 'high') AS side",
        )
    )
    return purged(materialise(outliers), compute_cutoffs_from_rows(readings, tier))


def compute_data_loss(readings: DataFrame, tier: Tier = FIVE_MINUTES) -> DataFrame:
    """Count the readings that a pass would summarise, discard or retain, per series and day."""
    in_window_exprs = "date(window_start), n, CASE WHEN accepted THEN 'summarised' WHEN closed THEN 'lost_short' END"
    in_gap_exprs = f"date(window_start - {interval_literal(MICROSECOND)}), consumed - n, IF(closed, 'lost_gap', NULL)"
    outcome_counts = count_windows(readings, tier).selectExpr(
        "id", f"stack(2, {in_window_exprs}, {in_gap_exprs}) AS (day, size, fate)"
    )
    daily_counts = aggregate(
        outcome_counts.filter("size > 0"),
        ["id", "day"],
        n="sum(size)",
        **{
            outcome: f"sum(IF(fate = '{outcome}', size, 0L))"
            for outcome in ("summarised", "lost_short", "lost_gap")
        },
        retained="sum(IF(fate IS NULL, size, 0L))",
    )
    return with_columns(daily_counts, loss_share="(lost_short + lost_gap) / n")


def find_outages(readings: DataFrame, tier: Tier = FIVE_MINUTES) -> DataFrame:
    """Find runs of consecutive closed windows below the completeness threshold.

    Empty windows are counted without generating a row for each.
    """
    windows = with_columns(
        count_windows(readings, tier),
        run=f"count_if(accepted) OVER ({SERIES_WINDOW_SPEC} {PRECEDING_ROWS_FRAME})",
        is_short="closed AND NOT accepted",
    )
    outages = aggregate(
        windows.filter("is_short OR empty_before > 0"),
        ["id", "run"],
        run_start=f"min(window_start - {interval_literal(tier.width)} * empty_before)",
        run_end=f"max(IF(is_short, window_end, window_end - {interval_literal(tier.width)}))",
        windows="sum(empty_before) + count_if(is_short)",
        empty_windows="sum(empty_before) + count_if(is_short AND n = 0)",
        n="sum(IF(is_short, n, 0L))",
    )
    return outages.drop("run")


def find_windows_with_duplicates(
    readings: DataFrame, tier: Tier = FIVE_MINUTES
) -> DataFrame:
    """Find accepted windows with duplicate timestamps, flagging those that would be incomplete if deduplicated."""
    timestamp_counts = aggregate(
        drop_null_keys(readings), ["id", "datetime"], copies="count(*)"
    )
    windows = count_windows(
        timestamp_counts,
        tier,
        readings="sum(copies) FILTER (WHERE is_member)",
        most_copies="max(copies) FILTER (WHERE is_member)",
    ).withColumnsRenamed({"n": "distinct_times"})
    return windows.filter(
        f"closed AND readings >= {tier.gate} AND most_copies > 1"
    ).selectExpr(
        *WINDOW_KEY,
        "readings AS n",
        "distinct_times",
        "most_copies",
        f"distinct_times < {tier.gate} AS needs_repeats",
    )


def find_open_windows(
    readings: DataFrame, summaries: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Return the window that a pass would leave open for each series and tier.

    A ``blocked`` window already meets the completeness threshold and only needs a later row to close it.
    """
    return union(
        run.windows.filter("NOT closed").selectExpr(
            "id",
            f"{type_literal(run.tier.code)} AS type",
            "window_start",
            "consumed AS waiting",
            "n",
            f"greatest({run.tier.gate} - n, 0L) AS missing",
            f"n >= {run.tier.gate} AS blocked",
        )
        for run in dry_run(readings, summaries, policy).runs
    )


def compare_completeness_thresholds(
    readings: DataFrame,
    summaries: DataFrame,
    percents: Sequence[int] = COMPLETENESS_PERCENTS,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Count the accepted windows and lost rows in each tier's stored input at each completeness threshold."""
    tier_inputs = [
        (readings, policy.first),
        *((filter_by_tier(summaries, child), parent) for child, parent in policy.steps),
    ]
    return union(
        _compare_tier_thresholds(df, tier, percents) for df, tier in tier_inputs
    )


def _compare_tier_thresholds(
    df: DataFrame, tier: Tier, percents: Sequence[int]
) -> DataFrame:
    def threshold_metrics_expr(percent: int) -> str:
        min_rows = compute_min_rows(tier.expected_rows, percent)
        return (
            f"struct({percent} AS gate_percent, {min_rows} AS gate, count(*) AS windows, "
            f"count_if(n >= {min_rows}) AS accepted, coalesce(sum(IF(n < {min_rows}, n, 0L)), 0L) AS rows_lost)"
        )

    non_empty_windows = count_windows(df, tier).filter("closed AND n > 0")
    totals = aggregate(
        non_empty_windows,
        [],
        outcomes=f"array({', '.join(map(threshold_metrics_expr, percents))})",
    )
    return totals.selectExpr(f"{type_literal(tier.code)} AS type", "inline(outcomes)")


def compute_tiering_error(readings: DataFrame) -> DataFrame:
    """Join each hourly summary to the exact statistics of the readings in its accepted windows."""
    keys = ["id", "hour_start"]
    first_tier_run = run_tier(readings, FIVE_MINUTES)
    tiered_stats = rollup_summaries(first_tier_run.summaries, HOUR).selectExpr(
        "id",
        "datetime AS hour_start",
        *(f"{name} AS tiered_{name}" for name in COMPARED_STATISTICS),
    )
    windowed_readings = with_columns(
        assign_tier_windows(readings, FIVE_MINUTES),
        hour_start=f"{time_window('datetime', HOUR.width)}.start",
    )
    windowed_readings = windowed_readings.filter("is_member")
    accepted_readings = skew_aware_join(
        windowed_readings,
        first_tier_run.windows.filter("NOT accepted").select(*WINDOW_KEY),
        WINDOW_KEY,
        "left_anti",
    )
    exact_stats = compute_group_stats(
        accepted_readings, profile_group_sizes(windowed_readings, keys), "temperature"
    )
    exact_stats = exact_stats.selectExpr(
        *keys,
        *(f"{round_half_up(name)} AS true_{name}" for name in COMPARED_STATISTICS),
    )
    return tiered_stats.join(exact_stats, keys)
