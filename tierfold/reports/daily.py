"""Reports on the permanently retained daily summaries.

Each starts from one row per series and day, so per-series window partitions are bounded by the number of days.
"""

from pyspark.sql import DataFrame

from tierfold.frames import aggregate, with_columns
from tierfold.functions.statistics import (
    quantile_of_sorted,
    round_half_up,
    rounded_statistics,
)
from tierfold.operators.days import (
    DAILY_WINDOW_SPEC,
    get_latest_daily_summaries,
    get_days_with_summaries,
)
from tierfold.operators.distributions import compute_group_stats
from tierfold.operators.groups import profile_group_sizes
from tierfold.schemas import STATISTICS
from tierfold.workspace import materialise

# The median absolute deviation of a normal distribution, in standard deviations.
MAD_SCALE_FACTOR = 0.6745
MIN_DEVIATION = 1e-6


def compute_daily_coverage(summaries: DataFrame) -> DataFrame:
    """Compute each series' daily summary coverage between its first and last day."""
    days = with_columns(
        get_days_with_summaries(summaries),
        hole=f"coalesce(datediff(day, lag(day) OVER ({DAILY_WINDOW_SPEC})) - 1L, 0L)",
    )
    streaks = aggregate(
        with_columns(days, streak=f"sum(hole) OVER ({DAILY_WINDOW_SPEC})"),
        ["id", "streak"],
        first_day="min(day)",
        last_day="max(day)",
        days="count(*)",
        hole="max(hole)",
    )
    return aggregate(
        streaks,
        ["id"],
        first_day="min(first_day)",
        last_day="max(last_day)",
        days_present="sum(days)",
        days_missing="sum(hole)",
        longest_streak="max(days)",
        longest_gap="max(hole)",
        coverage="sum(days) / sum(days + hole)",
    )


def compute_fleet_daily_stats(summaries: DataFrame) -> DataFrame:
    """Compute the distribution of series averages and the overall minimum and maximum for each day."""
    daily_summaries = materialise(
        get_latest_daily_summaries(summaries).select(
            "day", "average", "minimum", "maximum"
        )
    )
    daily_stats = compute_group_stats(
        daily_summaries,
        profile_group_sizes(daily_summaries, ["day"]),
        "average",
        coldest="min(minimum)",
        hottest="max(maximum)",
    )
    rounded_stats = with_columns(
        daily_stats,
        **rounded_statistics(),
        minimum="coldest",
        maximum="hottest",
        series="n_values",
    )
    return rounded_stats.select("day", "series", *STATISTICS)


def compute_rolling_weekly_stats(summaries: DataFrame) -> DataFrame:
    """Compute each series' rolling statistics over seven calendar days and the day-over-day change in its average."""
    week_window = (
        f"OVER ({DAILY_WINDOW_SPEC} RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)"
    )
    previous_day_window = (
        f"OVER ({DAILY_WINDOW_SPEC} RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    )
    return get_latest_daily_summaries(summaries).selectExpr(
        "id",
        "day",
        f"count(*) {week_window} AS days",
        f"{round_half_up(f'avg(average) {week_window}')} AS week_average",
        f"min(minimum) {week_window} AS week_minimum",
        f"max(maximum) {week_window} AS week_maximum",
        f"{round_half_up(f'average - max(average) {previous_day_window}')} AS day_change",
    )


def get_hottest_series(summaries: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` series by maximum temperature. Each task keeps only its local ``top_n``."""
    ranked = with_columns(
        get_latest_daily_summaries(summaries, required="maximum"),
        place="row_number() OVER (PARTITION BY day ORDER BY maximum DESC, id)",
    )
    return ranked.filter(f"place <= {top_n}").select(
        "day", "place", "id", "maximum", "average"
    )


def interpolate_gaps(summaries: DataFrame, max_gap_days: int = 3) -> DataFrame:
    """Return daily averages, with gaps of up to ``max_gap_days`` linearly interpolated and flagged as ``filled``."""
    days = with_columns(
        get_latest_daily_summaries(summaries),
        distance=f"datediff(lead(day) OVER ({DAILY_WINDOW_SPEC}), day)",
        next_average=f"lead(average) OVER ({DAILY_WINDOW_SPEC})",
    )
    offsets_expr = (
        f"explode(sequence(0, IF(distance <= {max_gap_days + 1}, distance - 1, 0)))"
    )
    interpolation_expr = round_half_up(
        "average + (next_average - average) * offset / distance"
    )
    return days.selectExpr("*", f"{offsets_expr} AS offset").selectExpr(
        "id",
        "date_add(day, offset) AS day",
        f"IF(offset = 0, average, {interpolation_expr}) AS average",
        "offset > 0 AS filled",
    )


def detect_anomalies(
    summaries: DataFrame, threshold: float = 3.5, min_days: int = 14
) -> DataFrame:
    """Find days whose absolute modified z-score, based on the series' median and MAD, exceeds ``threshold``."""
    series = aggregate(
        get_latest_daily_summaries(summaries),
        ["id"],
        days="collect_list(struct(day, average))",
    )
    with_median = with_columns(
        series.filter(f"size(days) >= {min_days}"), levels="sort_array(days.average)"
    )
    with_median = with_columns(with_median, baseline=quantile_of_sorted("levels", 0.5))
    with_mad = with_columns(
        with_median,
        deviations="sort_array(transform(levels, level -> abs(level - baseline)))",
    )
    with_mad = with_columns(with_mad, spread=quantile_of_sorted("deviations", 0.5))
    z_score_expr = f"IF(spread < {MIN_DEVIATION}D, NULL, {MAD_SCALE_FACTOR}D * (average - baseline) / spread)"
    return (
        with_mad.selectExpr("id", "inline(days)", "baseline", "spread")
        .selectExpr("*", f"{z_score_expr} AS score")
        .filter(f"abs(score) > {threshold}D")
    )
