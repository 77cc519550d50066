"""Rollup variants that each change one of the standard rules."""

from pyspark.sql import DataFrame

from tierfold.frames import aggregate, with_columns
from tierfold.functions.statistics import merged_statistics, zero_if_negligible
from tierfold.functions.text import folded
from tierfold.functions.time import time_window
from tierfold.operators.groups import apply_partitioned_by_key
from tierfold.operators.repeats import get_latest_records, deduplicate_measurements
from tierfold.operators.rollup import (
    to_summaries,
    profile_window_sizes,
    summarise_windows,
)
from tierfold.operators.windows import (
    assign_tier_windows,
    filter_by_tier,
    drop_null_keys,
)
from tierfold.policy import DAY, FIVE_MINUTES, HOUR, Tier

MONTH_TYPE = 4


def rollup_deduplicated(readings: DataFrame, tier: Tier = FIVE_MINUTES) -> DataFrame:
    """Deduplicate before the rollup, so duplicates neither count towards the minimum row count nor bias the statistics."""
    window_sizes = profile_window_sizes(readings, tier)
    # Co-locating a window's readings in one task lets Spark pre-aggregate it before the next shuffle.
    deduplicated = apply_partitioned_by_key(
        assign_tier_windows(readings, tier),
        window_sizes,
        lambda df: deduplicate_measurements(df, window_sizes.keys),
    )
    windows = summarise_windows(deduplicated.drop("window_start"), tier, window_sizes)
    return to_summaries(windows.filter("accepted"), tier.code)


def rollup_normalized_ids(readings: DataFrame, tier: Tier = FIVE_MINUTES) -> DataFrame:
    """Roll up by normalized id, like a case-insensitive database; ``spellings`` counts distinct original ids per window."""
    # ``coalesce`` makes the normalized id non-nullable, so Spark does not recompute it for null checks.
    normalized = with_columns(drop_null_keys(readings), spelling="id")
    normalized = with_columns(normalized, id=f"coalesce({folded('spelling')}, '')")
    windows = summarise_windows(
        normalized, tier, spellings="count(DISTINCT IF(is_member, spelling, NULL))"
    )
    return to_summaries(windows.filter("accepted"), tier.code, "spellings")


def rollup_months(summaries: DataFrame, min_coverage_percent: int = 90) -> DataFrame:
    """Roll up daily summaries into closed calendar months with at least ``min_coverage_percent`` of their days.

    Months vary in length, so they cannot be a ``Tier``, but they follow the same rules: a month
    ends at the start of its last day and closes when its own series reaches that timestamp.
    """
    daily_summaries = with_columns(
        filter_by_tier(summaries, DAY),
        window_start="CAST(trunc(date(datetime), 'month') AS TIMESTAMP_NTZ)",
        window_end="CAST(last_day(date(datetime)) AS TIMESTAMP_NTZ)",
    )
    is_member = "datetime <= window_end"
    monthly_stats = aggregate(
        daily_summaries,
        ["id", "window_start", "window_end"],
        n=f"count_if({is_member})",
        last_seen="max(datetime)",
        **merged_statistics(is_member),
    )
    closed_months = with_columns(
        monthly_stats, latest="max(last_seen) OVER (PARTITION BY id)"
    ).filter("window_end <= latest")
    return to_summaries(
        closed_months.filter(
            f"n * 100 >= day(date(window_end)) * {min_coverage_percent}"
        ),
        MONTH_TYPE,
    )


def pool_hourly_variance(summaries: DataFrame) -> DataFrame:
    """Compute each hour's total variance from its 5-minute summaries.

    A standard merge keeps only the within-window variance. This adds the between-window variance,
    assuming that each window contains its expected number of readings.
    """
    latest_summaries = get_latest_records(
        filter_by_tier(summaries, FIVE_MINUTES),
        ["id", "datetime"],
        ["average", "variance"],
    )
    bucketed = with_columns(
        latest_summaries.dropna(),
        hour_start=f"{time_window('datetime', HOUR.width)}.start",
    )
    hourly_stats = aggregate(
        bucketed,
        ["id", "hour_start"],
        children="count(*)",
        average="avg(average)",
        within_variance="avg(variance)",
        between_variance="var_pop(average)",
    ).filter(f"children >= {HOUR.gate}")
    window_size = FIVE_MINUTES.expected_rows
    pooled_variance = f"children * ({window_size - 1} * within_variance + {window_size} * between_variance) / ({window_size} * children - 1)"
    stat_exprs = {
        name: name for name in ("average", "within_variance", "between_variance")
    } | {"pooled_variance": pooled_variance}
    return with_columns(
        hourly_stats,
        **{name: zero_if_negligible(expr) for name, expr in stat_exprs.items()},
    )
