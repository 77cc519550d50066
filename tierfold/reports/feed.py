"""Reports on late-arriving readings and the stored summaries they make stale."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from tierfold.frames import aggregate, with_columns
from tierfold.functions.tiers import period_end, period_start, type_literal
from tierfold.functions.time import (
    MICROSECOND,
    floor_time,
    interval_literal,
    time_window,
    seconds_between,
)
from tierfold.operators.joins import skew_aware_join
from tierfold.operators.repeats import MEASUREMENT_COLUMNS, deduplicate_arrivals
from tierfold.operators.sequences import PRECEDING_ROWS_FRAME
from tierfold.operators.windows import drop_null_keys
from tierfold.policy import FIVE_MINUTES, STANDARD_POLICY, Policy, Tier
from tierfold.schemas import SUMMARY_KEY
from tierfold.workspace import materialise

# Exclusive upper bound of each lateness band, in seconds.
LATENESS_BANDS = {"under_5min": 300, "under_1h": 3600, "under_1d": 86400}
DELAY_MINUTES = (0, 5, 15, 60, 360, 1440)


def compute_lateness(readings: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Summarise lateness per poll, relative to the latest event time previously seen for each series."""
    valid_arrivals = drop_null_keys(arrivals).select("id", "poll", "datetime")
    stored_readings = drop_null_keys(readings).selectExpr(
        "id", "int(NULL) AS poll", "datetime"
    )
    high_watermarks = aggregate(
        stored_readings.unionByName(valid_arrivals),
        ["id", "poll"],
        latest="max(datetime)",
    ).selectExpr(
        "id",
        "poll",
        f"max(latest) OVER (PARTITION BY id ORDER BY poll NULLS FIRST {PRECEDING_ROWS_FRAME}) AS progress",
    )
    with_lateness = with_columns(
        skew_aware_join(
            valid_arrivals, high_watermarks.filter("poll IS NOT NULL"), ["id", "poll"]
        ),
        lateness=f"IF(datetime <= progress, {seconds_between('datetime', 'progress')}, NULL)",
    )
    band_cases = " ".join(
        f"WHEN lateness < {limit} THEN '{band}'"
        for band, limit in LATENESS_BANDS.items()
    )
    return aggregate(
        with_columns(
            with_lateness,
            band=f"CASE WHEN lateness IS NULL THEN 'on_time' {band_cases} ELSE 'older' END",
        ),
        ["poll", "band"],
        n="count(*)",
        series="count(DISTINCT id)",
        max_lateness="max(lateness)",
    )


def compare_delays(
    arrivals: DataFrame,
    delay_minutes: Sequence[int] = DELAY_MINUTES,
    tier: Tier = FIVE_MINUTES,
) -> DataFrame:
    """Count the rows that global and per-series watermarks would drop at each watermark delay."""
    windowed = with_columns(
        drop_null_keys(arrivals),
        due=f"{time_window('datetime', tier.width)}.end",
        poll="bigint(poll)",
    )
    window_counts = aggregate(
        windowed, ["id", "poll", "due"], size="count(*)", latest="max(datetime)"
    )
    preceding_polls_spec = (
        "ORDER BY poll RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    window_counts = with_columns(
        window_counts,
        series_clock=f"max(latest) OVER (PARTITION BY id {preceding_polls_spec})",
    )
    # An unpartitioned window is safe here because its input has only one row per poll.
    latest_per_poll = aggregate(windowed, ["poll"], latest="max(datetime)")
    global_watermarks = latest_per_poll.selectExpr(
        "poll", f"max(latest) OVER ({preceding_polls_spec}) AS shared_clock"
    )

    def build_counts_struct(minutes: int) -> str:
        deadline = f"due + {interval_literal(timedelta(minutes=minutes))}"
        return f"""struct(
            {minutes} AS delay_minutes,
            coalesce(sum(size), 0L) AS n,
            coalesce(sum(size) FILTER (WHERE {deadline} <= shared_clock), 0L) AS dropped_shared,
            coalesce(sum(size) FILTER (WHERE {deadline} <= series_clock), 0L) AS dropped_per_series)"""

    totals = aggregate(
        skew_aware_join(window_counts, global_watermarks, ["poll"]),
        [],
        rows=f"array({', '.join(map(build_counts_struct, delay_minutes))})",
    )
    return totals.selectExpr("inline(rows)")


def find_outdated_summaries(
    summaries: DataFrame, arrivals: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Find stored summaries with late readings, and count the readings outside each summary's min/max range.

    A window may have many duplicate summaries, so readings are joined to each distinct period once.
    Each summary then looks up its minimum and maximum in the period's cumulative temperature counts.
    """
    late_counts = materialise(_count_late_temperatures(summaries, arrivals, policy))
    totals = aggregate(
        late_counts,
        SUMMARY_KEY,
        late_rows="sum(copies)",
        first_poll="min(poll)",
        valued="sum(IF(temperature IS NULL, 0L, copies))",
    )
    stored_summaries = summaries.select("reference", *SUMMARY_KEY, "minimum", "maximum")
    outdated = materialise(skew_aware_join(stored_summaries, totals, SUMMARY_KEY))

    bounds = outdated.selectExpr(
        *SUMMARY_KEY, "explode(array(minimum, maximum)) AS temperature", "0L AS copies"
    )
    temperature_counts = (
        late_counts.drop("poll").unionByName(bounds).filter("temperature IS NOT NULL")
    )
    cumulative_counts = with_columns(
        aggregate(
            temperature_counts, [*SUMMARY_KEY, "temperature"], copies="sum(copies)"
        ),
        up_to=f"sum(copies) OVER (PARTITION BY {', '.join(SUMMARY_KEY)} ORDER BY temperature)",
    )
    counts_below_min = cumulative_counts.selectExpr(
        *SUMMARY_KEY, "temperature AS minimum", "up_to - copies AS below_minimum"
    )
    counts_up_to_max = cumulative_counts.selectExpr(
        *SUMMARY_KEY, "temperature AS maximum", "up_to AS up_to_maximum"
    )
    in_range_count_expr = (
        "greatest(coalesce(up_to_maximum, valued) - coalesce(below_minimum, 0L), 0L)"
    )
    with_counts = skew_aware_join(
        outdated, counts_below_min, [*SUMMARY_KEY, "minimum"], "left"
    )
    with_counts = skew_aware_join(
        with_counts, counts_up_to_max, [*SUMMARY_KEY, "maximum"], "left"
    )
    out_of_range_count_expr = f"valued - {in_range_count_expr} AS beyond_extremes"
    return with_counts.selectExpr(
        "reference", *SUMMARY_KEY, "late_rows", "first_poll", out_of_range_count_expr
    )


def _count_late_temperatures(
    summaries: DataFrame, arrivals: DataFrame, policy: Policy
) -> DataFrame:
    """Return the late reading count (``copies``) and earliest ``poll`` per stored period and temperature."""
    periods = with_columns(
        summaries.select(*SUMMARY_KEY), until=period_end("datetime", policy)
    )
    latest_period_ends = aggregate(periods, ["id"], horizon="max(until)")
    # Few readings are late, so deduplicate only the candidate keys to find their first delivery.
    candidate_keys = (
        skew_aware_join(arrivals, latest_period_ends, ["id"])
        .filter("datetime < horizon")
        .select("reference")
        .distinct()
    )
    late_arrivals = drop_null_keys(
        deduplicate_arrivals(
            skew_aware_join(arrivals, candidate_keys, ["reference"], "left_semi")
        )
    )

    stack_args = ", ".join(
        f"{type_literal(tier.code)}, {floor_time('datetime', tier.width)}"
        for tier in policy
    )
    measurement_counts = aggregate(
        late_arrivals, MEASUREMENT_COLUMNS, copies="count(*)", poll="min(poll)"
    )
    readings = measurement_counts.selectExpr(
        "*", f"stack({len(policy.tiers)}, {stack_args}) AS (type, cell)"
    )
    readings = readings.withColumnRenamed("datetime", "measured")
    # A summary that is not aligned to its tier's boundaries overlaps two time buckets.
    overlapping_buckets_expr = f"array({period_start('datetime', policy)}, {period_start(f'until - {interval_literal(MICROSECOND)}', policy)})"
    period_buckets = periods.distinct().selectExpr(
        "*", f"explode(array_distinct({overlapping_buckets_expr})) AS cell"
    )
    matched = skew_aware_join(readings, period_buckets, ["id", "type", "cell"]).filter(
        "measured >= datetime AND measured < until"
    )
    return aggregate(
        matched, [*SUMMARY_KEY, "temperature"], copies="sum(copies)", poll="min(poll)"
    )
