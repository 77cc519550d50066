"""Reports on the stored tables: time ranges, integrity checks and a timeline across all resolutions."""

from pyspark.sql import DataFrame

from tierfold.frames import aggregate, with_columns
from tierfold.functions.tiers import (
    last_closed_end,
    period_end,
    period_start,
    type_literal,
)
from tierfold.functions.time import (
    MICROSECOND,
    SECOND,
    floor_time,
    interval_literal,
    periods_between,
    seconds_between,
)
from tierfold.operators.joins import skew_aware_join
from tierfold.operators.repeats import get_latest_records
from tierfold.operators.sequences import PRECEDING_ROWS_FRAME
from tierfold.operators.windows import drop_null_keys
from tierfold.policy import RAW_TYPE, STANDARD_POLICY, Policy, Tier
from tierfold.schemas import QUARTILES, STATISTICS, SUMMARY_KEY

# Rounding to one decimal may move a statistic this far beyond the unrounded minimum or maximum.
ROUNDING_TOLERANCE = 0.051

EXTENT_AGGREGATIONS = {
    "n": "count(*)",
    "earliest": "min(datetime)",
    "latest": "max(datetime)",
}


def compute_extents(df: DataFrame, *keys: str) -> DataFrame:
    """Return the row count and time range per series and additional ``keys``, ignoring null ids and timestamps."""
    return aggregate(drop_null_keys(df), ["id", *keys], **EXTENT_AGGREGATIONS)


def build_inventory(readings: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return the row count and time range per id and type in both tables, including null keys. Readings have type 0."""
    return aggregate(
        _union_keys(readings, summaries), ["id", "type"], **EXTENT_AGGREGATIONS
    )


def _union_keys(readings: DataFrame, summaries: DataFrame) -> DataFrame:
    reading_keys = readings.selectExpr(
        "id", f"{type_literal(RAW_TYPE)} AS type", "datetime"
    )
    return reading_keys.unionByName(summaries.select(*SUMMARY_KEY))


def find_pending_work(
    readings: DataFrame, summaries: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Return each series' extent per resolution, with the number of closed windows pending rollup.

    Readings have type 0. ``cutoff`` is the end of the last closed window, or null if there is none.
    """
    extents = compute_extents(_union_keys(readings, summaries), "type")

    def pending_windows_expr(tier: Tier) -> str:
        first_window_start = floor_time("earliest", tier.width)
        window_count = periods_between(
            first_window_start, f"latest + {interval_literal(tier.slot)}", tier.width
        )
        return f"named_struct('windows', {window_count}, 'cutoff', {last_closed_end('latest', tier)})"

    tier_by_input_type = {RAW_TYPE: policy.first} | {
        child.code: parent for child, parent in policy.steps
    }
    branches = " ".join(
        f"WHEN {code} THEN {pending_windows_expr(tier)}"
        for code, tier in tier_by_input_type.items()
    )
    return with_columns(extents, closed=f"CASE type {branches} END").selectExpr(
        "* EXCEPT (closed)",
        "coalesce(closed.windows, 0L) AS closed_windows",
        "IF(closed.windows > 0, closed.cutoff, NULL) AS cutoff",
    )


def find_invariant_violations(
    summaries: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Return one row per stored summary and violated invariant."""
    bounded_columns = ", ".join(["average", *QUARTILES])
    violation_conditions = {
        "repeated_key": "repeated",
        "covered": "covered",
        "misaligned": f"datetime <> {period_start('datetime', policy)}",
        "null_statistic": " OR ".join(f"{name} IS NULL" for name in STATISTICS),
        "negative_variance": "variance < 0",
        "out_of_order": "first_quartile > median OR median > third_quartile OR minimum > maximum",
        "outside_extremes": (
            f"least({bounded_columns}) < minimum - {ROUNDING_TOLERANCE}D OR greatest({bounded_columns}) > maximum + {ROUNDING_TOLERANCE}D"
        ),
    }
    violation_exprs = ", ".join(
        f"IF({condition}, '{name}', NULL)"
        for name, condition in violation_conditions.items()
    )
    return (
        skew_aware_join(
            summaries, _find_overlapping_keys(summaries, policy), SUMMARY_KEY, "left"
        )
        .selectExpr(
            "reference", f"explode(array({violation_exprs})) AS problem", *SUMMARY_KEY
        )
        .filter("problem IS NOT NULL")
    )


def _find_overlapping_keys(summaries: DataFrame, policy: Policy) -> DataFrame:
    """Return keys that are duplicated (``repeated``) or fall within a coarser summary's period (``covered``).

    Each series is partitioned into time buckets the width of the coarsest tier. A misaligned period
    that crosses a bucket boundary is included in both buckets.
    """
    keys = with_columns(
        aggregate(summaries, SUMMARY_KEY, repeated="count(*) > 1"),
        until=period_end("datetime", policy),
    )
    first_bucket, last_bucket = (
        floor_time(time, policy.last.width)
        for time in ("datetime", f"until - {interval_literal(MICROSECOND)}")
    )
    bucketed = keys.selectExpr(
        "*", f"explode(array_distinct(array({first_bucket}, {last_bucket}))) AS sweep"
    )
    coarser_end_branches = " ".join(
        f"WHEN {child.code} THEN max(IF(type > {child.code}, until, NULL)) "
        "OVER (PARTITION BY id, sweep ORDER BY datetime)"
        for child in policy
    )
    flagged = with_columns(
        bucketed, covered=f"datetime < CASE type {coarser_end_branches} END"
    )
    return flagged.filter("datetime >= sweep AND (repeated OR covered)").select(
        *SUMMARY_KEY, "repeated", "covered"
    )


def build_timeline(summaries: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Return each series' non-overlapping periods and the gap before each, preferring the coarsest tier."""
    aligned = with_columns(summaries, period_start=period_start("datetime", policy))
    periods = get_latest_records(
        aligned, ["id", "type", "period_start"], ["average", "minimum", "maximum"]
    )
    max_previous_end = f"max(period_end) OVER (PARTITION BY id ORDER BY period_start, type DESC {PRECEDING_ROWS_FRAME})"
    return (
        with_columns(
            with_columns(periods, period_end=period_end("period_start", policy)),
            reach=max_previous_end,
        )
        .filter("reach IS NULL OR reach <= period_start")
        .selectExpr(
            "id",
            "period_start",
            "period_end",
            "type",
            "average",
            "minimum",
            "maximum",
            f"{periods_between('reach', 'period_start', SECOND)} AS gap_seconds",
        )
    )


def get_latest_state(readings: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return each series' latest reading, its latest summary and the lag between them."""
    latest_readings = aggregate(
        drop_null_keys(readings),
        ["id"],
        reading="max(struct(datetime, reference, temperature))",
    )
    latest_summaries = aggregate(
        drop_null_keys(summaries),
        ["id"],
        summary="max(struct(datetime, -type AS fineness, reference, type, average))",
    )
    return latest_readings.join(latest_summaries, "id", "full").selectExpr(
        "id",
        "reading.datetime AS reading_time",
        "reading.temperature",
        "summary.datetime AS summary_time",
        "summary.type AS summary_type",
        "summary.average",
        f"{seconds_between('summary.datetime', 'reading.datetime')} AS lag_seconds",
    )
