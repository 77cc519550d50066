"""Approximate statistics computed in a single scan with bounded memory, regardless of group size."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tierfold.frames import aggregate, with_columns
from tierfold.functions.statistics import (
    fractions_array,
    moments,
    round_half_up,
    unpack_array,
)
from tierfold.functions.tiers import type_literal
from tierfold.functions.time import floor_time, time_window
from tierfold.operators.rollup import MEMBER_TEMPERATURE, to_summaries
from tierfold.operators.windows import count_windows, drop_null_keys
from tierfold.policy import DAY, FIVE_MINUTES, HOUR, Tier
from tierfold.schemas import QUARTILES

FLEET_PERCENTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# A KLL sketch with this k retains at most about 1,200 values, with a rank error below 0.7%.
DIGEST_K = 400

# HyperLogLog with 2**14 registers has a standard error of 0.8%.
DISTINCT_REGISTER_BITS = 14


def rollup_approx(
    readings: DataFrame, tier: Tier = FIVE_MINUTES, rank_error: float = 0.005
) -> DataFrame:
    """Compute the first-tier rollup with unrounded approximate quartiles, accurate to within ``rank_error``."""
    quartiles_sql = _approx_percentiles_sql(MEMBER_TEMPERATURE, QUARTILES, rank_error)
    windows = count_windows(
        readings, tier, **moments(MEMBER_TEMPERATURE), quartiles=quartiles_sql
    ).filter("accepted")
    window_stats = with_columns(
        windows,
        average=round_half_up("average"),
        variance=round_half_up("variance"),
        **unpack_array("quartiles", QUARTILES),
    )
    return to_summaries(window_stats, tier.code)


def estimate_fleet_percentiles(
    readings: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate hourly temperature percentiles over all readings, including those with a null id."""
    valid_readings = readings.filter("temperature IS NOT NULL")
    hourly_stats = aggregate(
        with_columns(
            valid_readings, hour_start=f"{time_window('datetime', HOUR.width)}.start"
        ),
        ["hour_start"],
        n="count(*)",
        estimates=_approx_percentiles_sql("temperature", FLEET_PERCENTILES, rank_error),
    )
    return with_columns(
        hourly_stats, **unpack_array("estimates", FLEET_PERCENTILES)
    ).drop("estimates")


def estimate_active_series(readings: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct counts of series and measurements, per hour and per day.

    Daily estimates are unions of the hourly sketches, so the rows are sketched only once.
    """
    hashes = {"series": "xxhash64(id)", "measurements": "xxhash64(id, datetime)"}
    hourly_sketches = aggregate(
        with_columns(
            drop_null_keys(readings),
            hour=f"{time_window('datetime', HOUR.width)}.start",
            **hashes,
        ),
        ["hour"],
        n="count(*)",
        **{
            name: f"hll_sketch_agg({name}, {DISTINCT_REGISTER_BITS})" for name in hashes
        },
    )
    periods = ", ".join(
        f"{type_literal(tier.code)}, {floor_time('hour', tier.width)}"
        for tier in (HOUR, DAY)
    )
    return aggregate(
        hourly_sketches.selectExpr("*", f"stack(2, {periods}) AS (type, period_start)"),
        ["type", "period_start"],
        n="sum(n)",
        **{name: f"hll_sketch_estimate(hll_union_agg({name}))" for name in hashes},
    )


def build_digests(readings: DataFrame, tier: Tier = FIVE_MINUTES) -> DataFrame:
    """Build a mergeable quantile digest per series and clock period, with the exact count, minimum and maximum.

    Includes every non-null temperature, ignoring the minimum row count, window closure and gap rules.
    """
    return _aggregate_by_period(
        drop_null_keys(readings).filter("temperature IS NOT NULL"),
        tier,
        n="count(*)",
        minimum="min(temperature)",
        maximum="max(temperature)",
        digest=f"kll_sketch_agg_double(temperature, {DIGEST_K})",
    )


def merge_digests(digests: DataFrame, tier: Tier) -> DataFrame:
    """Merge finer-grained digests into one per series and clock period of ``tier``."""
    return _aggregate_by_period(
        digests,
        tier,
        n="sum(n)",
        minimum="min(minimum)",
        maximum="max(maximum)",
        digest=f"kll_merge_agg_double(digest, {DIGEST_K})",
    )


def estimate_digest_quartiles(digests: DataFrame) -> DataFrame:
    """Estimate a five-number summary from each digest."""
    with_quartiles = with_columns(
        digests,
        quartiles=f"kll_sketch_get_quantile_double(digest, {fractions_array(QUARTILES)})",
    )
    return with_columns(with_quartiles, **unpack_array("quartiles", QUARTILES)).select(
        "id", "type", "datetime", "n", "minimum", *QUARTILES, "maximum"
    )


def _approx_percentiles_sql(
    value_expr: str, fractions: Mapping[str, float], rank_error: float
) -> str:
    return f"percentile_approx({value_expr}, {fractions_array(fractions)}, {round(1 / rank_error)})"


def _aggregate_by_period(df: DataFrame, tier: Tier, /, **aggregates: str) -> DataFrame:
    bucketed = with_columns(
        df,
        datetime=f"{time_window('datetime', tier.width)}.start",
        type=type_literal(tier.code),
    )
    return aggregate(bucketed, ["id", "type", "datetime"], **aggregates)
