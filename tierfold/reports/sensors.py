"""Sensor health reports on raw readings: data quality, cadence, timestamp outliers and stuck values."""

from datetime import timedelta

from pyspark.sql import DataFrame

from tierfold.frames import aggregate, with_columns
from tierfold.functions.statistics import fractions_array, unpack_array
from tierfold.functions.time import (
    MICROSECOND,
    epoch_micros,
    interval_literal,
    time_window,
    periods_between,
    seconds_between,
)
from tierfold.operators.joins import skew_aware_join
from tierfold.operators.sequences import (
    CHUNK_WINDOW_SPEC,
    sessionize,
    pair_consecutive_times,
    add_preceding_max,
)
from tierfold.operators.windows import drop_null_keys
from tierfold.policy import FIVE_MINUTES, Tier
from tierfold.schemas import READING_COLUMNS
from tierfold.workspace import materialise

CADENCE_PERCENTILES = {"median_interval": 0.5, "p95_interval": 0.95}


def profile_data_quality(readings: DataFrame, tier: Tier = FIVE_MINUTES) -> DataFrame:
    """Count nulls, duplicates, conflicting values, misaligned timestamps and out-of-order arrivals per series.

    Readings with a null id are profiled together as a separate series.
    """
    chunk_window = f"OVER ({CHUNK_WINDOW_SPEC} ORDER BY datetime)"
    # Only timestamps that are duplicated, or may be in another chunk, need their own group. The rest share one per series.
    may_be_duplicate = f"NOT is_whole OR datetime IN (lag(datetime) {chunk_window}, lead(datetime) {chunk_window})"
    annotated = with_columns(
        add_preceding_max(readings.select(*READING_COLUMNS), "reference", "datetime"),
        instant=f"IF({may_be_duplicate}, datetime, NULL)",
        into_period=f"pmod({epoch_micros('datetime')}, {tier.width // MICROSECOND})",
    )
    count_exprs = {
        "n": "count(*)",
        "null_datetimes": "count(*) - count(datetime)",
        "null_temperatures": "count(*) - count(temperature)",
        "repeated_rows": "IF(instant IS NULL, 0L, count(*) - 1)",
        "conflicting_times": "IF(instant IS NOT NULL AND min(temperature) < max(temperature), 1L, 0L)",
        "off_slot": f"count_if(into_period % {tier.slot // MICROSECOND} > 0)",
        "gap_rows": f"count_if(into_period > {tier.span // MICROSECOND})",
        "out_of_order": "count_if(datetime < earlier_maximum)",
    }
    partial_counts = aggregate(annotated, ["id", "instant"], **count_exprs)
    return aggregate(
        partial_counts, ["id"], **{name: f"sum({name})" for name in count_exprs}
    )


def compute_cadence(readings: DataFrame, tier: Tier = FIVE_MINUTES) -> DataFrame:
    """Profile each series' reporting interval in seconds, and flag series too slow to meet the completeness threshold.

    The percentiles are exact. The aggregation state holds one counter per distinct interval. A series'
    intervals sum to its time span, so there are at most ``sqrt(2 * span)`` distinct intervals.
    """
    intervals = with_columns(
        pair_consecutive_times(readings),
        seconds=seconds_between("previous", "datetime"),
    )
    interval_stats = aggregate(
        aggregate(intervals, ["id", "seconds"], times="count(*)"),
        ["id"],
        intervals="sum(times)",
        shortest="min(seconds)",
        percentiles=f"percentile(seconds, {fractions_array(CADENCE_PERCENTILES)}, times)",
        longest="max(seconds)",
        on_cadence_share=f"sum(IF(seconds = {tier.slot.total_seconds()}D, times, 0L)) / sum(times)",
    )
    return with_columns(
        interval_stats, **unpack_array("percentiles", CADENCE_PERCENTILES)
    ).selectExpr(
        "id",
        "intervals",
        "shortest",
        *CADENCE_PERCENTILES,
        "longest",
        "on_cadence_share",
        f"median_interval > {tier.width.total_seconds() / tier.gate}D AS too_slow",
    )


def find_isolated_readings(
    readings: DataFrame, tier: Tier = FIVE_MINUTES, gap: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Find sessions below the completeness threshold that are more than ``gap`` from the rest of their series.

    A session after the main one closes the series' windows prematurely; one before it adds empty windows.
    The main session is the series' largest, with ties broken in favour of the latest.
    """
    sessions = sessionize(readings, gap).toDF("id", "first_time", "last_time", "n")
    sessions = with_columns(
        sessions, main="max(struct(n, first_time, last_time)) OVER (PARTITION BY id)"
    )
    is_before = "first_time < main.first_time"
    distance_expr = periods_between(
        "least(last_time, main.last_time)",
        "greatest(first_time, main.first_time)",
        tier.width,
    )
    return sessions.filter(
        f"n < {tier.gate} AND first_time <> main.first_time"
    ).selectExpr(
        "* EXCEPT (main)",
        f"IF({is_before}, 'before', 'after') AS side",
        f"{distance_expr} AS windows_away",
    )


def find_stuck_runs(
    readings: DataFrame,
    min_duration: timedelta = FIVE_MINUTES.span,
    max_gap: timedelta = timedelta(minutes=1),
) -> DataFrame:
    """Find constant-value runs lasting at least ``min_duration``, with readings at most ``max_gap`` apart.

    Runs follow timestamp, then ``reference`` order, but the readings are never sorted. A qualifying run
    must cover at least one full time bucket, so consecutive constant-value buckets are merged first.
    Only the mixed-value bucket at each end is then rescanned to find the run's exact boundaries.
    """
    bucket_width = min(max_gap, min_duration / 2)
    valid_readings = drop_null_keys(readings).filter("temperature IS NOT NULL")
    bucketed = with_columns(
        valid_readings, bucket=f"{time_window('datetime', bucket_width)}.start"
    )
    bucket_runs = materialise(
        _find_constant_bucket_runs(bucketed, max_gap).filter(
            f"reach >= {interval_literal(min_duration)}"
        )
    )
    segments = bucket_runs.select(
        "id", "run", "value", "run_start", "run_end", "n"
    ).unionByName(_find_run_boundary_readings(bucketed, bucket_runs))
    runs = aggregate(
        segments,
        ["id", "run"],
        run_start="min(run_start)",
        run_end="max(run_end)",
        temperature="min(value)",
        n="sum(n)",
    )
    return runs.filter(f"run_end - run_start >= {interval_literal(min_duration)}").drop(
        "run"
    )


def _find_constant_bucket_runs(bucketed: DataFrame, max_gap: timedelta) -> DataFrame:
    """Return runs of constant-value buckets, with each run's adjacent buckets and maximum possible duration."""
    buckets = aggregate(
        bucketed,
        ["id", "bucket"],
        value="IF(min(temperature) = max(temperature), min(temperature), NULL)",
        first="min(datetime)",
        last="max(datetime)",
        n="count(*)",
    )
    series_window = "OVER (PARTITION BY id ORDER BY bucket)"
    neighbour_struct = "struct(bucket, value, first, last)"
    constant_buckets = with_columns(
        with_columns(
            buckets,
            before=f"lag({neighbour_struct}) {series_window}",
            after=f"lead({neighbour_struct}) {series_window}",
        ),
        before=f"IF(first - before.last <= {interval_literal(max_gap)}, before, NULL)",
        after=f"IF(after.first - last <= {interval_literal(max_gap)}, after, NULL)",
    ).filter("value IS NOT NULL")
    return aggregate(
        with_columns(
            constant_buckets,
            run=f"count_if(before.value IS DISTINCT FROM value) {series_window}",
        ),
        ["id", "run"],
        value="min(value)",
        run_start="min(first)",
        run_end="max(last)",
        n="sum(n)",
        bucket_before="min_by(before.bucket, bucket)",
        bucket_after="max_by(after.bucket, bucket)",
        reach="max(coalesce(after.last, last)) - min(coalesce(before.first, first))",
    )


def _find_run_boundary_readings(
    bucketed: DataFrame, bucket_runs: DataFrame
) -> DataFrame:
    """Return the readings in adjacent buckets that extend each run, stopping at the nearest different value."""
    unpivot_expr = (
        "stack(2, true, bucket_before, false, bucket_after) AS (is_before, bucket)"
    )
    adjacent_buckets = bucket_runs.selectExpr(
        "id", "run", "value", unpivot_expr
    ).filter("bucket IS NOT NULL")
    adjacent_readings = materialise(
        skew_aware_join(bucketed, adjacent_buckets, ["id", "bucket"])
    )

    boundary_keys = ["id", "run", "is_before"]
    position = "struct(datetime AS stop_time, reference AS stop_key)"
    boundaries = aggregate(
        adjacent_readings.filter("temperature <> value"),
        boundary_keys,
        stop=f"IF(is_before, max({position}), min({position}))",
    ).select(*boundary_keys, "stop.*")
    boundary_position = "struct(stop_time, stop_key)"
    run_readings = skew_aware_join(adjacent_readings, boundaries, boundary_keys).filter(
        f"IF(is_before, {position} > {boundary_position}, {position} < {boundary_position})"
    )
    return run_readings.selectExpr(
        "id", "run", "value", "datetime AS run_start", "datetime AS run_end", "1L AS n"
    )
