"""Sampling readings and resampling them to a fixed interval."""

from datetime import timedelta

from pyspark.sql import DataFrame

from tierfold.frames import aggregate, with_columns
from tierfold.functions.statistics import round_half_up
from tierfold.functions.time import (
    MICROSECOND,
    epoch_micros,
    from_epoch_micros,
    time_window,
)
from tierfold.operators.groups import profile_group_sizes, apply_partitioned_by_key
from tierfold.operators.windows import drop_null_keys
from tierfold.policy import FIVE_MINUTES, HOUR

# Chunk width for resampling, as a multiple of the maximum interpolation gap.
GAPS_PER_CHUNK = 20


def sample_hours(
    readings: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a uniform sample of up to ``sample_size`` readings per series and clock hour.

    Selects the readings with the lowest key hashes, so reruns and retries are deterministic and
    each task can apply the limit locally before the shuffle. ``pick`` numbers each hour's sampled
    rows by ``reference``, and ``population`` is the row count before sampling.
    """
    keys = ["id", "hour_start"]
    bucketed = with_columns(
        drop_null_keys(readings),
        hour_start=f"{time_window('datetime', HOUR.width)}.start",
    )
    hash_rank = f"row_number() OVER (PARTITION BY id, hour_start ORDER BY xxhash64(reference, {seed}), reference)"
    sampled = with_columns(bucketed, draw=hash_rank).filter(f"draw <= {sample_size}")
    with_population = sampled.join(
        aggregate(bucketed, keys, population="count(*)"), keys
    )
    numbered = with_columns(
        with_population,
        pick="row_number() OVER (PARTITION BY id, hour_start ORDER BY reference)",
    )
    return numbered.select(
        *keys, "pick", "population", "reference", "datetime", "temperature"
    )


def resample(
    readings: DataFrame,
    interval: timedelta = FIVE_MINUTES.slot,
    max_gap: timedelta = timedelta(seconds=30),
) -> DataFrame:
    """Resample each series' temperature at multiples of ``interval``.

    Readings with the same timestamp are averaged. A slot between two timestamps at most ``max_gap``
    apart is linearly interpolated and has ``observed`` set to false. Slots inside longer gaps are
    omitted, and no values are extrapolated.
    """
    step_us = interval // MICROSECOND
    gap_us = max_gap // MICROSECOND
    chunk_us = max(gap_us, step_us) * GAPS_PER_CHUNK
    valid_readings = drop_null_keys(readings).filter("temperature IS NOT NULL")
    points = valid_readings.selectExpr(
        "id", f"{epoch_micros('datetime')} AS at", "temperature"
    )

    # Replicate points near the end of a chunk into the next chunk, where they serve only as interpolation inputs.
    first_chunk = f"at - pmod(at, {chunk_us})"
    last_chunk = f"at + {gap_us} - pmod(at + {gap_us}, {chunk_us})"
    chunked = points.selectExpr(
        "*", f"explode(sequence({first_chunk}, {last_chunk}, {chunk_us}L)) AS chunk"
    )
    pairs = apply_partitioned_by_key(
        chunked, profile_group_sizes(chunked, ["id", "chunk"]), _pair_consecutive_points
    )

    range_start = f"IF(at - at_before <= {gap_us}, at_before + 1, at)"
    slots = (
        with_columns(
            pairs, first_slot=f"{range_start} + pmod(-{range_start}, {step_us})"
        )
        .filter("first_slot <= at")
        .selectExpr("*", f"explode(sequence(first_slot, at, {step_us}L)) AS slot")
    )
    interpolated = (
        "value_before + (value - value_before) * (slot - at_before) / (at - at_before)"
    )
    return with_columns(slots, observed="slot = at").selectExpr(
        "id",
        f"{from_epoch_micros('slot')} AS slot",
        f"{round_half_up(f'IF(observed, value, {interpolated})', 2)} AS temperature",
        "observed",
    )


def _pair_consecutive_points(chunked: DataFrame) -> DataFrame:
    """Pair each timestamp's mean ``value`` with the previous one in its chunk, then drop replicated points."""
    points = aggregate(chunked, ["id", "chunk", "at"], value="avg(temperature)")
    over_clause = "OVER (PARTITION BY id, chunk ORDER BY at)"
    return with_columns(
        points,
        at_before=f"lag(at) {over_clause}",
        value_before=f"lag(value) {over_clause}",
    ).filter("at >= chunk")
