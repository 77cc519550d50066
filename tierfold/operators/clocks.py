"""Estimate and correct clock offsets between the sensors and the server that receives their readings."""

from datetime import timedelta

from pyspark.sql import DataFrame

from tierfold.frames import aggregate, with_columns
from tierfold.functions.time import MICROSECOND, interval_literal, periods_between
from tierfold.operators.joins import skew_aware_join
from tierfold.operators.repeats import deduplicate_arrivals
from tierfold.operators.windows import drop_null_keys

MINUTE = timedelta(minutes=1)


def get_poll_completion_times(poll_log: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return each poll's completion time, if known: the running maximum of ``delivered_at`` in ``poll`` order."""
    entries = poll_log.select("poll", "delivered_at").unionByName(
        arrivals.select("poll"), allowMissingColumns=True
    )
    polls = aggregate(entries, ["poll"], delivered_at="max(delivered_at)")
    # This window has no partition key, but its input is a single row per poll.
    return with_columns(
        polls, delivered_at="max(delivered_at) OVER (ORDER BY poll)"
    ).filter("delivered_at IS NOT NULL")


def estimate_clock_offsets(
    arrivals: DataFrame, poll_log: DataFrame, step_minutes: int = 15
) -> DataFrame:
    """Estimate how far each series' clock is ahead of the server's, as ``offset_minutes``.

    The offset is the median across polls of the latest reading time minus the delivery time, so it is robust
    to a single bad timestamp or late batch. It is rounded to a multiple of ``step_minutes``, ties away from zero.
    """
    latest_per_poll = aggregate(
        drop_null_keys(deduplicate_arrivals(arrivals)),
        ["id", "poll"],
        newest="max(datetime)",
    )
    with_delivery_time = skew_aware_join(
        latest_per_poll, get_poll_completion_times(poll_log, arrivals), ["poll"]
    )
    offset_sql = periods_between("delivered_at", "newest", MICROSECOND)
    offsets = aggregate(
        with_delivery_time, ["id"], leads=f"sort_array(collect_list({offset_sql}))"
    )
    # Twice the median is an integer number of microseconds, so the rounding is exact.
    doubled_medians = with_columns(
        offsets, doubled="leads[(size(leads) - 1) DIV 2] + leads[size(leads) DIV 2]"
    )
    step_micros = step_minutes * MINUTE // MICROSECOND
    num_steps_sql = f"(doubled + IF(doubled < 0, -{step_micros}L, {step_micros}L)) DIV {2 * step_micros}L"
    return doubled_medians.selectExpr(
        "id", f"{step_minutes} * ({num_steps_sql}) AS offset_minutes"
    )


def add_server_time(readings: DataFrame, offsets: DataFrame) -> DataFrame:
    """Add ``offset_minutes`` and ``server_time`` to each reading. Both are null if its series' offset is unknown."""
    return skew_aware_join(readings, offsets, ["id"], "left").selectExpr(
        *readings.columns,
        "offset_minutes",
        f"datetime - {interval_literal(MINUTE)} * offset_minutes AS server_time",
    )
