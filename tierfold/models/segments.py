"""Change point detection by binary segmentation of each series' daily averages."""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pandas_udf

from tierfold.frames import aggregate
from tierfold.functions.statistics import round_half_up
from tierfold.operators.days import get_latest_daily_summaries

# Floating-point tolerance for comparing gains and shifts.
TOLERANCE = 1e-6


def detect_level_segments(
    summaries: DataFrame, min_days: int = 7, min_shift: float = 2.0
) -> DataFrame:
    """Segment each series' daily averages at level shifts, such as after a sensor is moved or recalibrated.

    Each segment is split recursively at the point that minimises squared error, provided both sides have
    at least ``min_days`` days and their means differ by at least ``min_shift``. Each series is passed to
    the UDF as a single array with at most one value per calendar day.
    """
    series_df = aggregate(
        get_latest_daily_summaries(summaries),
        ["id"],
        record="sort_array(collect_list(struct(day, average)))",
    )
    bounds_df = series_df.withColumn(
        "bounds", _make_segment_bounds_udf(min_days, min_shift)("record.average")
    )
    segment_sql = "slice(record, bounds[i - 1] + 1, bounds[i] - bounds[i - 1])"
    segments_df = bounds_df.selectExpr(
        "id",
        f"explode(transform(sequence(1, size(bounds) - 1), i -> {segment_sql})) AS segment",
    )
    mean_sql = "aggregate(segment.average, 0D, (total, x) -> total + x) / size(segment)"
    return segments_df.selectExpr(
        "id",
        "array_min(segment.day) AS first_day",
        "array_max(segment.day) AS last_day",
        "bigint(size(segment)) AS days",
        f"{round_half_up(mean_sql, 2)} AS level",
    )


def _make_segment_bounds_udf(
    min_days: int, min_shift: float
) -> Callable[[str], Column]:
    """Build a pandas UDF that maps an array of values to its segment boundary offsets, in ascending order.

    The helpers are nested so that executors need only NumPy, not this package.
    """

    def find_change_points(values: np.ndarray) -> list[int]:
        left_sizes = np.arange(min_days, len(values) - min_days + 1)
        if not len(left_sizes):
            return []
        cusum = np.cumsum(values - values.mean())[left_sizes - 1]
        shift = cusum * len(values) / (left_sizes * (len(values) - left_sizes))
        gain = cusum * shift
        best_index = np.argmax(gain >= gain.max() - TOLERANCE)
        if abs(shift[best_index]) <= min_shift - TOLERANCE:
            return []
        split = int(left_sizes[best_index])
        return [
            *find_change_points(values[:split]),
            split,
            *(split + offset for offset in find_change_points(values[split:])),
        ]

    @pandas_udf("array<int>")
    def find_segment_bounds(batch: pd.Series) -> pd.Series:
        return batch.map(lambda values: [0, *find_change_points(values), len(values)])

    return find_segment_bounds
