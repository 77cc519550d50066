"""Deduplicate the permanently retained daily summaries to one row per series and day.

Per-series work is then bounded by the number of calendar days, however often each day was stored.
"""

from pyspark.sql import DataFrame

from tierfold.frames import with_columns
from tierfold.operators.repeats import get_latest_records
from tierfold.operators.windows import filter_by_tier
from tierfold.policy import DAY
from tierfold.schemas import STATISTICS

DAILY_WINDOW_SPEC = "PARTITION BY id ORDER BY day"


def get_latest_daily_summaries(
    summaries: DataFrame, required: str = "average"
) -> DataFrame:
    """Return the latest daily summary per ``id`` and ``day``, omitting it if its ``required`` statistic is null."""
    daily_summaries = with_columns(filter_by_tier(summaries, DAY), day="date(datetime)")
    return get_latest_records(daily_summaries, ["id", "day"], STATISTICS).filter(
        f"{required} IS NOT NULL"
    )


def get_days_with_summaries(summaries: DataFrame) -> DataFrame:
    """Return the distinct ``id`` and ``day`` pairs that have a daily summary, even one with null statistics."""
    return (
        filter_by_tier(summaries, DAY)
        .selectExpr("id", "date(datetime) AS day")
        .distinct()
    )
