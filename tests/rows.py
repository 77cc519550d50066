"""Helpers for building test rows and small tables."""

from collections import namedtuple
from collections.abc import Iterable
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierfold import Tier, schemas

Reading = namedtuple("Reading", schemas.READINGS_SCHEMA.names)
Arrival = namedtuple("Arrival", schemas.ARRIVALS_SCHEMA.names)
Summary = namedtuple("Summary", schemas.SUMMARIES_SCHEMA.names)

MIDNIGHT = datetime(2024, 1, 1)

_key_counter = count(1)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` seconds after ``MIDNIGHT``."""
    return MIDNIGHT + timedelta(seconds=seconds)


def make_reading(
    series_id: str | None, timestamp: datetime | None, temperature: float | None = 20.0
) -> Reading:
    """Create a reading with a unique key."""
    return Reading(next(_key_counter), series_id, timestamp, temperature)


def make_ramp_readings(
    series_id: str | None, slots: Iterable[int] = range(60), start: datetime = MIDNIGHT
) -> list[Reading]:
    """Create one reading per 5-second slot, ramping up from 20 degrees in each 5-minute window."""
    return [
        make_reading(
            series_id, start + timedelta(seconds=5 * slot), 20 + slot % 60 / 10
        )
        for slot in slots
    ]


def make_summary(
    series_id: str,
    timestamp: datetime,
    tier_code: int,
    average: float | None = 20.0,
    **overrides: float | None
) -> Summary:
    """Create a summary with default statistics based on ``average``, then apply ``overrides``."""
    default_stats = [None] * 7
    if average is not None:
        default_stats = [
            average,
            0.5,
            *(round(average + offset, 1) for offset in (-3, -1, 0, 1, 3)),
        ]
    return Summary(
        next(_key_counter), timestamp, series_id, *default_stats, tier_code
    )._replace(**overrides)


def children(
    series_id: str, tier: Tier, slots: Iterable[int], start: datetime = MIDNIGHT
) -> list[Summary]:
    """Create ``tier`` summaries for the given slots, with the average rising by 0.1 degrees per slot."""
    return [
        make_summary(
            series_id,
            start + n * tier.width,
            tier.code,
            20 + n / 10,
            variance=n / 10,
            minimum=10.0 + n,
            maximum=30.0 + n,
        )
        for n in slots
    ]


def make_daily_summaries(
    series_id: str, averages: Iterable[float | None], start: datetime = MIDNIGHT
) -> list[Summary]:
    """Create daily summaries for consecutive days, skipping days whose average is None."""
    return [
        make_summary(series_id, start + timedelta(days=day), 3, float(average))
        for day, average in enumerate(averages)
        if average is not None
    ]


def make_arrivals(readings: Iterable[Reading], poll: int) -> list[Arrival]:
    """Convert ``readings`` to arrival rows for the given poll."""
    return [Arrival(*row, poll) for row in readings]


def frame(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: StructType = schemas.READINGS_SCHEMA,
) -> DataFrame:
    """Create a DataFrame from ``rows``."""
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_parquet(path: Path, rows: Iterable[tuple], schema: StructType) -> str:
    """Write ``rows`` as one Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)
    return str(path)


def _to_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )
