"""Small input tables covering the edge cases that the schemas allow.

All data is synthetic, including the corrupted logger lines.
"""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql.types import DoubleType, LongType, StringType, TimestampNTZType

from tests.rows import (
    Arrival,
    Reading,
    Summary,
    make_arrivals,
    make_ramp_readings,
    make_reading,
    make_summary,
    write_parquet,
)
from tierfold import STANDARD_POLICY, schemas

# Central European clocks skip from 02:00 to 03:00 on this day (DST transition).
START = datetime(2024, 3, 31, 1, 0)
IDS = (
    "probe",
    "Probe",
    "probe ",
    " probe",
    "",
    "null",
    "o'brien",
    'a,"b"\\',
    "kühl",
    "KÜHL",
    "x/%=\U0001f321",
)
SHARED_ID = "shared"
EVENTS = schemas.build_schema(
    event_id=LongType(),
    ts=TimestampNTZType(),
    event_type=StringType(),
    value=DoubleType(),
)
SCHEMAS = {
    "readings": schemas.READINGS_SCHEMA,
    "summaries": schemas.SUMMARIES_SCHEMA,
    "arrivals": schemas.ARRIVALS_SCHEMA,
    "reading_lines": schemas.READING_LINES_SCHEMA,
    "lookups": schemas.LOOKUPS_SCHEMA,
    "poll_log": schemas.POLL_LOG_SCHEMA,
    "events": EVENTS,
}

EDGE_CASE_LINES = {
    None: "empty",
    "": "empty",
    " ": "field_count",
    "a;2024-01-01 00:00:00": "field_count",
    "a;2024-01-01 00:00:00;1;": "field_count",
    "a,2024-01-01 00:00:00,1": "field_count",
    ";;": "bad_id",
    ";2024-01-01 00:00:00;1": "bad_id",
    "id;datetime;temperature": "bad_datetime",
    "a;2023-02-29 00:00:00;1": "bad_datetime",
    "a;0000-01-01 00:00:00;1": "bad_datetime",
    "a;2024-01-01 24:00:00;1": "bad_datetime",
    "a;2024-01-01 23:59:60;1": "bad_datetime",
    "a;2024-01-01T00:00:00;1": "bad_datetime",
    "a;2024-01-01 00:00:00.;1": "bad_datetime",
    "a;2024-01-01 00:00:00.1234567;1": "bad_datetime",
    "a;2024-01-01 00:00:00 ;1": "bad_datetime",
    "a;2024-01-01 00:00:00;1,5": "bad_temperature",
    "a;2024-01-01 00:00:00;NaN": "bad_temperature",
    "a;2024-01-01 00:00:00;1e3": "bad_temperature",
    "a;2024-01-01 00:00:00;+1": "bad_temperature",
    "a;2024-01-01 00:00:00;1.": "bad_temperature",
    "a;2024-01-01 00:00:00;1234567890": "bad_temperature",
    "a;2024-01-01 00:00:00;\u0663": "bad_temperature",
    "a;2024-01-01 00:00:00;1 ": "bad_temperature",
    "a;2024-01-01 00:00:00;": "ok",
    " A ;2024-02-29 23:59:59.999999;-0.5": "ok",
    "a;0001-01-01 00:00:00;999999999.999999999": "ok",
    "a;1582-10-10 00:00:00.5;007": "ok",
    "b;9999-12-31 23:59:59;1": "ok",
}


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    """Write all input tables to ``output_dir``."""
    rng = random.Random(seed)
    readings = _generate_readings(rng)
    tables = {
        "readings": readings,
        "summaries": _generate_summaries(rng),
        "arrivals": _generate_arrivals(rng, readings),
        "reading_lines": _generate_lines(readings),
        "lookups": _generate_lookups(rng, readings),
        "events": _generate_events(rng),
        "poll_log": _generate_poll_log(),
    }
    for name, rows in tables.items():
        write_parquet(
            output_dir / f"{name}.parquet", rng.sample(rows, len(rows)), SCHEMAS[name]
        )


def _time_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def _generate_sensor_readings(
    rng: random.Random,
    series_id: str | None,
    start_offset: float,
    duration_seconds: int,
) -> list[Reading]:
    """Generate readings with random clock skew, gaps, duplicates, nulls, error codes and stuck values."""
    clock_skew = rng.choice((0, 0, 0.000001, 2.5))
    drop_rate = rng.choice((0, 0.03, 0.1))
    rows = []
    value = rng.uniform(-20, 40)
    stuck_steps = 0
    for second in range(0, duration_seconds, 5):
        stuck_steps = max(stuck_steps - 1, 0) or (
            rng.randint(50, 90) if rng.random() < 0.01 else 0
        )
        value = value if stuck_steps else round(value + rng.gauss(0, 0.1), 2)
        for _ in range(
            0 if rng.random() < drop_rate else rng.choices((1, 2), (30, 1))[0]
        ):
            temperature = rng.choices(
                (value, None, 199.9, round(value + 3, 2)), (300, 4, 1, 1)
            )[0]
            rows.append(
                make_reading(
                    series_id, _time_at(start_offset + second + clock_skew), temperature
                )
            )
    return rows


def _generate_readings(rng: random.Random) -> list[Reading]:
    rows = [
        row
        for series_id in (*IDS, None)
        for row in _generate_sensor_readings(
            rng, series_id, 3000, rng.randint(200, 1800)
        )
    ]
    rows += make_ramp_readings("long", range(12 * 60 * 8 + 7), _time_at(-7 * 3600))
    rows += make_ramp_readings(
        "dead", range(117), _time_at(-40 * 3600)
    ) + make_ramp_readings("dead thin", range(70), _time_at(-30 * 3600))
    rows += [make_reading("gap only", _time_at(-50 * 3600 + 297))]
    rows += [make_reading("midnight", _time_at(-3602)), make_reading("midnight", START)]
    boundary_seconds = (0, 295, 295.000001, 299.999999, 300, 595, 4195, 7795.000001)
    rows += [make_reading("edges", _time_at(second)) for second in boundary_seconds]
    rows += [
        make_reading("probe", _time_at(-36 * 86400)),
        make_reading("null", _time_at(5 * 3600)),
        make_reading("probe", None),
    ]
    rows += [
        row._replace(temperature=None)
        for row in make_ramp_readings("blank", range(125), START)
    ]
    rows += [
        make_reading("slow", _time_at(60 * step), 0.0 if step % 2 else -0.0)
        for step in range(9)
    ]
    rows += [
        make_reading(
            SHARED_ID, _time_at(rng.uniform(3000, 4500)), rng.lognormvariate(1, 1)
        )
        for _ in range(3000)
    ]
    rows += [
        make_reading(SHARED_ID, _time_at(3600), rng.choice((4.0, 4.5, None)))
        for _ in range(1500)
    ]
    rows += [make_reading(None, None, None)]
    keys = sorted(
        rng.choice((-(2**62), 0, 2**21, 2**43)) + n * rng.choice((1, 10**7))
        for n in range(len(rows))
    )
    return [
        row._replace(reference=key + n)
        for n, (key, row) in enumerate(zip(keys, rows, strict=True))
    ]


def _generate_summaries(rng: random.Random) -> list[Summary]:
    rows = []
    for series_id in (*IDS, SHARED_ID, "long", "summaries only"):
        baseline, drop_rate = rng.choice((-18, 4, 21, 60, 95)), rng.choice(
            (0.0, 0.04, 0.25)
        )
        for tier, num_windows in zip(
            STANDARD_POLICY,
            (rng.randint(20, 50), rng.randint(30, 75), 100),
            strict=True,
        ):
            end = datetime(2024, 3, 31) + tier.width * rng.randint(
                0, 1 if tier.code == 3 else 12
            )
            for lag in (lag for lag in range(num_windows) if rng.random() >= drop_rate):
                average = round(
                    baseline + 5 * (lag > 40) + math.sin(lag / 4) + rng.gauss(0, 0.3), 1
                )
                row = make_summary(
                    series_id,
                    end - lag * tier.width,
                    tier.code,
                    average + 25 * (rng.random() < 0.01),
                )
                rows += [
                    _maybe_mutate_summary(rng, row)
                    for _ in range(rng.choices((1, 3), (25, 1))[0])
                ]
    rows += [
        make_summary(SHARED_ID, datetime(2024, 3, 31), 3, float(n % 9))
        for n in range(400)
    ]
    rows += [
        make_summary(f"fleet {n}", datetime(2024, 2, 29), 3, round(rng.gauss(20, 9), 1))
        for n in range(150)
    ]
    return [row._replace(reference=key) for key, row in enumerate(rows)]


def _maybe_mutate_summary(rng: random.Random, row: Summary) -> Summary:
    mutations = (
        dict.fromkeys(schemas.STATISTICS),
        {"variance": None},
        {"variance": -1.0},
        {"minimum": None},
        {"maximum": None},
        {"minimum": row.maximum, "maximum": row.minimum},
        {
            "datetime": row.datetime
            + timedelta(seconds=rng.choice((0.5, 200, 3500, 80000)))
        },
    )
    return row._replace(**rng.choice(mutations)) if rng.random() < 0.08 else row


def _generate_arrivals(rng: random.Random, readings: list[Reading]) -> list[Arrival]:
    rows = []
    for step, poll in enumerate((-1, 2, 10)):
        active_ids = [
            series_id
            for series_id in (*IDS, SHARED_ID, SHARED_ID, SHARED_ID, None, "feed only")
            if rng.random() < 0.9
        ]
        new_readings = [
            row
            for series_id in active_ids
            for row in _generate_sensor_readings(rng, series_id, 4700 + 330 * step, 330)
        ]
        new_readings += _generate_sensor_readings(
            rng, rng.choice(IDS), 4800 - 300 * rng.choice((1, 20, 500)), 300
        )
        new_readings += [
            make_reading(
                rng.choice((*IDS, SHARED_ID)),
                _time_at(rng.randint(-90000, 5200)),
                n / 2,
            )
            for n in range(60)
        ]
        new_readings += [
            make_reading("probe", None),
            make_reading("gap only", _time_at(298)),
        ][: 2 - step]
        redelivered = [
            Reading(*row[:4]) for row in rng.sample(rows, min(len(rows), 80))
        ]
        updated = [row._replace(temperature=-1.0) for row in redelivered[:10]]
        batch = {
            row.reference: row
            for row in [
                *new_readings,
                *rng.sample(readings, 20),
                *redelivered,
                *updated,
            ]
        }
        rows += make_arrivals(
            [*batch.values(), *rng.sample(list(batch.values()), 30)], poll
        )
    return rows


def _generate_lines(readings: list[Reading]) -> list[tuple]:
    selected = [row for row in readings if row.id in IDS]
    lines = [
        f"{row.id};{row.datetime};{'' if row.temperature is None else row.temperature}"
        for row in selected
    ]
    return [
        (index, f"dump {index % 7}.txt", line)
        for index, line in enumerate([*EDGE_CASE_LINES, *lines, *lines[:40]])
    ]


def _generate_lookups(rng: random.Random, readings: list[Reading]) -> list[tuple]:
    requests = [
        ("probe", 0, datetime.min, datetime.max),
        (SHARED_ID, 3, datetime(1960, 1, 1), datetime(2100, 1, 1)),
    ]
    requests += [
        ("probe", 0, None, START),
        ("probe", 1, START, None),
        ("PROBE", 0, datetime.min, datetime.max),
    ]
    for row in rng.sample([row for row in readings if row.datetime], 150):
        before, after = (
            timedelta(seconds=rng.choice((0, 0, 0.000001, 7, -9, 290, 4000, 9**6)))
            for _ in range(2)
        )
        requests.append(
            (
                row.id,
                rng.choice((0, 1, 1, 2, 2, 3, 3, None)),
                row.datetime - before,
                row.datetime + after,
            )
        )
    return [
        (index, *request) for index, request in enumerate([*requests, *requests[:8]])
    ]


def _generate_poll_log() -> list[tuple]:
    """Generate a poll log where the first poll has only a failed attempt and the last has no entry."""
    entries = [
        (-1, None),
        (2, _time_at(5400)),
        (2, _time_at(5460.5)),
        (2, None),
        (4, _time_at(9000)),
        (7, _time_at(6000)),
    ]
    return [
        (index, poll, "gateway", timestamp)
        for index, (poll, timestamp) in enumerate(entries)
    ]


def _generate_events(rng: random.Random) -> list[tuple]:
    values = (None, math.nan, math.inf, -math.inf, 0.25, 1.5, 2.05, 123456789.25)
    seconds = (-3605, -3604, 0, 5400, 82795, 82796, 90000, 200000)
    event_types = ("view", "View", None)
    return [
        (
            n % 50,
            _time_at(rng.choice(seconds)),
            rng.choice(event_types),
            rng.choice(values),
        )
        for n in range(200)
    ]
