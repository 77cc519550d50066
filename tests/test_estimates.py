"""Tests that sketches and samples match exact results within their documented error bounds."""

import math
import random

import pytest

from tests import brute_force
from tests.brute_force import floor_time, group_by_key, filter_valid_rows
from tests.comparing import assert_same_rows, read_table_rows
from tests.rows import Arrival, Reading, at, frame, make_reading
from tierfold import DAY, FIVE_MINUTES, HOUR
from tierfold.operators import sketches
from tierfold.operators.sampling import sample_hours
from tierfold.queries import estimates
from tierfold.schemas import QUARTILES


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def readings(folder):
    return read_table_rows(folder, "readings", Reading)


def sorted_temperatures(rows):
    return sorted(row.temperature for row in rows if row.temperature is not None)


def assert_ranks_within(row, quantiles, values, rank_error):
    actual = [row[name] for name in quantiles]
    if not values:
        assert set(actual) == {None}
        return
    assert actual == sorted(actual)
    max_rank = len(values) - 1
    for estimate, quantile in zip(actual, quantiles.values(), strict=True):
        low = max(math.floor((quantile - rank_error) * max_rank), 0)
        high = min(math.ceil((quantile + rank_error) * max_rank), max_rank)
        assert values[low] <= estimate <= values[high]


def group_by_hour_and_day(rows, key):
    return {
        (tier.code, *group_key): members
        for tier in (HOUR, DAY)
        for group_key, members in group_by_key(
            rows,
            lambda row, tier=tier: (floor_time(row.datetime, tier.width), *key(row)),
        ).items()
    }


def test_approximate_rollup_differs_only_in_quartiles(spark, folder, readings):
    closed_windows, _ = brute_force.close(readings, FIVE_MINUTES)
    result = estimates.rollup_5min_approx(spark, folder).collect()
    exact_columns = (
        "id",
        "datetime",
        "type",
        "average",
        "variance",
        "minimum",
        "maximum",
    )
    assert_same_rows(
        [[row[name] for name in exact_columns] for row in result],
        [
            [getattr(row, name) for name in exact_columns]
            for row in brute_force.summarise(closed_windows)
        ],
    )
    readings_by_window = {
        (window.id, window.start): window.members for window in closed_windows
    }
    for row in result:
        assert_ranks_within(
            row,
            QUARTILES,
            sorted_temperatures(readings_by_window[row.id, row.datetime]),
            0.02,
        )


def test_merged_digests_approximate_raw_quartiles(spark, folder, readings):
    periods = group_by_hour_and_day(
        [row for row in filter_valid_rows(readings) if row.temperature is not None],
        lambda row: [row.id],
    )
    for row in estimates.mergeable_quartile_tiers(spark, folder).collect():
        values = sorted_temperatures(periods.pop((row.type, row.datetime, row.id)))
        assert (row.n, row.minimum, row.maximum) == (len(values), values[0], values[-1])
        assert_ranks_within(row, QUARTILES, values, 0.02)
    assert not periods


def test_digest_size_is_bounded(spark):
    readings = spark.range(500_000).selectExpr(
        "sin(id) AS temperature",
        "'hot' AS id",
        "TIMESTAMP_NTZ '2024-01-01' AS datetime",
    )
    (row,) = sketches.build_digests(readings).collect()
    assert row.n == 500_000 and len(row.digest) < 12_000


def test_fleet_percentiles(spark, folder, readings):
    valid_readings = [
        row for row in readings if row.datetime and row.temperature is not None
    ]
    readings_by_hour = group_by_key(
        valid_readings, lambda row: floor_time(row.datetime, HOUR.width)
    )
    for row in estimates.approx_fleet_percentiles(spark, folder).collect():
        values = sorted_temperatures(readings_by_hour.pop(row.hour_start))
        assert row.n == len(values)
        assert_ranks_within(row, sketches.FLEET_PERCENTILES, values, 0.005)
    assert not readings_by_hour


def test_distinct_counts(spark, folder, readings):
    periods = group_by_hour_and_day(
        filter_valid_rows(readings + read_table_rows(folder, "arrivals", Arrival)),
        lambda row: [],
    )
    for row in estimates.approx_active_series(spark, folder).collect():
        members = periods.pop((row.type, row.period_start))
        assert row.n == len(members)
        assert row.series == pytest.approx(
            len({member.id for member in members}), rel=0.05
        )
        assert row.measurements == pytest.approx(
            len({(member.id, member.datetime) for member in members}), rel=0.05
        )
    assert not periods


def test_sample_is_drawn_from_rows_deleted_by_compaction(spark, folder, readings):
    closed_windows, _ = brute_force.close(readings, FIVE_MINUTES)
    deleted = [row for window in closed_windows for row in window.deleted]
    populations = group_by_key(
        deleted, lambda row: (row.id, floor_time(row.datetime, HOUR.width))
    )
    sample = estimates.sample_before_purge(spark, folder).orderBy("reference").collect()
    samples_by_stratum = group_by_key(sample, lambda row: (row.id, row.hour_start))

    assert samples_by_stratum.keys() == populations.keys()
    for key, rows in samples_by_stratum.items():
        assert [row.pick for row in rows] == list(
            range(1, min(20, len(populations[key])) + 1)
        )
        assert {row.population for row in rows} == {len(populations[key])}
        assert {
            (row.reference, row.id, row.datetime, row.temperature) for row in rows
        } <= set(populations[key])


def test_sample_is_uniform_and_deterministic(spark):
    rows = [
        make_reading(str(series_id), at(second))
        for series_id in range(200)
        for second in range(0, 3600, 20)
    ]
    sample = sample_hours(frame(spark, rows)).collect()
    quarter_hours = group_by_key(sample, lambda row: row.datetime.minute // 15)
    assert [
        len(bucket) / len(sample) for bucket in quarter_hours.values()
    ] == pytest.approx([0.25] * 4, abs=0.03)
    assert_same_rows(
        sample_hours(
            frame(spark, random.Random(0).sample(rows, len(rows))).repartition(5)
        ),
        sample,
    )
