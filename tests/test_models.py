"""Test the models against reference computations, synthetic patterns and held-out days."""

import math
import random
import statistics
from datetime import timedelta

import numpy as np
import pytest

from tests.brute_force import floor_time, group_by_key, half_up, filter_valid_rows
from tests.comparing import assert_same_rows, read_table_rows
from tests.rows import (
    MIDNIGHT,
    Reading,
    Summary,
    at,
    make_daily_summaries,
    frame,
    make_ramp_readings,
    make_reading,
    make_summary,
)
from tierfold import DAY, HOUR, Tables
from tierfold.models.faults import score_faults
from tierfold.models.forecasts import forecast_averages, predict_missing_days
from tierfold.models.regimes import cluster_regimes
from tierfold.models.segments import detect_level_segments
from tierfold.queries import models
from tierfold.schemas import SUMMARIES_SCHEMA


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def summaries(folder):
    return read_table_rows(folder, "summaries", Summary)


def averages_by_series(summaries, tier=DAY):
    """Return sorted (period, average) pairs per series, using the last written row for each period."""
    tier_rows = [row for row in sorted(summaries) if row.type == tier.code]
    latest = {
        (row.id, floor_time(row.datetime, tier.width)): row.average for row in tier_rows
    }
    non_null = sorted(
        (*key, average) for key, average in latest.items() if average is not None
    )
    return {
        series: [row[1:] for row in rows]
        for series, rows in group_by_key(non_null, lambda row: row[0]).items()
    }


def mean_squared_error(pairs):
    return statistics.fmean((predicted - actual) ** 2 for predicted, actual in pairs)


def expected_segments(history):
    values = np.array([average for _, average in history])
    splits = range(7, len(values) - 6)
    errors = {
        split: sum(
            segment.var() * len(segment) for segment in np.split(values, [split])
        )
        for split in splits
    }
    best_split = next(
        (
            split
            for split, error in errors.items()
            if error <= min(errors.values()) + 1e-6
        ),
        None,
    )
    if (
        best_split
        and abs(values[:best_split].mean() - values[best_split:].mean()) > 1.999999
    ):
        return expected_segments(history[:best_split]) + expected_segments(
            history[best_split:]
        )
    return [
        (
            history[0][0].date(),
            history[-1][0].date(),
            len(history),
            half_up(values.mean(), "0.01"),
        )
    ]


def assert_valid_clustering(members):
    clusters = group_by_key(
        members, lambda row: (row.cluster, (row.centre_level, row.centre_spread))
    )
    cluster_ids, centroids = zip(*sorted(clusters), strict=True)
    assert cluster_ids == tuple(
        range(min(5, len({(row.level, row.spread) for row in members})))
    )
    assert list(centroids) == sorted(centroids)
    for (_, centroid), rows in clusters.items():
        points = [(row.level, row.spread) for row in rows]
        assert math.dist(centroid, np.mean(points, axis=0)) <= 0.01
        assert all(
            math.dist(point, centroid) <= math.dist(point, other) + 1e-9
            for point in points
            for other in centroids
        )


def test_level_segments_match_reference(spark, folder, summaries):
    expected = [
        (series, *segment)
        for series, history in averages_by_series(summaries).items()
        for segment in expected_segments(history)
    ]
    assert len(expected) > len(averages_by_series(summaries))
    assert_same_rows(models.level_shift_segments(spark, folder), expected)


def test_change_point_requires_two_degree_shift_and_seven_days_per_side(spark):
    rows = make_daily_summaries(
        "just enough", [0.1] * 7 + [None] * 3 + [2.1] * 7
    ) + make_daily_summaries("too small", [0] * 9 + [1.9] * 9)
    rows += make_daily_summaries("too short", [0] * 6 + [9] * 7) + make_daily_summaries(
        "tie", [0] * 7 + [3] + [6] * 7
    )
    assert_same_rows(
        detect_level_segments(frame(spark, rows, SUMMARIES_SCHEMA)).select(
            "id", "days", "level"
        ),
        [
            ("just enough", 7, 0.1),
            ("just enough", 7, 2.1),
            ("too small", 18, 0.95),
            ("too short", 13, 4.85),
        ]
        + [("tie", 7, 0.0), ("tie", 8, 5.63)],
    )


def test_diurnal_model_matches_least_squares_fit(spark, folder, summaries):
    fits = {row.id: row for row in models.diurnal_model(spark, folder).collect()}
    assert fits
    for series, history in averages_by_series(summaries, HOUR).items():
        if len({time.hour for time, _ in history}) >= 12:
            angles, values = np.array(
                [(2 * math.pi * time.hour / 24, average) for time, average in history]
            ).T
            design_matrix = np.column_stack(
                [np.ones(len(history)), np.cos(angles), np.sin(angles)]
            )
            weights = np.linalg.lstsq(design_matrix, values)[0]
            rmse = math.sqrt(np.mean((design_matrix @ weights - values) ** 2))
            expected = (len(history), *weights, math.hypot(*weights[1:]), rmse)
            assert fits.pop(series)[1:] == pytest.approx(expected, abs=1e-5)
    assert not fits


def test_forecasts_cover_last_four_weeks(spark, folder, summaries):
    history_by_series = averages_by_series(summaries)
    test_start = max(
        history[-1][0] for history in history_by_series.values()
    ) - timedelta(days=27)
    expected = [
        (series, day.date(), average, history[i - 1][1])
        for series, history in history_by_series.items()
        if sum(day < test_start for day, _ in history) >= 14
        for i, (day, average) in enumerate(history)
        if day >= test_start
    ]
    result = models.daily_forecast(spark, folder).collect()
    assert_same_rows([row[:4] for row in result], expected)
    model_mse = mean_squared_error((row.predicted, row.actual) for row in result)
    baseline_mse = mean_squared_error((row.previous, row.actual) for row in result)
    assert model_mse < 0.9 * baseline_mse


def test_forecast_does_not_leak_same_day_or_future_data(spark, store):
    rng = random.Random(5)
    rows = [
        row
        for series in "abc"
        for row in make_daily_summaries(
            series, [round(rng.gauss(20, 2), 1) for _ in range(60)]
        )
    ]
    cutoff = MIDNIGHT + timedelta(days=45)
    altered = [
        row._replace(average=-50.0) if row.datetime >= cutoff else row for row in rows
    ]
    before, after = (
        forecast_averages(frame(spark, table, SUMMARIES_SCHEMA))
        for table in (rows, altered)
    )
    unaffected_filter = f"day <= '{cutoff.date()}'"
    assert_same_rows(
        *(
            run.predictions.filter(unaffected_filter).drop("actual")
            for run in (before, after)
        )
    )

    before.save(store)
    assert store.read("model").first().asDict() == before.weights
    errors = store.read("test_errors").first()
    assert errors.examples == 3 * 28 and errors.model_mse < errors.previous_mse


def test_missing_day_risk_covers_last_four_weeks(spark, folder, summaries):
    present = {(row.id, row.datetime.date()) for row in summaries if row.type == 3}
    test_start = max(day for _, day in present) - timedelta(days=27)
    expected = [
        (series, day, (series, day) not in present)
        for series, days in group_by_key(present, lambda pair: pair[0]).items()
        for day in (test_start + timedelta(days=n) for n in range(28))
        if min(days) < (series, day) <= max(days)
    ]
    result = models.missing_day_risk(spark, folder).collect()
    assert_same_rows([row[:3] for row in result], expected)
    assert all(0 <= row.risk <= 1 for row in result)


def test_risk_model_learns_outage_persistence(spark):
    rng = random.Random(8)

    def simulate_outages():
        is_down = False
        for _ in range(100):
            is_down = rng.random() < (0.7 if is_down else 0.04)
            yield None if is_down else 20

    rows = [
        row
        for series in range(80)
        for row in make_daily_summaries(str(series), simulate_outages())
    ]
    backtest = predict_missing_days(frame(spark, rows, SUMMARIES_SCHEMA))
    errors = backtest.errors.first()
    assert backtest.weights["after_missing"] == pytest.approx(0.7, abs=0.07)
    expected_mse = mean_squared_error(
        (row.risk, row.missing) for row in backtest.predictions.collect()
    )
    assert errors.model_mse == pytest.approx(expected_mse)
    assert errors.model_mse < 0.8 * errors.constant_mse


def test_clusters_are_stable_and_independent_of_partitioning(spark, folder, summaries):
    averages = {
        series: [average for _, average in history]
        for series, history in averages_by_series(summaries).items()
    }
    points = [
        (
            series,
            half_up(statistics.mean(values), "0.01"),
            half_up(statistics.pstdev(values), "0.01"),
        )
        for series, values in averages.items()
        if len(values) >= 14
    ]
    members = models.series_clusters(spark, folder).collect()
    assert_same_rows([row[:3] for row in members], points)
    assert_valid_clustering(members)
    assert_same_rows(
        cluster_regimes(Tables(spark, folder).summaries.repartition(7)).members, members
    )


@pytest.mark.parametrize(
    "levels", [[4], [4, 4, 9, 9, 30], [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.5, 9000]]
)
def test_degenerate_inputs_produce_no_empty_clusters(spark, levels):
    rows = [
        row
        for i, level in enumerate(levels)
        for row in make_daily_summaries(str(i), [level] * 14)
    ]
    assert_valid_clustering(
        cluster_regimes(frame(spark, rows, SUMMARIES_SCHEMA)).members.collect()
    )


def test_injected_faults_score_above_all_healthy_sensors(spark):
    rng = random.Random(2)
    sensors = {
        "flat": lambda second: 7.5,
        "noisy": lambda second: rng.gauss(20, 0.1) + 15 * (-1) ** (second // 5),
        "jumpy": lambda second: rng.gauss(20 + 12 * (second // 300 % 2), 0.1),
        "blank": lambda second: None,
        **{
            f"healthy {level}": lambda second, level=level: rng.gauss(level, 0.1)
            for level in range(-20, 80, 4)
        },
    }
    rows = [
        make_reading(name, at(second), sensor(second))
        for name, sensor in sensors.items()
        for second in range(0, 3600, 5)
    ]
    scores = score_faults(
        frame(spark, rows), frame(spark, [], SUMMARIES_SCHEMA)
    ).scores.collect()
    assert len(scores) == len(sensors)
    for row in scores:
        if row.id.startswith("healthy"):
            assert (row.main_symptom, row.score) == (None, 0)
        else:
            assert row.main_symptom == row.id and row.score > 0.5


def test_lossy_sensors_are_scored_and_windows_are_deduplicated(spark):
    rows = [
        *make_ramp_readings("lossy", range(0, 720, 2)),
        *make_ramp_readings("both"),
        *make_ramp_readings("new", range(5)),
        make_reading("timeless", None),
    ]
    stored = [
        make_summary("both", MIDNIGHT, 1),
        make_summary("both", MIDNIGHT, 1),
        *make_daily_summaries("retired", [4, 4, 4]),
    ]
    scores = score_faults(
        frame(spark, rows), frame(spark, stored, SUMMARIES_SCHEMA)
    ).scores
    assert_same_rows(
        scores.selectExpr("id", "windows", "main_symptom", "score > 0.5"),
        [
            ("lossy", 10, "thin", True),
            ("both", 1, None, False),
            ("new", 0, None, None),
            ("retired", 3, None, False),
        ],
    )


def test_fault_scores_cover_all_series_and_are_bounded_by_abnormal_ratio(spark, folder):
    scores = models.sensor_fault_scores(spark, folder).collect()
    rows = read_table_rows(folder, "readings", Reading) + read_table_rows(
        folder, "summaries", Summary
    )
    assert sorted(row.id for row in scores) == sorted(
        {row.id for row in filter_valid_rows(rows)}
    )
    assert all(
        (
            0 <= row.score <= row.abnormal / row.windows
            if row.windows
            else row.score is None
        )
        for row in scores
    )
