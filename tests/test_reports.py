"""Test report boundary conditions against hand-calculated values."""

import pytest

from tests.comparing import assert_same_rows
from tests.rows import (
    MIDNIGHT,
    Reading,
    at,
    make_arrivals,
    frame,
    make_reading,
    make_summary,
)
from tierfold.operators.clocks import estimate_clock_offsets
from tierfold.reports.feed import compute_lateness, find_outdated_summaries
from tierfold.reports.lookups import lookup_statistics
from tierfold.reports.sensors import profile_data_quality, find_stuck_runs
from tierfold.reports.stored import find_invariant_violations
from tierfold.schemas import (
    ARRIVALS_SCHEMA,
    LOOKUPS_SCHEMA,
    POLL_LOG_SCHEMA,
    SUMMARIES_SCHEMA,
)

TICK = 0.000001


def test_outdated_summaries_match_late_rows_on_half_open_interval(strained):
    five_minute_summary = make_summary("room", at(300), 1)
    hourly_summary = make_summary("room", MIDNIGHT, 2, None)
    unaffected_summary = make_summary("Room", at(300), 1)
    # The 5-minute summary has a minimum of 17 and a maximum of 23.
    boundary_cases = [
        (300 - TICK, 99.0),
        (300, 17.0),
        (450, None),
        (451, 23.01),
        (600 - TICK, 16.99),
        (600, 99.0),
        (3600, 0.0),
    ]
    late_rows = [
        make_reading("room", at(second), value) for second, value in boundary_cases
    ]
    skewed_rows = [make_reading("room", at(400), 23.0) for _ in range(500)]
    arrivals = frame(
        strained,
        make_arrivals(late_rows[:1], 2)
        + make_arrivals(late_rows + skewed_rows, 5)
        + make_arrivals(late_rows, 7),
        ARRIVALS_SCHEMA,
    )
    outdated = find_outdated_summaries(
        frame(
            strained,
            [five_minute_summary, hourly_summary, unaffected_summary],
            SUMMARIES_SCHEMA,
        ),
        arrivals,
    )
    assert_same_rows(
        outdated.select("reference", "late_rows", "first_poll", "beyond_extremes"),
        [
            (five_minute_summary.reference, 504, 5, 2),
            (hourly_summary.reference, 506, 2, 0),
        ],
    )


def test_lateness_counts_all_rows_with_duplicate_timestamps(strained):
    rows = [
        make_reading("room", at(second))
        for second in [700] * 900 + [700 + TICK, 1000, 1000 + TICK]
    ]
    bands = compute_lateness(
        frame(strained, [make_reading("room", at(1000))]),
        frame(strained, make_arrivals(rows, 1), ARRIVALS_SCHEMA),
    )
    expected = [
        ("under_1h", 900, 300.0),
        ("under_5min", 2, 300 - TICK),
        ("on_time", 1, None),
    ]
    assert_same_rows(bands.select("band", "n", "max_lateness"), expected)


def test_stuck_run_requires_295_seconds_and_no_gap_over_one_minute(spark):
    offsets_by_series = {
        "exact": [10, 70, 130, 190, 250, 305, 305],
        "short": [10, 70, 130, 190, 250, 305 - TICK],
        "paused": [10, 70, 130, 190 + TICK, 250, 305],
        "interrupted": [10, 70, 130, 190, 250, 305],
    }
    rows = [
        make_reading(series, at(second), 4.0)
        for series, offsets in offsets_by_series.items()
        for second in offsets
    ]
    rows += [
        make_reading("exact", at(100), None),
        make_reading("exact", at(305), 5.0),
        make_reading("interrupted", at(130), 5.0),
    ]
    assert_same_rows(
        find_stuck_runs(frame(spark, rows)), [("exact", at(10), at(305), 4.0, 7)]
    )


def test_range_lookup_is_inclusive_and_duration_weighted(spark):
    values = [(-TICK, 99.0), (0, 10.0), (7, None), (3600, 30.0), (3600 + TICK, 99.0)]
    readings = frame(
        spark, [make_reading("room", at(second), value) for second, value in values]
    )
    summaries = frame(
        spark,
        [
            make_summary("room", at(300), 1, 26.1),
            make_summary("room", at(3600), 2, 0.0),
        ],
        SUMMARIES_SCHEMA,
    )
    bounds = [(0, 3600), (0, 3600 - TICK), (0, 0), (TICK, 299), (3600, 0)]
    lookups = frame(
        spark,
        [(n, "room", 0, at(start), at(end)) for n, (start, end) in enumerate(bounds)],
        LOOKUPS_SCHEMA,
    )
    assert_same_rows(
        lookup_statistics(lookups, readings, summaries),
        [
            (0, 4, 3910, 2.1, -3.0, 30.0),
            (1, 2, 305, 25.8, 10.0, 29.1),
            (2, 1, 5, 10.0, 10.0, 10.0),
            (3, 0, 0, None, None, None),
            (4, 0, 0, None, None, None),
        ],
    )


def test_summary_invariants_at_boundary_values(spark):
    cases = [
        (make_summary("hour", MIDNIGHT, 2), []),
        (make_summary("hour", at(3300), 1), ["covered"]),
        (make_summary("hour", at(3600), 1), []),
        (make_summary("twice", MIDNIGHT, 1), ["repeated_key"]),
        (
            make_summary("twice", MIDNIGHT, 1, variance=-0.1),
            ["repeated_key", "negative_variance"],
        ),
        (make_summary("off grid", at(TICK), 1, variance=0.0), ["misaligned"]),
        (make_summary("blank", MIDNIGHT, 3, None), ["null_statistic"]),
        (make_summary("rounded", MIDNIGHT, 1, minimum=19.05), []),
        (make_summary("beyond", MIDNIGHT, 1, maximum=20.94), ["outside_extremes"]),
        (make_summary("level", MIDNIGHT, 1, median=21.0), []),
        (make_summary("crossed", MIDNIGHT, 1, median=21.1), ["out_of_order"]),
    ]
    violations = find_invariant_violations(
        frame(spark, [row for row, _ in cases], SUMMARIES_SCHEMA)
    ).select("reference", "problem")
    assert_same_rows(
        violations,
        [(row.reference, problem) for row, problems in cases for problem in problems],
    )


def test_clock_offset_is_median_skew_rounded_half_away_from_zero(spark):
    skews_by_series = {
        "ahead": [449, 451],
        "behind": [-450],
        "under half": [450, 450 - TICK],
        "stray": [3600, 3590, 9e6],
    }
    rows = [
        (*make_reading(series, at(1000 * poll + skew)), poll)
        for series, skews in skews_by_series.items()
        for poll, skew in enumerate(skews)
    ]
    poll_log = frame(
        spark,
        [(poll, poll, "gateway", at(1000 * poll)) for poll in range(3)],
        POLL_LOG_SCHEMA,
    )
    expected = {"ahead": 15, "behind": -15, "under half": 0, "stray": 60}
    assert_same_rows(
        estimate_clock_offsets(frame(spark, rows, ARRIVALS_SCHEMA), poll_log),
        expected.items(),
    )


@pytest.mark.parametrize(
    "group_rows", [2, 5, 100], ids=["divided", "some divided", "whole"]
)
def test_quality_profile_counts_nulls_and_duplicates_regardless_of_partitioning(
    spark, group_rows
):
    session = spark.newSession()
    session.conf.set("spark.tierfold.groupRows", group_rows)
    medium_key, large_key = 2**16, 2**41
    timestamped_rows = [
        (-7, 0, 20.0),
        (1, 10, 20.0),
        (2, 5, 20.0),
        (medium_key, 10, 21.0),
        *[(large_key, 296, None)] * 2,
        (large_key + 1, 5, None),
    ]
    dirty_rows = [
        (key, at(second), value) for key, second, value in timestamped_rows
    ] + [(3, None, 1.0), (medium_key + 1, None, 2.0)]
    rows = [
        Reading(key, series, time, value)
        for series in ("room", "", None)
        for key, time, value in dirty_rows
    ]
    # Rows with a null key sort first and are never counted as out of order themselves.
    rows += [
        Reading(key, "keyless", at(second), 20.0)
        for key, second in [(None, 20), (5, 10), (large_key, 30), (None, 0)]
    ]
    expected = [(series, 9, 2, 3, 3, 1, 2, 2, 2) for series in ("room", "", None)]
    assert_same_rows(
        profile_data_quality(frame(session, rows)),
        [*expected, ("keyless", 4, 0, 0, 0, 0, 0, 0, 1)],
    )
    assert profile_data_quality(frame(session, [])).isEmpty()
