"""Hand-computed boundary cases for every tier rule. Each case uses a separate series."""

import pytest

from tests.brute_force import group_by_key
from tests.comparing import assert_same_rows, collect_rows
from tests.rows import MIDNIGHT, at, children, frame, make_ramp_readings, make_reading
from tierfold import DAY, FIVE_MINUTES, HOUR
from tierfold.operators.audit import BLOCK_WINDOWS
from tierfold.operators.rollup import merge_windows
from tierfold.operators.windows import count_windows
from tierfold.plans.passes import run_tier
from tierfold.schemas import STATISTICS, SUMMARIES_SCHEMA

# The mean (22.95) and variance (3.05) are both rounding ties.
FULL_WINDOW_STATISTICS = (23.0, 3.1, 20.0, 21.5, 23.0, 24.4, 25.9)
GAP_ROW = make_reading("", at(297), 99.0)


def with_temperatures(temperature_fn):
    return [
        row._replace(temperature=temperature_fn(row)) for row in make_ramp_readings("")
    ]


# Case name -> (readings, first window's statistics or None if not summarised, retained row count).
READING_CASES = {
    "full": (make_ramp_readings(""), FULL_WINDOW_STATISTICS, 0),
    "at the gate": (
        make_ramp_readings("", range(6, 60)),
        (23.3, 2.5, 20.6, 21.9, 23.3, 24.6, 25.9),
        0,
    ),
    "below the gate": (make_ramp_readings("", range(7, 60)), None, 0),
    "open": (make_ramp_readings("", range(59)), None, 59),
    "gap row waits": ([*make_ramp_readings(""), GAP_ROW], FULL_WINDOW_STATISTICS, 1),
    "gap row closes": (
        [*make_ramp_readings("", range(59)), GAP_ROW],
        (22.9, 3.0, 20.0, 21.5, 22.9, 24.4, 25.8),
        1,
    ),
    "gap row swept": (
        [*make_ramp_readings("", range(120)), GAP_ROW],
        FULL_WINDOW_STATISTICS,
        0,
    ),
    "gap row alone": ([GAP_ROW], None, 1),
    "outage": (
        make_ramp_readings("", [*range(60), *range(180, 240)]),
        FULL_WINDOW_STATISTICS,
        0,
    ),
    "repeats": (
        make_ramp_readings("", [*range(33, 60)] * 2),
        (24.6, 0.6, 23.3, 23.9, 24.6, 25.3, 25.9),
        0,
    ),
    "negative": (
        with_temperatures(lambda row: -row.temperature),
        (-23.0, 3.1, -25.9, -24.4, -23.0, -21.5, -20.0),
        0,
    ),
    "one value": (
        with_temperatures(lambda row: {MIDNIGHT: 20.0}.get(row.datetime)),
        (20.0, None, *[20.0] * 5),
        0,
    ),
    "no value": (with_temperatures(lambda row: None), (None,) * 7, 0),
    "no time": (
        [*make_ramp_readings(""), make_reading("", None)],
        FULL_WINDOW_STATISTICS,
        1,
    ),
    None: (make_ramp_readings(""), None, 60),
}

# Each case is (child slots, merged statistics or None, retained child count).
HOUR_CASES = [
    (range(12), (20.6, 0.6, 10.0, 19.6, 20.6, 21.6, 41.0), 0),
    (range(1, 12), (20.6, 0.6, 11.0, 19.6, 20.6, 21.6, 41.0), 0),
    (range(2, 12), None, 0),
    (range(11), None, 11),
]
DAY_CASES = [
    (range(24), (21.2, 1.2, 10.0, 20.2, 21.2, 22.2, 53.0), 0),
    (range(2, 24), (21.3, 1.3, 12.0, 20.3, 21.3, 22.3, 53.0), 0),
    (range(3, 24), None, 0),
    (range(23), None, 23),
]


def first_summaries(tier_run):
    first_window_df = tier_run.summaries.filter(f"datetime = '{MIDNIGHT}'").select(
        "id", *STATISTICS
    )
    return {row[0]: row[1:] for row in collect_rows(first_window_df)}


def retained_counts(tier_run):
    return dict(collect_rows(tier_run.retained.groupBy("id").count()))


@pytest.fixture(scope="module")
def first_tier(spark):
    readings = [
        row._replace(id=name)
        for name, (rows, _, _) in READING_CASES.items()
        for row in rows
    ]
    return run_tier(frame(spark, readings))


def test_first_tier_summaries(first_tier):
    assert first_summaries(first_tier) == {
        name: stats for name, (_, stats, _) in READING_CASES.items() if stats
    }


def test_first_tier_retention(first_tier):
    assert retained_counts(first_tier) == {
        name: count for name, (_, _, count) in READING_CASES.items() if count
    }


def test_every_row_is_either_retained_or_purged(first_tier):
    assert_same_rows(
        first_tier.retained.unionByName(first_tier.purged), first_tier.inputs
    )


def test_audit_lists_empty_windows_and_counts_gap_rows_in_next_window(first_tier):
    audit_by_series = group_by_key(
        first_tier.audit.orderBy("window_start").collect(), lambda row: row.id
    )
    counts = {
        name: [(row.n, row.deleted) for row in rows]
        for name, rows in audit_by_series.items()
    }
    assert counts["outage"] == [(60, 60), (0, 0), (0, 0), (60, 60)]
    assert counts["gap row swept"] == [(60, 60), (60, 61)]
    assert counts["gap row alone"] == [(0, 0)]
    assert "open" not in counts and None not in counts


@pytest.mark.parametrize(
    ("child", "parent", "cases"),
    [(FIVE_MINUTES, HOUR, HOUR_CASES), (HOUR, DAY, DAY_CASES)],
)
def test_upper_tiers(spark, child, parent, cases):
    rows = [row for slots, _, _ in cases for row in children(str(slots), child, slots)]
    tier_run = run_tier(frame(spark, rows, SUMMARIES_SCHEMA), parent, merge_windows)
    assert first_summaries(tier_run) == {
        str(slots): stats for slots, stats, _ in cases if stats
    }
    assert retained_counts(tier_run) == {
        str(slots): count for slots, _, count in cases if count
    }


def test_long_outages_are_listed_in_full_across_block_boundaries(spark):
    outage_lengths = [
        BLOCK_WINDOWS - 1,
        BLOCK_WINDOWS,
        BLOCK_WINDOWS + 1,
        3 * BLOCK_WINDOWS + 7,
    ]
    rows = [
        make_reading(str(length), at(second))
        for length in outage_lengths
        for second in (0, 300 * (length + 1))
    ]
    audit_df = run_tier(frame(spark, rows), FIVE_MINUTES, count_windows).audit
    expected = [
        (str(length), at(300 * n), int(n == 0))
        for length in outage_lengths
        for n in range(length + 1)
    ]
    assert_same_rows(audit_df.select("id", "window_start", "n"), expected)
