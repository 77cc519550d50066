"""Tests that oversized groups and skewed keys change the query plan but not the result."""

import random
import re
import statistics

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from tests import brute_force
from tests.brute_force import group_by_key, half_up, non_null_decimals
from tests.comparing import assert_same_rows, collect_rows, read_table_rows
from tests.rows import (
    MIDNIGHT,
    Reading,
    at,
    frame,
    make_ramp_readings,
    make_reading,
    write_parquet,
)
from tierfold import FIVE_MINUTES, Tables, rollup_readings
from tierfold.operators.clipping import clip_windows
from tierfold.operators.distributions import compute_group_stats
from tierfold.operators.groups import profile_group_sizes
from tierfold.operators.joins import skew_aware_join
from tierfold.operators.ranges import filter_time_range
from tierfold.operators.sampling import sample_hours
from tierfold.queries.daily import hottest_series_per_day
from tierfold.queries.lookups import range_statistics
from tierfold.queries.rollups import rollup_sigma_clipped
from tierfold.schemas import QUARTILES, READINGS_SCHEMA
from tierfold.settings import BROADCAST_BYTES


def explain_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def expected_sigma_clipping(readings):
    outcomes, _ = brute_force.close(readings, FIVE_MINUTES)
    for window in brute_force.filter_accepted_windows(outcomes):
        values = retained = [
            float(value) for value in non_null_decimals(window.members, "temperature")
        ]
        iterations = 0
        while len(retained) > 1:
            mean, threshold = (
                statistics.fmean(retained),
                3 * statistics.stdev(retained) + 1e-6,
            )
            inliers = [value for value in retained if abs(value - mean) <= threshold]
            if inliers == retained:
                break
            retained, iterations = inliers, iterations + 1
        mean = statistics.mean(retained) if retained else None
        variance = statistics.variance(retained) if len(retained) > 1 else None
        stats = (
            half_up(mean),
            half_up(variance),
            min(retained, default=None),
            max(retained, default=None),
        )
        yield window.id, window.start, iterations, len(retained), len(values) - len(
            retained
        ), *stats


def test_quartiles_of_oversized_groups_are_exact(strained):
    rng = random.Random(3)
    groups = {
        "distinct": [rng.lognormvariate(0, 3) for _ in range(60_002)],
        "two values": [0.0] * 5_000 + [1e6] * 5_000,
        "constant": [-7.25] * 500,
        "just over": [rng.random() for _ in range(101)],
        "at the limit": [rng.random() for _ in range(100)],
        "mostly null": [None] * 400 + [1.0, 50.0, 3.0, 1000.0],
        "all null": [None] * 200,
    }
    df = frame(
        strained,
        [
            make_reading(name, None, value)
            for name, values in groups.items()
            for value in values
        ],
    )
    expected = [
        (
            name,
            *(
                np.quantile(non_null, list(QUARTILES.values())).tolist()
                if non_null
                else [None] * 3
            ),
        )
        for name, values in groups.items()
        for non_null in [[value for value in values if value is not None]]
    ]
    profile = profile_group_sizes(df, ["id"])
    assert_same_rows(
        profile.oversized.frame.select("id"),
        [(name,) for name in groups if name != "at the limit"],
    )
    assert_same_rows(
        compute_group_stats(df.repartition(7), profile, "temperature").select(
            "id", *QUARTILES
        ),
        expected,
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(strained, how):
    left_df = strained.range(6_000).selectExpr(
        "id AS number", "IF(id % 3 = 0, 0, IF(id % 3 = 1, NULL, id % 50)) AS key"
    )
    right_df = strained.range(60).selectExpr("int(id % 30) AS key", "id AS fact")
    assert_same_rows(
        skew_aware_join(left_df, right_df, ["key"], how),
        left_df.join(right_df, ["key"], how),
    )


@pytest.mark.parametrize("number", ["id", "7"], ids=["distinct_rows", "equal_rows"])
def test_skewed_key_is_spread_across_partitions(strained, number):
    session = strained.newSession()
    for key, value in {
        **strained.conf.getAll,
        "spark.sql.adaptive.enabled": "false",
    }.items():
        if key.startswith(("spark.tierfold", "spark.sql.a")):
            session.conf.set(key, value)
    skewed_df = session.range(12_000).selectExpr(f"{number} AS number", "0L AS key")
    joined_df = skew_aware_join(skewed_df, session.range(5).toDF("key"), ["key"])
    partition_sizes = [
        size
        for _, size in collect_rows(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 12_000 and max(partition_sizes) < 4_000


def test_unmatched_rows_are_filtered_before_shuffle(strained, capsys):
    joined_df = skew_aware_join(
        strained.range(5_000), strained.range(0, 5_000, 500), ["id"]
    )
    plan = explain_plan(joined_df, capsys)
    assert plan.index("_present") < plan.index("hashpartitioning(id")
    assert joined_df.count() == 10


def test_right_side_is_broadcast_only_below_size_threshold(spark, capsys):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES.key, "10000")
    left_df = session.range(10)
    wide_df = left_df.selectExpr("id", "repeat('x', 2000) AS text")
    for right_df, expect_shuffle in (
        (session.range(10), False),
        (session.range(1_000), True),
        (wide_df, True),
    ):
        plan = explain_plan(skew_aware_join(left_df, right_df, ["id"], "left"), capsys)
        assert ("SortMergeJoin" in plan, "Broadcast" in plan) == (
            expect_shuffle,
            not expect_shuffle,
        )
        assert (
            "SortMergeJoin"
            in explain_plan(skew_aware_join(left_df, right_df, ["id"]), capsys)
        ) == expect_shuffle


def test_sigma_clipping(spark, odd_dir):
    expected = list(
        expected_sigma_clipping(read_table_rows(odd_dir, "readings", Reading))
    )
    assert len(group_by_key(expected, lambda row: row[2])) > 3
    assert_same_rows(rollup_sigma_clipped(spark, odd_dir), expected)


def test_sigma_clipping_of_oversized_windows(strained):
    baseline = [20 + n % 7 / 10 for n in range(150)]
    windows = {
        "three steps": [*baseline, 5000.0, -99.9, 25.0],
        "clean": baseline,
        "blank": [None] * 150,
        "small": [*baseline[:60], 199.9],
    }
    rows = [
        make_reading(name, at(295), value)
        for name, values in windows.items()
        for value in values
    ]
    assert_same_rows(clip_windows(frame(strained, rows)), expected_sigma_clipping(rows))


def test_rollup_scans_three_columns_once_after_size_check(spark, sample_dir, capsys):
    plan = explain_plan(rollup_readings(Tables(spark, sample_dir).readings), capsys)
    operators = re.findall(r"^\(\d+\) (Scan|\w*Aggregate|Exchange)", plan, re.MULTILINE)
    assert operators == [
        "Scan",
        "ObjectHashAggregate",
        "Exchange",
        "ObjectHashAggregate",
        "Exchange",
    ]
    assert (
        "ReadSchema: struct<id:string,datetime:timestamp_ntz,temperature:double>"
        in plan
    )


def test_only_oversized_windows_are_sketched_and_rescanned(strained, tmp_path, capsys):
    rows = [
        *make_ramp_readings("room"),
        *(make_reading("hot", at(295), float(number)) for number in range(300)),
    ]
    write_parquet(tmp_path / "readings.parquet", rows, READINGS_SCHEMA)
    result_df = rollup_readings(Tables(strained, str(tmp_path)).readings)
    plan = explain_plan(result_df, capsys)
    full_scan, rescan = re.findall(r"PushedFilters: (.*)", plan)
    assert (
        "EqualTo(id,hot)" in rescan
        and "GreaterThanOrEqual(datetime" in rescan
        and "EqualTo" not in full_scan
    )
    assert "percentile_approx" not in plan
    assert_same_rows(
        result_df, brute_force.drop_reference(brute_force.run_pass(rows, []).summaries)
    )


def test_range_statistics_scan_each_table_once(spark, sample_dir, capsys):
    plan = explain_plan(range_statistics(spark, sample_dir), capsys)
    assert (plan.count("readings.parquet"), plan.count("summaries.parquet")) == (1, 1)


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, capsys):
    for result_df in (
        hottest_series_per_day(spark, sample_dir),
        sample_hours(Tables(spark, sample_dir).readings),
    ):
        assert re.search(
            r"row_number\(\), \d+, Partial", explain_plan(result_df, capsys)
        )


def test_time_range_filter_is_inclusive_and_pushed_down(spark, sample_dir, capsys):
    seconds = (-0.000001, 0, 295, 295.000001)
    rows = [
        make_reading(series, at(second))
        for series in ("o'brien", "O'Brien")
        for second in seconds
    ]
    assert_same_rows(
        filter_time_range(frame(spark, rows), "o'brien", MIDNIGHT, at(295)), rows[1:3]
    )
    assert "EqualTo(id,x)" in explain_plan(
        filter_time_range(Tables(spark, sample_dir).readings, "x", MIDNIGHT, at(295)),
        capsys,
    )
