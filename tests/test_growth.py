"""Scalability tests: shuffle volume, state size and rows per task stay bounded relative to the input."""

import re
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.comparing import assert_same_rows, collect_rows
from tests.rows import (
    MIDNIGHT,
    at,
    make_daily_summaries,
    make_arrivals,
    frame,
    make_ramp_readings,
    make_reading,
    write_parquet,
)
from tests.test_streaming import PollFeed, drain
from tierfold import FIVE_MINUTES, Tables, TableStore
from tierfold.operators.ranges import range_aggregate
from tierfold.operators.repeats import merge_feed
from tierfold.operators.rollup import add_window_stats, summarise_windows
from tierfold.operators.sampling import resample
from tierfold.operators.sequences import pair_consecutive_times, add_preceding_max
from tierfold.operators.variants import rollup_deduplicated
from tierfold.plans import passes
from tierfold.queries.targets import reopen_store
from tierfold.reports.sensors import profile_data_quality
from tierfold.reports.windows import detect_outliers, with_window_statistics
from tierfold.schemas import ARRIVALS_SCHEMA, READINGS_SCHEMA, SUMMARIES_SCHEMA
from tierfold.sources import feeds
from tierfold.streaming import compaction, deliveries, series_clock
from tierfold.streaming.sinks import NO_TRIGGER_DELAY


@pytest.fixture
def session(spark):
    """Return a session with adaptive query execution disabled and a very low broadcast threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.tierfold.broadcastBytes", "1000")
    return session


def count_shuffled_rows(df):
    """Execute ``df`` and return the number of shuffle records written."""
    return sum_plan_metric(df, "shuffleRecordsWritten")


def sum_plan_metric(df, metric_name):
    """Execute ``df`` and sum a metric over all nodes of its physical plan."""

    def sum_subtree(node):
        metric = node.metrics().get(metric_name)
        children = node.children()
        node_value = metric.get().value() if metric.isDefined() else 0
        return node_value + sum(
            sum_subtree(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


def max_partition_rows(df):
    return max(
        size for _, size in collect_rows(df.groupBy(spark_partition_id()).count())
    )


def count_state_rows(query):
    """Process all available input for ``query`` and return the row count of its state store."""
    drain(query)
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


def test_redeliveries_are_dropped_without_per_reading_state(spark, tmp_path):
    feed = PollFeed(spark, tmp_path / "feed")
    output_path = str(tmp_path / "once")
    first, second, third = make_ramp_readings("room", range(3))
    null_key = first._replace(reference=None)
    for poll, rows in enumerate(
        [[first, third, third, null_key], [first, second, null_key], [null_key]]
    ):
        feed.deliver(poll, rows)
        assert (
            count_state_rows(
                deliveries.start_dropping_redeliveries(
                    feed.stream, output_path, NO_TRIGGER_DELAY
                )
            )
            == 0
        )
    expected = make_arrivals([first, third, null_key], 0) + make_arrivals([second], 1)
    assert_same_rows(
        spark.read.parquet(output_path, recursiveFileLookup=True), expected
    )


def test_replay_defaults_to_rocksdb_state_store_unless_overridden(session):
    key = "spark.sql.streaming.stateStore.providerClass"
    session.conf.unset(key)
    default_provider = session.conf.get(key)
    assert "RocksDB" in feeds.Replay(
        session.range(3), "1"
    ).stream.sparkSession.conf.get(key)
    assert session.conf.get(key) == default_provider
    session.conf.set(key, default_provider)
    assert (
        feeds.Replay(session.range(3), "1").stream.sparkSession.conf.get(key)
        == default_provider
    )


def test_alerts_fire_only_on_first_delivery_without_per_reading_state(
    spark, store, tmp_path
):
    feed = PollFeed(spark, tmp_path / "feed")
    daily_summaries = frame(spark, make_daily_summaries("room", [20]), SUMMARIES_SCHEMA)
    high, low, normal = (
        make_reading("room", MIDNIGHT, value) for value in (30.0, 10.0, 20.0)
    )
    for poll, rows in enumerate(
        [[high, high, normal], [high, low, normal._replace(temperature=99.0)]]
    ):
        feed.deliver(poll, rows)
        assert (
            count_state_rows(
                deliveries.start_range_alerts(
                    feed.stream, daily_summaries, reopen_store(store), NO_TRIGGER_DELAY
                )
            )
            == 0
        )
    alerts = reopen_store(store).read("alerts").select("reference", "poll", "side")
    assert_same_rows(alerts, [(high.reference, 0, "high"), (low.reference, 1, "low")])


def test_measurements_are_deduplicated_without_per_reading_state(
    spark, store, tmp_path
):
    feed = PollFeed(spark, tmp_path / "feed")
    early, late, newest = (
        make_reading("room", at(second)) for second in (0.000001, 5, 86_400.999999)
    )
    duplicates = [
        make_reading("room", row.datetime, 99.0) for row in (early, late, newest)
    ]
    for poll, rows in enumerate([[early, newest], [*duplicates, late]]):
        feed.deliver(poll, rows)
        assert (
            count_state_rows(
                deliveries.start_deduplication(
                    feed.stream, reopen_store(store), NO_TRIGGER_DELAY
                )
            )
            == 0
        )
    assert_same_rows(
        reopen_store(store).read("readings"),
        make_arrivals([early, newest], 0) + make_arrivals([late], 1),
    )


def test_single_old_redelivery_does_not_shuffle_stored_readings(session):
    stored = make_ramp_readings("room", range(5_000))
    new = make_reading("room", at(-5))
    merged = merge_feed(
        frame(session, stored),
        frame(session, make_arrivals([stored[0], new], 1), ARRIVALS_SCHEMA),
    )
    assert count_shuffled_rows(merged) < 600
    assert_same_rows(
        merged,
        [(*stored[0], None, 1), *((*row, None, 0) for row in stored[1:]), (*new, 1, 1)],
    )


def test_resample_shuffles_readings_once_despite_oversized_chunk(session):
    session.conf.set("spark.tierfold.groupRows", "200")
    regular_rows = make_ramp_readings("room", range(3_000))
    skewed_rows = [make_reading("hot", MIDNIGHT, float(n % 2)) for n in range(3_000)]
    resampled = resample(frame(session, regular_rows + skewed_rows))
    assert count_shuffled_rows(resampled) < 3_300
    assert_same_rows(
        resampled,
        [*((*row[1:], True) for row in regular_rows), ("hot", MIDNIGHT, 0.5, True)],
    )


def test_quality_profile_shuffles_readings_once_despite_skewed_series(session):
    session.conf.set("spark.tierfold.groupRows", "500")
    regular_rows = [
        row for i in range(10) for row in make_ramp_readings(f"room {i}", range(400))
    ]
    skewed_rows = [make_reading("hot", at(5 * (i // 100))) for i in range(1_000)]
    profile = profile_data_quality(frame(session, regular_rows + skewed_rows))
    assert count_shuffled_rows(profile) < 5_200
    assert_same_rows(
        profile.filter("repeated_rows > 0"), [("hot", 1_000, 0, 0, 990, 0, 0, 0, 0)]
    )


@pytest.mark.parametrize("series", ["hot", None])
def test_skewed_series_is_sorted_across_multiple_tasks(session, series):
    session.conf.set("spark.tierfold.groupRows", "100")
    session.conf.set("spark.tierfold.taskRows", "100")
    rows = [
        make_reading(series, MIDNIGHT)._replace(reference=i * 2**13)
        for i in range(2_000)
    ]
    ordered = add_preceding_max(frame(session, rows), "reference", "datetime").filter(
        "earlier_maximum IS NOT NULL"
    )
    assert ordered.count() == 1_999 and max_partition_rows(ordered) < 100


def test_pair_consecutive_times_bounds_partition_size(session):
    session.conf.set("spark.tierfold.taskRows", "100")
    rows = [
        row for i in range(2_000) for row in make_ramp_readings(f"room {i}", range(2))
    ]
    pairs = pair_consecutive_times(frame(session, rows))
    assert pairs.count() == 2_000 and max_partition_rows(pairs) < 100


def test_replay_state_partitions_are_bounded_by_cluster_parallelism(
    session, monkeypatch
):
    monkeypatch.setattr(feeds, "RECORDED_BYTES_PER_PARTITION", 1)
    session.conf.set("spark.sql.shuffle.partitions", "5000")
    replay_conf = feeds.Replay(session.range(5_000), "1").stream.sparkSession.conf
    assert (
        int(replay_conf.get("spark.sql.shuffle.partitions"))
        <= 4 * session.sparkContext.defaultParallelism
    )


def test_deduplicated_rollup_shuffles_readings_once(session):
    summaries = rollup_deduplicated(
        frame(session, make_ramp_readings("room", range(3_000)))
    )
    assert count_shuffled_rows(summaries) <= 3_000 + 2 * 50
    assert summaries.count() == 50


def test_window_statistics_shuffle_readings_packed_by_window(session):
    rows = make_ramp_readings("room", range(3_000))
    enriched = with_window_statistics(frame(session, rows))
    assert count_shuffled_rows(enriched) < 300
    assert_same_rows(
        enriched.select(*READINGS_SCHEMA.names, "n", "maximum"),
        [(*row, 60, 25.9) for row in rows],
    )


def test_outliers_are_detected_without_joining_all_readings(session):
    spikes = [make_reading("room", at(300 * window + 1), 99.0) for window in range(50)]
    outliers = detect_outliers(
        frame(session, make_ramp_readings("room", range(2_999)) + spikes)
    )
    assert count_shuffled_rows(outliers) < 300
    # The last window meets the minimum row count but is still open.
    assert_same_rows(outliers.select(*READINGS_SCHEMA.names), spikes[:-1])


def test_range_aggregate_shuffles_no_extra_rows_without_broadcast(session):
    def build_range_totals():
        rows = frame(session, make_ramp_readings("room", range(1_000))).selectExpr(
            "id", "datetime", "1L AS n"
        )
        starts = frame(session, make_ramp_readings("room", range(0, 900, 100)))
        ranges = starts.selectExpr(
            "id",
            "datetime AS range_start",
            "datetime + INTERVAL 50 SECONDS AS range_end",
        )
        return range_aggregate(rows, ranges, ["id"], {"n": "sum"}).select("n")

    totals = build_range_totals()
    shuffled_without_broadcast = count_shuffled_rows(totals)
    assert collect_rows(totals) == [(11,)] * 9
    session.conf.unset("spark.tierfold.broadcastBytes")
    assert shuffled_without_broadcast <= count_shuffled_rows(build_range_totals())


def write_in_row_groups(session, folder, name, rows, schema):
    """Return Tables backed by one Parquet file of small row groups, which Spark would read in one task by default."""
    path = write_parquet(folder / f"{name}.parquet", rows, schema)
    pq.write_table(pq.read_table(path), path, row_group_size=100)
    session.conf.set("spark.tierfold.scanBytes", "8000")
    return Tables(session, str(folder))


def test_feed_recording_bounds_rows_per_task(session, tmp_path):
    rows = [
        arrival
        for poll in range(20)
        for arrival in make_arrivals(make_ramp_readings("room", range(100)), poll)
    ]
    arrivals = write_in_row_groups(
        session, tmp_path, "arrivals", rows, ARRIVALS_SCHEMA
    ).arrivals
    assert max_partition_rows(arrivals) <= 500
    assert feeds.Replay.by_poll(arrivals).remaining == 20


def test_readings_scan_bounds_rows_per_task(session, tmp_path):
    rows = make_ramp_readings("room", range(2_000))
    tables = write_in_row_groups(session, tmp_path, "readings", rows, READINGS_SCHEMA)
    original_conf = session.conf.getAll
    assert max_partition_rows(tables.readings) <= 500
    assert (
        tables.readings.sparkSession is session and session.conf.getAll == original_conf
    )
    assert_same_rows(tables.readings, rows)


def replay_with_restart(session, tmp_path, start_query):
    """Replay two interleaved polls recorded without a sort, restarting the job between them, and return its store."""
    early = make_arrivals(make_ramp_readings("room", range(61)), 1)
    late = make_arrivals([make_reading("room", at(7))], 2)
    replay = feeds.Replay.by_poll(
        frame(session, early[:30] + late + early[30:], ARRIVALS_SCHEMA).coalesce(1)
    )
    assert (
        int(
            replay.stream.sparkSession.conf.get(
                "spark.sql.maxConcurrentOutputFileWriters"
            )
        )
        > replay.remaining
    )
    store = TableStore(session, str(tmp_path / "store"))
    while replay.remaining:
        replay.play(
            partial(start_query, store=reopen_store(store), every=NO_TRIGGER_DELAY),
            deliveries=1,
        )
    return reopen_store(store)


def test_compaction_restarts_on_unsorted_recording(session, tmp_path):
    store = replay_with_restart(session, tmp_path, compaction.start_compaction)
    assert collect_rows(store.read("summaries").select("datetime")) == [(MIDNIGHT,)]
    assert collect_rows(store.read("readings").select("datetime")) == [(at(300),)]


def test_dead_letter_job_restarts_on_unsorted_recording(session, tmp_path):
    dead_letters = replay_with_restart(
        session, tmp_path, series_clock.start_dead_letters
    ).read("dead_letters")
    assert collect_rows(dead_letters.select("datetime", "dropped_poll", "reason")) == [
        (at(7), 2, "late")
    ]


def test_series_rollup_restarts_on_unsorted_recording(session, tmp_path):
    summaries = replay_with_restart(
        session, tmp_path, series_clock.start_series_rollup
    ).read("summaries")
    assert collect_rows(summaries.select("poll", "datetime", "maximum")) == [
        (1, MIDNIGHT, 25.9)
    ]


def test_closure_audit_restarts_on_unsorted_recording(session, tmp_path):
    audit = replay_with_restart(
        session, tmp_path, series_clock.start_closure_audit
    ).read("audit")
    assert_same_rows(
        audit.select("poll", "n", "status"),
        [(1, 60, "inserted"), (2, 1, "not_enough_data")],
    )


def test_only_alert_candidates_are_deduplicated(spark, store, tmp_path, monkeypatch):
    batch_sizes = []
    first_arrivals = deliveries.first_arrivals

    def spy_first_arrivals(batch, seen):
        batch_sizes.append(batch.count())
        return first_arrivals(batch, seen)

    monkeypatch.setattr(deliveries, "first_arrivals", spy_first_arrivals)
    feed = PollFeed(spark, tmp_path / "feed")
    daily_summaries = frame(spark, make_daily_summaries("room", [20]), SUMMARIES_SCHEMA)
    normal = [make_reading("room", at(second), 20.0) for second in range(2_000)]
    high = make_reading("room", MIDNIGHT, 30.0)
    null_id = make_reading(None, MIDNIGHT, 30.0)
    null_key = high._replace(reference=None)
    feed.deliver(1, [*normal, high, null_id, null_key])
    feed.deliver(
        2,
        [
            normal[0]._replace(temperature=99.0),
            high,
            null_id._replace(id="room"),
            null_key,
        ],
    )
    drain(
        deliveries.start_range_alerts(
            feed.stream, daily_summaries, store, NO_TRIGGER_DELAY
        )
    )
    assert_same_rows(
        store.read("alerts").select("reference", "poll"),
        [(high.reference, 1), (None, 1)],
    )
    assert sum(batch_sizes) < 20


def test_minute_spaced_readings_share_bitmap_words(session):
    rows = [make_reading("room", at(60 * minute)) for minute in range(1_000)]
    duplicates = [make_reading("room", row.datetime, 99.0) for row in rows[400:500]]
    batch, seen = (
        frame(session, make_arrivals(*poll), ARRIVALS_SCHEMA)
        for poll in ((duplicates + rows[500:], 2), (rows[:500], 1))
    )
    deduplicated = deliveries.first_arrivals(batch, seen, deliveries.SAME_MEASUREMENT)
    assert count_shuffled_rows(deduplicated) < 600 + 100 + 100
    assert_same_rows(deduplicated, make_arrivals(rows[500:], 2))


def test_reading_packing_is_compact_and_lossless(session):
    null_temperature = make_reading("room 0", at(1), None)
    null_key = make_reading("room 1", at(2), 99.0)._replace(reference=None)
    rows = [
        null_temperature,
        *(
            row
            for i in range(200)
            for row in make_ramp_readings(f"room {i}", range(60))
        ),
        null_key,
    ]
    enriched = add_window_stats(
        frame(session, rows), FIVE_MINUTES, lambda windows: windows
    )
    assert sum_plan_metric(enriched, "shuffleBytesWritten") < 12 * len(rows)
    repartitioned = add_window_stats(
        frame(session, rows).repartition(7), FIVE_MINUTES, lambda windows: windows
    )
    assert_same_rows(repartitioned.select(*READINGS_SCHEMA.names), rows)


def test_window_aggregation_avoids_sorting_by_series_id(session):
    rows = [
        row
        for i in range(200)
        for row in make_ramp_readings(f"building room {i}", range(60))
    ]
    windows = summarise_windows(frame(session, rows), FIVE_MINUTES)
    assert_same_rows(
        windows.select("id", "n", "maximum"), [(row.id, 60, 25.9) for row in rows[::60]]
    )
    plan = windows._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"ObjectHashAggregate\(keys=\[(\w+)", plan)) == {"_order"}


def max_partition_rows_after_restart(session, tmp_path, monkeypatch, start_query):
    """Return the row count of the first tier's largest input partition after a restart with 4,000 rows in open windows."""
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set("spark.sql.files.maxRecordsPerFile", "250")
    session.conf.set("spark.tierfold.scanBytes", "8000")
    feed = PollFeed(session, tmp_path / "feed")
    store = TableStore(session, str(tmp_path / "store"))
    feed.deliver(
        1,
        [row for i in range(100) for row in make_ramp_readings(f"room {i}", range(40))],
    )
    feed.catch_up(start_query, store)
    input_sizes, run_tier = [], passes.run_tier

    def spy_run_tier(rows, *args):
        input_sizes.append(
            (rows.count(), max_partition_rows(rows) if not input_sizes else None)
        )
        return run_tier(rows, *args)

    for module in (passes, series_clock):
        monkeypatch.setattr(module, "run_tier", spy_run_tier)
    feed.deliver(2, [make_reading("room 0", at(200))])
    feed.catch_up(start_query, store)
    total_rows, max_rows = input_sizes[0]
    assert total_rows == 4_001
    return max_rows


def test_compaction_bounds_pending_rows_per_task(session, tmp_path, monkeypatch):
    assert (
        max_partition_rows_after_restart(
            session, tmp_path, monkeypatch, compaction.start_compaction
        )
        <= 500
    )


def test_dead_letter_job_bounds_pending_rows_per_task(session, tmp_path, monkeypatch):
    assert (
        max_partition_rows_after_restart(
            session, tmp_path, monkeypatch, series_clock.start_dead_letters
        )
        <= 500
    )


def test_series_rollup_bounds_pending_rows_per_task(session, tmp_path, monkeypatch):
    assert (
        max_partition_rows_after_restart(
            session, tmp_path, monkeypatch, series_clock.start_series_rollup
        )
        <= 500
    )


def test_closure_audit_bounds_pending_rows_per_task(session, tmp_path, monkeypatch):
    assert (
        max_partition_rows_after_restart(
            session, tmp_path, monkeypatch, series_clock.start_closure_audit
        )
        <= 500
    )
