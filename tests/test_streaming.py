"""Tests for streaming jobs against the brute-force reference, covering restarts, replays and backlogs."""

import time
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force
from tests.brute_force import group_by_key, filter_valid_rows, drop_reference
from tests.comparing import assert_same_rows, collect_rows, read_table_rows
from tests.rows import (
    MIDNIGHT,
    Arrival,
    Reading,
    Summary,
    at,
    make_arrivals,
    make_ramp_readings,
    make_reading,
    write_parquet,
)
from tierfold import FIVE_MINUTES, TableStore
from tierfold.queries import streams
from tierfold.queries.targets import reopen_store
from tierfold.schemas import ARRIVALS_SCHEMA
from tierfold.sources.feeds import Replay, read_feed
from tierfold.sources.store import Transaction
from tierfold.streaming import activity, deliveries, series_clock, shared_clock
from tierfold.streaming.compaction import start_compaction
from tierfold.streaming.sinks import NO_TRIGGER_DELAY, start_appending


class PollFeed:
    """A file-based streaming source to which tests write one Parquet file per poll."""

    def __init__(self, spark, folder: Path):
        folder.mkdir()
        self.folder = folder
        self.stream = read_feed(spark, str(folder), ARRIVALS_SCHEMA)

    def deliver(self, poll, readings):
        write_parquet(
            self.folder / f"{poll}.parquet",
            make_arrivals(readings, poll),
            ARRIVALS_SCHEMA,
        )

    def catch_up(self, start_query, store):
        """Start a query from the committed state, process all available input, and stop it."""
        drain(start_query(self.stream, reopen_store(store), every=NO_TRIGGER_DELAY))
        return reopen_store(store)


def drain(query):
    try:
        query.processAllAvailable()
    finally:
        query.stop()


@pytest.fixture
def feed(spark, tmp_path):
    return PollFeed(spark, tmp_path / "feed")


@pytest.fixture(scope="module")
def arrivals(odd_dir):
    return read_table_rows(odd_dir, "arrivals", Arrival)


def expected_service_tables(folder):
    inputs = {"readings": Reading, "summaries": Summary, "arrivals": Arrival}
    return brute_force.run_service(
        *(read_table_rows(folder, name, row_type) for name, row_type in inputs.items())
    )


def test_service_runs_one_pass_per_poll(spark, odd_dir):
    assert_same_rows(
        streams.stream_compact(spark, odd_dir),
        drop_reference(expected_service_tables(odd_dir).summaries),
    )


def test_restarted_service_matches_uninterrupted_run(spark, odd_dir):
    tables = expected_service_tables(odd_dir)
    groups = group_by_key(
        tables.readings + tables.summaries,
        lambda row: (row.id, getattr(row, "type", 0)),
    )
    expected = [
        (*key, len(rows), min(timestamps, default=None), max(timestamps, default=None))
        for key, rows in groups.items()
        for timestamps in [[row.datetime for row in rows if row.datetime]]
    ]
    assert_same_rows(streams.stream_compact_restart(spark, odd_dir), expected)


def test_windows_close_on_per_series_watermark(spark, odd_dir, arrivals):
    expected = [
        (poll, *row)
        for poll, outcomes in brute_force.close_windows_by_poll(arrivals)
        for row in drop_reference(brute_force.summarise(outcomes))
    ]
    assert expected
    assert_same_rows(streams.stream_series_watermark(spark, odd_dir), expected)


def test_closed_windows_are_audited_per_poll(strained, odd_dir, arrivals):
    expected = [
        (
            poll,
            series,
            start,
            len(members),
            "inserted" if len(members) >= 54 else "not_enough_data",
            len(deleted),
        )
        for poll, outcomes in brute_force.close_windows_by_poll(arrivals)
        for series, start, members, deleted in outcomes
    ]
    assert_same_rows(streams.stream_window_audit(strained, odd_dir), expected)


def test_dead_letters_include_discard_reason(spark, odd_dir, arrivals):
    by_series = group_by_key(filter_valid_rows(arrivals), lambda row: row.id)

    def get_discard_reason(row, window):
        if row.datetime < window.start:
            return "gap"
        end = window.start + FIVE_MINUTES.span
        is_late = any(
            other.poll < row.poll and other.datetime >= end
            for other in by_series[row.id]
        )
        return "late" if is_late else "short"

    expected = [
        (*row, poll, get_discard_reason(row, window))
        for poll, outcomes in brute_force.close_windows_by_poll(arrivals)
        for window in outcomes
        for row in window.deleted
        if row.datetime < window.start or len(window.members) < 54
    ]
    assert {row[-1] for row in expected} == {"gap", "late", "short"}
    assert_same_rows(streams.stream_discarded_readings(spark, odd_dir), expected)


def test_polls_in_same_micro_batch_are_processed_sequentially(feed, store):
    feed.deliver(2, make_ramp_readings("room", range(30)))
    feed.deliver(1, make_ramp_readings("room", range(30, 61)))
    audit_df = feed.catch_up(series_clock.start_closure_audit, store).read("audit")
    assert_same_rows(
        audit_df.select("poll", "n", "status"),
        [(1, 30, "not_enough_data"), (2, 30, "not_enough_data")],
    )


@pytest.mark.parametrize(
    ("start", "table", "rows"),
    [
        (start_compaction, "summaries", 1),
        (series_clock.start_series_rollup, "summaries", 1),
        (deliveries.start_deduplication, "readings", 90),
    ],
)
def test_replayed_poll_is_applied_exactly_once(
    feed, store, monkeypatch, start, table, rows
):
    original_commit = Transaction.commit

    def commit_and_crash(transaction, **progress):
        original_commit(transaction, **progress)
        raise RuntimeError("lost before Spark could record the batch")

    # If double-counted, the first half of "thin" would meet the minimum row count.
    feed.deliver(
        1,
        [
            *make_ramp_readings("room", range(30)),
            *make_ramp_readings("thin", range(29)),
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Transaction, "commit", commit_and_crash)
        feed.catch_up(start, store)
    feed.deliver(
        2,
        [*make_ramp_readings("room", range(28, 60)), *make_ramp_readings("thin", [59])],
    )
    assert feed.catch_up(start, store).read(table).count() == rows


def test_buffered_rows_do_not_require_adaptive_execution(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    feed = PollFeed(session, tmp_path / "feed")
    feed.deliver(1, make_ramp_readings("room", range(62)))
    store = feed.catch_up(
        series_clock.start_series_rollup, TableStore(session, str(tmp_path / "store"))
    )
    assert (store.read("summaries").count(), store.read("held").count()) == (1, 2)


def test_invalid_rows_are_quarantined(spark, feed, tmp_path):
    invalid_rows = [make_reading(None, MIDNIGHT), make_reading("room", None)]
    feed.deliver(1, [*invalid_rows, make_reading("room", MIDNIGHT, None)])
    drain(
        deliveries.start_quarantine(
            feed.stream, str(tmp_path / "odd"), NO_TRIGGER_DELAY
        )
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "odd")), make_arrivals(invalid_rows, 1)
    )


def test_late_reading_revises_summary_once_across_restarts(
    spark, feed, store, tmp_path
):
    deduplicated_feed = PollFeed(spark, tmp_path / "once")

    def catch_up():
        drain(
            deliveries.start_dropping_redeliveries(
                feed.stream, str(deduplicated_feed.folder), NO_TRIGGER_DELAY
            )
        )
        return deliveries.read_revised_summaries(
            deduplicated_feed.catch_up(deliveries.start_revising, store)
        )

    window_rows = make_ramp_readings("room")
    late_reading = make_reading("room", at(7), 99.0)
    feed.deliver(
        1,
        [
            *window_rows,
            *make_ramp_readings("hall"),
            *make_ramp_readings("room", start=at(86_400)),
        ],
    )
    initial_files = set(catch_up().inputFiles())
    feed.deliver(3, [late_reading._replace(temperature=150.0), *window_rows])
    feed.deliver(2, [window_rows[0], late_reading])
    assert_same_rows(
        catch_up().select("id", "maximum", "n", "last_poll"),
        [("room", 99.0, 61, 2), ("hall", 25.9, 60, 1), ("room", 25.9, 60, 1)],
    )
    revisions_df = reopen_store(store).read("revisions")
    assert initial_files < set(revisions_df.inputFiles()) and revisions_df.count() == 4


def test_late_reading_merges_two_sessions(feed, store):
    feed.deliver(
        1, [make_reading("room", at(second)) for second in (0, 120, 180.000001)]
    )
    assert (
        feed.catch_up(activity.start_session_tracking, store).read("sessions").count()
        == 3
    )
    feed.deliver(2, [make_reading("room", at(60))])
    sessions_df = feed.catch_up(activity.start_session_tracking, store).read("sessions")
    assert_same_rows(
        sessions_df,
        [("room", at(0), at(120), 3), ("room", at(180.000001), at(180.000001), 1)],
    )


def test_poll_rewrites_only_day_partitions_with_changed_sessions(feed, store):
    def get_files_by_day():
        current = feed.catch_up(activity.start_session_tracking, store)
        return {
            day: set(current.read("sessions", [day]).inputFiles())
            for day in current.parts("sessions")
        }

    feed.deliver(
        1,
        [
            make_reading("room", at(0)),
            make_reading("room", at(2 * 86_400 - 1)),
            make_reading("hall", at(4 * 86_400)),
        ],
    )
    before = get_files_by_day()
    feed.deliver(
        2, [make_reading("hall", at(0)), make_reading("room", at(2 * 86_400 + 59))]
    )
    after = get_files_by_day()
    assert after.keys() == {"2024-01-01", "2024-01-03", "2024-01-05"}
    assert (
        after["2024-01-01"] > before["2024-01-01"]
        and after["2024-01-05"] == before["2024-01-05"]
    )
    assert sorted(row.n for row in reopen_store(store).read("sessions").collect()) == [
        1,
        1,
        1,
        2,
    ]


def test_poll_is_read_from_feed_once(feed, store):
    feed.deliver(1, make_ramp_readings("room", range(70)))
    query = series_clock.start_series_rollup(feed.stream, store, every=NO_TRIGGER_DELAY)
    drain(query)
    assert sum(progress.numInputRows for progress in query.recentProgress) == 70


def test_replay_does_not_modify_caller_session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5000")
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    replay_conf = Replay(session.range(3), "1").stream.sparkSession.conf
    assert (
        int(replay_conf.get("spark.sql.shuffle.partitions"))
        < int(session.conf.get("spark.sql.shuffle.partitions"))
        == 5000
    )
    assert replay_conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"


def test_cascade_emits_each_tier_once_across_restart(spark, feed, tmp_path):
    def run_and_count_by_tier():
        drain(
            start_appending(
                shared_clock.stream_tiers(feed.stream),
                str(tmp_path / "tiers"),
                NO_TRIGGER_DELAY,
            )
        )
        return dict(
            collect_rows(
                spark.read.parquet(str(tmp_path / "tiers")).groupBy("type").count()
            )
        )

    feed.deliver(1, make_ramp_readings("room", range(17_280)))
    assert run_and_count_by_tier() == {1: 285, 2: 23}
    feed.deliver(
        2, [*make_ramp_readings("too late"), make_reading("hall", at(86_400 + 600))]
    )
    assert run_and_count_by_tier() == {1: 288, 2: 24, 3: 1}


def test_pre_epoch_readings_are_not_dropped_as_late(spark, feed, tmp_path):
    pre_epoch = datetime(1969, 12, 31, 19)
    feed.deliver(
        1,
        [
            *make_ramp_readings("reset clock", start=pre_epoch),
            make_reading("room", MIDNIGHT),
        ],
    )
    drain(
        start_appending(
            shared_clock.stream_rollup(feed.stream),
            str(tmp_path / "tier"),
            NO_TRIGGER_DELAY,
        )
    )
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "tier")).select("datetime")
    ) == [(pre_epoch,)]


def test_inactivity_is_detected_in_processing_time_when_feed_is_idle(spark, feed):
    feed.deliver(
        1, [*make_ramp_readings("room", range(3)), make_reading(None, MIDNIGHT)]
    )
    alerts_df = activity.detect_silent_series(
        activity.with_wall_clock(feed.stream), timedelta(seconds=2)
    )
    query = alerts_df.writeStream.format("memory").queryName("silences").start()
    try:
        deadline = time.monotonic() + 90
        while spark.table("silences").isEmpty() and time.monotonic() < deadline:
            query.awaitTermination(0.5)
    finally:
        query.stop()
    (alert,) = spark.table("silences").collect()
    assert (alert.id, alert.last_reading, alert.readings) == ("room", at(10), 3)
    assert alert.raised_at - alert.last_received == timedelta(seconds=2)
