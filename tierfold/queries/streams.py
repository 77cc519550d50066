"""Queries that run the streaming jobs to completion by replaying a stored table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tierfold.queries import fragments as sql
from tierfold.queries.targets import create_store, reopen_store
from tierfold.reports.stored import build_inventory
from tierfold.schemas import (
    ARRIVALS_SCHEMA,
    SUMMARY_COLUMNS,
    SUMMARY_FIELDS,
    build_schema,
)
from tierfold.sources.feeds import Replay, StreamingJob, read_feed
from tierfold.sources.store import TableStore
from tierfold.sources.tables import Tables, read_table
from tierfold.streaming import (
    activity,
    compaction,
    deliveries,
    ingest,
    series_clock,
    shared_clock,
)
from tierfold.streaming.sinks import NO_TRIGGER_DELAY, start_appending
from tierfold.workspace import new_folder_path

_FINAL_WATERMARK = (
    f"(SELECT max(datetime) - to_minutes(10) FROM readings WHERE {sql.KEYS_NOT_NULL})"
)


def stream_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a streaming compaction pass for each poll of the feed and return the summary table."""
    tables = Tables(spark, data_dir)
    store = create_store(spark, "service")
    compaction.seed(store, tables.readings, tables.summaries)
    Replay.by_poll(tables.arrivals).play(
        _make_streaming_job(compaction.start_compaction, store=store)
    )
    return store.read("summaries").select(*SUMMARY_COLUMNS)


def stream_compact_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart compaction midway through the feed to exercise recovery, and return an inventory of both tables."""
    tables = Tables(spark, data_dir)
    store = create_store(spark, "service")
    compaction.seed(store, tables.readings, tables.summaries)
    store = _replay_with_restart(
        Replay.by_poll(tables.arrivals), store, compaction.start_compaction
    )
    return build_inventory(store.read("readings"), store.read("summaries"))


def stream_5min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the readings with a global watermark and return the emitted 5-minute summaries."""
    return _append_in_time_order(spark, data_dir, shared_clock.stream_rollup)


STREAM_5MIN_SQL = f"""
    SELECT window_start AS datetime, id, {sql.TEMPERATURE_STATS}, 1::TINYINT AS type
    FROM {sql.WINDOWED_READINGS} WHERE is_member AND window_start + to_minutes(5) <= {_FINAL_WATERMARK}
    GROUP BY id, window_start HAVING count(*) >= 54"""


def stream_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the readings with a global watermark and return the emitted 5-minute, hourly and daily summaries."""
    return _append_in_time_order(spark, data_dir, shared_clock.stream_tiers)


def _merged_until_watermark(source: str, tier: sql.TierSpec) -> str:
    return f"""(
        SELECT window_start AS datetime, id, {sql.MERGED_STATS}, {tier.type}::TINYINT AS type
        FROM {sql.select_windowed_rows(source, tier)} WHERE window_start + to_seconds({tier.width}) <= {_FINAL_WATERMARK}
        GROUP BY id, window_start HAVING count(*) >= {tier.gate})"""


STREAM_CASCADE_SQL = f"""
    WITH minutes AS MATERIALIZED ({STREAM_5MIN_SQL}),
         hours AS MATERIALIZED {_merged_until_watermark("minutes", sql.HOURLY_TIER)}
    FROM minutes UNION ALL FROM hours UNION ALL {_merged_until_watermark("hours", sql.DAILY_TIER)}"""


def stream_series_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's 5-minute summaries, each emitted in the poll where its series' watermark closed the window."""
    return _replay_feed(spark, data_dir, series_clock.start_series_rollup).read(
        "summaries"
    )


def stream_window_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5-minute windows closed by each poll, with their outcomes and deleted row counts."""
    return _replay_feed(spark, data_dir, series_clock.start_closure_audit).read("audit")


def stream_discarded_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's dead-letter records: readings dropped without being summarised, with the reason."""
    return _replay_feed(spark, data_dir, series_clock.start_dead_letters).read(
        "dead_letters"
    )


def stream_dedup_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed by id and timestamp, quarantining rows where either is null."""
    replay = Replay.by_poll(Tables(spark, data_dir).arrivals)
    store = create_store(spark, "deduplicated")
    replay.play(
        _make_streaming_job(deliveries.start_deduplication, store=store),
        _make_streaming_job(
            deliveries.start_quarantine, location=new_folder_path(spark, "quarantine")
        ),
    )
    return store.read("readings")


STREAM_DEDUP_ARRIVALS_SQL = f"""
    SELECT * FROM arrivals WHERE {sql.KEYS_NOT_NULL}
    QUALIFY row_number() OVER (PARTITION BY id, datetime ORDER BY poll, reference) = 1"""


def stream_revised_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's 5-minute summaries, updated to include late readings rather than drop them."""
    deduplicated_path = new_folder_path(spark, "feed")
    store = create_store(spark, "revised")
    Replay.by_poll(Tables(spark, data_dir).arrivals).play(
        _make_streaming_job(
            deliveries.start_dropping_redeliveries, feed_folder=deduplicated_path
        ),
        lambda feed: deliveries.start_revising(
            read_feed(feed.sparkSession, deduplicated_path, ARRIVALS_SCHEMA),
            store,
            every=NO_TRIGGER_DELAY,
        ),
    )
    return deliveries.read_revised_summaries(store)


STREAM_REVISED_SUMMARIES_SQL = f"""
    SELECT window_start AS datetime, id, {sql.TEMPERATURE_STATS}, 1::TINYINT AS type, count(*) AS n, max(poll) AS last_poll
    FROM {sql.select_windowed_rows(sql.FIRST_DELIVERIES)} WHERE is_member GROUP BY id, window_start HAVING n >= 54"""


def stream_range_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed readings outside the min/max range of their series' latest stored daily summary."""
    start = partial(
        deliveries.start_range_alerts, summaries=Tables(spark, data_dir).summaries
    )
    return _replay_feed(spark, data_dir, start).read("alerts")


STREAM_RANGE_ALERTS_SQL = f"""
    SELECT a.*, b.datetime::DATE AS baseline_day, if(temperature < minimum, 'low', 'high') AS side,
           if(temperature < minimum, minimum, maximum) AS bound
    FROM {sql.FIRST_DELIVERIES} a
    JOIN (
        FROM {sql.select_summaries_by_type(3)} WHERE minimum IS NOT NULL AND maximum IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY datetime DESC, reference DESC) = 1) b ON b.id = a.id
    WHERE a.datetime IS NOT NULL AND (temperature < minimum OR temperature > maximum)"""


def stream_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions during which each series in the feed reported at least once a minute."""
    return _replay_feed(spark, data_dir, activity.start_session_tracking).read(
        "sessions"
    )


STREAM_ACTIVITY_SESSIONS_SQL = f"""
    WITH marked AS (
        SELECT *, datetime > lag(datetime) OVER (PARTITION BY id ORDER BY datetime) + to_seconds(60) AS begins
        FROM arrivals WHERE {sql.KEYS_NOT_NULL})
    SELECT id, min(datetime) AS session_start, max(datetime) AS session_end, count(*) AS n
    FROM (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY id ORDER BY datetime) AS spell FROM marked)
    GROUP BY id, spell"""


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert each time a series is inactive for ten minutes, measured by poll delivery time."""
    tables = Tables(spark, data_dir)
    output_path = new_folder_path(spark, "silences")
    replay = Replay.by_poll(
        activity.with_logged_clock(tables.arrivals, tables.poll_log)
    )

    def build_alerts(arrivals: DataFrame) -> DataFrame:
        return activity.detect_silent_series(arrivals).select(
            "id", "last_poll", "last_reading", "readings"
        )

    replay.play(
        lambda arrivals: start_appending(
            build_alerts(arrivals), output_path, NO_TRIGGER_DELAY
        )
    )
    return read_table(spark, output_path, build_alerts(replay.stream).schema)


# Spark truncates watermarks to millisecond precision.
STREAM_SILENCE_ALERTS_SQL = """
    WITH timed AS MATERIALIZED (
        SELECT *, coalesce(
            (SELECT max(delivered_at) FROM poll_log l WHERE l.poll <= a.poll),
            (SELECT min(delivered_at) FROM poll_log)) AS received
        FROM arrivals a),
    marked AS (
        SELECT *, received > lag(received) OVER (PARTITION BY id ORDER BY received) + to_minutes(10) AS begins
        FROM timed WHERE id IS NOT NULL)
    SELECT id, max(poll) AS last_poll, max(datetime) AS last_reading, count(*) AS readings
    FROM (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY id ORDER BY received) AS spell FROM marked)
    GROUP BY id, spell
    HAVING max(received) + to_minutes(10) <= (SELECT date_trunc('millisecond', max(received)) FROM timed)"""


def stream_ingest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the lines in two batches, with a restart between them, and return the per-file ingestion ledger."""
    replay = Replay(
        Tables(spark, data_dir).reading_lines, "IF(xxhash64(line_id) < 0, 1, 2)"
    )
    return ingest.read_file_ledger(
        _replay_with_restart(
            replay, create_store(spark, "ingested"), ingest.start_ingestion
        )
    )


STREAM_INGEST_LINES_SQL = f"""
    SELECT file_name, count(*) AS n, count(*) FILTER (status = 'ok') AS accepted, n - accepted AS quarantined,
           count(DISTINCT id) AS series, min(datetime) AS earliest, max(datetime) AS latest
    FROM {sql.PARSED_LINES} GROUP BY file_name"""


def _make_streaming_job(
    start: Callable[..., StreamingQuery], **target: TableStore | str
) -> StreamingJob:
    return partial(start, **target, every=NO_TRIGGER_DELAY)


def _replay_feed(
    spark: SparkSession, data_dir: str, start: Callable[..., StreamingQuery]
) -> TableStore:
    store = create_store(spark, "stream")
    Replay.by_poll(Tables(spark, data_dir).arrivals).play(
        _make_streaming_job(start, store=store)
    )
    return store


def _replay_with_restart(
    replay: Replay, store: TableStore, start: Callable[..., StreamingQuery]
) -> TableStore:
    replay.play(
        _make_streaming_job(start, store=store), deliveries=replay.remaining // 2
    )
    reopened_store = reopen_store(store)
    replay.play(_make_streaming_job(start, store=reopened_store))
    return reopened_store


def _append_in_time_order(
    spark: SparkSession, data_dir: str, rollup: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    replay = Replay.in_time_order(Tables(spark, data_dir).readings)
    output_path = new_folder_path(spark, "summaries")
    replay.play(
        lambda readings: start_appending(
            rollup(readings), output_path, NO_TRIGGER_DELAY
        )
    )
    return read_table(spark, output_path, build_schema(*SUMMARY_FIELDS))
