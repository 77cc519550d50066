"""Streaming sessionization and inactivity detection for each series."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, session_window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, TimestampNTZType

from tierfold.frames import with_columns
from tierfold.functions.time import format_duration, epoch_micros, interval_literal
from tierfold.operators.clocks import get_poll_completion_times
from tierfold.operators.joins import skew_aware_join
from tierfold.operators.sequences import merge_intervals, sessionize
from tierfold.schemas import build_schema
from tierfold.sources.store import Transaction, TableStore
from tierfold.streaming.sinks import EVERY_SECOND, start_committing
from tierfold.workspace import materialise_with_metrics

SESSIONS_SCHEMA = build_schema(
    id=StringType(),
    session_start=TimestampNTZType(),
    session_end=TimestampNTZType(),
    n=LongType(),
)

_SESSION_END_DATE = "string(date(session_end))"


def start_session_tracking(
    arrivals: DataFrame,
    store: TableStore,
    gap: timedelta = timedelta(minutes=1),
    every: timedelta = EVERY_SECOND,
) -> StreamingQuery:
    """Maintain the ``sessions`` table, starting a new session when a series is inactive for longer than ``gap``.

    Each micro-batch is sessionized and merged with stored sessions of the same series that are at
    most ``gap`` away. The table is partitioned by session end date, and only partitions containing a
    superseded session are rewritten. Late data is never dropped, so a late row can extend a session
    or merge two.
    """
    store.declare(sessions=SESSIONS_SCHEMA)
    first_day_sql = f"string(date(min(session_start) - {interval_literal(gap)}))"

    def stage_batch(batch: DataFrame) -> Transaction:
        txn = store.begin()
        new_sessions, metrics = materialise_with_metrics(
            sessionize(batch, gap), first=first_day_sql
        )
        if metrics["first"] is None:
            return txn
        stored_sessions = store.read(
            "sessions",
            [day for day in store.parts("sessions") if day >= metrics["first"]],
        )
        affected, affected_metrics = materialise_with_metrics(
            _find_mergeable_sessions(stored_sessions, new_sessions, gap),
            days=f"collect_set({_SESSION_END_DATE})",
        )
        merged, metrics = materialise_with_metrics(
            merge_intervals(affected.union(new_sessions), gap),
            days=f"collect_set({_SESSION_END_DATE})",
        )
        for day in {*affected_metrics["days"], *metrics["days"]}:
            day_sessions = merged.filter(f"{_SESSION_END_DATE} = '{day}'")
            if day in affected_metrics["days"]:
                unchanged = store.read("sessions", [day]).join(
                    affected, ["id", "session_start"], "left_anti"
                )
                txn.replace("sessions", unchanged.unionByName(day_sessions), day)
            else:
                txn.append("sessions", day_sessions, day)
        return txn

    return start_committing(arrivals, store, stage_batch, every)


def _find_mergeable_sessions(
    stored_sessions: DataFrame, new_sessions: DataFrame, gap: timedelta
) -> DataFrame:
    """Return stored sessions that overlap or are within ``gap`` of a new session in the same series."""
    window_spec = "PARTITION BY id ORDER BY session_start"
    with_neighbours = with_columns(
        with_columns(stored_sessions, is_new="false").unionByName(
            with_columns(new_sessions, is_new="true")
        ),
        before=f"max(IF(is_new, session_end, NULL)) OVER ({window_spec})",
        after=f"min(IF(is_new, session_start, NULL)) OVER ({window_spec} DESC)",
    )
    within_gap = f"session_start <= before + {interval_literal(gap)} OR after <= session_end + {interval_literal(gap)}"
    return with_neighbours.filter(f"NOT is_new AND ({within_gap})").select(
        *SESSIONS_SCHEMA.names
    )


def with_wall_clock(arrivals: DataFrame) -> DataFrame:
    """Add a ``received`` processing-time column to a live stream.

    A heartbeat row with a null id is added every second, so the watermark advances even if the feed is idle.
    """
    heartbeats = arrivals.sparkSession.readStream.load(
        format="rate", rowsPerSecond=1, numPartitions=1
    ).select()
    return with_columns(
        arrivals.unionByName(heartbeats, allowMissingColumns=True),
        received="current_timestamp()",
    )


def with_logged_clock(arrivals: DataFrame, poll_log: DataFrame) -> DataFrame:
    """Add ``received`` times from ``poll_log`` to a recorded feed. Polls predating the log use its earliest time."""
    timestamped = skew_aware_join(
        arrivals, get_poll_completion_times(poll_log, arrivals), ["poll"], "left"
    )
    earliest_delivery = poll_log.selectExpr("min(delivered_at)").scalar()
    timestamped = timestamped.withColumn(
        "delivered_at", coalesce("delivered_at", earliest_delivery)
    )
    return timestamped.selectExpr(
        *arrivals.columns,
        f"timestamp_micros({epoch_micros('delivered_at')}) AS received",
    )


def detect_silent_series(
    stream: DataFrame, timeout: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Return an append-mode stream with one alert each time a series has been inactive for ``timeout``.

    An inactive series never closes its open windows. Sensor clocks are not comparable, so inactivity
    is measured on the ``received`` column added by ``with_wall_clock``. Each alert describes the
    session that ended; a series that resumes and stops again triggers another alert.
    """
    sessions = (
        stream.withWatermark("received", "0 seconds")
        .groupBy("id", session_window("received", format_duration(timeout)))
        .agg(
            F.max("received").alias("last_received"),
            F.max("poll").alias("last_poll"),
            F.max("datetime").alias("last_reading"),
            count("id").alias("readings"),
        )
    )
    # Drop rows with a null id only after they have advanced the watermark.
    return sessions.filter("readings > 0").selectExpr(
        "id",
        "last_received",
        "session_window.end AS raised_at",
        "last_poll",
        "last_reading",
        "readings",
    )
