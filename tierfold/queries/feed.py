"""Queries on late-arriving data in the recorded feed and its downstream impact."""

from pyspark.sql import DataFrame, SparkSession

from tierfold.operators.clocks import estimate_clock_offsets, add_server_time
from tierfold.queries import fragments as sql
from tierfold.queries.targets import write_and_read_back
from tierfold.reports import feed
from tierfold.sources.tables import Tables


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lateness per poll, relative to the latest event time already seen for each series."""
    tables = Tables(spark, data_dir)
    return feed.compute_lateness(tables.readings, tables.arrivals)


ARRIVAL_LATENESS_SQL = f"""
    WITH timed AS (
        SELECT *, (epoch_us(greatest(
            (SELECT max(r.datetime) FROM readings r WHERE r.id = a.id),
            (SELECT max(e.datetime) FROM arrivals e WHERE e.id = a.id AND e.poll < a.poll)
        )) - epoch_us(datetime)) / 1e6 AS lateness
        FROM arrivals a WHERE {sql.KEYS_NOT_NULL})
    SELECT poll,
           CASE WHEN lateness IS NULL OR lateness < 0 THEN 'on_time' WHEN lateness < 300 THEN 'under_5min'
                WHEN lateness < 3600 THEN 'under_1h' WHEN lateness < 86400 THEN 'under_1d' ELSE 'older' END AS band,
           count(*) AS n, count(DISTINCT id) AS series, max(lateness) FILTER (lateness >= 0) AS max_lateness
    FROM timed GROUP BY 1, 2"""


def watermark_delay_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings that global and per-series watermarks would drop, for delays of up to a day."""
    return feed.compare_delays(Tables(spark, data_dir).arrivals)


WATERMARK_DELAY_SIZING_SQL = f"""
    WITH delivered AS (FROM arrivals WHERE {sql.KEYS_NOT_NULL}),
    clocked AS MATERIALIZED (
        SELECT {sql.floor_timestamp("datetime", 300)} + to_minutes(5) AS due,
               (SELECT max(e.datetime) FROM delivered e WHERE e.poll < a.poll) AS shared,
               (SELECT max(e.datetime) FROM delivered e WHERE e.poll < a.poll AND e.id = a.id) AS own
        FROM delivered a)""" + " UNION ALL ".join(
    f"""
    SELECT {delay} AS delay_minutes, count(*) AS n,
           count(*) FILTER (due + to_minutes({delay}) <= shared) AS dropped_shared,
           count(*) FILTER (due + to_minutes({delay}) <= own) AS dropped_per_series
    FROM clocked""" for delay in (0, 5, 15, 60, 360, 1440)
)


def stale_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored summaries of any tier whose period has since received late readings."""
    tables = Tables(spark, data_dir)
    return feed.find_outdated_summaries(tables.summaries, tables.arrivals)


STALE_SUMMARIES_SQL = f"""
    SELECT s.reference, s.id, type, s.datetime, count(*) AS late_rows, min(poll) AS first_poll,
           count(*) FILTER (temperature < minimum OR temperature > maximum) AS beyond_extremes
    FROM summaries s JOIN {sql.FIRST_DELIVERIES} a
      ON a.id = s.id AND a.datetime >= s.datetime AND a.datetime < s.datetime + {sql.WIDTH_OF_TYPE}
    GROUP BY ALL"""


def align_sensor_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align readings to server time so series can share windows, and write the readings and clock offsets."""
    tables = Tables(spark, data_dir)
    offsets = write_and_read_back(
        estimate_clock_offsets(tables.arrivals, tables.poll_log), "clock-offsets"
    )
    return write_and_read_back(
        add_server_time(tables.readings, offsets), "aligned-readings"
    )


ALIGN_SENSOR_CLOCKS_SQL = f"""
    WITH leads AS (
        SELECT id,
               epoch_us(newest) - (SELECT epoch_us(max(delivered_at)) FROM poll_log l WHERE l.poll <= a.poll) AS micros
        FROM (SELECT id, poll, max(datetime) AS newest FROM {sql.FIRST_DELIVERIES} GROUP BY ALL) a),
    offsets AS (SELECT id, 15 * round(median(micros) / 900e6)::BIGINT AS offset_minutes FROM leads GROUP BY id)
    SELECT readings.*, offset_minutes, datetime - to_minutes(offset_minutes) AS server_time
    FROM readings LEFT JOIN offsets USING (id)"""
