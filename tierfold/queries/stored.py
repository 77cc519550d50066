"""Reporting and validation queries on the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from tierfold.operators.repeats import deduplicate_summaries
from tierfold.queries import fragments as sql
from tierfold.queries.targets import write_and_read_back
from tierfold.reports import stored
from tierfold.sources.tables import Tables

_PERIOD_START = f"time_bucket({sql.WIDTH_OF_TYPE}, datetime, TIMESTAMP '1970-01-01')"


def series_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored time range and count of closed windows pending compaction, per series and resolution."""
    tables = Tables(spark, data_dir)
    return stored.find_pending_work(tables.readings, tables.summaries)


SERIES_EXTENTS_SQL = f"""
    WITH spans AS (
        SELECT id, type, count(*) AS n, min(datetime) AS earliest, max(datetime) AS latest
        FROM (SELECT id, 0::TINYINT AS type, datetime FROM readings UNION ALL SELECT id, type, datetime FROM summaries)
        WHERE {sql.KEYS_NOT_NULL} GROUP BY ALL),
    closing AS (
        {sql.select_window_audit("readings")}
        UNION ALL {sql.select_window_audit(sql.select_summaries_by_type(1), sql.HOURLY_TIER)}
        UNION ALL {sql.select_window_audit(sql.select_summaries_by_type(2), sql.DAILY_TIER)})
    SELECT s.*, count(window_end) AS closed_windows, max(window_end) AS cutoff
    FROM spans s LEFT JOIN closing c ON c.id = s.id AND c.type = s.type + 1 GROUP BY ALL"""


def distinct_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate identical summaries and count the versions of each window to expose conflicts."""
    return write_and_read_back(
        deduplicate_summaries(Tables(spark, data_dir).summaries), "summaries"
    )


DISTINCT_SUMMARIES_SQL = """
    SELECT *, count(*) OVER (PARTITION BY id, type, datetime) AS versions
    FROM (SELECT min(reference) AS reference, * EXCLUDE (reference), count(*) AS copies FROM summaries GROUP BY ALL)"""


def validate_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all violations of the summary table's invariants."""
    return write_and_read_back(
        stored.find_invariant_violations(Tables(spark, data_dir).summaries),
        "violations",
    )


VALIDATE_SUMMARIES_SQL = " UNION ALL ".join(
    f"SELECT reference, '{violation}' AS problem, id, type, datetime FROM summaries s WHERE {condition}"
    for violation, condition in {
        "repeated_key": """EXISTS (
            FROM summaries o
            WHERE o.id = s.id AND o.type = s.type AND o.datetime = s.datetime AND o.reference <> s.reference)""",
        "covered": f"""EXISTS (
            FROM (SELECT *, datetime + {sql.WIDTH_OF_TYPE} AS ends FROM summaries) o
            WHERE o.id = s.id AND o.type > s.type AND s.datetime >= o.datetime AND s.datetime < o.ends)""",
        "misaligned": f"datetime <> {_PERIOD_START}",
        "null_statistic": "average + variance + minimum + first_quartile + median + third_quartile + maximum IS NULL",
        "negative_variance": "variance < 0",
        "out_of_order": "first_quartile > median OR median > third_quartile OR minimum > maximum",
        "outside_extremes": " OR ".join(
            f"minimum - {column} > 0.051 OR {column} - maximum > 0.051"
            for column in ("average", "first_quartile", "median", "third_quartile")
        ),
    }.items()
)


def stitched_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine mixed-resolution summaries into one timeline per series and report its gaps."""
    return stored.build_timeline(Tables(spark, data_dir).summaries)


STITCHED_TIMELINE_SQL = f"""
    WITH periods AS (
        SELECT *, {_PERIOD_START} AS period_start, period_start + {sql.WIDTH_OF_TYPE} AS period_end FROM summaries
        QUALIFY row_number() OVER (PARTITION BY id, type, period_start ORDER BY reference DESC) = 1)
    SELECT id, period_start, period_end, type, average, minimum, maximum,
           epoch(period_start - lag(period_end) OVER (PARTITION BY id ORDER BY period_start))::BIGINT AS gap_seconds
    FROM periods p
    WHERE NOT EXISTS (
        FROM periods o
        WHERE o.id = p.id AND o.type > p.type AND o.period_start <= p.period_start AND o.period_end >= p.period_end)"""


def latest_series_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' latest reading, latest summary and the lag between them."""
    tables = Tables(spark, data_dir)
    return stored.get_latest_state(tables.readings, tables.summaries)


LATEST_SERIES_STATE_SQL = f"""
    SELECT id, r.datetime AS reading_time, temperature, s.datetime AS summary_time, type AS summary_type, average,
           (epoch_us(r.datetime) - epoch_us(s.datetime)) / 1e6 AS lag_seconds
    FROM (
        FROM readings WHERE {sql.KEYS_NOT_NULL}
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY datetime DESC, reference DESC) = 1) r
    FULL JOIN (
        FROM summaries QUALIFY row_number() OVER (PARTITION BY id ORDER BY datetime DESC, type, reference DESC) = 1) s
    USING (id)"""
