"""Batch lookup queries, where each request selects one series over a time range."""

from pyspark.sql import DataFrame, SparkSession

from tierfold.queries import fragments as sql
from tierfold.reports import lookups
from tierfold.sources.tables import Tables

_WEIGHTED = f"""(
    SELECT * FROM (
        SELECT id, datetime, 0::TINYINT AS type, 5 AS weight,
               temperature AS average, temperature AS minimum, temperature AS maximum
        FROM readings
        UNION ALL
        SELECT id, datetime, type, [300, 3600, 86400][type], average, minimum, maximum FROM summaries)
    WHERE {sql.KEYS_NOT_NULL} AND average IS NOT NULL)"""
_WEIGHTED_FIGURES = f"""
    coalesce(sum(weight), 0)::BIGINT AS weight_seconds,
    {sql.half_up("fsum(weight * average) / sum(weight)")} AS average,
    min(minimum) AS minimum, max(maximum) AS maximum"""


def slice_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw readings matching each lookup."""
    tables = Tables(spark, data_dir)
    return lookups.lookup_readings(tables.lookups, tables.readings)


SLICE_READINGS_SQL = """
    SELECT lookup_id, r.* FROM lookups l
    JOIN readings r ON l.type = 0 AND r.id = l.id AND datetime BETWEEN range_start AND range_end"""


def slice_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summaries matching each lookup at the requested resolution."""
    tables = Tables(spark, data_dir)
    return lookups.lookup_summaries(tables.lookups, tables.summaries)


SLICE_SUMMARIES_SQL = """
    SELECT lookup_id, s.* FROM lookups l
    JOIN summaries s ON s.type = l.type AND s.id = l.id AND datetime BETWEEN range_start AND range_end"""


def range_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lookup's time-weighted mean, minimum and maximum from retained data at all resolutions."""
    tables = Tables(spark, data_dir)
    return lookups.lookup_statistics(tables.lookups, tables.readings, tables.summaries)


RANGE_STATISTICS_SQL = f"""
    SELECT lookup_id, count(weight) AS n, {_WEIGHTED_FIGURES}
    FROM lookups l LEFT JOIN {_WEIGHTED} w ON w.id = l.id AND datetime BETWEEN range_start AND range_end
    GROUP BY lookup_id"""


def daily_view_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily statistics per series up to the latest reading, including days not yet rolled up."""
    tables = Tables(spark, data_dir)
    return lookups.compute_daily_stats_to_date(tables.readings, tables.summaries)


DAILY_VIEW_TO_DATE_SQL = f"""
    SELECT id, datetime::DATE AS day, {_WEIGHTED_FIGURES}, min(type) AS finest_type FROM {_WEIGHTED} GROUP BY 1, 2"""
