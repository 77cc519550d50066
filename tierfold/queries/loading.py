"""Ingestion and export queries: parse, merge, upsert and export."""

from pyspark.sql import DataFrame, SparkSession

from tierfold.operators.rollup import rollup_readings
from tierfold.plans.ingest import (
    compact_with_text_times,
    merge_feed_into_store,
    stage_lines,
)
from tierfold.plans.summary_table import upsert_into_copy
from tierfold.queries import fragments as sql
from tierfold.queries.targets import create_store
from tierfold.sources.csv_export import read_export, write_export
from tierfold.sources.lines import split_lines
from tierfold.sources.tables import TIME_FORMAT, Tables
from tierfold.workspace import new_folder_path

LOGGER_TIME_FORMATS = (TIME_FORMAT, "yyyy-MM-dd HH:mm:ss", "dd/MM/yyyy HH:mm")


def ingest_reading_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid logger lines as readings, quarantine the rest, and return each line's status and typed fields."""
    parsed_df, staged_change = stage_lines(
        create_store(spark, "ingested"), Tables(spark, data_dir).reading_lines
    )
    staged_change.commit()
    return parsed_df.drop("line")


INGEST_READING_LINES_SQL = f"SELECT * FROM {sql.PARSED_LINES}"


def compact_text_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse logger timestamps in any of three formats and return each line's 5-minute compaction outcome."""
    fields_df = split_lines(Tables(spark, data_dir).reading_lines)
    store = create_store(spark, "text-times")
    outcomes_df = compact_with_text_times(
        store, fields_df, "time_text", LOGGER_TIME_FORMATS
    )
    return outcomes_df.select("line_id", "id", "time_text", "datetime", "fate")


COMPACT_TEXT_TIMES_SQL = f"""
    WITH typed AS (
        SELECT *, coalesce(
            {sql.TIME_IN_TENTHS},
            {sql.parse_timestamp_strict("time_text", "%Y-%m-%d %H:%M:%S")},
            {sql.parse_timestamp_strict("time_text", "%d/%m/%Y %H:%M")}) AS datetime
        FROM {sql.THREE_FIELD_LINES}),
    placed AS (
        SELECT *, {sql.floor_timestamp("datetime", 300)} AS opened, datetime <= opened + to_seconds(295) AS inside,
               max(datetime) OVER (PARTITION BY id) - to_seconds(295) AS reached
        FROM typed)
    SELECT line_id, id, time_text, datetime, CASE
        WHEN datetime IS NULL THEN 'unparsed'
        WHEN datetime > {sql.floor_timestamp("reached", 300)} + to_seconds(295) THEN 'waiting'
        WHEN inside AND count(*) FILTER (inside) OVER (PARTITION BY id, opened) >= 54 THEN 'summarised'
        ELSE 'discarded' END AS fate
    FROM placed"""


def merge_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the readings table, deduplicating redeliveries by row key."""
    tables = Tables(spark, data_dir)
    return merge_feed_into_store(
        create_store(spark, "merged"), tables.arrivals, tables.readings
    )


MERGE_ARRIVALS_SQL = f"""
    SELECT merged.*, (SELECT count(*) FROM arrivals a WHERE a.reference = merged.reference) AS deliveries
    FROM (
        SELECT *, NULL::INTEGER AS first_poll FROM readings
        UNION ALL
        SELECT * FROM {sql.FIRST_DELIVERIES} WHERE reference NOT IN (SELECT reference FROM readings)) merged"""


def upsert_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new 5-minute summaries into a copy of the summary table, keeping one row per window."""
    tables = Tables(spark, data_dir)
    merged_df = upsert_into_copy(
        rollup_readings(tables.readings),
        tables.summaries,
        new_folder_path(spark, "summaries"),
    )
    return merged_df.drop("reference")


UPSERT_SUMMARIES_SQL = f"""
    WITH new AS MATERIALIZED {sql.select_rollup("readings")}
    SELECT *, 'replaced' AS action FROM new SEMI JOIN summaries USING (id, type, datetime)
    UNION ALL
    SELECT *, 'inserted' FROM new ANTI JOIN summaries USING (id, type, datetime)
    UNION ALL
    SELECT * EXCLUDE (reference), 'kept' FROM summaries ANTI JOIN new USING (id, type, datetime)
    QUALIFY row_number() OVER (PARTITION BY id, type, datetime ORDER BY reference DESC) = 1"""


def export_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the summary table as CSV partitioned by resolution and month, then read it back."""
    export_dir = new_folder_path(spark, "export")
    write_export(Tables(spark, data_dir).summaries, export_dir)
    return read_export(spark, export_dir)


EXPORT_SUMMARIES_SQL = f"""
    SELECT reference, id, {sql.LABEL_OF_TYPE} AS resolution, strftime(datetime, '%Y-%m') AS month,
           {sql.format_iso_timestamp("datetime")} AS window_start,
           {sql.format_iso_timestamp("datetime + to_seconds([295, 3300, 82800][type])")} AS window_end,
           average, variance, minimum, first_quartile, median, third_quartile, maximum
    FROM summaries"""
