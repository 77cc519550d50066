"""End-to-end compaction jobs, with their retention, audit and report queries."""

from pyspark.sql import DataFrame, SparkSession

from tierfold.operators.audit import format_log_lines
from tierfold.operators.retention import compute_cutoffs_from_rows, retained
from tierfold.plans import housekeeping, resumable
from tierfold.plans.backfill import backfill
from tierfold.plans.compaction import compact, stage_pass
from tierfold.plans.passes import dry_run, get_retained_summaries
from tierfold.policy import FIVE_MINUTES
from tierfold.queries import fragments as sql
from tierfold.queries.targets import create_store, reopen_store, write_and_read_back
from tierfold.schemas import SUMMARY_COLUMNS
from tierfold.sources.tables import Tables
from tierfold.workspace import new_folder_path

_AFTER_PASS = f"""(
    {sql.select_retained_rows("hour_inputs", sql.HOURLY_TIER)}
    UNION ALL BY NAME {sql.select_retained_rows("day_inputs", sql.DAILY_TIER)}
    UNION ALL BY NAME {sql.select_summaries_by_type(3)}
    UNION ALL BY NAME {sql.select_rollup("day_inputs", sql.DAILY_TIER)})"""
_AUDIT = " UNION ALL ".join(
    sql.select_window_audit(source, tier) for source, tier in sql.PASS_TIERS
)


def compact_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one pass and return the summary table after every tier has rolled up and purged its input."""
    tables = Tables(spark, data_dir)
    store = create_store(spark, "compacted")
    _, transaction = stage_pass(store, tables.readings, tables.summaries)
    transaction.commit()
    return store.read("summaries").select(*SUMMARY_COLUMNS)


COMPACT_PASS_SQL = f"{sql.PASS_CTES} SELECT * EXCLUDE (reference) FROM {_AFTER_PASS}"


def compact_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ``compact`` job and return its report of rows read, inserted and deleted per tier."""
    tables = Tables(spark, data_dir)
    store = compact(
        spark,
        tables.location("readings"),
        tables.location("summaries"),
        new_folder_path(spark, "compacted"),
    )
    return store.read("report")


COMPACT_RUN_REPORT_SQL = sql.PASS_CTES + " UNION ALL ".join(f"""
    SELECT {tier.type}::TINYINT AS type,
           (SELECT count(*) FROM {source}) AS input_rows,
           (SELECT count(DISTINCT id) FROM {source} WHERE {sql.KEYS_NOT_NULL}) AS series,
           count(*) AS closed_windows,
           count(*) FILTER (status = 'inserted') AS inserted,
           count(*) FILTER (status <> 'inserted') AS rejected,
           coalesce(sum(deleted), 0)::BIGINT AS deleted,
           (SELECT count(*) FROM {sql.select_retained_rows(source, tier)}) AS retained
    FROM {sql.select_window_audit(source, tier)}""" for source, tier in sql.PASS_TIERS)


def compact_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery of a pass that is interrupted twice, and return the new summaries it retains.

    The pass stops after the first tier, and again between the second tier's append and its
    delete. Each restart sees only committed state.
    """
    tables = Tables(spark, data_dir)
    store = create_store(spark, "resumed")
    resumable.begin_pass(store, tables.readings, tables.summaries)
    resumable.append_next_tier(reopen_store(store))
    resumable.finish_pass(reopen_store(store))
    return resumable.read_added_summaries(reopen_store(store)).select(*SUMMARY_COLUMNS)


COMPACT_RESUME_AFTER_STOP_SQL = f"{COMPACT_PASS_SQL} WHERE reference IS NULL"


def compact_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summaries of a second 5-minute pass over the feed, flagging reopened windows."""
    tables = Tables(spark, data_dir)
    return housekeeping.summarise_late_arrivals(
        create_store(spark, "late"), tables.readings, tables.arrivals
    )


COMPACT_LATE_ARRIVALS_SQL = f"""
    WITH second_inputs AS ({sql.select_retained_rows("readings")} UNION ALL SELECT * EXCLUDE (poll) FROM arrivals)
    SELECT s.*,
           coalesce(latest >= s.datetime + to_seconds(295), false) AS reopened,
           f.id IS NOT NULL AS second_summary
    FROM {sql.select_rollup("second_inputs")} s
    LEFT JOIN (SELECT id, max(datetime) AS latest FROM readings GROUP BY id) r ON r.id = s.id
    LEFT JOIN {sql.select_rollup("readings")} f ON f.id = s.id AND f.datetime = s.datetime"""


def backfill_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and compact the readings one calendar day at a time, and return every summary created."""
    tables = Tables(spark, data_dir)
    store = create_store(spark, "backfilled")
    backfill(store, tables.readings, tables.summaries)
    return store.read("appended").select("load_day", *SUMMARY_COLUMNS)


def retain_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the readings retained after purging those in closed windows."""
    readings = Tables(spark, data_dir).readings
    return write_and_read_back(
        retained(readings, compute_cutoffs_from_rows(readings, FIVE_MINUTES)),
        "readings",
    )


RETAIN_READINGS_SQL = f"SELECT * FROM {sql.select_retained_rows('readings')}"


def retain_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the stored summaries retained after purging the inputs of closed hours and days."""
    return write_and_read_back(
        get_retained_summaries(Tables(spark, data_dir).summaries), "summaries"
    )


RETAIN_SUMMARIES_SQL = f"""
    WITH day_inputs AS ({sql.select_summaries_by_type(2)} UNION ALL BY NAME {sql.select_rollup(sql.select_summaries_by_type(1), sql.HOURLY_TIER)})
    {sql.select_retained_rows(sql.select_summaries_by_type(1), sql.HOURLY_TIER)}
    UNION ALL (SELECT * FROM {sql.select_retained_rows("day_inputs", sql.DAILY_TIER)} WHERE reference IS NOT NULL)
    UNION ALL {sql.select_summaries_by_type(3)}"""


def window_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the outcome and deleted row count of every window that a pass closes."""
    tables = Tables(spark, data_dir)
    return write_and_read_back(
        dry_run(tables.readings, tables.summaries).audit, "audit"
    )


WINDOW_AUDIT_SQL = f"{sql.PASS_CTES} {_AUDIT}"


def audit_log_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a pass's audit log as text files, with an outcome line and a deletion line per closed window."""
    tables = Tables(spark, data_dir)
    lines = format_log_lines(dry_run(tables.readings, tables.summaries).audit)
    lines.select("line").write.text(new_folder_path(spark, "log"))
    return lines


AUDIT_LOG_EXPORT_SQL = f"""{sql.PASS_CTES}
    SELECT id, type, window_start, unnest(['outcome', 'deletion']) AS kind,
           unnest([if(status = 'inserted', 'Inserted summary', 'Not enough data'),
                   'Deleted ' || deleted || ' readings'])
               || ' from ' || id || ' for [ ' || {sql.format_iso_timestamp("window_start")} || '; ' || {sql.format_iso_timestamp("window_end")}
               || ' ] (' || {sql.LABEL_OF_TYPE} || ')' AS line
    FROM ({_AUDIT})"""


def archive_purged_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and return the readings that a pass deletes, labelled by whether they were summarised."""
    store = create_store(spark, "archived")
    housekeeping.archive_purged(store, Tables(spark, data_dir).readings)
    return store.read("archive")


ARCHIVE_PURGED_READINGS_SQL = f"""
    SELECT reference, id, datetime, temperature, consumer AS window_start,
           CASE WHEN NOT is_member THEN 'gap' WHEN members >= 54 THEN 'summarised' ELSE 'short' END AS fate
    FROM (SELECT *, if(is_member, window_start, window_start + to_seconds(300)) AS consumer FROM {sql.WINDOWED_READINGS})
    WHERE consumer + to_seconds(295) <= latest"""


def flush_stale_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close the last window of each series that has been inactive for over a day, and report the outcome."""
    return housekeeping.flush_stale(
        create_store(spark, "flushed"), Tables(spark, data_dir).readings
    )


FLUSH_STALE_SERIES_SQL = f"""
    SELECT id, {sql.cutoff("max(latest)")} + to_seconds(5) AS window_start,
           count(*) FILTER (is_member) AS n, count(*) AS deleted,
           if(n >= 54, 'inserted', 'not_enough_data') AS status,
           {sql.select_statistics("if(is_member AND members >= 54, temperature, NULL)")}
    FROM {sql.WINDOWED_READINGS}
    WHERE datetime > {sql.cutoff("latest")}
      AND latest < (SELECT max(datetime) FROM readings WHERE {sql.KEYS_NOT_NULL}) - INTERVAL 24 HOUR
    GROUP BY id"""
