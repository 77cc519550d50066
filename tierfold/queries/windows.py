"""Diagnostic queries for windows, completeness thresholds and the resulting loss of data and accuracy."""

from pyspark.sql import DataFrame, SparkSession

from tierfold.operators.windows import add_window_bounds
from tierfold.queries import fragments as sql
from tierfold.reports import windows
from tierfold.sources.tables import Tables


def assign_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its 5-minute, hourly and daily bounds, and whether it falls in a window or a gap."""
    window_columns = (
        "window_start",
        "window_end",
        "is_member",
        "hour_start",
        "hour_end",
        "day_start",
        "day_end",
    )
    return add_window_bounds(Tables(spark, data_dir).readings).select(
        "reference", "id", "datetime", *window_columns
    )


ASSIGN_WINDOWS_SQL = f"""
    SELECT reference, id, datetime,
           {sql.floor_timestamp("datetime", 300)} AS window_start, window_start + to_seconds(295) AS window_end,
           datetime <= window_end AS is_member,
           {sql.floor_timestamp("datetime", 3600)} AS hour_start, hour_start + to_minutes(55) AS hour_end,
           {sql.floor_timestamp("datetime", 86400)} AS day_start, day_start + to_hours(23) AS day_end
    FROM readings"""


def window_stats_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics for every non-empty 5-minute window, including open and incomplete ones."""
    return windows.preview_windows(Tables(spark, data_dir).readings)


WINDOW_STATS_PREVIEW_SQL = f"""
    SELECT id, window_start, count(*) AS n, count(temperature) AS n_values,
           CASE WHEN NOT closed THEN 'open' WHEN n >= 54 THEN 'complete' ELSE 'short' END AS state, {sql.TEMPERATURE_STATS}
    FROM {sql.WINDOWED_READINGS} WHERE is_member GROUP BY id, window_start, closed"""


def readings_with_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every reading inside a window, with that window's row count and statistics."""
    return windows.with_window_statistics(Tables(spark, data_dir).readings)


READINGS_WITH_WINDOW_STATS_SQL = f"""
    SELECT reference, r.id, datetime, temperature, w.* EXCLUDE (id, n_values, state)
    FROM {sql.WINDOWED_READINGS} r JOIN ({WINDOW_STATS_PREVIEW_SQL}) w ON w.id = r.id AND w.window_start = r.window_start
    WHERE is_member"""


def outlier_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers using each window's interquartile range (IQR), before the raw readings are deleted."""
    return windows.detect_outliers(Tables(spark, data_dir).readings)


OUTLIER_READINGS_SQL = f"""
    SELECT reference, id, datetime, temperature, window_start, if(temperature < q1, 'low', 'high') AS side
    FROM (
        SELECT *, quantile_cont(temperature, 0.25) OVER own AS q1, quantile_cont(temperature, 0.75) OVER own AS q3
        FROM {sql.WINDOWED_READINGS} WHERE is_member AND closed AND members >= 54
        WINDOW own AS (PARTITION BY id, window_start))
    WHERE greatest(q1 - temperature, temperature - q3) > 1.5 * (q3 - q1) + 0.000001"""


def data_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings a compaction pass would summarise, discard or retain, per series and day."""
    return windows.compute_data_loss(Tables(spark, data_dir).readings)


DATA_LOSS_REPORT_SQL = f"""
    SELECT id, datetime::DATE AS day, count(*) AS n,
           count(*) FILTER (is_member AND closed AND members >= 54) AS summarised,
           count(*) FILTER (is_member AND closed AND members < 54) AS lost_short,
           count(*) FILTER (NOT is_member AND window_end + to_seconds(300) <= latest) AS lost_gap,
           n - summarised - lost_short - lost_gap AS retained,
           (lost_short + lost_gap) / n AS loss_share
    FROM {sql.WINDOWED_READINGS} GROUP BY 1, 2"""


def outage_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each series' outages: runs of consecutive empty or incomplete 5-minute windows."""
    return windows.find_outages(Tables(spark, data_dir).readings)


OUTAGE_RUNS_SQL = f"""
    SELECT id, min(window_start) AS run_start, max(window_end) AS run_end, count(*) AS windows,
           count(*) FILTER (n = 0) AS empty_windows, sum(n)::BIGINT AS n
    FROM (
        SELECT *, epoch(window_start) / 300 - row_number() OVER (PARTITION BY id ORDER BY window_start) AS run
        FROM {sql.select_window_audit("readings")} WHERE n < 54)
    GROUP BY id, run"""


def repeat_inflated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find summarised windows with duplicate readings, and flag those that would be incomplete after deduplication."""
    return windows.find_windows_with_duplicates(Tables(spark, data_dir).readings)


REPEAT_INFLATED_WINDOWS_SQL = f"""
    SELECT id, window_start, count(*) AS n, count(DISTINCT datetime) AS distinct_times,
           max(copies) AS most_copies, distinct_times < 54 AS needs_repeats
    FROM (SELECT *, count(*) OVER (PARTITION BY id, datetime) AS copies FROM {sql.WINDOWED_READINGS})
    WHERE is_member AND closed GROUP BY id, window_start HAVING n >= 54 AND most_copies > 1"""


def open_window_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' open window per tier after compaction, including complete windows that cannot close."""
    tables = Tables(spark, data_dir)
    return windows.find_open_windows(tables.readings, tables.summaries)


OPEN_WINDOW_BACKLOG_SQL = sql.PASS_CTES + " UNION ALL ".join(f"""
    SELECT id, {tier.type}::TINYINT AS type, window_start, count(*) AS waiting,
           count(*) FILTER (datetime >= window_start) AS n, greatest({tier.gate} - n, 0) AS missing,
           missing = 0 AS blocked
    FROM (
        SELECT id, datetime, {sql.cutoff("max(datetime) OVER (PARTITION BY id)", tier)}
                             + to_seconds({tier.width - tier.span}) AS window_start
        FROM {sql.select_retained_rows(source, tier)} WHERE {sql.KEYS_NOT_NULL})
    GROUP BY id, window_start""" for source, tier in sql.PASS_TIERS)


def gate_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each tier's accepted windows and lost rows at completeness thresholds from 50% to 100%."""
    tables = Tables(spark, data_dir)
    return windows.compare_completeness_thresholds(tables.readings, tables.summaries)


GATE_SENSITIVITY_SQL = " UNION ALL ".join(
    f"""(
    WITH sizes AS MATERIALIZED (
        SELECT count(*) AS n FROM {sql.select_windowed_rows(source, tier)} WHERE is_member AND closed GROUP BY id, window_start)
    SELECT {tier.type}::TINYINT AS type, gate_percent, gate,
           (SELECT count(*) FROM sizes) AS windows,
           (SELECT count(*) FROM sizes WHERE n >= gate) AS accepted,
           (SELECT coalesce(sum(n), 0) FROM sizes WHERE n < gate)::BIGINT AS rows_lost
    FROM (
        SELECT gate_percent, ceil({expected_rows} * gate_percent / 100)::INTEGER AS gate
        FROM unnest([50, 60, 70, 80, 90, 95, 100]) percents(gate_percent)))"""
    for source, tier, expected_rows in (
        ("readings", sql.FIVE_MINUTE_TIER, 60),
        (sql.select_summaries_by_type(1), sql.HOURLY_TIER, 12),
        (sql.select_summaries_by_type(2), sql.DAILY_TIER, 24),
    )
)


def rollup_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly rollups (means of means) with the exact statistics of the raw readings."""
    return windows.compute_tiering_error(Tables(spark, data_dir).readings)


ROLLUP_ERROR_REPORT_SQL = f"""
    SELECT t.id, hour_start, t.average AS tiered_average, t.variance AS tiered_variance, t.median AS tiered_median,
           r.average AS true_average, r.variance AS true_variance, r.median AS true_median
    FROM {sql.select_rollup(sql.select_rollup("readings"), sql.HOURLY_TIER)} t
    JOIN (
        SELECT id, {sql.floor_timestamp("datetime", 3600)} AS hour_start, {sql.TEMPERATURE_STATS}
        FROM {sql.WINDOWED_READINGS} WHERE is_member AND closed AND members >= 54 GROUP BY 1, 2) r
      ON r.id = t.id AND hour_start = t.datetime"""
