"""Reports on the permanently retained daily summaries."""

from pyspark.sql import DataFrame, SparkSession

from tierfold.queries import fragments as sql
from tierfold.reports import daily
from tierfold.sources.tables import Tables


def daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of each series' daily summaries."""
    return daily.compute_daily_coverage(Tables(spark, data_dir).summaries)


DAILY_COVERAGE_SQL = """
    WITH present AS (SELECT DISTINCT id, datetime::DATE AS day, true AS found FROM summaries WHERE type = 3),
    calendar AS (
        SELECT id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM present GROUP BY id),
    runs AS (
        SELECT *, day - (row_number() OVER (PARTITION BY id, found ORDER BY day))::INTEGER AS run
        FROM calendar LEFT JOIN present USING (id, day))
    SELECT id, min(day) AS first_day, max(day) AS last_day, count(found) AS days_present,
           count(*) - count(found) AS days_missing, max(days) FILTER (found) AS longest_streak,
           coalesce(max(days) FILTER (found IS NULL), 0) AS longest_gap, count(found) / count(*) AS coverage
    FROM (SELECT *, count(*) OVER (PARTITION BY id, found, run) AS days FROM runs) GROUP BY id"""


def fleet_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all series by day: the distribution of sensor averages and the overall minimum and maximum."""
    return daily.compute_fleet_daily_stats(Tables(spark, data_dir).summaries)


FLEET_DAILY_SUMMARY_SQL = f"""
    SELECT * EXCLUDE (coldest, hottest) REPLACE (coldest AS minimum, hottest AS maximum)
    FROM (
        SELECT day, count(*) AS series, {sql.select_statistics("d.average")},
               min(d.minimum) AS coldest, max(d.maximum) AS hottest
        FROM {sql.DAILY_SUMMARIES} d GROUP BY day)"""


def daily_moving_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 7-day statistics and the day-over-day change for each series."""
    return daily.compute_rolling_weekly_stats(Tables(spark, data_dir).summaries)


DAILY_MOVING_STATISTICS_SQL = f"""
    SELECT d.id, d.day, count(*) AS days, {sql.half_up("avg(w.average)")} AS week_average,
           min(w.minimum) AS week_minimum, max(w.maximum) AS week_maximum,
           {sql.half_up("max(d.average - w.average) FILTER (w.day = d.day - 1)")} AS day_change
    FROM {sql.DAILY_SUMMARIES} d JOIN {sql.DAILY_SUMMARIES} w ON w.id = d.id AND w.day BETWEEN d.day - 6 AND d.day
    GROUP BY d.id, d.day"""


def hottest_series_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten series by maximum temperature for each day."""
    return daily.get_hottest_series(Tables(spark, data_dir).summaries)


HOTTEST_SERIES_PER_DAY_SQL = f"""
    SELECT day, (row_number() OVER (PARTITION BY day ORDER BY maximum DESC, id))::INTEGER AS place, id, maximum, average
    FROM {sql.select_latest_daily_summaries("maximum")} QUALIFY place <= 10"""


def fill_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily averages with gaps of up to three days interpolated and flagged."""
    return daily.interpolate_gaps(Tables(spark, data_dir).summaries)


FILL_MISSING_DAYS_SQL = f"""
    WITH pairs AS (
        SELECT id, day, average, day - lag(day) OVER own AS apart, lag(average) OVER own AS earlier
        FROM {sql.DAILY_SUMMARIES} WINDOW own AS (PARTITION BY id ORDER BY day))
    SELECT id, day, average, false AS filled FROM pairs
    UNION ALL
    SELECT id, day - back, {sql.half_up("(earlier * back + average * (apart - back)) / apart")}, true
    FROM (SELECT *, unnest(range(1, apart))::INTEGER AS back FROM pairs WHERE apart <= 4)"""


def anomalous_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers in each series' daily averages, using a robust z-score (median absolute deviation)."""
    return daily.detect_anomalies(Tables(spark, data_dir).summaries)


ANOMALOUS_DAYS_SQL = f"""
    SELECT *, 0.6745 * (average - baseline) / spread AS score
    FROM (
        SELECT *, median(abs(average - baseline)) OVER (PARTITION BY id) AS spread
        FROM (
            SELECT id, day, average, median(average) OVER (PARTITION BY id) AS baseline
            FROM {sql.DAILY_SUMMARIES} QUALIFY count(*) OVER (PARTITION BY id) >= 14))
    WHERE spread >= 0.000001 AND abs(score) > 3.5"""
