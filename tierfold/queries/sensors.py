"""Data quality checks on each sensor's raw readings."""

from pyspark.sql import DataFrame, SparkSession

from tierfold.operators.sampling import resample
from tierfold.queries import fragments as sql
from tierfold.reports import sensors
from tierfold.sources.tables import Tables


def reading_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, duplicates, conflicts, misaligned timestamps and out-of-order readings per series."""
    return sensors.profile_data_quality(Tables(spark, data_dir).readings)


READING_QUALITY_PROFILE_SQL = f"""
    SELECT id, count(*) AS n, n - count(datetime) AS null_datetimes, n - count(temperature) AS null_temperatures,
           count(datetime) - count(DISTINCT datetime) AS repeated_rows,
           count(DISTINCT datetime) FILTER (temperatures > 1) AS conflicting_times,
           count(*) FILTER (datetime <> {sql.floor_timestamp("datetime", 5)}) AS off_slot,
           count(*) FILTER (datetime > {sql.floor_timestamp("datetime", 300)} + to_seconds(295)) AS gap_rows,
           count(*) FILTER (datetime < reached) AS out_of_order
    FROM (
        SELECT *, count(DISTINCT temperature) OVER (PARTITION BY id, datetime) AS temperatures,
               max(datetime) OVER (PARTITION BY id ORDER BY reference) AS reached
        FROM readings)
    GROUP BY id"""


def cadence_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each series' reporting interval and flag series too slow to meet the completeness threshold."""
    return sensors.compute_cadence(Tables(spark, data_dir).readings)


CADENCE_PROFILE_SQL = f"""
    SELECT id, count(*) AS intervals, min(step) AS shortest, quantile_cont(step, 0.5) AS median_interval,
           quantile_cont(step, 0.95) AS p95_interval, max(step) AS longest,
           avg((step = 5)::INTEGER) AS on_cadence_share, median_interval > 300 / 54 AS too_slow
    FROM (
        SELECT id, (epoch_us(datetime) - lag(epoch_us(datetime)) OVER (PARTITION BY id ORDER BY datetime)) / 1e6 AS step
        FROM (SELECT DISTINCT id, datetime FROM readings WHERE {sql.KEYS_NOT_NULL}))
    WHERE step IS NOT NULL GROUP BY id"""


def stray_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find small clusters of readings more than an hour away from the rest of their series."""
    return sensors.find_isolated_readings(Tables(spark, data_dir).readings)


STRAY_TIMESTAMPS_SQL = f"""
    WITH marked AS (
        SELECT *, datetime > lag(datetime) OVER (PARTITION BY id ORDER BY datetime) + INTERVAL 1 HOUR AS splits
        FROM readings WHERE {sql.KEYS_NOT_NULL}),
    clusters AS (
        SELECT id, min(datetime) AS first_time, max(datetime) AS last_time, count(*) AS n
        FROM (SELECT *, count(*) FILTER (splits) OVER (PARTITION BY id ORDER BY datetime) AS cluster FROM marked)
        GROUP BY id, cluster),
    main AS (FROM clusters QUALIFY row_number() OVER (PARTITION BY id ORDER BY n DESC, first_time DESC) = 1)
    SELECT c.*, if(c.first_time < m.first_time, 'before', 'after') AS side,
           if(side = 'before', epoch_us(m.first_time) - epoch_us(c.last_time),
                               epoch_us(c.first_time) - epoch_us(m.last_time)) // 300000000 AS windows_away
    FROM clusters c JOIN main m ON m.id = c.id WHERE c.n < 54 AND c.first_time <> m.first_time"""


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs in which a sensor reports a constant value for at least the length of one window."""
    return sensors.find_stuck_runs(Tables(spark, data_dir).readings)


STUCK_SENSOR_RUNS_SQL = f"""
    WITH marked AS (
        SELECT *, temperature <> lag(temperature) OVER own
                  OR datetime > lag(datetime) OVER own + to_seconds(60) AS breaks
        FROM readings WHERE {sql.KEYS_NOT_NULL} AND temperature IS NOT NULL
        WINDOW own AS (PARTITION BY id ORDER BY datetime, reference))
    SELECT id, min(datetime) AS run_start, max(datetime) AS run_end, min(temperature) AS temperature, count(*) AS n
    FROM (SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY id ORDER BY datetime, reference) AS run FROM marked)
    GROUP BY id, run HAVING run_end >= run_start + to_seconds(295)"""


def resample_to_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample readings to a 5-second grid, interpolating gaps of up to 30 seconds."""
    return resample(Tables(spark, data_dir).readings)


RESAMPLE_TO_SLOTS_SQL = f"""
    WITH points AS (
        SELECT id, epoch_us(datetime) AS t0, avg(temperature) AS v0
        FROM readings WHERE {sql.KEYS_NOT_NULL} AND temperature IS NOT NULL GROUP BY 1, 2),
    pairs AS (
        SELECT *, lead(t0) OVER own AS t1, lead(v0) OVER own AS v1
        FROM points WINDOW own AS (PARTITION BY id ORDER BY t0))
    SELECT id, make_timestamp(t0) AS slot, {sql.half_up("v0", 2)} AS temperature, true AS observed
    FROM points WHERE t0 % 5000000 = 0
    UNION ALL
    SELECT id, make_timestamp(t), {sql.half_up("v0 + (v1 - v0) * (t - t0) / (t1 - t0)", 2)}, false
    FROM (SELECT *, unnest(range((t0 // 5000000 - 1) * 5000000, t1, 5000000)) AS t FROM pairs WHERE t1 - t0 <= 30000000)
    WHERE t > t0"""
