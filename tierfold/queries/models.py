"""Queries that fit models to the stored summaries."""

from pyspark.sql import DataFrame, SparkSession

from tierfold.models import faults, forecasts, regimes, segments, trends
from tierfold.queries import fragments as sql
from tierfold.queries.targets import create_store, write_and_read_back
from tierfold.sources.tables import Tables


def drift_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each series' daily averages to detect sensor drift."""
    return trends.fit_drift(Tables(spark, data_dir).summaries)


DRIFT_TREND_SQL = f"""
    WITH fitted AS (
        SELECT *, regr_intercept(average, x) OVER own AS a, regr_slope(average, x) OVER own AS b
        FROM (SELECT *, day - min(day) OVER (PARTITION BY id) AS x FROM {sql.DAILY_SUMMARIES})
        WINDOW own AS (PARTITION BY id))
    SELECT id, min(day) AS first_day, count(*) AS days,
           {sql.snap_to_zero("min(a)")} AS intercept, {sql.snap_to_zero("min(b)")} AS slope,
           {sql.snap_to_zero("sqrt(avg(pow(average - a - b * x, 2)))")} AS rmse
    FROM fitted GROUP BY id HAVING count(*) >= 14"""


def diurnal_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a diurnal cycle to each series' hourly summaries."""
    return trends.fit_daily_cycle(Tables(spark, data_dir).summaries)


def level_shift_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each series' daily history at level shifts of two degrees or more."""
    return segments.detect_level_segments(Tables(spark, data_dir).summaries)


def daily_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest next-day forecasts of the daily average on the last four weeks. Save the model and its error."""
    backtest = forecasts.forecast_averages(Tables(spark, data_dir).summaries)
    backtest.save(create_store(spark, "forecast"))
    return backtest.predictions


def missing_day_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each series' risk of an incomplete day over the last four weeks. Save the model and its error."""
    backtest = forecasts.predict_missing_days(Tables(spark, data_dir).summaries)
    backtest.save(create_store(spark, "risk"))
    return backtest.predictions


def series_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the series into five temperature regimes and save the centroids."""
    clusters = regimes.cluster_regimes(Tables(spark, data_dir).summaries)
    write_and_read_back(clusters.centres, "centres")
    return clusters.members


def sensor_fault_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each series for sensor faults relative to all series and save the fitted outlier thresholds."""
    tables = Tables(spark, data_dir)
    result = faults.score_faults(tables.readings, tables.summaries)
    write_and_read_back(result.fences, "fences")
    return result.scores
