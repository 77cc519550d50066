"""Single-tier rollups and variants with non-standard rules."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tierfold.operators import variants
from tierfold.operators.clipping import clip_windows
from tierfold.operators.rollup import rollup_cascade, rollup_readings, rollup_summaries
from tierfold.operators.windows import filter_by_tier
from tierfold.plans.summary_table import append_to_copy, append_to_table
from tierfold.policy import DAY, FIVE_MINUTES, HOUR, Policy, Tier
from tierfold.queries import fragments as sql
from tierfold.schemas import SUMMARY_COLUMNS
from tierfold.sources.tables import Tables, as_readings
from tierfold.workspace import new_folder_path

FINE_POLICY = Policy.from_widths(
    FIVE_MINUTES.slot, [timedelta(minutes=width) for width in (1, 15, 60, 360)]
)
SPARSE_DAY = Tier(1, width=timedelta(days=1), slot=timedelta(seconds=5), gate=3)


def rollup_5min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one summary per series and closed, complete 5-minute window to a summary table."""
    rollup_df = rollup_readings(Tables(spark, data_dir).readings)
    return append_to_table(rollup_df, new_folder_path(spark, "summaries")).select(
        *SUMMARY_COLUMNS
    )


ROLLUP_5MIN_SQL = f"SELECT * FROM {sql.select_rollup('readings')}"


def rollup_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stored 5-minute summaries into closed, complete hours and append them to a copy of the table."""
    return _rollup_stored_summaries(spark, data_dir, FIVE_MINUTES, HOUR)


ROLLUP_HOURLY_SQL = f"SELECT * FROM {sql.select_rollup(sql.select_summaries_by_type(1), sql.HOURLY_TIER)}"


def rollup_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stored hourly summaries into closed, complete days and append them to a copy of the table."""
    return _rollup_stored_summaries(spark, data_dir, HOUR, DAY)


ROLLUP_DAILY_SQL = f"SELECT * FROM {sql.select_rollup(sql.select_summaries_by_type(2), sql.DAILY_TIER)}"


def _rollup_stored_summaries(
    spark: SparkSession, data_dir: str, child: Tier, parent: Tier
) -> DataFrame:
    summaries_df = Tables(spark, data_dir).summaries
    rollup_df = rollup_summaries(filter_by_tier(summaries_df, child), parent)
    return append_to_copy(
        rollup_df, summaries_df, new_folder_path(spark, "summaries")
    ).select(*SUMMARY_COLUMNS)


def rollup_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stored daily summaries into closed calendar months that are at least 90% complete."""
    return variants.rollup_months(Tables(spark, data_dir).summaries)


ROLLUP_MONTHLY_SQL = f"""
    SELECT first_day AS datetime, id, {sql.MERGED_STATS}, 4::TINYINT AS type
    FROM (
        SELECT *, date_trunc('month', datetime)::TIMESTAMP AS first_day, last_day(datetime)::TIMESTAMP AS final_day,
               max(datetime) OVER (PARTITION BY id) AS latest
        FROM {sql.select_summaries_by_type(3)})
    WHERE datetime <= final_day AND final_day <= latest
    GROUP BY id, first_day, final_day HAVING count(*) >= ceil(0.9 * day(final_day))"""


def rollup_custom_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rollup cascade with a custom policy of 1-minute, 15-minute, 1-hour and 6-hour tiers."""
    return rollup_cascade(Tables(spark, data_dir).readings, FINE_POLICY)


ROLLUP_CUSTOM_POLICY_SQL = f"""
    WITH minutes AS MATERIALIZED {sql.select_rollup("readings", sql.TierSpec(1, 60, 55, 11))},
         quarters AS MATERIALIZED {sql.select_rollup("minutes", sql.TierSpec(2, 900, 840, 14))},
         hours AS MATERIALIZED {sql.select_rollup("quarters", sql.TierSpec(3, 3600, 2700, 4))}
    FROM minutes UNION ALL FROM quarters UNION ALL FROM hours
    UNION ALL {sql.select_rollup("hours", sql.TierSpec(4, 21600, 18000, 6))}"""


def rollup_mapped_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the events table to the readings schema and compute daily summaries per event type."""
    events_df = spark.read.parquet(Tables(spark, data_dir).location("events"))
    return rollup_readings(
        as_readings(events_df, series="event_type", time="ts", value="value"),
        SPARSE_DAY,
    )


ROLLUP_MAPPED_EVENTS_SQL = f"""
    WITH mapped AS (
        SELECT event_type AS id, ts AS datetime, if(isfinite(value), value, NULL) AS temperature FROM events)
    SELECT * FROM {sql.select_rollup("mapped", sql.TierSpec(1, 86400, 86395, 3))}"""


def rollup_5min_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 5-minute summaries after deduplicating readings by series and timestamp."""
    return variants.rollup_deduplicated(Tables(spark, data_dir).readings)


ROLLUP_5MIN_DEDUPLICATED_SQL = f"""
    WITH kept AS (FROM readings QUALIFY row_number() OVER (PARTITION BY id, datetime ORDER BY reference DESC) = 1)
    SELECT * FROM {sql.select_rollup("kept")}"""


def rollup_5min_folded_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 5-minute summaries after normalising case and trailing spaces in series ids."""
    return variants.rollup_normalized_ids(Tables(spark, data_dir).readings)


ROLLUP_5MIN_FOLDED_IDS_SQL = f"""
    WITH folded AS (
        SELECT id AS spelling, datetime, temperature,
               translate(rtrim(id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS id
        FROM readings)
    SELECT * FROM {sql.select_rollup("folded", extra=", count(DISTINCT spelling) AS spellings")}"""


def rollup_sigma_clipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 5-minute statistics after sigma clipping to remove error codes and spikes."""
    return clip_windows(Tables(spark, data_dir).readings)


def rollup_pooled_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hour's total variance from the variance within and between its 5-minute summaries."""
    return variants.pool_hourly_variance(Tables(spark, data_dir).summaries)


ROLLUP_POOLED_VARIANCE_SQL = f"""
    SELECT id, hour_start, k AS children, {sql.snap_to_zero("mean")} AS average,
           {sql.snap_to_zero("inside")} AS within_variance, {sql.snap_to_zero("across")} AS between_variance,
           {sql.snap_to_zero("k * (59 * inside + 60 * across) / (60 * k - 1)")} AS pooled_variance
    FROM (
        SELECT id, {sql.floor_timestamp("datetime", 3600)} AS hour_start,
               count(*) AS k, avg(average) AS mean, avg(variance) AS inside, var_pop(average) AS across
        FROM (
            FROM {sql.select_summaries_by_type(1)}
            QUALIFY row_number() OVER (PARTITION BY id, datetime ORDER BY reference DESC) = 1)
        WHERE average IS NOT NULL AND variance IS NOT NULL
        GROUP BY ALL)
    WHERE k >= 11"""
