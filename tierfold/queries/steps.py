"""Standalone queries for each stage of a compaction pass, used to trace how a summary was computed."""

from pyspark.sql import DataFrame, SparkSession

from tierfold.frames import aggregate, with_columns
from tierfold.functions.statistics import moments, round_half_up
from tierfold.functions.time import format_iso_time
from tierfold.operators.joins import skew_aware_join
from tierfold.operators.retention import (
    compute_cutoffs_from_rows,
    purged,
    retained,
    add_retention_status,
)
from tierfold.operators.rollup import (
    to_summaries,
    merge_windows,
    rollup_readings,
    summarise_windows,
)
from tierfold.operators.windows import (
    count_windows,
    add_window_bounds,
    assign_tier_windows,
    filter_by_tier,
)
from tierfold.plans.passes import TierRun, dry_run, run_tier
from tierfold.plans.summary_table import append_to_copy
from tierfold.policy import DAY, FIVE_MINUTES, HOUR, Tier
from tierfold.queries import fragments as sql
from tierfold.queries.compaction import COMPACT_PASS_SQL
from tierfold.queries.lookups import SLICE_SUMMARIES_SQL
from tierfold.queries.windows import ASSIGN_WINDOWS_SQL, WINDOW_STATS_PREVIEW_SQL
from tierfold.reports.lookups import lookup_summaries
from tierfold.reports.stored import compute_extents, build_inventory
from tierfold.reports.windows import preview_windows
from tierfold.schemas import (
    QUARTILES,
    READINGS_SCHEMA,
    ROUNDED_STATISTICS,
    STATISTICS,
    SUMMARIES_SCHEMA,
    WINDOW_KEY,
)
from tierfold.sources.lines import split_lines
from tierfold.sources.tables import Tables, open_table, parse_time, read_table
from tierfold.workspace import new_folder_path

_HOURS = f"""(
    SELECT id, window_start, {sql.MERGED_STATS}
    FROM {sql.select_windowed_rows(sql.select_summaries_by_type(1), sql.HOURLY_TIER)} WHERE is_member GROUP BY id, window_start)"""
_EXTENT = "count(*) AS n, min(datetime) AS earliest, max(datetime) AS latest"


def scan_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the columns of the readings table and read it with the declared schema."""
    return open_table(
        spark, Tables(spark, data_dir).location("readings"), READINGS_SCHEMA
    )


SCAN_READINGS_SQL = "SELECT reference, id, datetime, temperature FROM readings"


def scan_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored 5-minute summaries, which are the hourly tier's input."""
    return filter_by_tier(Tables(spark, data_dir).summaries, FIVE_MINUTES)


SCAN_TIER_SQL = f"SELECT * FROM {sql.select_summaries_by_type(1)}"


def slice_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5-minute summaries matching each lookup for that tier. Range bounds are inclusive."""
    return lookup_summaries(Tables(spark, data_dir).lookups, scan_tier(spark, data_dir))


SLICE_TIER_SQL = f"SELECT * FROM ({SLICE_SUMMARIES_SQL}) WHERE type = 1"


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the timestamp of each three-field logger line using the standard format; null if parsing fails."""
    fields_df = split_lines(Tables(spark, data_dir).reading_lines)
    return parse_time(fields_df, "time_text", into="datetime").select(
        "line_id", "time_text", "datetime"
    )


PARSE_TIMESTAMPS_SQL = f"SELECT line_id, time_text, {sql.TIME_IN_TENTHS} AS datetime FROM {sql.THREE_FIELD_LINES}"


def series_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' earliest and latest reading timestamps, which determine its range of windows."""
    return compute_extents(Tables(spark, data_dir).readings)


SERIES_EXTENT_SQL = (
    f"SELECT id, {_EXTENT} FROM readings WHERE {sql.KEYS_NOT_NULL} GROUP BY id"
)


def tier_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest summary timestamps per series and type."""
    return compute_extents(Tables(spark, data_dir).summaries, "type")


TIER_EXTENT_SQL = f"SELECT id, type, {_EXTENT} FROM summaries GROUP BY id, type"


def floor_5min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floor each reading's timestamp to a 5-minute boundary."""
    return add_window_bounds(Tables(spark, data_dir).readings).select(
        "reference", "window_start"
    )


FLOOR_5MIN_SQL = f"SELECT reference, window_start FROM ({ASSIGN_WINDOWS_SQL})"


def floor_hour_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floor each summary's timestamp to the start of its hour and day."""
    return add_window_bounds(Tables(spark, data_dir).summaries).select(
        "reference", "hour_start", "day_start"
    )


FLOOR_HOUR_DAY_SQL = f"""
    SELECT reference, {sql.floor_timestamp("datetime", 3600)} AS hour_start, {sql.floor_timestamp("datetime", 86400)} AS day_start
    FROM summaries"""


def window_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inclusive bounds of each non-empty 5-minute window."""
    return _get_nonempty_windows(spark, data_dir).select(*WINDOW_KEY, "window_end")


WINDOW_BOUNDS_SQL = f"SELECT DISTINCT id, window_start, window_end FROM {sql.WINDOWED_READINGS} WHERE is_member"


def format_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the window bounds as ISO strings, as they appear in logs and exports."""
    return with_columns(
        window_bounds(spark, data_dir),
        **{
            column: format_iso_time(column) for column in ("window_start", "window_end")
        },
    )


FORMAT_BOUNDS_SQL = f"""
    SELECT id, {sql.format_iso_timestamp("window_start")} AS window_start, {sql.format_iso_timestamp("window_end")} AS window_end
    FROM ({WINDOW_BOUNDS_SQL})"""


def closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty windows that end at or before their series' latest timestamp."""
    return (
        _get_nonempty_windows(spark, data_dir).filter("closed").select(*WINDOW_KEY, "n")
    )


CLOSED_WINDOWS_SQL = f"SELECT id, window_start, n FROM ({WINDOW_STATS_PREVIEW_SQL}) WHERE state <> 'open'"


def completeness_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed windows that meet the completeness threshold."""
    return (
        _get_nonempty_windows(spark, data_dir)
        .filter("accepted")
        .select(*WINDOW_KEY, "n")
    )


COMPLETENESS_GATE_SQL = f"SELECT id, window_start, n FROM ({WINDOW_STATS_PREVIEW_SQL}) WHERE state = 'complete'"


def window_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all closed 5-minute windows per series, including empty ones."""
    return _run_count_only_tier(spark, data_dir).audit.select(*WINDOW_KEY, "window_end")


WINDOW_GRID_SQL = (
    f"SELECT id, window_start, window_end FROM {sql.select_window_audit('readings')}"
)


def window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings in each closed 5-minute window, with 0 for empty windows."""
    return _run_count_only_tier(spark, data_dir).audit.select(*WINDOW_KEY, "n")


WINDOW_COUNTS_SQL = (
    f"SELECT id, window_start, n FROM {sql.select_window_audit('readings')}"
)


def purge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings purged per closed window, including those in the preceding gap."""
    return _run_count_only_tier(spark, data_dir).audit.select(*WINDOW_KEY, "deleted")


PURGE_COUNTS_SQL = (
    f"SELECT id, window_start, deleted FROM {sql.select_window_audit('readings')}"
)


def window_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean temperature of each non-empty window."""
    return _compute_window_moments(spark, data_dir).selectExpr(
        *WINDOW_KEY, f"{round_half_up('average')} AS average"
    )


WINDOW_MEAN_SQL = f"SELECT id, window_start, average FROM ({WINDOW_STATS_PREVIEW_SQL})"


def window_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample variance of each non-empty window; null with fewer than two temperatures."""
    return _compute_window_moments(spark, data_dir).selectExpr(
        *WINDOW_KEY, f"{round_half_up('variance')} AS variance"
    )


WINDOW_VARIANCE_SQL = (
    f"SELECT id, window_start, variance FROM ({WINDOW_STATS_PREVIEW_SQL})"
)


def window_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unrounded minimum and maximum of each non-empty window."""
    return _compute_window_moments(spark, data_dir).select(
        *WINDOW_KEY, "minimum", "maximum"
    )


WINDOW_MIN_MAX_SQL = (
    f"SELECT id, window_start, minimum, maximum FROM ({WINDOW_STATS_PREVIEW_SQL})"
)


def window_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact, interpolated quartiles of each non-empty window."""
    return preview_windows(Tables(spark, data_dir).readings).select(
        *WINDOW_KEY, *QUARTILES
    )


WINDOW_QUARTILES_SQL = f"""
    SELECT id, window_start, first_quartile, median, third_quartile FROM ({WINDOW_STATS_PREVIEW_SQL})"""


def round_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window's mean before and after half-up rounding to show how ties are handled."""
    return _compute_window_moments(spark, data_dir).selectExpr(
        *WINDOW_KEY, "average AS exact", f"{round_half_up('average')} AS stored"
    )


ROUND_STATS_SQL = f"""
    SELECT id, window_start, avg(temperature) AS exact, {sql.half_up("avg(temperature)")} AS stored
    FROM {sql.WINDOWED_READINGS} WHERE is_member GROUP BY id, window_start"""


def merge_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly unweighted means of the 5-minute summaries' average, variance and quartiles."""
    return _merge_hourly_windows(spark, data_dir).select(
        *WINDOW_KEY, *ROUNDED_STATISTICS
    )


MERGE_MEANS_SQL = f"SELECT * EXCLUDE (minimum, maximum) FROM {_HOURS}"


def merge_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly minimum and maximum from the 5-minute summaries."""
    return _merge_hourly_windows(spark, data_dir).select(
        *WINDOW_KEY, "minimum", "maximum"
    )


MERGE_EXTREMES_SQL = f"SELECT id, window_start, minimum, maximum FROM {_HOURS}"


def partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each 5-minute summary's key to the aggregated statistics of its hour."""
    child_keys_df = (
        assign_tier_windows(scan_tier(spark, data_dir), HOUR)
        .filter("is_member")
        .select("reference", *WINDOW_KEY)
    )
    hourly_stats_df = _merge_hourly_windows(spark, data_dir).select(
        *WINDOW_KEY, *STATISTICS
    )
    return skew_aware_join(child_keys_df, hourly_stats_df, WINDOW_KEY).select(
        "reference", *WINDOW_KEY, *STATISTICS
    )


PARTITION_STATS_SQL = f"""
    SELECT reference, h.* FROM {sql.select_summaries_by_type(1)} s
    JOIN {_HOURS} h ON h.id = s.id AND datetime BETWEEN window_start AND window_start + to_minutes(55)"""


def summary_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each non-empty window to the summary schema, without closure or completeness filtering."""
    windows_df = summarise_windows(Tables(spark, data_dir).readings, FIVE_MINUTES)
    return to_summaries(windows_df.filter("n > 0"), FIVE_MINUTES.code)


SUMMARY_PROJECTION_SQL = f"""
    SELECT window_start AS datetime, id, {sql.TEMPERATURE_STATS}, 1::TINYINT AS type
    FROM {sql.WINDOWED_READINGS} WHERE is_member GROUP BY id, window_start"""


def append_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new 5-minute summaries to a copy of the summary table and return the full table."""
    tables = Tables(spark, data_dir)
    output_path = new_folder_path(spark, "summaries")
    append_to_copy(rollup_readings(tables.readings), tables.summaries, output_path)
    return read_table(spark, output_path, SUMMARIES_SCHEMA).drop("reference")


APPEND_SUMMARIES_SQL = f"SELECT * EXCLUDE (reference) FROM summaries UNION ALL {sql.select_rollup('readings')}"


def retain_5min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary table, excluding 5-minute rows in closed hours."""
    return _apply_retention(spark, data_dir, FIVE_MINUTES, HOUR)


RETAIN_5MIN_SQL = f"FROM summaries WHERE type <> 1 UNION ALL {sql.select_retained_rows(sql.select_summaries_by_type(1), sql.HOURLY_TIER)}"


def retain_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary table, excluding hourly rows in closed days."""
    return _apply_retention(spark, data_dir, HOUR, DAY)


RETAIN_HOURLY_SQL = f"FROM summaries WHERE type <> 2 UNION ALL {sql.select_retained_rows(sql.select_summaries_by_type(2), sql.DAILY_TIER)}"


def compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a full compaction pass and report the remaining data per series and resolution (type 0 is readings)."""
    tables = Tables(spark, data_dir)
    result = dry_run(tables.readings, tables.summaries)
    return build_inventory(result.readings, result.summaries)


COMPACT_SQL = f"""
    SELECT id, type, {_EXTENT}
    FROM (({COMPACT_PASS_SQL}) UNION ALL BY NAME SELECT *, 0::TINYINT AS type FROM {sql.select_retained_rows("readings")})
    GROUP BY id, type"""


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-arriving feed rows for already closed windows, with each row's outcome in the next pass."""
    tables = Tables(spark, data_dir)
    first_run = _run_count_only_tier(spark, data_dir)
    second_run = run_tier(
        first_run.retained.unionByName(tables.arrivals.drop("poll")),
        FIVE_MINUTES,
        count_windows,
    )
    return add_retention_status(
        purged(tables.arrivals, first_run.cutoffs), second_run.windows, FIVE_MINUTES
    )


LATE_READINGS_SQL = f"""
    WITH second_inputs AS ({sql.select_retained_rows("readings")} UNION ALL BY NAME FROM arrivals)
    SELECT reference, id, datetime, temperature, poll, consumer AS window_start,
           CASE WHEN consumer + to_seconds(295) > latest THEN 'waiting' WHEN NOT is_member THEN 'gap'
                WHEN members >= 54 THEN 'summarised' ELSE 'short' END AS fate
    FROM (
        SELECT *, if(is_member, window_start, window_start + to_seconds(300)) AS consumer
        FROM {sql.select_windowed_rows("second_inputs")}) a
    WHERE poll IS NOT NULL AND datetime <= (SELECT {sql.cutoff("max(r.datetime)")} FROM readings r WHERE r.id = a.id)"""


def _get_nonempty_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_windows(Tables(spark, data_dir).readings, FIVE_MINUTES).filter("n > 0")


def _run_count_only_tier(spark: SparkSession, data_dir: str) -> TierRun:
    return run_tier(Tables(spark, data_dir).readings, FIVE_MINUTES, count_windows)


def _compute_window_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    in_window_df = assign_tier_windows(
        Tables(spark, data_dir).readings, FIVE_MINUTES
    ).filter("is_member")
    return aggregate(in_window_df, WINDOW_KEY, **moments("temperature"))


def _merge_hourly_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_windows(scan_tier(spark, data_dir), HOUR).filter("n > 0")


def _apply_retention(
    spark: SparkSession, data_dir: str, child: Tier, parent: Tier
) -> DataFrame:
    summaries_df = Tables(spark, data_dir).summaries
    child_df = filter_by_tier(summaries_df, child)
    return summaries_df.filter(f"type <> {child.code}").unionByName(
        retained(child_df, compute_cutoffs_from_rows(child_df, parent))
    )
