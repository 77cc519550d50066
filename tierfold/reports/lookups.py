"""Time-range lookups for a series, served from whichever resolution is still stored."""

from pyspark.sql import DataFrame

from tierfold.frames import aggregate
from tierfold.functions.statistics import round_half_up
from tierfold.functions.tiers import case_by_tier_type, type_literal
from tierfold.functions.time import SECOND
from tierfold.operators.ranges import range_aggregate, range_join
from tierfold.operators.windows import drop_null_keys
from tierfold.policy import RAW_TYPE, STANDARD_POLICY, Policy
from tierfold.schemas import READING_COLUMNS, SUMMARY_COLUMNS

MERGE_AGGREGATIONS = {
    "n": "sum",
    "weight_seconds": "sum",
    "weighted": "sum",
    "minimum": "min",
    "maximum": "max",
}
WEIGHTED_AVERAGE = round_half_up("weighted / weight_seconds")


def lookup_readings(lookups: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the readings that match the series and time range of each raw (type 0) request."""
    requests = lookups.filter(f"type = {RAW_TYPE}").drop("type")
    return range_join(readings, requests, ["id"]).select("lookup_id", *READING_COLUMNS)


def lookup_summaries(lookups: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return the summaries that match each request's series and type and start within its time range."""
    requests = lookups.filter(f"type <> {RAW_TYPE}")
    return range_join(summaries, requests, ["id", "type"]).select(
        "lookup_id", "reference", *SUMMARY_COLUMNS
    )


def lookup_statistics(
    lookups: DataFrame,
    readings: DataFrame,
    summaries: DataFrame,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Compute the time-weighted mean, minimum and maximum of all rows timestamped within each request's range."""
    range_stats = range_aggregate(
        _union_weighted_rows(readings, summaries, policy),
        lookups.drop("type"),
        ["id"],
        MERGE_AGGREGATIONS,
    )
    return (
        lookups.select("lookup_id")
        .join(range_stats, "lookup_id", "left")
        .selectExpr(
            "lookup_id",
            "coalesce(n, 0L) AS n",
            "coalesce(weight_seconds, 0L) AS weight_seconds",
            f"{WEIGHTED_AVERAGE} AS average",
            "minimum",
            "maximum",
        )
    )


def compute_daily_stats_to_date(
    readings: DataFrame, summaries: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Compute time-weighted statistics per series and day, including days that are not yet fully compacted."""
    daily_stats = aggregate(
        _union_weighted_rows(readings, summaries, policy).selectExpr(
            "*", "date(datetime) AS day"
        ),
        ["id", "day"],
        **{
            name: f"{agg_func}({name})" for name, agg_func in MERGE_AGGREGATIONS.items()
        },
        finest_type="min(type)",
    )
    return daily_stats.selectExpr(
        "id",
        "day",
        "weight_seconds",
        f"{WEIGHTED_AVERAGE} AS average",
        "minimum",
        "maximum",
        "finest_type",
    )


def _union_weighted_rows(
    readings: DataFrame, summaries: DataFrame, policy: Policy
) -> DataFrame:
    """Union readings and summaries under a common schema, weighting each row by the seconds it covers."""
    stat_columns = ("average", "minimum", "maximum")
    weighted_readings = readings.selectExpr(
        "id",
        "datetime",
        f"{type_literal(RAW_TYPE)} AS type",
        f"{policy.first.slot // SECOND}L AS weight_seconds",
        *(f"temperature AS {name}" for name in stat_columns),
    )
    weight_expr = case_by_tier_type(policy, lambda tier: f"{tier.width // SECOND}L")
    weighted_summaries = summaries.selectExpr(
        "id", "datetime", "type", f"{weight_expr} AS weight_seconds", *stat_columns
    )
    return (
        drop_null_keys(weighted_readings.unionByName(weighted_summaries))
        .filter("average IS NOT NULL")
        .selectExpr(
            "* EXCEPT (average)", "average * weight_seconds AS weighted", "1L AS n"
        )
    )
