"""Sketch and sampling queries. Results are bounded rather than exact, so there is no reference SQL."""

from pyspark.sql import DataFrame, SparkSession

from tierfold.operators import sketches
from tierfold.operators.retention import compute_cutoffs_from_rows, purged
from tierfold.operators.sampling import sample_hours
from tierfold.plans.compaction import get_tier_partition
from tierfold.plans.housekeeping import store_digests
from tierfold.policy import DAY, FIVE_MINUTES, HOUR
from tierfold.queries.targets import create_store, write_and_read_back
from tierfold.sources.tables import Tables


def rollup_5min_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 5-minute rollup in a single scan, with approximate quartiles."""
    return sketches.rollup_approx(Tables(spark, data_dir).readings)


def mergeable_quartile_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly and daily quartiles of the raw temperatures from stored 5-minute digests."""
    store = create_store(spark, "digests")
    store_digests(store, Tables(spark, data_dir).readings)
    return sketches.estimate_digest_quartiles(
        store.read("digests", [get_tier_partition(HOUR), get_tier_partition(DAY)])
    )


def approx_fleet_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly temperature percentiles across all series, including tail percentiles."""
    return sketches.estimate_fleet_percentiles(Tables(spark, data_dir).readings)


def approx_active_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct series and measurement counts per hour and day, across stored readings and the feed."""
    tables = Tables(spark, data_dir)
    return sketches.estimate_active_series(
        tables.readings.unionByName(tables.arrivals.drop("poll"))
    )


def sample_before_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniformly sample twenty readings per series and hour from those that a pass is about to delete."""
    readings = Tables(spark, data_dir).readings
    return write_and_read_back(
        sample_hours(
            purged(readings, compute_cutoffs_from_rows(readings, FIVE_MINUTES))
        ),
        "sample",
    )
