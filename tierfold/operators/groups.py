"""Detect and handle skewed groups that are too large for a single task."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tierfold.frames import aggregate
from tierfold.operators.joins import skew_aware_join
from tierfold.settings import GROUP_ROWS, TASK_ROWS
from tierfold.workspace import SizedDataFrame, materialise_with_metrics, row_bytes_sql


class GroupSizeProfile(NamedTuple):
    """Grouping keys, any oversized groups with their ``_rows`` counts, and the largest of those counts.

    ``scope`` is a predicate that matches all rows of the oversized groups and can be pushed down to the scan.
    ``total`` is the row count across all groups, oversized or not.
    """

    keys: Sequence[str]
    oversized: SizedDataFrame | None
    largest: int | None
    scope: Column | str = "true"
    total: int = 0

    def ordinary_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows of groups that fit in a single task."""
        return (
            skew_aware_join(df, self.oversized, self.keys, "left_anti")
            if self.oversized
            else df
        )

    def oversized_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows of oversized groups. Requires at least one such group."""
        return skew_aware_join(
            df.filter(self.scope), self.oversized, self.keys, "left_semi"
        )


def profile_group_sizes(df: DataFrame, keys: Sequence[str]) -> GroupSizeProfile:
    """Count the rows per non-null key. The profile is also valid for any subset of ``df``.

    Profiling reads only the key columns and aggregates before the shuffle.
    """
    observation = Observation()
    group_sizes = aggregate(df, keys, _rows="count(*)").observe(
        observation, F.sum("_rows").alias("rows")
    )
    group_sizes = group_sizes.filter(f"_rows > {GROUP_ROWS.of(df.sparkSession)}")
    group_sizes, metrics = materialise_with_metrics(
        group_sizes,
        size=f"sum({row_bytes_sql(group_sizes.schema)})",
        largest="max(_rows)",
    )
    oversized = (
        SizedDataFrame(group_sizes, metrics["size"]) if metrics["size"] else None
    )
    return GroupSizeProfile(
        keys, oversized, metrics["largest"], total=observation.get["rows"] or 0
    )


def apply_partitioned_by_key(
    df: DataFrame, groups: GroupSizeProfile, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform``, which must start with an aggregation within each group and never combine groups.

    Repartitioning by key up front lets all its steps share one shuffle, with bounded partition sizes.
    Oversized groups are not repartitioned, so that partial aggregation can reduce them first.
    """
    spark = df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism, groups.total // TASK_ROWS.of(spark) + 1
    )
    ordinary_result = transform(
        groups.ordinary_rows(df).repartition(num_partitions, *groups.keys)
    )
    return (
        ordinary_result.unionByName(transform(groups.oversized_rows(df)))
        if groups.oversized
        else ordinary_result
    )
