"""Exact mean, variance, minimum, maximum and quartiles for groups of any size.

A normal-sized group's values are collected and sorted in one task. Oversized groups use two scans
instead. The first brackets each quartile using a sketch with a guaranteed rank error. The second
clamps values to that bracket, which preserves the quartile and leaves only a few distinct values
to count. Both scans are filtered to the oversized groups' scope and aggregate before the shuffle,
and their state size is roughly the square root of the group size.
"""

from collections.abc import Callable, Sequence
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tierfold.frames import aggregate, aggregate_by_sorting, with_columns
from tierfold.functions.statistics import (
    fractions_array,
    moments,
    quantile_of_sorted,
    unpack_array,
)
from tierfold.operators.groups import GroupSizeProfile
from tierfold.operators.joins import skew_aware_join
from tierfold.schemas import QUARTILES
from tierfold.settings import GROUP_ROWS
from tierfold.workspace import materialise

MIN_SKETCH_ACCURACY = 10_000

_AGGREGATES = {"n_values": "count(_value)", **moments("_value")}


def compute_group_stats(
    rows: DataFrame, groups: GroupSizeProfile, value: str, /, **extra: str
) -> DataFrame:
    """Return one row per group with the seven exact, unrounded statistics of ``value``, ignoring nulls.

    The result also includes the non-null count ``n_values`` and any ``extra`` aggregates.
    """
    with_value = with_columns(rows, _value=value)
    aggregates = _AGGREGATES | extra
    ordinary_stats = _compute_stats_in_memory(
        groups.ordinary_rows(with_value), groups.keys, aggregates
    )
    return (
        ordinary_stats.unionByName(
            _compute_oversized_group_stats(with_value, groups, aggregates)
        )
        if groups.oversized
        else ordinary_stats
    )


def add_group_stats(
    rows: DataFrame,
    groups: GroupSizeProfile,
    value: str,
    transform_stats: Callable[[DataFrame], DataFrame],
    /,
    **extra: str,
) -> DataFrame:
    """Add the group-level columns from ``compute_group_stats`` to each row.

    ``transform_stats`` is first applied to the statistics, and may add or replace columns and drop whole groups.
    A normal-sized group's rows are collected along with its values, so only oversized groups need a join.
    """
    with_value = with_columns(rows, _value=value)
    aggregates = _AGGREGATES | extra
    members_sql = _collect_rows_sql(rows.drop(*groups.keys).schema)
    collected = _compute_stats_in_memory(
        groups.ordinary_rows(with_value),
        groups.keys,
        aggregates | {"_members": members_sql},
    )
    ordinary_rows = transform_stats(collected).selectExpr(
        "* EXCEPT (_members)", "inline(_members)"
    )
    if groups.oversized is None:
        return ordinary_rows
    oversized_stats = transform_stats(
        _compute_oversized_group_stats(with_value, groups, aggregates)
    )
    return ordinary_rows.unionByName(
        skew_aware_join(rows.filter(groups.scope), oversized_stats, groups.keys)
    )


def _collect_rows_sql(schema: StructType) -> str:
    """Build a SQL aggregate that collects a group's rows into an array of structs with the given ``schema``.

    Rows are shuffled as one list per column, which compresses far better than structs. Lists in the same
    aggregation are filled and merged in the same order but drop nulls, so rows with nulls are collected as structs.
    """
    columns = [f"`{name}`" for name in schema.names]
    all_not_null = " AND ".join(f"{column} IS NOT NULL" for column in columns)
    column_lists = ", ".join(
        f"collect_list({column}) FILTER (WHERE {all_not_null})" for column in columns
    )
    rows_with_nulls = f"collect_list(struct({', '.join(columns)})) FILTER (WHERE NOT ({all_not_null}))"
    fields = ", ".join(
        f"`{field.name}`: {field.dataType.simpleString()}" for field in schema
    )
    return f"concat(CAST(arrays_zip({column_lists}) AS ARRAY<STRUCT<{fields}>>), {rows_with_nulls})"


def _compute_oversized_group_stats(
    rows: DataFrame, groups: GroupSizeProfile, aggregates: dict[str, str]
) -> DataFrame:
    accuracy, bounds = _get_quartile_brackets(
        groups.largest, GROUP_ROWS.of(rows.sparkSession)
    )
    sketch_sql = f"percentile_approx(_value, {fractions_array(bounds)}, {accuracy})"
    stats = materialise(
        aggregate(
            groups.oversized_rows(rows), groups.keys, **aggregates, _edges=sketch_sql
        )
    )
    return _resolve_exact_quartiles(
        rows.filter(groups.scope), groups.keys, stats, list(bounds)
    )


def _compute_stats_in_memory(
    rows: DataFrame, keys: Sequence[str], aggregates: dict[str, str]
) -> DataFrame:
    collected = aggregate_by_sorting(
        rows, keys, **aggregates, _sorted="sort_array(collect_list(_value))"
    )
    quartile_exprs = (
        f"{quantile_of_sorted('_sorted', fraction)} AS {name}"
        for name, fraction in QUARTILES.items()
    )
    return collected.selectExpr("* EXCEPT (_sorted)", *quartile_exprs)


def _get_quartile_brackets(
    largest_group_size: int, group_row_limit: int
) -> tuple[int, dict[str, float]]:
    """Return a sketch accuracy and percentiles whose estimates bracket each quartile, given over ``group_row_limit`` values."""
    accuracy = max(MIN_SKETCH_ACCURACY, isqrt(largest_group_size))
    margin = 2 / accuracy + 2 / group_row_limit
    lower = {
        f"{name}_low": max(fraction - margin, 0.0)
        for name, fraction in QUARTILES.items()
    }
    upper = {
        f"{name}_high": min(fraction + margin, 1.0)
        for name, fraction in QUARTILES.items()
    }
    return accuracy, lower | upper


def _resolve_exact_quartiles(
    rows: DataFrame, keys: Sequence[str], stats: DataFrame, bound_columns: Sequence[str]
) -> DataFrame:
    """Add exact quartiles to ``stats`` for the groups with non-null ``_edges``."""
    # A mostly null group has too few values for reliable brackets, and is small enough to skip clamping.
    valid_bounds_sql = (
        f"IF(n_values > {GROUP_ROWS.of(rows.sparkSession)}, _edges, NULL)"
    )
    brackets = with_columns(
        stats.filter("_edges IS NOT NULL"),
        **unpack_array(valid_bounds_sql, bound_columns),
    ).select(*keys, *bound_columns)
    quartile_exprs = {
        name: f"percentile(least(greatest(_value, {name}_low), {name}_high), {fraction}D)"
        for name, fraction in QUARTILES.items()
    }
    exact_quartiles = aggregate(
        skew_aware_join(rows.filter("_value IS NOT NULL"), brackets, keys),
        keys,
        **quartile_exprs,
    )
    return stats.drop("_edges").join(exact_quartiles.hint("merge"), list(keys), "left")
