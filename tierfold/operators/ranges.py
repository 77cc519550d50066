"""Filter, join and aggregate a series' rows over time ranges, using only equi-joins.

A ranges table contains the join keys plus ``range_start`` and ``range_end``, both inclusive. A range
with a null key or bound, or with its bounds reversed, matches nothing.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tierfold.frames import aggregate, with_columns
from tierfold.functions.time import (
    MICROSECOND,
    epoch_micros,
    from_epoch_micros,
    time_window,
    time_literal,
)
from tierfold.operators.joins import (
    skew_aware_join,
    mark_possible_matches,
    filter_possible_matches,
    salted_join,
)
from tierfold.workspace import SizedDataFrame, materialise_with_metrics, row_bytes_sql

# Bucket widths are powers of two in microseconds: 2**28 is about 4.5 minutes and 2**58 about 9,000 years.
JOIN_BUCKET_BITS = (28, 33, 38, 43, 48, 53, 58)
JOIN_BUCKETS_PER_RANGE = 32

# Segment tree nodes span roughly 1 microsecond, 1 millisecond, 1 second, 18 minutes, 13 days
# and 36 years. Each has at most 1024 children.
TREE_STEP_BITS = 10
FINE_NODE_BITS = (0, 10, 20)
COARSE_NODE_BITS = (30, 40, 50)


def filter_time_range(
    df: DataFrame, series_id: str, start: datetime, end: datetime
) -> DataFrame:
    """Return one series' rows from ``start`` to ``end``, both inclusive. The filter is pushed down to the scan."""
    return df.filter(col("id") == series_id).filter(
        f"datetime BETWEEN {time_literal(start)} AND {time_literal(end)}"
    )


def range_join(df: DataFrame, ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join each range to the rows with matching keys and a ``datetime`` within its bounds.

    Each range is split into at most a few dozen buckets of the smallest width that fits, and the bucket
    is added to the join key. This distributes a skewed series by time, makes long ranges cost no more
    than short ones, and keeps the number of candidate pairs close to the number of matches.
    """
    bucket_size_cases = " ".join(
        f"WHEN shiftright(_last - _first, {bits}) < {JOIN_BUCKETS_PER_RANGE} THEN {bits}"
        for bits in JOIN_BUCKET_BITS
    )
    buckets = with_columns(
        _filter_valid_ranges(ranges, keys), _bits=f"CASE {bucket_size_cases} END"
    ).selectExpr(
        "* EXCEPT (_first, _last)",
        "explode(sequence(shiftright(_first, _bits), shiftright(_last, _bits))) AS _bucket",
    )
    buckets, metrics = materialise_with_metrics(
        buckets,
        size=f"sum({row_bytes_sql(buckets.schema)})",
        sizes_used="bit_or(shiftleft(1L, _bits))",
    )
    used_bucket_bits = [
        bits for bits in JOIN_BUCKET_BITS if (metrics["sizes_used"] or 0) >> bits & 1
    ] or JOIN_BUCKET_BITS[:1]
    candidates = _assign_buckets(
        filter_possible_matches(df, buckets, keys), keys, _array_sql(used_bucket_bits)
    )
    return (
        skew_aware_join(
            candidates,
            SizedDataFrame(buckets, metrics["size"] or 0),
            [*keys, "_bits", "_bucket"],
        )
        .filter("datetime BETWEEN range_start AND range_end")
        .drop("_bits", "_bucket")
    )


def range_aggregate(
    df: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    agg_functions: Mapping[str, str],
) -> DataFrame:
    """Aggregate the rows within each range without joining ranges to individual rows.

    ``agg_functions`` maps columns of ``df`` to ``sum``, ``min`` or ``max``. The result has the columns
    of ``ranges``, whose rows must be distinct, plus the aggregated columns. Empty ranges are omitted.

    Time is modelled as a segment tree. A range is the disjoint union of the nodes that lie inside it
    while their parent does not, and such a parent always contains one of the range's two bounds. Rows
    are therefore aggregated only into the children of those parents, and each range joins to a bounded
    number of nodes regardless of how many rows it covers.
    """
    parents_sql = f"array_distinct(array({_parent_node_sql('shiftright(_first, _bits)')}, {_parent_node_sql('shiftright(_last, _bits)')}))"
    boundaries = with_columns(
        _filter_valid_ranges(ranges, keys),
        _bits=f"explode({_array_sql(FINE_NODE_BITS + COARSE_NODE_BITS)})",
    )
    boundaries = with_columns(boundaries, _parent=f"explode({parents_sql})")

    parent_keys = [*keys, "_bits", "_parent"]
    aggregates = {
        name: f"{function}({name})" for name, function in agg_functions.items()
    }
    boundary_parents = boundaries.select(*parent_keys)
    candidates = with_columns(
        _aggregate_tree_nodes(df, boundary_parents, keys, aggregates),
        _parent=_parent_node_sql("_bucket"),
    )
    # The bitmap filter's few false positives match no range in the join below.
    nodes = aggregate(
        filter_possible_matches(candidates, boundary_parents, parent_keys),
        [*parent_keys, "_bucket"],
        **aggregates,
    )

    is_root = f"_bits = {COARSE_NODE_BITS[-1]}"
    is_maximal_node = f"{_node_in_range_sql('_bucket', '_bits')} AND ({is_root} OR NOT {_node_in_range_sql('_parent', f'_bits + {TREE_STEP_BITS}')})"
    return aggregate(
        salted_join(boundaries, nodes, parent_keys).filter(is_maximal_node),
        ranges.columns,
        **aggregates,
    )


def _aggregate_tree_nodes(
    df: DataFrame,
    boundary_parents: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, str],
) -> DataFrame:
    """Compute partial aggregates of ``df`` for each level of the segment tree.

    Coarse levels are built from aggregates per block, the smallest coarse node. Fine levels need
    individual timestamps, but only from blocks that contain a range bound. One scan and one
    aggregation produce both, after prefiltering series that have no ranges. Sub-second levels
    are built only for the seconds that contain a bound.
    """
    block_bits = COARSE_NODE_BITS[0]
    boundary_blocks = boundary_parents.filter(f"_bits = {FINE_NODE_BITS[-1]}")
    boundary_blocks = boundary_blocks.selectExpr(
        *keys, f"{from_epoch_micros(f'shiftleft(_parent, {block_bits})')} AS _block"
    )

    block_window = time_window("datetime", MICROSECOND * 2**block_bits)
    with_block = filter_possible_matches(df, boundary_blocks, keys).selectExpr(
        "*", f"{block_window}.start AS _block"
    )
    marked = mark_possible_matches(
        with_block, boundary_blocks, [*keys, "_block"], "_is_cut"
    )
    marked = with_columns(marked, datetime="IF(_is_cut, datetime, _block)")
    partial_aggregates = aggregate(marked, [*keys, "datetime", "_is_cut"], **aggregates)

    with_second = with_columns(
        partial_aggregates,
        _parent=f"shiftright({epoch_micros('datetime')}, {FINE_NODE_BITS[-1]})",
    )
    boundary_seconds = boundary_parents.filter(f"_bits = {FINE_NODE_BITS[-2]}")
    with_second = mark_possible_matches(
        with_second, boundary_seconds, [*keys, "_parent"], "_at_bound"
    )
    levels_sql = f"""CASE
        WHEN NOT _is_cut THEN {_array_sql(COARSE_NODE_BITS)}
        WHEN NOT _at_bound THEN {_array_sql(FINE_NODE_BITS[-1:] + COARSE_NODE_BITS)}
        ELSE {_array_sql(FINE_NODE_BITS + COARSE_NODE_BITS)} END"""
    return _assign_buckets(with_second, keys, levels_sql).drop(
        "_is_cut", "_at_bound", "_parent"
    )


def _array_sql(values: Sequence[int]) -> str:
    return f"array({', '.join(map(str, values))})"


def _filter_valid_ranges(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    valid_ranges = ranges.filter(
        " AND ".join(
            [*(f"{key} IS NOT NULL" for key in keys), "range_start <= range_end"]
        )
    )
    return with_columns(
        valid_ranges,
        _first=epoch_micros("range_start"),
        _last=epoch_micros("range_end"),
    )


def _assign_buckets(
    df: DataFrame, keys: Sequence[str], bucket_bits_sql: str
) -> DataFrame:
    return (
        df.filter(" AND ".join(f"{name} IS NOT NULL" for name in [*keys, "datetime"]))
        .selectExpr("*", f"{epoch_micros('datetime')} AS _micros")
        .selectExpr("*", f"explode({bucket_bits_sql}) AS _bits")
        .selectExpr("* EXCEPT (_micros)", "shiftright(_micros, _bits) AS _bucket")
    )


def _parent_node_sql(node: str) -> str:
    return (
        f"IF(_bits = {COARSE_NODE_BITS[-1]}, 0L, shiftright({node}, {TREE_STEP_BITS}))"
    )


def _node_in_range_sql(node: str, bits: str) -> str:
    return f"(shiftleft({node}, {bits}) >= _first AND shiftleft({node} + 1, {bits}) - 1 <= _last)"
