"""Order-dependent operators that avoid sorting a large series in a single task.

Each operator splits a series into bounded chunks, processes them in parallel, and uses one row
per chunk to propagate state across chunk boundaries.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tierfold.frames import aggregate, with_columns
from tierfold.functions.time import interval_literal, time_window
from tierfold.operators.groups import profile_group_sizes, apply_partitioned_by_key
from tierfold.operators.joins import skew_aware_join
from tierfold.operators.windows import drop_null_keys
from tierfold.settings import TASK_ROWS

TIME_CHUNK = timedelta(minutes=5)

# Successive right shifts that split a 64-bit key into levels of at most 2**16, 2**24 and 2**24 entries.
CHUNK_BITS = (16, 24)

# A task may sort its chunks in two orders, so each row counts several times towards the task row limit.
SORTED_ROW_WEIGHT = 4

CHUNK_WINDOW_SPEC = "PARTITION BY chunk, id"
PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def pair_consecutive_times(df: DataFrame) -> DataFrame:
    """Return ``id``, ``previous`` and ``datetime`` for each pair of consecutive distinct timestamps in a series."""
    chunked = drop_null_keys(df).selectExpr(
        "id", f"{time_window('datetime', TIME_CHUNK)}.start AS chunk", "datetime"
    )
    intra_chunk_pairs = apply_partitioned_by_key(
        chunked,
        profile_group_sizes(chunked, ["id", "chunk"]),
        _pair_times_within_chunks,
    )
    cross_chunk_pairs = spans(df, TIME_CHUNK).selectExpr(
        "id",
        "lag(session_end) OVER (PARTITION BY id ORDER BY session_start) AS previous",
        "session_start AS datetime",
    )
    return intra_chunk_pairs.unionByName(cross_chunk_pairs).filter(
        "previous IS NOT NULL"
    )


def _pair_times_within_chunks(chunked: DataFrame) -> DataFrame:
    return chunked.distinct().selectExpr(
        "id",
        "lag(datetime) OVER (PARTITION BY id, chunk ORDER BY datetime) AS previous",
        "datetime",
    )


def add_preceding_max(df: DataFrame, order_col: str, value_col: str) -> DataFrame:
    """Add ``earlier_maximum``: the maximum ``value_col`` over rows with the same id and a lower ``order_col``.

    ``order_col`` must be a unique, non-null integer column. Rows with a null id form one group. Also
    adds ``chunk`` and ``is_whole``: a series is a single chunk unless it is too large for one task.
    The rows are shuffled once, and later window functions over ``CHUNK_WINDOW_SPEC`` reuse that shuffle.
    """
    # Hashing gives null ids a non-null key. A collision only means that the series are sized together.
    keyed = with_columns(df, chunk="xxhash64(id)")
    series_sizes = profile_group_sizes(keyed, ["chunk"])
    if series_sizes.oversized is None:
        chunked = with_columns(keyed, is_whole="true", _is_carried="false")
    else:
        chunked = with_columns(
            skew_aware_join(keyed, series_sizes.oversized, series_sizes.keys, "left"),
            chunk=f"IF(_rows IS NULL, chunk, shiftright({order_col}, {CHUNK_BITS[0]}))",
            is_whole="_rows IS NULL",
            _is_carried="false",
        ).drop("_rows")
        carry_rows = _build_carry_rows(
            chunked.filter("NOT is_whole"), value_col, CHUNK_BITS[1:]
        )
        chunked = chunked.unionByName(
            with_columns(carry_rows, _is_carried="true"), allowMissingColumns=True
        )

    repartitioned = chunked.repartition(
        _get_sort_partition_count(df.sparkSession, series_sizes.total), "chunk", "id"
    )
    running_max = f"max({value_col}) OVER ({CHUNK_WINDOW_SPEC} ORDER BY {order_col} NULLS FIRST {PRECEDING_ROWS_FRAME})"
    with_max = with_columns(
        repartitioned, earlier_maximum=f"IF({order_col} IS NULL, NULL, {running_max})"
    )
    return with_max.filter("NOT _is_carried").drop("_is_carried")


def _get_sort_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return the configured shuffle partition count, increased if needed to stay within the task row limit."""
    required_partitions = SORTED_ROW_WEIGHT * row_count // TASK_ROWS.of(spark) + 1
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), required_partitions)


def _compute_preceding_max(
    entries: DataFrame, chunk_bits: tuple[int, ...]
) -> DataFrame:
    if not chunk_bits:
        return with_columns(
            entries,
            earlier=f"max(value) OVER (PARTITION BY id ORDER BY position {PRECEDING_ROWS_FRAME})",
        )

    chunked = with_columns(entries, chunk=f"shiftright(position, {chunk_bits[0]})")
    with_carry_rows = chunked.unionByName(
        _build_carry_rows(chunked, "value", chunk_bits[1:]), allowMissingColumns=True
    )
    running_max = f"max(value) OVER ({CHUNK_WINDOW_SPEC} ORDER BY position NULLS FIRST {PRECEDING_ROWS_FRAME})"
    return (
        with_columns(with_carry_rows, earlier=running_max)
        .filter("position IS NOT NULL")
        .drop("chunk")
    )


def _build_carry_rows(
    chunked: DataFrame, value_col: str, chunk_bits: tuple[int, ...]
) -> DataFrame:
    """Build one row per ``chunk`` with the maximum of all preceding chunks. It has no sort key, so it sorts first."""
    chunk_maxima = aggregate(chunked, ["id", "chunk"], value=f"max({value_col})").toDF(
        "id", "position", "value"
    )
    return _compute_preceding_max(chunk_maxima, chunk_bits).selectExpr(
        "id", "position AS chunk", f"earlier AS {value_col}"
    )


def spans(df: DataFrame, max_gap: timedelta) -> DataFrame:
    """Aggregate rows into time intervals that contain no gap longer than ``max_gap``.

    Columns: ``id``, ``session_start``, ``session_end`` and the row count ``n``.
    """
    chunked = drop_null_keys(df).selectExpr(
        "id", "datetime", f"{time_window('datetime', max_gap)}.start AS chunk"
    )
    bounds = {"session_start": "min(datetime)", "session_end": "max(datetime)"}
    return aggregate(chunked, ["id", "chunk"], **bounds, n="count(*)").drop("chunk")


def merge_intervals(intervals: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge intervals of the same series that overlap or are at most ``max_gap`` apart."""
    window_spec = "PARTITION BY id ORDER BY session_start, session_end"
    preceding_max_end = f"max(session_end) OVER ({window_spec} {PRECEDING_ROWS_FRAME})"
    flagged = with_columns(
        intervals,
        begins=f"session_start > {preceding_max_end} + {interval_literal(max_gap)}",
    )
    numbered = with_columns(flagged, session=f"count_if(begins) OVER ({window_spec})")
    bounds = {"session_start": "min(session_start)", "session_end": "max(session_end)"}
    return aggregate(numbered, ["id", "session"], **bounds, n="sum(n)").drop("session")


def sessionize(df: DataFrame, max_gap: timedelta) -> DataFrame:
    """Group each series into sessions, starting a new one after any gap longer than ``max_gap``."""
    return merge_intervals(spans(df, max_gap), max_gap)
