"""Skew-aware joins between large tables and per-series or per-window lookup tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from tierfold.frames import aggregate, with_columns
from tierfold.settings import BROADCAST_BYTES, SHARD_ROWS
from tierfold.workspace import (
    SizedDataFrame,
    materialise_with_metrics,
    materialise_with_size,
)

# Only this many of the most frequent keys are salted. Any other key holds under 0.01% of the rows
# and is still joined in full, by a single task.
MAX_SALTED_KEYS = 10_000

# Keys with at most this many rows are not worth salting, regardless of the number of tasks.
MIN_SHARD_ROWS = 32

# Number of 64-bit words in the bitmap filter used when the key set is too large to broadcast.
BITMAP_WORDS = 2**20


def skew_aware_join(
    df: DataFrame,
    lookup: DataFrame | SizedDataFrame,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Equi-join ``lookup`` to a much larger table whose join keys may be skewed.

    The size of ``lookup`` is measured first. If it is small it is broadcast, which avoids shuffling
    ``df``. Otherwise both sides are shuffled, with each skewed key salted in proportion to its
    row count. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    sized_lookup = materialise_with_size(lookup)
    if can_broadcast(sized_lookup):
        return df.join(broadcast(sized_lookup.frame), list(keys), how)
    candidates = (
        filter_possible_matches(df, sized_lookup.frame, keys)
        if how in ("inner", "left_semi")
        else df
    )
    return salted_join(candidates, sized_lookup.frame, keys, how)


def can_broadcast(lookup: SizedDataFrame) -> bool:
    """Return whether ``lookup`` is within the broadcast limit and the session allows broadcast joins."""
    spark = lookup.frame.sparkSession
    broadcast_disabled = spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return not broadcast_disabled and lookup.size <= BROADCAST_BYTES.of(spark)


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join, salting the skewed keys of ``df`` and replicating their ``lookup`` rows to every shard."""
    key_hash = _join_key_hash_sql(keys, df)
    skewed_keys = _find_skewed_keys(with_columns(df, _key=key_hash))
    # Without the hint, Spark might broadcast ``lookup`` based only on a size estimate.
    if skewed_keys is None:
        return df.join(lookup.hint("merge"), list(keys), how)

    def add_shard_counts(join_side: DataFrame) -> DataFrame:
        return (
            with_columns(join_side, _key=key_hash)
            .join(broadcast(skewed_keys), "_key", "left")
            .fillna({"_shards": 1})
        )

    # Salting by row position spreads even duplicate rows. Sorting first keeps the salt deterministic on task retries.
    sorted_df = add_shard_counts(df).sortWithinPartitions(
        expr(f"IF(_shards > 1, {_join_key_hash_sql(df.columns, df)}, NULL)")
    )
    salted_df = with_columns(
        sorted_df, _shard="pmod(xxhash64(monotonically_increasing_id()), _shards)"
    ).drop("_key", "_shards")
    replicated_lookup = with_columns(
        add_shard_counts(lookup), _shard="explode(sequence(0L, _shards - 1))"
    ).drop("_key", "_shards")
    return salted_df.join(replicated_lookup.hint("merge"), [*keys, "_shard"], how).drop(
        "_shard"
    )


def _find_skewed_keys(df: DataFrame) -> DataFrame | None:
    """Return ``_shards`` for each ``_key`` above the shard limit or average partition size, or None if there are none."""
    spark = df.sparkSession
    max_shard_rows = SHARD_ROWS.of(spark)
    min_shard_rows = min(MIN_SHARD_ROWS, max_shard_rows)
    # The rollup adds a grand total row with a null key.
    key_counts = (
        df.rollup("_key")
        .count()
        .filter(f"count > {min_shard_rows}")
        .orderBy(desc("count"))
        .limit(MAX_SALTED_KEYS)
    )
    key_counts, metrics = materialise_with_metrics(
        key_counts, total="max(count)", largest="max(IF(_key IS NULL, 0, count))"
    )
    avg_partition_rows = (metrics["total"] or 0) // int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    shard_rows = min(max(min_shard_rows, avg_partition_rows), max_shard_rows)
    if (metrics["largest"] or 0) <= shard_rows:
        return None
    return key_counts.filter(f"count > {shard_rows}").selectExpr(
        "_key", f"ceil(count / {shard_rows}) AS _shards"
    )


def mark_possible_matches(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` marking the rows that may match ``lookup``, without shuffling ``df``.

    Uses a fixed-size bitmap of key hashes, which gives a few false positives but no false negatives.
    """
    return mark_bitmap_matches(df, lookup, _join_key_hash_sql(keys, df), flag_column)


def mark_bitmap_matches(
    df: DataFrame, lookup: DataFrame, position_sql: str, flag_column: str
) -> DataFrame:
    """Like ``mark_possible_matches``, but given SQL for each row's bit position. A word holds 64 consecutive positions."""
    word_index = f"pmod(shiftright({position_sql}, 6), {BITMAP_WORDS})"
    bit_mask = f"shiftleft(1L, int(({position_sql}) & 63))"
    bitmap = aggregate(
        with_columns(lookup, _word=word_index),
        ["_word"],
        _present=f"bit_or({bit_mask})",
    )
    joined = with_columns(df, _word=word_index).join(broadcast(bitmap), "_word", "left")
    return with_columns(
        joined, **{flag_column: f"coalesce((_present & {bit_mask}) <> 0, false)"}
    ).drop("_word", "_present")


def filter_possible_matches(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most rows with no match in ``lookup`` before they are shuffled."""
    return (
        mark_possible_matches(df, lookup, keys, "_possible")
        .filter("_possible")
        .drop("_possible")
    )


def _join_key_hash_sql(columns: Sequence[str], schema_source: DataFrame) -> str:
    """Build SQL that hashes ``columns`` as their ``schema_source`` types, so join sides with different numeric widths agree."""
    dtypes = dict(schema_source.dtypes)
    return f"xxhash64({', '.join(f'try_cast(`{name}` AS {dtypes[name]})' for name in columns)})"
