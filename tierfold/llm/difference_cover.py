"""Depth-limited suffix array construction with the DC3 algorithm of Kärkkäinen and Sanders (2003).

1. Sort the triples of symbols at the *sample* positions, 1 and 2 modulo 3, and assign them dense ranks.
2. Recurse on the string of ranks, two thirds as long, to sort the sample suffixes.
3. Merge in the non-sample suffixes. Any two suffixes reach sample positions together within two
   steps (the difference cover property), so they compare by at most two symbols and one rank.

Each level triples the prefix length that a symbol encodes, so sorting by the first 200 bytes takes five
levels regardless of text size. Suffixes that share that prefix end up adjacent, in unspecified order.
``suffix_order`` runs in memory within one task, and ``build_suffix_array`` is the distributed version.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tierfold.frames import aggregate, with_columns
from tierfold.llm.arrays import run_starts
from tierfold.operators.joins import salted_join
from tierfold.workspace import materialise

_SUFFIX_KEY = ("piece", "offset")


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix start positions, sorted by each suffix's first ``depth`` symbols. Symbols must be positive."""
    size = len(symbols)
    if depth <= 1 or size <= 1:
        return _stable_argsort(symbols)
    padded = np.concatenate([symbols, np.zeros(3, np.int64)])
    base = int(padded.max()) + 1

    # The first half of the sample may end with an empty sentinel suffix, so comparisons never cross into the second.
    sample = np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])
    pairs = padded[:-1] * base + padded[1:]
    triple_ranks = _dense_ranks(_composite_key(pairs[sample], padded[sample + 2]))
    sorted_sample = sample[
        suffix_order(
            triple_ranks,
            1 if triple_ranks.max() == len(triple_ranks) else -(-depth // 3),
        )
    ]
    sorted_sample = sorted_sample[sorted_sample < size]
    sample_ranks = np.zeros(size + 3, np.int64)
    sample_ranks[sorted_sample] = np.arange(1, len(sorted_sample) + 1)

    non_sample = np.arange(0, size, 3)
    non_sample = non_sample[
        _stable_argsort(
            _composite_key(padded[non_sample], sample_ranks[non_sample + 1])
        )
    ]
    output_indices = np.arange(len(non_sample))
    is_mod1 = sorted_sample % 3 == 1
    for sample_group, prefixes, step in (sorted_sample[is_mod1], padded, 1), (
        sorted_sample[~is_mod1],
        pairs,
        2,
    ):
        positions = np.concatenate([sample_group, non_sample])
        keys = _composite_key(prefixes[positions], sample_ranks[positions + step])
        # Keys may be out of order beyond ``depth``; the running maximum keeps them monotonic for the binary search.
        output_indices += np.searchsorted(
            *map(np.maximum.accumulate, np.split(keys, [len(sample_group)]))
        )
    suffix_array = np.empty(size, np.int64)
    is_non_sample = np.zeros(size, bool)
    is_non_sample[output_indices] = True
    suffix_array[output_indices], suffix_array[~is_non_sample] = (
        non_sample,
        sorted_sample,
    )
    return suffix_array


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of ``keys``. For speed, pack the indices into the low bits when they fit."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    return np.sort(keys.astype(np.int64) << index_bits | np.arange(len(keys))) & (
        2**index_bits - 1
    )


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    """Return the 1-based dense rank of each key."""
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(run_starts(keys[order]))
    return ranks


def _composite_key(major: np.ndarray, minor: np.ndarray) -> np.ndarray:
    """Combine two keys into one integer key that sorts by ``major``, then ``minor``."""
    radix = int(minor.max(initial=0)) + 1
    return (
        major
        if (int(major.max(initial=0)) + 1) * radix < 2**63
        else _dense_ranks(major)
    ) * radix + minor


def build_suffix_array(pieces_df: DataFrame, depth: int) -> DataFrame:
    """Globally sort the suffixes of every ``piece``'s binary ``content`` by their first ``depth`` bytes.

    Returns ``piece``, ``offset`` and ``slot``, the 0-based index in the suffix array. Every sort range-partitions
    on distinct keys, which avoids partition skew however many suffixes are equal.
    """
    symbols_df = with_columns(
        pieces_df, offset="explode(sequence(0, length(content) - 1))"
    ).selectExpr(
        *_SUFFIX_KEY,
        "0L AS lane",
        "bigint(offset) AS at",
        "1 + bigint(conv(hex(substring(content, offset + 1, 1)), 16, 10)) AS symbol",
    )
    return _suffix_ranks(symbols_df, max(depth, 2)).selectExpr(
        *_SUFFIX_KEY, "rank - 1 AS slot"
    )


def _suffix_ranks(symbols_df: DataFrame, depth: int) -> DataFrame:
    """Compute a positive ``rank`` per suffix. ``lane`` identifies a string within a piece; ``at`` indexes into it."""
    if depth <= 1:
        return symbols_df.selectExpr(*_SUFFIX_KEY, "symbol AS rank")

    def build_lead_expr(column: str, offset: int) -> str:
        return f"coalesce(lead({column}, {offset}) OVER (PARTITION BY piece, lane ORDER BY at), 0)"

    triple_cols = ["symbol", "second", "third"]
    triples_df = materialise(
        with_columns(
            symbols_df,
            second=build_lead_expr("symbol", 1),
            third=build_lead_expr("symbol", 2),
        )
    )
    sample_df = triples_df.filter("at % 3 > 0")
    triple_ranks_df = _running_counts(
        sample_df.select(*triple_cols).distinct(), triple_cols, name="true"
    )
    joined_df = salted_join(sample_df, triple_ranks_df, triple_cols)
    reduced_df = joined_df.selectExpr(
        *_SUFFIX_KEY,
        "2 * lane + at % 3 - 1 AS lane",
        "at DIV 3 AS at",
        "name AS symbol",
    )
    ranked_df = triples_df.join(
        _suffix_ranks(reduced_df, -(-depth // 3)).hint("merge"),
        list(_SUFFIX_KEY),
        "left",
    )

    # Each suffix appears in two of three sorted lists, each merging two residue classes modulo 3. Its rank sums
    # the running count of its own class, from one list, and the running count of the other class in each list.
    entries_df = with_columns(
        ranked_df,
        next_rank=build_lead_expr("rank", 1),
        later_rank=build_lead_expr("rank", 2),
    ).selectExpr(
        *_SUFFIX_KEY,
        "at % 3 AS class",
        "stack(3, 0, symbol, next_rank, 0L, 1, rank, 0L, 0L, 2, symbol, second, later_rank) AS (list, a, b, c)",
    )
    count_conditions = {
        f"{role}_{list_id}": f"list = {list_id} AND class {operator} list"
        for list_id in range(3)
        for role, operator in (("hosts", "="), ("guests", "<>"))
    }
    merged_df = _running_counts(
        entries_df.filter("class IN (list, (list + 1) % 3)"),
        ["list", "a", "b", "c", *_SUFFIX_KEY],
        **count_conditions,
    )
    list_class_count, next_class_count = (
        f"array({role}_0, {role}_1, {role}_2)[list]" for role in ("hosts", "guests")
    )
    return aggregate(
        merged_df,
        _SUFFIX_KEY,
        rank=f"sum({list_class_count} + IF(class = list, {next_class_count}, 0))",
    )


def _running_counts(
    rows: DataFrame, order: Sequence[str], **conditions: str
) -> DataFrame:
    """Add an inclusive running count of matching rows for each condition. ``order`` must define a total ordering."""
    partitioned_df = materialise(
        with_columns(rows.repartitionByRange(*order), slice="spark_partition_id()")
    )
    totals_df = aggregate(
        partitioned_df,
        ["slice"],
        **{name: f"count_if({cond})" for name, cond in conditions.items()},
    )
    # One row per partition, so this window and the broadcast are small.
    offsets_df = totals_df.selectExpr(
        "slice", *(f"sum({n}) OVER (ORDER BY slice) - {n} AS {n}" for n in conditions)
    )
    window_clause = f"OVER (PARTITION BY slice ORDER BY {', '.join(order)} ROWS UNBOUNDED PRECEDING)"
    count_exprs = {
        name: f"{name} + count_if({cond}) {window_clause}"
        for name, cond in conditions.items()
    }
    return with_columns(
        partitioned_df.join(broadcast(offsets_df), "slice"), **count_exprs
    ).drop("slice")
