"""Audit trail of every closed window's outcome, as a table and as log lines."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tierfold.frames import union
from tierfold.functions.text import text_literal
from tierfold.functions.tiers import case_by_tier_type, window_status, type_literal
from tierfold.functions.time import interval_literal, format_iso_time
from tierfold.policy import STANDARD_POLICY, Policy, Tier
from tierfold.schemas import WINDOW_KEY

# A single outlier timestamp can create a gap of millions of empty windows. Gaps longer than this
# are split into blocks and repartitioned to avoid skew.
BLOCK_WINDOWS = 10_000


def audit_windows(
    windows_by_tier: Mapping[Tier, DataFrame], max_gap: int | None = None
) -> DataFrame:
    """Return the row count, summary status and number of deleted rows for every closed window.

    ``windows_by_tier`` maps each audited tier to its materialised window table. ``max_gap`` is the
    maximum ``empty_before`` in those tables, if known. A value below ``BLOCK_WINDOWS`` skips the scan for long gaps.
    """
    nonempty_df = union(
        windows_df.selectExpr(
            *WINDOW_KEY,
            f"{type_literal(tier.code)} AS type",
            "n",
            "consumed",
            "closed",
            "empty_before",
            "0L AS block",
        )
        for tier, windows_df in windows_by_tier.items()
    )
    start_sql = f"window_start - {case_by_tier_type(windows_by_tier, lambda tier: interval_literal(tier.width))} * back"
    row_count_sql = "IF(back = 0, n, 0L)"
    return _add_empty_windows(nonempty_df, max_gap).selectExpr(
        "id",
        "type",
        f"{start_sql} AS window_start",
        f"{start_sql} + {case_by_tier_type(windows_by_tier, lambda tier: interval_literal(tier.span))} AS window_end",
        f"{row_count_sql} AS n",
        f"{case_by_tier_type(windows_by_tier, lambda tier: window_status(row_count_sql, tier))} AS status",
        "IF(back = 0, consumed, 0L) AS deleted",
    )


def _add_empty_windows(nonempty_df: DataFrame, max_gap: int | None) -> DataFrame:
    """Fill gaps to return one row per closed window.

    ``back`` is the distance in windows to the next non-empty window, or 0 if the window itself is non-empty.
    """
    may_have_long_gaps = max_gap is None or max_gap >= BLOCK_WINDOWS
    blocks_df = (
        nonempty_df.unionByName(_explode_gap_blocks(nonempty_df))
        if may_have_long_gaps
        else nonempty_df
    )
    offsets_sql = (
        f"explode(sequence(block, least(block + {BLOCK_WINDOWS - 1}, empty_before)))"
    )
    return blocks_df.selectExpr("*", f"{offsets_sql} AS back").filter(
        "closed OR back > 0"
    )


def _explode_gap_blocks(nonempty_df: DataFrame) -> DataFrame:
    return (
        nonempty_df.filter(f"empty_before >= {BLOCK_WINDOWS}")
        .selectExpr(
            "* EXCEPT (block)",
            f"explode(sequence({BLOCK_WINDOWS}L, empty_before, {BLOCK_WINDOWS}L)) AS block",
        )
        .repartition(
            nonempty_df.sparkSession.sparkContext.defaultParallelism,
            *WINDOW_KEY,
            "block",
        )
    )


def format_log_lines(
    audit_df: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Return two log lines per audited window: one of kind ``outcome`` and one of kind ``deletion``."""
    label_sql = case_by_tier_type(policy, lambda tier: text_literal(tier.label))
    bounds_sql = (
        f"{format_iso_time('window_start')}, '; ', {format_iso_time('window_end')}"
    )
    subject_sql = (
        f"concat(' from ', id, ' for [ ', {bounds_sql}, ' ] (', {label_sql}, ')')"
    )
    outcome_sql = "concat(IF(status = 'inserted', 'Inserted summary', 'Not enough data'), subject)"
    deletion_sql = "concat('Deleted ', string(deleted), ' readings', subject)"
    return audit_df.selectExpr("*", f"{subject_sql} AS subject").selectExpr(
        "id",
        "type",
        "window_start",
        f"stack(2, 'outcome', {outcome_sql}, 'deletion', {deletion_sql}) AS (kind, line)",
    )
