"""A *pass*: run every tier in order, appending summaries and deleting what each tier consumed.

Each tier's window table is computed once and checkpointed. Its summaries, cutoffs, audit and
report are all read from that small table, so the statistics are computed only once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from tierfold.frames import aggregate, with_columns, union
from tierfold.functions.tiers import type_literal
from tierfold.operators import retention
from tierfold.operators.audit import audit_windows
from tierfold.operators.rollup import (
    to_stored_summaries,
    merge_windows,
    summarise_windows,
)
from tierfold.operators.row_keys import get_max_row_key, with_row_keys
from tierfold.operators.windows import count_windows, filter_by_tier
from tierfold.policy import FIVE_MINUTES, STANDARD_POLICY, Policy, Tier
from tierfold.schemas import CUTOFFS_SCHEMA, STATISTICS
from tierfold.workspace import SizedDataFrame, row_bytes_sql

WindowBuilder = Callable[[DataFrame, Tier], DataFrame]


@dataclass(frozen=True)
class TierRun:
    """What one tier makes of its ``inputs``.

    Whether it ``inserts`` and ``deletes`` any row, and its ``longest_gap`` of empty windows, are known without a job.
    """

    tier: Tier
    inputs: DataFrame
    windows: DataFrame
    cutoffs: SizedDataFrame
    last_key: int
    inserts: bool
    deletes: bool
    longest_gap: int

    @cached_property
    def summaries(self) -> DataFrame:
        """The summaries that the tier appends, each with a new ``reference``."""
        return to_stored_summaries(self.windows.filter("accepted"), self.tier)

    @cached_property
    def retained(self) -> DataFrame:
        """The inputs that wait for a later pass."""
        return retention.retained(self.inputs, self.cutoffs)

    @cached_property
    def purged(self) -> DataFrame:
        """The inputs that the tier deletes."""
        return retention.purged(self.inputs, self.cutoffs)

    @cached_property
    def audit(self) -> DataFrame:
        """The outcome of every closed window."""
        return audit_windows({self.tier: self.windows})

    @cached_property
    def report(self) -> DataFrame:
        """One row of totals."""
        totals = aggregate(
            self.windows,
            [],
            series="count_if(is_last)",
            closed_windows="coalesce(sum(empty_before), 0L) + count_if(closed)",
            inserted="count_if(accepted)",
            deleted="coalesce(sum(consumed) FILTER (WHERE closed), 0L)",
        )
        return totals.withColumn(
            "input_rows", aggregate(self.inputs, [], n="count(*)").scalar()
        ).selectExpr(
            f"{type_literal(self.tier.code)} AS type",
            "input_rows",
            "series",
            "closed_windows",
            "inserted",
            "closed_windows - inserted AS rejected",
            "deleted",
            "input_rows - deleted AS retained",
        )


@dataclass(frozen=True)
class CompactionPass:
    """The runs of all tiers, and the stored summaries that no tier consumes."""

    runs: tuple[TierRun, ...]
    permanent: DataFrame

    @property
    def readings(self) -> DataFrame:
        """The readings table after the pass."""
        return self.runs[0].retained

    @property
    def summaries(self) -> DataFrame:
        """The summary table after the pass."""
        return union(
            [
                self.permanent,
                self.runs[-1].summaries,
                *(run.retained for run in self.runs[1:]),
            ]
        )

    @property
    def appended(self) -> DataFrame:
        """Every summary that the pass made, including those that a higher tier then consumed."""
        return union(run.summaries for run in self.runs)

    @property
    def audit(self) -> DataFrame:
        """The outcome of every closed window of every tier."""
        longest_gap = max(run.longest_gap for run in self.runs)
        return audit_windows({run.tier: run.windows for run in self.runs}, longest_gap)

    @property
    def report(self) -> DataFrame:
        """One row of totals per tier."""
        return union(run.report for run in self.runs)

    @property
    def last_key(self) -> int:
        """A ``reference`` that no summary exceeds after the pass."""
        return self.runs[-1].last_key


def run_tier(
    inputs: DataFrame,
    tier: Tier = FIVE_MINUTES,
    build: WindowBuilder = summarise_windows,
    last_key: int = 0,
) -> TierRun:
    """Compute and checkpoint one tier's window table. New summaries get keys above ``last_key``."""
    windows, last_key, seen = with_row_keys(
        build(inputs, tier),
        last_key,
        cutoffs=f"sum(IF(is_last, {row_bytes_sql(CUTOFFS_SCHEMA)}, 0))",
        inserts="coalesce(max(accepted), false)",
        deletes="coalesce(max(closed), false)",
        longest_gap="coalesce(max(empty_before), 0L)",
    )
    cutoffs = SizedDataFrame(
        retention.compute_cutoffs_from_windows(windows, tier), seen["cutoffs"] or 0
    )
    return TierRun(
        tier,
        inputs,
        windows,
        cutoffs,
        last_key,
        seen["inserts"],
        seen["deletes"],
        seen["longest_gap"],
    )


def run_pass(
    readings: DataFrame,
    summaries: DataFrame,
    policy: Policy = STANDARD_POLICY,
    last_key: int | None = None,
) -> CompactionPass:
    """Run all tiers. Each sees the stored summaries of the tier below and those just made.

    The inputs are not changed. ``last_key`` is the highest ``reference`` that a summary has ever
    had, if that is not simply the highest in ``summaries``.
    """
    last_key = get_max_row_key(summaries) if last_key is None else last_key
    first = run_tier(readings, policy.first, summarise_windows, last_key)
    return _continue_pass(first, summaries, policy, merge_windows)


def dry_run(
    readings: DataFrame, summaries: DataFrame, policy: Policy = STANDARD_POLICY
) -> CompactionPass:
    """Work out what a pass would close, accept and delete, without reading any temperature.

    The new summaries of the result are placeholders, with null statistics and arbitrary keys.
    """
    return _continue_pass(
        run_tier(readings, policy.first, _count_windows_without_stats),
        summaries,
        policy,
        _count_windows_without_stats,
    )


def get_retained_summaries(
    summaries: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """The stored summaries that the upper tiers leave when there are no new readings."""
    last_stored = get_max_row_key(summaries)
    runs = _run_upper_tiers(
        summaries.limit(0), last_stored, summaries, policy, _count_windows_without_stats
    )
    survivors = union(
        [get_permanent_summaries(summaries, policy), *(run.retained for run in runs)]
    )
    return survivors.filter(f"reference <= {last_stored}")


def get_permanent_summaries(summaries: DataFrame, policy: Policy) -> DataFrame:
    """The summaries of the types that no tier of ``policy`` consumes."""
    return summaries.filter(
        ~summaries["type"].isin([child.code for child, _ in policy.steps])
    )


def _continue_pass(
    first: TierRun, summaries: DataFrame, policy: Policy, build: WindowBuilder
) -> CompactionPass:
    upper = _run_upper_tiers(first.summaries, first.last_key, summaries, policy, build)
    return CompactionPass((first, *upper), get_permanent_summaries(summaries, policy))


def _run_upper_tiers(
    appended: DataFrame,
    last_key: int,
    summaries: DataFrame,
    policy: Policy,
    build: WindowBuilder,
) -> list[TierRun]:
    runs = []
    for child, parent in policy.steps:
        run = run_tier(
            filter_by_tier(summaries, child).unionByName(appended),
            parent,
            build,
            last_key,
        )
        appended, last_key = run.summaries, run.last_key
        runs.append(run)
    return runs


def _count_windows_without_stats(rows: DataFrame, tier: Tier) -> DataFrame:
    return with_columns(
        count_windows(rows, tier), **dict.fromkeys(STATISTICS, "double(NULL)")
    )
