"""A resumable pass that commits after every tier, for backlogs too large to reprocess after a failure.

Each tier's appends and deletes are still committed atomically, so a restart never sees a partially
applied tier. The store has the same layout as one written by ``compact``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tierfold.operators.rollup import merge_windows, summarise_windows
from tierfold.operators.row_keys import get_max_row_key
from tierfold.operators.windows import filter_by_tier
from tierfold.plans.compaction import WAITING, has_committed_pass, get_tier_partition
from tierfold.plans.passes import TierRun, get_permanent_summaries, run_tier
from tierfold.policy import STANDARD_POLICY, Policy, Tier
from tierfold.sources.store import Transaction, TableStore


@dataclass(frozen=True)
class AppendedTier:
    """A tier whose summaries are written but not visible until they are committed with its deletes."""

    child: Tier
    run: TierRun
    change: Transaction

    def delete_and_commit(self) -> None:
        """Delete the consumed rows and commit the tier's transaction."""
        self.change.replace(
            "summaries", self.run.retained, get_tier_partition(self.child)
        )
        self.change.commit(finished_tier=self.run.tier.code, last_key=self.run.last_key)


def begin_pass(
    store: TableStore,
    readings: DataFrame,
    summaries: DataFrame,
    policy: Policy = STANDARD_POLICY,
) -> None:
    """Run and commit the first tier, unless already committed. The source tables are not needed afterwards."""
    if "finished_tier" in store.progress:
        return
    if has_committed_pass(store):
        raise ValueError(
            f"the store at {store.folder.location} was written by another job"
        )
    max_stored_key = get_max_row_key(summaries)
    run = run_tier(readings, policy.first, summarise_windows, max_stored_key)
    transaction = _stage_append(store, run).replace("readings", run.retained, WAITING)
    for child, _ in policy.steps:
        transaction.append(
            "summaries", filter_by_tier(summaries, child), get_tier_partition(child)
        )
    transaction.append(
        "summaries",
        get_permanent_summaries(summaries, policy),
        get_tier_partition(policy.last),
    )
    transaction.commit(
        finished_tier=run.tier.code,
        last_key=run.last_key,
        last_stored_key=max_stored_key,
    )


def append_next_tier(
    store: TableStore, policy: Policy = STANDARD_POLICY
) -> AppendedTier | None:
    """Write the summaries of the first unfinished tier, or return None if the pass is complete."""
    for child, parent in policy.steps:
        if child.code == store.progress["finished_tier"]:
            run = run_tier(
                store.read("summaries", [get_tier_partition(child)]),
                parent,
                merge_windows,
                store.progress["last_key"],
            )
            return AppendedTier(child, run, _stage_append(store, run).write())
    return None


def finish_pass(store: TableStore, policy: Policy = STANDARD_POLICY) -> None:
    """Run the remaining tiers using only the data in ``store``."""
    while appended_tier := append_next_tier(store, policy):
        appended_tier.delete_and_commit()


def read_added_summaries(store: TableStore) -> DataFrame:
    """Read the summaries that the pass added to ``store``, excluding pre-existing ones."""
    return store.read("summaries").filter(
        f"reference > {store.progress['last_stored_key']}"
    )


def _stage_append(store: TableStore, run: TierRun) -> Transaction:
    return (
        store.begin()
        .append("summaries", run.summaries, get_tier_partition(run.tier))
        .append("audit", run.audit)
    )
