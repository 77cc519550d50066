"""Tiered rollups and retention of sensor time series on Apache Spark."""

from tierfold.operators.rollup import rollup_cascade, rollup_readings, rollup_summaries
from tierfold.plans.compaction import compact
from tierfold.plans.passes import dry_run, run_pass
from tierfold.policy import DAY, FIVE_MINUTES, HOUR, STANDARD_POLICY, Policy, Tier
from tierfold.session import build_session
from tierfold.sources.store import TableStore
from tierfold.sources.tables import Tables, as_readings, parse_time

__all__ = [
    "DAY",
    "FIVE_MINUTES",
    "HOUR",
    "STANDARD_POLICY",
    "Policy",
    "TableStore",
    "Tables",
    "Tier",
    "as_readings",
    "build_session",
    "compact",
    "dry_run",
    "parse_time",
    "rollup_cascade",
    "rollup_readings",
    "rollup_summaries",
    "run_pass",
]
