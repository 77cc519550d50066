"""SQL expressions that depend on a tier or on the ``type`` column of a summary."""

from collections.abc import Callable, Iterable

from tierfold.functions.time import floor_time, interval_literal
from tierfold.policy import Policy, Tier


def type_literal(code: int) -> str:
    """Cast a tier code to the data type of the ``type`` column."""
    return f"tinyint({code})"


def case_by_tier_type(tiers: Iterable[Tier], build_expr: Callable[[Tier], str]) -> str:
    """Build a CASE on ``type`` with one ``build_expr(tier)`` branch per tier. Other types yield null."""
    branches = " ".join(f"WHEN {tier.code} THEN {build_expr(tier)}" for tier in tiers)
    return f"CASE type {branches} END"


def window_end(start: str, tier: Tier) -> str:
    """Return the inclusive end of the window that begins at ``start``."""
    return f"({start} + {interval_literal(tier.span)})"


def last_closed_end(latest_time: str, tier: Tier) -> str:
    """Return the end of the last closed window, given the latest timestamp of a series."""
    return window_end(
        floor_time(f"{latest_time} - {interval_literal(tier.span)}", tier.width), tier
    )


def window_status(row_count: str, tier: Tier) -> str:
    """Return the status of a closed window, based on whether ``row_count`` meets the tier's minimum."""
    return f"IF({row_count} >= {tier.gate}, 'inserted', 'not_enough_data')"


def period_start(time: str, policy: Policy) -> str:
    """Floor ``time`` to the width of the tier identified by the row's ``type``."""
    return case_by_tier_type(policy, lambda tier: floor_time(time, tier.width))


def period_end(start: str, policy: Policy) -> str:
    """Return the exclusive end of a full period from ``start``, for the tier identified by the row's ``type``."""
    return f"({start} + {case_by_tier_type(policy, lambda tier: interval_literal(tier.width))})"
