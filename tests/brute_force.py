"""Pure-Python reference implementation of a rollup pass, using exact arithmetic to verify the Spark jobs."""

import statistics
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from typing import NamedTuple

from tests.rows import Arrival, Reading, Summary
from tierfold import FIVE_MINUTES, STANDARD_POLICY, Tier


class WindowOutcome(NamedTuple):
    """A closed window with its member rows and all rows deleted when it closes."""

    id: str
    start: datetime
    members: list
    deleted: list


class Tables(NamedTuple):
    """The readings and summaries tables after a pass, plus the summaries it appended."""

    readings: list[Reading]
    summaries: list[Summary]
    appended: list[Summary]


def group_by_key[Row](rows: Iterable[Row], key: Callable[[Row], Hashable]) -> dict:
    """Group rows by key, preserving input order."""
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def filter_valid_rows(rows: Iterable) -> list:
    """Return rows with a non-null series id and timestamp."""
    return [row for row in rows if row.id is not None and row.datetime is not None]


def floor_time(timestamp: datetime, width: timedelta) -> datetime:
    """Return the start of the epoch-aligned window containing ``timestamp``."""
    return timestamp - (timestamp - datetime(1970, 1, 1)) % width


def half_up(value: float | Decimal | None, step: str = "0.1") -> float | None:
    """Round to nine decimal places and then to ``step``, with ties away from zero."""
    if value is None:
        return None
    return float(
        Decimal(value)
        .quantize(Decimal("1e-9"), ROUND_HALF_UP)
        .quantize(Decimal(step), ROUND_HALF_UP)
    )


def non_null_decimals(rows: Iterable, column: str) -> list[Decimal]:
    """Return a column's non-null values as decimals parsed from their ``repr``."""
    return [
        Decimal(repr(value))
        for row in rows
        if (value := getattr(row, column)) is not None
    ]


def compute_statistics(values: list[Decimal]) -> list[float | None]:
    """Compute the mean, variance, minimum, quartiles and maximum of a window's temperatures."""
    if not values:
        return [None] * 7
    quartiles = (
        statistics.quantiles(values, method="inclusive")
        if len(values) > 1
        else values * 3
    )
    variance = statistics.variance(values) if len(values) > 1 else None
    mean = statistics.mean(values)
    return [
        half_up(mean),
        half_up(variance),
        float(min(values)),
        *map(half_up, quartiles),
        float(max(values)),
    ]


def merge_statistics(rows: list[Summary]) -> list[float | None]:
    """Aggregate the seven statistics across a window's child summaries."""
    aggregators = {
        "minimum": lambda values: float(min(values)),
        "maximum": lambda values: float(max(values)),
    }
    columns = {name: non_null_decimals(rows, name) for name in Summary._fields[3:-1]}
    return [
        (
            aggregators.get(name, lambda values: half_up(statistics.mean(values)))(
                values
            )
            if values
            else None
        )
        for name, values in columns.items()
    ]


def close(rows: list, tier: Tier) -> tuple[list[WindowOutcome], list]:
    """Return all closed windows for ``rows``, including empty ones, and the remaining rows."""
    outcomes = []
    remaining = [row for row in rows if not filter_valid_rows([row])]
    for series_id, series_rows in group_by_key(
        filter_valid_rows(rows), lambda row: row.id
    ).items():
        pending = sorted(series_rows, key=lambda row: row.datetime, reverse=True)
        first_start, latest_time = (
            floor_time(pending[-1].datetime, tier.width),
            pending[0].datetime,
        )
        for start in (
            first_start + n * tier.width
            for n in range((latest_time + tier.slot - first_start) // tier.width)
        ):
            deleted = []
            while pending and pending[-1].datetime <= start + tier.span:
                deleted.append(pending.pop())
            outcomes.append(
                WindowOutcome(
                    series_id,
                    start,
                    [row for row in deleted if row.datetime >= start],
                    deleted,
                )
            )
        remaining += pending
    return outcomes, remaining


def filter_accepted_windows(
    outcomes: list[WindowOutcome], tier: Tier = FIVE_MINUTES
) -> list[WindowOutcome]:
    """Return the windows that meet the tier's minimum row count."""
    return [outcome for outcome in outcomes if len(outcome.members) >= tier.gate]


def summarise(
    outcomes: list[WindowOutcome], tier: Tier = FIVE_MINUTES
) -> list[Summary]:
    """Build a summary with a null key for each window that meets the tier's minimum row count."""

    def aggregate(rows: list) -> list:
        return (
            merge_statistics(rows)
            if isinstance(rows[0], Summary)
            else compute_statistics(non_null_decimals(rows, "temperature"))
        )

    return [
        Summary(None, window.start, window.id, *aggregate(window.members), tier.code)
        for window in filter_accepted_windows(outcomes, tier)
    ]


def run_pass(readings: list[Reading], summaries: list[Summary]) -> Tables:
    """Run one rollup pass with the standard policy."""
    rows_by_type = group_by_key(summaries, lambda row: row.type)
    rows_by_type[0] = readings
    appended = []
    for tier in STANDARD_POLICY:
        outcomes, rows_by_type[tier.code - 1] = close(rows_by_type[tier.code - 1], tier)
        new_summaries = summarise(outcomes, tier)
        rows_by_type[tier.code] += new_summaries
        appended += new_summaries
    return Tables(
        rows_by_type.pop(0),
        [row for rows in rows_by_type.values() for row in rows],
        appended,
    )


def group_by_poll(arrivals: list[Arrival]) -> list[tuple[int, list[Arrival]]]:
    """Return ``(poll, rows)`` pairs in ascending poll order."""
    return sorted(group_by_key(arrivals, lambda row: row.poll).items())


def run_service(
    readings: list[Reading], summaries: list[Summary], arrivals: list[Arrival]
) -> Tables:
    """Run an initial pass over the stored tables, then another after each poll."""
    tables = run_pass(readings, summaries)
    for _, rows in group_by_poll(arrivals):
        tables = run_pass(
            tables.readings + [Reading(*row[:-1]) for row in rows], tables.summaries
        )
    return tables


def close_windows_by_poll(
    arrivals: list[Arrival],
) -> Iterator[tuple[int, list[WindowOutcome]]]:
    """Yield each poll with the 5-minute windows it closes, starting from empty state."""
    pending = []
    for poll, rows in group_by_poll(arrivals):
        outcomes, pending = close(pending + filter_valid_rows(rows), FIVE_MINUTES)
        yield poll, outcomes


def drop_reference(summaries: Iterable[Summary]) -> list[tuple]:
    """Return the summaries as tuples without the ``reference`` field."""
    return [row[1:] for row in summaries]
