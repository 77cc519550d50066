"""Rollup tiers and policies: the window width and minimum row count for each resolution."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import timedelta
from itertools import pairwise

RAW_TYPE = 0
MAX_TYPE = 127


@dataclass(frozen=True)
class Tier:
    """The window settings for one rollup resolution.

    Windows are clock-aligned, start every ``width`` and end, inclusively, one ``slot`` before the
    next one starts. ``slot`` is the expected interval between input rows, so a window's end is the
    timestamp of its last expected row. ``gate`` is the minimum row count for a window to be
    summarised. Its summary is stored with ``code`` in the ``type`` column.
    """

    code: int
    width: timedelta
    slot: timedelta
    gate: int
    label: str = ""

    def __post_init__(self) -> None:
        if not RAW_TYPE < self.code <= MAX_TYPE:
            raise ValueError(
                f"a tier's code must be from 1 to {MAX_TYPE}, not {self.code}"
            )
        if self.slot < timedelta(milliseconds=1):
            raise ValueError(
                f"tier {self.code}: the slot must be at least a millisecond"
            )
        if self.width < self.slot or self.width % self.slot:
            raise ValueError(
                f"tier {self.code}: width {self.width} is not a multiple of {self.slot}"
            )
        if self.gate < 1:
            raise ValueError(f"tier {self.code}: the gate must be at least one row")
        if not self.label:
            object.__setattr__(self, "label", f"tier {self.code}")

    @property
    def span(self) -> timedelta:
        """The duration from a window's start to its inclusive end."""
        return self.width - self.slot

    @property
    def expected_rows(self) -> int:
        """The number of rows in a window with no missing data."""
        return self.width // self.slot


def compute_min_rows(expected_rows: int, percent: int) -> int:
    """Return ``percent`` percent of ``expected_rows``, rounded up."""
    return -(-expected_rows * percent // 100)


@dataclass(frozen=True)
class Policy:
    """Tiers in execution order. The first consumes readings; the rest consume the previous tier's summaries."""

    tiers: tuple[Tier, ...]

    def __post_init__(self) -> None:
        object.__setattr__(self, "tiers", tuple(self.tiers))
        if not self.tiers:
            raise ValueError("a policy needs at least one tier")
        for child, parent in self.steps:
            if parent.code <= child.code:
                raise ValueError(
                    f"tier codes must rise, but {parent.code} follows {child.code}"
                )
            if parent.slot != child.width or parent.width == child.width:
                raise ValueError(
                    f"tier {parent.code} does not nest: its slot must be tier {child.code}'s width, "
                    f"{child.width}, and its own width a larger multiple of that"
                )

    @classmethod
    def from_widths(
        cls, cadence: timedelta, widths: Sequence[timedelta], percent: int = 90
    ) -> Policy:
        """Build tiers 1, 2, ... for readings ``cadence`` apart, each requiring ``percent`` of its expected rows."""
        slots = [cadence, *widths]
        return cls(
            tuple(
                Tier(code, width, slot, compute_min_rows(width // slot, percent))
                for code, (slot, width) in enumerate(pairwise(slots), start=1)
            )
        )

    def __iter__(self) -> Iterator[Tier]:
        return iter(self.tiers)

    @property
    def first(self) -> Tier:
        """The tier that consumes raw readings."""
        return self.tiers[0]

    @property
    def last(self) -> Tier:
        """The tier whose summaries are retained indefinitely."""
        return self.tiers[-1]

    @property
    def steps(self) -> list[tuple[Tier, Tier]]:
        """The ``(child, parent)`` pairs of consecutive tiers, where the parent consumes the child."""
        return list(pairwise(self.tiers))


# The standard tiers: sensors report every 5 seconds and a window needs about 90% of its expected rows.
FIVE_MINUTES = Tier(1, timedelta(minutes=5), timedelta(seconds=5), 54, "5 min")
HOUR = Tier(2, timedelta(hours=1), timedelta(minutes=5), 11, "hour")
DAY = Tier(3, timedelta(days=1), timedelta(hours=1), 22, "day")
STANDARD_POLICY = Policy((FIVE_MINUTES, HOUR, DAY))
