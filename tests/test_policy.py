"""Test that tiers and policies reject configurations that would misalign windows."""

from datetime import timedelta

import pytest

from tierfold import DAY, FIVE_MINUTES, HOUR, STANDARD_POLICY, Policy, Tier

MINUTE = timedelta(minutes=1)


def test_standard_completeness_thresholds_are_ninety_percent():
    derived = Policy.from_widths(
        FIVE_MINUTES.slot, [tier.width for tier in STANDARD_POLICY]
    )
    assert (
        [tier.gate for tier in derived]
        == [tier.gate for tier in STANDARD_POLICY]
        == [54, 11, 22]
    )


def test_window_span_ends_at_last_slot():
    assert [tier.span.total_seconds() for tier in STANDARD_POLICY] == [
        295,
        55 * 60,
        23 * 3600,
    ]


@pytest.mark.parametrize(
    "build",
    [
        pytest.param(
            lambda: Policy.from_widths(MINUTE, [15 * MINUTE, 40 * MINUTE]),
            id="widths do not nest",
        ),
        pytest.param(
            lambda: Policy.from_widths(MINUTE, [15 * MINUTE, 15 * MINUTE]),
            id="widths do not grow",
        ),
        pytest.param(
            lambda: Policy((FIVE_MINUTES, DAY)), id="slot is not the width below"
        ),
        pytest.param(lambda: Policy((HOUR, FIVE_MINUTES)), id="codes fall"),
        pytest.param(lambda: Policy(()), id="no tiers"),
        pytest.param(lambda: Tier(0, MINUTE, MINUTE, 1), id="code of raw readings"),
        pytest.param(lambda: Tier(1, MINUTE, timedelta(0), 1), id="no slot"),
        pytest.param(lambda: Tier(1, MINUTE, MINUTE, 0), id="no gate"),
    ],
)
def test_rejects_invalid_configuration(build):
    with pytest.raises(ValueError):
        build()
