"""Arithmetic on timezone-naive timestamps (``TIMESTAMP_NTZ``).

Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone,
which shifts timestamps that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

import re
from datetime import datetime, timedelta

from tierfold.functions.text import matches

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# Regex for each field of a timestamp pattern. Calendar validity is checked later, during parsing.
FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MM": "[0-9]{2}",
    "dd": "[0-9]{2}",
    "HH": "([01][0-9]|2[0-3])",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
    **{"S" * length: "[0-9]" * length for length in range(1, 7)},
}


def interval_literal(duration: timedelta) -> str:
    """Convert a non-negative duration to a SQL interval literal."""
    seconds, micros = divmod(duration // MICROSECOND, 1_000_000)
    return f"INTERVAL '{seconds}.{micros:06d}' SECOND"


def format_duration(duration: timedelta) -> str:
    """Format a duration for use in windows, watermarks and triggers."""
    return f"{duration // MICROSECOND} microseconds"


def time_literal(time: datetime) -> str:
    """Convert a naive datetime to a ``TIMESTAMP_NTZ`` literal."""
    return f"TIMESTAMP_NTZ '{time.isoformat(sep=' ')}'"


def periods_between(start: str, end: str, width: timedelta) -> str:
    """Return the number of whole periods of ``width`` between two timestamps."""
    return f"((({end}) - ({start})) div {interval_literal(width)})"


def seconds_between(start: str, end: str) -> str:
    """Return ``end`` minus ``start`` in seconds, with microsecond precision."""
    return f"({periods_between(start, end, MICROSECOND)} / 1e6)"


def epoch_micros(time: str) -> str:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return periods_between(EPOCH, time, MICROSECOND)


def from_epoch_micros(micros: str) -> str:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return f"({EPOCH} + {interval_literal(MICROSECOND)} * ({micros}))"


def floor_time(time: str, width: timedelta) -> str:
    """Round ``time`` down to an epoch-aligned multiple of ``width``."""
    return f"(({time}) - {interval_literal(MICROSECOND)} * pmod({epoch_micros(time)}, {width // MICROSECOND}))"


def time_window(time: str, width: timedelta, offset: timedelta = timedelta(0)) -> str:
    """Return the tumbling window containing ``time``, as a struct of ``start`` and exclusive ``end``.

    Prefer this for raw rows, as it is several times cheaper than ``floor_time``. Spark allows only
    one distinct window expression per projection and drops rows where ``time`` is null.
    """
    return f"window({time}, '{format_duration(width)}', '{format_duration(width)}', '{format_duration(offset)}')"


def format_iso_time(time: str) -> str:
    """Format a timestamp as ISO 8601, e.g. ``2024-01-31T09:00:00``, truncating fractional seconds."""
    return f"replace(substring_index(CAST({time} AS STRING), '.', 1), ' ', 'T')"


def parsed_time(text: str, pattern: str) -> str:
    """Parse ``text`` as a timestamp, yielding null unless the whole string matches ``pattern``.

    The pattern requires ``yyyy``, ``MM`` and ``dd``; ``HH``, ``mm``, ``ss`` and one to six ``S`` are optional.
    Fields may be separated by punctuation or single-quoted text. Each pattern letter matches exactly
    one ASCII digit, and only valid timestamps in the years 1 to 9999 are accepted.
    """
    regex, fields, position = "", {}, 1
    for token in re.findall(r"'[^']+'|y+|M+|d+|H+|m+|s+|S+|.", pattern):
        literal = token.strip("'")
        if token in FIELD_PATTERNS and token[0] not in fields:
            regex += FIELD_PATTERNS[token]
            fields[token[0]] = f"substring({text}, {position}, {len(token)})"
        elif token[0].isalpha() or not literal:
            raise ValueError(f"the time pattern {pattern} cannot have {token} there")
        else:
            regex += re.escape(literal)
        position += len(literal)
    if not fields.keys() >= set("yMd"):
        raise ValueError(f"the time pattern {pattern} lacks a year, month or day")
    all_fields = dict.fromkeys("HmsS", "'00'") | fields
    iso = "concat({y}, '-', {M}, '-', {d}, ' ', {H}, ':', {m}, ':', {s}, '.', {S})".format_map(
        all_fields
    )
    return f"IF({matches(text, regex)}, try_cast({iso} AS TIMESTAMP_NTZ), NULL)"
