"""Deduplicate and merge rows that were delivered, measured or summarised more than once.

All deduplication uses aggregates, so any number of duplicates is combined map-side before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tierfold.frames import aggregate, with_columns
from tierfold.operators.joins import skew_aware_join, mark_possible_matches
from tierfold.operators.windows import drop_null_keys
from tierfold.schemas import READING_COLUMNS, STATISTICS, SUMMARY_COLUMNS, SUMMARY_KEY
from tierfold.workspace import materialise

MEASUREMENT_COLUMNS = ("id", "datetime", "temperature")

# Group consecutive keys into blocks, so that a fixed-size bitmap can track the key ranges of a large feed.
KEY_BLOCK = "shiftright(reference, 8)"


def get_latest_records(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], /, **extra: str
) -> DataFrame:
    """Return the ``columns`` of the row with the highest ``reference`` for each key, including null values."""
    return aggregate(
        df, keys, **{name: f"max_by({name}, reference)" for name in columns}, **extra
    )


def deduplicate_measurements(
    readings: DataFrame, group_keys: Sequence[str] = ("id",)
) -> DataFrame:
    """Keep the most recently sent reading for each series and timestamp.

    ``group_keys`` may include time period columns. If the readings are already partitioned by them, no shuffle is needed.
    """
    return get_latest_records(
        drop_null_keys(readings), [*group_keys, "datetime"], ["temperature"]
    )


def deduplicate_arrivals(arrivals: DataFrame) -> DataFrame:
    """Deduplicate a feed by ``reference``, keeping the row from the earliest ``poll`` and counting ``deliveries``."""
    first_delivery_exprs = {
        name: f"min_by({name}, poll)" for name in MEASUREMENT_COLUMNS
    }
    return aggregate(
        arrivals,
        ["reference"],
        **first_delivery_exprs,
        poll="min(poll)",
        deliveries="count(*)",
    )


def merge_feed(readings: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Merge an at-least-once feed into ``readings`` by row key. Stored readings always take precedence.

    Adds ``first_poll``, which is null for stored readings, and ``deliveries``. The merge is idempotent:
    replaying the feed changes no reading. Stored readings bypass the join unless the feed has a
    key close to theirs, so a few old redeliveries do not force a join over the whole table.
    """
    min_feed_key = aggregate(arrivals, [], key="coalesce(min(reference), 0L)").first()[
        "key"
    ]
    with_block = with_columns(
        readings.filter("reference IS NOT NULL"), _block=KEY_BLOCK
    )
    marked = mark_possible_matches(
        with_block, with_columns(arrivals, _block=KEY_BLOCK), ["_block"], "_is_near"
    )
    may_match_feed = f"reference >= {min_feed_key} AND _is_near"
    unmatched = marked.filter(f"NOT ({may_match_feed})").select(*READING_COLUMNS)
    unmatched = with_columns(unmatched, first_poll="int(NULL)", deliveries="0L")
    candidates = marked.filter(may_match_feed).selectExpr(
        *READING_COLUMNS, "true AS is_stored"
    )
    merged = candidates.alias("stored").join(
        deduplicate_arrivals(arrivals).alias("fed"), "reference", "full"
    )
    return merged.selectExpr(
        "reference",
        *(
            f"IF(is_stored, stored.{name}, fed.{name}) AS {name}"
            for name in MEASUREMENT_COLUMNS
        ),
        "IF(is_stored, NULL, poll) AS first_poll",
        "coalesce(deliveries, 0L) AS deliveries",
    ).unionByName(unmatched)


def upsert(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert summaries, returning one row per series, type and time. An update replaces all matching rows.

    ``updates`` must have higher row keys than ``existing``. ``action`` records whether a row was
    ``inserted``, ``replaced`` existing rows or was ``kept``.
    """
    combined = with_columns(existing, is_new="false").unionByName(
        with_columns(updates, is_new="true")
    )
    action_sql = "CASE WHEN every(is_new) THEN 'inserted' WHEN some(is_new) THEN 'replaced' ELSE 'kept' END"
    merged = get_latest_records(
        combined, SUMMARY_KEY, ["reference", *STATISTICS], action=action_sql
    )
    return merged.select("reference", *SUMMARY_COLUMNS, "action")


def deduplicate_summaries(summaries: DataFrame) -> DataFrame:
    """Deduplicate identical summaries, keeping the lowest ``reference`` and counting ``copies``.

    ``versions`` counts the distinct summaries for the window; a value above 1 means their statistics conflict.
    """
    deduplicated = materialise(
        aggregate(
            summaries, SUMMARY_COLUMNS, reference="min(reference)", copies="count(*)"
        )
    )
    conflicts = aggregate(deduplicated, SUMMARY_KEY, versions="count(*)").filter(
        "versions > 1"
    )
    return skew_aware_join(deduplicated, conflicts, SUMMARY_KEY, "left").selectExpr(
        "reference", *SUMMARY_COLUMNS, "copies", "coalesce(versions, 1L) AS versions"
    )
