"""Streaming jobs that process each reading of an at-least-once feed exactly once, however late it arrives.

Deduplication needs one key per reading, far too many for Spark's state store. The keys are kept in
stored tables instead, and each poll is compared only with stored keys close to its own.
"""

from collections.abc import Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, StringType

from tierfold.frames import aggregate, with_columns
from tierfold.functions.time import EPOCH, periods_between
from tierfold.operators.joins import (
    skew_aware_join,
    mark_bitmap_matches,
    filter_possible_matches,
)
from tierfold.operators.repeats import KEY_BLOCK
from tierfold.operators.rollup import to_summaries, aggregate_streaming_windows
from tierfold.operators.windows import (
    assign_tier_windows,
    filter_by_tier,
    unusable,
    drop_null_keys,
)
from tierfold.policy import DAY, FIVE_MINUTES, Tier
from tierfold.schemas import ARRIVALS_SCHEMA, SUMMARY_FIELDS, WINDOW_KEY, build_schema
from tierfold.sources.store import Transaction, TableStore
from tierfold.streaming.sinks import (
    EVERY_SECOND,
    start_appending,
    start_committing,
    start_relaying,
)
from tierfold.workspace import SizedDataFrame, materialise, materialise_with_size

SEEN = build_schema(ARRIVALS_SCHEMA["reference"])
ALERTS = build_schema(
    *ARRIVALS_SCHEMA, baseline_day=DateType(), side=StringType(), bound=DoubleType()
)
REVISED = build_schema(*SUMMARY_FIELDS, n=LongType(), last_poll=IntegerType())

SERIES_HASH = "xxhash64(id)"
OUT_OF_RANGE = "temperature < minimum OR temperature > maximum"


class DeduplicationKey(NamedTuple):
    """The columns that identify duplicates (``keys``) and SQL mapping them to a bitmap position (``bit``).

    Nearby keys may share a bit. The last key column is used for data skipping when scanning stored rows.
    """

    keys: Sequence[str]
    bit: str


SAME_ROW = DeduplicationKey(["reference"], f"xxhash64({KEY_BLOCK})")

# A series' minutes map to adjacent bits, so a poll needs about one word per series and scans get good cache locality.
_MINUTE = f"coalesce({periods_between(EPOCH, 'datetime', timedelta(minutes=1))}, 0L)"
SAME_MEASUREMENT = DeduplicationKey(
    ["id", "datetime"],
    f"shiftleft(xxhash64(id, shiftright({_MINUTE}, 6)), 6) | ({_MINUTE} & 63)",
)


def first_arrivals(
    batch: DataFrame, seen: DataFrame, identity: DeduplicationKey = SAME_ROW
) -> DataFrame:
    """Deduplicate ``batch``, keeping the first row by ``poll``, then ``reference``, for each key not in ``seen``.

    An aggregation is used because ``dropDuplicates`` would keep an arbitrary row, and a join would
    shuffle all duplicates of a key to one task.
    """
    keys = identity.keys
    sort_columns = dict.fromkeys(
        name for name in ("poll", "reference", *batch.columns) if name not in keys
    )
    seen_keys = with_columns(
        _find_candidate_duplicate_keys(seen, batch, identity), is_new="false"
    )
    combined = with_columns(batch, is_new="true").unionByName(
        seen_keys, allowMissingColumns=True
    )
    first_per_key = aggregate(
        combined,
        keys,
        first=f"min(struct({', '.join(sort_columns)}))",
        is_new="every(is_new)",
    )
    return (
        first_per_key.filter("is_new").select(*keys, "first.*").select(*batch.columns)
    )


def _find_candidate_duplicate_keys(
    seen: DataFrame, batch: DataFrame, identity: DeduplicationKey
) -> DataFrame:
    """Return keys in ``seen`` that also occur in ``batch``, allowing false positives, without shuffling ``seen``."""
    range_key = identity.keys[-1]
    bounds = aggregate(
        batch,
        [],
        lowest=f"string(min({range_key}))",
        highest=f"string(max({range_key}))",
    ).first()
    in_range = col(range_key).between(
        *(lit(bound).cast(batch.schema[range_key].dataType) for bound in bounds)
    )
    candidates = mark_bitmap_matches(
        seen.filter(in_range | isnull(range_key)), batch, identity.bit, "_is_near"
    )
    return candidates.filter("_is_near").select(*identity.keys)


def start_deduplication(
    arrivals: DataFrame, store: TableStore, every: timedelta = EVERY_SECOND
) -> StreamingQuery:
    """Append each measurement to ``readings`` once, even if it is redelivered or resent with a new ``reference``."""
    store.declare(readings=ARRIVALS_SCHEMA)

    def stage_batch(batch: DataFrame) -> Transaction:
        return store.begin().append(
            "readings", first_arrivals(batch, store.read("readings"), SAME_MEASUREMENT)
        )

    return start_committing(drop_null_keys(arrivals), store, stage_batch, every)


def start_quarantine(
    arrivals: DataFrame, location: str, every: timedelta = EVERY_SECOND
) -> StreamingQuery:
    """Append rows with a null id or timestamp, which the other jobs ignore, to a Parquet table."""
    return start_appending(unusable(arrivals), location, every)


def get_latest_ranges(summaries: DataFrame) -> DataFrame:
    """Return each series' ``minimum`` and ``maximum`` for the latest ``baseline_day`` on which both are non-null."""
    daily_summaries = filter_by_tier(summaries, DAY).filter(
        "minimum IS NOT NULL AND maximum IS NOT NULL"
    )
    latest = aggregate(
        daily_summaries,
        ["id"],
        day="max(struct(datetime, reference, minimum, maximum))",
    )
    return latest.selectExpr(
        "id", "date(day.datetime) AS baseline_day", "day.minimum", "day.maximum"
    )


def find_out_of_range_candidates(batch: DataFrame, limits: SizedDataFrame) -> DataFrame:
    """Return all rows for each ``reference`` with a reading outside ``limits``, allowing a few false positives."""
    with_limits = skew_aware_join(
        with_columns(drop_null_keys(batch), _series=SERIES_HASH), limits, ["_series"]
    )
    return filter_possible_matches(
        batch, with_limits.filter(OUT_OF_RANGE), ["reference"]
    )


def build_range_limits(baselines: DataFrame) -> SizedDataFrame:
    """Key the ranges by series hash so that more fit in a broadcast. Hash collisions use the tightest limits."""
    hashed = with_columns(baselines, _series=SERIES_HASH)
    return materialise_with_size(
        aggregate(hashed, ["_series"], minimum="max(minimum)", maximum="min(maximum)")
    )


def start_range_alerts(
    arrivals: DataFrame,
    summaries: DataFrame,
    store: TableStore,
    every: timedelta = EVERY_SECOND,
) -> StreamingQuery:
    """Append readings outside the range of their series' latest daily summary to ``alerts``.

    The ``seen`` table records every ``reference`` so that only its first delivery is evaluated. Delivery
    order matters only if one of the deliveries is out of range, so other references skip deduplication.
    """
    store.declare(alerts=ALERTS, seen=SEEN)
    baselines = materialise_with_size(get_latest_ranges(summaries))
    limits = build_range_limits(baselines.frame)
    is_low = "temperature < minimum"

    def stage_batch(batch: DataFrame) -> Transaction:
        new_readings = first_arrivals(
            materialise(find_out_of_range_candidates(batch, limits)), store.read("seen")
        )
        out_of_range = skew_aware_join(
            drop_null_keys(new_readings), baselines, ["id"]
        ).filter(OUT_OF_RANGE)
        alerts = with_columns(
            out_of_range,
            side=f"IF({is_low}, 'low', 'high')",
            bound=f"IF({is_low}, minimum, maximum)",
        )
        return (
            store.begin()
            .append("alerts", alerts.select(*ALERTS.names))
            .append("seen", batch.select(*SEEN.names))
        )

    return start_committing(arrivals, store, stage_batch, every)


def start_dropping_redeliveries(
    arrivals: DataFrame, feed_folder: str, every: timedelta = EVERY_SECOND
) -> StreamingQuery:
    """Deduplicate an at-least-once feed by ``reference`` and write the resulting feed to ``feed_folder``.

    The files in ``feed_folder`` also serve as the deduplication state, so they must not be removed.
    """
    return start_relaying(arrivals, feed_folder, first_arrivals, every)


def revisions(arrivals: DataFrame, tier: Tier = FIVE_MINUTES) -> DataFrame:
    """Return an update-mode stream of changed summaries for windows that meet the tier's minimum row count."""
    windows = aggregate_streaming_windows(
        assign_tier_windows(arrivals, tier).filter("is_member"),
        WINDOW_KEY,
        tier,
        last_poll="max(poll)",
    )
    return to_summaries(windows, tier.code, "n", "last_poll")


def start_revising(
    arrivals: DataFrame,
    store: TableStore,
    tier: Tier = FIVE_MINUTES,
    every: timedelta = EVERY_SECOND,
) -> StreamingQuery:
    """Upsert ``revisions`` into the table read by ``read_revised_summaries``.

    Each poll appends only the windows it changed, in a single write. Superseded rows are filtered
    out on read and removed when the store compacts its small appends.

    ``arrivals`` is not deduplicated here, so read it from the output of ``start_dropping_redeliveries``.
    Window state is never evicted, so use the RocksDB state store, as ``build_session`` does.
    """
    store.declare(revisions=REVISED)

    def stage_batch(batch: DataFrame) -> Transaction:
        return store.begin().append("revisions", batch, fold=_get_latest_revisions)

    return start_committing(
        revisions(arrivals, tier), store, stage_batch, every, "update"
    )


def read_revised_summaries(store: TableStore) -> DataFrame:
    """Return the latest summary for each window written by ``start_revising``."""
    return _get_latest_revisions(store.read("revisions"))


def _get_latest_revisions(rows: DataFrame) -> DataFrame:
    """Return each window's latest revision. Row counts only grow, so this is the one with the highest ``n``."""
    latest = aggregate(
        rows,
        ["id", "datetime"],
        latest=f"max_by(struct({', '.join(REVISED.names)}), n)",
    )
    return latest.select("latest.*")
