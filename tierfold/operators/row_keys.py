"""Generate surrogate keys for new rows, in place of a database identity column."""

from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from tierfold.frames import aggregate
from tierfold.workspace import materialise_with_metrics

MAX_ROW_KEY = 2**63 - 1

# ``monotonically_increasing_id`` stores a row's offset within its partition in the lower 33 bits.
_ROW_OFFSET_SQL = "(_serial & (shiftleft(1L, 33) - 1))"
_PARTITION_ID_SQL = "shiftright(_serial, 33)"


class KeyedRows(NamedTuple):
    """Materialised rows with a ``reference`` key, an inclusive upper bound on those keys, and metrics."""

    frame: DataFrame
    last_key: int
    metrics: dict[str, Any]


def get_max_row_key(df: DataFrame) -> int:
    """Return the highest ``reference`` in ``df``, or 0 if it is empty."""
    return aggregate(df, [], key="coalesce(max(reference), 0L)").first()["key"]


def with_row_keys(
    df: DataFrame, max_existing_key: int, /, **metric_exprs: str
) -> KeyedRows:
    """Materialise ``df`` and assign each row a unique ``reference`` above ``max_existing_key``, without a shuffle.

    Keys are interleaved across partitions, so they stay dense and repeated calls do not exhaust the key space.
    The checkpoint keeps them stable across downstream task retries.
    """
    materialised, metrics = materialise_with_metrics(
        df.selectExpr("monotonically_increasing_id() AS _serial", "*"),
        partitions=f"coalesce(max({_PARTITION_ID_SQL}) + 1, 0L)",
        positions=f"coalesce(max({_ROW_OFFSET_SQL}) + 1, 0L)",
        **metric_exprs,
    )
    last_key = max_existing_key + metrics["partitions"] * metrics["positions"]
    if last_key > MAX_ROW_KEY:
        raise ValueError(
            f"there is no room for new row keys above the stored reference {max_existing_key}; renumber the table"
        )
    key_sql = f"{min(max_existing_key + 1, MAX_ROW_KEY)}L + {_ROW_OFFSET_SQL} * {metrics['partitions']} + {_PARTITION_ID_SQL}"
    keyed = materialised.selectExpr(f"{key_sql} AS reference", "* EXCEPT (_serial)")
    return KeyedRows(keyed, last_key, {name: metrics[name] for name in metric_exprs})
