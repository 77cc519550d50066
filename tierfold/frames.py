"""DataFrame helpers that take column expressions as SQL strings.

The library uses SQL strings throughout because each expression reaches the JVM in a single call.
This keeps planning cheap for services that rebuild the full query plan for every micro-batch.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType


def with_columns(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns."""
    return df.withColumns({name: expr(sql) for name, sql in columns.items()})


def aggregate(df: DataFrame, keys: Sequence[str], /, **columns: str) -> DataFrame:
    """Group by ``keys`` and compute ``columns``. Without keys the result is exactly one row."""
    return df.groupBy(*keys).agg(
        *(expr(f"{sql} AS `{name}`") for name, sql in columns.items())
    )


def aggregate_by_sorting(
    df: DataFrame, keys: Sequence[str], /, **columns: str
) -> DataFrame:
    """Like ``aggregate``, but tuned for collecting lists, where Spark uses sort-based aggregation.

    Sorting is fast only when the eight-byte prefix of the first key distinguishes rows, and series
    names often share a prefix. Grouping by a hash of the keys first avoids this without changing the groups.
    """
    hashed_df = df.withColumn("_order", F.hash(*keys))
    return aggregate(hashed_df, ["_order", *keys], **columns).drop("_order")


def union(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, keeping duplicate rows."""
    return reduce(DataFrame.unionByName, dfs)


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimiser prunes from any plan that uses it."""
    null_columns = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(null_columns)} WHERE false")


def rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind ``df`` so later operations use the configuration of ``spark``. File splits are unchanged."""
    return empty_frame(spark, df.schema).union(df)


def single_row_frame(spark: SparkSession, values: Mapping[str, float]) -> DataFrame:
    """Create a single-row DataFrame from a mapping of column names to finite numbers."""
    return spark.sql(
        f"SELECT {', '.join(f'{value}D AS {name}' for name, value in values.items())}"
    )


def require_columns(df: DataFrame, names: Iterable[str], description: str) -> None:
    """Raise ``ValueError`` if any named column is missing. ``description`` identifies ``df`` in the message."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(
            f"{description} has no column {', '.join(missing)}; it has {', '.join(df.columns)}"
        )
