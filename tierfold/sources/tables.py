"""Utilities for reading and writing plain Parquet tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tierfold import schemas
from tierfold.frames import with_columns, rebind_to_session, require_columns
from tierfold.functions.time import parsed_time
from tierfold.session import create_scan_session

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.S"


def read_table(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with an explicit schema."""
    return spark.read.schema(schema).parquet(location)


def scan_table(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a table in input splits small enough for a task to sort, without changing the config of ``spark``."""
    return rebind_to_session(
        spark, read_table(create_scan_session(spark), location, schema)
    )


def open_table(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Like ``scan_table``, but raise ``ValueError`` if the table or one of its columns is missing.

    Spark would fill a missing column with nulls, and a compaction pass would then delete the
    readings without having summarised their values.
    """
    try:
        inferred_df = spark.read.parquet(location)
    except AnalysisException as error:
        raise ValueError(f"there is no Parquet table at {location}") from error
    require_columns(inferred_df, schema.names, f"the table at {location}")
    return scan_table(spark, location, schema)


def write_table(
    df: DataFrame, location: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it back. Fail if the table already exists."""
    df.write.parquet(location, mode="errorifexists", partitionBy=list(partition_by))
    return read_table(df.sparkSession, location, df.schema).select(*df.columns)


def parse_time(
    df: DataFrame,
    column: str,
    formats: str | Sequence[str] = TIME_FORMAT,
    into: str | None = None,
) -> DataFrame:
    """Parse a string column as ``timestamp_ntz`` using the first matching format, in place or ``into`` another column.

    Unparseable values become null instead of failing the job, and every compaction pass retains their rows.
    """
    require_columns(df, [column], "the table")
    patterns = [formats] if isinstance(formats, str) else formats
    parse_exprs = [
        parsed_time(_quote_identifier(column), pattern) for pattern in patterns
    ]
    return with_columns(df, **{into or column: f"coalesce({', '.join(parse_exprs)})"})


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def as_readings(
    df: DataFrame, *, series: str, time: str, value: str, key: str | None = None
) -> DataFrame:
    """Map the given columns to the readings schema. Unparseable strings, NaN and infinite values become null."""
    require_columns(
        df,
        [name for name in (series, time, value, key) if name is not None],
        "the table",
    )

    def cast_column(name: str | None, data_type: str) -> Column:
        return (lit(None) if name is None else col(_quote_identifier(name))).try_cast(
            data_type
        )

    readings = df.select(
        cast_column(key, "bigint"),
        cast_column(series, "string"),
        cast_column(time, "timestamp_ntz"),
        cast_column(value, "double"),
    ).toDF(*schemas.READING_COLUMNS)
    return with_columns(
        readings, temperature="IF(abs(temperature) < double('inf'), temperature, NULL)"
    )


@dataclass(frozen=True)
class Tables:
    """The input tables in one folder, each stored as ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def location(self, name: str) -> str:
        """Return the path of the table ``name``."""
        return f"{self.folder}/{name}.parquet"

    @cached_property
    def readings(self) -> DataFrame:
        """Raw measurements awaiting the next compaction pass."""
        return scan_table(
            self.spark, self.location("readings"), schemas.READINGS_SCHEMA
        )

    @cached_property
    def summaries(self) -> DataFrame:
        """Summaries written by previous compaction passes."""
        return read_table(
            self.spark, self.location("summaries"), schemas.SUMMARIES_SCHEMA
        )

    @cached_property
    def arrivals(self) -> DataFrame:
        """Readings recorded from the at-least-once feed, each with the poll that delivered it."""
        return scan_table(
            self.spark, self.location("arrivals"), schemas.ARRIVALS_SCHEMA
        )

    @cached_property
    def reading_lines(self) -> DataFrame:
        """Unparsed lines from offline logger dumps."""
        return read_table(
            self.spark, self.location("reading_lines"), schemas.READING_LINES_SCHEMA
        )

    @cached_property
    def lookups(self) -> DataFrame:
        """Lookup requests, each for one series over a time range."""
        return read_table(self.spark, self.location("lookups"), schemas.LOOKUPS_SCHEMA)

    @cached_property
    def poll_log(self) -> DataFrame:
        """Server-side delivery timestamps for each gateway and poll."""
        return read_table(
            self.spark, self.location("poll_log"), schemas.POLL_LOG_SCHEMA
        )
