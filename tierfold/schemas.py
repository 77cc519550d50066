"""Schemas and column groups for the tables shared between jobs."""

from pyspark.sql.types import (
    ByteType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STATISTICS = (
    "average",
    "variance",
    "minimum",
    "first_quartile",
    "median",
    "third_quartile",
    "maximum",
)
ROUNDED_STATISTICS = (
    "average",
    "variance",
    "first_quartile",
    "median",
    "third_quartile",
)
QUARTILES = {"first_quartile": 0.25, "median": 0.5, "third_quartile": 0.75}

READING_COLUMNS = ("reference", "id", "datetime", "temperature")
SUMMARY_COLUMNS = ("datetime", "id", *STATISTICS, "type")
SUMMARY_KEY = ("id", "type", "datetime")
WINDOW_KEY = ("id", "window_start")


def build_schema(*fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from ``fields`` followed by the named ``columns``."""
    return StructType(
        [
            *fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


READINGS_SCHEMA = build_schema(
    reference=LongType(),
    id=StringType(),
    datetime=TimestampNTZType(),
    temperature=DoubleType(),
)
ARRIVALS_SCHEMA = build_schema(*READINGS_SCHEMA, poll=IntegerType())
SUMMARIES_SCHEMA = build_schema(
    reference=LongType(),
    datetime=TimestampNTZType(),
    id=StringType(),
    **dict.fromkeys(STATISTICS, DoubleType()),
    type=ByteType(),
)
SUMMARY_FIELDS = tuple(SUMMARIES_SCHEMA[name] for name in SUMMARY_COLUMNS)
READING_LINES_SCHEMA = build_schema(
    line_id=LongType(), file_name=StringType(), line=StringType()
)
LOOKUPS_SCHEMA = build_schema(
    lookup_id=LongType(),
    id=StringType(),
    type=ByteType(),
    range_start=TimestampNTZType(),
    range_end=TimestampNTZType(),
)
POLL_LOG_SCHEMA = build_schema(
    entry_id=LongType(),
    poll=IntegerType(),
    gateway=StringType(),
    delivered_at=TimestampNTZType(),
)
CUTOFFS_SCHEMA = build_schema(id=StringType(), cutoff=TimestampNTZType())
