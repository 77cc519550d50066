"""CSV export of the summary table, partitioned by resolution and month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, LongType, StringType

from tierfold.functions.text import text_literal
from tierfold.functions.tiers import case_by_tier_type, window_end
from tierfold.functions.time import format_iso_time
from tierfold.policy import STANDARD_POLICY, Policy
from tierfold.schemas import STATISTICS, build_schema

EXPORT_SCHEMA = build_schema(
    reference=LongType(),
    **dict.fromkeys(
        ("id", "resolution", "month", "window_start", "window_end"), StringType()
    ),
    **dict.fromkeys(STATISTICS, DoubleType()),
)

# RFC 4180 quoting with no trimming, so that any id survives the round trip.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Quoted line breaks make a file unsplittable, so files are kept to a size that one task can read.
ROWS_PER_FILE = 1_000_000


def format_for_export(
    summaries: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Format summaries with a resolution label, a month and window bounds as ISO strings."""
    return summaries.selectExpr(
        "reference",
        "id",
        f"{case_by_tier_type(policy, lambda tier: text_literal(tier.label))} AS resolution",
        "substring_index(string(datetime), '-', 2) AS month",
        f"{format_iso_time('datetime')} AS window_start",
        f"{format_iso_time(case_by_tier_type(policy, lambda tier: window_end('datetime', tier)))} AS window_end",
        *STATISTICS,
    )


def write_export(
    summaries: DataFrame, folder: str, policy: Policy = STANDARD_POLICY
) -> None:
    """Export ``summaries`` to ``folder``, which must not exist."""
    writer = format_for_export(summaries, policy).write.partitionBy(
        "resolution", "month"
    )
    writer.options(**CSV_OPTIONS, quoteAll=True, maxRecordsPerFile=ROWS_PER_FILE).csv(
        folder
    )


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read a CSV export. Summary ids are never null, so an empty id field is read as an empty string."""
    exported = (
        spark.read.schema(EXPORT_SCHEMA)
        .options(**CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(folder)
    )
    return exported.fillna({"id": ""}).select(*EXPORT_SCHEMA.names)
