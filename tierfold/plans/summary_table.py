"""Append and upsert summaries into a plain Parquet table. New rows get keys above all existing keys."""

from pyspark.sql import DataFrame

from tierfold.operators.repeats import upsert
from tierfold.operators.row_keys import get_max_row_key, with_row_keys
from tierfold.schemas import SUMMARIES_SCHEMA, SUMMARY_COLUMNS
from tierfold.sources.files import Folder
from tierfold.sources.tables import read_table, write_table


def append_to_table(new_df: DataFrame, location: str) -> DataFrame:
    """Append summaries to the table at ``location``, creating it if needed, and return the appended rows.

    Existing rows are never replaced: appending an already stored window creates a duplicate.
    """
    spark = new_df.sparkSession
    last_key = (
        get_max_row_key(read_table(spark, location, SUMMARIES_SCHEMA))
        if Folder(spark, location).exists()
        else 0
    )
    keyed_df = _assign_summary_keys(new_df, last_key)
    keyed_df.write.partitionBy("type").parquet(location, mode="append")
    return keyed_df


def append_to_copy(
    new_df: DataFrame, existing_df: DataFrame, location: str
) -> DataFrame:
    """Write the existing and new summaries to a new table at ``location``, and return the new rows."""
    keyed_df = _assign_summary_keys(new_df, get_max_row_key(existing_df))
    existing_df.unionByName(keyed_df).write.partitionBy("type").parquet(location)
    return keyed_df


def upsert_into_copy(
    new_df: DataFrame, existing_df: DataFrame, location: str
) -> DataFrame:
    """Upsert ``new_df`` into a copy of ``existing_df`` at ``location`` and return it, with one row per window."""
    return write_table(
        upsert(
            existing_df.select(*SUMMARIES_SCHEMA.names),
            _assign_summary_keys(new_df, get_max_row_key(existing_df)),
        ),
        location,
        ["type"],
    )


def _assign_summary_keys(new_df: DataFrame, last_key: int) -> DataFrame:
    return with_row_keys(new_df.select(*SUMMARY_COLUMNS), last_key).frame
