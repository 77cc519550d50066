"""Helpers for writing the output of built-in queries to new locations in the shared workspace."""

from pyspark.sql import DataFrame, SparkSession

from tierfold.sources.store import TableStore
from tierfold.sources.tables import write_table
from tierfold.workspace import new_folder_path


def create_store(spark: SparkSession, label: str) -> TableStore:
    """Create an empty table store in a new workspace folder."""
    return TableStore(spark, new_folder_path(spark, label))


def reopen_store(store: TableStore) -> TableStore:
    """Reopen the store with only its committed state, as a restarted job would."""
    return TableStore(store.spark, store.folder.location)


def write_and_read_back(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new Parquet table and read it back."""
    return write_table(df, new_folder_path(df.sparkSession, label))
