"""Helpers for reading input tables stored as `<name>.parquet` under a data directory."""

from pyspark.sql import DataFrame, SparkSession

from moundwatch.sources.table import read_parquet


def dataset_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of the named table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table, raising `MissingTableError` if it does not exist."""
    return read_parquet(spark, dataset_path(data_dir, name))
