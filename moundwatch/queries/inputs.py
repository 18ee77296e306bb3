"""Shared helpers for reading query inputs and resolving output locations."""

from pyspark.sql import SparkSession

from moundwatch.plans.warehouse import Warehouse
from moundwatch.session import new_scratch_path
from moundwatch.sources.datasets import read_dataset
from moundwatch.sources.extracts import TableExtractSource


def read_extracts(spark: SparkSession, data_dir: str) -> TableExtractSource:
    """Read the landed extracts from the `extract_files` and `extract_lines` tables."""
    return TableExtractSource(
        read_dataset(spark, data_dir, "extract_files"),
        read_dataset(spark, data_dir, "extract_lines"),
    )


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir` if given, otherwise a new scratch path in the shared folder."""
    return new_scratch_path(spark, "output") if out_dir is None else str(out_dir)


def open_warehouse(spark: SparkSession, out_dir: str | None) -> Warehouse:
    """Open the warehouse at the path returned by `resolve_output_folder`."""
    return Warehouse(spark, resolve_output_folder(spark, out_dir))
