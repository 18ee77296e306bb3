"""A directory of named CSV reports."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from moundwatch.sources.files import FileSystemClient
from moundwatch.sources.table import Table


@dataclass(frozen=True)
class ReportStore:
    """Stores each report as a CSV table with a header in every file and full-precision floats."""

    spark: SparkSession
    path: str

    def names(self) -> list[str]:
        """List the report names, including reports with no committed write."""
        return FileSystemClient(self.spark, self.path).names("*")

    def table(self, name: str) -> Table:
        """Return the table for the named report, which may not exist yet."""
        return Table(self.spark, f"{self.path}/{name}", file_format="csv")

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a report and read it back. Sort order is preserved across the numbered part files."""
        table = self.table(name)
        table.overwrite(df)
        return table.read()

    def write_one_file(self, name: str, df: DataFrame, *sort_cols: str) -> DataFrame:
        """Like `write`, but produce a single sorted file. Intended for reports with a few rows per model."""
        return self.write(name, df.repartition(1).sortWithinPartitions(*sort_cols))
