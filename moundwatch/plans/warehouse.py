"""Storage layout for the batch jobs' tables, models and reports under one root directory."""

from pyspark.sql import SparkSession

from moundwatch.models.store import ModelStore
from moundwatch.schema import YEAR_COLUMN
from moundwatch.sources.merging import MergeTable
from moundwatch.sources.reports import ReportStore
from moundwatch.sources.table import Table


class Warehouse:
    """Handles to the tables and stores shared by the pipeline stages. Creating an instance writes nothing."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.seasons = Table(spark, f"{self.root}/seasons", partition_by="season")
        self.rejects = MergeTable(
            spark, f"{self.root}/rejects", partition_by="season", id_column="line_id"
        )
        self.unkeyed = Table(spark, f"{self.root}/unkeyed")
        self.combined = MergeTable(
            spark, f"{self.root}/combined", partition_by=YEAR_COLUMN
        )
        self.features = MergeTable(
            spark, f"{self.root}/features", partition_by=YEAR_COLUMN
        )
        self.scores = MergeTable(spark, f"{self.root}/scores", partition_by=YEAR_COLUMN)
        self.taken_files = Table(spark, f"{self.root}/taken_files")
        self.team_totals = Table(spark, f"{self.root}/team_totals")
        self.profiles = Table(spark, f"{self.root}/profiles")
        self.predictions = Table(spark, f"{self.root}/predictions")
        self.models = ModelStore(spark, f"{self.root}/models")
        self.reports = ReportStore(spark, f"{self.root}/reports")
