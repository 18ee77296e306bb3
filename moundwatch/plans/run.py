"""Entry point for the end-to-end pipeline, from landed extracts to saved models and their summary."""

from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundwatch.plans.feature_table import build_feature_table
from moundwatch.plans.ingest import IngestResult, ingest_seasons, write_combined
from moundwatch.plans.training import TrainingResult, train_and_compare
from moundwatch.plans.warehouse import Warehouse
from moundwatch.schema import LABEL_COLUMN
from moundwatch.settings import DEFAULT_SETTINGS, Settings
from moundwatch.sources.extracts import ExtractSource
from moundwatch.sources.table import MissingTableError, Table


@dataclass(frozen=True)
class RunOptions:
    """Options for season selection, ingest mode, forced rebuilds of completed tables and skipped stages."""

    years: Collection[int] | None = None
    force: bool = False
    skip_ingest: bool = False
    skip_features: bool = False
    skip_training: bool = False
    season_by_season: bool = False


@dataclass(frozen=True)
class RunResult:
    """Results of the ingest and training stages; None for a skipped stage."""

    ingest: IngestResult | None
    training: TrainingResult | None


def run_stages(
    extracts: ExtractSource | None,
    calendar: DataFrame,
    warehouse: Warehouse,
    options: RunOptions | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> RunResult:
    """Run the ingest, feature and training stages, each reading the previous stage's output from the warehouse.

    A completed table is reused unless `force` is set or its input has been rebuilt, so repeating the call resumes
    an interrupted run. Training always runs unless skipped.
    """
    options = options or RunOptions()
    ingest_result = training_result = None
    if not options.skip_ingest:
        if extracts is None:
            raise ValueError(
                "The ingest stage needs extracts; pass them or skip the stage."
            )
        ingest_result = ingest_seasons(
            extracts,
            calendar,
            warehouse,
            options.years,
            options.force,
            options.season_by_season,
        )
        write_combined(warehouse, ingest_result.stored, options.force)
    if not options.skip_features:
        _require_table(warehouse.combined, needed_by="feature", made_by="ingest")
        lineage = {"combined_version": warehouse.combined.version()}
        build_feature_table(
            warehouse.combined.read(),
            warehouse.features,
            settings.features,
            options.force,
            lineage,
        )
    if not options.skip_training:
        _require_table(warehouse.features, needed_by="training", made_by="feature")
        training_result = train_and_compare(
            warehouse.features.path, warehouse, settings.training
        )
    return RunResult(ingest_result, training_result)


def stored_counts(
    warehouse: Warehouse, calendar: DataFrame, ingest_result: IngestResult
) -> DataFrame:
    """Return each stage's stored row count per season, and whether the ingest reused that season's table."""
    season = F.year("game_date").alias("season")
    positives = F.sum(LABEL_COLUMN).alias("positives")
    stage_counts = [
        warehouse.seasons.read()
        .groupBy("season")
        .agg(F.count("*").alias("ingested_rows")),
        warehouse.combined.read()
        .groupBy(season)
        .agg(F.count("*").alias("combined_rows")),
        warehouse.features.read()
        .groupBy(season)
        .agg(F.count("*").alias("labelled_rows"), positives),
    ]
    counts = reduce(
        lambda left, right: left.join(right, "season", "left"),
        stage_counts,
        calendar.select("season"),
    )
    return counts.fillna(0).withColumn(
        "reused", F.col("season").isin(*ingest_result.reused)
    )


def _require_table(table: Table, needed_by: str, made_by: str) -> None:
    if not table.exists():
        raise MissingTableError(
            f"The {needed_by} stage needs the table at {table.path}, but the {made_by} stage has not written it."
        )
