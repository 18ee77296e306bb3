"""Publish pitches, features and reports as plain directories at caller-specified paths for downstream tools."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moundwatch.models.store import FatigueModel
from moundwatch.operators.lookups import KeySet
from moundwatch.plans.feature_table import labelled_features
from moundwatch.plans.rankings import rank_season
from moundwatch.plans.revisions import apply_corrections
from moundwatch.plans.warehouse import Warehouse
from moundwatch.schema import APPEARANCE_KEY, LABEL_COLUMN
from moundwatch.session import materialize
from moundwatch.settings import FEATURE_DEFAULTS, FeatureSettings
from moundwatch.sources.publishing import PublishedDataset
from moundwatch.sources.table import MissingTableError, read_parquet


def publish_features(
    spark: SparkSession,
    pitch_path: str,
    output_path: str,
    force: bool = False,
    settings: FeatureSettings = FEATURE_DEFAULTS,
) -> DataFrame:
    """Run the feature stage from `pitch_path` to `output_path`, without a warehouse.

    A completed output is reused unless `force` is set.
    """
    output = PublishedDataset(spark, output_path)
    return output.publish(
        lambda: labelled_features(read_parquet(spark, pitch_path), settings), force
    )


def publish_warehouse(warehouse: Warehouse, output_dir: str) -> list[str]:
    """Publish the current pitches, features, scores and reports, one subdirectory each, and return their names."""
    tables = {
        "combined": warehouse.combined,
        "features": warehouse.features,
        "scores": warehouse.scores,
    }
    tables |= {
        name: warehouse.reports.table(name) for name in warehouse.reports.names()
    }
    existing_tables = {name: table for name, table in tables.items() if table.exists()}
    if not existing_tables:
        raise MissingTableError(
            f"The warehouse at {warehouse.root} holds nothing to publish."
        )
    for name, table in existing_tables.items():
        PublishedDataset(
            warehouse.spark, f"{output_dir}/{name}", table.file_format
        ).publish(table.read_for_export, force=True)
    return list(existing_tables)


@dataclass(frozen=True)
class SeasonOutputs:
    """Output paths for a pitch table, its feature table and one season's ranking."""

    spark: SparkSession
    pitch_path: str
    feature_path: str
    ranking_path: str

    def publish(
        self, pitches: DataFrame, model: FatigueModel, year: int, force: bool = False
    ) -> None:
        """Publish already deduplicated `pitches`, then derive the features and ranking from the published data."""
        published = self._pitches().publish(lambda: pitches, force)
        publish_features(self.spark, self.pitch_path, self.feature_path, force)
        self._publish_ranking(published, model, year, force)

    def publish_and_correct(
        self, pitches: DataFrame, corrections: DataFrame, model: FatigueModel, year: int
    ) -> None:
        """Run `publish`, then overwrite all three outputs with the `corrections` from `compact_revisions` applied.

        The update is incremental only if this call wrote the initial outputs. Pre-existing outputs may come from
        different pitches, so in that case everything is recomputed from `pitches`.
        """
        was_published = any(
            output.exists()
            for output in (self._pitches(), self._features(), self._ranking())
        )
        self.publish(pitches, model, year)
        if was_published:
            self.publish(
                apply_corrections(pitches, corrections), model, year, force=True
            )
        else:
            self._correct(materialize(corrections), model, year)

    def by_appearance(self) -> DataFrame:
        """Summarize the three published outputs in one row per appearance."""
        pitches = self.spark.read.parquet(self.pitch_path).groupBy(*APPEARANCE_KEY)
        pitches = pitches.agg(
            F.count("*").alias("n_pitches"),
            F.avg("launch_speed").alias("mean_launch_speed"),
        )
        labels = self.spark.read.parquet(self.feature_path).groupBy(*APPEARANCE_KEY)
        labels = labels.agg(
            F.count("*").alias("n_labelled"),
            F.count_if(F.col(LABEL_COLUMN) == 1).alias("n_positive"),
        )
        player_name = F.nullif("player_name", F.lit("")).alias("player_name")
        ranking = (
            self._ranking()
            .read()
            .select(*APPEARANCE_KEY, "place", player_name, "mean_late_fatigue")
        )
        labelled = pitches.join(labels, list(APPEARANCE_KEY), "left").fillna(
            0, ["n_labelled", "n_positive"]
        )
        return labelled.join(ranking, list(APPEARANCE_KEY), "left")

    def _correct(self, corrections: DataFrame, model: FatigueModel, year: int) -> None:
        """Apply corrections. Features depend only on their own appearance, so only affected ones are recomputed."""
        pitches = self._pitches()
        features = self._features()
        corrected = pitches.publish(
            lambda: apply_corrections(pitches.read(), corrections), force=True
        )
        affected_keys = KeySet.of(corrections, APPEARANCE_KEY)
        recomputed = labelled_features(
            materialize(affected_keys.select_from(corrected))
        )
        features.publish(
            lambda: affected_keys.remove_from(features.read()).unionByName(recomputed),
            force=True,
        )
        self._publish_ranking(corrected, model, year, force=True)

    def _publish_ranking(
        self, pitches: DataFrame, model: FatigueModel, year: int, force: bool
    ) -> None:
        self._ranking().publish(
            lambda: rank_season(pitches, model, year).orderBy("place"), force
        )

    def _pitches(self) -> PublishedDataset:
        return PublishedDataset(self.spark, self.pitch_path)

    def _features(self) -> PublishedDataset:
        return PublishedDataset(self.spark, self.feature_path)

    def _ranking(self) -> PublishedDataset:
        return PublishedDataset(self.spark, self.ranking_path, "csv")
