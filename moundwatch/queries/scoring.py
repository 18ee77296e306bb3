"""Queries that score feature rows and appearances with the saved models in `linear_terms` and `tree_nodes`."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from moundwatch.features.appearances import deduplicate_pitches
from moundwatch.features.catalog import FEATURES, widen_features
from moundwatch.models.matrix import design_matrix
from moundwatch.models.store import FatigueModel, ModelTables
from moundwatch.plans import model_checks, profiles, rankings, scoring
from moundwatch.plans.feature_table import labelled_features
from moundwatch.plans.promotion import promote_best_model
from moundwatch.plans.publishing import SeasonOutputs
from moundwatch.plans.revisions import compact_revisions, revised_features
from moundwatch.queries.inputs import open_warehouse, resolve_output_folder
from moundwatch.schema import LABEL_COLUMN, PROBABILITY_COLUMN, ROW_KEY
from moundwatch.session import run_concurrently, materialize
from moundwatch.settings import DEFAULT_MODEL, DEFAULT_THRESHOLD, MODEL_NAMES
from moundwatch.sources.datasets import read_dataset


def predict_batch(
    spark: SparkSession,
    data_dir: str,
    model_name: str = DEFAULT_MODEL,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return the fatigue probability and binary prediction for every feature row, using one saved model."""
    model = ModelTables(spark, data_dir).load(model_name)
    predictions = scoring.predict_batch(
        read_dataset(spark, data_dir, "feature_rows"), model, threshold
    )
    return predictions.select(*ROW_KEY, PROBABILITY_COLUMN, "fatigued")


def score_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every feature row with each of the three saved models, without imputing missing values."""
    features = widen_features(read_dataset(spark, data_dir, "feature_rows"))
    return scoring.score_with_each(features, _load_all_models(spark, data_dir), ROW_KEY)


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute evaluation metrics for each saved model and test year."""
    return scoring.evaluate_by_year(
        read_dataset(spark, data_dir, "feature_rows"), _load_all_models(spark, data_dir)
    )


def promote_default_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Promote the saved model with the best validation score to default, and count the alerts gained and lost."""
    matrix = design_matrix(read_dataset(spark, data_dir, "feature_rows"))
    return promote_best_model(
        matrix, ModelTables(spark, data_dir), open_warehouse(spark, out_dir).models
    )


def appearance_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each requested appearance in the pitch history and return its match status and pitcher."""
    requests = read_dataset(spark, data_dir, "profile_requests")
    return profiles.look_up_appearances(
        requests, read_dataset(spark, data_dir, "pitches")
    )


def appearance_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a per-pitch profile of speed, spin and fatigue for every requested appearance, and read it back."""
    requests = read_dataset(spark, data_dir, "profile_requests")
    pitches = read_dataset(spark, data_dir, "pitches")
    return profiles.write_profiles(
        requests, pitches, ModelTables(spark, data_dir), open_warehouse(spark, out_dir)
    )


def season_ranking(
    spark: SparkSession,
    data_dir: str,
    year: int = 2024,
    model_name: str = DEFAULT_MODEL,
    out_dir: str | None = None,
) -> DataFrame:
    """Rank a year's appearances of 40 or more pitches by descending fatigue, and write the ranking as a CSV report."""
    pitches = read_dataset(spark, data_dir, "pitches")
    reports = open_warehouse(spark, out_dir).reports
    return rankings.write_season_ranking(
        pitches, ModelTables(spark, data_dir), reports, year, model_name
    )


def top_appearances_by_season(
    spark: SparkSession, data_dir: str, model_name: str = "logistic"
) -> DataFrame:
    """Return the 20 most fatigued appearances for each year in the pitch history."""
    return rankings.top_appearances_by_year(
        read_dataset(spark, data_dir, "pitches"),
        ModelTables(spark, data_dir).load(model_name),
    )


def explain_alerts(
    spark: SparkSession,
    data_dir: str,
    model_name: str = DEFAULT_MODEL,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return the three features that increase each flagged pitch's fatigue probability the most."""
    features = read_dataset(spark, data_dir, "feature_rows")
    catalog = read_dataset(spark, data_dir, "feature_catalog")
    return model_checks.compute_alert_reasons(
        features, ModelTables(spark, data_dir).load(model_name), catalog, threshold
    )


def opponent_results_around_alert(
    spark: SparkSession,
    data_dir: str,
    model_name: str = DEFAULT_MODEL,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Aggregate contact and speed around each first alert, to check whether alerts precede better batter results."""
    model = ModelTables(spark, data_dir).load(model_name)
    return model_checks.results_around_alerts(
        read_dataset(spark, data_dir, "pitches"), model, threshold
    )


def revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how upstream revisions change the labels, predictions and test metrics of the saved models."""
    pitches = read_dataset(spark, data_dir, "pitches")
    revisions = read_dataset(spark, data_dir, "pitch_revisions")
    features_before = materialize(
        labelled_features(pitches).select(
            *ROW_KEY, "game_date", *FEATURES, LABEL_COLUMN
        )
    )
    features_after = revised_features(features_before, pitches, revisions)
    return model_checks.compare_feature_versions(
        features_before, features_after, _load_all_models(spark, data_dir)
    )


def feature_shift_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift from the training years, per year, to indicate when to retrain."""
    return model_checks.feature_shift(read_dataset(spark, data_dir, "feature_rows"))


def publish_outputs(
    spark: SparkSession, data_dir: str, year: int = 2024, out_dir: str | None = None
) -> DataFrame:
    """Publish pitches, features and a ranking to plain paths, republish after revisions, and summarize the outputs."""
    output_dir = resolve_output_folder(spark, out_dir)
    model = ModelTables(spark, data_dir).load(DEFAULT_MODEL)
    outputs = SeasonOutputs(
        spark,
        f"{output_dir}/pitches",
        f"{output_dir}/features",
        f"{output_dir}/season_{year}_ranking",
    )
    pitches = deduplicate_pitches(read_dataset(spark, data_dir, "pitches"))
    revisions = read_dataset(spark, data_dir, "pitch_revisions")
    outputs.publish_and_correct(pitches, compact_revisions(revisions), model, year)
    return outputs.by_appearance()


def _load_all_models(spark: SparkSession, data_dir: str) -> dict[str, FatigueModel]:
    loaders = [partial(ModelTables(spark, data_dir).load, name) for name in MODEL_NAMES]
    return dict(zip(MODEL_NAMES, run_concurrently(spark, loaders), strict=True))
