"""Queries that replay a stored table through a streaming job, restarting after each batch, and return its output."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moundwatch.functions.dates import to_epoch_micros
from moundwatch.models.store import ModelTables
from moundwatch.operators.change_points import CusumTest
from moundwatch.queries.inputs import read_extracts
from moundwatch.schema import PITCH_KEY, REVISABLE_COLUMNS
from moundwatch.session import new_scratch_path
from moundwatch.settings import DEFAULT_MODEL
from moundwatch.sources.datasets import read_dataset
from moundwatch.streaming import views
from moundwatch.streaming.change_points import SPEED_CUSUM_TEST, SpeedChangeMonitor
from moundwatch.streaming.feed import (
    AppendOnlyAppearanceView,
    IncrementalAppearanceView,
    FeedHealthMonitor,
    FeedIngest,
)
from moundwatch.streaming.jobs import StreamingJob, replay
from moundwatch.streaming.spells import SPELL_GAP_SECONDS, SpellSessionizer
from moundwatch.streaming.upkeep import ExtractIngest, ModelMonitor, RevisionUpsert


def stream_land_pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the pitch feed, storing each pitch exactly once despite duplicate or late deliveries."""
    return _replay_pitch_feed(spark, data_dir, FeedIngest)


def stream_appearance_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each appearance's pitch count, baseline and recent fastball speed, and hard-contact count."""
    return _replay_pitch_feed(
        spark, data_dir, partial(IncrementalAppearanceView, view=views.status_board)
    )


def stream_fatigue_scores(
    spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL
) -> DataFrame:
    """Score pitches with a saved model once an appearance reaches 15 pitches, rescoring when late pitches arrive."""
    view = partial(
        views.fatigue_scores, model=ModelTables(spark, data_dir).load(model_name)
    )
    return _replay_pitch_feed(
        spark, data_dir, partial(IncrementalAppearanceView, view=view)
    )


def stream_first_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first pitch of each appearance where rolling fastball speed is at least 1.5 mph below baseline."""
    return _replay_pitch_feed(
        spark, data_dir, partial(IncrementalAppearanceView, view=views.first_alerts)
    )


def stream_delayed_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each streamed pitch once the next 20 pitches have arrived."""
    return _replay_pitch_feed(
        spark, data_dir, partial(IncrementalAppearanceView, view=views.known_labels)
    )


def stream_feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feed health metrics per event-time hour: late pitches, maximum delay and pitches with no speed."""
    return _replay_pitch_feed(spark, data_dir, FeedHealthMonitor)


def stream_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time rolling speed and spin features as of each pitch's arrival."""
    return _replay_pitch_feed(
        spark, data_dir, partial(AppendOnlyAppearanceView, view=views.arrival_readings)
    )


def stream_speed_change_points(
    spark: SparkSession, data_dir: str, test: CusumTest = SPEED_CUSUM_TEST
) -> DataFrame:
    """Compute the CUSUM of fastball speed loss against the baseline, and flag sustained drops as change points."""
    return _replay_pitch_feed(spark, data_dir, partial(SpeedChangeMonitor, test=test))


def stream_play_spells(
    spark: SparkSession, data_dir: str, gap_seconds: float = SPELL_GAP_SECONDS
) -> DataFrame:
    """Sessionize each appearance into spells by event-time gap, with each spell's workload and preceding rest."""
    return _replay_pitch_feed(
        spark, data_dir, partial(SpellSessionizer, gap_seconds=gap_seconds)
    )


def stream_extract_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the combined pitch table incrementally from extract lines rather than one season at a time."""
    extracts = read_extracts(spark, data_dir)
    calendar = read_dataset(spark, data_dir, "seasons")
    job = ExtractIngest(spark, _new_job_folder(spark), lambda: extracts.files, calendar)
    return replay(job, extracts.lines, F.col("line_id"))


def stream_revision_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed revisions into the stored pitch table and return the revised pitches."""
    pitches = read_dataset(spark, data_dir, "pitches")
    job = RevisionUpsert(spark, _new_job_folder(spark))
    job.store.load(pitches)
    corrected = replay(
        job, read_dataset(spark, data_dir, "pitch_revisions"), F.col("revision_id")
    )
    return corrected.filter("n_revisions > 0").select(
        *PITCH_KEY, *REVISABLE_COLUMNS, "n_revisions", "last_revised_at"
    )


def stream_model_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each model's monthly alert count, confusion matrix and F1 as scores are logged."""
    scores = read_dataset(spark, data_dir, "pitch_scores")
    return replay(
        ModelMonitor(spark, _new_job_folder(spark)), scores, F.unix_date("game_date")
    )


def _new_job_folder(spark: SparkSession) -> str:
    return new_scratch_path(spark, "live-job")


def _replay_pitch_feed(
    spark: SparkSession, data_dir: str, make_job: Callable[..., StreamingJob]
) -> DataFrame:
    feed = read_dataset(spark, data_dir, "pitch_feed")
    return replay(
        make_job(spark, _new_job_folder(spark)), feed, to_epoch_micros("received_at")
    )
