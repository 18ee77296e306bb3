"""Streaming jobs for the pitch feed, which has at-least-once delivery, no ordering guarantee and unbounded lateness."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moundwatch.features.appearances import has_appearance_key
from moundwatch.functions.dates import (
    to_epoch_micros,
    truncate_to_hour,
    seconds_between,
)
from moundwatch.functions.numbers import replace_nans_with_nulls
from moundwatch.operators.lookups import KeySet
from moundwatch.schema import APPEARANCE_KEY, FEED_COLUMNS, PITCH_KEY
from moundwatch.session import run_concurrently, materialize
from moundwatch.sources.table import Table
from moundwatch.streaming.jobs import StreamingMergeJob

LATE_AFTER_SECONDS = 60


class FeedIngest(StreamingMergeJob):
    """Stores each pitch exactly once in the table `pitches`, or in `unassigned` if it has no pitcher."""

    input_columns = FEED_COLUMNS

    def merge(self, batch_df: DataFrame) -> None:
        """Append the pitches that are not stored yet."""
        pitches_df = replace_nans_with_nulls(batch_df)
        run_concurrently(
            self.spark,
            [
                lambda: self.table("pitches").append_new(
                    pitches_df.filter(has_appearance_key()), PITCH_KEY
                ),
                lambda: self.table("unassigned").append_new(
                    pitches_df.filter(~has_appearance_key()), PITCH_KEY
                ),
            ],
        )

    def result(self) -> DataFrame:
        """Return the ingested pitches that have a pitcher."""
        return self.table("pitches").read()


class IncrementalAppearanceView(StreamingMergeJob):
    """Incrementally maintains a materialized view computed over whole appearances.

    Each micro-batch recomputes only the affected appearances and replaces their stored rows, so a late pitch can
    renumber, update or delete earlier rows. `view` may receive duplicate pitches, and must return the columns
    `game_pk` and `pitcher`.
    """

    input_columns = FEED_COLUMNS

    def __init__(
        self, spark: SparkSession, folder: str, view: Callable[[DataFrame], DataFrame]
    ) -> None:
        super().__init__(spark, folder)
        self.view = view

    def merge(self, batch_df: DataFrame) -> None:
        """Ingest the batch and recompute the affected appearances from their full pitch history."""
        pitch_table = self.table("pitches")
        history_df = incoming_df = replace_nans_with_nulls(batch_df).filter(
            has_appearance_key()
        )
        keys = self.touched_by(incoming_df)
        if pitch_table.exists():
            history_df = pitch_table.find(keys).unionByName(incoming_df)
        writes = [
            lambda: self.publish(keys, history_df),
            lambda: pitch_table.append_new(incoming_df, PITCH_KEY, keys),
        ]
        run_concurrently(self.spark, writes)

    def touched_by(self, incoming_df: DataFrame) -> KeySet:
        """Return the keys of the appearances to recompute."""
        return KeySet.of(incoming_df, APPEARANCE_KEY)

    def publish(self, keys: KeySet, history_df: DataFrame) -> None:
        """Replace the stored rows of the affected appearances with the recomputed view."""
        self.table("results").replace_groups(keys, self.view(history_df))

    def result(self) -> DataFrame:
        """Return the view's stored rows."""
        return self.table("results").read()


class AppendOnlyAppearanceView(IncrementalAppearanceView):
    """Appends each row once. The view must return one row per pitch, with `received_at`, unaffected by later pitches.

    The next batch may contain more pitches with the latest `received_at`, so rows with that timestamp are buffered
    until a later one arrives or the job is closed.
    """

    def __init__(
        self, spark: SparkSession, folder: str, view: Callable[[DataFrame], DataFrame]
    ) -> None:
        super().__init__(spark, folder, view)
        self._held = Table(spark, f"{self.folder}/held_back")

    def touched_by(self, incoming_df: DataFrame) -> KeySet:
        """Return the keys of the appearances that are in the batch or have buffered rows."""
        if self._held.exists():
            incoming_df = incoming_df.select(*APPEARANCE_KEY).union(
                self._held.read().select(*APPEARANCE_KEY)
            )
        return KeySet.of(incoming_df, APPEARANCE_KEY)

    def publish(self, keys: KeySet, history_df: DataFrame) -> None:
        """Append the view's finalized rows and buffer the rest."""
        view_df = materialize(self.view(history_df))
        received_ts = to_epoch_micros("received_at")
        latest_ts = view_df.agg(F.max(received_ts)).first()[0]
        self.table("results").append_new(
            view_df.filter(received_ts < latest_ts).drop("received_at"), PITCH_KEY, keys
        )
        self._held.overwrite(view_df.filter(received_ts == latest_ts))

    def close(self) -> DataFrame:
        """Flush the buffered rows and return the final result."""
        self.table("results").append_new(
            self._held.read().drop("received_at"), PITCH_KEY
        )
        return self.result()


class FeedHealthMonitor(StreamingMergeJob):
    """Counts late pitches and pitches without tracking data per event-time hour (`thrown_at`)."""

    input_columns = FEED_COLUMNS

    def merge(self, batch_df: DataFrame) -> None:
        """Record the batch's new pitches and recompute the metrics for the affected hours."""
        deliveries = self.table("deliveries", id_column="hour_id")
        hours = self.table("hours", id_column="hour_id")
        incoming_df = (
            replace_nans_with_nulls(batch_df)
            .select(
                *PITCH_KEY,
                truncate_to_hour("thrown_at").alias("hour_start"),
                seconds_between(F.col("thrown_at"), F.col("received_at"))
                .cast("double")
                .alias("delay"),
                F.isnull("release_speed").alias("untracked"),
            )
            .withColumn("hour_id", to_epoch_micros("hour_start"))
        )
        _, affected_hours = run_concurrently(
            self.spark,
            [
                lambda: deliveries.append_new(incoming_df, PITCH_KEY),
                lambda: KeySet.of(incoming_df, ["hour_id"]),
            ],
        )
        metrics_df = (
            deliveries.find(affected_hours)
            .groupBy("hour_start", "hour_id")
            .agg(
                F.count("*").alias("n_pitches"),
                F.count_distinct("game_pk").alias("n_games"),
                F.count_if(F.col("delay") > LATE_AFTER_SECONDS).alias("n_late"),
                F.count_if("untracked").alias("n_untracked"),
                F.max("delay").alias("max_delay_seconds"),
            )
        )
        hours.replace_groups(affected_hours, metrics_df)

    def result(self) -> DataFrame:
        """Return the feed health metrics, one row per hour."""
        return self.table("hours", id_column="hour_id").read().drop("hour_id")
