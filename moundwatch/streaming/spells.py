"""Batch and streaming sessionization of pitches into spells (periods of continuous pitching) by event time.

In streaming, Spark tracks open spells as session windows and emits each one once the watermark passes it. That would
drop pitches behind the watermark, so every pitch is also written to a table, bypassing the state store. Appearances
with a late pitch are re-sessionized from that table, which may add spells or extend or merge existing ones.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from moundwatch.features.appearances import has_appearance_key
from moundwatch.functions.dates import to_epoch_micros, from_epoch_micros
from moundwatch.functions.numbers import replace_nans_with_nulls
from moundwatch.functions.pitch_values import fastball_speed
from moundwatch.operators.intervals import merge_intervals
from moundwatch.operators.lookups import KeySet, literal_table
from moundwatch.schema import (
    APPEARANCE_KEY,
    FEED_COLUMNS,
    PITCH_KEY,
    PITCH_ORDER_COLUMNS,
)
from moundwatch.session import run_concurrently, materialize
from moundwatch.settings import FEATURE_DEFAULTS, FeatureSettings
from moundwatch.sources.table import Table
from moundwatch.streaming.jobs import StreamingMergeJob

SPELL_GAP_SECONDS = 120
_MICROS_PER_SECOND = 1_000_000
# Pitches, sessions and spells are all intervals with these additive columns, so they can be merged with each other.
_SUM_COLUMNS = ("n_pitches", "n_fastballs", "speed_total")
_PARTIAL_SPELL_COLUMNS = (*APPEARANCE_KEY, "start", "end", *_SUM_COLUMNS)


def sessionize_pitches(
    feed_df: DataFrame,
    gap_seconds: float = SPELL_GAP_SECONDS,
    settings: FeatureSettings = FEATURE_DEFAULTS,
) -> DataFrame:
    """Group each appearance's pitches at most `gap_seconds` apart into spells, with workload and preceding rest."""
    pitches_df = _to_partial_spells(feed_df, settings).distinct()
    return _summarize_spells(
        merge_intervals(
            pitches_df,
            APPEARANCE_KEY,
            round(gap_seconds * _MICROS_PER_SECOND),
            _SUM_COLUMNS,
        )
    )


class SpellSessionizer(StreamingMergeJob):
    """Streaming version of `sessionize_pitches` that stores finished spells and corrects them for any late pitch.

    A spell is written once the latest event time is `watermark_delay_seconds` past its end plus the gap. A longer
    delay means fewer corrections and more state, but does not change the final result.
    """

    input_columns = FEED_COLUMNS

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_seconds: float = SPELL_GAP_SECONDS,
        watermark_delay_seconds: int = 600,
        settings: FeatureSettings = FEATURE_DEFAULTS,
    ) -> None:
        super().__init__(spark, folder)
        if gap_seconds <= 0 or watermark_delay_seconds < 0:
            raise ValueError("The gap must be positive, and the patience 0 or more.")
        self.pitches = self.table("pitches")
        self.spells = self.table("spells")
        self._clock = Table(spark, f"{self.folder}/clock")
        self._gap = round(gap_seconds * _MICROS_PER_SECOND)
        self._patience = watermark_delay_seconds * _MICROS_PER_SECOND
        self._settings = settings
        if self._clock.notes().get("gap", self._gap) != self._gap:
            raise ValueError(
                f"The spells in {self.folder} were cut with another gap; use a new folder."
            )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build a writer that merges each micro-batch's pitches together with the session windows it closes."""
        pitches_df = _to_partial_spells(stream_df, self._settings)
        closed_sessions_df = (
            pitches_df.withColumn("thrown", F.timestamp_micros("start"))
            .withWatermark("thrown", f"{self._patience:d} microseconds")
            .dropDuplicates([*PITCH_KEY, "thrown"])
            .groupBy(
                *APPEARANCE_KEY,
                F.session_window("thrown", f"{self._gap:d} microseconds"),
            )
            .agg(
                F.min("start").alias("start"),
                F.max("end").alias("end"),
                *(F.sum(c).alias(c) for c in _SUM_COLUMNS),
            )
            .select(*_PARTIAL_SPELL_COLUMNS, F.lit(True).alias("closed"))
        )
        return super().writer(
            pitches_df.withColumn("closed", F.lit(False)).unionByName(
                closed_sessions_df, True
            )
        )

    def merge(self, batch_df: DataFrame) -> None:
        """Store the pitches, rewrite appearances with a closed session or late pitch, and advance the watermark."""
        # The stored watermark never lags Spark's. Treating an on-time pitch as late only costs extra processing time.
        batch_df, watermark = materialize(batch_df), self._clock.notes().get("horizon")
        is_late = ~F.col("closed") & (F.col("start") <= (watermark or 0))
        pitches_df = (
            batch_df.filter("NOT closed")
            .withColumn("n_late", is_late.cast("bigint"))
            .drop("closed")
        )
        (max_event_time,), affected_keys = run_concurrently(
            self.spark,
            [
                pitches_df.agg(F.max("start")).first,
                lambda: KeySet.of(
                    batch_df.filter(F.col("closed") | is_late), APPEARANCE_KEY
                ),
            ],
        )
        if max_event_time is not None or not self.pitches.exists():
            self.pitches.append_new(pitches_df, [*PITCH_KEY, "n_late"])
        if affected_keys.low is not None or not self.spells.exists():
            self._publish(
                affected_keys,
                batch_df.filter("closed"),
                F.col("end") + self._gap <= (watermark or 0),
            )
        if max_event_time is not None:
            metadata = {
                "horizon": max(max_event_time - self._patience, watermark or 0),
                "gap": self._gap,
            }
            self._clock.overwrite(
                literal_table(
                    self.spark, [metadata.values()], "horizon bigint, gap bigint"
                ),
                metadata,
            )

    def result(self) -> DataFrame:
        """Return the spells written so far."""
        return _summarize_spells(self.spells.read())

    def close(self) -> DataFrame:
        """Flush the open spells, since the watermark will no longer advance, and return the final result."""
        received_counts_df = (
            self.pitches.read()
            .groupBy(*APPEARANCE_KEY)
            .agg(F.count_distinct(*PITCH_ORDER_COLUMNS).alias("n_pitches"))
        )
        written_counts_df = (
            self.spells.read()
            .groupBy(*APPEARANCE_KEY)
            .agg(F.sum("n_pitches").alias("n_pitches"))
        )
        pending_keys = KeySet.of(
            received_counts_df.join(
                written_counts_df, written_counts_df.columns, "anti"
            ),
            APPEARANCE_KEY,
        )
        self.spells.replace_groups(
            pending_keys,
            self._merged(_deduplicate_deliveries(self.pitches.find(pending_keys))),
        )
        return self.result()

    def _publish(
        self, affected_keys: KeySet, closed_sessions_df: DataFrame, is_finished: Column
    ) -> None:
        late_keys = KeySet.of(
            self.pitches.find(affected_keys).filter("n_late > 0"), APPEARANCE_KEY
        )
        sessions_df = closed_sessions_df.select(*_PARTIAL_SPELL_COLUMNS)
        if self.spells.exists():
            sessions_df = sessions_df.union(
                self.spells.find(affected_keys).select(*_PARTIAL_SPELL_COLUMNS)
            ).dropDuplicates([*APPEARANCE_KEY, "start"])
        intervals_df = _deduplicate_deliveries(
            self.pitches.find(late_keys)
        ).unionByName(late_keys.remove_from(sessions_df), True)
        # A late pitch may have no open session window to trigger a later write, so write its spell immediately.
        self.spells.replace_groups(
            affected_keys,
            self._merged(intervals_df).filter(is_finished | (F.col("n_late") > 0)),
        )

    def _merged(self, intervals_df: DataFrame) -> DataFrame:
        return merge_intervals(
            intervals_df, APPEARANCE_KEY, self._gap, [*_SUM_COLUMNS, "n_late"]
        )


def _to_partial_spells(feed_df: DataFrame, settings: FeatureSettings) -> DataFrame:
    speed = fastball_speed(settings)
    event_time = to_epoch_micros("thrown_at")
    return replace_nans_with_nulls(feed_df.filter(has_appearance_key())).select(
        *PITCH_KEY,
        event_time.alias("start"),
        event_time.alias("end"),
        F.lit(1).cast("bigint").alias("n_pitches"),
        speed.isNotNull().cast("bigint").alias("n_fastballs"),
        speed.alias("speed_total"),
    )


def _deduplicate_deliveries(pitches_df: DataFrame) -> DataFrame:
    return (
        pitches_df.groupBy(*_PARTIAL_SPELL_COLUMNS, *PITCH_ORDER_COLUMNS)
        .agg(F.max("n_late").alias("n_late"))
        .drop(*PITCH_ORDER_COLUMNS)
    )


def _summarize_spells(spells_df: DataFrame) -> DataFrame:
    return spells_df.select(
        *APPEARANCE_KEY,
        from_epoch_micros("start").alias("spell_start"),
        from_epoch_micros("end").alias("spell_end"),
        "n_pitches",
        F.try_divide("speed_total", "n_fastballs").alias("mean_fb_velocity"),
        ((F.col("start") - F.col("previous_end")) / _MICROS_PER_SECOND).alias(
            "rest_seconds"
        ),
    )
