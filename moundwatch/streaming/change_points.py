"""Detect sustained drops in fastball speed with a stateful streaming CUSUM test."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from moundwatch.functions.dates import to_epoch_micros
from moundwatch.functions.pitch_values import fastball_speed
from moundwatch.operators.change_points import CusumTest, detect_change_points
from moundwatch.schema import (
    APPEARANCE_KEY,
    FEED_COLUMNS,
    PITCH_KEY,
    PITCH_ORDER_COLUMNS,
    to_ddl,
)
from moundwatch.settings import FEATURE_DEFAULTS, FeatureSettings
from moundwatch.streaming.jobs import StreamingJob

# Tuned to detect a 1.5 mph drop: the allowance is half of that drop, and the control limit is three times the drop.
SPEED_CUSUM_TEST = CusumTest(
    FEATURE_DEFAULTS.baseline_pitches, allowance=0.75, limit=4.5, gap_seconds=6 * 3600
)
_RESULT_COLUMNS = dict.fromkeys(PITCH_KEY, "bigint") | {
    "pitches_seen": "int",
    "baseline_velocity_fb": "double",
    "cusum": "double",
    "change_point": "boolean",
}


def detect_speed_change_points(
    feed_df: DataFrame,
    test: CusumTest = SPEED_CUSUM_TEST,
    settings: FeatureSettings = FEATURE_DEFAULTS,
) -> DataFrame:
    """Return the CUSUM result for every fastball after the baseline, from a batch or streaming feed.

    Pitches are processed in order of first arrival, so a late pitch never retracts an earlier result.
    """
    speeds_df = feed_df.withColumns(
        {"arrival": to_epoch_micros("received_at"), "speed": fastball_speed(settings)}
    )
    return detect_change_points(
        speeds_df, APPEARANCE_KEY, ["arrival", *PITCH_ORDER_COLUMNS], "speed", test
    ).selectExpr(
        *PITCH_KEY,
        "int(n_seen) AS pitches_seen",
        "baseline AS baseline_velocity_fb",
        "cusum",
        "change_point",
    )


class SpeedChangeMonitor(StreamingJob):
    """Appends the output of `detect_speed_change_points` to a Parquet sink with exactly-once semantics.

    The feed must arrive ordered by `received_at`, then by pitch order. The job keeps five state values per open
    sequence, and a micro-batch never touches earlier output.
    """

    input_columns = FEED_COLUMNS

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        test: CusumTest = SPEED_CUSUM_TEST,
        settings: FeatureSettings = FEATURE_DEFAULTS,
    ) -> None:
        super().__init__(spark, folder)
        self.test = test
        self.settings = settings
        self.path = f"{self.folder}/verdicts"

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends each batch's results. The sink's metadata log hides files of failed batches."""
        results_df = detect_speed_change_points(stream_df, self.test, self.settings)
        return results_df.writeStream.format("parquet").option("path", self.path)

    def result(self) -> DataFrame:
        """Return all results written so far."""
        return self.spark.read.schema(to_ddl(_RESULT_COLUMNS)).parquet(self.path)

    def missed(self, feed_df: DataFrame) -> DataFrame:
        """Return the batch results for `feed_df` that are missing from the sink, e.g. after out-of-order delivery."""
        return detect_speed_change_points(feed_df, self.test, self.settings).join(
            self.result(), list(PITCH_KEY), "anti"
        )
