"""Streaming jobs that maintain the batch tables: extract ingestion, revision upserts and model monitoring."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from moundwatch.operators.groups import keep_first_per_group
from moundwatch.operators.lookups import KeySet
from moundwatch.plans.evaluation import monthly_outcomes
from moundwatch.plans.revisions import PitchStore
from moundwatch.schema import LINE_COLUMNS, PITCH_KEY, REVISION_COLUMNS, SCORE_COLUMNS
from moundwatch.session import run_concurrently, materialize
from moundwatch.sources.parsing import (
    LINEAGE_COLUMNS,
    select_accepted,
    build_file_layouts,
    parse_lines,
    select_rejected,
)
from moundwatch.sources.table import Table
from moundwatch.streaming.jobs import StreamingJob, StreamingMergeJob


class ExtractIngest(StreamingMergeJob):
    """Ingests lines into a deduplicated pitch table, keeping the first in lineage order regardless of arrival order.

    `read_files` is called before every batch to refresh the file manifest. Lines from files not yet in the manifest
    are quarantined in the rejects table and retried on the first batch or job start after their file is listed.
    """

    input_columns = LINE_COLUMNS

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        read_files: Callable[[], DataFrame],
        calendar: DataFrame,
    ) -> None:
        super().__init__(spark, folder)
        self.combined = self.table("combined")
        self.rejects = self.table("rejects", partition_by="season", id_column="line_id")
        self._read_files = read_files
        self._calendar = calendar

    def start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Retry pending lines before starting the query, in case no new batch arrives."""
        self._retry_waiting_lines()
        return super().start(stream_df, **trigger)

    def merge(self, batch_df: DataFrame) -> None:
        """Merge the batch's accepted lines and quarantine the rejected ones."""
        self._retry_waiting_lines()
        parsed_df = self._parse(batch_df)
        run_concurrently(
            self.spark,
            [
                lambda: self._merge_pitches(select_accepted(parsed_df)),
                lambda: self.rejects.append_new(
                    select_rejected(parsed_df), ["line_id"]
                ),
            ],
        )

    def result(self) -> DataFrame:
        """Return the deduplicated pitches, each with the lineage of its source line."""
        return self.combined.read()

    def _parse(self, lines_df: DataFrame) -> DataFrame:
        return materialize(
            parse_lines(
                lines_df, build_file_layouts(self._read_files(), self._calendar)
            )
        )

    def _retry_waiting_lines(self) -> None:
        if not self.rejects.folders([None]):
            return
        pending_df = (
            self.rejects.read([None])
            .join(self._read_files(), "file_id", "semi")
            .select(*LINE_COLUMNS)
        )
        if pending_df.isEmpty():
            return
        parsed_df = self._parse(pending_df)
        # Write the pitches first: a line cannot be retried once it is removed from the rejects table.
        self._merge_pitches(select_accepted(parsed_df))
        self.rejects.replace_groups(
            KeySet.of(parsed_df, ["line_id"]), select_rejected(parsed_df)
        )

    def _merge_pitches(self, pitches_df: DataFrame) -> None:
        game_keys = KeySet.of(pitches_df, ["game_pk"])
        if self.combined.exists():
            pitches_df = self.combined.find(game_keys).unionByName(pitches_df)
        self.combined.replace_groups(
            game_keys, keep_first_per_group(pitches_df, PITCH_KEY, LINEAGE_COLUMNS)
        )


class RevisionUpsert(StreamingMergeJob):
    """Upserts a stream of revisions into the `PitchStore` in the job's directory. The store must already be loaded."""

    input_columns = REVISION_COLUMNS

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.store = PitchStore(spark, self.folder)

    def merge(self, batch_df: DataFrame) -> None:
        """Apply the batch's revisions."""
        self.store.merge(batch_df)

    def result(self) -> DataFrame:
        """Return all pitches with the revisions applied so far."""
        return self.store.read()


class ModelMonitor(StreamingJob):
    """Maintains `monthly_outcomes`. State is a few counters per model and month, so late scores are never dropped."""

    input_columns = SCORE_COLUMNS

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build a writer that overwrites the output table with all counters after each micro-batch."""
        counts_writer = monthly_outcomes(stream_df).writeStream.outputMode("complete")
        return counts_writer.foreachBatch(
            lambda monthly_df, _: self._months().overwrite(monthly_df)
        )

    def result(self) -> DataFrame:
        """Return one row per model and month."""
        return self._months().read()

    def _months(self) -> Table:
        return Table(self.spark, f"{self.folder}/months")
