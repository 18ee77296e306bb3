"""A stored cube of pitch aggregates by year, pitching team and pitch type."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundwatch.features.appearances import deduplicate_pitches, with_game_year
from moundwatch.functions.pitch_values import is_hard_contact
from moundwatch.operators.cubes import Cube, approx_distinct_count, mean_of, row_count
from moundwatch.schema import APPEARANCE_KEY, YEAR_COLUMN
from moundwatch.settings import FEATURE_DEFAULTS, FeatureSettings
from moundwatch.sources.table import Table

log = logging.getLogger(__name__)

_DIMENSIONS = (YEAR_COLUMN, "team", "pitch_type")
_DELIVERIES_NOTE = "deliveries"


class TeamTotals:
    """An aggregate table of pitch count, speed, spin, hard contact and approximate pitcher and appearance counts.

    The table is updated incrementally in named batches (deliveries). Each must contain complete games that are in no
    other batch. Batch IDs are committed atomically with the aggregates, so reruns are idempotent.
    """

    def __init__(
        self, table: Table, settings: FeatureSettings = FEATURE_DEFAULTS
    ) -> None:
        self.table = table
        self._settings = settings
        measures = {
            "n_pitches": row_count(),
            "mean_speed": mean_of(F.col("release_speed")),
            "mean_spin": mean_of(F.col("release_spin_rate")),
            "hc_rate": mean_of(F.col("is_hard_contact")),
            "n_pitchers": approx_distinct_count("pitcher"),
            "n_appearances": approx_distinct_count(*APPEARANCE_KEY),
        }
        self._cube = Cube(_DIMENSIONS, measures)

    def deliveries(self) -> list[str]:
        """Return the IDs of the batches already merged into the table."""
        return self.table.notes().get(_DELIVERIES_NOTE, [])

    def add(self, pitches: DataFrame, batch_id: str) -> None:
        """Aggregate a batch of new games and merge it into the table without rereading earlier pitches."""
        # The home team pitches in the top half of an inning.
        team = F.expr(
            "CASE inning_topbot WHEN 'Top' THEN home_team WHEN 'Bot' THEN away_team END"
        )
        enriched = with_game_year(pitches).withColumn("team", team)
        deduplicated = deduplicate_pitches(
            enriched,
            [*_DIMENSIONS, "release_speed", "release_spin_rate", "launch_speed"],
        )
        flagged = deduplicated.withColumn(
            "is_hard_contact", is_hard_contact(self._settings)
        )
        self._take_in(self._cube.summarize(flagged), [batch_id])

    def absorb(self, other: "TeamTotals") -> None:
        """Merge in another table's aggregates for a disjoint set of games, without reading any pitches."""
        self._take_in(other.table.read(), other.deliveries())

    def read(self) -> DataFrame:
        """Return the measures. `total_level` is a bitmask of rolled-up dimensions: year 4, team 2, pitch type 1."""
        return self._cube.figures(self.table.read())

    def _take_in(self, summary: DataFrame, batch_ids: list[str]) -> None:
        committed_ids = self.deliveries()
        if set(batch_ids) <= set(committed_ids):
            log.info(
                "The totals at %s already cover %s",
                self.table.path,
                ", ".join(batch_ids),
            )
            return
        if duplicate_ids := sorted(set(batch_ids) & set(committed_ids)):
            raise ValueError(
                f"Both summaries cover {', '.join(duplicate_ids)}, which would be counted twice."
            )
        merged = (
            self._cube.merge(self.table.read(), summary)
            if self.table.exists()
            else summary
        )
        self.table.overwrite(merged, {_DELIVERIES_NOTE: [*committed_ids, *batch_ids]})
