"""Rank appearances by predicted late-game fatigue."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundwatch.features.appearances import (
    HEADER_COLUMNS,
    number_pitches,
    filter_by_years,
    with_game_year,
)
from moundwatch.models.store import FatigueModel, ModelSource
from moundwatch.operators.groups import top_n_per_group
from moundwatch.operators.ordering import with_row_numbers
from moundwatch.plans.alerts import late_game_aggregates, fatigue_ranking_order
from moundwatch.plans.scoring import scoring_features
from moundwatch.schema import (
    APPEARANCE_KEY,
    POSITION_COLUMN,
    PROBABILITY_COLUMN,
    YEAR_COLUMN,
)
from moundwatch.session import materialize
from moundwatch.settings import FEATURE_DEFAULTS, TOP_N, FeatureSettings
from moundwatch.sources.reports import ReportStore

log = logging.getLogger(__name__)

_RANKING_METRIC_COLUMNS = ("total_pitches", "mean_late_fatigue", "max_fatigue_proba")


def rank_season(
    pitches: DataFrame,
    model: FatigueModel,
    year: int,
    settings: FeatureSettings = FEATURE_DEFAULTS,
) -> DataFrame:
    """Rank every appearance in `year` that reaches the late game, including non-starters. `place` holds the rank."""
    # Materialize first: sorting samples its input, which would otherwise score every pitch twice.
    summaries = materialize(
        _score_and_summarize_appearances(
            filter_by_years(pitches, [year]), model, APPEARANCE_KEY, settings
        )
    )
    ranked = with_row_numbers(
        summaries, [], fatigue_ranking_order(*APPEARANCE_KEY), "place"
    )
    return ranked.select(
        "place",
        "pitcher",
        "player_name",
        "game_pk",
        "game_date",
        *_RANKING_METRIC_COLUMNS,
    )


def write_season_ranking(
    pitches: DataFrame,
    source: ModelSource,
    reports: ReportStore,
    year: int,
    model_name: str | None = None,
    top_n: int = TOP_N,
    settings: FeatureSettings = FEATURE_DEFAULTS,
) -> DataFrame:
    """Write `rank_season`, sorted, to the `season_<year>_ranking` report, log the top rows and return the full ranking."""
    ranking = rank_season(
        pitches, source.load(model_name or source.default_name()), year, settings
    )
    top_rows = sorted(ranking.filter(F.col("place") <= max(top_n, 1)).collect())
    if not top_rows:
        log.warning(
            "No appearance of %d has %d pitches, so no ranking was written",
            year,
            settings.late_game_pitch,
        )
        return ranking
    reports.write(f"season_{year}_ranking", ranking.orderBy("place"))
    for row in top_rows[:top_n]:
        log.info(
            "%d. %s, game %d: %.3f",
            row.place,
            row.player_name or row.pitcher,
            row.game_pk,
            row.mean_late_fatigue,
        )
    return ranking


def top_appearances_by_year(
    pitches: DataFrame,
    model: FatigueModel,
    top_n: int = TOP_N,
    settings: FeatureSettings = FEATURE_DEFAULTS,
) -> DataFrame:
    """Return the `top_n` most fatigued appearances per calendar year, scoring each year independently."""
    summaries = _score_and_summarize_appearances(
        with_game_year(pitches), model, (YEAR_COLUMN, *APPEARANCE_KEY), settings
    )
    top_appearances = top_n_per_group(
        summaries, [YEAR_COLUMN], fatigue_ranking_order(*APPEARANCE_KEY), top_n
    )
    return top_appearances.select(
        YEAR_COLUMN, "place", *APPEARANCE_KEY, *_RANKING_METRIC_COLUMNS
    )


def _score_and_summarize_appearances(
    pitches: DataFrame,
    model: FatigueModel,
    keys: Sequence[str],
    settings: FeatureSettings,
) -> DataFrame:
    """Score pitches and aggregate to one row per appearance. Numbering, features, medians and scoring share one shuffle."""
    eligible_appearances = number_pitches(pitches, settings, keys).at_least(
        max(settings.min_pitches, settings.late_game_pitch)
    )
    scored = scoring_features(
        eligible_appearances, [model], HEADER_COLUMNS, settings
    ).withColumn(PROBABILITY_COLUMN, model.probability())
    header_aggs = [
        F.min_by(name, POSITION_COLUMN).alias(name) for name in HEADER_COLUMNS
    ]
    return scored.groupBy(*keys).agg(
        *header_aggs, *late_game_aggregates(PROBABILITY_COLUMN, settings)
    )
