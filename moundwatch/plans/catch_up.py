"""Incrementally load new extracts into the pitch, feature and score tables without reprocessing historical data.

Every step is idempotent, and files are marked as processed only after the last step. If a run fails between two table
writes, the next run picks up the same files and completes the load.
"""

import hashlib
import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundwatch.features.appearances import (
    has_appearance_key,
    number_pitches,
    with_game_year,
)
from moundwatch.models.store import FatigueModel, ModelSource
from moundwatch.operators.groups import keep_first_per_group
from moundwatch.operators.lookups import (
    KeySet,
    broadcast_if_small,
    broadcast_if_small_with_stats,
)
from moundwatch.plans.alerts import late_game_aggregates
from moundwatch.plans.feature_table import DEFINITION_NOTE, labelled_features
from moundwatch.plans.scoring import scoring_features
from moundwatch.plans.warehouse import Warehouse
from moundwatch.schema import (
    APPEARANCE_KEY,
    LABEL_COLUMN,
    PITCH_KEY,
    PITCH_ORDER_COLUMNS,
    POSITION_COLUMN,
    PROBABILITY_COLUMN,
    YEAR_COLUMN,
)
from moundwatch.session import run_concurrently, materialize
from moundwatch.settings import FEATURE_DEFAULTS, FeatureSettings
from moundwatch.sources.extracts import ExtractSource
from moundwatch.sources.merging import MergeTable
from moundwatch.sources.parsing import (
    LINEAGE_COLUMNS,
    select_accepted,
    build_file_layouts,
    parse_lines,
    select_rejected,
)

log = logging.getLogger(__name__)

# Metadata key for the ID of the combined table's incremental load history. A rebuild by another job invalidates the
# ID, so that all files are reprocessed.
_HISTORY_NOTE = "catch_up_history"
_FILE_COLUMNS = ["file_id", "file_name"]


@dataclass(frozen=True)
class CatchUpResult:
    """The run number (incremented only by runs that ingest files) and the number of new files in the run."""

    run: int
    n_new_files: int


def pitch_probabilities(
    pitches: DataFrame,
    model: FatigueModel,
    settings: FeatureSettings = FEATURE_DEFAULTS,
) -> DataFrame:
    """Predict the fatigue probability of every pitch with a pitcher, imputing missing values within each appearance."""
    features = scoring_features(
        number_pitches(pitches, settings),
        [model],
        [*PITCH_ORDER_COLUMNS, "game_date"],
        settings,
    )
    return with_game_year(
        features.select(
            *PITCH_KEY,
            POSITION_COLUMN,
            "game_date",
            model.probability().alias(PROBABILITY_COLUMN),
        )
    )


def catch_up(
    extracts: ExtractSource,
    calendar: DataFrame,
    warehouse: Warehouse,
    models: ModelSource,
    model_name: str | None = None,
    settings: FeatureSettings = FEATURE_DEFAULTS,
) -> CatchUpResult:
    """Incrementally update `combined`, `rejects`, `features` and `scores` to match a full rebuild from all files.

    Only new files are parsed, and features and scores are recomputed only for appearances with an inserted or updated
    pitch. Changing the model or settings rebuilds the tables that depend on them. Otherwise, a run with no new files
    writes nothing.
    """
    model = models.load(model_name or models.default_name())
    model.require_trained_for(settings)
    history_id = warehouse.combined.notes().get(_HISTORY_NOTE)
    checkpoint = warehouse.taken_files.notes()
    processed_files = (
        warehouse.taken_files.read()
        if history_id and checkpoint.get(_HISTORY_NOTE) == history_id
        else None
    )
    new_files, n_new_files, *id_range = broadcast_if_small_with_stats(
        _find_new_files(extracts, processed_files),
        F.count("*"),
        F.min("file_id"),
        F.max("file_id"),
    )

    changed_appearances = None
    if n_new_files or history_id is None:
        file_ids = KeySet(new_files.select("file_id"), *id_range)
        seasons = [
            season for (season,) in new_files.select("season").distinct().collect()
        ]
        lines = file_ids.select_from(extracts.lines_of(seasons))
        changed_appearances = _ingest_new_lines(
            parse_lines(lines, build_file_layouts(new_files, calendar)),
            file_ids,
            warehouse,
        )
        history_id = warehouse.combined.notes()[_HISTORY_NOTE]

    build_metadata = {
        _HISTORY_NOTE: history_id,
        "settings": repr(settings),
        DEFINITION_NOTE: settings.feature_definition(),
    }
    derived_table_specs = [
        (
            warehouse.features,
            build_metadata,
            partial(labelled_features, settings=settings),
        ),
        (
            warehouse.scores,
            build_metadata | _model_fingerprint(model),
            partial(pitch_probabilities, model=model, settings=settings),
        ),
    ]
    run_concurrently(
        warehouse.spark,
        [
            partial(_sync_derived_table, warehouse.combined, changed_appearances, *spec)
            for spec in derived_table_specs
        ],
    )

    run_number = (0 if processed_files is None else checkpoint["run"]) + bool(
        n_new_files
    )
    if n_new_files or processed_files is None:
        newly_processed_files = new_files.select(
            *_FILE_COLUMNS, F.lit(run_number).alias("run")
        )
        all_processed_files = (
            newly_processed_files
            if processed_files is None
            else processed_files.union(newly_processed_files)
        )
        warehouse.taken_files.overwrite(
            all_processed_files, {_HISTORY_NOTE: history_id, "run": run_number}
        )
    log.info(
        "%d new files; the tables under %s stand at run %d",
        n_new_files,
        warehouse.root,
        run_number,
    )
    return CatchUpResult(run_number, n_new_files)


def appearance_status(
    warehouse: Warehouse, settings: FeatureSettings = FEATURE_DEFAULTS
) -> DataFrame:
    """Summarize each appearance's stored pitches, labels and scores, with the `last_run` that upserted a pitch."""
    file_runs = broadcast_if_small(
        warehouse.taken_files.read().select("file_id", "run")
    )
    grouped_pitches = (
        warehouse.combined.read()
        .filter(has_appearance_key())
        .join(file_runs, "file_id")
        .groupBy(*APPEARANCE_KEY)
    )
    pitch_stats = grouped_pitches.agg(
        F.count("*").alias("total_pitches"), F.max("run").alias("last_run")
    )
    label_aggs = [
        F.count("*").alias("n_labelled"),
        F.count_if(F.col(LABEL_COLUMN) == 1).alias("n_positive"),
    ]
    label_stats = warehouse.features.read().groupBy(*APPEARANCE_KEY).agg(*label_aggs)
    score_stats = (
        warehouse.scores.read()
        .groupBy(*APPEARANCE_KEY)
        .agg(*late_game_aggregates(PROBABILITY_COLUMN, settings))
    )
    joined = pitch_stats.join(label_stats, list(APPEARANCE_KEY), "left").join(
        score_stats.drop("total_pitches"), list(APPEARANCE_KEY), "left"
    )
    return joined.fillna(0, ["n_labelled", "n_positive"]).select(
        *APPEARANCE_KEY,
        "total_pitches",
        "n_labelled",
        "n_positive",
        "mean_late_fatigue",
        "max_fatigue_proba",
        "last_run",
    )


def _find_new_files(
    extracts: ExtractSource, processed_files: DataFrame | None
) -> DataFrame:
    if processed_files is None:
        return extracts.files
    new_files = extracts.files.join(processed_files, _FILE_COLUMNS, "anti")
    if (
        conflict := new_files.join(processed_files, "file_id", "semi")
        .select(*_FILE_COLUMNS)
        .first()
    ):
        raise ValueError(
            f"{conflict.file_name} has the id {conflict.file_id}, under which another file was taken before."
        )
    return new_files


def _ingest_new_lines(
    parsed_lines: DataFrame, file_ids: KeySet, warehouse: Warehouse
) -> KeySet | None:
    """Upsert the lines of new files. Return the keys of the changed appearances, or None after an initial load."""
    parsed_lines = materialize(parsed_lines)
    combined = warehouse.combined
    incoming = with_game_year(select_accepted(parsed_lines))
    warehouse.rejects.append_new(select_rejected(parsed_lines), ["line_id"])
    if _HISTORY_NOTE not in combined.notes():
        deduplicated = keep_first_per_group(
            incoming, PITCH_KEY, LINEAGE_COLUMNS
        ).repartitionByRange(YEAR_COLUMN, *PITCH_KEY)
        combined.overwrite(
            deduplicated.sortWithinPartitions(YEAR_COLUMN, *PITCH_KEY),
            {_HISTORY_NOTE: uuid.uuid4().hex},
        )
        return None

    existing = combined.find(KeySet.of(incoming, ["game_pk"]))
    deduplicated = materialize(
        keep_first_per_group(existing.unionByName(incoming), PITCH_KEY, LINEAGE_COLUMNS)
    )
    # Treat rows from new files as changed even if already stored: a failed run may not have updated the derived tables.
    changes = file_ids.select_from(deduplicated)
    changed_games = KeySet.of(changes, ["game_pk"])
    combined.replace_groups(changed_games, changed_games.select_from(deduplicated))
    return KeySet.of(changes.filter(has_appearance_key()), APPEARANCE_KEY)


def _sync_derived_table(
    pitches: MergeTable,
    touched: KeySet | None,
    table: MergeTable,
    recipe: dict,
    derive: Callable[[DataFrame], DataFrame],
) -> None:
    """Rebuild a derived table if its metadata differs from `recipe`; otherwise recompute the `touched` appearances."""
    if {name: table.notes().get(name) for name in recipe} != recipe:
        table.overwrite(derive(pitches.read()), recipe)
    elif touched is not None and touched.low is not None:
        table.replace_groups(touched, derive(pitches.find(touched)))


def _model_fingerprint(model: FatigueModel) -> dict[str, str]:
    model_state = (
        model.scorer.kind,
        model.scorer.rows,
        sorted(model.fill_values.items()),
    )
    return {"model": hashlib.sha256(repr(model_state).encode()).hexdigest()}
