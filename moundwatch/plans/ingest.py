"""Ingest raw extracts into per-season tables and combine them into one deduplicated pitch table."""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundwatch.features.appearances import deduplicate_pitches, with_game_year
from moundwatch.operators.groups import keep_first_per_group
from moundwatch.plans.warehouse import Warehouse
from moundwatch.schema import PITCH_COLUMNS, PITCH_KEY, YEAR_COLUMN
from moundwatch.session import tuned_for_wide_rows
from moundwatch.sources.calendar import with_season
from moundwatch.sources.extracts import ExtractSource
from moundwatch.sources.files import FileSystemClient
from moundwatch.sources.parsing import (
    LINEAGE_COLUMNS,
    select_accepted,
    conform_pitches,
    build_file_layouts,
    has_missing_key,
    missing_columns,
    parse_lines,
    select_rejected,
)
from moundwatch.sources.table import MissingTableError, Table

log = logging.getLogger(__name__)

SKIPPED_FILES_REPORT = "skipped_files"


@dataclass(frozen=True)
class IngestResult:
    """The seasons an ingest run wrote, and those whose existing table it reused."""

    written: tuple[int, ...]
    reused: tuple[int, ...]

    @property
    def stored(self) -> list[int]:
        """The selected seasons that have a table after the run."""
        return sorted(self.written + self.reused)


def parse_extracts(
    extracts: ExtractSource,
    calendar: DataFrame,
    seasons: Collection[int | None] | None = None,
) -> DataFrame:
    """Parse and validate the lines of the given seasons (all lines by default) with `parse_lines`."""
    return parse_lines(
        extracts.lines_of(seasons), build_file_layouts(extracts.files, calendar)
    )


def ingest_seasons(
    extracts: ExtractSource,
    calendar: DataFrame,
    warehouse: Warehouse,
    seasons: Collection[int] | None = None,
    force: bool = False,
    season_by_season: bool = False,
) -> IngestResult:
    """Write the accepted lines of each selected season (all by default) and quarantine the rejected ones.

    A season with a committed table is skipped unless `force` is set, and one without accepted lines gets no table.
    The rest are processed in a single pass or, with `season_by_season`, committed one at a time so that an
    interruption loses at most one season. Duplicate pitches are retained; `combine_seasons` removes them.
    """
    selected_seasons = _select_seasons(extracts, calendar, seasons)
    _report_skipped_files(extracts, warehouse)
    folders_before = {
        season: warehouse.seasons.folders([season]) for season in selected_seasons
    }
    pending_seasons = [
        season for season in selected_seasons if force or not folders_before[season]
    ]
    if pending_seasons:
        _warn_of_missing_columns(
            extracts.files.filter(F.col("season").isin(pending_seasons))
        )
        layouts = build_file_layouts(extracts.files, calendar)
        for batch in (
            [[season] for season in pending_seasons]
            if season_by_season
            else [pending_seasons]
        ):
            if not warehouse.seasons.exists() or extracts.has_any(batch):
                with FileSystemClient(
                    warehouse.spark, warehouse.root
                ).scratch_folder() as temp_dir:
                    _store_lines(
                        parse_lines(extracts.lines_of(batch), layouts),
                        f"{temp_dir}/lines",
                        warehouse,
                        force,
                    )

    folders_after = {
        season: folders
        for season in selected_seasons
        if (folders := warehouse.seasons.folders([season]))
    }
    reused = tuple(
        season
        for season in folders_after
        if folders_after[season] == folders_before[season]
    )
    if reused:
        log.info("Kept the stored seasons %s", reused)
    return IngestResult(
        tuple(season for season in folders_after if season not in reused), reused
    )


def combine_seasons(
    extracts: ExtractSource,
    calendar: DataFrame,
    warehouse: Warehouse,
    seasons: Collection[int] | None = None,
    force: bool = False,
) -> int:
    """Ingest the selected seasons as needed, run `write_combined` and return the pitch count."""
    ingest_result = ingest_seasons(extracts, calendar, warehouse, seasons, force)
    return write_combined(warehouse, ingest_result.stored, force)


def write_combined(
    warehouse: Warehouse, seasons: Collection[int], force: bool = False
) -> int:
    """Deduplicate the given season tables into the combined table and return its row count.

    The first record of each pitch is kept. Unless `force` is set, the combined table is reused if it was built from
    exactly these season tables.
    """
    metadata = {"season_tables": sorted(warehouse.seasons.folders(seasons))}
    if not metadata["season_tables"]:
        raise MissingTableError(
            f"None of the chosen seasons has a table under {warehouse.seasons.path}."
        )
    if force or warehouse.combined.notes() != metadata:
        deduplicated = keep_first_per_group(
            warehouse.seasons.read(seasons), PITCH_KEY, LINEAGE_COLUMNS
        ).drop(*LINEAGE_COLUMNS)
        _store_combined(warehouse, deduplicated, metadata)
    return _count_combined(warehouse)


def combine_columnar(extracts: Sequence[DataFrame], warehouse: Warehouse) -> int:
    """Build the combined table from DataFrame extracts with arbitrary schemas and return the pitch count.

    Duplicates resolve to the record from the earliest extract. Tables have no row order, so ties within an extract
    go to the lowest row hash. Rows with a missing or unparseable key or date are quarantined as JSON in the `unkeyed`
    table. An extract that lacks any of those columns raises a ValueError.
    """
    for index, extract in enumerate(extracts):
        if missing_key_columns := [
            name for name in (*PITCH_KEY, "game_date") if name not in extract.columns
        ]:
            raise ValueError(
                f"Extract {index + 1} lacks the columns {', '.join(missing_key_columns)}, which identify a pitch."
            )
    original_json = F.to_json(F.struct("*")).alias("original")
    conformed = (
        conform_pitches(extract, F.lit(n).alias("extract_no"), original_json)
        for n, extract in enumerate(extracts, 1)
    )
    pitches = reduce(DataFrame.union, conformed)

    warehouse.unkeyed.overwrite(
        pitches.filter(has_missing_key()).selectExpr(
            "extract_no", "'missing_key' AS reason", "original"
        )
    )
    if n_unkeyed := warehouse.unkeyed.read().count():
        log.warning(
            "%d rows lack part of the pitch key and were set aside in %s",
            n_unkeyed,
            warehouse.unkeyed.path,
        )
    deduplicated = keep_first_per_group(
        pitches.filter(~has_missing_key()),
        PITCH_KEY,
        ["extract_no", F.xxhash64(*PITCH_COLUMNS)],
    )
    _store_combined(warehouse, deduplicated.select(*PITCH_COLUMNS), {})
    return _count_combined(warehouse)


def store_first_fetches(
    extracts: ExtractSource, calendar: DataFrame, table: Table
) -> None:
    """Write each season's pitches as originally delivered, using only the first fetch of each chunk."""
    first_fetches = extracts.files.groupBy("season", "chunk_start").agg(
        F.min("file_id").alias("file_id")
    )
    lines = extracts.lines_of().join(first_fetches.select("file_id"), "file_id", "semi")
    pitches = select_accepted(
        parse_lines(lines, build_file_layouts(extracts.files, calendar))
    )
    table.overwrite(
        keep_first_per_group(pitches, ("season", *PITCH_KEY), LINEAGE_COLUMNS)
    )


def refresh_seasons(
    extracts: ExtractSource, calendar: DataFrame, table: Table, seasons: Collection[int]
) -> None:
    """Upsert the latest fetched record of each pitch in the given seasons. Other partitions are not rewritten."""
    all_versions = select_accepted(
        parse_extracts(extracts, calendar, seasons)
    ).unionByName(table.read(seasons))
    table.replace_partitions(
        keep_first_per_group(
            all_versions, ("season", *PITCH_KEY), [F.desc("file_id"), "line_id"]
        ),
        seasons,
    )


def store_by_season(pitches: DataFrame, calendar: DataFrame, table: Table) -> None:
    """Write deduplicated pitches partitioned by season. Dates outside every season go to the null partition."""
    table.overwrite(
        with_season(deduplicate_pitches(pitches), calendar).sortWithinPartitions(
            "season", "game_pk"
        )
    )


def _store_combined(warehouse: Warehouse, pitches: DataFrame, metadata: dict) -> None:
    with tuned_for_wide_rows(warehouse.spark):
        warehouse.combined.overwrite(
            with_game_year(pitches).sortWithinPartitions(YEAR_COLUMN, *PITCH_KEY),
            metadata,
        )


def _count_combined(warehouse: Warehouse) -> int:
    n_pitches = warehouse.combined.read().count()
    log.info(
        "The combined table at %s holds %d pitches", warehouse.combined.path, n_pitches
    )
    return n_pitches


def _store_lines(
    parsed: DataFrame, staging_path: str, warehouse: Warehouse, force: bool
) -> None:
    """Stage all lines in one pass, partitioned by outcome and season, then commit them to the season and reject tables.

    A season with only rejected lines is reprocessed on every run, but committed only once.
    """
    spark = warehouse.spark
    lines = parsed.withColumn("accepted", F.isnull("reason").cast("int"))
    with tuned_for_wide_rows(spark):
        lines.write.parquet(staging_path, partitionBy=["accepted", "season"])
    count_exprs = [F.count_if(F.col("accepted") == flag) for flag in (1, 0)]
    counts = (
        spark.read.schema(lines.schema)
        .parquet(staging_path)
        .groupBy("season")
        .agg(*count_exprs)
        .collect()
    )
    for season, n_accepted, n_rejected in counts:
        log.info(
            "Season %s: %d lines accepted, %d rejected",
            season or "unknown",
            n_accepted,
            n_rejected,
        )
    seasons = [season for season, _, _ in counts]
    stored_reject_counts = warehouse.rejects.notes()
    reject_counts = stored_reject_counts | {
        str(season): n_rejected for season, _, n_rejected in counts
    }

    should_write_pitches = (
        force
        or any(n_accepted for _, n_accepted, _ in counts)
        or not warehouse.seasons.exists()
    )
    # Commit rejects first: once a season is committed, its lines are not read again.
    if should_write_pitches or reject_counts != stored_reject_counts:
        warehouse.rejects.adopt(
            FileSystemClient(spark, f"{staging_path}/accepted=0"),
            select_rejected(parsed).schema,
            seasons,
            reject_counts,
        )
    if should_write_pitches:
        warehouse.seasons.adopt(
            FileSystemClient(spark, f"{staging_path}/accepted=1"),
            select_accepted(parsed).schema,
            seasons,
            {},
        )


def _report_skipped_files(extracts: ExtractSource, warehouse: Warehouse) -> None:
    skipped = extracts.skipped_files()
    report = warehouse.reports.table(SKIPPED_FILES_REPORT)
    n_files, example_path = skipped.agg(F.count("*"), F.min("path")).first()
    if n_files or report.exists():
        report.overwrite(skipped)
    if n_files:
        log.warning(
            "%d files, such as %s, are not named like extracts; see %s",
            n_files,
            example_path,
            report.path,
        )


def _select_seasons(
    extracts: ExtractSource, calendar: DataFrame, seasons: Collection[int] | None
) -> list[int | None]:
    """Return the seasons to ingest.

    The default includes None and seasons missing from the calendar, so that their lines are quarantined.
    """
    if seasons is None:
        all_seasons = (
            calendar.select("season").union(extracts.files.select("season")).distinct()
        )
        return [
            *sorted(
                row.season for row in all_seasons.collect() if row.season is not None
            ),
            None,
        ]
    unknown_seasons = set(seasons) - {
        row.season
        for row in calendar.filter(F.col("season").isin(list(seasons))).collect()
    }
    if unknown_seasons:
        raise ValueError(f"The calendar has no seasons {sorted(unknown_seasons)}.")
    return sorted(set(seasons))


def _warn_of_missing_columns(files: DataFrame) -> None:
    by_missing_column = files.select(
        F.explode(missing_columns()).alias("column"), "file_id"
    ).groupBy("column")
    for column, n_files, first_file_id in sorted(
        by_missing_column.agg(F.count("*"), F.min("file_id")).collect()
    ):
        log.warning(
            "%d extracts, the first with file_id %d, lack the column %s",
            n_files,
            first_file_id,
            column,
        )
