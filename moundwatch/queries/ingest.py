"""Queries that ingest extracts into pitch tables, apply corrections and run data quality audits."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moundwatch.features.catalog import FEATURES
from moundwatch.plans import audits, ingest
from moundwatch.plans.feature_table import build_feature_table
from moundwatch.plans.revisions import PitchStore, refresh_features
from moundwatch.queries.inputs import (
    open_warehouse,
    resolve_output_folder,
    read_extracts,
)
from moundwatch.schema import LABEL_COLUMN, PITCH_COLUMNS, ROW_KEY, YEAR_COLUMN
from moundwatch.sources.datasets import dataset_path, read_dataset
from moundwatch.sources.parsing import LINEAGE_COLUMNS, select_accepted, select_rejected
from moundwatch.sources.table import Table


def ingest_seasons(
    spark: SparkSession,
    data_dir: str,
    seasons: Collection[int] | None = None,
    force: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Parse and validate extract lines using each file's header, write the valid rows by season, and return them."""
    warehouse = open_warehouse(spark, out_dir)
    result = ingest.ingest_seasons(
        read_extracts(spark, data_dir),
        _calendar(spark, data_dir),
        warehouse,
        seasons,
        force,
    )
    return warehouse.seasons.read(result.stored)


def combine_seasons(
    spark: SparkSession,
    data_dir: str,
    seasons: Collection[int] | None = None,
    force: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Build the deduplicated pitch table for downstream stages, keeping the first delivered record of each pitch."""
    warehouse = open_warehouse(spark, out_dir)
    ingest.combine_seasons(
        read_extracts(spark, data_dir),
        _calendar(spark, data_dir),
        warehouse,
        seasons,
        force,
    )
    return warehouse.combined.read().drop(YEAR_COLUMN)


def force_refresh_seasons(
    spark: SparkSession,
    data_dir: str,
    seasons: Collection[int] = (2024, 2025),
    out_dir: str | None = None,
) -> DataFrame:
    """Load all seasons from their earliest extracts, then refresh the given seasons from their latest extracts."""
    extracts = read_extracts(spark, data_dir)
    calendar = _calendar(spark, data_dir)
    table = Table(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/current_pitches",
        partition_by="season",
    )
    if not table.exists():
        ingest.store_first_fetches(extracts, calendar, table)
    ingest.refresh_seasons(extracts, calendar, table, seasons)
    return table.read().selectExpr(*LINEAGE_COLUMNS, *PITCH_COLUMNS)


def extract_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the lines that are malformed, lack part of the pitch key or fall outside their season."""
    parsed = ingest.parse_extracts(
        read_extracts(spark, data_dir), _calendar(spark, data_dir)
    )
    quarantine = open_warehouse(spark, out_dir).rejects
    quarantine.overwrite(select_rejected(parsed))
    return quarantine.read().drop("season")


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate pitch keys in the extracts, and whether the duplicates have conflicting values."""
    parsed = ingest.parse_extracts(
        read_extracts(spark, data_dir), _calendar(spark, data_dir)
    )
    return audits.find_duplicate_pitches(select_accepted(parsed))


def extract_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and extra columns in each extract's header, relative to the 41-column pitch schema."""
    return audits.column_audit(read_extracts(spark, data_dir))


def chunk_backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each 30-day calendar chunk as landed, empty or missing, so the fetch job can plan backfills."""
    return audits.backfill_plan(
        read_extracts(spark, data_dir), _calendar(spark, data_dir)
    )


def date_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored pitches and games in each 30-day calendar chunk."""
    return audits.chunk_coverage(_pitches(spark, data_dir), _calendar(spark, data_dir))


def season_calendar_join(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write pitches partitioned by the season their date falls in, and return pitch counts per game and date."""
    table = Table(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/pitches_by_season",
        partition_by="season",
    )
    ingest.store_by_season(_pitches(spark, data_dir), _calendar(spark, data_dir), table)
    return (
        table.read()
        .groupBy("game_pk", "game_date", "season")
        .agg(F.count("*").alias("n_pitches"))
    )


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values and value ranges of the 18 measurement columns by year."""
    return audits.profile_missing_values(_pitches(spark, data_dir))


def approx_season_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate game, pitcher, appearance and pitch counts per year, using sketches to avoid shuffling the rows."""
    return audits.estimated_year_sizes(_pitches(spark, data_dir))


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each pitcher's low, median and high fastball velocity quantiles in three game phases, using sketches."""
    return audits.estimated_speed_quantiles(_pitches(spark, data_dir))


def apply_revisions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the pitches, merge the source's corrections into them, and return them with their revision counts."""
    pitches = _pitches(spark, data_dir)
    store = PitchStore(spark, resolve_output_folder(spark, out_dir))
    if not store.pitches.exists():
        store.load(pitches)
    store.merge(read_dataset(spark, data_dir, "pitch_revisions"))
    return store.read().drop("last_revised_at")


def refresh_revised_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the feature table, then recompute only the appearances affected by corrections."""
    pitches = _pitches(spark, data_dir)
    table = open_warehouse(spark, out_dir).features
    build_feature_table(
        pitches, table, source={"path": dataset_path(data_dir, "pitches")}
    )
    refreshed = refresh_features(
        table, pitches, read_dataset(spark, data_dir, "pitch_revisions")
    )
    return refreshed.selectExpr(*ROW_KEY, *FEATURES, LABEL_COLUMN, "refreshed")


def _calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "seasons")


def _pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "pitches")
