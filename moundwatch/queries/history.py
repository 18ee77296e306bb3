"""Historical queries: corrections, workload, team totals, concurrent appearances and SQL analyses."""

from pyspark.sql import DataFrame, SparkSession

from moundwatch.features.appearances import deduplicate_pitches
from moundwatch.operators.lookups import broadcast_if_small
from moundwatch.plans import concurrency, outings
from moundwatch.plans.batting_order import times_through_order
from moundwatch.plans.revision_history import build_audit_trail, compare_pitch_tables
from moundwatch.plans.revisions import apply_corrections, compact_revisions
from moundwatch.plans.team_totals import TeamTotals
from moundwatch.plans.workload import with_rolling_workload, daily_totals
from moundwatch.queries.inputs import open_warehouse, resolve_output_folder
from moundwatch.session import run_concurrently
from moundwatch.sources.datasets import dataset_path, read_dataset
from moundwatch.sources.table import Table


def revision_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each correction with its old and new values and its validity interval."""
    return build_audit_trail(
        read_dataset(spark, data_dir, "pitch_revisions"), _pitches(spark, data_dir)
    )


def pitch_table_diff(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the original and corrected pitch tables, and return the rows that differ between them."""
    pitches = _pitches(spark, data_dir)
    output_dir = resolve_output_folder(spark, out_dir)
    corrections = broadcast_if_small(
        compact_revisions(read_dataset(spark, data_dir, "pitch_revisions"))
    )
    corrected = apply_corrections(deduplicate_pitches(pitches), corrections)
    old_table = Table(spark, f"{output_dir}/delivered")
    new_table = Table(spark, f"{output_dir}/corrected")
    run_concurrently(
        spark,
        [lambda: old_table.overwrite(pitches), lambda: new_table.overwrite(corrected)],
    )
    return compare_pitch_tables(old_table.read(), new_table.read()).changes()


def pitcher_calendar_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pitcher's pitch count and days pitched over rolling 7- and 28-day windows, plus rest days."""
    return with_rolling_workload(daily_totals(_pitches(spark, data_dir)))


def pregame_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pitcher's workload, rest and typical velocity before each appearance, and flag slow starts."""
    return outings.pregame_readiness(
        outings.summarize_outings(_pitches(spark, data_dir))
    )


def borrowed_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return velocity and spin baselines per appearance, imputing nulls from the pitcher's nearest day with data."""
    return outings.fill_missing_baselines(
        outings.summarize_outings(_pitches(spark, data_dir))
    )


def team_pitch_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return a cube of pitch count, velocity, spin and hard-contact rate by year, team and pitch type."""
    totals = TeamTotals(open_warehouse(spark, out_dir).team_totals)
    totals.add(_pitches(spark, data_dir), dataset_path(data_dir, "pitches"))
    return totals.read()


def concurrent_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the other appearances and games that overlap each appearance, to size live scoring and alert staffing."""
    return concurrency.concurrency_profile(read_dataset(spark, data_dir, "pitch_feed"))


def pitching_duels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of pitchers whose appearances overlapped in the same game, and so shared the same conditions."""
    return concurrency.pitching_duels(read_dataset(spark, data_dir, "pitch_feed"))


def sql_times_through_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate starter and reliever fatigue metrics by times through the order, using SQL over the features."""
    return times_through_order(_pitches(spark, data_dir))


def _pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "pitches")
