"""Tests for which data the ingest and revision jobs write, reuse and leave unchanged."""

import bz2
import gzip
import os

import pytest
from pyspark.sql import functions as F

from moundwatch.plans.audits import backfill_plan
from moundwatch.plans.ingest import (
    combine_columnar,
    combine_seasons,
    ingest_seasons,
    refresh_seasons,
    store_first_fetches,
)
from moundwatch.plans.warehouse import Warehouse
from moundwatch.queries import ingest
from moundwatch.sources.extracts import FolderExtractSource, TableExtractSource
from moundwatch.sources.table import Table
from tests.building import make_appearance, make_df

SMALL_SPLITS_AND_BATCHES = {
    "spark.sql.files.maxPartitionBytes": "40000",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


class Failing2023ExtractSource(TableExtractSource):
    """Extract source that makes the write tasks for season 2023 fail partway through."""

    def lines_of(self, seasons=None):
        lines = super().lines_of(seasons)
        return (
            lines.filter(F.assert_true(F.col("line_id") % 20 > 0).isNull())
            if 2023 in seasons
            else lines
        )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


def test_folder_source_reads_only_files_for_requested_season(spark, tmp_path):
    (tmp_path / "season=2023").mkdir()
    for name in ("season=2023/part.csv", "pitches_20240601.csv"):
        (tmp_path / name).write_text(f"game_pk\n{name}\n")
    lines = FolderExtractSource(spark, str(tmp_path)).lines_of([2024])
    (tmp_path / "season=2023/part.csv").unlink()
    assert [row.line for row in lines.collect()] == ["pitches_20240601.csv"]


def test_columnar_rows_with_missing_keys_are_quarantined_not_merged(spark, warehouse):
    pitches = make_df(spark, make_appearance(8))
    corrupted_df = pitches.withColumn(
        "game_pk", F.when(F.col("pitch_number") > 1, "NA").otherwise("1")
    )
    assert combine_columnar([corrupted_df], warehouse) == 2
    quarantined = warehouse.unkeyed.read().collect()
    assert [(row.reason, '"game_pk":"NA"' in row.original) for row in quarantined] == [
        ("missing_key", True)
    ] * 6
    with pytest.raises(ValueError, match="at_bat_number"):
        combine_columnar([pitches.drop("at_bat_number")], warehouse)


def test_columnar_deduplication_keeps_full_row_from_earliest_extract(spark, warehouse):
    earlier_df = make_df(spark, make_appearance(1, release_speed=None)).drop("barrel")
    later_df = make_df(spark, make_appearance(2, barrel=1.0)).withColumn(
        "extra", F.lit(0)
    )
    assert combine_columnar([earlier_df, later_df], warehouse) == 2
    pitches = (
        warehouse.combined.read()
        .select("pitch_number", "release_speed", "barrel")
        .collect()
    )
    assert sorted(map(tuple, pitches)) == [(1, None, None), (2, 95.0, 1.0)]
