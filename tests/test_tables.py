"""Tests for atomic table commits, retention of replaced files, and idempotent merges."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from moundwatch.operators.lookups import KeySet, literal_table
from moundwatch.sources import merging
from moundwatch.sources.files import FileSystemClient
from moundwatch.sources.merging import MergeTable
from moundwatch.sources.publishing import PublishedDataset
from moundwatch.sources.reports import ReportStore
from moundwatch.sources.table import MissingTableError, Table, read_parquet
from tests.building import get_file_mtimes, count_rows_on_disk, session_settings
from tests.comparing import assert_same_rows


def make_games_df(spark, *rows):
    return literal_table(spark, rows, "period int, game_pk bigint, note string")


def content(df) -> list[tuple]:
    return sorted((tuple(row) for row in df.collect()), key=str)


def test_replace_partitions_retains_existing_files(spark, tmp_path):
    table = Table(spark, str(tmp_path), "period")
    table.overwrite(
        make_games_df(
            spark,
            (1, 10, "kept"),
            (2, 20, "old"),
            (3, 30, "dropped"),
            (None, 40, "undated"),
        )
    )
    snapshot_df = table.read()
    mtimes_before = get_file_mtimes(tmp_path)
    table.replace_partitions(make_games_df(spark, (2, 20, "new")), [2, 3])

    assert content(read_parquet(spark, str(tmp_path))) == [
        (1, 10, "kept"),
        (2, 20, "new"),
        (None, 40, "undated"),
    ]
    assert content(table.read([None, 3])) == [(None, 40, "undated")]
    assert (
        snapshot_df.count() == 4
        and mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    )
    assert [folder.partition("/")[2] for folder in table.unused_folders()] == [
        "period=2",
        "period=3",
    ]


def test_failed_write_is_not_visible_to_readers(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    failing_df = spark.range(100, numPartitions=4).filter(
        F.assert_true(F.col("id") < 99).isNull()
    )
    with pytest.raises(PySparkException):
        table.overwrite(failing_df)
    with pytest.raises(MissingTableError):
        read_parquet(spark, str(tmp_path))

    table.overwrite(spark.range(3))
    table.overwrite(table.read().union(table.read()))
    assert table.read().count() == 6 and len(table.unused_folders()) == 2


def test_publish_text_fails_if_file_exists(spark, tmp_path):
    fs = FileSystemClient(spark, str(tmp_path))
    fs.publish_text("version", "first")
    with pytest.raises(FileExistsError):
        fs.publish_text("version", "second")
    assert fs.read_text("version") == "first"


def test_csv_report_round_trip_is_lossless(spark, tmp_path):
    rows = [
        (' Madeup, "Ace"\n', 0.1 + 0.2),
        ("", 5e-324),
        (None, None),
        ("back\\slash", -1e300),
    ]
    report = literal_table(spark, rows, "name string, value double")
    assert_same_rows(
        ReportStore(spark, str(tmp_path)).write_one_file("example", report, "name"),
        report,
        tolerance=0,
    )
    [csv_file] = Path(tmp_path).rglob("*.csv")
    assert csv_file.read_text().startswith("name,value\n")


def test_append_new_skips_existing_keys_and_compacts_folders(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(merging, "_FOLDERS_PER_FOLD", 2)
    table = MergeTable(spark, str(tmp_path))
    for game_pk in (10, 11, 11, 12):
        table.append_new(
            make_games_df(spark, (1, 10, None), (1, game_pk, "a"), (1, game_pk, "a")),
            ["game_pk", "note"],
        )
    assert content(table.read()) == [
        (1, 10, "a"),
        (1, 10, None),
        (1, 11, "a"),
        (1, 12, "a"),
    ]
    assert len(table.folders()) <= 2


@pytest.mark.parametrize("partition_by", [None, "period"])
def test_replace_groups_rewrites_only_affected_files_and_is_idempotent(
    spark, tmp_path, partition_by
):
    table = MergeTable(spark, str(tmp_path / "with space"), partition_by)
    initial_rows = [
        (1, 10, "old"),
        (1, 11, "gone"),
        (1, 12, "stays"),
        (1, 13, "next file"),
        (2, 20, "far"),
    ]
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "3"}):
        table.overwrite(make_games_df(spark, *initial_rows).coalesce(1))
    keys_df = make_games_df(spark, (1, 10, ""), (1, 11, ""), (3, 30, ""))
    new_rows = [(1, 10, "new"), (3, 30, "added")]
    for n_written in (8, 10):
        table.replace_groups(
            KeySet.of(keys_df, ["game_pk"]), make_games_df(spark, *new_rows)
        )
        assert content(read_parquet(spark, table.path)) == sorted(
            new_rows + initial_rows[2:]
        )
        assert count_rows_on_disk(table.path) == n_written
    assert (
        sum(
            count_rows_on_disk(f"{table.path}/{folder}")
            for folder in table.unused_folders()
        )
        == 5
    )


def test_find_prunes_folders_by_id_range(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path))
    table.overwrite(make_games_df(spark, (4, 20, "written without a range")))
    for rows in ([(1, 10, "")], [(2, 20, "a"), (3, 20, "b"), (3, 30, "")]):
        table.append_new(make_games_df(spark, *rows), ["game_pk", "note"])
    matched_df = table.find(KeySet.of(make_games_df(spark, (9, 20, "")), ["game_pk"]))
    assert [period for period, _, _ in content(matched_df)] == [2, 3, 4]
    assert not any("write=00000002" in path for path in matched_df.inputFiles())


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_publish_exposes_only_current_version_and_retains_previous(
    spark, tmp_path, file_format
):
    dataset = PublishedDataset(spark, str(tmp_path / "out"), file_format)
    for n_rows, force, n_expected in ((5, False, 5), (3, False, 5), (2, True, 2)):
        dataset.publish(partial(spark.range, n_rows), force)
        assert (
            spark.read.load(dataset.path, file_format, header=True).count()
            == n_expected
        )
    [previous_dir] = (tmp_path / "_out.versions").glob("*-previous")
    assert PublishedDataset(spark, str(previous_dir), file_format).read().count() == 5


def test_publish_refuses_to_overwrite_unmanaged_folder(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("precious")
    with pytest.raises(FileExistsError, match="not published"):
        PublishedDataset(spark, str(tmp_path)).publish(
            partial(spark.range, 1), force=True
        )
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_read_recovers_publish_interrupted_between_renames(
    spark, tmp_path, monkeypatch
):
    def fail_on_final_rename(fs, name, new_path):
        if new_path.endswith("/out"):
            raise RuntimeError("made-up power cut")
        original_rename(fs, name, new_path)

    original_rename = FileSystemClient.rename
    dataset = PublishedDataset(spark, f"{tmp_path}/out")
    dataset.publish(lambda: spark.range(1))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(FileSystemClient, "rename", fail_on_final_rename)
        dataset.publish(lambda: spark.range(2), force=True)
    assert not (tmp_path / "out").exists() and dataset.read().count() == 2


def test_find_prunes_folders_after_sorted_overwrite(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), id_column="id")
    table.overwrite_in_order(spark.range(0), ["id"])
    assert table.read().isEmpty()
    table.overwrite_in_order(
        spark.range(600, numPartitions=6), ["id"], tasks_per_folder=2
    )
    matches = table.find(KeySet.of(spark.range(250, 252), ["id"]))
    assert (
        len(table.folders()),
        table.read().count(),
        len(matches.inputFiles()),
        matches.count(),
    ) == (3, 600, 2, 2)
