"""Raw CSV extracts, stored either as two tables or as a directory of files.

Both sources expose `files`, with at least `file_id`, `season` and `header`, and `lines_of`, with `line_id`, `file_id`
and `line`. File ids increase with each fetch, and line ids increase within a file.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moundwatch.operators.lookups import KeySet, broadcast_if_small, literal_table
from moundwatch.operators.ordering import running_totals
from moundwatch.sources.files import FileSystemClient
from moundwatch.sources.table import MissingTableError

_COMPRESSION_SUFFIX_PATTERN = r"\.(?:gz|bz2|zst)"
_EXTRACT_NAME_PATTERN = rf"\.(?i:csv|txt)(?:{_COMPRESSION_SUFFIX_PATTERN})?$"
# Line ids reserved per byte of a compressed file. An uncompressed file has fewer lines than bytes, so needs only one.
_IDS_PER_COMPRESSED_BYTE = 2**15
_SEASON_FOLDER_PATTERN = r"(?<=/season=)\d{4}(?=/)"
# Matches a standalone year or the year of a yyyyMMdd date.
_YEAR_IN_NAME_PATTERN = r"(?<!\d)(?:19|20)\d\d(?=(?:\d{4})?(?!\d))"
_DATE_IN_NAME_PATTERN = r"\d{4}-\d\d-\d\d"


class ExtractSource(Protocol):
    """Interface for reading raw extracts."""

    files: DataFrame

    def lines_of(self, seasons: Collection[int | None] | None = None) -> DataFrame:
        """Return the lines for the given seasons, or all lines. A None season selects files of unknown season."""

    def has_any(self, seasons: Collection[int | None]) -> bool:
        """Return whether the given seasons have any data, without a full scan."""

    def skipped_files(self) -> DataFrame:
        """Return the `path` of each input file that is not read as an extract."""


@dataclass(frozen=True)
class TableExtractSource:
    """Extracts whose headers and lines have been loaded into two tables."""

    files: DataFrame
    lines: DataFrame

    def lines_of(self, seasons: Collection[int | None] | None = None) -> DataFrame:
        """See `ExtractSource`."""
        if seasons is None:
            return self.lines
        season_filter = _is_in_seasons(F.col("season"), seasons)
        if None in seasons:
            return self.lines.join(self.files.filter(~season_filter), "file_id", "anti")
        return KeySet.of(self.files.filter(season_filter), ["file_id"]).select_from(
            self.lines
        )

    def has_any(self, seasons: Collection[int | None]) -> bool:
        """See `ExtractSource`."""
        return not self.lines_of(seasons).isEmpty()

    def skipped_files(self) -> DataFrame:
        """See `ExtractSource`."""
        return literal_table(self.files.sparkSession, [], "path string")


@dataclass(frozen=True)
class FolderExtractSource:
    """A directory of CSV files named `*.csv` or `*.txt` (case-insensitive), each with its own header.

    Files may be compressed as `.gz`, `.bz2` or `.zst`. Spark ignores names that start with `_` or `.`.

    A file's season comes from an enclosing `season=<year>` directory, falling back to the year in the file name. A
    date in the file name is used as the chunk start date.

    Files are numbered by modification time, then name. Large files are read in parallel splits, and line ids are
    derived from each split's byte offset, so no task has to scan a whole file.
    """

    spark: SparkSession
    path: str

    def __post_init__(self) -> None:
        if not FileSystemClient(self.spark, self.path).exists():
            raise MissingTableError(f"No folder of extracts at {self.path}.")

    @cached_property
    def files(self) -> DataFrame:
        """One row per file that has at least a header. Extracting the headers reads the first split of every file."""
        headers_df = (
            self._text(F.col("_metadata.file_block_start") == 0)
            .groupBy("path", "file_name", "n_ids", "fetched_at", "season")
            .agg(F.min_by("line", "read_order").alias("header"))
        )
        increments = {"file_id": F.lit(1), "end_id": F.col("n_ids")}
        numbered_df = running_totals(
            headers_df, [], ["fetched_at", "file_name", "path"], increments
        )
        return broadcast_if_small(
            numbered_df.select(
                "file_id",
                "file_name",
                "season",
                F.regexp_substr("file_name", F.lit(_DATE_IN_NAME_PATTERN))
                .try_cast("date")
                .alias("chunk_start"),
                "fetched_at",
                F.replace("header", F.lit('"')).alias("header"),
                "path",
                (F.col("end_id") - F.col("n_ids")).alias("first_id"),
            )
        )

    def lines_of(self, seasons: Collection[int | None] | None = None) -> DataFrame:
        """See `ExtractSource`. Files of other seasons are pruned, and lines are numbered without a shuffle."""
        text_df = self._text(
            F.lit(True)
            if seasons is None
            else _is_in_seasons(_season_from_file_path(), seasons)
        )
        return (
            text_df.withColumn(
                "in_file",
                F.col("split_id")
                + _consecutive_row_index(F.xxhash64("path", "split_id")),
            )
            .filter("in_file > 0")
            .join(self.files.select("path", "file_id", "first_id"), "path")
            .select(
                (F.col("first_id") + F.col("in_file")).alias("line_id"),
                "file_id",
                "line",
            )
        )

    def has_any(self, seasons: Collection[int | None]) -> bool:
        """See `ExtractSource`."""
        return not self._text(
            _is_in_seasons(_season_from_file_path(), seasons)
        ).isEmpty()

    def skipped_files(self) -> DataFrame:
        """See `ExtractSource`. Only the directory listing is read."""
        listing_df = self.spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        ).select("path")
        return listing_df.filter(~F.col("path").rlike(_EXTRACT_NAME_PATTERN))

    def _text(self, file_filter: Column) -> DataFrame:
        text_df = self.spark.read.text(self.path, recursiveFileLookup=True)
        name = F.col("_metadata.file_name")
        ids_per_byte = F.when(
            name.rlike(f"{_COMPRESSION_SUFFIX_PATTERN}$"), _IDS_PER_COMPRESSED_BYTE
        ).otherwise(1)
        return text_df.filter(name.rlike(_EXTRACT_NAME_PATTERN) & file_filter).select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("path"),
            name.alias("file_name"),
            (F.col("_metadata.file_size") * ids_per_byte).alias("n_ids"),
            F.col("_metadata.file_modification_time").alias("fetched_at"),
            (F.col("_metadata.file_block_start") * ids_per_byte).alias("split_id"),
            _season_from_file_path().alias("season"),
            F.monotonically_increasing_id().alias("read_order"),
        )


def _consecutive_row_index(key: Column) -> Column:
    """Return each row's 0-based index within its run of equal keys in a partition. Avoids the shuffle of a window."""

    @F.arrow_udf("bigint")
    def index_within_runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        last_key, next_index = None, 0
        for keys in (batch.to_numpy() for batch in batches if len(batch)):
            positions = np.arange(len(keys))
            run_starts = np.maximum.accumulate(positions * (keys != np.roll(keys, 1)))
            indices = (
                positions
                - run_starts
                + (run_starts == 0) * (next_index if keys[0] == last_key else 0)
            )
            last_key, next_index = keys[-1], indices[-1] + 1
            yield pa.array(indices)

    return index_within_runs.asNondeterministic()(key)


def _season_from_file_path() -> Column:
    dir_season = F.regexp_substr("_metadata.file_path", F.lit(_SEASON_FOLDER_PATTERN))
    return F.coalesce(
        dir_season, F.regexp_substr("_metadata.file_name", F.lit(_YEAR_IN_NAME_PATTERN))
    ).cast("int")


def _is_in_seasons(season: Column, seasons: Collection[int | None]) -> Column:
    is_listed = season.isin([value for value in seasons if value is not None])
    return F.when(season.isNull(), None in seasons).otherwise(is_listed)
