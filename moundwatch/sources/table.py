"""Parquet and CSV tables with atomic commits.

Spark's overwrite mode deletes before it writes, so an interrupted job loses data, and a table cannot be rebuilt
from itself. Here every write goes to a new `write=<id>` directory, and then a manifest under `_versions` lists the
directories that make up the table. Uncommitted output is never listed, so it is never read. Nothing is deleted;
`unused_folders` tells a retention job what it may remove. Concurrent writers are not supported.
"""

import json
import uuid
from collections import Counter
from collections.abc import Collection, Iterable, Mapping, Sequence
from typing import Any, Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moundwatch.operators.lookups import literal_table
from moundwatch.sources.files import FileSystemClient

type FileFormat = Literal["parquet", "csv"]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
WRITE_OPTIONS = {"parquet": {}, "csv": _CSV_OPTIONS}
# With a `nullValue` that never occurs, an unquoted empty field still reads as null but a quoted one as an empty string.
READ_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV_OPTIONS, "multiLine": True, "nullValue": "\0"},
}


class MissingTableError(FileNotFoundError):
    """Raised when a required table has not been written."""


class Table:
    """A versioned directory of Spark output, optionally partitioned by an integer or date column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        file_format: FileFormat = "parquet",
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = partition_by
        self.file_format = file_format
        self._files = FileSystemClient(spark, self.path)
        self._last_seen: dict[str, Any] | None = None

    def version(self) -> int:
        """Return the number of committed writes."""
        return self._state()["version"]

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version() > 0

    def notes(self) -> dict[str, Any]:
        """Return the metadata stored with the latest commit."""
        return dict(self._state()["notes"])

    def partitions(self) -> set[str]:
        """Return the `partition_name` of every non-empty partition."""
        return {_partition_value(folder) for folder in self.folders()}

    def folders(self, partitions: Iterable | None = None) -> list[str]:
        """List the directories of the given partition values or of the whole table, relative to `path`."""
        return _filter_partition_folders(self._state()["folders"], partitions)

    def unused_folders(self) -> list[str]:
        """List uncommitted or superseded write directories, partition directories and files, relative to `path`."""
        active = set(self.folders())
        write_dirs = {folder.partition("/")[0] for folder in active}
        partition_dirs = [
            folder for write_dir in write_dirs for folder in self._folders_of(write_dir)
        ]
        return sorted(
            {*self._files.names("write=*"), *partition_dirs, *self._retired_files()}
            - write_dirs
            - active
        )

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read a snapshot of the given partition values or of the whole table, unaffected by later writes."""
        return self._load(self.folders(partitions))

    def read_for_export(self) -> DataFrame:
        """Read the whole table. CSV tables are meant for human readers, so their write order is preserved."""
        if self.file_format != "csv":
            return self.read()
        sort_cols = {
            "_file": relative_file_path(),
            "_line": F.monotonically_increasing_id(),
        }
        df = self._load(
            self.folders(), *(column.alias(name) for name, column in sort_cols.items())
        )
        return df.orderBy(*sort_cols).drop(*sort_cols)

    def overwrite(
        self, df: DataFrame, metadata: Mapping[str, Any] | None = None
    ) -> None:
        """Replace the table's contents with `df`."""
        self._commit(self._save(df), self.folders(), df.schema, metadata or {})

    def replace_partitions(self, df: DataFrame, partitions: Iterable) -> None:
        """Drop the given partitions and append `df` in one commit. Other partitions keep their files."""
        self._commit(self._save(df), self.folders(partitions), df.schema, self.notes())

    def adopt(
        self,
        staged: FileSystemClient,
        schema: StructType,
        partitions: Iterable,
        metadata: Mapping[str, Any],
    ) -> None:
        """Like `replace_partitions`, but move in a directory that this run staged in the table's layout, if any."""
        write_dir = self._new_write()
        if staged.exists():
            staged.rename("", self._full_path(write_dir))
        self._commit(
            self._folders_of(write_dir), self.folders(partitions), schema, metadata
        )

    def _load(self, relative_paths: Sequence[str], *extra_cols: Column) -> DataFrame:
        """Read the given directories or files of the table, excluding logically deleted files."""
        if not self.exists():
            raise MissingTableError(f"No finished table at {self.path}.")
        if not relative_paths:
            return literal_table(self.spark, [], self._state()["schema"])
        schema = StructType.fromDDL(self._state()["schema"])
        reader = self.spark.read.schema(schema).options(
            basePath=self.path, **READ_OPTIONS[self.file_format]
        )
        df = reader.load(list(map(self._full_path, relative_paths)), self.file_format)
        if tombstones := self._retired_files():
            df = df.filter(~relative_file_path().isin(tombstones))
        return df.select(*schema.names, *extra_cols) if extra_cols else df.to(schema)

    def _save(self, df: DataFrame) -> list[str]:
        write_dir = self._new_write()
        writer = df.write.options(**WRITE_OPTIONS[self.file_format])
        writer.save(
            self._full_path(write_dir), self.file_format, partitionBy=self.partition_by
        )
        return self._folders_of(write_dir)

    def _commit(
        self,
        added: Sequence[str],
        removed: Collection[str],
        schema: StructType,
        metadata: Mapping,
    ) -> None:
        """Commit a new version that adds directories and logically deletes directories or individual files."""
        folders = set(self.folders()) - set(removed)
        tombstones = [
            file
            for file in {*self._retired_files(), *removed}
            if _parent_folder(file) in folders
        ]
        tombstone_counts = Counter(map(_parent_folder, tombstones))
        for folder in folders & set(map(_parent_folder, removed)):
            if tombstone_counts[folder] == self._files.count(f"{folder}/part-*"):
                folders.remove(folder)
        manifest = {
            "version": self.version() + 1,
            "schema": schema.toNullable().toDDL(),
            "folders": sorted({*folders, *added}),
            "retired_files": sorted(
                file for file in tombstones if _parent_folder(file) in folders
            ),
            "notes": dict(metadata),
        }
        self._files.publish_text(
            _version_file(manifest["version"]), json.dumps(manifest, indent=1)
        )

    def _new_write(self) -> str:
        return f"write={self.version() + 1:08d}-{uuid.uuid4().hex[:8]}"

    def _folders_of(self, write_dir: str) -> list[str]:
        if not self.partition_by:
            return [write_dir]
        return [
            f"{write_dir}/{name}"
            for name in self._files.names(f"{write_dir}/{self.partition_by}=*")
        ]

    def _full_path(self, relative_path: str) -> str:
        return f"{self.path}/{relative_path}"

    def _retired_files(self) -> list[str]:
        return self._state().get("retired_files", [])

    def _state(self) -> dict[str, Any]:
        """Return the latest manifest. Later calls only check for the next version instead of listing them all."""
        if self._last_seen is None:
            latest = self._files.last_name("_versions/*.json")
            empty_manifest = {"version": 0, "folders": [], "notes": {}}
            self._last_seen = (
                json.loads(self._files.read_text(f"_versions/{latest}"))
                if latest
                else empty_manifest
            )
        while self._files.exists(
            next_file := _version_file(self._last_seen["version"] + 1)
        ):
            self._last_seen = json.loads(self._files.read_text(next_file))
        return self._last_seen


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read `path`, which may be a `Table` or plain Parquet."""
    fs = FileSystemClient(spark, path)
    if not fs.exists():
        raise MissingTableError(f"No table at {path}.")
    return (
        Table(spark, path).read()
        if fs.last_name("write=*")
        else spark.read.parquet(path)
    )


def relative_file_path() -> Column:
    """Return each row's source file path, relative to the table path."""
    return F.regexp_extract("_metadata.file_path", ".*/(write=.*)", 1)


def partition_name(value: object) -> str:
    """Format an integer, date or null as Spark does in partition directory names."""
    return _NULL_PARTITION if value is None else str(value)


def _filter_partition_folders(
    folders: list[str], partitions: Iterable | None
) -> list[str]:
    requested = None if partitions is None else set(map(partition_name, partitions))
    return [
        folder
        for folder in folders
        if requested is None or _partition_value(folder) in requested
    ]


def _parent_folder(file: str) -> str:
    return file.rpartition("/")[0]


def _partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def _version_file(version: int) -> str:
    return f"_versions/{version:08d}.json"
