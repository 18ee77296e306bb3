"""Datasets published at a fixed path, where any Parquet or CSV reader sees each current row exactly once.

A new version is staged next to the path and then renamed into place. The previous version is kept in the hidden
sibling directory `_<name>.versions`, so nothing is deleted. Data not published by this module is never modified.
If a job fails between the two renames, the next access through `PublishedDataset` completes the swap.
"""

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from moundwatch.sources.files import FileSystemClient
from moundwatch.sources.table import (
    READ_OPTIONS,
    WRITE_OPTIONS,
    FileFormat,
    MissingTableError,
)

log = logging.getLogger(__name__)

_SCHEMA_FILE = "_published_schema"
_BACKUP_SUFFIX = "-previous"


@dataclass(frozen=True)
class PublishedDataset:
    """A plain directory of Parquet files, or of CSV files with headers. Concurrent writers are not supported."""

    spark: SparkSession
    path: str
    file_format: FileFormat = "parquet"

    def exists(self) -> bool:
        """Return whether a published version exists, first completing any interrupted swap."""
        if not self._files().exists():
            self._complete_swap()
        return self._files().exists(_SCHEMA_FILE)

    def read(self) -> DataFrame:
        """Read the dataset with the schema it was written with."""
        if not self.exists():
            raise MissingTableError(f"Nothing has been published at {self.path}.")
        schema = self._files().read_text(_SCHEMA_FILE)
        return self.spark.read.load(
            str(self.path), self.file_format, schema, **READ_OPTIONS[self.file_format]
        )

    def publish(
        self, build_df: Callable[[], DataFrame], force: bool = False
    ) -> DataFrame:
        """Publish the result of `build_df` and read it back. An existing version is reused unless `force` is set."""
        if self.exists() and not force:
            log.info("Reusing %s", self.path)
            return self.read()
        parent, name = self._files().parent_and_name()
        if not self.exists() and not self._files().is_vacant():
            raise FileExistsError(
                f"{self.path} exists but was not published by this library; choose a new path."
            )

        df = build_df()
        staging_dir = f"_{name}.versions/{uuid.uuid4().hex}"
        df.write.save(
            f"{parent.root}/{staging_dir}",
            self.file_format,
            **WRITE_OPTIONS[self.file_format],
        )
        parent.publish_text(
            f"{staging_dir}/{_SCHEMA_FILE}", df.schema.toNullable().toDDL()
        )
        if parent.exists(name):
            parent.rename(name, f"{parent.root}/{staging_dir}{_BACKUP_SUFFIX}")
        parent.rename(staging_dir, f"{parent.root}/{name}")
        return self.read()

    def _complete_swap(self) -> None:
        """Recover an interrupted swap. A staged version with a matching backup is fully written and safe to publish."""
        parent, name = self._files().parent_and_name()
        versions = set(parent.names(f"_{name}.versions/*"))
        if staged_version := next(
            (version for version in versions if version + _BACKUP_SUFFIX in versions),
            None,
        ):
            parent.rename(f"_{name}.versions/{staged_version}", f"{parent.root}/{name}")

    def _files(self) -> FileSystemClient:
        return FileSystemClient(self.spark, str(self.path))
