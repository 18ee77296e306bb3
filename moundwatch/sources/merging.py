"""Copy-on-write merges whose cost scales with the size of the change rather than the table.

A merge rewrites only the files that contain a changed row. Rows are located by id alone, so there is no physical
layout that later runs must preserve. Every operation is idempotent, so an interrupted job or a replayed micro-batch
can safely be rerun.
"""

import math
from collections import defaultdict
from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moundwatch.operators.lookups import KeySet
from moundwatch.session import run_concurrently
from moundwatch.sources.files import FileSystemClient
from moundwatch.sources.table import Table, relative_file_path

# Metadata key for per-directory statistics: the min id, max id and row count of the write that created it.
_CONTENTS_NOTE = "contents"
_FOLDERS_PER_FOLD = 8
_SMALL_FOLDER_ROWS = 1_000_000
_STRETCH = "id_stretch"


class MergeTable(Table):
    """A table whose rows are looked up by a non-null integer id, such as the game id.

    It records the id range of each merge for data skipping, and sorts its files by id. When ids correlate with time,
    a lookup reads only a few directories; otherwise it is slower but still returns every match.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        id_column: str = "game_pk",
    ):
        super().__init__(spark, path, partition_by)
        self.id_column = id_column

    def overwrite_in_order(
        self, df: DataFrame, sort_cols: Sequence[str], tasks_per_folder: int = 64
    ) -> None:
        """Overwrite the table with rows already range-partitioned by id, writing one directory per id range."""
        bucket_col = F.floor(F.spark_partition_id() / tasks_per_folder)
        id_col = F.col(self.id_column)
        bucketed_df = df.withColumn(_STRETCH, bucket_col).sortWithinPartitions(
            _STRETCH, *sort_cols
        )
        stats = {}
        with self._files.scratch_folder() as temp_dir:
            bucketed_df.write.parquet(
                staging_path := f"{temp_dir}/rows", partitionBy=_STRETCH
            )
            by_bucket = (
                self.spark.read.schema(bucketed_df.schema)
                .parquet(staging_path)
                .groupBy(_STRETCH)
            )
            for bucket, *bucket_stats in by_bucket.agg(
                F.min(id_col), F.max(id_col), F.count("*")
            ).collect():
                stats[folder := self._new_write()] = bucket_stats
                FileSystemClient(self.spark, staging_path).rename(
                    f"{_STRETCH}={bucket}", self._full_path(folder)
                )
        self._commit(list(stats), self.folders(), df.schema, {_CONTENTS_NOTE: stats})

    def find(self, keys: KeySet) -> DataFrame:
        """Return the rows that match `keys`. The first key column must be the id."""
        return keys.select_from(self._near(keys.low, keys.high))

    def append_new(
        self, df: DataFrame, key: Sequence[str], within: KeySet | None = None
    ) -> None:
        """Append the distinct rows of `df` whose `key` is not in the table yet, using null-safe key comparison.

        Duplicates of a row must have the same id. Pass a key set that bounds the ids as `within` to avoid evaluating
        `df` twice.
        """
        new_df = df.distinct()
        id_col = F.col(self.id_column)
        if self.exists():
            low, high = (
                (within.low, within.high)
                if within
                else df.agg(F.min(id_col), F.max(id_col)).first()
            )
            if low is None:
                return
            existing_df = (
                self._near(low, high)
                .filter(id_col.between(low, high))
                .select(F.struct(*key).alias("_key"))
            )
            new_df = new_df.join(existing_df, F.struct(*key) == F.col("_key"), "anti")
        self._merge([self._clustered(new_df)])

    def replace_groups(self, group_keys: KeySet, df: DataFrame) -> None:
        """Replace the rows that match `group_keys` with `df`, applying updates, inserts and deletes in one commit.

        Unchanged rows from the affected files are written separately from the new ones, so a group that changes in
        every batch does not force them to be rewritten each time.
        """
        dfs, affected_files = [self._clustered(df)], []
        if self.exists() and group_keys.low is None:
            return
        if folders := self._folders_between(group_keys.low, group_keys.high):
            matched_df = group_keys.select_from(
                self._load(folders, relative_file_path().alias("_file"))
            )
            affected_files = [
                file for (file,) in matched_df.select("_file").distinct().collect()
            ]
        if affected_files:
            dfs.append(group_keys.remove_from(self._load(affected_files)))
        self._merge(dfs, affected_files)

    def _folders_between(self, low: int | None, high: int | None) -> list[str]:
        stats = self.notes().get(_CONTENTS_NOTE, {})
        unbounded = (-math.inf, math.inf)
        id_ranges = (
            {}
            if low is None
            else {folder: stats.get(folder, unbounded) for folder in self.folders()}
        )
        return [
            folder
            for folder, id_range in id_ranges.items()
            if id_range[0] <= high and low <= id_range[1]
        ]

    def _near(self, low: int | None, high: int | None) -> DataFrame:
        return self._load(self._folders_between(low, high))

    def _clustered(self, df: DataFrame) -> DataFrame:
        cluster_cols = [
            F.col(name) for name in (self.partition_by, self.id_column) if name
        ]
        return df.hint("rebalance", *cluster_cols).sortWithinPartitions(*cluster_cols)

    def _merge(
        self, dfs: Sequence[DataFrame], replaced_paths: Collection[str] = ()
    ) -> None:
        """Replace files or directories with `dfs` in one commit. The first DataFrame sets the table schema."""
        new_stats = {}
        for write_stats in run_concurrently(
            self.spark, [partial(self._save_measured, df) for df in dfs]
        ):
            new_stats |= write_stats
        metadata = self.notes()
        active = set(self.folders())
        old_stats = {
            folder: stats
            for folder, stats in metadata.get(_CONTENTS_NOTE, {}).items()
            if folder in active
        }
        self._commit(
            list(new_stats),
            replaced_paths,
            dfs[0].schema,
            metadata | {_CONTENTS_NOTE: old_stats | new_stats},
        )
        self._fold_small_folders()

    def _save_measured(self, df: DataFrame) -> dict[str, tuple[int, int, int]]:
        folders = self._save(df)
        if not folders:
            return {}
        ids_df = self.spark.read.schema(df.select(self.id_column).schema).parquet(
            *map(self._full_path, folders)
        )
        low, high, n_rows = ids_df.agg(
            F.min(self.id_column), F.max(self.id_column), F.count("*")
        ).first()
        return dict.fromkeys(folders if n_rows else [], (low, high, n_rows))

    def _fold_small_folders(self) -> None:
        """Run size-tiered compaction on small directories, limiting both their number and write amplification."""
        tiers = defaultdict(list)
        stats = self.notes()[_CONTENTS_NOTE]
        for folder in stats.keys() & self.folders():
            if (n_rows := stats[folder][2]) < _SMALL_FOLDER_ROWS:
                tiers[
                    folder.partition("/")[2], int(math.log(n_rows, _FOLDERS_PER_FOLD))
                ].append(folder)
        if to_compact := [
            folder
            for tier in tiers.values()
            if len(tier) >= _FOLDERS_PER_FOLD
            for folder in tier
        ]:
            self._merge([self._clustered(self._load(to_compact))], to_compact)
