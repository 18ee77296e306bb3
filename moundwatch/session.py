"""Helpers for Spark session setup, checkpoint and scratch storage, and concurrent job execution."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

GROUP_ROWS_SETTING = "spark.moundwatch.maxGroupRows"
BROADCAST_ROWS_SETTING = "spark.moundwatch.maxBroadcastRows"
_DEFAULT_GROUP_ROWS = 20_000
_DEFAULT_BROADCAST_ROWS = 200_000
_MAX_CONCURRENT_JOBS = 8

# Whole-stage codegen over wide rows generates one huge method, which the JVM JIT-compiles very late or never.
_WIDE_ROW_SETTINGS = {
    "spark.sql.codegen.maxFields": "30",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}
_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    **_WIDE_ROW_SETTINGS,
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. The jobs also run on any other session."""
    builder = SparkSession.builder.appName("moundwatch").config(
        map={**_SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def tuned_for_wide_rows(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the wide-row codegen settings of `get_session`, so the JVM can JIT-compile generated code.

    This only affects performance. Settings already set on the session are preserved; the rest are unset on exit.
    """
    unset_keys = [
        key for key in _WIDE_ROW_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _WIDE_ROW_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key for a single task; larger groups are split."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, str(_DEFAULT_GROUP_ROWS)))


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return the broadcast join threshold in rows; larger join sides are shuffled."""
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, str(_DEFAULT_BROADCAST_ROWS)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by `spark.checkpoint.dir`.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="moundwatch-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage, so it is computed once and survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def run_concurrently[T](
    spark: SparkSession,
    jobs: Iterable[Callable[[], T]],
    max_workers: int = _MAX_CONCURRENT_JOBS,
) -> list[T]:
    """Run independent Spark actions concurrently in a thread pool, to use cores that would otherwise sit idle."""
    with_session_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [pool.submit(with_session_properties(job)) for job in jobs]
        return [future.result() for future in futures]
