"""DataFrame utilities shared by the corpus operators."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moundwatch.operators.groups import keep_first_per_group
from moundwatch.operators.lookups import MAX_BROADCAST_BYTES
from moundwatch.session import new_scratch_path, max_broadcast_rows

ROW_COLUMN = "row"
_ROWS_PER_TASK = 250_000
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scopes = threading.local()
_active_writes_lock = threading.Lock()
# Maps each session with writes in progress to (write count, original value of the shuffle cleanup config).
_active_writes: dict[SparkSession, tuple[int, str]] = {}


def doc_id() -> Column:
    """Return the `doc_id` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the `text` column, replacing nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def digest(value: Column) -> Column:
    """Return the first 128 bits of a value's SHA-256 hash, for use as a compact join key."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def stored(df: DataFrame, label: str, n_input_rows: int | None = None) -> DataFrame:
    """Materialize `df` as Parquet in shared storage, where it survives executor loss, and read it back.

    The data is written to a `scratch_folder`. The write's shuffle files are never reused, so Spark is configured to
    clean them up immediately. Shuffle partitions are sized for the full corpus; a step with far fewer rows can pass
    `n_input_rows` to coalesce them and avoid many tiny partitions.
    """
    spark = df.sparkSession
    if n_input_rows is not None:
        df = df.coalesce(
            max(spark.sparkContext.defaultParallelism, n_input_rows // _ROWS_PER_TASK)
        )
    path = scratch_folder(spark, label)
    with _shuffle_cleanup_enabled(spark):
        df.write.parquet(path, mode="append", compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory in shared storage and return its path.

    The directory is deleted when this thread's `scratch_scope` exits, or otherwise when the application does.
    """
    path = new_scratch_path(spark, label)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    getattr(_scopes, "made", []).append((file_system, hadoop_path))
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories that this thread created inside the `with` block."""
    outer_dirs, _scopes.made = getattr(_scopes, "made", []), []
    try:
        yield
    finally:
        created_dirs, _scopes.made = _scopes.made, outer_dirs
        for file_system, hadoop_path in created_dirs:
            file_system.delete(hadoop_path, True)


def with_join_hint(df: DataFrame) -> DataFrame:
    """Hint a `stored` DataFrame for a broadcast join if it fits the row and byte limits, else for a sort-merge join.

    Without a hint, Spark uses the compressed file size, which can be small even for millions of rows.
    """
    max_rows = max_broadcast_rows(df.sparkSession)
    row_bytes = F.octet_length(F.struct("*").cast("string"))
    is_small = (
        df.count() <= max_rows
        and df.agg(F.zeroifnull(F.sum(row_bytes))).first()[0] <= MAX_BROADCAST_BYTES
    )
    return df.hint("broadcast" if is_small else "merge")


def wrap_rows(df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Nest each row in the `ROW_COLUMN` struct and add `extra_cols`, avoiding name collisions with input columns."""
    return df.select(F.struct("*").alias(ROW_COLUMN), *extra_cols)


def unwrap_rows(df: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the `ROW_COLUMN` struct and append `result_cols`, which replace any fields of the same name."""
    field_names = [
        name
        for name in df.schema[ROW_COLUMN].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(F.col(ROW_COLUMN)[name].alias(name) for name in field_names), *result_cols
    )


def deduplicate_by_key(docs: DataFrame, key: Column) -> DataFrame:
    """Return one document per `key`, nested as in `wrap_rows`.

    The key must uniquely determine the text, because only the other columns are used to break ties.
    """
    tiebreak_cols = [
        F.col(ROW_COLUMN)[name].alias(name)
        for name in docs.columns
        if name.lower() != "text"
    ]
    return keep_first_per_group(
        wrap_rows(docs, key.alias("key")),
        ["key"],
        [F.to_json(F.struct(*tiebreak_cols))],
    )


def filter_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` occurs more than once.

    `df` is computed twice, which is cheaper than materializing it. The count uses partial aggregation, and its result
    is materialized so that adaptive query execution can split a skewed key in the join.
    """
    duplicate_keys = df.groupBy(key).count().filter("count > 1").select(key)
    return df.join(stored(duplicate_keys, f"shared-{key}s"), key, "semi")


def cumulative_sums(values: Column) -> Column:
    """Return the prefix sums of an integer array.

    Uses recursive doubling, because appending to an array one element at a time would take quadratic time.
    """
    steps = F.sequence(
        F.lit(0), F.floor(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int")
    )

    def add_shifted(sums: Column, step: Column) -> Column:
        offset = F.pow(F.lit(2), step).cast("int")
        return F.transform(
            sums,
            lambda value, index: value
            + F.coalesce(F.get(sums, index - offset), F.lit(0)),
        )

    return F.aggregate(steps, values.cast("array<long>"), add_shifted)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once.

    Spark would otherwise re-evaluate `value` at every reference, even once per array element.
    """
    return F.get(F.transform(F.array(value), func), 0)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    with _active_writes_lock:
        n_writes, original_value = _active_writes.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_CONF),
        )
        _active_writes[spark] = n_writes + 1, original_value
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _active_writes_lock:
            n_writes, original_value = _active_writes.pop(spark)
            if n_writes > 1:
                _active_writes[spark] = n_writes - 1, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_value)
