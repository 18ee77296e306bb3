"""Test data builders and helpers. All names, IDs and measurements are synthetic."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from moundwatch.operators.lookups import literal_table
from moundwatch.schema import PITCH_COLUMNS, to_ddl


def make_df(
    spark: SparkSession,
    records: Iterable[Mapping],
    columns: Mapping[str, str] = PITCH_COLUMNS,
) -> DataFrame:
    """Build a DataFrame with the given columns, filling missing fields with null."""
    return literal_table(
        spark,
        [[record.get(name) for name in columns] for record in records],
        to_ddl(columns),
    )


def make_appearance(length: int, **overrides) -> list[dict]:
    """Build an appearance of 95 mph fastballs. Column overrides are constants or functions of the pitch number."""
    columns = {
        "game_pk": 1,
        "game_date": date(2024, 6, 1),
        "pitcher": 1,
        "at_bat_number": lambda n: (n - 1) // 4 + 1,
        "pitch_number": lambda n: (n - 1) % 4 + 1,
        "pitch_type": "FF",
        "release_speed": 95.0,
        **overrides,
    }
    return [
        {
            name: value(n) if callable(value) else value
            for name, value in columns.items()
        }
        for n in range(1, length + 1)
    ]


def get_file_mtimes(folder: str | Path) -> dict[Path, int]:
    """Return the modification time of every file under a directory, for checking that nothing was rewritten."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def count_rows_on_disk(path: str | Path) -> int:
    """Count the rows in a Parquet file or directory tree, including files that no table references any more."""
    files = [path] if Path(path).is_file() else Path(path).rglob("*.parquet")
    return sum(pq.read_metadata(file).num_rows for file in files)


def physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override Spark session settings for the duration of a `with` block."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
