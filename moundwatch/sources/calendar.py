"""The season calendar table (`season`, `start_date`, `end_date`) and the date chunks used to fetch each season."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moundwatch.operators.lookups import broadcast_if_small, literal_table
from moundwatch.settings import CHUNK_DAYS

# The first and last day of each regular season.
REGULAR_SEASONS = (
    (2019, date(2019, 3, 20), date(2019, 9, 30)),
    (2020, date(2020, 7, 23), date(2020, 9, 27)),
    (2021, date(2021, 4, 1), date(2021, 10, 3)),
    (2022, date(2022, 4, 7), date(2022, 10, 5)),
    (2023, date(2023, 3, 30), date(2023, 10, 1)),
    (2024, date(2024, 3, 20), date(2024, 9, 29)),
    (2025, date(2025, 3, 27), date(2025, 9, 28)),
)


def default_calendar(spark: SparkSession) -> DataFrame:
    """Return the built-in season calendar, for use when no custom calendar is provided."""
    return literal_table(
        spark, REGULAR_SEASONS, "season int, start_date date, end_date date"
    )


def split_seasons_into_chunks(
    calendar: DataFrame, chunk_days: int = CHUNK_DAYS
) -> DataFrame:
    """Split each season into numbered, inclusive date ranges of `chunk_days`, truncating the last at the season end."""
    chunk_starts = F.sequence(
        "start_date", "end_date", F.make_dt_interval(F.lit(chunk_days))
    )
    chunks = calendar.filter("start_date <= end_date").select(
        "*", F.posexplode(chunk_starts).alias("index", "chunk_start")
    )
    return chunks.select(
        "season",
        (F.col("index") + 1).alias("chunk_no"),
        "chunk_start",
        F.least(F.date_add("chunk_start", chunk_days - 1), "end_date").alias(
            "chunk_end"
        ),
    )


def explode_date_ranges(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Explode each date range into one row per `game_date`, so a range join can be written as an equi-join."""
    return df.filter(F.col(start_col) <= F.col(end_col)).withColumn(
        "game_date", F.explode(F.sequence(start_col, end_col))
    )


def with_season(pitches: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the `season` whose date range contains `game_date`: the earliest if several match, null if none does."""
    season_lookup = (
        explode_date_ranges(calendar, "start_date", "end_date")
        .groupBy("game_date")
        .agg(F.min("season").alias("season"))
    )
    return pitches.join(broadcast_if_small(season_lookup), "game_date", "left").select(
        *pitches.columns, "season"
    )
