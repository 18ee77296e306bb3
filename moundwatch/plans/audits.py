"""Coverage and data quality checks for the extracts and the stored pitches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundwatch.features.appearances import has_appearance_key, number_pitches
from moundwatch.functions.numbers import replace_nans_with_nulls
from moundwatch.functions.pitch_values import fastball_speed
from moundwatch.operators.lookups import broadcast_if_small
from moundwatch.schema import (
    APPEARANCE_KEY,
    PITCH_COLUMNS,
    PITCH_KEY,
    POSITION_COLUMN,
    YEAR_COLUMN,
    pitch_columns_of_type,
)
from moundwatch.settings import FEATURE_DEFAULTS, FeatureSettings
from moundwatch.sources.calendar import explode_date_ranges, split_seasons_into_chunks
from moundwatch.sources.extracts import ExtractSource
from moundwatch.sources.parsing import LINEAGE_COLUMNS, extra_columns, missing_columns

# 2^15 HyperLogLog registers give distinct counts a standard error of about 0.6%.
_SKETCH_REGISTER_BITS = 15
_QUANTILE_ACCURACY = 1000


def chunk_coverage(pitches: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count the distinct pitches and games stored for each chunk of each season, reporting 0 for empty chunks."""
    chunks = split_seasons_into_chunks(calendar)
    chunk_keys = ["season", "chunk_no"]
    chunk_dates = broadcast_if_small(
        explode_date_ranges(chunks, "chunk_start", "chunk_end").select(
            *chunk_keys, "game_date"
        )
    )
    counts = (
        pitches.select(*PITCH_KEY, "game_date")
        .join(chunk_dates, "game_date")
        .groupBy(*chunk_keys)
        .agg(
            F.count_distinct(F.struct(*PITCH_KEY)).alias("n_pitches"),
            F.count_distinct("game_pk").alias("n_games"),
        )
    )
    return chunks.join(counts, chunk_keys, "left").fillna(0, ["n_pitches", "n_games"])


def backfill_plan(extracts: ExtractSource, calendar: DataFrame) -> DataFrame:
    """Return each chunk's fetch statistics and `status`. Chunks marked `missing` or `empty` need to be backfilled."""
    # File names in a folder source encode only the chunk's start date, so `chunk_end` may be absent.
    chunk_keys = [
        name
        for name in ("season", "chunk_start", "chunk_end")
        if name in extracts.files.columns
    ]
    fetch_stats = (
        _files_with_line_counts(extracts)
        .groupBy(*chunk_keys)
        .agg(
            F.count("*").alias("n_files"),
            F.sum("n_lines").alias("n_lines"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )
    status = (
        F.when(F.col("n_files") == 0, "missing")
        .when(F.col("n_lines") == 0, "empty")
        .otherwise("landed")
    )
    plan = (
        split_seasons_into_chunks(calendar)
        .drop("chunk_no")
        .join(fetch_stats, chunk_keys, "left")
    )
    return plan.fillna(0, ["n_files", "n_lines"]).withColumn("status", status)


def column_audit(extracts: ExtractSource) -> DataFrame:
    """Report each file's missing and extra columns relative to the pitch schema, along with its line count."""
    return _files_with_line_counts(extracts).select(
        "file_id",
        "season",
        (len(PITCH_COLUMNS) - F.size(missing_columns())).alias("n_kept"),
        missing_columns().alias("missing_columns"),
        extra_columns().alias("extra_columns"),
        "n_lines",
    )


def find_duplicate_pitches(accepted_lines: DataFrame) -> DataFrame:
    """Return the pitch keys that occur more than once. `n_versions` > 1 means the duplicates have different values."""
    # Shuffle only a hash of the values. Adding 0 normalizes -0.0 to 0.0, so that both serialize identically.
    value_exprs = (
        f"{name} + 0 AS {name}" if dtype == "double" else name
        for name, dtype in PITCH_COLUMNS.items()
    )
    row_hash = F.unhex(
        F.sha2(F.to_json(F.expr(f"struct({', '.join(value_exprs)})")), 256)
    )
    return (
        accepted_lines.select(*PITCH_KEY, *LINEAGE_COLUMNS, row_hash.alias("version"))
        .groupBy(*PITCH_KEY)
        .agg(
            F.count("*").alias("n_copies"),
            F.count_distinct("file_id").alias("n_files"),
            F.count_distinct("version").alias("n_versions"),
            F.min_by("line_id", F.struct(*LINEAGE_COLUMNS)).alias("kept_line_id"),
        )
        .filter("n_copies > 1")
    )


def profile_missing_values(pitches: DataFrame) -> DataFrame:
    """Profile each measurement column by year: null count, number of all-null games, and min and max values."""
    measurement_cols = pitch_columns_of_type("double")
    measurements = replace_nans_with_nulls(
        pitches.select(
            *PITCH_KEY, F.year("game_date").alias(YEAR_COLUMN), *measurement_cols
        )
    )

    # Duplicates do not affect min, max or the count of all-null games, so these need no deduplication.
    min_max_sql = ", ".join(
        f"named_struct('column_name', '{c}', 'low', min({c}), 'high', max({c}))"
        for c in measurement_cols
    )
    value_ranges = (
        measurements.groupBy(YEAR_COLUMN, "game_pk")
        .agg(F.expr(f"array({min_max_sql})").alias("columns"))
        .select(YEAR_COLUMN, F.inline("columns"))
        .groupBy(YEAR_COLUMN, "column_name")
        .agg(
            F.count_if(F.isnull("low")).alias("n_blank_games"),
            F.min("low").alias("min_value"),
            F.max("high").alias("max_value"),
        )
    )

    # Null counts need deduplicated pitches. A bitmask limits that shuffle to one bit per measurement.
    null_bitmask = F.expr(
        " + ".join(
            f"if({name} IS NULL, {1 << bit}, 0)"
            for bit, name in enumerate(measurement_cols)
        )
    )
    null_counts = (
        measurements.select(*PITCH_KEY, YEAR_COLUMN, null_bitmask.alias("gaps"))
        .distinct()
        .groupBy(YEAR_COLUMN, "gaps")
        .count()
        .select("*", F.posexplode(F.lit(measurement_cols)).alias("bit", "column_name"))
        .groupBy(YEAR_COLUMN, "column_name")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(F.col("count") * F.getbit("gaps", "bit")).alias("n_missing"),
        )
    )
    return null_counts.join(value_ranges, [YEAR_COLUMN, "column_name"])


def estimated_year_sizes(pitches: DataFrame) -> DataFrame:
    """Count each year's rows exactly and estimate its distinct games, pitchers, appearances and pitches in one scan."""

    def estimate_distinct_count(condition: Column, *key_cols: str) -> Column:
        return F.hll_sketch_estimate(
            F.hll_sketch_agg(
                F.when(condition, F.xxhash64(*key_cols)), _SKETCH_REGISTER_BITS
            )
        )

    return pitches.groupBy(F.year("game_date").alias(YEAR_COLUMN)).agg(
        F.count("*").alias("raw_rows"),
        estimate_distinct_count(F.isnotnull("game_pk"), "game_pk").alias("n_games"),
        estimate_distinct_count(F.isnotnull("pitcher"), "pitcher").alias("n_pitchers"),
        estimate_distinct_count(has_appearance_key(), *APPEARANCE_KEY).alias(
            "n_appearances"
        ),
        estimate_distinct_count(has_appearance_key(), *PITCH_KEY).alias("n_pitches"),
    )


def estimated_speed_quantiles(
    pitches: DataFrame, settings: FeatureSettings = FEATURE_DEFAULTS
) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of fastball speed per pitcher and phase (early, middle, late)."""
    position = F.col(POSITION_COLUMN)
    phase = F.when(position <= settings.baseline_pitches, "early").when(
        position < settings.late_game_pitch, "middle"
    )
    percentiles = (10, 50, 90)
    return (
        number_pitches(pitches, settings)
        .rows()
        .select(
            "pitcher",
            phase.otherwise("late").alias("phase"),
            fastball_speed(settings).alias("speed"),
        )
        .filter(F.isnotnull("speed"))
        .groupBy("pitcher", "phase")
        .agg(
            F.count("*").alias("n_pitches"),
            F.percentile_approx(
                "speed",
                [percentile / 100 for percentile in percentiles],
                _QUANTILE_ACCURACY,
            ).alias("speeds"),
        )
        .withColumns(
            {
                f"speed_p{percentile}": F.col("speeds")[index]
                for index, percentile in enumerate(percentiles)
            }
        )
        .drop("speeds")
    )


def _files_with_line_counts(extracts: ExtractSource) -> DataFrame:
    line_counts = (
        extracts.lines_of().groupBy("file_id").agg(F.count("*").alias("n_lines"))
    )
    return extracts.files.join(line_counts, "file_id", "left").fillna(0, ["n_lines"])
