"""Prepare feature rows for training: time-based split, median imputation, scaling and class weights."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundwatch.features.appearances import filter_by_years
from moundwatch.features.catalog import (
    FEATURES,
    describe_features,
    require_features,
    widen_features,
)
from moundwatch.functions.dates import in_years
from moundwatch.operators.column_stats import (
    column_medians,
    column_moments,
    median_by_column,
)
from moundwatch.operators.lookups import literal_table
from moundwatch.operators.ordering import (
    with_row_numbers,
    running_totals,
    total_column_name,
)
from moundwatch.schema import APPEARANCE_KEY, LABEL_COLUMN, POSITION_COLUMN, ROW_KEY
from moundwatch.session import run_concurrently, materialize, max_group_rows
from moundwatch.settings import SPLIT_DEFAULTS, SplitSettings

_MIN_TASK_ROWS = 1_000
_MAX_TASK_ROWS = 500_000
_LARGE_FIT_ROWS = 250_000
_TASKS_PER_WAVE = 12
_PITCHES_PER_BLOCK = 128


@dataclass(frozen=True)
class DesignMatrix:
    """Rows with their `subset` (fit, validation or test), 38 imputed features and label, plus the fill values."""

    rows: DataFrame
    fill_values: Mapping[str, float]

    def subset(self, *names: str) -> DataFrame:
        """Return the rows of the named subsets."""
        return self.rows.filter(F.col("subset").isin(*names))


class FitRows:
    """The fit subset of a design matrix, with its class weights."""

    def __init__(self, matrix: DesignMatrix) -> None:
        self.rows = rows = matrix.subset("fit").drop("subset")
        self.spark = rows.sparkSession
        self.fill_values = matrix.fill_values
        class_stats = sorted(class_weights(rows).collect())
        self.n_rows = sum(row.n_rows for row in class_stats)
        self.has_both_classes = all(row.n_rows for row in class_stats)
        self.balanced_weights = [row.balanced_weight for row in class_stats]
        self.boosted_weights = [row.boosted_weight for row in class_stats]
        self._layout_lock = Lock()

    @property
    def is_large(self) -> bool:
        """Whether the dataset is large enough that tree learners must limit task count and memory use."""
        return self.n_rows > _LARGE_FIT_ROWS

    @property
    def in_fixed_layout(self) -> DataFrame:
        """Deterministically partitioned rows for seeded learners, materialized once in shared storage. Thread-safe.

        MLlib samples per partition. This partitioning depends only on the data, never on the cluster, so the same seed
        produces the same model everywhere.
        """
        with self._layout_lock:
            return self._layout

    @cached_property
    def _layout(self) -> DataFrame:
        if self.is_large:
            # Training runs thousands of short jobs with per-task overhead, so add partitions only when they are full.
            n_partitions = _TASKS_PER_WAVE * math.ceil(
                self.n_rows / (_TASKS_PER_WAVE * _MAX_TASK_ROWS)
            )
            # Consecutive pitches have overlapping windows and similar tree paths, so co-locating them is faster.
            keys = [
                *APPEARANCE_KEY,
                F.floor(F.col(POSITION_COLUMN) / _PITCHES_PER_BLOCK),
            ]
        else:
            n_partitions = math.ceil(max(2, math.sqrt(self.n_rows / _MIN_TASK_ROWS)))
            keys = ROW_KEY
        return materialize(
            self.rows.repartition(n_partitions, *keys).sortWithinPartitions(*ROW_KEY)
        )

    @cached_property
    def scaling(self) -> dict[str, tuple[float, float]]:
        """The mean and standard deviation used to standardize each feature."""
        return compute_feature_scaling(self.rows)


def filter_train_rows(
    features: DataFrame, split: SplitSettings = SPLIT_DEFAULTS
) -> DataFrame:
    """Return the rows in the training years."""
    return filter_by_years(features, split.train_years)


def split_stats(
    features: DataFrame, split: SplitSettings = SPLIT_DEFAULTS
) -> DataFrame:
    """Return the size and class balance of the training, test and unused years."""
    subset = F.when(in_years("game_date", split.train_years), "train")
    subset = subset.when(in_years("game_date", split.test_years), "test").otherwise(
        "unused"
    )
    counts = features.groupBy(subset.alias("subset")).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(*APPEARANCE_KEY).alias("n_appearances"),
        F.count_if(F.col(LABEL_COLUMN) == 1).alias("n_positive"),
    )
    subsets = literal_table(
        features.sparkSession, [["train"], ["test"], ["unused"]], "subset string"
    )
    all_counts = subsets.join(counts, "subset", "left").fillna(0)
    return all_counts.withColumn("positive_rate", F.try_divide("n_positive", "n_rows"))


def ordered_holdout(
    features: DataFrame, split: SplitSettings = SPLIT_DEFAULTS
) -> DataFrame:
    """Return training row keys with their `row_position` in key order; the last rows are validation, the rest fit."""
    numbered = with_row_numbers(
        filter_train_rows(features, split).select(*ROW_KEY), [], ROW_KEY, "row_position"
    )
    is_fit = 100 * F.col("row_position") <= (100 - split.validation_percent) * F.col(
        total_column_name("row_position")
    )
    return numbered.select(
        *ROW_KEY,
        "row_position",
        F.when(is_fit, "fit").otherwise("validation").alias("subset"),
    )


def assign_subsets(
    features: DataFrame, split: SplitSettings = SPLIT_DEFAULTS
) -> DataFrame:
    """Return the training and test rows with a `subset` column.

    Only appearances are sorted, to find the validation cutoff. The wide rows are compared with it without a shuffle.
    """
    is_validation = (
        _is_at_or_after_validation_start(features, split)
        if split.validation_percent
        else F.lit(False)
    )
    subset = (
        F.when(in_years("game_date", split.test_years), "test")
        .when(is_validation, "validation")
        .otherwise("fit")
    )
    return filter_by_years(features, split.train_years + split.test_years).withColumn(
        "subset", subset
    )


def compute_train_fill_values(
    features: DataFrame, split: SplitSettings = SPLIT_DEFAULTS
) -> dict[str, float]:
    """Return each feature's exact median over the training years, or 0 if it has no values there."""
    return dict.fromkeys(FEATURES, 0.0) | median_by_column(
        filter_train_rows(features, split), FEATURES
    )


def design_matrix(
    features: DataFrame, split: SplitSettings = SPLIT_DEFAULTS
) -> DesignMatrix:
    """Split the feature rows and impute missing values with training medians; test data leaks into neither step."""
    require_features(features)
    rows, fill_values = run_concurrently(
        features.sparkSession,
        [
            lambda: assign_subsets(features, split),
            lambda: compute_train_fill_values(features, split),
        ],
    )
    return DesignMatrix(
        widen_features(rows, fill_values).selectExpr(
            *ROW_KEY, "subset", *FEATURES, LABEL_COLUMN
        ),
        fill_values,
    )


def compute_feature_scaling(df: DataFrame) -> dict[str, tuple[float, float]]:
    """Return each feature's mean and population standard deviation (1 if constant). Empty input gives an empty dict."""
    stddev = F.when(F.col("min_value") == F.col("max_value"), 1.0).otherwise(
        F.col("population_std")
    )
    moments = (
        column_moments(df, FEATURES).select("feature", "mean_value", stddev).collect()
    )
    return {name: (mean, std) for name, mean, std in moments}


def standardize(df: DataFrame, scaling: Mapping[str, tuple[float, float]]) -> DataFrame:
    """Center and scale each feature. Features missing from `scaling` become null."""
    scaled = dict.fromkeys(FEATURES, "CAST(NULL AS double)")
    scaled |= {
        name: f"({name} - {mean}D) * {1 / std}D"
        for name, (mean, std) in scaling.items()
    }
    return df.selectExpr(
        *(
            f"{scaled[name]} AS {name}" if name in scaled else name
            for name in df.columns
        )
    )


def class_weights(df: DataFrame) -> DataFrame:
    """Return one row per label with its count and two alternative weights, each of which balances the classes."""
    counts = [F.count_if(F.col(LABEL_COLUMN) == label) for label in (0, 1)]
    boosted_weights = [F.lit(1.0), F.try_divide(*counts)]
    class_stats = [
        F.struct(
            F.lit(label).alias(LABEL_COLUMN),
            counts[label].alias("n_rows"),
            F.try_divide(F.count("*"), 2 * counts[label]).alias("balanced_weight"),
            boosted_weights[label].alias("boosted_weight"),
        )
        for label in (0, 1)
    ]
    return df.agg(F.array(*class_stats).alias("classes")).select(F.inline("classes"))


def feature_summary(features: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the counts, mean, standard deviation, range and exact median of each feature, per label."""
    medians = column_medians(features, FEATURES, [LABEL_COLUMN])
    moments = column_moments(features, FEATURES, [LABEL_COLUMN])
    return describe_features(
        medians.join(moments, ["feature", LABEL_COLUMN]), catalog
    ).select(
        "feature",
        LABEL_COLUMN,
        "category",
        "display_name",
        "n_values",
        "n_missing",
        "mean_value",
        "std_value",
        "min_value",
        "median_value",
        "max_value",
    )


def _is_at_or_after_validation_start(
    features: DataFrame, split: SplitSettings
) -> Column:
    key = F.struct(*ROW_KEY)
    dtypes = dict(features.dtypes)
    bucket = F.floor(
        F.col(POSITION_COLUMN) / max_group_rows(features.sparkSession)
    ).alias("stretch")
    positions = F.sort_array(F.collect_list(POSITION_COLUMN)).alias("places")
    size = F.size("places")
    buckets = (
        filter_train_rows(features, split)
        .groupBy(*APPEARANCE_KEY, bucket)
        .agg(positions)
    )
    cumulative_counts = running_totals(
        buckets, [], [*APPEARANCE_KEY, "stretch"], {"through": size}
    )
    n_fit = F.expr(
        f"({100 - split.validation_percent} * {total_column_name('through')}) div 100"
    )
    offset = n_fit - (F.col("through") - size)
    cutoff_bucket = cumulative_counts.filter((offset >= 0) & (offset < size))
    cutoff = cutoff_bucket.select(
        *APPEARANCE_KEY, F.get("places", offset.cast("int")).alias(POSITION_COLUMN)
    ).first()
    if cutoff is None:
        return F.lit(False)
    return key >= F.struct(
        *(F.lit(cutoff[name]).cast(dtypes[name]).alias(name) for name in ROW_KEY)
    )
