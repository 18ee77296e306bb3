"""Queries that prepare stored feature rows for training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moundwatch.features.catalog import FEATURES, feature_names, widen_features
from moundwatch.models import matrix
from moundwatch.operators.column_stats import column_medians, column_quantiles
from moundwatch.operators.imputation import fill_with_group_medians
from moundwatch.schema import APPEARANCE_KEY, LABEL_COLUMN, ROW_KEY
from moundwatch.sources.datasets import read_dataset

# Targets half the allowed rank error of an approximate median, leaving headroom for merging many sketches.
_MEDIAN_ACCURACY = 2000


def split_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, appearance count and positive rate of the train, test and unused splits."""
    return matrix.split_stats(_read_feature_rows(spark, data_dir))


def ordered_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the training rows in key order and assign the last 15% to the validation set for threshold tuning."""
    return matrix.ordered_holdout(_read_feature_rows(spark, data_dir))


def train_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's exact median over the training years, used to impute missing values."""
    medians = column_medians(
        matrix.filter_train_rows(_read_feature_rows(spark, data_dir)), FEATURES
    )
    return _with_all_features(medians)


def approx_train_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the training medians in a single scan, with at most 0.1% rank error."""
    quantiles = column_quantiles(
        matrix.filter_train_rows(_read_feature_rows(spark, data_dir)),
        FEATURES,
        [0.5],
        _MEDIAN_ACCURACY,
    )
    return _with_all_features(quantiles).select(
        "feature", "n_values", F.col("quantiles")[0].alias("approx_median")
    )


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model input rows, assigned to the fit, validation or test subset, with missing features imputed."""
    return matrix.design_matrix(_read_feature_rows(spark, data_dir)).rows


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the design matrix for the linear model to zero mean and unit variance over the fit subset."""
    design = matrix.design_matrix(_read_feature_rows(spark, data_dir))
    return matrix.standardize(
        design.rows, matrix.compute_feature_scaling(design.subset("fit"))
    ).drop(LABEL_COLUMN)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class weights on the fit subset so that both classes have equal total weight."""
    return matrix.class_weights(
        matrix.assign_subsets(_read_feature_rows(spark, data_dir)).filter(
            "subset = 'fit'"
        )
    )


def impute_appearance_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing features with per-appearance medians, and count the imputed values in each row."""
    null_count = F.expr(
        f"{len(FEATURES)} - size(array_compact(array({', '.join(FEATURES)})))"
    )
    features_df = (
        widen_features(_read_feature_rows(spark, data_dir))
        .selectExpr(*ROW_KEY, *FEATURES)
        .withColumn("n_gaps", null_count)
    )
    imputed_df = fill_with_group_medians(features_df, APPEARANCE_KEY, FEATURES)
    return imputed_df.withColumn("n_filled", F.col("n_gaps") - null_count).drop(
        "n_gaps"
    )


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each feature, grouped by fatigue label."""
    return matrix.feature_summary(
        _read_feature_rows(spark, data_dir),
        read_dataset(spark, data_dir, "feature_catalog"),
    )


def _with_all_features(stats_df: DataFrame) -> DataFrame:
    """Left join the statistics onto the feature list so that all 38 features appear, even for empty input."""
    joined_df = feature_names(stats_df.sparkSession).join(stats_df, "feature", "left")
    return joined_df.fillna(0, ["n_values", "n_missing"])


def _read_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "feature_rows")
