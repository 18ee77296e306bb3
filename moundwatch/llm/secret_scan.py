"""Detect and redact credentials using only built-in Spark functions.

A high-recall regex extracts candidates. A random forest, trained on labelled findings and compiled into CASE
expressions, then filters out false positives such as checksums, ids, placeholders and long words. The scan is a single
projection and needs no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundwatch.llm import frames
from moundwatch.llm.secret_features import (
    CANDIDATE_PATTERN,
    PREFIX_PATTERN,
    candidate_features,
)
from moundwatch.models.mllib_export import extract_tree_nodes
from moundwatch.models.scorers import Node

MASK = "[SECRET]"
_FINDING_FIELDS = ("before", "value", "after", "path")
_FIT_PARTITIONS = 4


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Training uses at most `max_findings` distinct labelled findings, sampled by hash."""

    trees: int = 15
    depth: int = 8
    min_leaf: int = 3
    max_findings: int = 100_000
    seed: int = 0


def train_secret_forest(
    findings: DataFrame, settings: ForestSettings = ForestSettings()
) -> list[Node]:
    """Train the random forest on findings with `value`, `before` and `after` context, `path` and `is_secret` columns.

    Null strings are treated as empty and unlabelled findings are dropped. Raises `ValueError` unless both classes are
    present.
    """
    spark = findings.sparkSession
    string_cols = [
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in _FINDING_FIELDS
    ]
    labelled_df = (
        findings.select(*string_cols, F.col("is_secret").cast("double").alias("label"))
        .dropna()
        .distinct()
    )
    sample_key = F.xxhash64(F.lit(settings.seed), *labelled_df.columns).alias("draw")
    features = candidate_features(F.struct(*_FINDING_FIELDS))
    sample_df = labelled_df.orderBy(sample_key).limit(settings.max_findings)
    sample_df = frames.stored(
        sample_df.select(
            sample_key, "label", F.array(*features.values()).alias("features")
        ),
        "findings",
    )
    if sample_df.agg(F.min("label"), F.max("label")).first() != (0, 1):
        raise ValueError(
            "Training needs findings that are secrets and findings that are not."
        )

    classifier = RandomForestClassifier(
        numTrees=settings.trees,
        maxDepth=settings.depth,
        minInstancesPerNode=settings.min_leaf,
        featureSubsetStrategy="0.5",
        seed=settings.seed,
    )
    # MLlib samples per partition, so fix the partitioning and row order to make training reproducible for a given seed.
    train_df = sample_df.repartition(_FIT_PARTITIONS).sortWithinPartitions("draw")
    model = classifier.fit(train_df.withColumn("features", array_to_vector("features")))
    return extract_tree_nodes(spark, model, list(features))


def scan_secrets(
    docs: DataFrame,
    forest: Sequence[Node],
    path: str | None = None,
    threshold: float = 0.5,
    mask: str = MASK,
) -> DataFrame:
    """Scan each text and add `findings`, `n_secrets` and `redacted` (the text with its secrets masked).

    Each finding has zero-based `start` and `stop` offsets in code points, the forest's `score`, and `is_secret`, which
    is true when `score >= threshold`. Findings never include the matched value. `path` is the name of a column with the
    document's path or source.

    Null text yields no findings and stays null, and a null path is treated as empty. Texts are scanned and secrets are
    masked in full, regardless of length. Every row is scanned independently and returned, including duplicates and rows
    without an id. Input columns are preserved, except that those named like an output column are overwritten. Empty
    input yields an empty result.
    """
    return frames.unwrap_rows(
        _scan_documents(docs, forest, path, threshold, mask),
        "findings",
        "n_secrets",
        "redacted",
    )


def redact_secrets(
    docs: DataFrame,
    forest: Sequence[Node],
    path: str | None = None,
    threshold: float = 0.5,
    mask: str = MASK,
) -> DataFrame:
    """Mask the secrets that `scan_secrets` detects in `text`, preserving all rows and columns."""
    scanned_df = _scan_documents(docs, forest, path, threshold, mask)
    return frames.unwrap_rows(
        scanned_df.withColumn(
            frames.ROW_COLUMN,
            F.col(frames.ROW_COLUMN).withField("text", F.col("redacted")),
        )
    )


def forest_scores(forest: Sequence[Node], features_col: str) -> Column:
    """Return the mean tree prediction for each feature struct in the array column `features_col`."""
    nodes = {
        (tree_id, node_id): (feature, value)
        for tree_id, node_id, feature, value in forest
    }

    def compile_node(tree_id: int, node_id: int) -> str:
        feature, value = nodes[tree_id, node_id]
        if feature is None:
            return f"{value!r}D"
        return f"if(c.{feature} >= {value!r}D, {compile_node(tree_id, 2 * node_id + 1)}, {compile_node(tree_id, 2 * node_id)})"

    tree_exprs = [
        compile_node(tree_id, node_id) for tree_id, node_id in nodes if node_id == 1
    ]
    return F.expr(
        f"transform({features_col}, c -> ({' + '.join(tree_exprs)}) / {len(tree_exprs)})"
    )


def _scan_documents(
    docs: DataFrame,
    forest: Sequence[Node],
    path: str | None,
    threshold: float,
    mask: str,
) -> DataFrame:
    doc_path = F.coalesce(F.col(path).cast("string"), F.lit("")) if path else F.lit("")
    df = frames.wrap_rows(docs, frames.text(), doc_path.alias("path"))
    df = df.withColumn(
        "values", F.regexp_extract_all("text", F.lit(CANDIDATE_PATTERN), 0)
    )
    # A text alternates between gaps and candidates. Most texts have no candidates and skip the second regex pass.
    n_values = F.size("values")
    df = df.withColumn(
        "gaps",
        F.when(n_values > 0, F.split("text", CANDIDATE_PATTERN)).otherwise(
            F.array(F.lit(""))
        ),
    )
    before = F.slice("gaps", 1, n_values).alias("before")
    after = F.slice("gaps", 2, n_values).alias("after")
    previous = F.slice(F.array_prepend("values", ""), 1, n_values).alias("previous")

    def split_prefix(match: Column) -> Column:
        prefix = F.regexp_extract(match["values"], PREFIX_PATTERN, 0)
        value = F.regexp_replace(match["values"], PREFIX_PATTERN, "")
        return match.withField("lead", prefix).withField("value", value)

    def extract_features(candidate: Column) -> Column:
        # A long name can itself be a candidate. Include the previous match and collapse the prefix's whitespace so that
        # the name stays in its value's context window.
        prefix = F.regexp_replace(candidate["lead"], r"\s+", " ")
        with_context = candidate.withField(
            "before", F.concat(candidate["previous"], candidate["before"], prefix)
        )
        features = candidate_features(with_context.withField("path", F.col("path")))
        return F.struct(*(feature.alias(name) for name, feature in features.items()))

    def build_span(candidate: Column, stop: Column) -> Column:
        return F.struct(
            (stop - F.length(candidate["value"])).alias("start"), stop.alias("stop")
        )

    def classify_span(span: Column, score: Column) -> Column:
        return span.withField("score", score).withField("is_secret", score >= threshold)

    def redact_candidate(candidate: Column, score: Column) -> Column:
        value = F.when(score >= threshold, mask).otherwise(candidate["value"])
        return F.concat(candidate["lead"], value, candidate["after"])

    df = df.withColumn(
        "candidates",
        F.transform(F.arrays_zip(previous, before, "values", after), split_prefix),
    )
    df = df.withColumn("features", F.transform("candidates", extract_features))
    df = df.withColumn("scores", forest_scores(forest, "features"))
    end_offsets = frames.cumulative_sums(
        F.transform(
            "candidates", lambda c: F.length(c["before"]) + F.length(c["values"])
        )
    )
    n_secrets = F.size(F.filter("scores", lambda score: score >= threshold))
    redacted_text = F.concat(
        F.col("gaps")[0],
        F.array_join(F.zip_with("candidates", "scores", redact_candidate), ""),
    )
    return df.select(
        frames.ROW_COLUMN,
        F.zip_with(
            F.zip_with("candidates", end_offsets, build_span), "scores", classify_span
        ).alias("findings"),
        n_secrets.alias("n_secrets"),
        F.when(n_secrets > 0, redacted_text)
        .otherwise(F.col(frames.ROW_COLUMN)["text"])
        .alias("redacted"),
    )
