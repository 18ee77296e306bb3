"""Quality filtering: two fixed base rules, then a decision list learned from labelled documents."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundwatch.llm import frames
from moundwatch.llm.decision_lists import (
    CoveringSettings,
    Rule,
    first_matching_rule,
    learn_rules,
)
from moundwatch.llm.text_statistics import COUNT_FIELDS, text_counts, text_measures


@dataclass(frozen=True)
class QualitySettings:
    """Base rule thresholds and rule learning settings. Training samples at most `max_labelled` documents by hash."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_labelled: int = 20_000
    covering: CoveringSettings = CoveringSettings()


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> tuple[Rule, ...]:
    """Learn rules that reject documents which pass the base rules but are labelled with `quality` 0.

    Labels with a null id or quality, and conflicting labels, are ignored. Duplicate documents count once. Returns no
    rules if there are too few low-quality documents.
    """
    quality = F.col("quality").cast("int")
    doc_labels = labels.groupBy(frames.doc_id()).agg(
        F.min(quality).alias("quality"), F.max(quality).alias("highest")
    )
    doc_labels = doc_labels.where("doc_id is not null and quality = highest").drop(
        "highest"
    )
    sample_key = F.xxhash64(F.lit(settings.covering.seed), "doc_id")
    sampled_labels = F.broadcast(
        doc_labels.orderBy(sample_key).limit(settings.max_labelled)
    )

    labelled_docs = docs.select(frames.doc_id(), "text").join(sampled_labels, "doc_id")
    doc_counts = labelled_docs.select(
        "doc_id", "quality", text_counts(frames.text()).alias("counts")
    )
    features = text_measures(F.col("counts"))
    train_df = (
        doc_counts.where(~_fails_base_rules(F.col("counts"), settings))
        .withColumns(features)
        .drop("counts")
        .distinct()
    )
    train_df = (
        train_df.orderBy(sample_key, *features)
        .limit(settings.max_labelled)
        .toArrow()
        .to_pandas()
    )
    return learn_rules(
        train_df[list(features)],
        (train_df["quality"] == 0).to_numpy(),
        settings.covering,
    )


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule],
    settings: QualitySettings = QualitySettings(),
) -> DataFrame:
    """Add the `COUNT_FIELDS` of each full text, `base_failed`, `rejected_by` (the matching learned rule) and `kept`.

    Null or empty text has no words and therefore fails the base rules. Each row is evaluated independently. All rows
    and columns are preserved, including duplicates and rows without an id; existing columns with an output name are
    overwritten. Empty input gives an empty result.
    """
    evaluated = _apply_quality_rules(docs, rules, settings).select("*", "counts.*")
    return frames.unwrap_rows(
        evaluated, *COUNT_FIELDS, "base_failed", "rejected_by", "kept"
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[Rule],
    settings: QualitySettings = QualitySettings(),
) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as `kept`, unchanged."""
    return frames.unwrap_rows(_apply_quality_rules(docs, rules, settings).where("kept"))


def _apply_quality_rules(
    docs: DataFrame, rules: Sequence[Rule], settings: QualitySettings
) -> DataFrame:
    counts = F.col("counts")
    base_failed = _fails_base_rules(counts, settings)
    rejected_by = F.when(
        ~base_failed, first_matching_rule(rules, text_measures(counts))
    )
    result_cols = {
        "base_failed": base_failed,
        "rejected_by": rejected_by,
        "kept": ~base_failed & rejected_by.isNull(),
    }
    return frames.wrap_rows(
        docs, text_counts(frames.text()).alias("counts")
    ).withColumns(result_cols)


def _fails_base_rules(counts: Column, settings: QualitySettings) -> Column:
    is_repetitive = (
        100 * counts["n_repeat_words"] > settings.max_repeat_percent * counts["n_words"]
    )
    return (counts["n_words"] < settings.min_words) | is_repetitive
