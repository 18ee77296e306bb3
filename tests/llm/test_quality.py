"""Tests for text statistics against a pure Python reference, and for learned rules on held-out rows."""

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from moundwatch.llm.decision_lists import (
    Condition,
    Rule,
    first_matching_rule,
    learn_rules,
)
from moundwatch.llm.quality import (
    QualitySettings,
    drop_low_quality,
    evaluate_quality,
    learn_quality_rules,
)
from moundwatch.operators.lookups import literal_table
from moundwatch.sources.datasets import read_dataset
from tests.building import physical_plan
from tests.llm.corpora import (
    WORD_PATTERN,
    make_edge_case_rows,
    documents,
    generate_text,
    count_value_combinations,
)

LABELS_SCHEMA = "doc_id long, quality int"
BASE_COLUMNS = "n_words n_distinct_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept".split()


def reference_counts(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    n_symbols, n_dup_lines = sum(map(text.count, "#*$%&|<>")), len(lines) - len(
        set(lines)
    )
    return (
        len(words),
        len(set(words)),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
        not failed,
    )


def test_text_statistics_match_reference_on_edge_cases(spark):
    rows = make_edge_case_rows() + [
        (30, "a b\na b\n \n \na b\r\n\na b"),
        (31, "x y z"),
        (32, "x y z"),
        (33, generate_text(40, 0) * 2),
    ]
    expected = Counter(
        (doc_id, *reference_counts(text or ""), "extra") for doc_id, text in rows
    )
    assert (
        count_value_combinations(
            evaluate_quality(documents(spark, rows), ()),
            "doc_id",
            *BASE_COLUMNS,
            "counts"
        )
        == expected
    )


def test_sequential_covering_recovers_conjunctions_from_noisy_labels():
    rng = np.random.default_rng(0)
    features = pd.DataFrame(rng.random((8000, 4)), columns=list("abcd"))
    true_labels = (
        ((features.a > 0.7) & (features.b <= 0.4)) | (features.c <= 0.1)
    ).to_numpy()
    rules = learn_rules(features[:4000], true_labels[:4000] ^ (rng.random(4000) < 0.04))
    predicted = np.any([rule.covers(features[4000:]) for rule in rules], axis=0)
    assert len(rules) <= 4 and (predicted == true_labels[4000:]).mean() > 0.98
    assert learn_rules(features, rng.random(8000) < 0.1) == ()


def test_sequential_covering_continues_past_large_noisy_region():
    rng = np.random.default_rng(1)
    features = pd.DataFrame(rng.random((6000, 3)), columns=list("abc"))
    rules = learn_rules(
        features,
        (
            (features.b > 0.97) | ((features.a > 0.7) & (rng.random(6000) < 0.6))
        ).to_numpy(),
    )
    predicted = np.any([rule.covers(features) for rule in rules], axis=0)
    assert (
        predicted[features.b > 0.97].mean() > 0.95
        and predicted[features.b <= 0.97].mean() < 0.01
    )


def test_rows_are_labelled_with_first_matching_rule(spark):
    rules = [
        Rule((Condition("x", True, 2.5), Condition("x", False, 3))),
        Rule((Condition("x", True, 1.5),)),
    ]
    rule_names = [
        row[0]
        for row in spark.range(1, 5)
        .select(first_matching_rule(rules, {"x": F.col("id")}))
        .collect()
    ]
    assert rule_names == [None, "x > 1.5", "x > 2.5 and x <= 3", "x > 1.5"]


def test_quality_filter_tolerates_bad_labels_and_leaves_retained_rows_unchanged(spark):
    # Some texts are deliberately uppercased to simulate low-quality documents.
    rows = [
        (n, generate_text(80, n).upper() if n % 5 == 0 else generate_text(80, n))
        for n in range(100, 250)
    ]
    labels = [(n, int(n % 5 > 0)) for n in range(100, 200)] + [
        (None, 0),
        (101, None),
        (102, 0),
        (103, 1),
        (999, 0),
    ]
    docs = documents(spark, [*rows, rows[1], (None, None)])
    filtered_df = drop_low_quality(
        docs, learn_quality_rules(docs, literal_table(spark, labels, LABELS_SCHEMA))
    )
    assert (
        filtered_df.columns == docs.columns
        and physical_plan(filtered_df).count("ArrowEvalPython") == 1
    )
    assert count_value_combinations(filtered_df, "doc_id", "kept") == Counter(
        (n, "extra") for n, _ in [*rows, rows[1]] if n % 5
    )


def test_held_out_documents_are_classified_accurately(spark, data_root):
    docs, labels_df = (
        read_dataset(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    rules = learn_quality_rules(
        docs, labels_df.where("doc_id % 2 = 0"), QualitySettings(max_labelled=1500)
    )
    held_out_df = (
        evaluate_quality(docs, rules)
        .join(labels_df.where("doc_id % 2 = 1"), "doc_id")
        .where("not base_failed")
    )
    confusion = count_value_combinations(held_out_df, "quality", "kept")
    assert (
        confusion[1, True] + confusion[0, False]
    ) / confusion.total() > 0.94 and confusion[0, False] > 10 * confusion[1, False]


def test_empty_input_returns_no_rules_or_rows(spark):
    empty_df = documents(spark, [])
    assert (
        learn_quality_rules(empty_df, literal_table(spark, [], LABELS_SCHEMA)) == ()
        and evaluate_quality(empty_df, ()).isEmpty()
    )
