"""Tests for the output and user-facing messages of the profile and ranking jobs."""

import csv
import logging

import pytest
from moundwatch.operators.lookups import literal_table
from moundwatch.plans.evaluation import Evaluation
from moundwatch.plans.rankings import write_season_ranking


def test_evaluation_summary_matches_hand_computed_metrics(spark):
    scores_and_labels = [(0.9, 1), (0.8, 0), (0.8, 1), (0.6, 0), (0.4, 1), (0.2, 0)]
    rows = [
        ("example", holdout, *row)
        for holdout in ("validation", "test")
        for row in scores_and_labels
    ]
    summary = Evaluation(
        literal_table(
            spark, rows, "model string, holdout string, score double, label int"
        )
    ).summary()
    assert summary.first()[1:] == pytest.approx((13 / 18, 34 / 45, 0.6, 1.0, 0.75, 0.4))
