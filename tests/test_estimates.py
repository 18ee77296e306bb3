"""Tests that approximate queries match exact results within their documented error bounds."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pytest import approx
from moundwatch.plans import evaluation
from moundwatch.queries.evaluation import (
    approx_best_threshold,
    approx_ranking_metrics,
    auc_confidence_interval,
)
from moundwatch.queries.evaluation_sql import BEST_F1_THRESHOLD, RANKING_METRICS
from moundwatch.queries.features_sql import DISTINCT_PITCHES, feature_ctes
from moundwatch.queries.ingest import approx_season_counts, approx_speed_quantiles
from moundwatch.queries.matrix import approx_train_medians
from tests import brute_force
from tests.building import session_settings
from tests.comparing import assert_same_rows, run_sql


def make_score_log(n_rows: int, n_appearances: int, holdout: str) -> pd.DataFrame:
    """Generate synthetic scores, correlated within each appearance, with wide, narrow and heavily tied distributions."""
    rng = np.random.default_rng(3)
    games = rng.integers(n_appearances, size=n_rows)
    labels = (rng.random(n_rows) < rng.beta(1, 3, n_appearances)[games]).astype("int32")
    base_scores = 1 / (
        1
        + np.exp(
            -labels - rng.normal(size=n_rows) - rng.normal(size=n_appearances)[games]
        )
    )
    scores_by_model = {
        "smooth": base_scores,
        "squeezed": 0.5 + base_scores * 1e-9,
        "tied": np.floor(base_scores * 6) / 6,
    }
    common_columns = {
        "holdout": holdout,
        "game_pk": games,
        "pitcher": 1,
        "label": labels,
    }
    return pd.concat(
        [
            pd.DataFrame(common_columns | {"model": name, "score": scores})
            for name, scores in scores_by_model.items()
        ]
    )


def to_spark_df(spark, score_log: pd.DataFrame):
    return spark.createDataFrame(pa.Table.from_pandas(score_log, preserve_index=False))


def get_model_arrays(
    score_log: pd.DataFrame, model: str, *columns: str
) -> list[np.ndarray]:
    return [
        score_log.loc[score_log.model == model, name].to_numpy()
        for name in ("score", "label", *columns)
    ]


def test_binned_metrics_stay_within_tolerance_with_more_positives_than_bins(spark):
    score_log = make_score_log(60_000, 200, "validation")
    for row in evaluation.estimated_ranking_metrics(
        to_spark_df(spark, score_log)
    ).collect():
        scores, labels = get_model_arrays(score_log, row.model)
        assert (row.n_positive, row.n_negative) == (
            labels.sum(),
            len(labels) - labels.sum(),
        )
        assert row.roc_auc == approx(brute_force.roc_auc(scores, labels), abs=0.0005)
        assert row.pr_auc == approx(
            brute_force.average_precision(scores, labels), abs=0.005
        )
    for row in evaluation.estimated_best_threshold(
        to_spark_df(spark, score_log)
    ).collect():
        scores, labels = get_model_arrays(score_log, row.model)
        assert row.n_rows == len(labels)
        assert row.f1_1 == approx(
            brute_force.f1_at_thresholds(scores, labels, row.threshold), abs=1e-12
        )
        assert (
            row.f1_1
            >= brute_force.f1_at_thresholds(scores, labels, scores).max() - 0.002
        )


def test_auc_interval_matches_cluster_bootstrap_regardless_of_partitioning(spark):
    score_log = make_score_log(3_000, 60, "test")
    rng = np.random.default_rng(5)
    intervals = evaluation.auc_with_interval(to_spark_df(spark, score_log)).toArrow()
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_same_rows(
            evaluation.auc_with_interval(to_spark_df(spark, score_log)),
            intervals,
            1e-12,
        )

    assert intervals.num_rows == 3
    for row in intervals.to_pylist():
        scores, labels, games = get_model_arrays(score_log, row["model"], "game_pk")
        indices_by_game = [np.flatnonzero(games == game) for game in range(60)]
        resamples = [
            np.concatenate(
                [indices_by_game[game] for game in rng.integers(60, size=60)]
            )
            for _ in range(2_000)
        ]
        bounds = np.percentile(
            [brute_force.roc_auc(scores[idx], labels[idx]) for idx in resamples],
            [0.5, 6, 94, 99.5],
        )
        assert (row["n_appearances"], row["roc_auc"]) == (
            60,
            approx(brute_force.roc_auc(scores, labels), abs=1e-12),
        )
        assert (
            bounds[0] <= row["auc_low"] <= bounds[1]
            and bounds[2] <= row["auc_high"] <= bounds[3]
        )


def test_approx_season_counts_stay_within_tolerance(spark, data_root):
    exact_sql = """
        SELECT CAST(year(game_date) AS INT) AS game_year, count(*) AS raw_rows, count(DISTINCT game_pk) AS n_games,
               count(DISTINCT pitcher) AS n_pitchers,
               count(DISTINCT (game_pk, pitcher)) FILTER (pitcher IS NOT NULL) AS n_appearances,
               count(DISTINCT (game_pk, pitcher, at_bat_number, pitch_number)) FILTER (pitcher IS NOT NULL) AS n_pitches
        FROM pitches GROUP BY ALL ORDER BY game_year"""
    estimates = sorted(approx_season_counts(spark, data_root / "sf0.1").collect())
    for estimate, expected in zip(
        estimates, run_sql(exact_sql, data_root / "sf0.1").to_pylist(), strict=True
    ):
        assert estimate[:2] == (expected["game_year"], expected["raw_rows"])
        assert estimate.asDict() == approx(expected, rel=0.03)


def test_approx_speed_quantiles_stay_within_rank_error(spark, sample_dir):
    exact_sql = f"""WITH {feature_ctes(DISTINCT_PITCHES)}
        SELECT pitcher, if(game_pitch_num <= 15, 'early', if(game_pitch_num < 40, 'middle', 'late')) AS phase,
               list(fb_speed) AS speeds
        FROM numbered WHERE fb_speed IS NOT NULL GROUP BY ALL"""
    groups = {
        (row["pitcher"], row["phase"]): np.array(row["speeds"])
        for row in run_sql(exact_sql, sample_dir).to_pylist()
    }
    for pitcher, phase, n, *quantiles in approx_speed_quantiles(
        spark, sample_dir
    ).collect():
        speeds = groups.pop((pitcher, phase))
        assert n == len(speeds) and quantiles == sorted(quantiles)
        for level, speed in zip((0.1, 0.5, 0.9), quantiles, strict=True):
            assert (speeds < speed).sum() <= (level + 0.01) * n + 1 and (
                speeds > speed
            ).sum() <= (1.01 - level) * n + 1
    assert not groups
