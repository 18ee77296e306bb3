"""Tests for the permutation index, using brute-force nearest-neighbour search as the reference."""

import math

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from moundwatch.llm import queries
from moundwatch.llm.neighbours import SearchParams, IndexSettings, PermutationIndex
from moundwatch.llm.permutations import (
    InvertedIndex,
    find_nearest_pivots,
    select_farthest_pivots,
)
from moundwatch.sources.datasets import read_dataset
from tests.llm.corpora import documents

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def reference_search(rows, query_ids, k=10):
    ids = np.array([vec_id for vec_id, _ in rows])
    vectors = np.array([vector for _, vector in rows], dtype=np.float32).astype(
        np.float64
    )
    hits = []
    for query_id in sorted(query_ids):
        distances = np.linalg.norm(vectors - vectors[ids == query_id], axis=1)
        nearest = [idx for idx in np.lexsort((ids, distances)) if ids[idx] != query_id][
            :k
        ]
        hits += [
            (query_id, rank, ids[idx], pytest.approx(distances[idx], 1e-12))
            for rank, idx in enumerate(nearest, 1)
        ]
    return hits


def compute_recall(actual, expected):
    return len(
        {(hit[0], hit[2]) for hit in actual} & {(hit[0], hit[2]) for hit in expected}
    ) / len(expected)


def test_inverted_index_computes_footrule_distance():
    vectors, pivots = np.split(np.random.default_rng(0).normal(size=(90, 5)), [60])
    prefixes = find_nearest_pivots(vectors, pivots, 8)
    order = np.linalg.norm(vectors[:, None] - pivots, axis=2).argsort(axis=1)
    ranks = np.minimum(order.argsort(axis=1), 8)
    assert (prefixes == order[:, :8]).all()
    assert (
        InvertedIndex.post(prefixes, 30).footrule(prefixes[3], 60)
        == abs(ranks - ranks[3]).sum(axis=1)
    ).all()


def test_near_duplicate_cluster_gets_one_pivot():
    sample = np.random.default_rng(2).normal(size=(300, 16))
    sample[100:] = sample[0] + sample[100:] / 1000
    assert (
        np.linalg.norm(select_farthest_pivots(sample, 50) - sample[0], axis=1) < 0.1
    ).sum() == 1


def test_search_handles_invalid_rows_mixed_dimensions_ties_and_fewer_than_k_candidates(
    spark,
):
    valid_rows = [
        (0, [1.0, 0.0]),
        (5, [0.0, 1.0]),
        (3, [0.0, 1.0]),
        (4, [1.0, 0.0]),
        (-7, [3e30, -2.5]),
    ]
    invalid_rows = list(
        enumerate(
            [None, [], [0.0, -0.0], [1.0, None], [math.nan, 1.0], [-math.inf, 1.0]],
            start=10,
        )
    )
    rows_1d = [(16, [1.0]), (17, [4.0]), (18, [2.0])]
    rows_3d = [(20, [1.0, 2.0, 3.0]), (21, [1.0, 0.0, 0.0])]
    edge_case_rows = [
        valid_rows[1],
        (4, [2.0, 0.0]),
        (None, [1.0, 1.0]),
        (30, [1.0] * 9),
    ]
    vectors_df = documents(
        spark,
        valid_rows + invalid_rows + rows_1d + rows_3d + edge_case_rows,
        VECTORS_SCHEMA,
    )
    # A sample size of two leaves at least one of the three vector dimensions without pivots.
    actual = (
        PermutationIndex.build(vectors_df, IndexSettings(pivot_sample=2, list_rows=1))
        .search(vectors_df)
        .collect()
    )
    assert sorted(actual) == [
        hit
        for rows in (valid_rows, rows_1d, rows_3d)
        for hit in reference_search(rows, dict(rows))
    ]


def test_recall_across_shards_and_blocks_with_one_third_duplicates(spark):
    vectors = np.random.default_rng(1).normal(size=(9000, 32))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    vectors_df = documents(spark, rows, VECTORS_SCHEMA)
    index = PermutationIndex.build(
        vectors_df, IndexSettings(shard_bytes=2**21, block_queries=40)
    )
    query_filter = "vec_id % 100 = 0"
    recall = compute_recall(
        index.search(vectors_df.filter(query_filter)).collect(),
        reference_search(rows, range(0, 9000, 100)),
    )
    assert recall >= 0.95 and index.recall(
        vectors_df.filter(query_filter)
    ) == pytest.approx(recall)
    assert index.shards.selectExpr(
        "max(shard) > 0 AND max(length(ids)) / 8 < 2200"
    ).first()[0]


def test_tuned_search_params_adapt_to_data_and_generalise_to_unsampled_queries(spark):
    rng = np.random.default_rng(4)
    unclustered = rng.normal(size=(4000, 384))
    clustered = (
        rng.normal(size=(40, 24))[rng.integers(0, 40, 4000)]
        + rng.normal(size=(4000, 24)) / 5
    )
    datasets = [
        list(enumerate(unclustered.tolist())),
        list(enumerate(clustered.tolist(), 4000)),
    ]
    vectors_df = documents(spark, datasets[0] + datasets[1], VECTORS_SCHEMA)
    index = PermutationIndex.build(vectors_df, IndexSettings(list_rows=200))
    queries_df = vectors_df.filter("vec_id % 16 = 0")
    actual = index.search(queries_df).collect()
    params_by_dim = index.tune(queries_df)
    assert params_by_dim[24].n_probes <= 3 and params_by_dim[384].n_probes > 10
    assert all(
        compute_recall(actual, reference_search(rows, dict(rows[::16]))) >= 0.9
        for rows in datasets
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recall_on_sample_embeddings(spark, data_root, scale):
    rows = (
        read_dataset(spark, str(data_root / scale), "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    expected = reference_search(
        rows, [vec_id for vec_id, _ in rows if vec_id % 100 == 0]
    )
    actual = queries.nearest_neighbours(spark, str(data_root / scale)).collect()
    assert len(actual) == len(expected) and compute_recall(actual, expected) >= 0.95


def test_saved_index_round_trips_and_rejects_overwrite(spark, tmp_path):
    vectors_df = documents(
        spark,
        list(enumerate(np.random.default_rng(3).normal(size=(200, 6)).tolist())),
        VECTORS_SCHEMA,
    )
    index = PermutationIndex.build(
        vectors_df,
        IndexSettings(n_pivots=32, prefix_length=8, list_rows=8, shard_bytes=2**10),
    )
    index.save(str(tmp_path))
    loaded = PermutationIndex.load(spark, str(tmp_path))
    before, after = (
        sorted(search_index.search(vectors_df, effort=SearchParams(1, 0.0)).collect())
        for search_index in (index, loaded)
    )
    assert before == after and len(after) == 2000 and loaded.settings == index.settings
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        index.save(str(tmp_path))


def test_empty_index_returns_no_neighbours(spark):
    empty_df = documents(spark, [], VECTORS_SCHEMA)
    assert (
        PermutationIndex.build(empty_df)
        .search(documents(spark, [(0, [1.0])], VECTORS_SCHEMA))
        .isEmpty()
    )
