"""Tests for product quantization, checked against a brute-force nearest-centroid search."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from moundwatch.llm import queries
from moundwatch.llm.grid_cells import GridCellCache
from moundwatch.llm.vector_codes import Codebooks, QuantizationSettings
from moundwatch.sources.datasets import read_dataset
from tests.llm.corpora import documents, count_value_combinations

VECTORS_SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_nearest(points, entries):
    distances = ((points[:, None] - entries) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def reference_codes(vectors, n_parts=4, n_entries=256, n_rounds=4):
    """Return the expected codes, quantization errors and codebooks. Vectors must be sorted by ID."""
    subvectors = np.hsplit(
        np.floor(1024 * np.array(vectors, dtype=np.float32).astype(float)).astype(
            np.int64
        ),
        n_parts,
    )
    codebooks = [points[:n_entries].copy() for points in subvectors]
    for points, entries in list(zip(subvectors, codebooks, strict=True)) * n_rounds:
        nearest, _ = plain_nearest(points, entries)
        for entry in set(nearest):
            entries[entry] = (
                points[nearest == entry].sum(axis=0) // (nearest == entry).sum()
            )
    nearest, errors = zip(*map(plain_nearest, subvectors, codebooks), strict=True)
    return (
        [bytes(code) for code in np.transpose(nearest).tolist()],
        sum(errors).tolist(),
        np.array(codebooks),
    )


@pytest.mark.parametrize(
    ("length", "spread"), [(1, 40), (2, 5), (3, 1000), (16, 130), (2, 2**28)]
)
def test_grid_cache_is_exact_with_ties_outliers_and_large_components(length, spread):
    rng = np.random.default_rng(length)
    entries = rng.integers(-spread, spread, (60, length))
    points = rng.integers(-spread, spread, (5000, length))
    points[::50] *= 2
    cache = GridCellCache(entries, n_cells=512)
    for batch in np.split(points, 2):
        assert np.array_equal(cache.nearest(batch), plain_nearest(batch, entries))


def test_grid_cache_prunes_most_centroids_in_low_dimensions():
    points = np.random.default_rng(0).integers(-500, 500, (20_000, 2))
    cache = GridCellCache(points[:256], n_cells=4096)
    cache.nearest(points)
    assert cache.n_measured < 0.02 * 256 * len(points)


def test_grid_cache_prunes_other_clusters_in_high_dimensions():
    rng = np.random.default_rng(0)
    centres = rng.integers(-4000, 4000, (32, 3)) @ np.eye(3, 16, dtype=np.int64)
    points = centres[rng.integers(0, 32, 5000)] + rng.integers(-30, 30, (5000, 16))
    cache = GridCellCache(points[:256], n_cells=4096)
    assert np.array_equal(cache.nearest(points), plain_nearest(points, points[:256]))
    assert cache.n_measured < 0.1 * 256 * len(points)


def test_quantization_handles_invalid_duplicate_and_short_vectors(spark, tmp_path):
    vectors = (np.random.default_rng(1).integers(-9, 9, (40, 6)) / 7).tolist()
    vectors[1], vectors[30:34] = vectors[0], [[0.0] * 6, [], [-0.25], [3e3] * 6]
    valid_rows = [
        *zip(range(-5, 35), vectors, strict=True),
        (34, vectors[-1]),
        (None, vectors[7]),
    ]
    invalid_vectors = [None, [1.0, None], [math.nan] * 9, [-math.inf], [math.inf]]
    rows = [
        (vec_id, vector, None)
        for vec_id, vector in [
            *valid_rows,
            *((-99, vector) for vector in invalid_vectors),
        ]
    ]
    df = documents(spark, rows, VECTORS_SCHEMA).withColumns(
        dict.fromkeys(("code", "vector", "coded"), F.lit("extra"))
    )
    codes, errors, entries = reference_codes(
        [vector + [0] * (6 - len(vector)) for _, vector in valid_rows], 3, 8, 2
    )

    Codebooks.fit(df, QuantizationSettings(n_parts=3, n_entries=8, n_rounds=2)).save(
        spark, f"{tmp_path}/books"
    )
    codebooks = Codebooks.load(spark, f"{tmp_path}/books")
    encoded_df = codebooks.encode(df).withColumn(
        "decoded", codebooks.decode(F.col("code"))
    )
    assert np.array_equal(codebooks.entries, entries)
    expected = zip([vec_id for vec_id, _ in valid_rows], codes, errors, strict=True)
    assert count_value_combinations(
        encoded_df, "vec_id", "code", "error", "vector"
    ) == Counter((*row, "extra") for row in expected)
    row = encoded_df.filter("vec_id = 9").first()
    assert (
        (np.floor(1024 * np.array(row.embedding)) - 1024 * np.array(row.decoded)) ** 2
    ).sum() == row.error


def test_query_matches_reference_on_sample_vectors_with_null_labels(
    spark, sample_dir, tmp_path
):
    df = read_dataset(spark, sample_dir, "embeddings").withColumn(
        "label", F.nullif("label", F.lit(3))
    )
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    ids, vectors, labels = zip(
        *sorted(df.select("vec_id", "embedding", "label").collect()), strict=True
    )
    codes, errors, entries = reference_codes(vectors)
    error_by_label = {
        label: sum(
            e for e, row_label in zip(errors, labels, strict=True) if row_label == label
        )
        for label in set(labels)
    }
    checksum = hashlib.sha256(
        ",".join(str(value) for value in entries.flat).encode()
    ).hexdigest()
    expected = zip(
        ids, map(bytes.hex, codes), errors, map(error_by_label.get, labels), strict=True
    )
    assert sorted(map(tuple, queries.vector_codes(spark, tmp_path).collect())) == [
        (*row, checksum) for row in expected
    ]


def test_handles_empty_input_and_rejects_components_too_large_for_exact_arithmetic(
    spark,
):
    empty_df = documents(spark, [], VECTORS_SCHEMA)
    assert Codebooks.fit(empty_df).encode(empty_df).collect() == []
    with pytest.raises(ValueError, match="too large"):
        Codebooks.fit(documents(spark, [(1, [3e30], 0)], VECTORS_SCHEMA))
