"""Test product quantization against a brute-force k-means reference implementation."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from liftgauge.llm import vectors
from tests.llm.corpora import CLASHING_COLUMNS, read_rows, write_corpus


def brute_force_quantize(rows: list[dict], dim: int) -> Counter:
    rows = [row for row in rows if len(row["embedding"] or []) == dim]
    rows = [
        row
        for row in rows
        if all(value is not None and math.isfinite(value) for value in row["embedding"])
    ]
    rows.sort(key=lambda row: (row["vec_id"] is None, row["vec_id"], row["embedding"]))
    subvectors = np.array(
        [[math.floor(1024 * value) for value in row["embedding"]] for row in rows]
    )
    subvectors = subvectors.reshape(len(rows), 4, -1)
    codebooks = subvectors[:256].transpose(1, 0, 2).copy()
    for iteration in range(5):
        distances = ((subvectors[:, :, None] - codebooks) ** 2).sum(axis=3)
        codes = distances.argmin(axis=2)
        for subspace in range(4 if iteration < 4 else 0):
            for cluster_id in set(codes[:, subspace]):
                members = subvectors[codes[:, subspace] == cluster_id, subspace]
                codebooks[subspace, cluster_id] = members.sum(axis=0) // len(members)

    errors = distances.min(axis=2).sum(axis=1).tolist()
    label_errors = Counter()
    for row, error in zip(rows, errors):
        label_errors[row["label"]] += error
    digest = hashlib.sha256(
        ",".join(str(value) for value in codebooks.ravel()).encode()
    ).hexdigest()
    return Counter(
        (
            row["vec_id"],
            bytes(code.tolist()).hex(),
            error,
            label_errors[row["label"]],
            digest,
        )
        for row, code, error in zip(rows, codes, errors)
    )


def test_codes_match_brute_force_kmeans(spark, medium_dir):
    rows = read_rows(medium_dir, "embeddings")
    result = vectors.vector_codes(spark, medium_dir).collect()
    assert Counter(map(tuple, result)) == brute_force_quantize(
        rows, len(rows[0]["embedding"])
    )


@pytest.mark.parametrize("n_vectors", [3, 400])
def test_handles_ties_duplicates_and_invalid_vectors(
    scattered, tmp_path, monkeypatch, n_vectors
):
    # A coarse grid produces many duplicate centroids and many ties for the nearest centroid.
    grid = np.random.default_rng(0).integers(-9, 9, (n_vectors, 8)) / 1000
    rows = [
        (i // 2, vector, [None, 1, 2][i % 3]) for i, vector in enumerate(grid.tolist())
    ]
    rows += [rows[0]] * 40 + [
        (None, [0.5] * 8, 1),
        (-1, None, 1),
        (-2, [], 1),
        (-3, [0.5] * 7, 1),
        (-4, [0.5] * 4, 1),
    ]
    rows += [
        (-5, [0.5] * 7 + [invalid], 1)
        for invalid in (None, math.nan, math.inf, -math.inf)
    ]
    data_dir = write_corpus(
        tmp_path,
        [*CLASHING_COLUMNS, "vector", "carried", "codes", "block"],
        embeddings=rows,
    )

    monkeypatch.setattr(vectors, "MAX_BROADCAST_ROWS", 0)
    result = vectors.vector_codes(scattered, data_dir).collect()
    assert Counter(map(tuple, result)) == brute_force_quantize(
        read_rows(data_dir, "embeddings"), 8
    )


@pytest.mark.parametrize("tables", ["null_corpus", "empty_corpus"])
def test_returns_no_rows_without_valid_vectors(spark, request, tables):
    assert vectors.vector_codes(spark, request.getfixturevalue(tables)).collect() == []


@pytest.mark.parametrize("size", [3, 2**40])
def test_finds_nearest_centroids_from_any_previous_assignment(size):
    rng = np.random.default_rng(size)
    points = rng.integers(-size, size, (300, 3))
    centroids = rng.integers(-size, size, (40, 3))
    distances = ((points.astype(object)[:, None] - centroids.astype(object)) ** 2).sum(
        axis=2
    )
    codes, errors = vectors.find_nearest_centroids(
        points, centroids, rng.integers(40, size=300)
    )
    assert (codes.tolist(), errors.tolist()) == (
        distances.argmin(axis=1).tolist(),
        distances.min(axis=1).tolist(),
    )


def test_pruning_skips_most_distance_computations(monkeypatch):
    rng = np.random.default_rng(1)
    distance_fn = vectors.squared_distances
    counts = []
    centroids = rng.integers(0, 1000, (64, 2))
    previous_codes = rng.integers(64, size=5000)
    points = centroids[previous_codes] + rng.integers(-30, 30, (5000, 2))

    monkeypatch.setattr(
        vectors,
        "squared_distances",
        lambda a, b: counts.append(len(a) * len(b)) or distance_fn(a, b),
    )
    codes, _ = vectors.find_nearest_centroids(points, centroids, previous_codes)
    assert (codes == distance_fn(points, centroids).argmin(axis=1)).all()
    assert sum(counts) < 5000 * 64 / 20
