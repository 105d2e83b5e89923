"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from starloom.llm import vector_dedup
from starloom.llm.vector_dedup import near_duplicate_vectors, estimate_required_passes
from tests.helpers import assert_rows_equal, make_df
from tests.llm.corpus import reference_connected_components, with_clashing_columns


def embeddings(spark, rows):
    schema = "vec_id long, embedding array<double>, label int"
    return with_clashing_columns(make_df(spark, rows, schema))


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def test_clusters_larger_than_window_get_exact_links(spark, at_scale, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK", 64)
    rng = np.random.default_rng(7)
    centroids = l2_normalize(rng.normal(size=(60, 16)))[
        [0] * 150 + [1] * 40 + list(range(60))
    ]
    vectors = centroids + rng.normal(size=centroids.shape) * rng.uniform(
        0, 0.07, (250, 1)
    )
    labels = np.arange(250) % 5 == 0
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    components = reference_connected_components(
        range(250), np.argwhere(adjacency).tolist()
    )
    rows = [(n, (vectors[n] * (n + 1)).tolist(), int(labels[n])) for n in range(250)]
    expected = [
        (n, adjacency[n].sum() - 1, components[n], components[n] == n)
        for n in range(250)
    ]
    assert_rows_equal(
        near_duplicate_vectors(embeddings(spark, rows), window=16), expected
    )


def test_isolated_pairs_match_just_above_threshold_but_not_below(spark):
    rng = np.random.default_rng(8)
    base, orthogonal = l2_normalize(rng.normal(size=(2, 1500, 64)))
    orthogonal = l2_normalize(
        orthogonal - base * (base * orthogonal).sum(axis=1, keepdims=True)
    )
    cosines = np.where(np.arange(1500) < 1000, 0.9301, 0.9299)[:, None]
    vectors = np.vstack([base, base * cosines + orthogonal * np.sqrt(1 - cosines**2)])
    df = embeddings(
        spark, [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    )
    duplicates = (
        near_duplicate_vectors(df, count_links=False).filter("not kept").collect()
    )
    assert all(row.component_id == row.vec_id - 1500 < 1000 for row in duplicates)
    assert len(duplicates) >= 980


def rotate_randomly(rng, vectors, cosine):
    """Rotate each unit vector randomly so it has the given cosine similarity to the original."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * (vectors * orthogonal).sum(axis=1, keepdims=True)
    )
    return vectors * cosine + orthogonal * math.sqrt(1 - cosine**2)


def compute_link_recall(spark, vectors, **options):
    df = embeddings(
        spark, [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    )
    result = (
        near_duplicate_vectors(df, count_links=False, **options)
        .toArrow()
        .sort_by("vec_id")
    )
    components = result["component_id"].to_numpy()
    links = np.argwhere(np.triu(vectors @ vectors.T >= 0.93, 1))
    expected = reference_connected_components(range(len(vectors)), links.tolist())
    assert all(
        expected[n] == expected[component_id]
        for n, component_id in enumerate(components)
    )
    return np.mean(components[links[:, 0]] == components[links[:, 1]])


@pytest.mark.parametrize(
    "poles", [[1], [1, -1]], ids=["one_cone", "two_cones_with_mean_zero"]
)
def test_recall_is_high_within_dense_label(spark, poles):
    rng = np.random.default_rng(9)
    axes = np.resize(poles, 2500)[:, None] * l2_normalize(rng.normal(size=64))
    base = rotate_randomly(rng, axes, math.sqrt(0.8))
    vectors = np.vstack([base, rotate_randomly(rng, base[:500], 0.935)])
    assert compute_link_recall(spark, vectors) >= 0.99


def test_all_boundary_vectors_are_assigned_to_their_cluster(spark):
    rng = np.random.default_rng(10)
    centroid = l2_normalize(rng.normal(size=64))
    cluster = rotate_randomly(rng, np.tile(centroid, (1000, 1)), 0.995)
    boundary = rotate_randomly(rng, cluster[:200], 0.9301)
    vectors = np.vstack([cluster, boundary, l2_normalize(rng.normal(size=(2000, 64)))])
    assert compute_link_recall(spark, vectors) == 1


def test_required_passes_increase_with_label_size():
    passes = [
        estimate_required_passes(size, 0.93, 128, 0.99) for size in (0, 10**4, 10**9)
    ]
    assert (
        passes == sorted(set(passes))
        and estimate_required_passes(10**9, 1.0, 128, 0.99) == 1
    )


def test_invalid_or_incomparable_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    isolated = [(10 + n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)]
    valid = [1.0, 1.0]
    isolated += [
        (30, valid, None),
        (31, valid, None),
        (32, [*valid, 0.0], 0),
        (None, valid, 0),
    ]
    linked = [
        (1, valid, 0),
        (1, valid, 0),
        (2, [1e300, 1e300], 0),
        (3, [1e-300, 1e-300], 0),
    ]
    expected = [(n, 0, n, True) for n, _, _ in isolated] + [
        (n, 2, 1, n == 1) for n, _, _ in linked
    ]
    assert_rows_equal(
        near_duplicate_vectors(embeddings(spark, isolated + linked)), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(embeddings(spark, [])).isEmpty()
