from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from forumlake.llm.embeddings import embedding_classes
from forumlake.llm.quantizer import Quantizer
from forumlake.llm.recall import measure_recall
from tests.llm.support import find_connected_components, with_extra_columns
from tests.support import collect_sorted_rows, work_done


def table(spark, ids, vectors):
    columns = [pa.array(ids, pa.int64()), pa.array(vectors, pa.list_(pa.float32()))]
    return spark.createDataFrame(
        pa.table(columns, ["vec_id", "embedding"])
    ).repartition(3)


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_vectors_at_cosine(vectors: np.ndarray, cosine: float, rng) -> np.ndarray:
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def compute_expected_adjacency(vectors: np.ndarray) -> np.ndarray:
    normalized = normalize_vectors(vectors.astype(np.float32).astype(np.float64))
    return (normalized @ normalized.T >= 0.95) & ~np.eye(len(vectors), dtype=bool)


@pytest.mark.parametrize("clustering", [0, 1.5])
def test_meets_recall_at_threshold_without_false_positives(spark, clustering):
    rng = np.random.default_rng(1)
    centroids = clustering * rng.standard_normal((10, 64))
    base = normalize_vectors(
        rng.standard_normal((3000, 64)) + centroids[np.arange(3000) % 10]
    )
    above_threshold = generate_vectors_at_cosine(base[:1000], 0.9501, rng)
    below_threshold = generate_vectors_at_cosine(base[1000:], 0.9499, rng)
    vectors = np.vstack([base, above_threshold, below_threshold]) * rng.uniform(
        0.1, 10, (6000, 1)
    )
    result_df = embedding_classes(
        table(spark, range(6000), vectors.tolist()), list_members=32, sample_rows=2000
    )
    degrees = np.array(
        [count for _, count in collect_sorted_rows(result_df, "vec_id", "n_links")]
    )
    expected_degrees = compute_expected_adjacency(vectors).sum(axis=1)
    assert (degrees <= expected_degrees).all()
    assert degrees.sum() >= 0.95 * expected_degrees.sum() >= 1900


def generate_subspace_vectors(
    count: int, num_pairs: int, subspaces: int, dimensions: int
) -> np.ndarray:
    """Generate vectors in 16-dimensional subspaces, then near-duplicates in the same subspaces."""
    rng = np.random.default_rng(5)
    base = normalize_vectors(rng.standard_normal((count, 16)))
    coordinates = np.vstack(
        [base, generate_vectors_at_cosine(base[:num_pairs], 0.9501, rng)]
    )
    subspace_ids = np.append(np.arange(count), np.arange(num_pairs)) % subspaces
    vectors = np.zeros((len(coordinates), dimensions), np.float32)
    for subspace_id in range(subspaces):
        basis = np.linalg.qr(rng.standard_normal((dimensions, 16)))[0]
        vectors[subspace_ids == subspace_id] = (
            coordinates[subspace_ids == subspace_id] @ basis.T
        )
    return vectors


@pytest.mark.parametrize("subspaces", [1, 6])
def test_meets_recall_in_low_dimensional_subspaces(spark, subspaces):
    vectors = generate_subspace_vectors(4000, 2000, subspaces, 256)
    vectors_df = table(spark, range(6000), list(vectors))
    result_df = embedding_classes(vectors_df, list_members=32)
    degrees = np.array(
        [count for _, count in collect_sorted_rows(result_df, "vec_id", "n_links")]
    )
    expected_degrees = compute_expected_adjacency(vectors).sum(axis=1)
    assert (degrees <= expected_degrees).all()
    assert degrees.sum() >= 0.97 * expected_degrees.sum() >= 0.97 * 4000
    measured_recall = measure_recall(vectors_df, result_df, block_bytes=250_000)
    assert (
        measured_recall == (degrees[::20].sum(), expected_degrees[::20].sum())
        and measured_recall.share >= 0.95
    )


def test_indexes_mixed_dimension_vectors_without_truncation(spark):
    rng = np.random.default_rng(6)
    suffixes = normalize_vectors(rng.standard_normal((300, 40)))
    suffixes = np.vstack([suffixes, generate_vectors_at_cosine(suffixes, 0.96, rng)])
    vectors = [*np.pad(suffixes, [(0, 0), (60, 0)]), *rng.standard_normal((700, 48))]
    vectors_df = table(spark, range(1300), [vector.tolist() for vector in vectors])
    result_df = embedding_classes(vectors_df, recall=1, list_members=64)
    assert collect_sorted_rows(result_df, "vec_id", "n_links") == [
        (i, i < 600) for i in range(1300)
    ]
    assert measure_recall(vectors_df, result_df) == (30, 30)
    assert measure_recall(vectors_df.limit(0), result_df.limit(0)).share == 1


def test_quantized_distances_prune_most_pairs_without_false_negatives():
    vectors = generate_subspace_vectors(3000, 500, 1, 64)
    index = Quantizer.fit(vectors.ravel(), 64 * np.arange(3501), 1, 0.95, recall=0.97)
    residuals = vectors - index.centre(0)
    codes, error = index.encode(residuals)
    is_candidate = (
        index.squared_distances(codes, residuals)
        <= np.square(0.1**0.5 + error)[:, None]
    )
    assert (
        is_candidate[compute_expected_adjacency(vectors)].all()
        and is_candidate.mean() < 0.001
    )


def test_probes_meet_recall_on_unseen_vectors_with_small_training_sample():
    rng = np.random.default_rng(4)
    sample, unseen = (
        normalize_vectors(rng.standard_normal((2000, 64))) for _ in range(2)
    )
    index = Quantizer.fit(
        sample.ravel(), 64 * np.arange(2001), 10**8, 0.95, recall=0.97
    )
    assigned_lists = index.nearest_lists(generate_vectors_at_cosine(unseen, 0.95, rng))[
        :, :1
    ]
    assert (index.nearest_lists(unseen) == assigned_lists).any(axis=1).mean() > 0.95


def test_tiles_dense_cluster_and_counts_each_edge_once(cluster_like):
    rng = np.random.default_rng(2)
    base = normalize_vectors(rng.standard_normal((600, 20)))
    dense_cluster = generate_vectors_at_cosine(
        np.repeat(base[:1], 300, axis=0), 0.972, rng
    )
    near_duplicates = [
        generate_vectors_at_cosine(base[[1] * 90], cosine, rng)
        for cosine in (0.9999, 0.999, 0.996, 0.96)
    ]
    vectors = rng.permutation(
        np.vstack(
            [
                base,
                dense_cluster,
                dense_cluster[:40],
                *near_duplicates,
                near_duplicates[0][:9],
            ]
        )
    )
    ids = range(len(vectors))
    result_df = embedding_classes(
        table(cluster_like, ids, vectors.tolist()), recall=1, list_members=16
    )
    adjacency = compute_expected_adjacency(vectors)
    components = find_connected_components(ids, np.argwhere(adjacency).tolist())
    assert collect_sorted_rows(result_df) == [
        (i, adjacency[i].sum(), components[i], i == components[i]) for i in ids
    ]


def test_shuffle_size_is_linear_for_near_duplicates(spark):
    rng = np.random.default_rng(3)
    near_duplicates = generate_vectors_at_cosine(
        normalize_vectors(rng.standard_normal((1, 16)))[[0] * 6000], 0.999, rng
    )
    with work_done(spark) as metrics:
        vectors_df = table(spark, range(6000), near_duplicates.tolist())
        actual = collect_sorted_rows(
            embedding_classes(vectors_df, list_members=2, sample_rows=16)
        )
    assert actual == [(i, 5999, 0, i == 0) for i in range(6000)]
    assert metrics["shuffled"] < 30 * 6000


def test_handles_edge_case_vectors_duplicate_rows_and_column_name_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("inf"), 1],
    ] * 2
    rows = [
        *enumerate(invalid_vectors, 10),
        *[(1, [1, 2])] * 2,
        (2, [1e30, 2e30]),
        (3, [1, 2, 0]),
        (4, [-1, -2]),
        (5, [1] * 5000),
        (6, [2] * 5000),
        (None, [1, 2]),
    ]
    vectors_df = with_extra_columns(
        table(spark, *zip(*rows)), "id digest node kept list"
    )
    assert collect_sorted_rows(embedding_classes(vectors_df)) == [
        (None, 0, None, True),
        *[(1, 2, 1, True)] * 2,
        (2, 2, 1, False),
        (3, 0, 3, True),
        (4, 0, 4, True),
        (5, 1, 5, True),
        (6, 1, 5, False),
        *((i, 0, i, True) for i in range(10, 22)),
    ]


@pytest.mark.parametrize("vectors", [[], [None], [[3.0]]])
def test_handles_tables_too_small_to_index(spark, vectors):
    result_df = embedding_classes(table(spark, range(len(vectors)), vectors))
    assert collect_sorted_rows(result_df) == [(0, 0, 0, True)] * len(vectors)
