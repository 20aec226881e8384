"""Test near-duplicate vector detection against a brute-force pairwise comparison."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import min_component_ids, with_conflicting_columns
from tillroll.llm.embeddings import PivotIndex, measure_recall, near_duplicate_vectors
from tillroll.llm.tiles import replicate_to_tiles

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_vectors(vectors: np.ndarray, cosine, rng: np.random.Generator) -> np.ndarray:
    """Return a random unit vector with the given cosine similarity to each input vector."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize(
        noise - vectors * (noise * vectors).sum(axis=-1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_adjacency(vectors: np.ndarray) -> np.ndarray:
    return (normalize(vectors) @ normalize(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )


def as_rows(vectors: np.ndarray) -> list[tuple]:
    return [
        (vec_id, vector.tolist(), vec_id % 3) for vec_id, vector in enumerate(vectors)
    ]


def test_recall_of_pairs_barely_above_the_threshold(frame):
    rng = np.random.default_rng(0)
    vectors = normalize(rng.normal(size=(3000, 64)))
    neighbors = [
        rotate_vectors(vectors[:1000], 0.9001, rng),
        rotate_vectors(vectors[1000:1500], 0.8999, rng),
    ]
    vectors = np.vstack([vectors, *neighbors])
    df = frame(EMBEDDINGS_SCHEMA, as_rows(vectors))
    result = near_duplicate_vectors(df)
    actual = np.array([row.n_links for row in sorted(result.collect())])
    expected = brute_force_adjacency(vectors).sum(axis=1)
    assert (actual <= expected).all()
    assert actual.sum() / expected.sum() > 0.98
    assert measure_recall(df, result, queries=4500) == pytest.approx(
        actual.sum() / expected.sum()
    )


@pytest.mark.parametrize("scattered", [0, 6000])
def test_recall_in_dense_cluster_with_thousands_of_pivots(frame, scattered):
    rng = np.random.default_rng(3)
    residuals = normalize(rng.normal(size=(3500, 383)))
    residuals = np.vstack([residuals, rotate_vectors(residuals[:500], 0.604, rng)])
    # The shared direction gives cosine similarity 0.75 for unrelated vectors, 0.901 for near-duplicates.
    cluster = np.hstack(
        [np.full((len(residuals), 1), math.sqrt(0.75)), math.sqrt(0.25) * residuals]
    )
    vectors = np.vstack([cluster, normalize(rng.normal(size=(scattered, 384)))])
    df = frame(EMBEDDINGS_SCHEMA, as_rows(vectors))
    result = near_duplicate_vectors(df, index=PivotIndex(pivots_per_root=50))
    actual = np.array([row.n_links for row in sorted(result.collect())])
    expected = np.pad(brute_force_adjacency(cluster).sum(axis=1), (0, scattered))
    assert (actual <= expected).all()
    assert actual.sum() / expected.sum() > 0.98


def test_handles_large_duplicate_cluster_and_edge_cases_with_small_tiles(frame):
    rng = np.random.default_rng(1)
    vectors = normalize(rng.normal(size=(100, 16)))
    cluster = rotate_vectors(
        np.tile(vectors[0], (200, 1)), 1 - rng.random((200, 1)) ** 6 / 12, rng
    )
    chain = [vectors[1]]
    for _ in range(5):
        chain.append(rotate_vectors(chain[-1], 0.93, rng))
    vectors = np.vstack(
        [vectors, cluster, chain, [vectors[2]] * 40, [vectors[3] * 1e6]]
    )
    adjacency = brute_force_adjacency(vectors)
    component_ids = min_component_ids(
        list(range(len(vectors))), np.argwhere(adjacency).tolist()
    )
    expected = [
        (i, adjacency[i].sum(), min_id, i == min_id)
        for i, min_id in enumerate(component_ids)
    ]

    invalid_vectors = [
        None,
        [],
        [0.0] * 16,
        [None, 1.0],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [math.inf],
    ]
    edge_cases = [
        (1000 + i, vector, None) for i, vector in enumerate(invalid_vectors * 2)
    ]
    expected += [(vec_id, 0, vec_id, True) for vec_id, *_ in edge_cases]
    edge_cases += [
        (2000, [3e300, 4e300], 0),
        (None, [3e-300, 4e-300], 0),
        *[(2001, [0.0, 0, 1], 0)] * 2,
    ]
    expected += [
        (2000, 1, 2000, True),
        (None, 1, 2000, False),
        *[(2001, 1, 2001, True)] * 2,
    ]

    df = with_conflicting_columns(
        frame(EMBEDDINGS_SCHEMA, [*as_rows(vectors), *edge_cases])
    )
    actual = near_duplicate_vectors(df, index=PivotIndex(block_rows=32)).collect()
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_quantization_preserves_all_links_in_long_list_of_heavy_tailed_vectors(frame):
    rng = np.random.default_rng(2)
    vectors = normalize(rng.normal(size=(900, 48)) ** 3)
    neighbors = [rotate_vectors(vectors, 0.9 + margin, rng) for margin in (1e-9, -1e-9)]
    vectors = np.vstack([vectors, *neighbors])
    single_list_index = PivotIndex(max_pivots=1)
    assert single_list_index.block_rows_for(*vectors.shape) > len(vectors)
    result = near_duplicate_vectors(
        frame(EMBEDDINGS_SCHEMA, as_rows(vectors)), index=single_list_index
    )
    adjacency = brute_force_adjacency(vectors)
    component_ids = min_component_ids(
        list(range(len(vectors))), np.argwhere(adjacency).tolist()
    )
    actual = [(row.n_links, row.component_id) for row in sorted(result.collect())]
    assert actual == list(zip(adjacency.sum(axis=1), component_ids))


def test_block_size_scales_with_average_list_size_up_to_task_limit():
    index = PivotIndex()
    assert index.block_rows_for(10**4, 64) == index.block_rows
    assert index.block_rows_for(10**7, 64) > 10**7 * index.posted / index.max_pivots
    assert index.block_rows_for(10**12, 1024) * 1024 <= index.block_components


def test_tiles_cover_cross_family_pairs_once_and_skip_largest_family_self_join(frame):
    rows = [("a", node, 0 if node < 180 else node, 1) for node in range(200)]
    members = frame(
        "list string, node long, family long, load int", [*rows, ("b", 0, 0, 1)]
    )
    tiles: dict[tuple, list] = {}
    for row in replicate_to_tiles(members, ["list"], block_load=10).collect():
        tiles.setdefault((row.list, row.low_block, row.high_block), []).append(row)
    pair_counts = Counter(
        frozenset((a.node, b.node))
        for (_, low, high), tile in tiles.items()
        for a, b in combinations(tile, 2)
        if a.family != b.family and (low == high or a.block != b.block)
    )
    assert len(pair_counts) == 180 * 20 + 20 * 19 // 2 and set(
        pair_counts.values()
    ) == {1}
    assert len(tiles) <= 3 + 2 * 18 and max(map(len, tiles.values())) < 40
