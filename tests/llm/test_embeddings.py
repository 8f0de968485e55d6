import math

import numpy as np
import pytest

from stageflow.llm.embeddings import Subspaces, cluster_embeddings
from stageflow.llm.jobs import embedding_duplicates
from tests.llm.brute_force import find_min_reachable_ids
from tests.llm.corpus import create_df_with_colliding_columns
from tests.support.tables import in_order, collect_sorted_rows

SCHEMA = "vec_id long, embedding array<double>"


def compute_expected_groups(ids: list[int], vectors: np.ndarray) -> list[tuple]:
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = vectors @ vectors.T / np.outer(norms, norms) >= 0.9
    return in_order(
        zip(
            ids,
            (adjacency.sum(axis=1) - 1).tolist(),
            find_min_reachable_ids(ids, adjacency),
            strict=True,
        )
    )


def make_clustered_vectors(dim: int) -> np.ndarray:
    """Generate random vectors, pairs on either side of the threshold, a chain, and duplicates in a loose cluster."""
    rng = np.random.default_rng(dim)
    background = rng.normal(size=(300, dim))
    centroid = rng.normal(size=dim)
    neighbors = background[:150] + rng.normal(size=(150, dim)) * 0.48
    chain = np.cumsum(rng.normal(size=(40, dim)), axis=0)
    cluster = (
        centroid
        + rng.normal(size=(400, dim)) * np.repeat([0, 0.05, 0.25, 0.45], 100)[:, None]
    )
    vectors = rng.permutation(np.vstack((background, neighbors, chain, cluster)))
    return vectors * rng.uniform(0.1, 10, size=(len(vectors), 1))


@pytest.mark.parametrize(
    ("width", "settings"),
    [
        (64, {}),
        (21, {"cell_rows": 40, "block_dimensions": 4}),
        (5, {"cell_rows": 30, "sample_rows": 3}),
    ],
)
def test_neighbor_counts_and_clusters_match_brute_force(spark, width, settings):
    vectors = make_clustered_vectors(width)
    clusters = cluster_embeddings(
        create_df_with_colliding_columns(spark, SCHEMA, enumerate(vectors.tolist())),
        **settings
    )
    assert collect_sorted_rows(clusters) == compute_expected_groups(
        list(range(len(vectors))), vectors
    )


def test_dense_cluster_gets_centroid_and_grid_prunes_cells():
    unit_vectors = make_clustered_vectors(64)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    subspaces = Subspaces.fit(unit_vectors, 0.9, block_dimensions=8, cells=256)
    assert (unit_vectors @ subspaces.centres.T > 0.975).sum(axis=0).max() >= 200
    assert math.isclose(
        sum(block.budget for block in subspaces.blocks), 0.2, rel_tol=1e-6
    )
    assert len(subspaces.blocks[0].cells_in_range(unit_vectors)[0]) < 0.6 * 256 * len(
        unit_vectors
    )


def test_sample_clusters_match_brute_force(spark, corpus, corpus_dir):
    ids, vectors = zip(
        *corpus.sql("SELECT vec_id, embedding FROM embeddings").fetchall(), strict=True
    )
    expected = [
        (*row, row[0] == row[2])
        for row in compute_expected_groups(list(ids), np.array(vectors))
    ]
    assert collect_sorted_rows(embedding_duplicates(spark, corpus_dir)) == expected


def test_invalid_vectors_are_singletons_and_duplicate_rows_count_separately(
    spark, unhelpful_session
):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 1.0, 0.0],
    ]
    similar = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (None, [1e300, 1e300]),
        (21, [1e-300, 1.1e-300]),
    ]
    clusters = cluster_embeddings(
        create_df_with_colliding_columns(
            spark,
            SCHEMA,
            [*enumerate(invalid + invalid[:-1]), *similar, (22, [-1.0, -1.0])],
        )
    )
    singletons = [(vec_id, 0, vec_id) for vec_id in (*range(13), 22)]
    assert collect_sorted_rows(clusters) == in_order(
        [*singletons, *[(vec_id, 3, 20) for vec_id, _ in similar]]
    )


def test_empty_input_returns_no_clusters(spark):
    assert (
        cluster_embeddings(
            create_df_with_colliding_columns(spark, SCHEMA, [])
        ).collect()
        == []
    )
