"""Tests for the projection forest against brute-force pairwise cosine similarity."""

import numpy as np

from reelhouse.llm.near_vectors import cluster_near_duplicate_vectors
from reelhouse.llm.queries import embedding_duplicates
from reelhouse.llm.queries_sql import EMBEDDING_COMPONENTS
from reelhouse.llm.tiles import NO_CLIQUE, map_tiles
from tests.helpers import collect_sorted_rows
from tests.llm.helpers import (
    assert_matches_sql,
    reference_connected_components,
    add_conflicting_columns,
)

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(
    vectors: np.ndarray, cosines: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def make_embeddings_df(spark, vectors: np.ndarray):
    return spark.createDataFrame(list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA)


def test_counts_each_edge_once_in_and_around_dense_cluster(spark):
    rng = np.random.default_rng(0)
    base_vectors = normalize_vectors(rng.standard_normal((600, 32)))
    dense_cluster = make_vectors_at_cosine(
        base_vectors[[0] * 400],
        np.concatenate([rng.uniform(0.98, 1, 300), rng.uniform(0.85, 0.98, 100)]),
        rng,
    )
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                dense_cluster,
                make_vectors_at_cosine(
                    base_vectors[:200], rng.uniform(0.88, 0.95, 200), rng
                ),
            ]
        )
    )
    adjacency = (vectors @ vectors.T >= 0.9) & ~np.eye(len(vectors), dtype=bool)
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )

    scaled_df = make_embeddings_df(
        spark, vectors * rng.uniform(0.1, 9, (len(vectors), 1))
    )
    clusters_df = cluster_near_duplicate_vectors(
        scaled_df, leaf_size=48, sample_size=300, recall=1 - 1e-8
    )
    assert collect_sorted_rows(clusters_df) == [
        (vec_id, adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in roots.items()
    ]


def test_recall_just_above_threshold_with_deep_trees(spark):
    rng = np.random.default_rng(1)
    base_vectors = normalize_vectors(rng.standard_normal((2000, 64)))
    variants = make_vectors_at_cosine(
        base_vectors, np.where(np.arange(2000) < 1500, 0.9001, 0.8999), rng
    )
    clusters_df = cluster_near_duplicate_vectors(
        make_embeddings_df(spark, np.vstack([base_vectors, variants])),
        leaf_size=64,
        sample_size=500,
    )
    duplicates = collect_sorted_rows(
        clusters_df.filter("NOT kept"), "vec_id - 2000", "component_id", "n_links"
    )
    assert all(
        base_id == component_id < 1500 and n_links == 1
        for base_id, component_id, n_links in duplicates
    )
    assert len(duplicates) >= 0.99 * 1500


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 0.0]),
        (10, [1.0, 0.0]),
        (10, [1.0, 0.0]),
    ]
    rows += [(11, [1e200, 1e190]), (12, [1e-200]), (13, [-1.0, 0.0])]
    clusters_df = cluster_near_duplicate_vectors(
        add_conflicting_columns(
            spark.createDataFrame(rows, EMBEDDINGS_SCHEMA), "kept", "clique"
        )
    )
    assert collect_sorted_rows(clusters_df) == [
        (None, 0, None, True),
        *((vec_id, 0, vec_id, True) for vec_id in range(7)),
        *[(10, 2, 10, True)] * 2,
        (11, 2, 10, False),
        (12, 2, 10, False),
        (13, 0, 13, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        cluster_near_duplicate_vectors(
            spark.createDataFrame([], EMBEDDINGS_SCHEMA)
        ).collect()
        == []
    )


def test_tiles_have_bounded_size_and_skip_pairs_within_clique(spark):
    members_df = spark.range(3000).selectExpr(
        "id", "0L AS group", f"if(id < 150, {NO_CLIQUE}, 0) AS clique", "0.01D AS load"
    )

    def count_pairs(rows, n_left):
        n_pairs = n_left * (len(rows) - n_left) or n_left * (n_left - 1) // 2
        return {"n_rows": np.array([len(rows)]), "n_pairs": np.array([n_pairs])}

    tile_stats = collect_sorted_rows(
        map_tiles(members_df, count_pairs, "n_rows bigint, n_pairs bigint")
    )
    assert max(n_rows for n_rows, _ in tile_stats) < 250
    assert sum(n_pairs for _, n_pairs in tile_stats) == 150 * 149 // 2 + 150 * 2850


def test_sample_embeddings_match_reference_sql(spark, sample_data):
    assert_matches_sql(
        embedding_duplicates(spark, sample_data), sample_data, EMBEDDING_COMPONENTS
    )
