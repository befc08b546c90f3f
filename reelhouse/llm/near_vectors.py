"""Near-duplicate detection for embeddings using a random-projection forest.

Every vector is routed through every tree. Vectors in the same leaf are compared by exact cosine
similarity, and the resulting edges are merged into connected components. Pairs are never shuffled:
an edge is counted only in the first leaf its two vectors share, which a task can determine locally.

A dense cluster of duplicates would produce a quadratic number of pairs. Such clusters are detected
in a sample. By the triangle inequality, all vectors within half the threshold angle of a centroid
form a clique. Its members are compared with the other vectors in their leaves but not with each other.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.sql import to_aliased_columns
from reelhouse.llm.forest import SpillTree, build_forest
from reelhouse.llm.links import resolve_components
from reelhouse.llm.text import lengths_to_offsets, to_list_array
from reelhouse.llm.tiles import (
    NO_CLIQUE,
    min_id_per_component,
    map_tiles,
    get_tile_slices,
    find_component_roots,
)
from reelhouse.llm.vectors import IS_FINITE, l2_normalize
from reelhouse.storage import InterimTable, materialize

_LEAF_BITS = 44
_MIN_DENSE_CLUSTER_SAMPLES = 8
_ROWS_PER_BATCH = 1024
_PAIRS_PER_BATCH = 2**16
_EDGE_COUNT_SCHEMA = "id bigint, n_links bigint, reaches bigint"


def cluster_near_duplicate_vectors(
    embeddings: DataFrame,
    *,
    threshold: float = 0.9,
    recall: float = 0.999,
    leaf_size: int = 1024,
    spill: float = 0.1,
    sample_size: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicate embeddings, returning one row per input row.

    The output columns are ``vec_id``, ``n_links``, ``component_id`` (the minimum id in the connected
    component) and ``kept``.

    Two vectors share an edge only if the double-precision cosine similarity of their ``embedding`` is
    at least ``threshold``. A pair at the threshold is found with probability ``recall``, which determines
    the number of trees; more similar pairs are more likely to be found. ``spill`` is the fraction of a
    node's vectors routed to both children. Splits are fitted on at most ``sample_size`` vectors, but all
    vectors are indexed.

    Vectors that are null, empty, zero or contain a null or non-finite value have no edges. Rows with a
    null id also have no edges, and are kept with a null component. Rows with the same id are deduplicated
    to the minimum vector and all receive its result. Shorter vectors are zero-padded. Other columns are
    ignored, and empty input produces empty output.
    """
    input_df = embeddings.selectExpr("bigint(vec_id) AS id", "embedding")
    valid_df = input_df.filter(
        f"id IS NOT NULL AND {IS_FINITE} AND exists(embedding, x -> x != 0)"
    )
    with InterimTable(
        valid_df.groupBy("id").agg(*to_aliased_columns(embedding="min(embedding)"))
    ) as vectors:
        n_vectors, n_dims = vectors.selectExpr(
            "count(*)", "max(size(embedding))"
        ).first()
        edge_counts = input_df.sparkSession.createDataFrame([], _EDGE_COUNT_SCHEMA)
        if n_vectors:
            sample = l2_normalize(
                _sample_vectors(vectors, n_vectors, sample_size, seed), n_dims
            )
            # The epsilon prevents rounding errors from linking vectors on opposite sides of a clique.
            radius = math.cos(math.acos(threshold) / 2) + 1e-9
            distinct, centroids = _deduplicate_sample(sample, radius)
            trees = build_forest(
                distinct,
                n_vectors,
                threshold=threshold,
                recall=recall,
                leaf_size=leaf_size,
                spill=spill,
                seed=seed,
            )
            forest = input_df.sparkSession.sparkContext.broadcast(
                [tuple(tree) for tree in trees]
            )
            with InterimTable(
                _route_to_leaves(vectors, forest, centroids, radius)
            ) as routed_df:
                leaf_edge_counts = _count_leaf_edges(
                    routed_df, forest, n_dims, threshold, leaf_size
                )
                edge_counts = materialize(
                    leaf_edge_counts.unionByName(_count_clique_edges(routed_df))
                )

    components = resolve_components(edge_counts.selectExpr("id AS a", "reaches AS b"))
    degrees = edge_counts.groupBy("id").agg(*to_aliased_columns(n_links="sum(n_links)"))
    joined_df = (
        input_df.select("id")
        .join(degrees, "id", "left")
        .join(components.toDF("id", "root"), "id", "left")
    )
    return joined_df.selectExpr(
        "id AS vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(root, id) AS component_id",
        "root IS NULL AS kept",
    )


def _sample_vectors(
    vectors: DataFrame, n_vectors: int, size: int, seed: int
) -> pa.Array:
    sample_df = vectors.selectExpr(
        "*", f"pmod(xxhash64({seed}, id), {n_vectors}) AS draw"
    ).filter(f"draw < {size}")
    return (
        sample_df.orderBy("draw", "id")
        .limit(size)
        .toArrow()["embedding"]
        .combine_chunks()
    )


def _deduplicate_sample(
    sample: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return one representative per cluster in the sample, and the centroids of the dense clusters.

    Deduplicating prevents dense clusters from biasing the tree splits.
    """
    starts = range(0, len(sample), _ROWS_PER_BATCH // 4)
    masks = (
        sample[i : i + starts.step] @ sample[: i + starts.step].T
        >= min(radius, 1 - 1e-9)
        for i in starts
    )
    labels = np.concatenate([is_close.argmax(axis=1) for is_close in masks])
    representatives, sizes = np.unique(labels, return_counts=True)
    sums = np.zeros_like(sample)
    np.add.at(sums, labels, sample)
    dense_sums = sums[representatives[sizes >= _MIN_DENSE_CLUSTER_SAMPLES]]
    return sample[representatives], dense_sums / np.linalg.norm(
        dense_sums, axis=1, keepdims=True
    )


def _route_to_leaves(
    vectors: DataFrame, forest: Broadcast, centroids: np.ndarray, radius: float
) -> DataFrame:
    """Add each vector's ``clique`` and ``leaves`` columns. Leaf ids are unique across all trees."""

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [SpillTree(*tree) for tree in forest.value]
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                rows = batch.slice(start, _ROWS_PER_BATCH)
                normalized = l2_normalize(rows["embedding"], centroids.shape[1])
                # argmax selects the first column (NO_CLIQUE) when no centroid is within the radius.
                clique = (
                    np.column_stack(
                        [np.full(len(normalized), radius), normalized @ centroids.T]
                    ).argmax(axis=1)
                    + NO_CLIQUE
                )
                routes = [tree.leaves(normalized) for tree in trees]
                row_indices = np.concatenate([indices for indices, _ in routes])
                leaves = np.concatenate(
                    [
                        tree_id << _LEAF_BITS | leaf
                        for tree_id, (_, leaf) in enumerate(routes)
                    ]
                )
                leaves_by_row = to_list_array(
                    leaves[np.argsort(row_indices, kind="stable")],
                    lengths_to_offsets(np.bincount(row_indices)),
                )
                yield rows.append_column(
                    "clique", pa.array(clique, pa.int32())
                ).append_column("leaves", leaves_by_row)

    return vectors.mapInArrow(
        route_batches, f"{vectors.schema.toDDL()}, clique int, leaves array<bigint>"
    )


def _count_leaf_edges(
    routed_df: DataFrame,
    forest: Broadcast,
    n_dims: int,
    threshold: float,
    leaf_size: int,
) -> DataFrame:
    def count_tile_edges(rows: pa.RecordBatch, n_left: int) -> dict[str, np.ndarray]:
        ids = rows["id"].to_numpy()
        normalized = l2_normalize(rows["embedding"], n_dims)
        left, right = get_tile_slices(len(rows), n_left)
        adjacency = normalized[left] @ normalized[right].T >= threshold
        adjacency = np.triu(adjacency, 1) if left == right else adjacency
        pairs = np.argwhere(adjacency)
        for start in range(0, len(pairs), _PAIRS_PER_BATCH):
            batch = pairs[start : start + _PAIRS_PER_BATCH]
            adjacency[*batch.T] = _is_first_shared_leaf(
                rows["group"][0].as_py(),
                forest.value,
                normalized,
                batch + [0, right.start],
            )

        degrees = np.zeros(len(rows), np.int64)
        degrees[left] += adjacency.sum(axis=1)
        degrees[right] += adjacency.sum(axis=0)
        component_ids = min_id_per_component(
            ids, find_component_roots(adjacency, len(rows))
        )
        return {
            "id": ids[degrees > 0],
            "n_links": degrees[degrees > 0],
            "reaches": component_ids[degrees > 0],
        }

    # A block holds twice the leaf size, so only oversized leaves that the tree could not split are subdivided.
    members = routed_df.selectExpr(
        "* EXCEPT (leaves)", "explode(leaves) AS group", f"1D / {2 * leaf_size} AS load"
    )
    return map_tiles(members, count_tile_edges, _EDGE_COUNT_SCHEMA)


def _is_first_shared_leaf(
    leaf_id: int, trees: list[tuple], normalized: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    """Return a mask of the row pairs that share no leaf with an id lower than ``leaf_id``."""
    is_first = np.ones(len(pairs), bool)
    for tree_id in range((leaf_id >> _LEAF_BITS) + 1):
        if len(remaining := np.flatnonzero(is_first)):
            pair_indices, shared_leaves = SpillTree(*trees[tree_id]).shared_leaves(
                normalized, *pairs[remaining].T
            )
            is_first[
                remaining[
                    pair_indices[(tree_id << _LEAF_BITS | shared_leaves) < leaf_id]
                ]
            ] = False
    return is_first


def _count_clique_edges(routed_df: DataFrame) -> DataFrame:
    members = routed_df.filter(f"clique != {NO_CLIQUE}")
    # Safe to broadcast: each clique has several sampled vectors, so the sample size bounds the clique count.
    cliques = members.groupBy("clique").agg(
        *to_aliased_columns(n_links="count(*) - 1", reaches="min(id)")
    )
    return members.join(F.broadcast(cliques), "clique").select(
        "id", "n_links", "reaches"
    )
