"""Exact top-k inner-product search using the threshold algorithm of Fagin, Lotem and Naor (2003).

Candidates are hash-partitioned into shards and queries into blocks, and a task searches one shard for
one block. It sorts the shard by each dimension and scans the sorted lists in lockstep, in the direction
given by the sign of each query component. The last values read bound the score of every unseen row, so a
query stops once its k-th best score exceeds that threshold. The per-shard top-k results are then merged.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelhouse.llm.tiles import iter_key_groups
from reelhouse.llm.vectors import IS_FINITE, to_padded_matrix
from reelhouse.operators.skew import get_shuffle_partitions

_QUERIES_PER_BATCH = 128
_INT64_INFO = np.iinfo(np.int64)


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and ``embedding``, with each component x quantized to the integer floor(scale * x).

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    quantized_expr = f"transform(embedding, x -> floor({scale} * double(x)))"
    return embeddings.filter(IS_FINITE).selectExpr(
        "vec_id", f"{quantized_expr} AS embedding"
    )


def find_top_k_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    shard_rows: int = 8192,
    block_rows: int = 8192,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and an integer ``embedding``, as produced by ``quantize``. The score is the
    exact inner product, clamped to the range of a long. Ties go to the lower ``vec_id``, and a query never
    matches its own id. A task holds one shard and one block in memory, regardless of the vector values.

    Rows with a null id, vector or component are dropped. Duplicate ids keep the lexicographically
    smallest vector. Shorter vectors are zero-padded. Other columns are ignored, and the result is
    empty if either input is empty.
    """
    deduplicated = [_deduplicate_by_id(df) for df in (queries, candidates)]
    shapes = [
        df.selectExpr("count(*)", "max(size(embedding))").first()
        for df in (queries, candidates)
    ]
    n_blocks, n_shards = (
        math.ceil(max(n, 1) / size)
        for (n, _), size in zip(shapes, (block_rows, shard_rows))
    )
    width = max(1, *(size or 0 for _, size in shapes))

    def assign_tiles(
        df: DataFrame, key: str, n_buckets: int, other_key: str, n_replicas: int
    ) -> DataFrame:
        tile_exprs = (
            f"int(pmod(xxhash64(vec_id), {n_buckets})) AS {key}",
            f"explode(sequence(0, {n_replicas - 1})) AS {other_key}",
        )
        return df.selectExpr("*", f"{key == 'block'} AS is_query", *tile_exprs)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in iter_key_groups(batches, "shard", "block"):
            n_candidates = tile["is_query"].false_count
            ids = tile["vec_id"].to_numpy()
            vectors = _to_exact_dtype(to_padded_matrix(tile["embedding"], width))
            index = SortedLists(ids[:n_candidates], vectors[:n_candidates])
            for i in range(
                n_candidates, len(tile) if n_candidates else 0, _QUERIES_PER_BATCH
            ):
                matches, _ = index.search(
                    ids[i : i + _QUERIES_PER_BATCH],
                    vectors[i : i + _QUERIES_PER_BATCH],
                    k,
                )
                yield matches

    tiles = assign_tiles(
        deduplicated[0], "block", n_blocks, "shard", n_shards
    ).unionByName(assign_tiles(deduplicated[1], "shard", n_shards, "block", n_blocks))
    tiles = tiles.repartition(
        get_shuffle_partitions(queries.sparkSession), "shard", "block"
    )
    shard_top_k = tiles.sortWithinPartitions(
        "shard", "block", "is_query", "vec_id"
    ).mapInArrow(search_partition, "query_id bigint, vec_id bigint, score bigint")
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return shard_top_k.selectExpr("query_id", rank_expr, "vec_id", "score").filter(
        f"rank <= {k}"
    )


class SortedLists:
    """Per-dimension sorted index over one shard, whose rows must be in ascending id order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids, self._vectors = ids, vectors
        self._rising = np.argsort(vectors, axis=0)
        self._values = np.take_along_axis(vectors, self._rising, axis=0)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[pa.RecordBatch, int]:
        """Return the top ``k`` rows for each query and the number of scores computed.

        The scan depth doubles at each step. A row reached by any active query is scored for all active
        queries in one matrix product, which can only make them terminate earlier.
        """
        n_rows = len(self._ids)
        scores = np.full((len(queries), k), -np.inf, queries.dtype)
        indices = np.full((len(queries), k), n_rows)
        is_seen = np.zeros(n_rows, bool)
        active = np.arange(len(queries))
        depth = n_scores = 0
        while len(active) and not is_seen.all():
            active_queries = queries[active]
            next_depth = min(2 * depth + 1, n_rows)
            is_scanned = np.zeros(n_rows, bool)
            is_scanned[
                self._rising[::-1][depth:next_depth, (active_queries >= 0).any(axis=0)]
            ] = True
            is_scanned[
                self._rising[depth:next_depth, (active_queries < 0).any(axis=0)]
            ] = True
            new_indices = np.flatnonzero(is_scanned & ~is_seen)
            is_seen[new_indices], depth = True, next_depth

            products = active_queries @ self._vectors[new_indices].T
            products[query_ids[active, None] == self._ids[new_indices]] = -np.inf
            n_scores += products.size
            scores[active], indices[active] = _select_top_k(
                np.hstack([scores[active], products]),
                np.hstack(
                    [indices[active], np.broadcast_to(new_indices, products.shape)]
                ),
                k,
            )
            # An unseen row tied with the k-th score might have a lower id, so the bound must be strictly exceeded.
            bound = np.maximum(
                active_queries * self._values[-depth],
                active_queries * self._values[depth - 1],
            ).sum(axis=1)
            active = active[scores[active, -1] <= bound]

        query_idx, rank_idx = np.nonzero(scores > -np.inf)
        clipped = np.clip(
            scores[query_idx, rank_idx], _INT64_INFO.min, _INT64_INFO.max
        ).astype(np.int64)
        matches = {
            "query_id": query_ids[query_idx],
            "vec_id": self._ids[indices[query_idx, rank_idx]],
            "score": clipped,
        }
        return pa.record_batch(matches), n_scores


def _select_top_k(
    scores: np.ndarray, indices: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's ``k`` highest scores and their row indices, breaking ties by lower index."""
    query_idx, col_idx = np.nonzero(scores >= np.partition(scores, -k, axis=1)[:, [-k]])
    scores = scores[query_idx, col_idx]
    indices = indices[query_idx, col_idx]
    query_offsets = np.flatnonzero(np.diff(query_idx, prepend=-1))
    selected = np.lexsort((indices, -scores, query_idx))[
        query_offsets[:, None] + np.arange(k)
    ]
    return scores[selected], indices[selected]


def _to_exact_dtype(vectors: np.ndarray) -> np.ndarray:
    """Cast integer vectors to float64 if all inner products stay exact, otherwise to Python integers."""
    doubles = vectors.astype(np.float64)
    return (
        doubles
        if np.abs(doubles).max() ** 2 * vectors.shape[1] < 2**53
        else vectors.astype(object)
    )


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    valid = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<bigint>) AS embedding"
    )
    valid = valid.filter("vec_id IS NOT NULL AND forall(embedding, x -> x IS NOT NULL)")
    return valid.groupBy("vec_id").agg({"embedding": "min"}).toDF("vec_id", "embedding")
