"""Test the top-k threshold algorithm against brute-force search."""

import math

import numpy as np
import pytest

from reelhouse.llm.queries import nearest_embeddings
from reelhouse.llm.queries_sql import HIGHEST_INNER_PRODUCTS
from reelhouse.llm.top_k import SortedLists, quantize, find_top_k_matches
from tests.helpers import collect_sorted_rows
from tests.llm.helpers import assert_matches_sql, add_conflicting_columns


def brute_force_top_k(vectors: list[list[int]], query_ids, k: int) -> list[tuple]:
    matches = []
    for query_id in query_ids:
        candidates = [
            (-math.sumprod(vectors[query_id], vector), vec_id)
            for vec_id, vector in enumerate(vectors)
            if vec_id != query_id
        ]
        matches += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(candidates)[:k], 1)
        ]
    return matches


@pytest.mark.parametrize("width, limit", [(1, 3), (3, 2), (24, 300), (4, 10**9)])
def test_sharded_search_is_exact_with_ties_and_scores_beyond_double_precision(
    spark, width, limit
):
    vectors = (
        np.random.default_rng(width).integers(-limit, limit + 1, (400, width)).tolist()
    )
    vectors_df = spark.createDataFrame(
        list(enumerate(vectors)), "vec_id bigint, embedding array<bigint>"
    )
    matches_df = find_top_k_matches(
        vectors_df.filter("vec_id % 7 = 0"), vectors_df, 5, shard_rows=90, block_rows=16
    )
    assert collect_sorted_rows(matches_df) == brute_force_top_k(
        vectors, range(0, 400, 7), 5
    )


def test_search_terminates_early_when_threshold_is_met():
    vectors = np.rint(np.random.default_rng(0).standard_normal((20_000, 3)) * 1000)
    matches, n_scores = SortedLists(np.arange(20_000), vectors).search(
        np.arange(4), vectors[:4], 5
    )
    expected = brute_force_top_k(vectors.astype(int).tolist(), range(4), 5)
    assert matches["vec_id"].to_pylist() == [vec_id for _, _, vec_id, _ in expected]
    assert n_scores < 0.2 * 4 * 20_000


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    rows = [
        (0, [0.5, -0.001]),
        (1, [1.0]),
        (1, [1.0]),
        (2, []),
        (3, None),
        (4, [1.0, None]),
        (5, [float("inf"), 0.0]),
    ]
    rows += [(6, [float("nan"), 1.0]), (None, [9.0, 9.0])]
    vectors_df = spark.createDataFrame(rows, "vec_id int, embedding array<float>")
    quantized_df = quantize(add_conflicting_columns(vectors_df, "score", "shard"))
    assert collect_sorted_rows(
        find_top_k_matches(quantized_df.filter("vec_id IN (0, 3)"), quantized_df, 5)
    ) == [(0, 1, 1, 128 * 256), (0, 2, 2, 0)]
    assert find_top_k_matches(quantized_df, quantized_df.limit(0), 5).collect() == []
    assert find_top_k_matches(quantized_df.limit(0), quantized_df, 5).collect() == []


def test_nearest_embeddings_match_sql_on_sample_data(spark, sample_data):
    assert_matches_sql(
        nearest_embeddings(spark, sample_data), sample_data, HIGHEST_INNER_PRODUCTS
    )
