"""Tests for generic operators against brute-force results, on skewed data where one key has a third of the rows."""

import random
import statistics
from collections import Counter
from fractions import Fraction
from itertools import accumulate, groupby, pairwise, permutations

import numpy as np
import pytest

from reelhouse.operators import sequences
from reelhouse.operators.columns import drop_columns, rename_columns
from reelhouse.operators.components import connected_components
from reelhouse.operators.medians import compute_exact_medians
from reelhouse.operators.pagerank import team_pagerank, weighted_pagerank
from reelhouse.operators.ranking import keep_first, keep_last
from reelhouse.operators.similarity import find_nearest_neighbours
from reelhouse.operators.skew import TASK_ROWS_SETTING, Salting, salted_join
from tests.helpers import collect_sorted_rows


@pytest.fixture(scope="module")
def skewed() -> list[tuple]:
    """Return ``(key, place, value)`` rows with one hot key, many null keys and a long tail."""
    rng = random.Random(0)
    keys = (
        ["hot"] * 2000
        + [None] * 1000
        + [f"key {rng.randrange(900)}" for _ in range(3000)]
    )
    rng.shuffle(keys)
    return [
        (key, position, rng.choice([None, 1, 1, 1, rng.randrange(-500, 500)]))
        for position, key in enumerate(keys)
    ]


@pytest.fixture
def skewed_rows(spark, skewed):
    return spark.createDataFrame(
        random.Random(1).sample(skewed, len(skewed)), "key string, place int, value int"
    )


def group_by_key(rows: list[tuple]) -> dict:
    groups = {}
    for key, position, value in rows:
        groups.setdefault(key, []).append((position, value))
    return groups


def test_unknown_columns_raise_key_error(spark):
    with pytest.raises(KeyError, match="absent"):
        drop_columns(spark.range(1), "absent")
    with pytest.raises(KeyError, match="absent"):
        rename_columns(spark.range(1), {"absent": "other"})


def test_deduplication_keeps_whole_rows_without_filling_nulls(skewed, skewed_rows):
    groups = group_by_key(skewed)
    first_df = keep_first(skewed_rows, ["key"], ["place"], n="count(*)")
    assert set(collect_sorted_rows(first_df)) == {
        (key, *rows[0], len(rows)) for key, rows in groups.items()
    }
    last_df = keep_last(skewed_rows, ["key"], ["place"])
    assert set(collect_sorted_rows(last_df)) == {
        (key, *rows[-1]) for key, rows in groups.items()
    }


@pytest.mark.parametrize("group", [["key"], []], ids=["by key", "whole table"])
@pytest.mark.parametrize("task_rows", ["0", "6000"], ids=["sliced", "small"])
def test_window_functions_match_brute_force(
    skewed, skewed_rows, configure, group, task_rows
):
    configure(TASK_ROWS_SETTING, task_rows)
    result_df = sequences.with_window_columns(
        skewed_rows,
        group,
        ["place"],
        number=sequences.row_number(),
        so_far=sequences.running_sum("place"),
        lowest=sequences.running_min("coalesce(value, 0)"),
        total=sequences.group_sum("place"),
        before=sequences.lag_value("value"),
        after=sequences.lead_value("value"),
        first=sequences.first_in_group("value"),
    )
    expected = []
    for rows in group_by_key(
        skewed if group else [(None, *row[1:]) for row in skewed]
    ).values():
        positions, values = zip(*rows)
        running_mins = accumulate((value or 0 for value in values), min)
        window_rows = zip(
            positions,
            range(1, len(rows) + 1),
            accumulate(positions),
            running_mins,
            (None, *values),
            (*values[1:], None),
        )
        expected.extend((*row, sum(positions), values[0]) for row in window_rows)
    actual = collect_sorted_rows(
        result_df,
        "place",
        "number",
        "so_far",
        "lowest",
        "before",
        "after",
        "total",
        "first",
    )
    assert actual == sorted(expected)


def test_large_group_is_sorted_across_multiple_partitions(
    skewed_rows, as_if_large, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = sequences.with_window_columns(
        skewed_rows, [], ["place"], number=sequences.row_number()
    )
    partition_sizes = Counter(
        partition_id
        for partition_id, _ in collect_sorted_rows(
            numbered_df, "spark_partition_id()", "number"
        )
    )
    assert max(partition_sizes.values()) < 0.3 * partition_sizes.total()


def test_consecutive_runs_collapse_across_partition_boundaries(
    skewed, skewed_rows, as_if_large
):
    expected = []
    for rows in group_by_key(skewed).values():
        runs = [
            [position for position, _ in run]
            for _, run in groupby(rows, key=lambda row: row[1])
        ]
        padded = [[None], *runs, [None]]
        for previous_run, run, next_run in zip(padded, runs, padded[2:]):
            expected.append((run[0], len(run), previous_run[-1], next_run[0]))
    result_df = sequences.collapse_consecutive_runs(
        skewed_rows, ["key"], ["place"], "value"
    )
    assert collect_sorted_rows(
        result_df, "place", "run_length", "before.place", "after.place"
    ) == sorted(expected)


@pytest.mark.parametrize("column", ["place", "value"])
def test_exact_medians(skewed, skewed_rows, as_if_large, column):
    column_index = ["place", "value"].index(column)
    groups = {
        key: [row[column_index] for row in rows if row[column_index] is not None]
        for key, rows in group_by_key(skewed).items()
    }
    expected = {
        key: statistics.median(values) for key, values in groups.items() if values
    }
    assert (
        dict(collect_sorted_rows(compute_exact_medians(skewed_rows, "key", column)))
        == expected
    )


def test_salted_join_matches_unsalted_join(spark, skewed_rows, as_if_large):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("key 5", 2), ("unused", 3), (None, 4)], "key string, found int"
    )
    for how in ("inner", "left"):
        salted_df = salted_join(
            skewed_rows, lookup_df, "key", spread_by="place", max_rows=6000, how=how
        )
        assert collect_sorted_rows(salted_df) == collect_sorted_rows(
            skewed_rows.join(lookup_df, "key", how)
        )


def test_salting_distributes_hot_and_null_keys(skewed_rows, as_if_large):
    salting = Salting(skewed_rows, "key", 6000)
    salted_key_counts = Counter(
        collect_sorted_rows(salting.spread(skewed_rows, by="place"), *salting.join_on)
    )
    assert max(salted_key_counts.values()) < 200


@pytest.mark.parametrize("shuffled", [False, True])
def test_connected_components_handles_long_chains(spark, shuffled):
    chain = random.Random(0).sample(range(200), 200) if shuffled else list(range(200))
    star_edges = [(999, leaf) for leaf in range(300, 400)]
    edges_df = spark.createDataFrame(
        [*pairwise(chain), *star_edges, *star_edges, (500, 500)], "a long, b long"
    )
    expected = [(node, 0) for node in range(1, 200)] + [
        (node, 300) for node in [*range(301, 400), 999]
    ]
    assert collect_sorted_rows(connected_components(edges_df)) == expected


def test_pagerank_with_hub_node_matches_power_iteration(spark, as_if_large):
    rng = random.Random(0)
    weights = np.zeros((150, 150))
    for a, b in [(0, leaf) for leaf in range(1, 150)] + [
        rng.sample(range(150), 2) for _ in range(70)
    ]:
        weights[a, b] = weights[b, a] = rng.randint(1, 5)
    expected = np.full(150, 1 / 150)
    for _ in range(7):
        expected = 0.2 / 150 + 0.8 * weights @ (expected / weights.sum(axis=1))
    edges = [(int(a), int(b), float(weights[a, b])) for a, b in zip(*weights.nonzero())]
    ranks_df = weighted_pagerank(
        spark.createDataFrame(edges, "source long, node long, weight double"), 7, 0.8
    )
    assert [rank for _, _, rank in collect_sorted_rows(ranks_df)] == pytest.approx(
        expected, rel=1e-12
    )


@pytest.mark.parametrize(
    "max_paired_size", [4, 1], ids=["large teams pooled", "all teams pooled"]
)
def test_team_pagerank_matches_full_pairwise_expansion(
    spark, as_if_large, max_paired_size
):
    rng = random.Random(0)
    nodes = [-(2**63), *range(-70, 78), 2**63 - 1]
    teams = [
        list(range(100)),
        list(range(60, 140)),
        *([0, node] for node in range(90, 150)),
    ]
    teams += [rng.sample(range(150), rng.randint(2, 7)) for _ in range(40)]
    rows, weights = [], np.zeros((150, 150))
    for team_id, members in enumerate(teams):
        rows.append((team_id, [nodes[member] for member in members], rng.randint(1, 5)))
        for pair in permutations(members, 2):
            weights[pair] += rows[-1][2]
    expected = np.full(150, 1 / 150)
    for _ in range(3):
        expected = 0.2 / 150 + 0.8 * weights @ (expected / weights.sum(axis=1))

    teams_df = spark.createDataFrame(
        rows, "team long, members array<long>, weight long"
    )
    actual_nodes, degrees, ranks = zip(
        *collect_sorted_rows(team_pagerank(teams_df, 3, 0.8, max_paired_size))
    )
    assert (list(actual_nodes), list(degrees)) == (
        nodes,
        list(np.count_nonzero(weights, axis=1)),
    )
    assert ranks == pytest.approx(expected, rel=1e-12)


def test_team_pagerank_scales_to_billions_of_pairs(spark):
    # Two teams of 100,000 share half their members.
    start_ids_df = spark.range(0, 100_000, 50_000)
    teams_df = start_ids_df.selectExpr(
        "id AS team", "sequence(id, id + 99999) AS members", "1 AS weight"
    )
    ranks_df = team_pagerank(teams_df, 2, 0.85)
    assert collect_sorted_rows(ranks_df.groupBy("degree").count()) == [
        (99_999, 100_000),
        (149_999, 50_000),
    ]
    assert collect_sorted_rows(ranks_df, "sum(rank)") == [(pytest.approx(1),)]


@pytest.mark.parametrize("max_indexed_size", [10, 3])
def test_nearest_neighbours_match_brute_force_jaccard(spark, max_indexed_size):
    rng = random.Random(0)
    sets = [set(rng.sample(range(14), rng.randint(1, 6))) for _ in range(160)]
    sets += [{1, 2}] * 80 + [
        set(range(70)),
        set(range(5, 80)),
        {75},
        {-1},
        {-2, -3},
        {-3},
    ]
    tie_breakers = rng.sample(range(len(sets)), len(sets))
    expected = []
    for item, members in enumerate(sets):
        scores = {
            i: Fraction(len(members & other), len(members | other))
            for i, other in enumerate(sets)
            if members & other
        }
        neighbours = sorted(
            scores.keys() - {item}, key=lambda i: (-scores[i], tie_breakers[i])
        )[:3]
        expected.extend(
            (item, rank, i, float(scores[i]))
            for rank, i in enumerate(neighbours, start=1)
        )
    items_df = spark.createDataFrame(
        list(zip(range(len(sets)), map(sorted, sets), tie_breakers)),
        "item long, members array<long>, merit int",
    )
    assert (
        collect_sorted_rows(find_nearest_neighbours(items_df, 3, max_indexed_size))
        == expected
    )
