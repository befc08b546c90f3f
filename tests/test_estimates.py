"""Tests that compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from reelhouse.operators.sketches import (
    build_bloom_filter,
    find_frequent_keys,
    might_contain,
)
from reelhouse.plans import estimates
from reelhouse.plans.feed_sql import DELIVERIES
from reelhouse.sinks.published import publish_table, read_published
from tests.helpers import collect_sorted_rows, run_sql
from tests.made_up_tables import update, write_tables

VALID_ROWS = f"{DELIVERIES} WHERE id_movies IS NOT NULL"


@pytest.fixture(params=["sample_data", "odd_data", "empty_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def test_profit_quantile_rank_error_is_within_one_percent(spark, data):
    sql = "SELECT id_genres, list_sort(list(revenue - budget)) FROM stored_genres JOIN stored_movies USING (id_movies)"
    profits = dict(run_sql(data, f"{sql} GROUP BY 1")[1])
    rows = collect_sorted_rows(estimates.approx_profit_quantiles(spark, data))
    assert [row[:2] for row in rows] == [
        (genre, pct) for genre in sorted(profits) for pct in estimates.PERCENTILES
    ]
    for genre, pct, n_movies, profit in rows:
        assert n_movies == len(profits[genre]) and profit in profits[genre]
        assert bisect_left(profits[genre], profit) <= (pct + 1) / 100 * n_movies + 1
        assert bisect_right(profits[genre], profit) >= (pct - 1) / 100 * n_movies - 1


def test_changed_movie_estimates_are_within_five_percent(spark, data):
    counts_sql = f"count(*), count(DISTINCT id_movies) FROM {VALID_ROWS}"
    _, exact = run_sql(
        data,
        f"""SELECT 'day', utc::DATE, {counts_sql} GROUP BY 2
        UNION ALL SELECT 'week', date_trunc('week', utc)::DATE, {counts_sql} GROUP BY 2
        UNION ALL SELECT 'total', min(utc)::DATE, {counts_sql} HAVING count(*) > 0""",
    )
    for actual, expected in zip(
        collect_sorted_rows(estimates.approx_changed_movies(spark, data)),
        sorted(exact),
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert abs(actual[3] - expected[3]) <= max(2, 0.05 * expected[3])


def test_estimates_ignore_row_order_duplicates_and_leading_zeros(spark, tmp_path):
    clean = [
        update(movie_id, movie_id, minute=movie_id / 20) for movie_id in range(40_000)
    ]
    noisy = [{**row, "id": "00" + row["id"]} for row in clean[::-1] + clean[::3]]
    clean_estimates, noisy_estimates = (
        collect_sorted_rows(
            estimates.approx_changed_movies(
                spark, write_tables(data_dir, movie_updates=rows)
            ).drop("n_rows")
        )
        for data_dir, rows in [(tmp_path / "plain", clean), (tmp_path / "noisy", noisy)]
    )
    assert clean_estimates == noisy_estimates
    assert [n for kind, _, n in clean_estimates if kind == "total"] == [
        pytest.approx(40_000, rel=0.05)
    ]


def test_sketches_from_separate_runs_can_be_merged(spark, tmp_path):
    sketches = []
    for day, movie_ids in enumerate([(1, 2, 3), (3, 4)]):
        updates = [
            update(10 * day + movie_id, movie_id, minute=1440 * day)
            for movie_id in movie_ids
        ]
        data_dir = write_tables(tmp_path / str(day), movie_updates=updates)
        estimates.approx_changed_movies(spark, data_dir, output=data_dir)
        sketches.append(read_published(spark, f"{data_dir}/changed_movies"))
    merged = estimates.changed_movies_by_period(sketches[0].union(sketches[1]))
    assert collect_sorted_rows(
        merged.filter("period_kind = 'week'"), "n_rows", "n_movies"
    ) == [(5, 4)]


def test_hot_movie_counts_are_within_error_bounds(spark, data):
    exact = Counter(
        dict(
            run_sql(data, f"SELECT id_movies, count(*) FROM {VALID_ROWS} GROUP BY 1")[1]
        )
    )
    rows = collect_sorted_rows(estimates.approx_hot_movies(spark, data))
    total = exact.total()
    assert {movie_id for movie_id, n in exact.items() if n >= total / 10_000} <= {
        row[0] for row in rows
    }
    for movie_id, n_rows, total_rows in rows:
        assert total_rows == total and exact[movie_id] >= total / 20_000
        assert abs(n_rows - exact[movie_id]) <= total / 20_000


def test_frequent_key_counts_stay_within_error_bounds_above_sketch_capacity(spark):
    # Of two million rows, key 0 has 600,000, 100 keys have 200 each, 100 keys have 99 each, and the rest are unique.
    skewed_df = spark.range(2_000_000).selectExpr(
        """CASE WHEN id < 600000 THEN 0 WHEN id < 620000 THEN 1 + id % 100
        WHEN id < 629900 THEN 200 + id % 100 ELSE id END AS key"""
    )
    counts = dict(
        collect_sorted_rows(
            find_frequent_keys(skewed_df, "key", 10_000), "key", "n_rows"
        )
    )
    assert counts == pytest.approx(
        {0: 600_000, **dict.fromkeys(range(1, 101), 200)}, abs=100
    )


def test_new_id_screen_never_flags_stored_movie_as_new(spark, data):
    is_stored_sql = "id_movies IN (SELECT id_movies FROM stored_movies)"
    sql = f"SELECT id_movies, count(DISTINCT update_id), {is_stored_sql} FROM {VALID_ROWS} GROUP BY 1 ORDER BY 1"
    _, exact = run_sql(data, sql)
    rows = collect_sorted_rows(estimates.approx_new_id_screen(spark, data))
    assert [row[:2] for row in rows] == [row[:2] for row in exact]
    confusion_matrix = Counter(
        (expected[2], actual[2]) for expected, actual in zip(exact, rows)
    )
    assert set(confusion_matrix) <= {(True, True), (False, False), (False, True)}
    assert confusion_matrix[False, True] <= 0.02 * confusion_matrix[False, False] + 3


def test_full_bloom_filter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    bloom_filter = publish_table(
        build_bloom_filter(spark.range(0, 600_000, 2), "id"), str(tmp_path)
    )
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("*") if path.is_file())
        < 3 * 300_000
    )
    probed = might_contain(spark.range(600_000), "id", bloom_filter, "found")
    true_positives, false_positives = probed.selectExpr(
        "count_if(found AND id % 2 = 0)", "count_if(found AND id % 2 = 1)"
    ).first()
    assert true_positives == 300_000 and false_positives < 0.005 * 300_000
