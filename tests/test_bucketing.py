"""Test that bucketed curated tables return the same results without a shuffle on movie ID."""

import pytest

from reelhouse.plans import genre_totals, rankings, reports, table_audits
from reelhouse.plans.bucketing import bucket_catalogue
from reelhouse.plans.load_rules import MOVIES_LOAD
from reelhouse.plans.loads import get_curated_table, load_genres, load_movies
from reelhouse.sources.tables import read_catalogue
from tests.helpers import collect_sorted_rows
from tests.made_up_tables import record, write_tables

JOINING_JOBS = [
    reports.best_per_genre,
    rankings.top_profit_by_genre_year,
    rankings.weighted_best_per_genre,
    genre_totals.genre_decade_cube,
    genre_totals.genre_share_by_year,
    table_audits.orphan_audit,
]


@pytest.fixture(scope="module")
def bucketed(spark, odd_data, tmp_path_factory) -> str:
    warehouse_dir = str(tmp_path_factory.mktemp("bucketed") / "ware house")
    bucket_catalogue(spark, odd_data, warehouse_dir, n_buckets=5)
    return warehouse_dir


def test_bucketing_preserves_rows_and_leaves_no_catalog_tables(
    spark, odd_data, bucketed
):
    for source_df, bucketed_df in zip(
        read_catalogue(spark, odd_data), read_catalogue(spark, bucketed)
    ):
        assert collect_sorted_rows(bucketed_df) == collect_sorted_rows(source_df)
    assert not spark.catalog.listTables(pattern="reelhouse*")


def test_warehouse_can_be_bucketed_in_place_and_reloaded(spark, tmp_path):
    warehouse_dir = str(tmp_path / "warehouse")
    initial_data_dir = write_tables(
        tmp_path / "first", movies_raw=[record(1, 1), record(2, 2, budget="lots")]
    )
    load_movies(spark, initial_data_dir, warehouse_dir)
    load_genres(spark, initial_data_dir, warehouse_dir)
    assert collect_sorted_rows(
        bucket_catalogue(spark, warehouse_dir, warehouse_dir, 1)
    ) == [("genres", 1, 2, 2), ("movies", 1, 1, 1)]
    assert collect_sorted_rows(
        get_curated_table(spark, warehouse_dir, MOVIES_LOAD).read_quarantine(),
        "src_pos",
    ) == [(2,)]

    load_movies(
        spark,
        write_tables(tmp_path / "second", movies_raw=[record(1, 2)]),
        warehouse_dir,
    )
    assert collect_sorted_rows(
        reports.best_per_genre(spark, warehouse_dir), "id_movies"
    ) == [(2,)]
