"""Tests for catalogue history, using a synthetic change feed small enough to verify by hand."""

from datetime import date

import pytest

from reelhouse.plans.feed import reverted_edits
from reelhouse.plans.timeline import (
    catalogue_growth,
    movies_as_of,
    weekly_genre_leaders,
)
from tests.helpers import collect_sorted_rows
from tests.made_up_tables import (
    format_record_list,
    make_stored_genre,
    make_stored_movie,
    update,
    write_tables,
)

MINUTES_PER_DAY = 24 * 60


@pytest.fixture(scope="module")
def story(tmp_path_factory) -> str:
    """Write tables where the top movie is deleted in week 2 and restored in week 4, and a new movie changes genre."""
    return write_tables(
        tmp_path_factory.mktemp("story"),
        stored_movies=[
            make_stored_movie(1, vote_average=9.0),
            make_stored_movie(2, vote_average=8.0),
        ],
        stored_genres=[make_stored_genre(10, 1), make_stored_genre(10, 2)],
        movie_updates=[
            update(1, 3, minute=0, genres=format_record_list(10)),
            update(2, 1, minute=7 * MINUTES_PER_DAY, deleted=True),
            update(
                3,
                3,
                minute=7 * MINUTES_PER_DAY,
                budget="lots",
                genres=format_record_list(20),
            ),
            update(4, 99, minute=7 * MINUTES_PER_DAY, deleted=True),
            update(
                5,
                "001",
                minute=21 * MINUTES_PER_DAY,
                vote_average="8.5",
                genres=format_record_list(10),
            ),
            update(6, 3, minute=21 * MINUTES_PER_DAY, vote_average="10", genres="junk"),
        ],
    )


def test_weekly_leaders_apply_movie_and_genre_updates_independently(spark, story):
    assert collect_sorted_rows(
        weekly_genre_leaders(spark, story).drop("title", "vote_count")
    ) == [
        (date(2024, 1, 1), 10, 1, 9.0, 3),
        (date(2024, 1, 8), 10, 2, 8.0, 1),
        (date(2024, 1, 8), 20, 3, 6.5, 1),
        (date(2024, 1, 22), 10, 1, 8.5, 2),
        (date(2024, 1, 22), 20, 3, 10.0, 1),
    ]


def test_growth_ignores_invalid_updates_and_deletes_of_unknown_movies(spark, story):
    assert collect_sorted_rows(catalogue_growth(spark, story)) == [
        (date(2024, 1, 1), 1, 0, 0, 3),
        (date(2024, 1, 8), 0, 1, 0, 2),
        (date(2024, 1, 22), 1, 0, 1, 3),
    ]


def test_movies_as_of_excludes_last_day_by_default(spark, story):
    assert collect_sorted_rows(
        movies_as_of(spark, story), "id_movies", "update_id"
    ) == [(2, None), (3, 1)]


def test_reverted_edits_include_only_changes_undone_within_one_day(spark, tmp_path):
    updates = [
        update(1, 1, minute=0),
        update(2, 1, minute=1, title="Defaced", budget="1"),
        update(3, 1, minute=1 + MINUTES_PER_DAY),
        update(4, 1, minute=3 * MINUTES_PER_DAY, deleted=True),
        update(5, 1, minute=3 * MINUTES_PER_DAY),
        update(6, 1, minute=5 * MINUTES_PER_DAY, title="Lasting"),
        update(7, 1, minute=6 * MINUTES_PER_DAY + 1),
    ]
    reverted_df = reverted_edits(
        spark, write_tables(tmp_path, movie_updates=updates * 2)
    )
    assert collect_sorted_rows(
        reverted_df, "update_id", "changed_cells", "reverted_by"
    ) == [
        (2, "title,budget", 3),
        (4, "is_deleted", 5),
    ]
