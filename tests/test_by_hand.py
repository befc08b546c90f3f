"""Small synthetic test cases with hand-computed expected results, independent of the DuckDB reference queries."""

from datetime import date

import pytest

from reelhouse.layout import EXPORT_COLUMNS, RAW_COLUMNS, STANDARD_HEADER
from reelhouse.plans.companies import company_leaderboard
from reelhouse.plans.export_audits import check_constraints
from reelhouse.plans.feed import (
    feed_lateness,
    movie_history,
    reverted_edits,
    weekly_vote_gainers,
)
from reelhouse.plans.genre_totals import genre_share_by_year
from reelhouse.plans.landing import strict_load_verdicts
from reelhouse.plans.reconciliation import (
    load_funnel,
    refresh_diff,
    rejected_rows,
    repeated_id_conflicts,
)
from reelhouse.plans.refresh import full_refresh
from reelhouse.plans.repairs import recovered_movies
from reelhouse.plans.series import sequel_results
from reelhouse.plans.source_audits import fetch_outages
from tests.helpers import collect_sorted_rows
from tests.made_up_tables import (
    START,
    format_export,
    fetch,
    record,
    format_record_list,
    make_stored_genre,
    make_stored_movie,
    update,
    write_tables,
)

DAY, WEEK = 24 * 60, 7 * 24 * 60


def minutes(column: str) -> str:
    return f"(unix_seconds({column}) - {int(START.timestamp())}) DIV 60"


@pytest.fixture
def rule_breakers(tmp_path) -> str:
    """Write raw records, most of which violate two validation rules. The first failed rule must be reported."""
    raw = [
        record(1, "x", title="NA", genres=None),
        record(2, "[]", revenue="01/01/2001"),
        record(3, 3, revenue="01/01/2001", genres="[]"),
        record(4, "-4", budget="lots"),
        record(5, 5, budget="lots", release_date="2001", genres="junk"),
        record(
            6,
            6,
            release_date="2001",
            vote_count="many",
            genres=format_record_list(2**40, 2**40),
        ),
        record(7, 7, vote_count="many", budget="900", genres=format_record_list(2**40)),
        record(8, 8, budget="900"),
        record(9, "08", title="x" * 256, genres="junk"),
        record(10, 8, title="y" * 256),
        record(11, 5),
    ]
    return write_tables(tmp_path, movies_raw=raw)


def test_rejected_rows_report_first_failed_rule(spark, rule_breakers):
    assert collect_sorted_rows(rejected_rows(spark, rule_breakers)) == [
        ("genres", 1, "x", "missing", False, None),
        ("genres", 2, "[]", "sentinel", False, None),
        ("genres", 3, "3", "sentinel", False, None),
        ("genres", 4, "-4", "bad_id", False, None),
        ("genres", 5, "5", "bad_list", True, None),
        ("genres", 6, "6", "repeated_genre", True, None),
        ("genres", 7, "7", "over_limit", True, None),
        ("genres", 9, "08", "repeated_id", False, 8),
        ("genres", 10, "8", "repeated_id", False, 8),
        ("genres", 11, "5", "repeated_id", False, 5),
        ("movies", 1, "x", "missing", False, None),
        ("movies", 2, "[]", "bad_id", False, None),
        ("movies", 3, "3", "date_in_revenue", False, None),
        ("movies", 4, "-4", "bad_id", False, None),
        ("movies", 5, "5", "bad_number", True, None),
        ("movies", 6, "6", "bad_date", False, None),
        ("movies", 7, "7", "bad_count", True, None),
        ("movies", 8, "8", "zero_profit", False, None),
        ("movies", 9, "08", "over_limit", True, None),
        ("movies", 10, "8", "repeated_id", False, 9),
    ]


def test_load_funnel_accounts_for_every_record(spark, rule_breakers):
    funnel = collect_sorted_rows(
        load_funnel(spark, rule_breakers), "target", "stage_no", "n_removed", "n_left"
    )
    genres = [row[2:] for row in funnel[:8]]
    movies = [row[2:] for row in funnel[8:]]
    assert genres == [(0, 11), (1, 10), (2, 8), (1, 7), (3, 4), (1, 3), (1, 2), (1, 1)]
    assert movies == [
        (0, 11),
        (1, 10),
        (2, 8),
        (1, 7),
        (1, 6),
        (1, 5),
        (1, 4),
        (1, 3),
        (1, 2),
        (1, 1),
    ]


def test_strict_load_failures_are_isolated_by_file_and_target(spark, tmp_path):
    bodies = {
        "bad budget": format_export(
            [record(0, 1, genres=format_record_list(1, 2)), record(0, 2, budget="lots")]
        ),
        "dropped": format_export(
            [record(0, 1), record(0, 1, genres="junk"), record(0, "x")]
        ),
        "header only": STANDARD_HEADER,
        "other header": "id;title\n1;A\n",
    }
    data = write_tables(
        tmp_path,
        source_fetches=[
            fetch(n, name, 0, bodies[name]) for n, name in enumerate(bodies)
        ],
    )
    assert collect_sorted_rows(strict_load_verdicts(spark, data)) == [
        ("bad budget", "genres", 200, 0, 3),
        ("bad budget", "movies", 500, 1, 0),
        ("dropped", "genres", 200, 0, 1),
        ("dropped", "movies", 200, 0, 1),
        ("header only", "genres", 200, 0, 0),
        ("header only", "movies", 200, 0, 0),
        ("other header", "genres", 500, None, 0),
        ("other header", "movies", 500, None, 0),
    ]


def test_full_refresh_preserves_rows_on_failure_and_is_idempotent(spark, tmp_path):
    raw = [record(1, 3, genres=format_record_list(1, 2)), record(2, 4, budget="lots")]
    data = write_tables(
        tmp_path,
        movies_raw=raw,
        stored_movies=[make_stored_movie(10), make_stored_movie(20)],
    )
    assert collect_sorted_rows(full_refresh(spark, data)) == [
        ("genres", 1, True, True, 0, 0, 0),
        *(("genres", attempt, False, True, 3, 2, 10) for attempt in (2, 3, 4)),
        ("movies", 1, True, True, 2, 2, 30),
        ("movies", 2, False, False, 2, 2, 30),
        *(("movies", attempt, False, True, 1, 1, 3) for attempt in (3, 4)),
    ]


def test_counts_violations_per_constraint(spark, tmp_path):
    raw = [
        record(
            1,
            1,
            title="🎬" * 255,
            vote_count="2147483647.9",
            genres=format_record_list(1, 1),
        ),
        record(2, "01", title="x" * 256, release_date="x" * 16),
        record(3, None, vote_count="2147483648", genres=format_record_list(1, 2**31)),
        record(4, None, genres="[]"),
        record(5, 2**31, genres="junk"),
        record(6, 6, genres=repr([{"id": 1, "name": "n" * 256}])),
    ]
    assert dict(
        collect_sorted_rows(
            check_constraints(spark, write_tables(tmp_path, movies_raw=raw))
        )
    ) == {
        "movies_not_null": 2,
        "movies_id_range": 1,
        "movies_key": 1,
        "movies_title_length": 1,
        "movies_date_length": 1,
        "movies_votes_range": 1,
        "genres_not_null": 3,
        "genres_id_range": 2,
        "genres_key": 2,
        "genres_name_length": 1,
    }


def test_duplicate_id_conflicts_compare_strings_and_treat_missing_values_as_equal(
    spark, tmp_path
):
    raw = [record(1, 1, title=None), record(2, "01", title="NA"), record(3, 2)]
    raw += [
        record(4, 3, budget="900"),
        record(5, 3, revenue="900.0"),
        record(6, 3, budget="900"),
    ]
    conflicts = repeated_id_conflicts(spark, write_tables(tmp_path, movies_raw=raw))
    assert collect_sorted_rows(conflicts) == [
        (1, 2, 1, 1, "", False),
        (3, 3, 4, 2, "revenue,budget", True),
    ]


def test_refresh_diff_reports_inserts_updates_and_deletes(spark, tmp_path):
    stored = [
        make_stored_movie(movie_id, title=f"Movie {movie_id}", vote_average=6.5)
        for movie_id in (1, 2, 3)
    ]
    raw = [record(1, 2), record(2, 3, title="movie 3", budget="1000.5"), record(3, 4)]
    assert collect_sorted_rows(
        refresh_diff(
            spark, write_tables(tmp_path, movies_raw=raw, stored_movies=stored)
        )
    ) == [
        (1, "delete", None, "$800.00", None),
        (3, "update", "title,budget,lucro", "$800.00", "$-100.50"),
        (4, "insert", None, None, "$800.00"),
    ]


def test_each_failed_fetch_belongs_to_exactly_one_outage(spark, tmp_path):
    fetches = [
        fetch(1, "a", 0, None, None),
        fetch(3, "a", 1, "ok"),
        fetch(2, "a", 1, "Busy", 503),
    ]
    fetches += [
        fetch(4, "a", 2, None),
        fetch(5, "A", 3, "ok"),
        fetch(6, "b", 4, "Gone", 404),
    ]
    outages = fetch_outages(spark, write_tables(tmp_path, source_fetches=fetches))
    time_exprs = map(minutes, ("started_at", "last_good_at", "recovered_at"))
    expected = [(1, 2, 0, None, 60), (4, 1, 120, 60, None), (6, 1, 240, None, None)]
    assert (
        collect_sorted_rows(outages, "first_fetch_id", "n_failures", *time_exprs)
        == expected
    )


def test_movie_history_creates_new_version_when_earlier_state_recurs(spark, tmp_path):
    updates = [
        update(1, 7, minute=0, delay=900, title="A"),
        update(2, "07", minute=5, title="A", revenue="9e2", vote_count="99"),
        update(3, 7, minute=10, title="NA", budget="lots"),
        update(4, 7, minute=10, deleted=True),
        update(5, 7, minute=20, title="A"),
    ]
    history = movie_history(spark, write_tables(tmp_path, movie_updates=updates * 2))
    validity_exprs = minutes("valid_from"), minutes("valid_to")
    assert collect_sorted_rows(
        history, "version_no", "title", "budget", *validity_exprs, "n_updates"
    ) == [
        (1, "A", 100, 0, 10, 2),
        (2, None, None, 10, 10, 1),
        (3, "A", 100, 20, None, 1),
    ]


def test_reverted_edits_use_stored_row_as_baseline_for_first_update(spark, tmp_path):
    updates = [
        update(1, 1, minute=0, title="Vandalised"),
        update(2, 1, minute=DAY, title="Stored 1"),
    ]
    updates += [
        update(3, 2, minute=0, deleted=True),
        update(4, 2, minute=DAY + 1, title="Stored 2"),
    ]
    updates += [
        update(5, 3, minute=0, deleted=True),
        update(6, 3, minute=1, title="Stored 3"),
    ]
    data = write_tables(
        tmp_path,
        movie_updates=updates,
        stored_movies=[make_stored_movie(1), make_stored_movie(2)],
    )
    assert collect_sorted_rows(
        reverted_edits(spark, data), "update_id", "changed_cells", "reverted_by"
    ) == [(1, "title", 2)]


def test_feed_lateness_counts_late_duplicate_and_out_of_order_updates(spark, tmp_path):
    updates = [update(1, 1, minute=0, delay=60)] * 3 + [
        update(2, "x", minute=1, delay=61)
    ]
    updates += [
        update(3, 1, minute=DAY - 1, delay=30),
        update(4, "01", minute=DAY, delay=-1, deleted=True),
    ]
    updates += [update(5, 2, minute=7, delay=9), update(6, 2, minute=7, delay=2)]
    actual = collect_sorted_rows(
        feed_lateness(spark, write_tables(tmp_path, movie_updates=updates))
    )
    assert actual == [
        (date(2024, 1, 1), 5, 2, 1, 3660, 1),
        (date(2024, 1, 2), 1, 0, 0, -60, 0),
    ]


def test_weekly_vote_gain_is_relative_to_last_known_count(spark, tmp_path):
    updates = [
        update(1, 1, minute=0, vote_count="99"),
        update(2, 1, minute=WEEK - 1, delay=WEEK, vote_count="15.9"),
        update(3, 1, minute=2 * WEEK, vote_count="18"),
        update(4, 2, minute=5, vote_count="5"),
        update(5, 2, minute=6, vote_count="-1"),
        update(6, 2, minute=WEEK, vote_count="4"),
    ]
    data = write_tables(
        tmp_path, movie_updates=updates * 2, stored_movies=[make_stored_movie(1)]
    )
    first_week = date(2024, 1, 1)
    third_week = date(2024, 1, 15)
    actual = collect_sorted_rows(weekly_vote_gainers(spark, data))
    assert actual == [
        (first_week, 1, 1, 15, 5),
        (first_week, 2, 2, 5, 5),
        (third_week, 1, 1, 18, 3),
    ]


def test_previous_year_genre_share_distinguishes_zero_from_null(spark, tmp_path):
    dates = ["01/01/2000", "01/01/2000", "01/01/2001", "01/01/2003", "30/02/2002"]
    movies = [
        make_stored_movie(movie_id, release_date=release_date)
        for movie_id, release_date in enumerate(dates)
    ]
    genres = [make_stored_genre(1, movie_id) for movie_id in (0, 2, 3, 4, 99)] + [
        make_stored_genre(2, 2)
    ]
    actual = collect_sorted_rows(
        genre_share_by_year(
            spark, write_tables(tmp_path, stored_movies=movies, stored_genres=genres)
        )
    )
    assert actual == [
        (1, 2000, 1, 0.5, None),
        (1, 2001, 1, 1, 0.5),
        (1, 2003, 1, 1, None),
        (2, 2001, 1, 1, 0),
    ]


def test_company_leaderboard_counts_each_loaded_movie_once_with_full_amounts(
    spark, tmp_path
):
    duplicate_companies = repr(
        [{"id": 5, "name": "b"}, {"id": 5, "name": "Z"}, {"id": 6, "name": None}]
    )
    raw = [
        record(1, 2, production_companies=duplicate_companies),
        record(2, 2, production_companies=format_record_list(7)),
    ]
    raw += [
        record(
            3,
            1,
            revenue="1000",
            budget="200",
            production_companies="[{'id': 5, 'name': None}]",
        )
    ]
    raw += [
        record(4, 3, budget="900", production_companies=format_record_list(5)),
        record(5, 4, production_companies="junk"),
    ]
    leaderboard = company_leaderboard(spark, write_tables(tmp_path, movies_raw=raw))
    assert collect_sorted_rows(leaderboard) == [
        (5, "Z", 2, 1900, 300, 1),
        (6, None, 1, 900, 100, 2),
    ]


def test_sequel_averages_are_compared_with_earliest_release(spark, tmp_path):
    def make_movie(
        movie_id: int, series_id: int, release_date: str, **fields: str
    ) -> dict:
        return record(
            movie_id,
            movie_id,
            belongs_to_collection=format_record_list(series_id)[1:-1],
            release_date=release_date,
            **fields,
        )

    raw = [
        make_movie(1, 8, "01/01/2005", revenue="200", vote_average="4"),
        make_movie(2, 8, "31/12/1999"),
    ]
    raw += [make_movie(3, 8, "01/01/2007", revenue="400", vote_average="5")]
    raw += [make_movie(4, 8, "99/99/1980"), make_movie(5, 9, "01/01/2001")]
    sequel_stats = sequel_results(spark, write_tables(tmp_path, movies_raw=raw))
    assert collect_sorted_rows(sequel_stats) == [
        (8, "Name 8", 2, 800, 6.5, 2, 200, 4.5)
    ]


def test_recovered_movies_exclude_already_loaded_movies(spark, tmp_path):
    split_index = EXPORT_COLUMNS.index("overview") + 1

    def make_split_record(movie_id: int) -> tuple[list, list]:
        values = [record(0, movie_id).get(column) for column in EXPORT_COLUMNS]
        return values[:split_index], [" and more", *values[split_index:]]

    lines = [
        sum(make_split_record(1), []),
        *make_split_record(2),
        sum(make_split_record(3), []),
    ]
    raw = [
        {"src_pos": pos, **dict(zip(RAW_COLUMNS, values))}
        for pos, values in enumerate(lines)
    ] + [record(9, 3)]
    recovered = recovered_movies(spark, write_tables(tmp_path, movies_raw=raw))
    assert collect_sorted_rows(recovered, "title", "repair") == [
        ("Movie 1", "unshifted"),
        ("Movie 2", "rejoined"),
    ]
