"""Test refresh impact audits and the repair of corrupted records. All records and files are synthetic."""

from reelhouse.layout import EXPORT_COLUMNS, RAW_COLUMNS
from reelhouse.plans.loads import dry_run_movies
from reelhouse.plans.reconciliation import refresh_report_impact
from reelhouse.plans.repairs import repair_export, repair_misspelled_cells
from reelhouse.plans.source_audits import vanished_movies
from reelhouse.sources.tables import read_table
from tests.helpers import collect_sorted_rows
from tests.made_up_tables import (
    format_export,
    fetch,
    record,
    make_stored_genre,
    make_stored_movie,
    write_tables,
)


def make_export(*movie_ids: int | str) -> str:
    return format_export(record(0, movie_id) for movie_id in movie_ids)


def test_movie_moved_to_another_file_is_not_reported_missing(spark, tmp_path):
    fetches = [
        fetch(1, "a.csv", 0, make_export(1, 2, 3)),
        fetch(2, "a.csv", 0, make_export(1)),
        fetch(3, "a.csv", 9, "Gone", 404),
        fetch(4, "b.csv", 0, make_export("003")),
        fetch(5, "c.csv", 0, make_export(4)),
        fetch(6, "c.csv", 1, "id,title\n4,Movie 4\n"),
    ]
    missing_df = vanished_movies(spark, write_tables(tmp_path, source_fetches=fetches))
    assert collect_sorted_rows(missing_df.drop("last_seen_at")) == [
        (2, "a.csv", 1, "removed"),
        (4, "c.csv", 5, "refused_file"),
    ]


def test_load_accepts_record_after_malformed_values_are_repaired(spark, tmp_path):
    malformed_values = {
        "revenue": "$1,250,000",
        "release_date": "1999-05-06",
        "vote_average": "7,5",
        "vote_count": "3 votes",
    }
    data_dir = write_tables(
        tmp_path,
        movies_raw=[
            record(1, "1.0", **malformed_values),
            record(2, 2, budget="unknown"),
        ],
    )
    changes_df = repair_misspelled_cells(spark, data_dir, str(tmp_path / "repaired"))
    assert collect_sorted_rows(changes_df, "column_name", "found") == sorted(
        [("id", "1.0"), *malformed_values.items()]
    )
    assert collect_sorted_rows(dry_run_movies(spark, str(tmp_path / "repaired"))) == [
        (1, "Movie 1.0", 1250000.0, 100.0, "06/05/1999", 7.5, 3, "$1,249,900.00")
    ]


def test_repaired_export_loads_same_rows_as_clean_export(spark, tmp_path):
    valid_records = [record(movie_id, movie_id) for movie_id in (1, 2, 3)]
    split_index = EXPORT_COLUMNS.index("overview") + 1
    first, second, third = (
        [{**row, "vote_average": "6,5"}.get(column) for column in EXPORT_COLUMNS]
        for row in valid_records
    )
    lines = [
        first[:split_index],
        ["the rest", *first[split_index:]],
        [*second[:split_index], " and more", *second[split_index:]],
        third,
    ]
    corrupted_records = [
        {"src_pos": 10 * i, **dict(zip(RAW_COLUMNS, cells))}
        for i, cells in enumerate(lines)
    ]

    output_dir = str(tmp_path / "repaired")
    changes_df = repair_export(
        spark,
        write_tables(tmp_path / "damaged", movies_raw=corrupted_records),
        output_dir,
    )
    assert collect_sorted_rows(changes_df.drop("title")) == [
        (0, "rejoined,respelled"),
        (20, "unshifted,respelled"),
        (30, "respelled"),
    ]
    assert read_table(spark, output_dir, "movies_raw").count() == 3
    expected_df = dry_run_movies(
        spark, write_tables(tmp_path / "sound", movies_raw=valid_records)
    )
    assert collect_sorted_rows(
        dry_run_movies(spark, output_dir)
    ) == collect_sorted_rows(expected_df)


def test_refresh_impact_lists_only_changed_entries(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        stored_movies=[make_stored_movie(1)],
        stored_genres=[make_stored_genre(1, 1)],
        movies_raw=[record(1, 1), record(2, 2, vote_average="9")],
    )
    impact_df = refresh_report_impact(spark, data_dir).filter(
        "report IN ('best_rated', 'best_per_genre', 'top_genres')"
    )
    assert collect_sorted_rows(
        impact_df, "report", "id_movies", "old_place", "new_place", "change_kind"
    ) == [
        ("best_per_genre", 1, 1, None, "leaves"),
        ("best_per_genre", 2, None, 1, "enters"),
        ("best_rated", 1, 1, 2, "moves"),
        ("best_rated", 2, None, 1, "enters"),
    ]
