"""Tests for the command-line interface, using synthetic export files."""

import pytest

from reelhouse.cli import main
from reelhouse.layout import EXPORT_COLUMNS, RAW_COLUMNS
from reelhouse.plans.landing import land_export
from reelhouse.plans.reports import preview_movies, run_sql
from reelhouse.sinks.published import read_published
from reelhouse.streaming.ingest import arrived_records
from tests.helpers import collect_sorted_rows
from tests.made_up_tables import (
    format_export,
    record,
    make_stored_movie,
    update,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("spark")


def test_list_shows_jobs_with_descriptions(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert {
        "load_movies",
        "stream_edit_sessions",
        "predict_loss",
    } <= descriptions.keys()


def test_report_uses_previous_load_after_strict_load_fails(spark, tmp_path, capsys):
    export = tmp_path / "export.csv"
    warehouse = str(tmp_path / "warehouse")
    report_dir = str(tmp_path / "saved")
    export.write_text(format_export([record(0, 1), record(0, 2, budget="lots")]))
    assert main(["load-files", str(export), "--output", warehouse]) == 0
    assert main(["load-files", str(export), "--output", warehouse, "--strict"]) == 1
    assert (
        main(["run", "best_per_genre", "--data", warehouse, "--save", report_dir]) == 0
    )
    assert "Movie 1" in capsys.readouterr().out
    assert collect_sorted_rows(read_published(spark, report_dir), "id_movies") == [(1,)]


def test_jobs_can_be_chained(spark, tmp_path):
    values = [record(1, 1).get(column) for column in EXPORT_COLUMNS]
    values.insert(EXPORT_COLUMNS.index("overview") + 1, " and more")
    repaired_dir = str(tmp_path / "repaired")
    warehouse = tmp_path / "warehouse"
    shifted_row = {"src_pos": 1, **dict(zip(RAW_COLUMNS, values))}
    data = write_tables(
        tmp_path, movies_raw=[shifted_row], movie_updates=[update(1, 2, minute=0)]
    )

    main(["run", "repair_shifted_rows", "--data", data, "--output", repaired_dir])
    main(["run", "load_movies", "--data", repaired_dir, "--output", str(warehouse)])
    (tmp_path / "movie_updates.parquet").rename(warehouse / "movie_updates.parquet")
    main(
        [
            "run",
            "upsert_movies",
            "--data",
            str(warehouse),
            "--output",
            str(warehouse),
            "--cutoff",
            "2024-02-01",
        ]
    )
    assert collect_sorted_rows(preview_movies(spark, str(warehouse)), "title") == [
        ("Movie 1",)
    ]
    main(["promote", str(warehouse)])
    assert collect_sorted_rows(preview_movies(spark, str(warehouse)), "title") == [
        ("Movie 1",),
        ("Movie 2",),
    ]


def test_watch_processes_all_available_files(spark, tmp_path):
    inbox = tmp_path / "inbox"
    warehouse = str(tmp_path / "warehouse")
    inbox.mkdir()
    for fetch_id in (1, 2):
        (inbox / f"{fetch_id}-movies.csv").write_text(
            format_export([record(0, fetch_id)])
        )
    assert (
        main(
            [
                "watch",
                "exports",
                "--inbox",
                str(inbox),
                "--output",
                warehouse,
                "--max-files",
                "1",
            ]
        )
        == 0
    )
    assert collect_sorted_rows(
        arrived_records(spark, warehouse).read(), "fetch_id", "id"
    ) == [(1, "1"), (2, "2")]


def test_rejects_unsupported_job_option(tmp_path, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["run", "best_rated", "--data", str(tmp_path), "--strict"])
    assert "does not take: strict" in capsys.readouterr().err


def test_rejects_truncated_export_when_max_shrink_is_exceeded(spark, tmp_path):
    export = tmp_path / "export.csv"
    warehouse = str(tmp_path / "warehouse")

    def run_load(n_records: int, max_shrink: str) -> tuple[int, int]:
        export.write_text(
            format_export(record(0, movie_id) for movie_id in range(n_records))
        )
        exit_code = main(
            [
                "load-files",
                str(export),
                "--output",
                warehouse,
                "--max-shrink",
                max_shrink,
            ]
        )
        return exit_code, preview_movies(spark, warehouse).count()

    assert [run_load(4, "0"), run_load(3, "0"), run_load(3, "0.25")] == [
        (0, 4),
        (1, 4),
        (0, 3),
    ]


@pytest.mark.parametrize("moment", ["2024-01-01T02:00", "2024-01-01T07:30+05:30"])
def test_movies_as_of_returns_point_in_time_snapshot(tmp_path, capsys, moment):
    updates = [
        update(1, 1, minute=119, title="Before"),
        update(2, 1, minute=120, title="After"),
    ]
    main(
        [
            "run",
            "movies_as_of",
            "--data",
            write_tables(tmp_path, movie_updates=updates),
            "--as-of",
            moment,
        ]
    )
    assert "Before" in capsys.readouterr().out


def test_end_to_end_pipeline_falls_back_to_last_successful_fetch(spark, tmp_path):
    export = tmp_path / "export.csv"
    urls_file = tmp_path / "addresses.txt"
    data = str(tmp_path / "tables")
    warehouse = str(tmp_path / "warehouse")
    urls_file.write_text(f"movies.csv;{export.as_uri()}\n")
    export.write_text(format_export([record(0, 1, title="Été")]))
    main(["fetch", str(urls_file), "--data", data])
    export.unlink()
    main(["fetch", str(urls_file), "--data", data])

    assert collect_sorted_rows(
        land_export(spark, data, warehouse), "file_name", "failed_since"
    ) == [("movies.csv", 1)]
    assert main(["run", "catalog_refresh", "--data", data, "--output", warehouse]) == 0
    assert collect_sorted_rows(
        read_published(spark, f"{warehouse}/genre_report"), "title"
    ) == [("Été",)]


def test_catalog_tables_reflect_latest_load_and_are_unaffected_by_queries(
    spark, tmp_path
):
    export = tmp_path / "export.csv"
    warehouse = str(tmp_path / "warehouse")
    other_data = write_tables(tmp_path / "other", stored_movies=[make_stored_movie(9)])
    assert main(["expose", warehouse]) == 0
    for movie_id in (1, 2):
        export.write_text(format_export([record(0, movie_id)]))
        main(["load-files", str(export), "--output", warehouse])
        assert collect_sorted_rows(run_sql(spark, other_data), "id_movies") == [(9,)]
        for table in ("moviesdb.tbl_movies", "moviesdb.tbl_genres"):
            assert collect_sorted_rows(spark.table(table), "id_movies") == [(movie_id,)]
