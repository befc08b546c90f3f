"""Tests for merge and streaming jobs with late, duplicate and interrupted deliveries. All updates are synthetic."""

import os
from datetime import timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from reelhouse.plans.load_rules import GENRES_LOAD, LOADS, MOVIES_LOAD
from reelhouse.plans.loads import get_curated_table, load_genres, load_movies
from reelhouse.plans.merges import (
    get_current_table,
    merge_genres,
    promote_current_tables,
    reload_and_catch_up,
    upsert_movies,
)
from reelhouse.sinks.published import PublishedTable
from reelhouse.sources.tables import read_table
from reelhouse.streaming import (
    activity,
    activity_sql,
    catalogue,
    ingest,
    ingest_sql,
    live_reports,
)
from reelhouse.streaming.inbox import Inbox
from tests.helpers import assert_matches_sql, collect_sorted_rows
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


class InboxHarness:
    """Test harness that writes files to an inbox and restarts a streaming job to process each delivery."""

    def __init__(self, spark, base_dir, start, **options):
        self._folder, self._numbers = base_dir, count()
        self.inbox = base_dir / "inbox"
        self.warehouse = str(base_dir / "warehouse")
        self.inbox.mkdir()
        self.run = lambda: start(
            spark, Inbox(str(self.inbox)), self.warehouse, **options
        ).awaitTermination()

    def send(self, table: str, *rows: dict) -> None:
        name = f"delivery-{next(self._numbers)}"
        write_tables(self._folder / name, **{table: rows})
        (self._folder / name / f"{table}.parquet").rename(
            self.inbox / f"{name}.parquet"
        )
        self.run()

    def repeat_last_batch(self) -> None:
        """Replay the last micro-batch, simulating a crash after publishing but before the checkpoint commit."""
        last_commit = max(self._folder.glob("warehouse/checkpoints/*/commits/[0-9]*"))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
        self.run()
        assert last_commit.exists()


@pytest.fixture
def stored() -> dict:
    return {
        "stored_movies": [
            make_stored_movie(1, vote_average=9.0),
            make_stored_movie(2, vote_average=8.0),
            make_stored_movie(3),
        ],
        "stored_genres": [
            make_stored_genre(10, 1),
            make_stored_genre(10, 2),
            make_stored_genre(10, 3),
            make_stored_genre(20, 2),
        ],
    }


def test_late_updates_do_not_overwrite_newer_rows_or_undo_deletes(
    spark, tmp_path, stored
):
    updates = [
        update(1, 1, minute=10, deleted=True),
        update(2, 1, minute=5, delay=500, title="Revived"),
        update(3, "002", minute=10, title="Newer"),
        update(4, 2, minute=5, delay=900, title="Older"),
        update(5, 2, minute=20, budget="lots"),
        update(6, 4, minute=1, deleted=True),
        update(7, 4, minute=1, title="Back"),
    ]
    data = write_tables(tmp_path, movie_updates=updates * 2, **stored)
    output = str(tmp_path / "warehouse")
    for cutoffs in ([START + timedelta(minutes=minutes) for minutes in (700, 100)], []):
        merged = upsert_movies(spark, data, output, cutoffs)
        expected = [(2, "Newer", 3), (3, "Stored 3", None), (4, "Back", 7)]
        assert (
            collect_sorted_rows(merged, "id_movies", "title", "update_id") == expected
        )
        quarantined = get_current_table(spark, output, MOVIES_LOAD).read_quarantine()
        assert collect_sorted_rows(quarantined, "update_id", "reason", "budget") == [
            (5, "bad_number", "lots")
        ]


def test_merge_genres_replaces_entire_genre_list(spark, tmp_path, stored):
    updates = [
        update(1, 1, 1, genres="[]"),
        update(2, 2, 1, genres=format_record_list(20, 30)),
        update(3, 2, 2, genres="[ ]"),
    ]
    data = write_tables(tmp_path, movie_updates=updates, **stored)
    output = str(tmp_path / "warehouse")
    for _ in range(2):
        merged = merge_genres(spark, data, output)
        assert collect_sorted_rows(merged, "id_movies", "id_genres", "update_id") == [
            (2, 20, 2),
            (2, 30, 2),
            (3, 10, None),
        ]


def test_promoting_merged_tables_preserves_newer_load(spark, tmp_path, stored):
    raw = [
        record(movie_id, movie_id, genres=format_record_list(50))
        for movie_id in (2, 3, 4)
    ]
    updates = [update(1, 2, minute=0, title="Edited", genres=format_record_list(60))]
    data = write_tables(tmp_path, movies_raw=raw, movie_updates=updates, **stored)
    output = str(tmp_path / "warehouse")
    for job in (upsert_movies, merge_genres, load_movies, load_genres, upsert_movies):
        job(spark, data, output)
    promote_current_tables(spark, output)
    movies, genres = (get_curated_table(spark, output, load).read() for load in LOADS)
    assert collect_sorted_rows(movies, "id_movies", "title") == [
        (2, "Edited"),
        (3, "Movie 3"),
        (4, "Movie 4"),
    ]
    assert collect_sorted_rows(genres, "id_movies", "id_genres") == [
        (2, 60),
        (3, 50),
        (4, 50),
    ]


def test_reload_applies_only_updates_since_export(spark, tmp_path, stored):
    updates = [
        update(1, 2, minute=5, title="Old, merged before"),
        update(2, 3, minute=9, delay=900, deleted=True),
        update(3, 4, minute=10, title="New, merged before", genres="[]"),
        update(4, 5, minute=11, deleted=True),
        update(5, 5, minute=10, delay=900),
        update(6, 6, minute=500, title="New, merged after"),
    ]
    raw = [record(movie_id, movie_id) for movie_id in (2, 3, 4, 5)]
    data = write_tables(tmp_path, movies_raw=raw, movie_updates=updates * 2, **stored)
    output = str(tmp_path / "out")
    result = reload_and_catch_up(
        spark,
        data,
        output,
        START + timedelta(minutes=10),
        START + timedelta(minutes=100),
    )
    assert collect_sorted_rows(
        result, "id_movies", "title", "id_genres", "update_id"
    ) == [
        (2, "Movie 2", [1], None),
        (3, "Movie 3", [1], None),
        (4, "New, merged before", [], 3),
        (6, "New, merged after", [1], 6),
    ]
    upsert_movies(spark, data, output, cutoffs=[])
    promote_current_tables(spark, output)
    assert collect_sorted_rows(
        get_curated_table(spark, output, MOVIES_LOAD).read(), "title"
    ) == collect_sorted_rows(result, "title")


@pytest.mark.parametrize("max_revised_share", [0, 1], ids=["recomputed", "revised"])
def test_live_reports_update_after_each_batch(
    spark, tmp_path, monkeypatch, stored, max_revised_share
):
    monkeypatch.setattr(live_reports, "MAX_REVISED_SHARE", max_revised_share)
    harness = InboxHarness(
        spark,
        tmp_path,
        catalogue.start_feed_merge,
        data_dir=write_tables(tmp_path, **stored),
    )
    leaders = live_reports.GENRE_LEADERS.table(spark, harness.warehouse)
    counts = live_reports.GENRE_COUNTS.table(spark, harness.warehouse)
    harness.send("movie_updates", update(1, "no id", minute=0))
    assert collect_sorted_rows(leaders.read(), "id_genres", "id_movies") == [
        (10, 1),
        (20, 2),
    ]

    harness.send("movie_updates", update(5, 1, minute=10, deleted=True))
    assert collect_sorted_rows(leaders.read(), "id_genres", "id_movies") == [
        (10, 2),
        (20, 2),
    ]
    assert collect_sorted_rows(counts.read()) == [(10, 2, 1), (20, 1, 2)]

    late_update = update(
        4, 1, minute=9, vote_average="10", genres=format_record_list(10)
    )
    harness.send(
        "movie_updates",
        late_update,
        update(6, 2, minute=11, vote_average="1", genres=format_record_list(10, 30)),
    )
    assert collect_sorted_rows(leaders.read(), "id_genres", "id_movies") == [
        (10, 3),
        (30, 2),
    ]
    assert collect_sorted_rows(counts.read()) == [(10, 2, 1), (30, 1, 2)]

    harness.send(
        "movie_updates",
        update(7, 4, minute=12, vote_average="7", genres=format_record_list(30, 40)),
    )
    harness.repeat_last_batch()
    assert collect_sorted_rows(leaders.read(), "id_genres", "id_movies") == [
        (10, 3),
        (30, 4),
        (40, 4),
    ]
    assert collect_sorted_rows(counts.read()) == [(10, 2, 1), (30, 2, 2), (40, 1, 3)]


@pytest.mark.parametrize("load", LOADS, ids=lambda load: load.name)
def test_deduplication_prefers_earliest_record_even_if_late_and_quarantined(
    spark, tmp_path, load
):
    harness = InboxHarness(spark, tmp_path, ingest.start_load, load=load)
    table = ingest.streamed_table(spark, harness.warehouse, load)
    harness.send(
        "movies_raw", record(10, 1, genres=format_record_list(1, 2)), record(20, 2)
    )
    assert len(collect_sorted_rows(table.read())) == (3 if load is GENRES_LOAD else 2)
    harness.send(
        "movies_raw", record(1, 1), record(2, 2, title="x" * 256, genres="junk")
    )
    harness.repeat_last_batch()
    harness.send("movies_raw", record(3, 2))
    assert collect_sorted_rows(table.read(), "id_movies", "src_pos") == [(1, 1)]
    assert collect_sorted_rows(table.read_quarantine(), "src_pos") == [(2,)]


def test_replayed_file_batch_is_appended_exactly_once(spark, tmp_path):
    harness = InboxHarness(spark, tmp_path, ingest.start_export_ingest)
    (harness.inbox / "1-a.csv").write_text(format_export([record(0, 1), record(0, 1)]))
    harness.run()
    (harness.inbox / "2-a.csv").write_text(format_export([record(0, 2)]))
    (harness.inbox / "3-b.csv").write_text("other;header\n")
    harness.run()
    harness.repeat_last_batch()
    table = ingest.arrived_records(spark, harness.warehouse)
    assert collect_sorted_rows(table.read(), "fetch_id", "record_no", "id") == [
        (1, 1, "1"),
        (1, 2, "1"),
        (2, 1, "2"),
    ]
    assert collect_sorted_rows(table.read_quarantine()) == [
        (3, "b.csv", "other;header")
    ]


def test_ingest_reports_all_files_including_empty_and_malformed(spark, tmp_path):
    valid_csv = format_export(
        [
            record(0, 1),
            record(0, 1, overview="two\nlines"),
            record(0, "NA"),
            record(0, 2),
        ]
    )
    # The malformed files are synthetic test data.
    bodies = [
        valid_csv,
        f"\ufeff{valid_csv}\n\n",
        format_export([]),
        "",
        f"\n{valid_csv}",
        f'"{valid_csv}',
        None,
    ]
    fetches = [
        fetch(fetch_id, "movies.csv", 0, body) for fetch_id, body in enumerate(bodies)
    ]
    file_stats = ingest.stream_read_exports(
        spark, write_tables(tmp_path, source_fetches=fetches)
    )
    assert collect_sorted_rows(
        file_stats, "fetch_id", "accepted", "n_records", "n_movies"
    ) == [
        (0, True, 4, 2),
        (1, True, 4, 2),
        (2, True, 0, 0),
        (3, False, 0, 0),
        (4, False, 0, 0),
        (5, False, 0, 0),
    ]


def test_late_update_merges_two_sessions(spark, tmp_path):
    harness = InboxHarness(spark, tmp_path, activity.start_edit_sessions)
    table = activity.edit_sessions_table(spark, harness.warehouse)
    harness.send(
        "movie_updates",
        update(1, 7, minute=0),
        update(3, 7, minute=60),
        update(4, 7, minute=90.01),
    )
    assert collect_sorted_rows(table.read(), "last_event", "n_events") == [
        (1, 1),
        (3, 1),
        (4, 1),
    ]
    harness.send("movie_updates", update(2, "007", minute=30), update(3, 7, minute=60))
    harness.repeat_last_batch()
    assert collect_sorted_rows(table.read(), "last_event", "n_events") == [
        (3, 3),
        (4, 1),
    ]


@pytest.mark.parametrize(
    ("max_lateness", "counts"), [(None, [2, 1]), ("1 hour", [1, 1])]
)
def test_hourly_counts_include_late_updates_unless_max_lateness_is_exceeded(
    spark, tmp_path, max_lateness, counts
):
    harness = InboxHarness(
        spark, tmp_path, activity.start_hourly_quality, max_lateness=max_lateness
    )
    harness.send("movie_updates", update(1, 1, minute=0), update(2, 1, minute=9000))
    harness.send("movie_updates", update(2, 1, minute=9000))
    harness.send("movie_updates", update(1, 1, minute=0), update(3, 1, minute=59))
    harness.repeat_last_batch()
    hourly_stats = activity.hourly_quality_table(spark, harness.warehouse).read()
    assert [
        n_updates
        for _, n_updates in collect_sorted_rows(hourly_stats, "hour_start", "n_updates")
    ] == counts
    late_rows = collect_sorted_rows(
        activity.late_updates(spark, harness.warehouse, "hourly_quality").read(),
        "update_id",
        "reason",
    )
    assert late_rows == ([(1, "too_late"), (3, "too_late")] if max_lateness else [])


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (activity.stream_hourly_quality, activity_sql.HOURLY_QUALITY),
        (ingest.stream_read_exports, ingest_sql.ARRIVED_FILES),
    ],
    ids=["rows", "files"],
)
def test_crashed_backfill_resumes_on_rerun(
    spark, odd_data, tmp_path, monkeypatch, job, sql
):
    original_publish = PublishedTable.publish

    def crash_after_second_batch(table, version, label=None, after=None):
        published = original_publish(table, version, label, after)
        if label and label.endswith("/1"):
            raise OSError("made-up crash")
        return published

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(PublishedTable, "publish", crash_after_second_batch)
        job(spark, odd_data, str(tmp_path))
    assert_matches_sql(job(spark, odd_data, str(tmp_path)), odd_data, sql)


def test_table_can_be_streamed_in_place(spark, odd_data, tmp_path):
    read_table(spark, odd_data, "movies_raw").repartition(5).write.parquet(
        str(tmp_path / "raw")
    )
    inbox = Inbox(str(tmp_path / "raw"), max_files_per_batch=2, is_table=True)
    output = str(tmp_path / "warehouse")
    ingest.start_load(spark, inbox, output, MOVIES_LOAD).awaitTermination()
    table = ingest.streamed_table(spark, output, MOVIES_LOAD)
    assert_matches_sql(table.read(), odd_data, ingest_sql.STREAMED_MOVIES)
    assert table.stored.current().number == 3


def test_streaming_partitioned_table_preserves_partition_column(
    spark, odd_data, tmp_path
):
    updates = read_table(spark, odd_data, "movie_updates")
    updates.repartition(2).write.partitionBy("is_deleted").parquet(
        str(tmp_path / "movie_updates.parquet")
    )
    assert_matches_sql(
        activity.stream_hourly_quality(spark, str(tmp_path)),
        odd_data,
        activity_sql.HOURLY_QUALITY,
    )


def test_ingests_file_with_old_modification_time(spark, tmp_path):
    harness = InboxHarness(spark, tmp_path, ingest.start_export_ingest)
    (harness.inbox / "1-new.csv").write_text(format_export([record(0, 1)]))
    harness.run()
    (harness.inbox / "2-old.csv").write_text(format_export([record(0, 2)]))
    os.utime(harness.inbox / "2-old.csv", (START.timestamp(),) * 2)
    harness.run()
    assert collect_sorted_rows(
        ingest.arrived_records(spark, harness.warehouse).read(), "id"
    ) == [("1",), ("2",)]
