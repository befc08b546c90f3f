"""Tests for read consistency of published and merge-on-read tables after successful, failed and retried writes."""

import random
from itertools import product

import pytest
from pyspark.errors import SparkRuntimeException

from reelhouse.plans.extracts import export_delimited, movie_documents
from reelhouse.sinks.delimited import get_delimited_table
from reelhouse.sinks.merged import MergeOnReadTable
from reelhouse.sinks.published import PublishedTable
from reelhouse.sinks.single_file import write_single_file
from tests.helpers import collect_sorted_rows
from tests.made_up_tables import make_stored_genre, make_stored_movie, write_tables


@pytest.fixture
def table(spark, tmp_path):
    return PublishedTable(spark, str(tmp_path / "table"), "id bigint")


def test_create_if_absent_creates_empty_table_once(table):
    assert [table.create_if_absent(), table.create_if_absent()] == [True, False]
    assert table.read().dtypes == [("id", "bigint")]
    assert collect_sorted_rows(table.read()) == []


def test_staged_and_failed_writes_are_not_visible_to_readers(spark, table):
    table.replace(spark.range(2))
    (staged_dir,) = table.stage(spark.range(5)).rows
    assert table.unused_folders() == [table.folder / staged_dir]
    with pytest.raises(SparkRuntimeException):
        table.replace(
            spark.range(100).selectExpr(
                "if(id = 99, raise_error('disk full'), id) AS id"
            )
        )
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


def test_reader_keeps_its_snapshot_after_replace(spark, table):
    snapshot_df = table.replace(spark.range(1))
    table.replace(spark.range(5, 6))
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(table.read())) == (
        [(0,)],
        [(5,)],
    )


def test_append_is_idempotent_for_replayed_batch(spark, table):
    for start, label in [(0, "first"), (1, "second"), (1, "second")]:
        table.append(spark.range(start, start + 1), label)
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


def test_append_compaction_preserves_valid_and_quarantined_rows(spark, table):
    for batch_id in [*range(10), 9]:
        batch_df = spark.range(2 * batch_id, 2 * batch_id + 2, numPartitions=1)
        table.append(
            batch_df.selectExpr("id", "if(id % 2 = 1, struct(id), NULL) AS rejected"),
            f"batch {batch_id}",
        )
    version = table.current()
    assert (len(version.rows), len(version.quarantine)) == (1, 1)
    assert collect_sorted_rows(table.read()) == [(even,) for even in range(0, 20, 2)]
    assert collect_sorted_rows(table.read_quarantine()) == [
        (odd,) for odd in range(1, 20, 2)
    ]


def test_publish_fails_on_concurrent_write_conflict(spark, table):
    table.replace(spark.range(1))
    stale_version = table.current()
    table.append(spark.range(1, 2))
    with pytest.raises(FileExistsError):
        table.publish(
            stale_version.extended_by(table.stage(spark.range(2, 3))),
            after=stale_version,
        )
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


def test_out_of_order_merges_keep_latest_revision_across_compactions(spark, tmp_path):
    rng = random.Random(0)
    table = MergeOnReadTable(
        spark, str(tmp_path), "key bigint, revision int", ["key"], ["revision DESC"]
    )
    table.start_from(spark.range(30).selectExpr("id AS key", "0 AS revision"))
    latest = dict.fromkeys(range(30), (0, False))
    for revision in rng.sample(range(1, 12), 11):
        changes = [
            (key, revision, rng.random() < 0.4) for key in rng.sample(range(40), 12)
        ]
        table.merge(spark.createDataFrame(changes, table.stored.schema).coalesce(1))
        latest.update(
            {
                key: max(latest.get(key, (0, False)), (rev, is_deleted))
                for key, rev, is_deleted in changes
            }
        )
    assert len(table.stored.current().rows) < 9
    assert collect_sorted_rows(table.read()) == sorted(
        (key, revision)
        for key, (revision, is_deleted) in latest.items()
        if not is_deleted
    )


@pytest.mark.parametrize("n_stored", [4, 100_000], ids=["small base", "large base"])
def test_merge_breaks_ties_by_latest_batch_including_null_and_duplicate_keys(
    spark, tmp_path, n_stored
):
    table = MergeOnReadTable(
        spark, str(tmp_path / "it's 100% é+#"), "key bigint, value bigint", ["key"]
    )
    table.start_from(
        spark.range(n_stored).selectExpr(
            "id AS key", "if(id < 4, id, xxhash64(id)) AS value"
        )
    )
    first_batch = [
        (None, 10, False),
        (0, 10, False),
        (1, 10, False),
        (1, 11, False),
        (2, 10, True),
    ]
    last_batch = [(None, 20, False), (0, 20, True), (1, None, False), (1, None, False)]
    for changes in (first_batch, [], last_batch, last_batch):
        table.merge(spark.createDataFrame(changes, table.stored.schema).coalesce(1))
    assert table.stored.is_mostly_in_first(table.stored.current().rows) == (
        n_stored > 4
    )
    assert collect_sorted_rows(table.read().filter("key IS NULL OR key < 4")) == [
        (None, 20),
        (1, None),
        (1, None),
        (3, 3),
    ]


def test_compacting_small_changes_does_not_rewrite_large_base(spark, tmp_path):
    table = MergeOnReadTable(spark, str(tmp_path), "key bigint, value bigint", ["key"])
    table.start_from(
        spark.range(100_000).selectExpr("id AS key", "xxhash64(id) AS value")
    )
    (base_dir,) = table.stored.current().rows
    table.merge(spark.sql("SELECT 1L AS key, 5L AS value, false AS is_deleted"))
    table.merge(spark.sql("SELECT 0L AS key, 5L AS value, true AS is_deleted"))
    table.compact()
    assert table.stored.current().rows[:-1] == [base_dir]
    assert collect_sorted_rows(table.read().filter("key < 2")) == [(1, 5)]


def test_overwriting_selected_decades_preserves_other_partitions(spark, tmp_path):
    def write_catalogue(title: str, dates: list[str]) -> str:
        movies = [
            make_stored_movie(movie_id, title=title, release_date=day)
            for movie_id, day in enumerate(dates)
        ]
        return write_tables(tmp_path / title, stored_movies=movies)

    output_dir = tmp_path / "out"
    movie_documents(
        spark,
        write_catalogue("old", ["01/01/1995", "01/01/2005", "99/99/9999"]),
        str(output_dir),
    )
    assert {path.name for path in output_dir.glob("*/*/decade=*")} == {
        "decade=1990",
        "decade=2000",
        "decade=unknown",
    }
    result_df = movie_documents(
        spark,
        write_catalogue("new", ["01/01/1995", "01/01/2005"]),
        str(output_dir),
        ["1990", "unknown"],
    )
    assert collect_sorted_rows(result_df, "release_decade", "title") == [
        (1990, "new"),
        (2000, "old"),
    ]


def test_delimited_export_quotes_where_needed_and_replaces_previous_export(
    spark, tmp_path
):
    output_dir = tmp_path / "out"
    export_delimited(
        spark,
        write_tables(tmp_path / "old", stored_movies=[make_stored_movie(9)]),
        str(output_dir),
    )
    previous_files = set(output_dir.rglob("*.csv"))
    data_dir = write_tables(
        tmp_path / "new",
        stored_movies=[make_stored_movie(1, title='A;"B"')],
        stored_genres=[make_stored_genre(3, 1, "Kid's")],
    )
    assert collect_sorted_rows(
        export_delimited(spark, data_dir, str(output_dir)), "id_movies"
    ) == [(1,)]
    (new_file,) = set(output_dir.rglob("*.csv")) - previous_files
    assert new_file.read_text().splitlines() == [
        "id_movies;title;revenue;budget;release_date;vote_average;vote_count;lucro;genres",
        '1;"A;""B""";900.0;100.0;13/02/2003;5.0;10;$800.00;'
        + r"[{'id': 3, 'name': 'Kid\'s'}]",
    ]


def test_delimited_table_round_trips_special_characters(spark, tmp_path):
    texts = [
        "".join(chars)
        for length in range(1, 5)
        for chars in product('a;"\n\r\\ \x00', repeat=length)
    ]
    rows = [(number, text, text) for number, text in enumerate(texts)]
    table = get_delimited_table(
        spark, str(tmp_path), "number int, middle string, last string"
    )
    assert (
        collect_sorted_rows(table.replace(spark.createDataFrame(rows, table.schema)))
        == rows
    )


@pytest.mark.parametrize("n_rows", [0, 1, 500])
def test_write_single_file_concatenates_parts_in_order(
    spark, configure, tmp_path, n_rows
):
    configure("spark.sql.files.maxRecordsPerFile", "7")
    df = spark.range(n_rows, numPartitions=3).selectExpr("id", "-id AS place")
    output_dir = tmp_path / "50% é"
    write_single_file(
        df,
        str(output_dir),
        "all.txt",
        line="repeat('🎬', id % 9) || id",
        order="place",
        part_rows=40,
    )
    assert [path.name for path in output_dir.iterdir() if path.suffix != ".crc"] == [
        "all.txt"
    ]
    expected = "".join(
        f"{'🎬' * (number % 9)}{number}\n" for number in reversed(range(n_rows))
    )
    assert (output_dir / "all.txt").read_bytes() == expected.encode()


def test_failed_single_file_write_leaves_no_output_and_preserves_existing_file(
    spark, tmp_path
):
    (tmp_path / "old.txt").write_text("old")
    with pytest.raises(SparkRuntimeException, match="made-up failure"):
        failing_expr = "if(id = 50, raise_error('made-up failure'), string(id))"
        write_single_file(
            spark.range(99), str(tmp_path), "new.txt", line=failing_expr, order="id"
        )
    with pytest.raises(FileExistsError):
        write_single_file(
            spark.range(99), str(tmp_path), "old.txt", line="string(id)", order="id"
        )
    assert {path.name: path.read_text() for path in tmp_path.glob("[!.]*")} == {
        "old.txt": "old"
    }


def test_write_single_file_supports_non_local_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.single.link./out", tmp_path.as_uri()
    )
    df = spark.range(3, numPartitions=3).selectExpr("-id AS id")
    write_single_file(
        df, "viewfs://single/out/export", "all.txt", line="string(id)", order="id"
    )
    assert (tmp_path / "export" / "all.txt").read_text() == "-2\n-1\n0\n"
