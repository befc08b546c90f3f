"""Tests for landing downloads as files and reading delimited files. All file contents are synthetic."""

import csv
import random
from itertools import batched

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from reelhouse.layout import EXPORT_COLUMNS, STANDARD_HEADER
from reelhouse.plans.landing import (
    land_downloads,
    land_export,
    read_export,
    find_skipped_files,
)
from reelhouse.plans.layouts import load_mixed_layouts, refused_files
from reelhouse.plans.load_rules import GENRES_LOAD, LOADS, MOVIES_LOAD
from reelhouse.plans.loads import get_curated_table
from reelhouse.plans.refresh import refresh_from_files
from reelhouse.plans.snapshots import snapshot_files
from reelhouse.plans.source_audits import export_version_diff
from reelhouse.session import default_settings
from reelhouse.sinks.published import read_published
from reelhouse.sources import split_files
from reelhouse.sources.delimited import read_delimited
from reelhouse.sources.downloads import download
from reelhouse.sources.exports import LARGE_FILE_BYTES, read_exports, split_exports
from reelhouse.storage import materialize
from tests.helpers import collect_sorted_rows
from tests.made_up_tables import (
    EDGE_CASE_FILE_NAMES,
    format_export,
    fetch,
    record,
    format_record_list,
    write_tables,
)


@pytest.fixture
def split_text_at(spark, monkeypatch):
    """Return a function that sets the input split size for text files without affecting derived tables."""

    def set_split_size(size: str) -> None:
        def materialize_with_split_size(lines):
            with default_settings(spark, {"spark.sql.files.maxPartitionBytes": size}):
                return materialize(lines)

        monkeypatch.setattr(split_files, "materialize", materialize_with_split_size)

    return set_split_size


def test_download_uses_declared_charset_and_isolates_failures(spark):
    sources = [
        ("declared.csv", "data:text/csv;charset=latin-1,%E9%0D%0A"),
        ("misdeclared.csv", "data:text/csv;charset=utf-8,%E9t"),
        ("nowhere.csv", "not an address"),
        ("plain.csv", "data:text/csv,%C3%A9"),
        ("undeclared.csv", "data:text/csv,%E9"),
    ]
    fetches_df = download(
        spark.createDataFrame(sources * 2, "file_name string, url string"),
        max_connections=2,
    )
    rows = collect_sorted_rows(
        fetches_df, "file_name", "if(http_status = 200, body, NULL)", "fetch_id"
    )
    assert [body for _, body, _ in rows] == ["é\r\n", "\ufffdt", None, "é", "é"]
    assert len({fetch_id for _, _, fetch_id in rows}) == 5


def test_landing_transcodes_arbitrary_bytes_to_utf8(spark, tmp_path):
    cases = [
        (b"\xef\xbb\xbf\xc3\xa9\r\n", None, True, "\ufeffé\r\n"),
        (b"\xc3\xa9\xe9", None, False, "Ã©é"),
        (b"\xf0\x9f\x8ea\xed\xa0\x80", "UTF-8", False, "\ufffda\ufffd\ufffd\ufffd"),
        (b"\x80", "windows-1252", False, "€"),
        (b"\xe9", "no such encoding", False, "é"),
        (b"", "UTF-8", True, ""),
    ]
    rows = [
        (*fetch(n, f"{n}.csv", 0, body).values(), charset)
        for n, (body, charset, _, _) in enumerate(cases)
    ]
    rows.append((*fetch(9, "0.csv", 1, b"Gone", 404).values(), None))
    schema = "fetch_id bigint, file_name string, fetched_at timestamp, http_status int, body binary, charset string"
    landed_df = land_downloads(spark.createDataFrame(rows, schema), str(tmp_path))
    assert collect_sorted_rows(landed_df, "fetch_id", "was_utf8") == [
        (n, case[2]) for n, case in enumerate(cases)
    ]
    assert [
        (tmp_path / f"{n}.csv").read_bytes().decode() for n in range(len(cases))
    ] == [case[3] for case in cases]


def test_only_newer_successful_download_overwrites_file(spark, tmp_path):
    output_dir = tmp_path / "warehouse"
    landed_path = output_dir / "raw" / "movies.csv"

    def land_fetches(run_name: str, *fetches: dict) -> list[tuple]:
        landed_df = land_export(
            spark,
            write_tables(tmp_path / run_name, source_fetches=fetches),
            str(output_dir),
        )
        return collect_sorted_rows(landed_df, "fetch_id", "failed_since")

    assert land_fetches("first", fetch(5, "movies.csv", 5, "\ufeffé\r\n")) == [(5, 0)]
    assert land_fetches(
        "failed and late",
        fetch(6, "movies.csv", 6, "Gone", 404),
        fetch(4, "movies.csv", 4, "old"),
    ) == [(5, 1)]
    assert landed_path.read_bytes() == "\ufeffé\r\n".encode()
    assert land_fetches("newer", fetch(7, "movies.csv", 7, "")) == [(7, 0)]
    assert landed_path.read_bytes() == b""
    assert {path.name for path in landed_path.parent.iterdir()} == {
        "movies.csv",
        "_ledger",
    }


def test_ignores_partial_file_from_failed_task(spark, tmp_path):
    body = format_export([record(0, 1), record(0, 2)])
    raw_dir = tmp_path / "warehouse" / "raw"
    raw_dir.mkdir(parents=True)
    (raw_dir / ".draft-of-a-lost-task").write_text(body[:-20])
    data_dir = write_tables(tmp_path, source_fetches=[fetch(1, "movies.csv", 0, body)])
    for _ in range(2):
        assert collect_sorted_rows(
            read_export(spark, data_dir, str(raw_dir.parent)), "record_no", "id"
        ) == [(1, "1"), (2, "2")]


def test_edge_case_file_names_stay_in_raw_directory_and_round_trip(spark, tmp_path):
    fetches = [
        fetch(i, name, 0, format_export([record(0, i)]))
        for i, name in enumerate(EDGE_CASE_FILE_NAMES)
    ]
    invalid_fetches = [
        fetch(100, "commas.csv", 0, "id,title\r\n1,A\r\n"),
        fetch(101, "nothing.csv", 0, ""),
    ]
    output_dir = tmp_path / "ware house"
    records_df = read_export(
        spark,
        write_tables(tmp_path, source_fetches=fetches + invalid_fetches),
        str(output_dir),
    )
    assert dict(collect_sorted_rows(records_df, "int(id)", "file_name")) == dict(
        enumerate(EDGE_CASE_FILE_NAMES)
    )
    assert {path.name for path in output_dir.iterdir()} == {"raw", "landing"}
    assert collect_sorted_rows(find_skipped_files(spark, str(output_dir))) == [
        ("commas.csv", "id,title"),
        ("nothing.csv", ""),
    ]


def test_large_file_preserves_record_order(spark, tmp_path):
    body = format_export(
        record(0, movie_id, overview="line;\n" * 100) for movie_id in range(1, 13_001)
    )
    assert len(body) > LARGE_FILE_BYTES
    fetches = [
        fetch(1, "large.csv", 0, body),
        fetch(2, "small.csv", 0, format_export([record(0, 1)])),
    ]
    data_dir = write_tables(tmp_path, source_fetches=fetches)
    assert collect_sorted_rows(
        export_version_diff(spark, data_dir), "fetch_id", "n_added"
    ) == [(1, 13_000), (2, 1)]
    records_df = read_export(spark, data_dir)
    intact_count_expr = "count_if(int(id) = record_no AND length(overview) = 600)"
    assert collect_sorted_rows(records_df, "count(*)", intact_count_expr) == [
        (13_001, 13_000)
    ]


@given(
    cells=st.lists(
        st.text('a;"\n\r\\ \t#,é🎬\x00', max_size=6), min_size=72, max_size=72
    ),
    crlf=st.booleans(),
)
def test_python_csv_output_round_trips(spark, cells, crlf):
    records = [
        dict(zip(EXPORT_COLUMNS, row)) for row in batched(cells, len(EXPORT_COLUMNS))
    ]
    files_df = spark.createDataFrame(
        [(format_export(records, "\r\n" if crlf else "\n"),)], "body string"
    )
    expected = [
        (record_no, *(cell or None for cell in row.values()))
        for record_no, row in enumerate(records, start=1)
    ]
    assert (
        collect_sorted_rows(split_exports(files_df), "record_no", *EXPORT_COLUMNS)
        == expected
    )


def test_malformed_records_do_not_fail_read_or_corrupt_next_record(spark):
    malformed_lines = [
        '"never closed;x',
        'a"b;"c"d;e',
        "x;" * 50_000,
        '"' + '""' * 50_000 + '"',
    ]
    files_df = spark.createDataFrame(
        [(f"{STANDARD_HEADER}\n{line}\nsound\n",) for line in malformed_lines],
        "body string",
    )
    assert collect_sorted_rows(split_exports(files_df), "record_no", "adult")[
        len(malformed_lines) :
    ] == [(2, "sound")] * len(malformed_lines)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("split_bytes", ["128m", "16"], ids=["whole", "split"])
def test_read_delimited_preserves_cell_values(
    spark, split_text_at, tmp_path, line_end, split_bytes
):
    split_text_at(split_bytes)
    lines = [
        "\ufeffid;the.title;",
        '1;"a;""b""\r\nc\\";',
        "",
        "2; NA ;x;dropped",
        '3;"NA"',
        "4",
    ]
    (tmp_path / "export.csv").write_bytes(line_end.join([*lines, ""]).encode())
    records_df = read_delimited(spark, str(tmp_path))
    assert records_df.columns == ["src_pos", "id", "the.title", "_c2"]
    assert [row[1:] for row in collect_sorted_rows(records_df)] == [
        ("1", 'a;"b"\r\nc\\', None),
        ("2", " NA ", "x"),
        ("3", None, None),
        ("4", None, None),
    ]


def test_split_read_matches_sequential_read(spark, configure, as_if_large, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", "4096")
    rng = random.Random(0)
    # Cells that start or end with these characters make it ambiguous whether a line starts or continues a record.
    rows = [
        [str(n), *("".join(rng.choices('a;"\n', k=rng.randint(1, 5))) for _ in "ab")]
        for n in range(3000)
    ]
    for name, file_rows in [("a.csv", rows[:2000]), ("b.csv", rows[2000:])]:
        with open(tmp_path / name, "w", newline="") as file:
            csv.writer(file, delimiter=";").writerows(
                [["a", "b", "n"], *([*row[1:], row[0]] for row in file_rows)]
            )
    with open(tmp_path / "b.csv", "a") as file:
        file.write('5" disk;x;3000\nlast;y;3001')
    expected = [*rows, ["3000", '5" disk', "x"], ["3001", "last", "y"]]
    records = collect_sorted_rows(
        read_delimited(spark, str(tmp_path)), "src_pos", "n", "a", "b"
    )
    assert [list(row[1:]) for row in records] == expected


@pytest.fixture(params=["128m", "8"], ids=["whole", "split"])
def read_text(request, spark, split_text_at, tmp_path):
    """Return a function that writes each text to a file and reads the directory, with one or many splits per file."""
    split_text_at(request.param)

    def write_and_read(*texts: str) -> list[tuple]:
        for i, text in enumerate(texts):
            (tmp_path / f"{i}.csv").write_bytes(text.encode())
        records_df = read_delimited(spark, str(tmp_path))
        return [
            tuple(records_df.columns[1:]),
            *(row[1:] for row in collect_sorted_rows(records_df)),
        ]

    return write_and_read


@pytest.mark.parametrize(
    "rest", ["4;5\n", '4;5\n"later";6\n'], ids=["to the end", "into another quote"]
)
def test_unclosed_quote_error_includes_line_number(read_text, rest):
    with pytest.raises(ValueError, match="unclosed quote in line 3"):
        read_text(f'a;b\n1;2\n3;"open\n{rest}')


def test_skips_leading_blank_lines_and_preserves_line_breaks_in_cells(read_text):
    text = '\n\r\nA;a;a\r\n"x\r";"\n\n";"y\r"\r\n'
    assert read_text(text) == [("_c0", "a", "_c2"), ("x\r", "\n\n", "y\r")]


@pytest.mark.parametrize("batch_rows", ["2", "10000"])
def test_preserves_empty_and_duplicate_records_around_record_like_cell(
    read_text, configure, batch_rows
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    header, cell = '"a\nb";c\n', "1;x\n\n" * 6
    text = "\n" * 20 + header + "1;x\n" * 6 + f';\n\n2;"{cell}"\n;NA\n1;x'
    assert read_text(text, header, "") == [
        ("a\nb", "c"),
        *[("1", "x")] * 6,
        (None, None),
        ("2", cell),
        (None, None),
        ("1", "x"),
    ]


def test_only_first_record_is_treated_as_header(read_text):
    with pytest.raises(ValueError, match="does not have the header"):
        read_text("a;b\n1;2\n", "b;a\n2;1\na;b\n")


def test_record_numbers_are_exact_when_file_spans_many_partitions(
    spark, configure, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", "2048")
    overviews = ['a;"\n' * (n % 7 * 150) or None for n in range(1, 30)]
    body = format_export(
        (record(0, n, overview=text) for n, text in enumerate(overviews, 1)), "\r\n\n"
    )
    (tmp_path / "movies.csv").write_bytes(f'{body}"never closed\nspared'.encode())
    lines_df = split_files.read_lines(spark.read, str(tmp_path))
    assert lines_df.rdd.getNumPartitions() > 20
    *valid_rows, _, last_row = collect_sorted_rows(
        read_exports(lines_df), "record_no", "int(id)", "overview", "adult"
    )
    assert valid_rows == [(n, n, text, "False") for n, text in enumerate(overviews, 1)]
    assert last_row == (31, None, None, "spared")


def test_each_load_accepts_only_files_with_its_required_columns(spark, tmp_path):
    bodies = {
        "b.csv": "vote_count;title;id;x;revenue;budget;release_date;vote_average;id\n3;Late;1;;9;1;01/01/2001;5;77\n",
        "a.csv": f'\ufeff\n"genres";id\r\n{format_record_list(5, 4)};1;surplus\r\n{format_record_list(6)};2',
        "c.csv": format_export([record(0, 1), record(0, 3)]),
        "d.csv": "",
    }
    data_dir = write_tables(
        tmp_path,
        source_fetches=[
            fetch(n, name, 0, bodies[name]) for n, name in enumerate(bodies)
        ],
    )
    loaded_df = load_mixed_layouts(spark, data_dir, str(tmp_path))
    assert collect_sorted_rows(
        loaded_df, "id_movies", "title", "id_genres", "movie_file", "genres_file"
    ) == [
        (1, "Late", [4, 5], "b.csv", "a.csv"),
        (2, None, [6], None, "a.csv"),
        (3, "Movie 3", [1], "c.csv", "c.csv"),
    ]
    assert [
        collect_sorted_rows(refused_files(spark, str(tmp_path), load)) for load in LOADS
    ] == [
        [("a.csv", list(MOVIES_LOAD.cells[1:])), ("d.csv", list(MOVIES_LOAD.cells))],
        [("b.csv", ["genres"]), ("d.csv", ["id", "genres"])],
    ]


def test_unclosed_quote_fails_both_loads_and_missing_column_fails_only_affected_load(
    spark, tmp_path
):
    export_path = tmp_path / "export.csv"
    warehouse_dir = str(tmp_path / "warehouse")
    export_path.write_text(format_export([record(0, 1)]))
    refresh_from_files(spark, str(export_path), warehouse_dir)
    unclosed_quote_csv = format_export([record(0, 3)]) + '"open\n'
    genres_only_csv = f"genres;id\n{format_record_list(4)};2"
    for text, error in [(unclosed_quote_csv, ValueError), (genres_only_csv, KeyError)]:
        export_path.write_text(text)
        with pytest.raises(error):
            refresh_from_files(spark, str(export_path), warehouse_dir)
    assert collect_sorted_rows(
        get_curated_table(spark, warehouse_dir, MOVIES_LOAD).read(), "id_movies"
    ) == [(1,)]
    assert collect_sorted_rows(
        get_curated_table(spark, warehouse_dir, GENRES_LOAD).read(), "id_movies"
    ) == [(2,)]


def test_positions_follow_file_order_across_files_and_splits(
    spark, configure, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", "4096")
    for part in range(3):
        numbers = range(5000 * part, 5000 * (part + 1))
        (tmp_path / f"part-{part}.csv").write_text(
            "n\n" + "".join(f"{n}\n" for n in numbers)
        )
    records_df = read_delimited(spark, f"{tmp_path}/part-*.csv")
    assert [int(n) for _, n in collect_sorted_rows(records_df)] == list(range(15_000))


def test_unreadable_files_leave_previous_snapshot_unchanged(spark, tmp_path):
    input_dir = tmp_path / "files"
    output_dir = str(tmp_path / "warehouse")
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(format_export([record(0, 1)]))
    snapshot_files(spark, str(input_dir), output_dir)

    (input_dir / "b.csv").write_text("title;id\nSwapped;2\n")
    with pytest.raises(ValueError, match="does not have the header"):
        snapshot_files(spark, str(input_dir), output_dir)
    with pytest.raises(KeyError, match="budget"):
        snapshot_files(spark, str(input_dir / "b.csv"), output_dir)
    with pytest.raises(AnalysisException):
        snapshot_files(spark, str(input_dir / "absent.csv"), output_dir)
    assert collect_sorted_rows(
        read_published(spark, f"{output_dir}/snapshot"), "id"
    ) == [("1",)]
