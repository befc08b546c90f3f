"""Small input tables for the tests. All rows, including the deliberately corrupted ones, are synthetic."""

import csv
import io
import random
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from reelhouse.layout import (
    EXPORT_COLUMNS,
    LOADED_COLUMNS,
    RAW_COLUMNS,
    STANDARD_HEADER,
)
from reelhouse.sources.tables import SCHEMAS

START = datetime(2024, 1, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}

EDGE_CASE_TITLES = [
    'Semi;colon "Q"',
    " spaced ",
    "two\nlines",
    "two\r\nlines",
    "back\\slash\\",
    '"',
    "#hash",
    "${env:HOME}",
    "Ünï 映画 🎬",
    "🎬" * 255,
    "x" * 256,
]
EDGE_CASE_NAMES = [
    "Kid's",
    'say "hi"',
    'it\'s "both"',
    "a\\b",
    "a\nb\rc",
    "{'id': 1}",
    " Drama",
    "DRAMA",
    "",
    "é🎬",
    None,
]
EDGE_CASE_FILE_NAMES = [
    "A.csv",
    "a.csv",
    "a.csv ",
    "../up.csv",
    "dir/sub.csv",
    "_hidden.csv",
    ".dot",
    "packed.csv.gz",
    "star*[1]{x}?.csv",
    "a+b%20:c~.csv",
    "k=v",
    "",
    "..",
    "映" * 120 + ".csv",
]
_INVALID_NUMBERS = ["7,5", "$5", "inf", "1e999", "1d", "\t1"]
_EDGE_CASE_NUMBERS = [
    "0",
    " 12 ",
    "12.",
    ".5",
    "1.5E+07",
    "-3",
    "+4",
    *_INVALID_NUMBERS,
    "1e20",
    "1e36",
]
_EDGE_CASE_CELLS = {
    "id": [
        "[]",
        "007",
        "-4",
        "4.0",
        " 4",
        "4\n",
        "４",
        "20/08/1997",
        "2147483647",
        "2147483648",
        "9" * 19,
        "0",
    ],
    "title": EDGE_CASE_TITLES,
    "revenue": [
        *_EDGE_CASE_NUMBERS,
        "12/12/2012",
        "x ١٢/١٢/٢٠١٢",
        "100.125",
        "99.999",
        "100",
    ],
    "budget": _EDGE_CASE_NUMBERS,
    "release_date": [
        "99/99/9999",
        "1999-05-05",
        "12/31/1999",
        "29/02/1900",
        "29/02/2000",
        "01/01/1599",
        "01/01/1600",
        "1/2/2003",
        "01/02/2003 (TV)",
        "01/02/2003 10:00:00",
        "０１/０２/２００３",
    ],
    "vote_average": _EDGE_CASE_NUMBERS,
    "vote_count": [
        *_EDGE_CASE_NUMBERS,
        "600.9",
        "-0.9",
        "2147483647.9",
        "2147483648",
        "-2147483648.9",
        "-2147483649",
    ],
}
_EDGE_CASE_LISTS = [
    "[]",
    "[ ]",
    "()",
    "junk",
    "[{'id': 1, 'name': 'A'},]",
    " ({'id': 2, 'name': 'B'},) ",
    "({'id': 2, 'name': 'B'})",
    "[{'name': 'M\\xe9lo', \"id\": '03', 'rank': 1.5}]",
    "[{'id': 1}]",
    "[{'id': 1, 'name': null}]",
    "[{'id': 1, 'name': 5}]",
    "[{'id': 01, 'name': 'A'}]",
    "{'id': 1, 'name': 'A'}",
    "[{'id': 1, 'name': 'A'}] tail",
    "[{'id': 1, 'name': 'A'}, {'id': 1, 'name': '0'}]",
    "[{'id': -5, 'name': 'A'}]",
    "[{'id': 3000000000, 'name': 'A'}]",
    f"[{{'id': {2**63}, 'name': 'A'}}]",
    f"[{{'id': 1, 'name': '{'n' * 256}'}}]",
]


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write all five input tables as Parquet and return the data directory. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (name, _ARROW_TYPES[data_type])
            for name, data_type in map(str.split, ddl.split(", "))
        )
        pq.write_table(
            pa.Table.from_pylist(list(tables.get(table_name, ())), schema),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def format_record_list(*ids: int) -> str:
    return repr([{"id": record_id, "name": f"Name {record_id}"} for record_id in ids])


def record(src_pos: int, movie_id: int | str | None, **cells: str | None) -> dict:
    """Build a raw record from defaults valid for both the movie and genre loads, overridden by ``cells``."""
    defaults = {
        "adult": "False",
        "id": None if movie_id is None else str(movie_id),
        "overview": "Something happens.",
        "title": f"Movie {movie_id}",
        "revenue": "900",
        "budget": "100",
        "release_date": "13/02/2003",
        "vote_average": "6.5",
        "vote_count": "10",
        "genres": format_record_list(1),
    }
    return {"src_pos": src_pos, **defaults, **cells}


def update(
    update_id: int,
    movie_id: int | str,
    minute: float,
    delay: float = 1,
    deleted: bool = False,
    **cells,
) -> dict:
    """Build an update event that occurs ``minute`` minutes after ``START`` and is sent ``delay`` minutes later."""
    changed_at = START + timedelta(minutes=minute)
    payload = record(0, movie_id, **cells)
    return {
        "update_id": update_id,
        "changed_at": changed_at,
        "sent_at": changed_at + timedelta(minutes=delay),
        "is_deleted": deleted,
        **{column: payload[column] for column in LOADED_COLUMNS},
    }


def make_stored_movie(movie_id: int, **overrides) -> dict:
    defaults = {
        "title": f"Stored {movie_id}",
        "revenue": 900.0,
        "budget": 100.0,
        "release_date": "13/02/2003",
        "vote_average": 5.0,
        "vote_count": 10,
        "lucro": "$800.00",
    }
    return {"id_movies": movie_id, **defaults, **overrides}


def make_stored_genre(genre_id: int, movie_id: int, name: str | None = "Drama") -> dict:
    return {"id_genres": genre_id, "name_genres": name, "id_movies": movie_id}


def fetch(
    fetch_id: int, file_name: str, hour: int, body: str | None, status: int | None = 200
) -> dict:
    fetched_at = START + timedelta(hours=hour)
    return {
        "fetch_id": fetch_id,
        "file_name": file_name,
        "fetched_at": fetched_at,
        "http_status": status,
        "body": body,
    }


def format_export(records: Iterable[dict], line_ending: str = "\n") -> str:
    """Serialize the records as a CSV export with the standard header."""
    lines = (
        _format_csv_line([row.get(column) for column in RAW_COLUMNS]) for row in records
    )
    return line_ending.join([STANDARD_HEADER, *lines, ""])


def generate_dirty_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate skewed tables with many malformed values, ties and duplicates.

    A single movie, file and genre each account for about a third of the rows.
    """
    rng = random.Random(seed)
    return {
        "movies_raw": _generate_dirty_export(rng, 600),
        "movie_updates": _generate_dirty_updates(rng),
        "source_fetches": _generate_dirty_fetches(rng),
        "stored_movies": [
            _generate_dirty_stored_movie(rng, movie_id)
            for movie_id in [*rng.sample(range(200), 150), 2**40, -(2**40)]
        ],
        "stored_genres": [
            make_stored_genre(
                genre_id,
                movie_id,
                None if genre_id == 9 else rng.choice(EDGE_CASE_NAMES),
            )
            for movie_id in [*range(200), 2**40]
            for genre_id in _sample_skewed_ids(rng, 10)
        ],
    }


def _sample_skewed_ids(rng: random.Random, upper_bound: int) -> list[int]:
    return (
        [1]
        if rng.random() < 1 / 3
        else rng.sample(range(1, upper_bound), rng.randint(0, 5))
    )


def _generate_dirty_record(rng: random.Random, src_pos: int) -> dict:
    row = record(
        src_pos,
        7 if rng.random() < 1 / 3 else rng.randrange(260),
        title=rng.choice(["Twin", " twin ", "ÉTÉ", "été", "Other", f"Movie {src_pos}"]),
        belongs_to_collection=format_record_list(src_pos % 30)[
            1 : -1 if src_pos % 7 else -2
        ],
        external_id=f"x{rng.randrange(300)}",
        revenue=str(rng.choice([0, 100, 5000, 1234567])),
        release_date=f"0{rng.randint(1, 9)}/0{rng.randint(1, 3)}/2003",
        vote_average=str(rng.randint(5, 8)),
        vote_count=str(rng.randrange(30)),
        genres=repr(
            [
                {"id": genre_id, "name": rng.choice(EDGE_CASE_NAMES)}
                for genre_id in _sample_skewed_ids(rng, 10)
            ]
        ),
        production_companies=format_record_list(*_sample_skewed_ids(rng, 40)),
    )
    for column in [
        *_EDGE_CASE_CELLS,
        "genres",
        "production_companies",
        "external_id",
        "overview",
    ]:
        if rng.random() < 0.12:
            row[column] = rng.choice(_EDGE_CASE_CELLS.get(column, _EDGE_CASE_LISTS))
        elif rng.random() < 0.02:
            row[column] = rng.choice([None, "", "NA", "#N/A N/A"])
    return row


def _generate_dirty_export(rng: random.Random, n_records: int) -> list[dict]:
    split_index = EXPORT_COLUMNS.index("overview") + 1
    lines = []
    for i in range(n_records):
        row = _generate_dirty_record(rng, i)
        cells, corruption_draw = [
            row.get(column) for column in EXPORT_COLUMNS
        ], rng.random()
        if corruption_draw < 0.05:
            extra_cells = rng.choices([" more", None, "NA"], k=rng.randint(1, 3))
            lines.append(cells[:split_index] + extra_cells + cells[split_index:])
        elif corruption_draw < 0.15:
            lines.append(cells[:split_index])
            lines.extend(
                [["the rest", *cells[split_index:]]] * rng.choice([0, 1, 1, 2])
            )
        else:
            lines.extend([cells] * rng.choice([1] * 9 + [2]))
    positions = sorted(rng.sample(range(-(10**12), 10**12), len(lines)))
    rows = [
        {"src_pos": src_pos, **dict(zip(RAW_COLUMNS, cells))}
        for src_pos, cells in zip(positions, lines)
    ]
    return rng.sample(rows, len(rows))


def _generate_dirty_updates(rng: random.Random) -> list[dict]:
    rows = []
    for update_id in rng.sample(range(10_000), 700):
        cells = (
            _generate_dirty_record(rng, 0)
            if rng.random() < 0.6
            else record(0, rng.choice([7, 7, 8, 9]))
        )
        minute = (
            rng.choice([0, 1, 6, 7, 8, 30]) * 1440
            + rng.randrange(-20, 20) * 30
            + rng.choice([0, 0, 1e-6, 7])
        )
        payload = {column: cells[column] for column in LOADED_COLUMNS}
        row = update(
            update_id,
            0,
            minute,
            rng.choice([1, 1, 1, -5, 60, 61, 9000]),
            rng.random() < 0.1,
            **payload,
        )
        rows.extend([row] * rng.choice([1] * 8 + [2, 4]))
    return rng.sample(rows, len(rows))


def _generate_dirty_fetches(rng: random.Random) -> list[dict]:
    def generate_body() -> str | None:
        if rng.random() < 0.25:
            nonstandard_headers = [
                STANDARD_HEADER[:-1],
                STANDARD_HEADER + ";",
                STANDARD_HEADER.replace("title", "name"),
            ]
            nonstandard_bodies = (f"{header}\n1;2\n" for header in nonstandard_headers)
            return rng.choice(
                [
                    None,
                    "",
                    "\n",
                    STANDARD_HEADER,
                    "id,title\n1,A\n",
                    *nonstandard_bodies,
                ]
            )
        records = _generate_dirty_export(rng, rng.randint(0, 12))
        padded_rows = (
            [row.get(column) for column in RAW_COLUMNS] + ["x"] * 3 for row in records
        )
        lines = [
            _format_csv_line(cells[: rng.choice([27] * 6 + [21, 30])])
            for cells in padded_rows
        ]
        lines.insert(
            rng.randint(0, len(lines)), rng.choice(["", " ", '""', ";", "#note"])
        )
        line_ending = rng.choice(["\n", "\r\n"])
        return (
            rng.choice(["", "\ufeff"])
            + line_ending.join([STANDARD_HEADER, *lines])
            + rng.choice(["", line_ending])
        )

    file_names = EDGE_CASE_FILE_NAMES * 3 + ["hot.csv"] * 24
    rows = [
        fetch(
            fetch_id,
            file_name,
            rng.randrange(8),
            generate_body(),
            rng.choice([200] * 5 + [404, None]),
        )
        for fetch_id, file_name in zip(
            rng.sample(range(-50, 500), len(file_names)), file_names
        )
    ]
    return [
        *rows,
        fetch(900, "never.csv", 0, "Not found", 404),
        fetch(901, "empty.csv", 0, ""),
    ]


def _generate_dirty_stored_movie(rng: random.Random, movie_id: int) -> dict:
    valid_dates = [f"13/02/{year}" for year in (1989, 1990, 1991, 1993)]
    profit_strings = [
        "$-12.99",
        "$-12.01",
        "$-0.50",
        "$1,234.50",
        " $ +7",
        "n/a",
        "",
        f"${movie_id:,}.00",
    ]
    return make_stored_movie(
        movie_id,
        title=rng.choice([*EDGE_CASE_TITLES, "NA", "", "lone\rreturn", "\ttab"]),
        revenue=rng.choice([0.0, 0.1, 100.0, 2.5e6, 1e7, 1e22, rng.uniform(0, 1e8)]),
        budget=rng.choice([0.0, 3.0, 1e6, 1e6, 1e7, 1e12, rng.uniform(0, 1e7)]),
        release_date=rng.choice(_EDGE_CASE_CELLS["release_date"] + valid_dates * 5),
        vote_average=rng.choice([0.0, 5.5, 7.25, 10.0]),
        vote_count=rng.choice([0, 1, 2, 50, 50, -(2**31), 2**31 - 1]),
        lucro=rng.choice(profit_strings * 3 + ["$" + "9" * 20, "$-" + "9" * 20]),
    )


def _format_csv_line(cells: Sequence[str | None]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";").writerow(cells)
    return buffer.getvalue().removesuffix("\r\n")
