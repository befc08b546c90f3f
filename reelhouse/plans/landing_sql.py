"""DuckDB SQL for landing and reading the export files."""

from reelhouse.functions.cells_sql import null_if_missing
from reelhouse.layout import EXPORT_COLUMNS, LOADED_COLUMNS, STANDARD_HEADER
from reelhouse.plans.loads_sql import IS_FATAL, genre_outcomes, movie_outcomes

FETCHES = rf"""(
    SELECT *, coalesce(http_status = 200 AND body IS NOT NULL, false) AS ok,
        regexp_replace(regexp_split_to_array(body, '\r?\n')[1], '^\x{{FEFF}}', '') AS header,
        header = '{STANDARD_HEADER}' AS is_standard
    FROM source_fetches)"""


def select_latest_downloads(condition: str = "ok") -> str:
    return f"""(SELECT * FROM {FETCHES} WHERE {condition}
        QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY fetched_at DESC, fetch_id DESC) = 1)"""


def parse_standard_records(fetches: str) -> str:
    """Build a subquery that parses the records of successful fetches with the standard header."""
    select_list = ", ".join(
        f"{null_if_missing(f'cells[{i}]')} AS {name}"
        for i, name in enumerate(EXPORT_COLUMNS, start=1)
    )
    parsed_rows = _parse_delimited_rows(f"(FROM {fetches} WHERE ok AND is_standard)")
    return f"(SELECT fetch_id, file_name, record_no, {select_list} FROM {parsed_rows} WHERE record_no > 0)"


def parse_records_by_header(fetches: str) -> str:
    """Build a subquery that resolves the loaded columns by name from each fetch's header row (``names``)."""
    select_list = ", ".join(
        f"{null_if_missing(f"cells[list_position(names, '{name}')]")} AS {name}"
        for name in LOADED_COLUMNS
    )
    header_expr = (
        "first(cells) OVER (PARTITION BY fetch_id ORDER BY record_no) AS names"
    )
    rows_with_header = f"SELECT *, {header_expr} FROM {_parse_delimited_rows(fetches)}"
    return f"(SELECT file_name, record_no, names, {select_list} FROM ({rows_with_header}) WHERE record_no > 0)"


def _parse_delimited_rows(fetches: str) -> str:
    """Build a subquery that tokenizes each body and groups its fields into rows, including the header row."""
    return rf"""(
    WITH tokenized AS (
        SELECT fetch_id, file_name,
            regexp_extract_all(ltrim(body, chr(65279)) || chr(10), '("([^"]|"")*"|[^;\r\n]*)(;|\r?\n)') AS tokens
        FROM {fetches}),
    tokens AS (SELECT fetch_id, file_name, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS i FROM tokenized),
    fields AS (
        SELECT *, regexp_replace(token, '(;|\r?\n)$', '') AS field,
            count(*) FILTER (token[-1] <> ';') OVER (PARTITION BY fetch_id ORDER BY i DESC) AS lines_left
        FROM tokens),
    lines AS (
        SELECT fetch_id, file_name, row_number() OVER (PARTITION BY fetch_id ORDER BY lines_left DESC) - 1 AS record_no,
            list(if(field[1] = '"', replace(field[2:-2], '""', '"'), field) ORDER BY i) AS cells
        FROM fields GROUP BY fetch_id, file_name, lines_left HAVING count(*) > 1 OR max(field) <> '')
    FROM lines)"""


LANDED_FILES = f"""
SELECT file_name, landed.fetch_id, landed.fetched_at, strlen(landed.body) AS n_bytes, sha256(landed.body) AS sha256,
    count(*) FILTER (NOT f.ok AND (landed.fetch_id IS NULL
        OR (f.fetched_at, f.fetch_id) > (landed.fetched_at, landed.fetch_id))) AS failed_since
FROM {FETCHES} f LEFT JOIN {select_latest_downloads()} landed USING (file_name)
GROUP BY ALL
"""

LANDED_RECORDS = f"SELECT * EXCLUDE (fetch_id) FROM {parse_standard_records(select_latest_downloads())}"

STRICT_LOAD_OUTCOMES = f"""
WITH landed AS MATERIALIZED ({LANDED_RECORDS}),
outcomes AS (
    SELECT file_name, 'movies' AS target, reason, 1 AS n FROM {movie_outcomes("landed", "record_no", "file_name")}
    UNION ALL
    SELECT file_name, 'genres', reason, len(records) FROM {genre_outcomes("landed", "record_no", "file_name")}),
totals AS (
    SELECT file_name, target, if(is_standard, count(*) FILTER ({IS_FATAL}), NULL) AS fatal_rows,
        coalesce(sum(n) FILTER (reason IS NULL), 0)::BIGINT AS n
    FROM (SELECT file_name, is_standard, unnest(['movies', 'genres']) AS target FROM {select_latest_downloads()})
    LEFT JOIN outcomes USING (file_name, target)
    GROUP BY file_name, target, is_standard)
SELECT file_name, target, if(fatal_rows = 0, 200, 500) AS status_code, fatal_rows,
    if(fatal_rows = 0, n, 0) AS rows_loaded
FROM totals
"""
