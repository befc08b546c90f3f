"""DuckDB SQL for repairing malformed records."""

from reelhouse.functions.cells_sql import missing, parse_date, parse_id
from reelhouse.layout import RAW_COLUMNS
from reelhouse.plans.loads_sql import LOADED_MOVIES, MOVIE_ROW, movie_outcomes

_RECORDS = f"""(
    SELECT *, [{", ".join(RAW_COLUMNS)}] AS cells, {parse_id("id")} AS id_movies,
        list_max([if({missing("c")}, 0, i) FOR c, i IN cells]) AS last_filled
    FROM movies_raw)"""

UNSHIFTED_RECORDS = f"""
SELECT src_pos, shift_by, id,
    if(shift_by = 0, overview, array_to_string([coalesce(c, '') FOR c IN cells[10:10 + shift_by]], ';')) AS overview,
    cells[15 + shift_by] AS release_date, cells[16 + shift_by] AS revenue, cells[21 + shift_by] AS title,
    cells[23 + shift_by] AS vote_average, cells[24 + shift_by] AS vote_count
FROM (SELECT *, greatest(last_filled - 24, 0)::INT AS shift_by FROM {_RECORDS})
"""

REJOINED_RECORDS = f"""
WITH records AS (SELECT *, lead(src_pos) OVER (ORDER BY src_pos) AS next_pos FROM {_RECORDS}),
tails AS (FROM records WHERE id_movies IS NULL AND NOT {missing("adult")} AND last_filled < 16)
SELECT h.src_pos, h.id_movies, t.src_pos AS tail_pos, concat_ws(chr(10), h.overview, t.adult) AS overview,
    t.id AS release_date, t.external_id AS revenue, t.poster_path AS title, t.production_countries AS vote_average,
    t.release_date AS vote_count
FROM records h LEFT JOIN tails t ON t.src_pos = h.next_pos
WHERE h.id_movies IS NOT NULL AND h.last_filled = 10
"""

RESPELLED_CELLS = rf"""
WITH cells AS (
    UNPIVOT (SELECT src_pos, id, revenue, budget, release_date, vote_average, vote_count FROM movies_raw)
    ON COLUMNS(* EXCLUDE (src_pos)) INTO NAME column_name VALUE found)
SELECT src_pos, column_name, found, CASE
    WHEN column_name = 'id' AND regexp_full_match(found, ' *[0-9]+(\.0+)? *') THEN split_part(trim(found), '.', 1)
    WHEN column_name IN ('revenue', 'budget') AND regexp_full_match(found, '\$?(\d+|\d\d?\d?(,\d\d\d)+)(\.\d+)?')
        THEN translate(found, '$,', '')
    WHEN column_name = 'vote_average' AND regexp_full_match(found, '\d\d?,\d\d?') THEN replace(found, ',', '.')
    WHEN column_name = 'vote_count' AND regexp_full_match(found, '\d+ votes?') THEN split_part(found, ' ', 1)
    WHEN column_name = 'release_date' THEN strftime(
        if(regexp_full_match(found[11:], ' \d\d:\d\d:\d\d'), {parse_date("found[:10]")}, {parse_date("found", "%Y-%m-%d")}),
        '%d/%m/%Y') END AS corrected
FROM cells WHERE corrected <> found
"""

REPAIRED_RECORDS = f"""
WITH rejoined AS MATERIALIZED (FROM ({REJOINED_RECORDS}) WHERE tail_pos IS NOT NULL),
others AS (FROM ({UNSHIFTED_RECORDS}) WHERE src_pos NOT IN (SELECT unnest([src_pos, tail_pos]) FROM rejoined)),
whole AS MATERIALIZED (
    SELECT r.* EXCLUDE (id), m.id, m.budget
    FROM (FROM rejoined UNION ALL BY NAME FROM others) r JOIN movies_raw m USING (src_pos)),
respelled AS (WITH movies_raw AS (FROM whole) SELECT src_pos FROM ({RESPELLED_CELLS}))
SELECT src_pos, title, concat_ws(',', if(shift_by > 0, 'unshifted', NULL), if(tail_pos IS NULL, NULL, 'rejoined'),
    if(src_pos IN (FROM respelled), 'respelled', NULL)) AS repairs
FROM whole WHERE repairs <> ''
"""

RECOVERED_MOVIES = f"""
WITH rejoined AS (SELECT * EXCLUDE (id_movies), id_movies::TEXT AS id, 'rejoined' AS repair FROM ({REJOINED_RECORDS})),
others AS (SELECT *, 'unshifted' AS repair FROM ({UNSHIFTED_RECORDS}) ANTI JOIN rejoined USING (src_pos)),
repaired AS (
    SELECT r.*, budget FROM (FROM rejoined UNION ALL BY NAME FROM others) r JOIN movies_raw USING (src_pos))
SELECT {MOVIE_ROW}, repair FROM {movie_outcomes("repaired")} ANTI JOIN ({LOADED_MOVIES}) USING (id_movies)
WHERE reason IS NULL
"""
