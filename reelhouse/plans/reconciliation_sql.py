"""DuckDB SQL for load reconciliation."""

from reelhouse.functions.cells_sql import null_if_missing, parse_id
from reelhouse.layout import MOVIE_SOURCE_COLUMNS, MOVIES
from reelhouse.plans.loads_sql import (
    IS_FATAL,
    LOADED_GENRES,
    LOADED_MOVIES,
    genre_outcomes,
    movie_outcomes,
)
from reelhouse.plans.reports_sql import SAVED_REPORT_ROWS

_OUTCOMES = f"""(
    SELECT 'movies' AS target, src_pos, id, id_movies, early, reason FROM {movie_outcomes()}
    UNION ALL SELECT 'genres', src_pos, id, id_movies, early, reason FROM {genre_outcomes()})"""
_COMPARISON_EXPRS = [
    f"coalesce({null_if_missing(column)}, '')" for column in MOVIE_SOURCE_COLUMNS
]
_CONFLICTS = [
    f"if(count(DISTINCT {expr}) > 1, '{column}', NULL)"
    for column, expr in zip(MOVIE_SOURCE_COLUMNS, _COMPARISON_EXPRS)
]
_CHANGES = [
    f"if(o.{column} <> n.{column}, '{column}', NULL)" for column in MOVIES.columns
]

LOAD_FUNNEL = f"""
WITH targets(target, names) AS (VALUES
    ('movies', ['raw', 'missing', 'bad_id', 'date_in_revenue', 'bad_number', 'bad_date', 'bad_count', 'zero_profit',
        'repeated_id', 'over_limit']),
    ('genres', ['raw', 'missing', 'sentinel', 'bad_id', 'repeated_id', 'bad_list', 'repeated_genre', 'over_limit'])),
stages AS (SELECT target, generate_subscripts(names, 1)::INT - 1 AS stage_no, unnest(names) AS reason FROM targets)
SELECT target, stage_no, reason AS stage, count(src_pos) AS n_removed,
    (SELECT count(*) FROM movies_raw) - sum(n_removed) OVER (PARTITION BY target ORDER BY stage_no)::BIGINT AS n_left
FROM stages LEFT JOIN {_OUTCOMES} USING (target, reason)
GROUP BY target, stage_no, reason
"""

REJECTED_ROWS = f"""
SELECT target, src_pos, id AS raw_id, reason, {IS_FATAL} AS fatal,
    if(reason = 'repeated_id', min(src_pos) OVER (PARTITION BY target, id_movies, early), NULL) AS kept_pos
FROM {_OUTCOMES} QUALIFY reason IS NOT NULL
"""

REPEATED_ID_CONFLICTS = f"""
WITH repeated AS (
    SELECT {parse_id("id")} AS id_movies, count(*) AS n_rows, min(src_pos) AS first_pos,
        count(DISTINCT [{", ".join(_COMPARISON_EXPRS)}]) AS n_versions,
        concat_ws(',', {", ".join(_CONFLICTS)}) AS conflicts
    FROM movies_raw WHERE id_movies IS NOT NULL GROUP BY id_movies HAVING n_rows > 1),
split AS (SELECT id_movies FROM {_OUTCOMES} WHERE reason IS NULL GROUP BY id_movies HAVING count(DISTINCT src_pos) = 2)
SELECT *, id_movies IN (FROM split) AS split_source FROM repeated
"""

REFRESH_CHANGES = f"""
SELECT id_movies,
    CASE WHEN o.id_movies IS NULL THEN 'insert' WHEN n.id_movies IS NULL THEN 'delete' ELSE 'update' END AS change_kind,
    nullif(concat_ws(',', {", ".join(_CHANGES)}), '') AS changed_columns, o.lucro AS old_lucro, n.lucro AS new_lucro
FROM stored_movies o FULL JOIN ({LOADED_MOVIES}) n USING (id_movies)
WHERE change_kind <> 'update' OR changed_columns IS NOT NULL
"""

REPORT_CHANGES = f"""
WITH o AS MATERIALIZED ({SAVED_REPORT_ROWS}),
n AS MATERIALIZED (
    WITH stored_movies AS MATERIALIZED ({LOADED_MOVIES}), stored_genres AS MATERIALIZED ({LOADED_GENRES})
    {SAVED_REPORT_ROWS})
SELECT coalesce(n.report, o.report) AS report, coalesce(n.id_genres, o.id_genres) AS id_genres,
    coalesce(n.id_movies, o.id_movies) AS id_movies, coalesce(n.title, o.title) AS title,
    o.place AS old_place, n.place AS new_place,
    if(o.place IS NULL, 'enters', if(n.place IS NULL, 'leaves', 'moves')) AS change_kind
FROM o FULL JOIN n
    ON o.report = n.report AND o.id_genres IS NOT DISTINCT FROM n.id_genres
    AND o.id_movies IS NOT DISTINCT FROM n.id_movies
WHERE o.place IS DISTINCT FROM n.place
"""
