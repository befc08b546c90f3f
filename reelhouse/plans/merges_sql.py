"""DuckDB SQL for the tables after the change feed is merged."""

from reelhouse.plans.loads_sql import (
    GENRE_ROW,
    LOADED_GENRES,
    LOADED_MOVIES,
    MOVIE_ROW,
    genre_outcomes,
    movie_outcomes,
    movies_with_genres,
)

_PER_UPDATE_ARGS = ("(SELECT DISTINCT * FROM movie_updates)", "update_id", "update_id")
_IS_LATEST = "row_number() OVER (PARTITION BY id_movies ORDER BY changed_at DESC, update_id DESC) = 1"

UPDATE_OUTCOMES = movie_outcomes(*_PER_UPDATE_ARGS)
VALID_MOVIE_UPDATES = f"(FROM {UPDATE_OUTCOMES} WHERE id_movies IS NOT NULL AND (is_deleted OR reason IS NULL))"
VALID_GENRE_UPDATES = f"""(
    FROM {genre_outcomes(*_PER_UPDATE_ARGS)}
    WHERE id_movies IS NOT NULL AND (is_deleted OR genres = '[]' OR reason IS NULL))"""

MERGED_MOVIES = f"""
WITH deciding AS MATERIALIZED (FROM {VALID_MOVIE_UPDATES} QUALIFY {_IS_LATEST})
SELECT {MOVIE_ROW}, update_id FROM deciding WHERE NOT is_deleted
UNION ALL SELECT *, NULL FROM stored_movies ANTI JOIN deciding USING (id_movies)
"""

MERGED_GENRES = f"""
WITH deciding AS MATERIALIZED (FROM {VALID_GENRE_UPDATES} QUALIFY {_IS_LATEST})
SELECT {GENRE_ROW}, update_id FROM deciding WHERE NOT is_deleted
UNION ALL SELECT *, NULL FROM stored_genres ANTI JOIN deciding USING (id_movies)
"""

_SINCE_EXPORT = "changed_at >= TIMESTAMPTZ '2024-02-01 00:00:00+00'"

RELOADED_CATALOGUE = f"""
WITH edits AS MATERIALIZED (FROM {VALID_MOVIE_UPDATES} WHERE {_SINCE_EXPORT} QUALIFY {_IS_LATEST}),
lists AS MATERIALIZED (FROM {VALID_GENRE_UPDATES} WHERE {_SINCE_EXPORT} QUALIFY {_IS_LATEST}),
movies AS (
    SELECT {MOVIE_ROW}, update_id FROM edits WHERE NOT is_deleted
    UNION ALL SELECT *, NULL FROM ({LOADED_MOVIES}) ANTI JOIN edits USING (id_movies)),
bridge AS (
    SELECT {GENRE_ROW} FROM lists WHERE NOT is_deleted
    UNION ALL SELECT * FROM ({LOADED_GENRES}) ANTI JOIN lists USING (id_movies))
{movies_with_genres("update_id")}
"""
