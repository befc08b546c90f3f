"""DuckDB SQL for the full catalogue refreshes."""

from reelhouse.plans.landing_sql import LANDED_RECORDS
from reelhouse.plans.loads_sql import (
    IS_FATAL,
    GENRE_ROW,
    LOADED_GENRES,
    LOADED_MOVIES,
    MOVIE_ROW,
    genre_outcomes,
    movie_outcomes,
)
from reelhouse.plans.reports_sql import select_genre_leaders

LEADERS_OF_DOWNLOADS = f"""
WITH landed AS MATERIALIZED ({LANDED_RECORDS}),
movies AS (SELECT {MOVIE_ROW} FROM {movie_outcomes("landed", "file_name, record_no")} WHERE reason IS NULL),
bridge AS (SELECT {GENRE_ROW} FROM {genre_outcomes("landed", "file_name, record_no")} WHERE reason IS NULL)
SELECT * FROM {select_genre_leaders("movies", "bridge")}
"""

LEADERS_BY_PHASE = f"""
WITH movies AS ({LOADED_MOVIES}), bridge AS ({LOADED_GENRES})
SELECT 'before' AS phase, * FROM {select_genre_leaders()}
UNION ALL SELECT 'stopped', * FROM {select_genre_leaders("movies")}
UNION ALL SELECT 'resumed', * FROM {select_genre_leaders("movies", "bridge")}
"""

REFRESH_ATTEMPTS = f"""
WITH ids AS (
    SELECT 'movies' AS target, false AS is_new, id_movies FROM stored_movies
    UNION ALL SELECT 'genres', false, id_movies FROM stored_genres
    UNION ALL SELECT 'movies', true, id_movies FROM ({LOADED_MOVIES})
    UNION ALL SELECT 'genres', true, id_movies FROM ({LOADED_GENRES})),
targets AS (
    SELECT 'movies' AS target, count(*) FILTER ({IS_FATAL}) = 0 AS is_clean FROM {movie_outcomes()}
    UNION ALL SELECT 'genres', count(*) FILTER ({IS_FATAL}) = 0 FROM {genre_outcomes()}),
attempts AS (
    SELECT target, attempt, attempt <> 2 OR is_clean AS published, attempt > 1 AND published AS is_new
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS attempt FROM targets))
SELECT target, attempt, attempt = 1 AS created, published, count(id_movies) AS n_rows,
    count(DISTINCT id_movies) AS n_movies, coalesce(sum(id_movies), 0)::DECIMAL(38, 0) AS id_sum
FROM attempts LEFT JOIN ids USING (target, is_new)
GROUP BY target, attempt, published
"""
