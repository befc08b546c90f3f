"""DuckDB SQL for catalogue history, which rebuilds full table snapshots for each day or week."""

from reelhouse.plans.feed_sql import DELIVERIES
from reelhouse.plans.loads_sql import MOVIE_ROW
from reelhouse.plans.merges_sql import (
    MERGED_MOVIES,
    VALID_GENRE_UPDATES,
    VALID_MOVIE_UPDATES,
)

_UTC = "make_timestamp(epoch_us(changed_at))"
_IS_LATEST = "row_number() OVER (PARTITION BY period, id_movies ORDER BY changed_at DESC, update_id DESC) = 1"


def _build_period_snapshot_ctes(unit: str) -> str:
    """Build the CTEs for ``periods`` and for the ``movies`` and ``genres`` snapshots of each ``period``."""
    as_of_join = (
        f"JOIN periods ON date_trunc('{unit}', {_UTC}) <= period QUALIFY {_IS_LATEST}"
    )
    return f"""
    periods AS MATERIALIZED (SELECT DISTINCT date_trunc('{unit}', utc)::DATE AS period FROM {DELIVERIES}),
    every AS (SELECT list(period) FROM periods),
    changed AS MATERIALIZED (FROM {VALID_MOVIE_UPDATES} {as_of_join}),
    relisted AS (FROM {VALID_GENRE_UPDATES} {as_of_join}),
    movies AS MATERIALIZED (
        SELECT {MOVIE_ROW}, period FROM changed WHERE NOT is_deleted
        UNION ALL
        FROM (SELECT *, unnest((FROM every)) AS period FROM stored_movies) ANTI JOIN changed USING (period, id_movies)),
    genres AS (
        SELECT unnest(records).id AS id_genres, id_movies, period FROM relisted WHERE NOT is_deleted
        UNION ALL
        FROM (SELECT id_genres, id_movies, unnest((FROM every)) AS period FROM stored_genres)
        ANTI JOIN relisted USING (period, id_movies))"""


MOVIES_BEFORE_LAST_DAY = f"""
WITH earlier AS MATERIALIZED (FROM movie_updates WHERE {_UTC} < (SELECT max(utc)::DATE FROM {DELIVERIES}))
FROM (WITH movie_updates AS (FROM earlier) FROM ({MERGED_MOVIES}))
"""

DAILY_GROWTH = f"""
WITH {_build_period_snapshot_ctes("day")},
touched AS (
    SELECT period, id_movies, NOT is_deleted AS is_listed,
        (SELECT max(p.period) FROM periods p WHERE p.period < c.period) AS eve
    FROM changed c WHERE {_UTC}::DATE = period),
compared AS (
    SELECT t.*, if(eve IS NULL, s.id_movies, m.id_movies) IS NOT NULL AS was_listed
    FROM touched t LEFT JOIN movies m ON m.period = eve AND m.id_movies = t.id_movies
    LEFT JOIN stored_movies s ON s.id_movies = t.id_movies)
SELECT period AS change_day, count(*) FILTER (is_listed > was_listed) AS n_added,
    count(*) FILTER (is_listed < was_listed) AS n_withdrawn, count(*) FILTER (is_listed AND was_listed) AS n_edited,
    (SELECT count(*) FROM movies m WHERE m.period = c.period) AS n_movies
FROM compared c GROUP BY period
"""

WEEKLY_LEADERS = f"""
WITH {_build_period_snapshot_ctes("week")}
SELECT period AS week_start, id_genres, id_movies, title, vote_average, vote_count,
    count(*) OVER (PARTITION BY period, id_genres) AS n_movies
FROM genres JOIN movies USING (period, id_movies)
QUALIFY row_number() OVER (PARTITION BY period, id_genres ORDER BY vote_average DESC, vote_count DESC, id_movies) = 1
"""
