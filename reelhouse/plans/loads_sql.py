"""DuckDB SQL for the movies and genres loads."""

from reelhouse.functions.cells_sql import (
    has_date_format,
    format_dollars,
    fits_int32,
    missing,
    number,
    parse_id,
    with_parsed_records,
)

IS_FATAL = "coalesce(reason IN ('bad_number', 'bad_count', 'bad_list', 'repeated_genre', 'over_limit'), false)"
MOVIE_ROW = """id_movies, title, earned AS revenue, spent AS budget, release_date, rating AS vote_average,
    try_cast(votes AS INT) AS vote_count, lucro"""
GENRE_ROW = (
    "unnest(records).id AS id_genres, unnest(records).name AS name_genres, id_movies"
)


def movie_outcomes(
    source: str = "movies_raw", order: str = "src_pos", partition_by: str = "1"
) -> str:
    """Build a subquery that adds typed columns and the movies load's rejection ``reason`` to each record."""
    required_columns = (
        "id",
        "title",
        "revenue",
        "budget",
        "release_date",
        "vote_average",
        "vote_count",
    )
    return f"""(
    WITH typed AS (
        SELECT *, {parse_id("id")} AS id_movies, {number("revenue")} AS earned, {number("budget")} AS spent,
            {number("vote_average")} AS rating, trunc({number("vote_count")}) AS votes
        FROM {source}),
    screened AS (
        SELECT *, {format_dollars("earned - spent")} AS lucro, CASE
            WHEN {" OR ".join(map(missing, required_columns))} THEN 'missing'
            WHEN id_movies IS NULL THEN 'bad_id'
            WHEN {has_date_format("revenue")} THEN 'date_in_revenue'
            WHEN earned IS NULL OR spent IS NULL OR rating IS NULL THEN 'bad_number'
            WHEN NOT {has_date_format("release_date")} THEN 'bad_date'
            WHEN votes IS NULL THEN 'bad_count'
            WHEN earned = spent THEN 'zero_profit' END AS early
        FROM typed)
    SELECT *, CASE
        WHEN early IS NOT NULL THEN early
        WHEN row_number() OVER (PARTITION BY {partition_by}, id_movies, early ORDER BY {order}) > 1 THEN 'repeated_id'
        WHEN length(title) > 255 OR length(release_date) > 15 OR length(lucro) > 50 OR isinf(earned - spent)
            OR NOT {fits_int32("id_movies")} OR NOT {fits_int32("votes")} THEN 'over_limit' END AS reason
    FROM screened)"""


def genre_outcomes(
    source: str = "movies_raw", order: str = "src_pos", partition_by: str = "1"
) -> str:
    """Build a subquery that adds the parsed genre list and the genres load's rejection ``reason`` to each record."""
    return f"""(
    WITH screened AS (
        SELECT *, {parse_id("id")} AS id_movies, CASE
            WHEN {missing("id")} OR {missing("genres")} THEN 'missing'
            WHEN '[]' IN (id, genres) THEN 'sentinel'
            WHEN id_movies IS NULL THEN 'bad_id' END AS early
        FROM {with_parsed_records(source, "genres")})
    SELECT *, CASE
        WHEN early IS NOT NULL THEN early
        WHEN row_number() OVER (PARTITION BY {partition_by}, id_movies, early ORDER BY {order}) > 1 THEN 'repeated_id'
        WHEN coalesce(len(records), 0) = 0 THEN 'bad_list'
        WHEN list_unique([r.id FOR r IN records]) < len(records) THEN 'repeated_genre'
        WHEN NOT {fits_int32("id_movies")}
            OR len([r FOR r IN records IF NOT {fits_int32("r.id")} OR length(r.name) > 255]) > 0
            THEN 'over_limit' END AS reason
    FROM screened)"""


def movies_with_genres(*extra_columns: str) -> str:
    """Build a query that full joins ``movies`` and ``bridge`` into one row per movie, with any ``extra_columns``."""
    columns = [
        "id_movies",
        "title",
        "revenue",
        "budget",
        "release_date",
        "vote_average",
        "vote_count",
        "lucro",
    ]
    array_exprs = (
        f"coalesce(list(bridge.{name} ORDER BY bridge.id_genres) FILTER (bridge.id_genres IS NOT NULL), []) AS {name}"
        for name in ("id_genres", "name_genres")
    )
    return f"SELECT {', '.join([*columns, *array_exprs, *extra_columns])} FROM movies FULL JOIN bridge USING (id_movies) GROUP BY ALL"


LOADED_MOVIES = f"SELECT {MOVIE_ROW} FROM {movie_outcomes()} WHERE reason IS NULL"

LOADED_GENRES = f"SELECT {GENRE_ROW} FROM {genre_outcomes()} WHERE reason IS NULL"

PREPARED_WAREHOUSE = """
SELECT 'movies' AS target, true AS created, count(*) AS n_rows FROM stored_movies
UNION ALL SELECT 'genres', true, count(*) FROM stored_genres
"""
