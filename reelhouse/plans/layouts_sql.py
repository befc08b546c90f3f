"""DuckDB SQL for loading downloaded files with differing schemas."""

from reelhouse.plans.landing_sql import parse_records_by_header, select_latest_downloads
from reelhouse.plans.loads_sql import (
    GENRE_ROW,
    MOVIE_ROW,
    genre_outcomes,
    movie_outcomes,
    movies_with_genres,
)

_MOVIE_SOURCE_RECORDS = """(FROM landed WHERE list_has_all(
    names, ['id', 'title', 'revenue', 'budget', 'release_date', 'vote_average', 'vote_count']))"""
_GENRE_SOURCE_RECORDS = "(FROM landed WHERE list_has_all(names, ['id', 'genres']))"

MOVIES_OF_MIXED_LAYOUTS = f"""
WITH landed AS MATERIALIZED (FROM {parse_records_by_header(select_latest_downloads())}),
movies AS (
    SELECT {MOVIE_ROW}, file_name AS movie_file
    FROM {movie_outcomes(_MOVIE_SOURCE_RECORDS, "file_name, record_no")} WHERE reason IS NULL),
bridge AS (
    SELECT {GENRE_ROW}, file_name AS genres_file
    FROM {genre_outcomes(_GENRE_SOURCE_RECORDS, "file_name, record_no")} WHERE reason IS NULL)
{movies_with_genres("movie_file", "genres_file")}
"""
