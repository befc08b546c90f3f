"""DuckDB SQL for the final results of the ingest streams."""

from reelhouse.functions.cells_sql import parse_id
from reelhouse.plans.landing_sql import FETCHES, parse_standard_records
from reelhouse.plans.loads_sql import (
    GENRE_ROW,
    MOVIE_ROW,
    genre_outcomes,
    movie_outcomes,
)

ARRIVED_FILES = f"""
SELECT fetch_id, f.file_name, is_standard AS accepted, count(record_no) AS n_records,
    count(DISTINCT {parse_id("id")}) AS n_movies
FROM {FETCHES} f LEFT JOIN {parse_standard_records(FETCHES)} r USING (fetch_id) WHERE ok GROUP BY ALL
"""

STREAMED_MOVIES = (
    f"SELECT {MOVIE_ROW}, src_pos FROM {movie_outcomes()} WHERE reason IS NULL"
)

STREAMED_GENRES = (
    f"SELECT {GENRE_ROW}, src_pos FROM {genre_outcomes()} WHERE reason IS NULL"
)
