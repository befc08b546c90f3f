"""DuckDB SQL for the standard reports."""

from reelhouse.functions.cells_sql import whole_profit

GENRE_RANK_EXPR = "row_number() OVER (PARTITION BY id_genres ORDER BY vote_average DESC, vote_count DESC, id_movies)"


def select_genre_leaders(
    movies_table: str = "stored_movies", genres_table: str = "stored_genres"
) -> str:
    """Build a subquery for the top-rated movie and the movie count per genre."""
    return f"""(
    SELECT id_genres, id_movies, title, vote_average, vote_count, count(*) OVER (PARTITION BY id_genres) AS n_movies
    FROM {genres_table} g JOIN {movies_table} m USING (id_movies) QUALIFY {GENRE_RANK_EXPR} = 1)"""


ALL_MOVIES = "SELECT * FROM stored_movies"
LEAST_PROFITABLE = f"{ALL_MOVIES} ORDER BY {whole_profit('lucro')}, id_movies LIMIT 10"
MOST_PROFITABLE = (
    f"{ALL_MOVIES} ORDER BY {whole_profit('lucro')} DESC, id_movies LIMIT 10"
)
WORST_RATED = (
    f"{ALL_MOVIES} WHERE vote_count > 1 ORDER BY vote_average, id_movies LIMIT 10"
)
BEST_RATED = f"{ALL_MOVIES} ORDER BY vote_average DESC, id_movies LIMIT 10"
TOP_GENRES = "SELECT id_genres, count(*) AS qtd_repete_genero FROM stored_genres GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"
PREVIEW_GENRES = (
    "SELECT * FROM stored_genres ORDER BY id_genres DESC, id_movies LIMIT 5"
)
PREVIEW_MOVIES = f"{ALL_MOVIES} ORDER BY id_movies LIMIT 5"
BEST_PER_GENRE = (
    f"SELECT * EXCLUDE (n_movies) FROM {select_genre_leaders()} ORDER BY id_genres"
)

SAVED_REPORT_ROWS = f"""
SELECT report, place::INT AS place, id_genres, id_movies, title, qtd_repete_genero FROM (
    SELECT 'least_profitable' AS report, row_number() OVER () AS place, * FROM ({LEAST_PROFITABLE})
    UNION ALL BY NAME SELECT 'most_profitable' AS report, row_number() OVER () AS place, * FROM ({MOST_PROFITABLE})
    UNION ALL BY NAME SELECT 'worst_rated' AS report, row_number() OVER () AS place, * FROM ({WORST_RATED})
    UNION ALL BY NAME SELECT 'best_rated' AS report, row_number() OVER () AS place, * FROM ({BEST_RATED})
    UNION ALL BY NAME SELECT 'top_genres' AS report, row_number() OVER () AS place, * FROM ({TOP_GENRES})
    UNION ALL BY NAME SELECT 'preview_genres' AS report, row_number() OVER () AS place, * FROM ({PREVIEW_GENRES})
    UNION ALL BY NAME SELECT 'preview_movies' AS report, row_number() OVER () AS place, * FROM ({PREVIEW_MOVIES})
    UNION ALL BY NAME SELECT 'best_per_genre' AS report, row_number() OVER () AS place, * FROM ({BEST_PER_GENRE}))
"""
