"""DuckDB reference queries for the results that the database jobs read back."""

from reelhouse.plans.loads_sql import LOADED_GENRES, LOADED_MOVIES

MOVIES_WITH_GENRE_COUNTS = f"""
SELECT * REPLACE (coalesce(n_genres, 0) AS n_genres)
FROM ({LOADED_MOVIES}) m
FULL JOIN (SELECT id_movies, count(*) AS n_genres FROM ({LOADED_GENRES}) GROUP BY id_movies) g USING (id_movies)
"""

GENRES_OF_VOTED_MOVIES = """
SELECT id_genres, id_movies, name_genres, title, vote_average, vote_count
FROM stored_genres JOIN stored_movies USING (id_movies) WHERE vote_count > 1
"""

COPIED_MOVIES = "SELECT * FROM stored_movies"
