"""DuckDB SQL for the live reports after the full change feed has been applied."""

from reelhouse.plans.merges_sql import MERGED_GENRES, MERGED_MOVIES
from reelhouse.plans.reports_sql import select_genre_leaders

CURRENT_GENRE_COUNTS = f"""
SELECT id_genres, count(*) AS qtd_repete_genero, row_number() OVER (ORDER BY count(*) DESC, id_genres)::INT AS place
FROM ({MERGED_GENRES}) GROUP BY id_genres
"""

CURRENT_GENRE_LEADERS = f"SELECT * EXCLUDE (n_movies) FROM {select_genre_leaders(f'({MERGED_MOVIES})', f'({MERGED_GENRES})')}"
