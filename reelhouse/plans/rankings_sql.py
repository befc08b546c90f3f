"""DuckDB SQL for the rankings."""

from reelhouse.functions.cells_sql import whole_profit, extract_year
from reelhouse.plans.reports_sql import GENRE_RANK_EXPR

RANKS_IN_GENRE = f"""
SELECT id_genres, id_movies, title, vote_average, vote_count, {GENRE_RANK_EXPR} AS rn
FROM stored_genres JOIN stored_movies USING (id_movies)
"""

WEIGHTED_BEST_PER_GENRE = """
WITH scored AS (
    SELECT *, (vote_count * vote_average + 50 * avg(vote_average) OVER ()) / (vote_count::BIGINT + 50) AS score
    FROM stored_movies WHERE vote_count > 0)
SELECT id_genres,
    row_number() OVER (PARTITION BY id_genres ORDER BY score DESC, vote_count DESC, id_movies)::INT AS place,
    id_movies, title, score
FROM stored_genres JOIN scored USING (id_movies) QUALIFY place <= 10
"""

TOP_PROFITS_BY_GENRE_YEAR = f"""
WITH movies AS (
    SELECT *, {extract_year("release_date")} AS release_year, {whole_profit("lucro")} AS whole_profit FROM stored_movies)
SELECT id_genres, release_year,
    row_number() OVER (PARTITION BY id_genres, release_year ORDER BY whole_profit DESC, id_movies)::INT AS place,
    id_movies, title, whole_profit
FROM stored_genres JOIN movies USING (id_movies) WHERE release_year IS NOT NULL QUALIFY place <= 10
"""

PROFIT_CONCENTRATION = """
SELECT id_movies, profit, row_number() OVER down AS place, sum(profit) OVER down AS running_profit,
    running_profit / sum(profit) OVER () AS running_share
FROM (SELECT id_movies, revenue - budget AS profit FROM stored_movies) WHERE profit > 0
WINDOW down AS (ORDER BY profit DESC, id_movies)
"""
