"""DuckDB SQL for the curated table audits."""

from reelhouse.functions.cells_sql import whole_profit, extract_year

ORPHANS = """
SELECT id_movies, 'no_genres' AS problem, title, 0::BIGINT AS n_genres
FROM stored_movies ANTI JOIN stored_genres USING (id_movies)
UNION ALL
SELECT id_movies, 'no_movie', NULL, count(*) FROM stored_genres ANTI JOIN stored_movies USING (id_movies) GROUP BY 1
"""

PROFIT_DRIFT = f"""
SELECT id_movies, translate(lucro, '$,', '') AS profit_text, {whole_profit("lucro")} AS whole_profit,
    whole_profit - trunc(revenue - budget) AS drift
FROM stored_movies
"""

BUDGET_OUTLIERS = f"""
SELECT *, if(budget < median_budget, 'low', 'high') AS direction
FROM (
    SELECT id_movies, {extract_year("release_date")} AS release_year, budget,
        median(budget) OVER (PARTITION BY release_year) AS median_budget
    FROM stored_movies WHERE budget > 0 AND release_year IS NOT NULL)
WHERE 1000 * budget < median_budget OR budget > 1000 * median_budget
"""
