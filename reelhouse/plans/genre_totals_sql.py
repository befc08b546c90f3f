"""DuckDB SQL for the totals by genre."""

from reelhouse.functions.cells_sql import extract_year

GENRE_PROFIT_SUMMARY = """
SELECT id_genres, count(*) AS n_movies, count(*) FILTER (priced) AS n_priced,
    sum(budget) FILTER (priced) AS total_budget, sum(revenue) FILTER (priced) AS total_revenue,
    median(revenue - budget) FILTER (priced) AS median_profit,
    avg((revenue < budget)::INT) FILTER (priced) AS loss_share,
    sum(vote_average * vote_count) FILTER (vote_count > 0) / sum(vote_count) FILTER (vote_count > 0) AS mean_rating
FROM stored_genres JOIN (SELECT *, revenue > 0 AND budget > 0 AS priced FROM stored_movies) USING (id_movies)
GROUP BY id_genres
"""

GENRE_DECADE_TOTALS = f"""
WITH genre_labels AS (
    SELECT id_movies, 'all' AS genre_label FROM stored_movies
    UNION ALL
    SELECT id_movies, coalesce(id_genres::TEXT, 'none') FROM stored_movies LEFT JOIN stored_genres USING (id_movies)),
decade_labels AS (
    SELECT *, unnest(['all', coalesce(({extract_year("release_date")} // 10 * 10)::TEXT, 'unknown')]) AS decade_label
    FROM stored_movies)
SELECT genre_label, decade_label, count(*) AS n_movies, sum(revenue) AS total_revenue, sum(budget) AS total_budget,
    sum(vote_count)::BIGINT AS total_votes
FROM genre_labels JOIN decade_labels USING (id_movies) GROUP BY ALL
"""

GENRE_SHARES_BY_YEAR = f"""
WITH movies AS (SELECT id_movies, {extract_year("release_date")} AS release_year FROM stored_movies),
years AS (SELECT release_year, count(*) AS n FROM movies GROUP BY ALL),
shares AS (
    SELECT id_genres, release_year, count(*) AS n_movies, count(*) / any_value(n) AS year_share
    FROM stored_genres JOIN movies USING (id_movies) JOIN years USING (release_year) GROUP BY ALL)
SELECT s.*, if(years.n IS NULL, NULL, coalesce(p.year_share, 0)) AS previous_share
FROM shares s
LEFT JOIN years ON years.release_year = s.release_year - 1
LEFT JOIN shares p ON p.release_year = s.release_year - 1 AND p.id_genres = s.id_genres
"""
