"""DuckDB SQL for comparing sequels with the first movie in their series."""

from reelhouse.functions.cells_sql import parse_date, with_parsed_records
from reelhouse.plans.loads_sql import movie_outcomes

SEQUEL_RESULTS = f"""
WITH parts AS (
    SELECT records[1].id AS id_series, records[1].name AS name, id_movies, earned - spent AS profit, rating,
        row_number() OVER (PARTITION BY id_series ORDER BY {parse_date("release_date")}, id_movies) AS part
    FROM {with_parsed_records(movie_outcomes(), "'[' || belongs_to_collection || ']'")}
    WHERE reason IS NULL AND len(records) = 1 AND {parse_date("release_date")} IS NOT NULL)
SELECT id_series, min(name) AS name_series, arg_min(id_movies, part) AS first_movie,
    arg_min(profit, part) AS first_profit, arg_min(rating, part) AS first_rating, count(*) - 1 AS n_sequels,
    avg(profit) FILTER (part > 1) AS mean_sequel_profit, avg(rating) FILTER (part > 1) AS mean_sequel_rating
FROM parts GROUP BY id_series HAVING n_sequels > 0
"""
