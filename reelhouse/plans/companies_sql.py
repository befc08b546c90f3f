"""DuckDB reference queries for the production company reports."""

from reelhouse.functions.cells_sql import with_parsed_records
from reelhouse.plans.identity_sql import FIRST_RECORDS
from reelhouse.plans.loads_sql import movie_outcomes

COMPANY_TOTALS = f"""
WITH listed AS (
    SELECT id_movies, earned, spent, unnest(records) AS company
    FROM {with_parsed_records(movie_outcomes(), "production_companies")} WHERE reason IS NULL),
credits AS (
    SELECT company.id AS id_company, id_movies, earned, spent, min(company.name) AS name FROM listed GROUP BY ALL)
SELECT id_company, min(name) AS name_company, count(*) AS n_movies, sum(earned) AS total_revenue,
    sum(spent) AS total_budget, first(id_movies ORDER BY earned - spent DESC, id_movies) AS best_movie
FROM credits GROUP BY id_company
"""

COMPANY_INFLUENCE = f"""
WITH RECURSIVE credits AS MATERIALIZED (
    SELECT DISTINCT id_movies, unnest(records).id AS company
    FROM {with_parsed_records(FIRST_RECORDS, "production_companies")}),
edges AS MATERIALIZED (
    SELECT a.company AS giver, b.company AS taker, count(*) / sum(count(*)) OVER (PARTITION BY a.company) AS share
    FROM credits a JOIN credits b ON a.id_movies = b.id_movies AND a.company <> b.company
    GROUP BY a.company, b.company),
nodes AS MATERIALIZED (
    SELECT giver AS id_company, count(*) AS n_partners, count(*) OVER () AS n FROM edges GROUP BY giver),
ranks(iteration, id_company, n, influence) AS (
    SELECT 0, id_company, n, 1 / n FROM nodes
    UNION ALL
    SELECT iteration + 1, taker, n, 0.15 / n + 0.85 * sum(influence * share)
    FROM ranks JOIN edges ON giver = id_company WHERE iteration < 20 GROUP BY iteration, taker, n)
SELECT id_company, n_partners, influence FROM nodes JOIN ranks USING (id_company) WHERE iteration = 20
"""
