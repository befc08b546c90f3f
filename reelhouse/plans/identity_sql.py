"""DuckDB SQL for clustering duplicate movies listed under different ids."""

from reelhouse.functions.cells_sql import has_date_format, null_if_missing, parse_id

FIRST_RECORDS = f"""(
    SELECT *, {parse_id("id")} AS id_movies FROM movies_raw WHERE id_movies IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_movies ORDER BY src_pos) = 1)"""

RELISTED_CLUSTERS = f"""
WITH RECURSIVE movies AS MATERIALIZED (
    SELECT id_movies, {null_if_missing("external_id")} AS code, if({has_date_format("release_date")}, release_date, NULL) AS day,
        lower(trim({null_if_missing("title")}, ' ')) AS name
    FROM {FIRST_RECORDS}),
links AS MATERIALIZED (
    SELECT a.id_movies AS a, b.id_movies AS b FROM movies a JOIN movies b USING (code)
    UNION SELECT a.id_movies, b.id_movies FROM movies a JOIN movies b USING (day, name)),
reach(id_movies, reached) AS (
    SELECT id_movies, id_movies FROM movies
    UNION SELECT id_movies, b FROM reach JOIN links ON reached = a)
SELECT id_movies, min(reached) AS cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM reach GROUP BY id_movies
"""
