"""DuckDB SQL for the catalogue extracts."""

from reelhouse.functions.cells_sql import extract_year

GENRE_DIMENSION = """
WITH chosen AS (
    SELECT id_genres, name_genres AS chosen FROM stored_genres WHERE name_genres IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY id_genres ORDER BY count(*) DESC, name_genres) = 1)
SELECT id_genres, chosen AS name_genres, count(DISTINCT g.name_genres) AS n_spellings, count(*) AS n_movies,
    count(*) FILTER (g.name_genres IS NULL OR g.name_genres <> chosen) AS n_deviating
FROM stored_genres g LEFT JOIN chosen USING (id_genres) GROUP BY id_genres, chosen
"""

MOVIE_DOCUMENTS = f"""
WITH lists AS (
    SELECT id_movies, list(id_genres ORDER BY id_genres) AS ids, list(name_genres ORDER BY id_genres) AS names
    FROM stored_genres GROUP BY id_movies)
SELECT id_movies, {extract_year("release_date")} // 10 * 10 AS release_decade, title, lucro,
    coalesce(ids, []) AS id_genres, coalesce(names, []) AS name_genres
FROM stored_movies LEFT JOIN lists USING (id_movies)
"""

DELIMITED_RECORDS = r"""
WITH escaped AS (
    SELECT *, replace(replace(regexp_replace(name_genres, '[\\'']', '\\\0', 'g'), chr(10), '\n'), chr(13), '\r') AS name
    FROM stored_genres),
lists AS (
    SELECT id_movies, string_agg(
        '{''id'': ' || id_genres || ', ''name'': ' || coalesce('''' || name || '''', 'None') || '}', ', '
        ORDER BY id_genres) AS items
    FROM escaped GROUP BY id_movies)
SELECT m.*, concat('[', items, ']') AS genres FROM stored_movies m LEFT JOIN lists USING (id_movies)
"""
