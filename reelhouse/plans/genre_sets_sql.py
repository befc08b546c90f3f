"""Brute-force DuckDB SQL for the genre set analyses."""

_N_MOVIES = "(SELECT count(DISTINCT id_movies) FROM stored_genres)"

GENRE_PAIRS = f"""
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY id_genres) AS n FROM stored_genres)
SELECT a.id_genres AS genre_a, b.id_genres AS genre_b, count(*) AS n_both,
    count(*) * {_N_MOVIES} / (a.n * b.n) AS lift, count(*) / (a.n + b.n - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.id_movies = b.id_movies AND a.id_genres < b.id_genres
GROUP BY a.id_genres, b.id_genres, a.n, b.n
"""

FREQUENT_GENRE_SETS = f"""
WITH RECURSIVE subsets(id_movies, ids) AS (
    SELECT id_movies, [id_genres] FROM stored_genres
    UNION ALL
    SELECT id_movies, list_append(ids, id_genres)
    FROM subsets JOIN stored_genres USING (id_movies) WHERE id_genres > ids[-1])
SELECT array_to_string(ids, ',') AS genre_set, len(ids)::INT AS set_size, count(*) AS n_movies,
    count(*) / {_N_MOVIES} AS support
FROM subsets GROUP BY ids HAVING count(*) >= 2 AND 1000 * count(*) >= {_N_MOVIES}
"""

SIMILAR_MOVIES = """
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY id_movies) AS n FROM stored_genres JOIN stored_movies USING (id_movies)),
pairs AS (
    SELECT a.id_movies, b.id_movies AS similar_id, b.vote_average, b.vote_count,
        count(*) / (any_value(a.n + b.n) - count(*)) AS similarity
    FROM sized a JOIN sized b ON a.id_genres = b.id_genres AND a.id_movies <> b.id_movies GROUP BY ALL)
SELECT id_movies, row_number() OVER (
        PARTITION BY id_movies ORDER BY similarity DESC, vote_average DESC, vote_count DESC, similar_id)::INT AS place,
    similar_id, similarity
FROM pairs QUALIFY place <= 3
"""
