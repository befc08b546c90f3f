"""Brute-force DuckDB SQL reference implementations of some of the corpus queries."""

_WORDS_SQL = r"""
regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+')
"""

_FINITE_VECTORS_SQL = """
SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
"""

_REACHABILITY_CTES = """
reach(id, other) AS (SELECT a, b FROM links UNION SELECT id, b FROM reach JOIN links ON a = other),
roots AS (SELECT id, least(id, min(other)) AS root FROM reach GROUP BY id)
"""

EMBEDDING_COMPONENTS = f"""
WITH RECURSIVE vectors AS (FROM ({_FINITE_VECTORS_SQL}) WHERE list_dot_product(v, v) > 0),
links AS (
    SELECT x.vec_id AS a, y.vec_id AS b FROM vectors x, vectors y
    WHERE x.vec_id != y.vec_id AND list_cosine_similarity(x.v, y.v) >= 0.9),
{_REACHABILITY_CTES}
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
    coalesce(root, vec_id) AS component_id, component_id = vec_id AS kept
FROM embeddings LEFT JOIN roots ON id = vec_id
"""

TEXT_COMPONENTS = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(least(len(w), greatest(len(w) - 3, 1))), lambda i: array_to_string(w[i + 1:i + 4], ' '))) AS shingles
    FROM (SELECT doc_id, {_WORDS_SQL} AS w FROM documents)),
elements AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT x.doc_id AS a, y.doc_id AS b FROM elements x JOIN elements y USING (shingle)
    GROUP BY a, b, x.size, y.size HAVING 100 * count(*) >= 80 * (x.size + y.size - count(*))),
{_REACHABILITY_CTES}
SELECT doc_id, len(shingles) AS n_shingles, coalesce(root, doc_id) AS component_id, component_id = doc_id AS kept
FROM sets LEFT JOIN roots ON id = doc_id
"""

HIGHEST_INNER_PRODUCTS = f"""
WITH vectors AS (SELECT vec_id, list_transform(v, lambda x: floor(256 * x)) AS v FROM ({_FINITE_VECTORS_SQL})),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM vectors q, vectors c WHERE q.vec_id % 50 = 0 AND q.vec_id != c.vec_id)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""
