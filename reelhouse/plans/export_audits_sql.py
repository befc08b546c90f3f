"""DuckDB SQL for the audits of the raw export."""

from reelhouse.functions.cells_sql import (
    has_date_format,
    fits_int32,
    missing,
    number,
    null_if_missing,
    parse_date,
    parse_id,
    with_parsed_records,
)
from reelhouse.layout import RAW_COLUMNS


def explode_list_items(column: str) -> str:
    """Build a subquery that explodes a list column into one row per ``item``, or one null item if there are none."""
    return f"""(
    SELECT *, {parse_id("id")} AS id_movies, unnest(items) AS item,
        if(len(records) > 0, 1, 0) * generate_subscripts(items, 1)::INT AS item_no
    FROM (SELECT *, if(len(records) > 0, records, [NULL]) AS items FROM {with_parsed_records("movies_raw", column)}))"""


CONSTRAINT_VIOLATIONS = f"""
WITH movies AS (SELECT *, {parse_id("id")} AS id_movies FROM movies_raw),
bridge AS MATERIALIZED (SELECT id_movies, item.* FROM {explode_list_items("genres")} WHERE {null_if_missing("genres")} <> '[]')
SELECT 'movies_not_null' AS rule_name, count(*) AS violations FROM movies WHERE id_movies IS NULL
UNION ALL SELECT 'movies_id_range', count(*) FROM movies WHERE NOT {fits_int32("id_movies")}
UNION ALL SELECT 'movies_key', count(id_movies) - count(DISTINCT id_movies) FROM movies
UNION ALL SELECT 'movies_title_length', count(*) FROM movies WHERE length(title) > 255
UNION ALL SELECT 'movies_date_length', count(*) FROM movies WHERE length(release_date) > 15
UNION ALL SELECT 'movies_votes_range', count(*) FROM movies WHERE NOT {fits_int32(f"trunc({number('vote_count')})")}
UNION ALL SELECT 'genres_not_null', count(*) FROM bridge WHERE id IS NULL OR id_movies IS NULL
UNION ALL SELECT 'genres_id_range', count(*) FROM bridge WHERE NOT {fits_int32("id")} OR NOT {fits_int32("id_movies")}
UNION ALL SELECT 'genres_key', count(*) - count(DISTINCT (id, id_movies)) FROM bridge
    WHERE id IS NOT NULL AND id_movies IS NOT NULL
UNION ALL SELECT 'genres_name_length', count(*) FROM bridge WHERE length(name) > 255
"""

TYPED_RAW_COLUMNS = f"""
WITH typed AS (
    SELECT src_pos, {parse_id("id")} AS id_movies, {number("revenue")} AS revenue, {number("budget")} AS budget,
        {number("vote_average")} AS vote_average, try_cast(trunc({number("vote_count")}) AS INT) AS vote_count
    FROM movies_raw)
SELECT t.*, concat_ws(',',
    if(t.id_movies IS NULL AND NOT {missing("r.id")}, 'id', NULL),
    if(t.revenue IS NULL AND NOT {missing("r.revenue")}, 'revenue', NULL),
    if(t.budget IS NULL AND NOT {missing("r.budget")}, 'budget', NULL),
    if(t.vote_average IS NULL AND NOT {missing("r.vote_average")}, 'vote_average', NULL),
    if(t.vote_count IS NULL AND NOT {missing("r.vote_count")}, 'vote_count', NULL)) AS failed_columns
FROM typed t JOIN movies_raw r USING (src_pos)
"""

PARSED_GENRE_LISTS = f"""
SELECT src_pos,
    CASE WHEN {missing("genres")} THEN 'missing' WHEN records IS NULL THEN 'unreadable'
        WHEN len(records) = 0 THEN 'empty' ELSE 'ok' END AS list_state,
    coalesce([r.id FOR r IN records], []) AS id_genres, coalesce([r.name FOR r IN records], []) AS name_genres
FROM {with_parsed_records("movies_raw", "genres")}
"""

LISTED_COMPANIES = f"""
SELECT src_pos, item_no, id_movies, item.id AS id_company, item.name AS name_company
FROM {explode_list_items("production_companies")}
"""

COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, count(*) - count(cell) AS n_missing, count(cell) AS n_present,
        count(DISTINCT cell) AS n_distinct, count({number("cell")}) AS n_numbers,
        count(*) FILTER ({has_date_format("cell")}) AS n_date_shapes, max(length(cell))::INT AS max_length
    FROM (SELECT {null_if_missing(column)} AS cell FROM movies_raw)"""
    for column in RAW_COLUMNS
)

RELEASE_DATE_KINDS = f"""
SELECT src_pos,
    CASE WHEN {missing("release_date")} THEN 'missing' WHEN dmy <> mdy THEN 'ambiguous'
        WHEN dmy IS NOT NULL THEN 'day_first' WHEN mdy IS NOT NULL THEN 'month_first'
        WHEN ymd IS NOT NULL THEN 'iso' ELSE 'invalid' END AS date_kind,
    coalesce(dmy, mdy, ymd) AS parsed_date, {has_date_format("release_date")} AS passes_load
FROM (
    SELECT *, {parse_date("release_date")} AS dmy, {parse_date("release_date", "%m/%d/%Y")} AS mdy,
        {parse_date("release_date", "%Y-%m-%d")} AS ymd
    FROM movies_raw)
"""
