"""DuckDB SQL for the source download audits."""

from reelhouse.functions.cells_sql import parse_id
from reelhouse.layout import EXPORT_COLUMNS, LOADED_COLUMNS
from reelhouse.plans.landing_sql import FETCHES, parse_standard_records

HEADER_DRIFT = f"""
SELECT fetch_id, file_name, len(names)::INT AS n_fields,
    len([n FOR n IN names IF n <> '' AND n NOT IN {EXPORT_COLUMNS}])::INT AS n_unknown,
    array_to_string([n FOR n IN {list(LOADED_COLUMNS)} IF NOT list_contains(names, n)], ',') AS lacking, is_standard
FROM (SELECT *, string_split(header, ';') AS names FROM {FETCHES} WHERE ok)
"""

OUTAGES = f"""
WITH attempts AS (
    SELECT *, count(*) FILTER (ok) OVER (PARTITION BY file_name ORDER BY fetched_at, fetch_id) AS n_good
    FROM {FETCHES}),
runs AS (
    SELECT first(fetch_id ORDER BY fetched_at, fetch_id) AS first_fetch_id, file_name, min(fetched_at) AS started_at,
        count(*) AS n_failures, n_good
    FROM attempts WHERE NOT ok GROUP BY file_name, n_good)
SELECT runs.* EXCLUDE (n_good), earlier.fetched_at AS last_good_at, later.fetched_at AS recovered_at
FROM runs
LEFT JOIN attempts earlier ON earlier.ok AND earlier.file_name = runs.file_name AND earlier.n_good = runs.n_good
LEFT JOIN attempts later ON later.ok AND later.file_name = runs.file_name AND later.n_good = runs.n_good + 1
"""

VERSION_CHANGES = f"""
WITH versions AS (
    SELECT fetch_id, file_name,
        lag(fetch_id) OVER (PARTITION BY file_name ORDER BY fetched_at, fetch_id) AS previous_fetch_id
    FROM {FETCHES} WHERE ok AND is_standard),
movies AS MATERIALIZED (
    SELECT fetch_id, {parse_id("id")} AS id_movies,
        arg_min([title, revenue, budget, release_date, vote_average, vote_count, genres], record_no) AS cells
    FROM {parse_standard_records(FETCHES)} WHERE id_movies IS NOT NULL GROUP BY ALL),
kept AS (
    SELECT v.*, count(n.id_movies) AS n_new, count(o.id_movies) AS n_both,
        count(o.id_movies) FILTER (o.cells IS NOT DISTINCT FROM n.cells) AS n_same
    FROM versions v
    LEFT JOIN movies n ON n.fetch_id = v.fetch_id
    LEFT JOIN movies o ON o.fetch_id = v.previous_fetch_id AND o.id_movies = n.id_movies
    GROUP BY ALL)
SELECT fetch_id, file_name, previous_fetch_id, n_new - n_both AS n_added,
    (SELECT count(*) FROM movies WHERE movies.fetch_id = previous_fetch_id) - n_both AS n_removed,
    n_both - n_same AS n_changed, n_same
FROM kept
"""

VANISHED_MOVIES = f"""
WITH downloads AS MATERIALIZED (
    SELECT * EXCLUDE (body), row_number() OVER newest_first = 1 AS is_landed,
        first(is_standard) OVER newest_first AS landed_is_standard
    FROM {FETCHES} WHERE ok WINDOW newest_first AS (PARTITION BY file_name ORDER BY fetched_at DESC, fetch_id DESC)),
sightings AS MATERIALIZED (
    FROM (SELECT fetch_id, {parse_id("id")} AS id_movies FROM {parse_standard_records(FETCHES)}) JOIN downloads USING (fetch_id)
    WHERE id_movies IS NOT NULL)
SELECT id_movies, file_name, fetch_id AS last_fetch_id, fetched_at AS last_seen_at,
    if(landed_is_standard, 'removed', 'refused_file') AS cause
FROM sightings WHERE id_movies NOT IN (SELECT id_movies FROM sightings WHERE is_landed)
QUALIFY row_number() OVER (PARTITION BY id_movies ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""
