"""DuckDB SQL for the change feed analyses."""

from reelhouse.functions.cells_sql import number, null_if_missing, parse_id

DELIVERIES = f"""(
    SELECT *, {parse_id("id")} AS id_movies, make_timestamp(epoch_us(changed_at)) AS utc FROM movie_updates)"""
UPDATES = f"(SELECT DISTINCT * FROM {DELIVERIES} WHERE id_movies IS NOT NULL)"
MOVIE_UPDATE_WINDOW = "PARTITION BY id_movies ORDER BY changed_at, update_id"

FIRST_SENT_UPDATES = f"""
SELECT id_movies, update_id, sent_at, title, vote_count, count(*) OVER (PARTITION BY id_movies) - 1 AS n_discarded
FROM {DELIVERIES} WHERE id_movies IS NOT NULL AND NOT is_deleted
QUALIFY row_number() OVER (PARTITION BY id_movies ORDER BY sent_at, update_id) = 1
"""

_ISLANDS = f"""
states AS (
    SELECT *, if(is_deleted, NULL,
        {{'title': {null_if_missing("title")}, 'revenue': {number("revenue")}, 'budget': {number("budget")}}}) AS state
    FROM {UPDATES}),
islands AS (
    SELECT *, lead(changed_at) OVER ({MOVIE_UPDATE_WINDOW}) AS next_at, row_number() OVER ({MOVIE_UPDATE_WINDOW}) AS i,
        i - row_number() OVER (PARTITION BY id_movies, state ORDER BY changed_at, update_id) AS island
    FROM states)"""

MOVIE_HISTORY = f"""
WITH {_ISLANDS}
SELECT id_movies, row_number() OVER (PARTITION BY id_movies ORDER BY min(i))::INT AS version_no,
    state.title, state.revenue, state.budget, min(changed_at) AS valid_from, last(next_at ORDER BY i) AS valid_to,
    count(*) AS n_updates
FROM islands WHERE NOT is_deleted GROUP BY id_movies, state, island
"""

REVERTED_EDITS = f"""
WITH {_ISLANDS},
since_stored AS (
    SELECT id_movies, i, update_id, changed_at, is_deleted, state FROM islands
    UNION ALL
    SELECT id_movies, 0, NULL, NULL, false, struct_pack(title, revenue, budget) FROM stored_movies),
starts AS (FROM since_stored QUALIFY lag([state]) OVER (PARTITION BY id_movies ORDER BY i) IS DISTINCT FROM [state]),
runs AS MATERIALIZED (SELECT *, row_number() OVER (PARTITION BY id_movies ORDER BY i) AS run FROM starts)
SELECT b.update_id, b.id_movies, b.changed_at, if(b.is_deleted, 'is_deleted', concat_ws(',',
        if(a.state.title IS DISTINCT FROM b.state.title, 'title', NULL),
        if(a.state.revenue IS DISTINCT FROM b.state.revenue, 'revenue', NULL),
        if(a.state.budget IS DISTINCT FROM b.state.budget, 'budget', NULL))) AS changed_cells,
    c.update_id AS reverted_by, c.changed_at AS reverted_at
FROM runs a
JOIN runs b ON b.id_movies = a.id_movies AND b.run = a.run + 1
JOIN runs c ON c.id_movies = a.id_movies AND c.run = a.run + 2
WHERE NOT a.is_deleted AND a.state IS NOT DISTINCT FROM c.state
    AND epoch_us(c.changed_at) - epoch_us(b.changed_at) <= 86400e6
"""

FEED_LATENESS = f"""
WITH updates AS (
    SELECT id_movies, update_id, utc, sent_at, count(*) AS n_copies, (epoch_us(sent_at) - epoch_us(utc)) / 1e6 AS delay,
        min(sent_at) OVER (PARTITION BY id_movies ORDER BY epoch_us(utc)
            RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later_change_sent_at
    FROM {DELIVERIES} GROUP BY id_movies, update_id, utc, sent_at)
SELECT utc::DATE AS change_day, count(*) AS n_updates, sum(n_copies - 1)::BIGINT AS n_repeats,
    count(*) FILTER (delay > 3600) AS n_late, max(delay) AS max_delay_seconds,
    count(id_movies) FILTER (later_change_sent_at < sent_at) AS n_overtaken
FROM updates GROUP BY change_day
"""

WEEKLY_VOTE_GAINERS = f"""
WITH closings AS (
    SELECT id_movies, date_trunc('week', utc)::DATE AS week_start,
        trunc(last({number("vote_count")} ORDER BY changed_at, update_id))::BIGINT AS closing_votes
    FROM {UPDATES} WHERE NOT is_deleted AND {number("vote_count")} BETWEEN 0 AND 2147483647 GROUP BY ALL),
gains AS (
    SELECT *, closing_votes
        - coalesce(lag(closing_votes) OVER (PARTITION BY id_movies ORDER BY week_start), vote_count, 0) AS gain
    FROM closings LEFT JOIN stored_movies USING (id_movies))
SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, id_movies)::INT AS place,
    id_movies, closing_votes, gain
FROM gains WHERE gain > 0 QUALIFY place <= 10
"""
