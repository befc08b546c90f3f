"""DuckDB SQL for the hourly quality metrics and edit sessions after the change feed's final batch."""

from reelhouse.plans.feed_sql import MOVIE_UPDATE_WINDOW, UPDATES
from reelhouse.plans.loads_sql import IS_FATAL
from reelhouse.plans.merges_sql import UPDATE_OUTCOMES

HOURLY_QUALITY = f"""
SELECT to_timestamp(floor(epoch(changed_at) / 3600) * 3600) AS hour_start, count(*) AS n_updates,
    count(*) FILTER (is_deleted) AS n_deletes,
    count(*) FILTER (NOT is_deleted AND reason IS NULL) AS n_accepted,
    count(reason) FILTER (NOT is_deleted AND NOT {IS_FATAL}) AS n_dropped,
    count(*) FILTER (NOT is_deleted AND {IS_FATAL}) AS n_quarantined
FROM {UPDATE_OUTCOMES} GROUP BY hour_start
"""

EDIT_SESSIONS = f"""
WITH paused AS (
    SELECT *, epoch_us(changed_at) - epoch_us(lag(changed_at) OVER ({MOVIE_UPDATE_WINDOW})) > 1800e6 AS opens FROM {UPDATES}),
numbered AS (SELECT *, count(*) FILTER (opens) OVER ({MOVIE_UPDATE_WINDOW}) AS session_no FROM paused)
SELECT id_movies, min(changed_at) AS started_at, max(changed_at) AS ended_at, count(*) AS n_updates,
    last(update_id ORDER BY changed_at, update_id) AS last_update_id
FROM numbered GROUP BY id_movies, session_no
"""
