"""Incremental sessionization that handles out-of-order events and heavily skewed keys."""

from pyspark.sql import DataFrame

from reelhouse.functions.sql import to_aliased_columns

SESSION_COLUMNS = (
    "started_at timestamp, ended_at timestamp, n_events bigint, last_event bigint"
)


def build_session_fragments(
    events: DataFrame, key: str, time_col: str, id_col: str, gap_seconds: int
) -> DataFrame:
    """Pre-aggregate events into one interval per key and tumbling window of ``gap_seconds``.

    Events in the same window always belong to the same session. The output row count per key is
    bounded by the time range rather than the number of events.
    """
    time_bucket = to_aliased_columns(
        stretch=f"floor(unix_seconds({time_col}) / {gap_seconds})"
    )
    aggs = to_aliased_columns(
        started_at=f"min({time_col})",
        n_events="count(*)",
        last=f"max(struct({time_col}, {id_col}))",
    )
    fragments = events.groupBy(key, *time_bucket).agg(*aggs)
    return fragments.selectExpr(
        key,
        "started_at",
        f"last.{time_col} AS ended_at",
        "n_events",
        f"last.{id_col} AS last_event",
    )


def compute_session_changes(
    sessions: DataFrame, fragments: DataFrame, key: str, gap_seconds: int
) -> DataFrame:
    """Merge new fragments into existing sessions and return the changes, keyed by ``key`` and ``started_at``.

    Returns upserts for new or updated sessions, and tombstones (``is_deleted``) for sessions merged
    into another. An inactivity gap of exactly ``gap_seconds`` does not start a new session.
    """
    intervals = sessions.selectExpr("*", "false AS is_new").unionByName(
        fragments.selectExpr("*", "true AS is_new")
    )
    window_prefix = f"PARTITION BY {key} ORDER BY started_at, is_new ROWS BETWEEN UNBOUNDED PRECEDING AND"
    idle_micros = f"unix_micros(started_at) - unix_micros(max(ended_at) OVER ({window_prefix} 1 PRECEDING))"
    merged = (
        intervals.selectExpr("*", f"{idle_micros} > {gap_seconds * 1_000_000} AS opens")
        .selectExpr(
            "*", f"count_if(opens) OVER ({window_prefix} CURRENT ROW) AS session_no"
        )
        .groupBy(key, "session_no")
        .agg(
            *to_aliased_columns(
                first_start="min(started_at)",
                last="max(struct(ended_at, last_event))",
                n_events="sum(n_events)",
                known_starts="collect_list(if(is_new, NULL, started_at))",
                has_changed="bool_or(is_new)",
            )
        )
    )
    return (
        merged.filter("has_changed")
        .selectExpr(
            "*", "explode(array_union(array(first_start), known_starts)) AS started_at"
        )
        .selectExpr(
            key,
            "started_at",
            "last.ended_at",
            "n_events",
            "last.last_event",
            "started_at != first_start AS is_deleted",
        )
    )
