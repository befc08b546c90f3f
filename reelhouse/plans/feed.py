"""Movie history and delivery latency metrics derived from the change feed."""

from pyspark.sql import DataFrame, SparkSession

from reelhouse.functions.cells import null_if_missing, to_id, to_number
from reelhouse.functions.dates import truncate_to_week, to_utc_date
from reelhouse.functions.sql import to_aliased_columns, concat_matching_names, struct_of
from reelhouse.operators.columns import compute_once
from reelhouse.operators.ranking import keep_first, keep_last, top_k_per_group
from reelhouse.operators.sequences import (
    SequenceFunction,
    lead_value,
    with_window_columns,
    lag_value,
    running_min,
    running_sum,
    collapse_consecutive_runs,
)
from reelhouse.plans.identity import with_valid_id
from reelhouse.plans.merges import CHANGE_ORDER
from reelhouse.sinks.published import publish_table
from reelhouse.sources.tables import read_repartitioned, read_table
from reelhouse.storage import resolve_output_folder

LATE_AFTER_SECONDS = 3600
REVERTED_WITHIN_SECONDS = 24 * 3600

# Columns tracked in the movie history.
_TRACKED_COLUMN_EXPRS = {
    "title": null_if_missing("title"),
    "revenue": to_number("revenue"),
    "budget": to_number("budget"),
}


def movie_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish and return the SCD Type 2 history of each movie's title, revenue and budget.

    ``valid_to`` is null for the current version. No version covers a period in which the movie is deleted.
    """
    updates = read_table(spark, data_dir, "movie_updates")
    runs = _collapse_state_runs(
        updates, version_no=running_sum("int(state IS NOT NULL)")
    )
    history = runs.filter("state IS NOT NULL").selectExpr(
        "id_movies",
        "int(version_no) AS version_no",
        "state.*",
        "changed_at AS valid_from",
        "after.changed_at AS valid_to",
        "run_length AS n_updates",
    )
    return publish_table(
        history, f"{resolve_output_folder(spark, output, 'warehouse')}/movie_history"
    )


def reverted_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deletes and changes to title, revenue or budget that the source reverted within a day.

    Reverts indicate errors or vandalism at the source and identify when reports showed incorrect values.
    A movie's stored row is treated as its initial state before the feed.
    """
    updates, stored_movies = (
        read_table(spark, data_dir, table)
        for table in ("movie_updates", "stored_movies")
    )
    runs = _collapse_state_runs(
        updates, stored_movies, earlier=lag_value("state"), later=lead_value("state")
    )
    duration_seconds = "(unix_micros(after.changed_at) - unix_micros(changed_at)) / 1e6"
    changed_columns = concat_matching_names(
        {name: f"NOT state.{name} <=> earlier.{name}" for name in _TRACKED_COLUMN_EXPRS}
    )
    return runs.filter(
        f"earlier = later AND {duration_seconds} <= {REVERTED_WITHIN_SECONDS}"
    ).selectExpr(
        "update_id",
        "id_movies",
        "changed_at",
        f"if(state IS NULL, 'is_deleted', {changed_columns}) AS changed_cells",
        "after.update_id AS reverted_by",
        "after.changed_at AS reverted_at",
    )


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, late and out-of-order updates per day, to size an incremental load's lookback window.

    An update is out of order (``n_overtaken``) if a later change to the same movie was sent before it.
    """
    updates = read_table(spark, data_dir, "movie_updates")
    deduplicated = updates.groupBy(
        "update_id", "changed_at", "sent_at", *to_aliased_columns(id_movies=to_id("id"))
    ).count()
    # Break changed_at ties by descending sent_at so simultaneous changes do not mark each other as out of order.
    newest_first = ["-unix_micros(changed_at)", "-unix_micros(sent_at)", "update_id"]
    with_first_sent = with_window_columns(
        deduplicated,
        ["id_movies"],
        newest_first,
        max_rows=updates.count(),
        first_sent=running_min("sent_at"),
    )
    delay_seconds = "(unix_micros(sent_at) - unix_micros(changed_at)) / 1e6"
    return with_first_sent.groupBy(
        *to_aliased_columns(change_day=to_utc_date("changed_at"))
    ).agg(
        *to_aliased_columns(
            n_updates="count(*)",
            n_repeats="sum(count - 1)",
            n_late=f"count_if({delay_seconds} > {LATE_AFTER_SECONDS})",
            max_delay_seconds=f"max({delay_seconds})",
            n_overtaken="count_if(id_movies IS NOT NULL AND first_sent < sent_at)",
        )
    )


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first update sent for each movie and the number of discarded rows, ignoring deletes."""
    edits = with_valid_id(
        read_table(spark, data_dir, "movie_updates").filter("NOT is_deleted")
    )
    projected = edits.selectExpr(
        "id_movies", "update_id", "sent_at", "title", "vote_count"
    )
    return keep_first(
        projected, ["id_movies"], ["sent_at", "update_id"], n_discarded="count(*) - 1"
    )


def weekly_vote_gainers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten movies that gained the most votes in each week (Monday to Sunday, UTC).

    The baseline is the movie's previous weekly closing count in the feed, falling back to its stored count.
    """
    edits = with_valid_id(
        read_repartitioned(spark, data_dir, "movie_updates").filter("NOT is_deleted")
    )
    vote_counts = (
        compute_once(edits, "votes", to_number("vote_count"))
        .filter(f"votes BETWEEN 0 AND {2**31 - 1}")
        .selectExpr(
            "id_movies",
            f"{truncate_to_week(to_utc_date('changed_at'))} AS week_start",
            *CHANGE_ORDER,
            "bigint(votes) AS closing_votes",
        )
    )
    # Reduce to one row per movie and week, regardless of the number of updates.
    closing_counts = keep_last(
        vote_counts, ["id_movies", "week_start"], CHANGE_ORDER
    ).drop(*CHANGE_ORDER)
    stored_counts = read_table(spark, data_dir, "stored_movies").select(
        "id_movies", "vote_count"
    )
    opening_votes = "coalesce(lag(closing_votes) OVER (PARTITION BY id_movies ORDER BY week_start), vote_count, 0)"
    gains = closing_counts.join(stored_counts, "id_movies", "left").selectExpr(
        "*", f"closing_votes - {opening_votes} AS gain"
    )
    top_gainers = top_k_per_group(
        gains.filter("gain > 0"), ["week_start"], ["gain DESC", "id_movies"], 10
    )
    return top_gainers.selectExpr(
        "week_start", "place", "id_movies", "closing_votes", "gain"
    )


def _collapse_state_runs(
    updates: DataFrame,
    stored_movies: DataFrame | None = None,
    **functions: SequenceFunction,
) -> DataFrame:
    """Deduplicate each movie's updates and collapse consecutive ones with the same ``state`` (null for deletes).

    If given, ``stored_movies`` supplies the initial states, which have no timestamp or update id and sort first.
    """
    state_expr = struct_of(
        f"{expr} AS {name}" for name, expr in _TRACKED_COLUMN_EXPRS.items()
    )
    changes = with_valid_id(updates).selectExpr(
        "id_movies", *CHANGE_ORDER, f"if(is_deleted, NULL, {state_expr}) AS state"
    )
    states = changes.distinct()
    n_rows = updates.count()
    if stored_movies is not None:
        initial_states = stored_movies.selectExpr(
            "id_movies", f"{struct_of(_TRACKED_COLUMN_EXPRS)} AS state"
        )
        states = states.unionByName(initial_states, allowMissingColumns=True)
        n_rows = n_rows + stored_movies.count()
    return collapse_consecutive_runs(
        states, ["id_movies"], CHANGE_ORDER, "state", max_rows=n_rows, **functions
    )
