"""Point-in-time views of the catalogue, reconstructed from the stored tables and the change feed.

These jobs accept the same updates as the merges, so their final state matches the merged tables.
They first aggregate each movie's updates to one row per day or week. This bounds the row count
even for hot keys, so the window functions need no skew handling.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.dates import truncate_to_week, to_utc_date, truncate_to_utc_day
from reelhouse.functions.sql import to_aliased_columns, struct_of
from reelhouse.operators.ranking import keep_first, keep_last
from reelhouse.plans.genre_sets import genres_by_movie
from reelhouse.plans.load_rules import GENRES_LOAD, MOVIES_LOAD
from reelhouse.plans.merges import CHANGE_ORDER, filter_valid_updates
from reelhouse.plans.reports import BEST_RATED_ORDER, RATING_COLUMNS
from reelhouse.sources.tables import read_catalogue, read_repartitioned, read_table

_WEEK = truncate_to_week(to_utc_date("changed_at"))


def movies_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the movies table with only changes before ``as_of``, to reproduce a report or roll back bad updates.

    ``as_of`` defaults to the start of the feed's last UTC day. ``update_id`` identifies the latest
    update applied to each movie, or is null if there was none.
    """
    updates = read_repartitioned(spark, data_dir, "movie_updates")
    stored_movies = read_table(spark, data_dir, "stored_movies")
    cutoff = (
        F.lit(as_of)
        if as_of
        else updates.selectExpr(truncate_to_utc_day("max(changed_at)")).scalar()
    )
    prior_updates = filter_valid_updates(
        updates.filter(F.col("changed_at") < cutoff), MOVIES_LOAD
    )
    latest_updates = keep_last(prior_updates, ["id_movies"], CHANGE_ORDER).selectExpr(
        *MOVIES_LOAD.output, "update_id", "is_deleted"
    )
    merge_exprs = (
        f"coalesce(new.{name}, old.{name}) AS {name}"
        for name in stored_movies.columns
        if name != "id_movies"
    )
    return (
        stored_movies.alias("old")
        .join(latest_updates.alias("new"), "id_movies", "full")
        .filter("is_deleted IS NOT TRUE")
        .selectExpr("id_movies", *merge_exprs, "update_id")
    )


def catalogue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the movies inserted, deleted and updated per UTC day, along with the end-of-day row count.

    Movies are classified by end-of-day state, so a delete and restore on the same day counts as an update.
    The final ``n_movies`` is the control total for a table that has merged the entire feed.
    """
    stored_movies = read_table(spark, data_dir, "stored_movies")
    end_of_day_states = (
        filter_valid_updates(
            read_repartitioned(spark, data_dir, "movie_updates"), MOVIES_LOAD
        )
        .groupBy("id_movies", *to_aliased_columns(change_day=to_utc_date("changed_at")))
        .agg(
            *to_aliased_columns(
                is_listed=f"max_by(NOT is_deleted, {struct_of(CHANGE_ORDER)})"
            )
        )
    )
    was_listed_expr = "coalesce(lag(is_listed) OVER (PARTITION BY id_movies ORDER BY change_day), is_stored, false)"
    daily_counts = (
        end_of_day_states.join(
            stored_movies.selectExpr("id_movies", "true AS is_stored"),
            "id_movies",
            "left",
        )
        .selectExpr("*", f"{was_listed_expr} AS was_listed")
        .groupBy("change_day")
        .agg(
            *to_aliased_columns(
                n_added="count_if(is_listed AND NOT was_listed)",
                n_withdrawn="count_if(was_listed AND NOT is_listed)",
                n_edited="count_if(was_listed AND is_listed)",
            )
        )
    )
    cumulative_growth = F.expr("sum(n_added - n_withdrawn) OVER (ORDER BY change_day)")
    return daily_counts.withColumn(
        "n_movies", stored_movies.selectExpr("count(*)").scalar() + cumulative_growth
    )


def weekly_genre_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-rated movie and the movie count per genre at the end of each week with feed updates.

    Movies that share a validity interval are ranked once for the whole interval, which avoids
    exploding the full catalogue by week.
    """
    updates = read_repartitioned(spark, data_dir, "movie_updates")
    genre_intervals = _build_validity_intervals(
        *read_catalogue(spark, data_dir), updates
    ).selectExpr("explode(genre_ids) AS id_genres", "since", "until", *RATING_COLUMNS)
    top_per_interval = keep_first(
        genre_intervals,
        ["id_genres", "since", "until"],
        BEST_RATED_ORDER,
        n_entrants="count(*)",
    )
    interval_weeks_expr = (
        "filter(weeks, week -> (week < since OR week >= until) IS NOT TRUE)"
    )
    candidates = top_per_interval.withColumn(
        "weeks", updates.selectExpr(f"collect_set({_WEEK})").scalar()
    ).selectExpr(
        f"explode({interval_weeks_expr}) AS week_start",
        "id_genres",
        *RATING_COLUMNS,
        "n_entrants",
    )
    return keep_first(
        candidates,
        ["week_start", "id_genres"],
        BEST_RATED_ORDER,
        n_movies="sum(n_entrants)",
    ).drop("n_entrants")


def _build_validity_intervals(
    movies: DataFrame, genres: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return each non-deleted movie's ratings and ``genre_ids`` per validity interval ``[since, until)``, in weeks.

    A null ``since`` marks the initial stored state, and a null ``until`` marks the current state.
    """
    value_columns = "title, vote_average, vote_count"
    movie_updates = filter_valid_updates(updates, MOVIES_LOAD).selectExpr(
        *MOVIES_LOAD.output, *CHANGE_ORDER, "is_deleted"
    )
    genre_updates = filter_valid_updates(updates, GENRES_LOAD).selectExpr(
        "*", "coalesce(records.id, array()) AS genre_ids"
    )
    # The two tables are updated independently, so each change row sets either the movie or its genres.
    changes = movie_updates.selectExpr(
        "id_movies", *CHANGE_ORDER, f"struct(is_deleted, {value_columns}) AS movie"
    )
    for df in (
        genre_updates.select("id_movies", *CHANGE_ORDER, "genre_ids"),
        movies.selectExpr(
            "id_movies", f"struct(false AS is_deleted, {value_columns}) AS movie"
        ),
        genres_by_movie(genres),
    ):
        changes = changes.unionByName(df, allowMissingColumns=True)

    state_columns = ("movie", "genre_ids")
    window_spec = "PARTITION BY id_movies ORDER BY since"
    latest_exprs = {
        name: f"max_by({name}, {struct_of(CHANGE_ORDER)}) FILTER (WHERE {name} IS NOT NULL)"
        for name in state_columns
    }
    forward_fill_exprs = {
        name: f"last({name}, true) OVER ({window_spec})" for name in state_columns
    }
    return (
        changes.groupBy("id_movies", *to_aliased_columns(since=_WEEK))
        .agg(*to_aliased_columns(**latest_exprs))
        .select(
            "id_movies",
            "since",
            *to_aliased_columns(
                until=f"lead(since) OVER ({window_spec})", **forward_fill_exprs
            ),
        )
        .filter("NOT movie.is_deleted")
        .select("id_movies", "since", "until", "movie.*", "genre_ids")
    )
