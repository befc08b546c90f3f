"""Rankings of movies by rating and by profit, within genres and over the whole catalogue."""

from pyspark.sql import DataFrame, SparkSession

from reelhouse.functions.dates import release_year
from reelhouse.functions.money import whole_dollars
from reelhouse.operators.columns import compute_once
from reelhouse.operators.ranking import top_k_per_group
from reelhouse.operators.sequences import (
    group_sum,
    with_window_columns,
    row_number,
    running_sum,
)
from reelhouse.plans.reports import BEST_RATED_ORDER, RATING_COLUMNS, join_movie_genres
from reelhouse.sources.tables import read_catalogue, read_table

# Weight of the prior (the catalogue's mean rating) in the Bayesian average, in votes.
PRIOR_VOTES = 50


def rank_in_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every movie's rank ``rn`` in each of its genres, by rating and then vote count."""
    movies, genres = read_catalogue(spark, data_dir)
    ratings = join_movie_genres(movies, genres).selectExpr("id_genres", *RATING_COLUMNS)
    return with_window_columns(
        ratings,
        ["id_genres"],
        BEST_RATED_ORDER,
        max_rows=genres.count(),
        rn=row_number(),
    )


def weighted_best_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies per genre by Bayesian average rating, so that a single vote cannot dominate."""
    movies, genres = read_catalogue(spark, data_dir)
    rated_movies = movies.filter("vote_count > 0")
    mean_rating = rated_movies.selectExpr("avg(vote_average)").scalar()
    score_expr = f"(vote_count * vote_average + {PRIOR_VOTES} * mean_rating) / (bigint(vote_count) + {PRIOR_VOTES})"
    scored = rated_movies.withColumn("mean_rating", mean_rating).selectExpr(
        "id_movies", "title", "vote_count", f"{score_expr} AS score"
    )
    top_movies = top_k_per_group(
        join_movie_genres(scored, genres),
        ["id_genres"],
        ["score DESC", "vote_count DESC", "id_movies"],
        10,
    )
    return top_movies.selectExpr("id_genres", "place", "id_movies", "title", "score")


def top_profit_by_genre_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most profitable movies per genre and release year, with profit in whole dollars."""
    movies, genres = read_catalogue(spark, data_dir)
    with_year = compute_once(
        movies, "release_year", release_year("release_date")
    ).filter("release_year IS NOT NULL")
    profits = with_year.selectExpr(
        "id_movies",
        "title",
        "release_year",
        f"{whole_dollars('lucro')} AS whole_profit",
    )
    group_keys = ["id_genres", "release_year"]
    top_movies = top_k_per_group(
        join_movie_genres(profits, genres),
        group_keys,
        ["whole_profit DESC", "id_movies"],
        10,
    )
    return top_movies.selectExpr(
        *group_keys, "place", "id_movies", "title", "whole_profit"
    )


def profit_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank profitable movies by descending profit, with the cumulative share of total profit at each rank."""
    movies = read_table(spark, data_dir, "stored_movies")
    ranked = with_window_columns(
        movies.selectExpr("id_movies", "revenue - budget AS profit").filter(
            "profit > 0"
        ),
        [],
        ["-profit", "id_movies"],
        max_rows=movies.count(),
        place=row_number(),
        running_profit=running_sum("profit"),
        n_movies=group_sum("1"),
        total_profit=group_sum("profit"),
    )
    # Floating-point sums depend on summation order, so cap the share and force the last one to exactly 1.
    share_expr = "if(place = n_movies, 1D, least(running_profit / total_profit, 1D))"
    return ranked.selectExpr(
        "id_movies",
        "profit",
        "place",
        "running_profit",
        f"{share_expr} AS running_share",
    )
