"""Financial, rating and release share aggregates by genre."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.dates import release_decade, release_year
from reelhouse.functions.sql import to_aliased_columns
from reelhouse.operators.columns import compute_once
from reelhouse.operators.medians import compute_exact_medians
from reelhouse.plans.reports import join_movie_genres
from reelhouse.sources.tables import read_catalogue


def genre_profit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's total budget and revenue, median profit, loss rate and vote-weighted rating.

    Financial metrics cover only movies whose budget and revenue are both positive (``n_priced``).
    """
    movies, genres = read_catalogue(spark, data_dir)
    with_profit = movies.selectExpr(
        "*", "if(revenue > 0 AND budget > 0, revenue - budget, NULL) AS profit"
    )
    movie_genres = join_movie_genres(with_profit, genres)
    profit_filter = "FILTER (WHERE profit IS NOT NULL)"
    votes_filter = "FILTER (WHERE vote_count > 0)"
    totals = movie_genres.groupBy("id_genres").agg(
        *to_aliased_columns(
            n_movies="count(*)",
            n_priced="count(profit)",
            total_budget=f"sum(budget) {profit_filter}",
            total_revenue=f"sum(revenue) {profit_filter}",
            loss_share="avg(double(profit < 0))",
            mean_rating=f"sum(vote_average * vote_count) {votes_filter} / sum(vote_count) {votes_filter}",
        )
    )
    medians = compute_exact_medians(
        movie_genres, "id_genres", "profit", max_rows=genres.count()
    )
    return totals.join(medians, "id_genres", "left").selectExpr(
        "* EXCEPT (median, loss_share, mean_rating)",
        "median AS median_profit",
        "loss_share",
        "mean_rating",
    )


def genre_decade_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals by genre, by decade, by both and overall, with rolled-up dimensions labelled "all".

    A movie can have several genres, so the "all" genre is aggregated from the movies to avoid double counting.
    """
    movies, genres = read_catalogue(spark, data_dir)
    with_decade = movies.selectExpr(
        "*", f"coalesce(string({release_decade('release_date')}), 'unknown') AS decade"
    )
    measures = {
        "n_movies": "count(*)",
        "total_revenue": "sum(revenue)",
        "total_budget": "sum(budget)",
        "total_votes": "sum(vote_count)",
    }
    per_genre = (
        with_decade.join(genres, "id_movies", "left")
        .groupBy("id_genres", "decade")
        .agg(*to_aliased_columns(**measures))
        .selectExpr(
            "coalesce(string(id_genres), 'none') AS genre_label", "* EXCEPT (id_genres)"
        )
    )
    all_genres = (
        with_decade.groupBy("decade")
        .agg(*to_aliased_columns(**measures))
        .selectExpr("'all' AS genre_label", "*")
    )
    return (
        per_genre.union(all_genres)
        .selectExpr("*", "explode(array(decade, 'all')) AS decade_label")
        .groupBy("genre_label", "decade_label")
        .agg(*to_aliased_columns(**{name: f"sum({name})" for name in measures}))
    )


def genre_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's share of releases per year, along with its share in the previous calendar year.

    ``previous_share`` is null only if the previous year had no releases at all.
    """
    movies, genres = read_catalogue(spark, data_dir)
    with_year = compute_once(
        movies, "release_year", release_year("release_date")
    ).filter("release_year IS NOT NULL")
    release_counts = with_year.groupBy("release_year").agg(
        *to_aliased_columns(n="count(*)")
    )
    year_totals = (
        release_counts.selectExpr(
            "stack(2, release_year, n, 0L, release_year + 1, 0L, n) AS (release_year, now, before)"
        )
        .groupBy("release_year")
        .agg(
            *to_aliased_columns(n_releases="sum(now)", n_releases_before="sum(before)")
        )
    )
    prev_year_window = "PARTITION BY id_genres ORDER BY release_year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    # Years have four digits, which bounds the size of the broadcast table and of each genre's window partition.
    return (
        join_movie_genres(with_year, genres)
        .groupBy("id_genres", "release_year")
        .agg(*to_aliased_columns(n_movies="count(*)"))
        .join(F.broadcast(year_totals), "release_year")
        .selectExpr(
            "id_genres",
            "release_year",
            "n_movies",
            "n_movies / n_releases AS year_share",
            f"try_divide(coalesce(sum(n_movies) OVER ({prev_year_window}), 0), n_releases_before) AS previous_share",
        )
    )
