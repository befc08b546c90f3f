"""Low-cost approximate statistics from mergeable sketches, for planning loads and merges."""

from pyspark.sql import DataFrame, SparkSession

from reelhouse.functions.dates import truncate_to_week, to_utc_date
from reelhouse.functions.sql import to_aliased_columns
from reelhouse.operators.sketches import (
    build_bloom_filter,
    find_frequent_keys,
    might_contain,
)
from reelhouse.plans.identity import with_valid_id
from reelhouse.plans.reports import join_movie_genres
from reelhouse.sinks.published import publish_table
from reelhouse.sources.tables import read_catalogue, read_table
from reelhouse.storage import resolve_output_folder

PERCENTILES = (1, 25, 50, 75, 99)
HOT_ONE_IN = 10_000

# Gives quantiles a rank error of 0.1%, and distinct counts a standard error of 0.8% with an 8 KB sketch.
_QUANTILE_ACCURACY = 1000
_HLL_PRECISION = 14


def approx_profit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 1st, 25th, 50th, 75th and 99th profit percentiles per genre, within 0.1% rank error."""
    fractions = ", ".join(str(pct / 100) for pct in PERCENTILES)
    quantiles_expr = (
        f"percentile_approx(revenue - budget, array({fractions}), {_QUANTILE_ACCURACY})"
    )
    movie_genres = join_movie_genres(*read_catalogue(spark, data_dir))
    quantiles = movie_genres.groupBy("id_genres").agg(
        *to_aliased_columns(n_movies="count(*)", profits=quantiles_expr)
    )
    exploded = quantiles.selectExpr(
        "*", f"inline(arrays_zip(array{PERCENTILES}, profits)) AS (pct, profit)"
    )
    return exploded.selectExpr("id_genres", "pct", "n_movies", "profit")


def approx_changed_movies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save daily HyperLogLog sketches and estimate the distinct movies changed per day, per week and overall."""
    updates = with_valid_id(read_table(spark, data_dir, "movie_updates"))
    daily_sketches = updates.groupBy(
        *to_aliased_columns(day=to_utc_date("changed_at"))
    ).agg(
        *to_aliased_columns(
            n_rows="count(*)", sketch=f"hll_sketch_agg(id_movies, {_HLL_PRECISION})"
        )
    )
    return changed_movies_by_period(
        publish_table(
            daily_sketches,
            f"{resolve_output_folder(spark, output, 'sketches')}/changed_movies",
        )
    )


def changed_movies_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Roll up saved ``(day, n_rows, sketch)`` rows from one or more runs into daily, weekly and total estimates."""
    periods = f"stack(3, 'day', day, 'week', {truncate_to_week('day')}, 'total', NULL) AS (period_kind, period)"
    # Union the sketch with itself to force the estimator that is independent of insertion order.
    estimate = "hll_sketch_estimate(hll_union(sketch, sketch))"
    return (
        daily_sketches.selectExpr("*", periods)
        .groupBy("period_kind", "period")
        .agg(
            *to_aliased_columns(
                first_day="min(day)",
                n_rows="sum(n_rows)",
                sketch="hll_union_agg(sketch)",
            )
        )
        .selectExpr(
            "period_kind",
            "coalesce(period, first_day) AS period_start",
            "n_rows",
            f"{estimate} AS n_movies",
        )
    )


def approx_hot_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies that account for roughly 0.01% or more of the update feed and would skew a merge."""
    return find_frequent_keys(
        with_valid_id(read_table(spark, data_dir, "movie_updates")),
        "id_movies",
        HOT_ONE_IN,
    )


def approx_new_id_screen(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save a Bloom filter of stored ids and check each movie in the feed against it; false means definitely new."""
    bloom_filter = build_bloom_filter(
        read_table(spark, data_dir, "stored_movies"), "id_movies"
    )
    published_filter = publish_table(
        bloom_filter, f"{resolve_output_folder(spark, output, 'sketches')}/stored_ids"
    )
    updates = with_valid_id(read_table(spark, data_dir, "movie_updates"))
    update_counts = updates.groupBy("id_movies").agg(
        *to_aliased_columns(n_updates="count(DISTINCT update_id)")
    )
    return might_contain(update_counts, "id_movies", published_filter, "maybe_known")
