"""Data quality audits for issues in the curated tables that no constraint catches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.dates import release_year
from reelhouse.functions.money import (
    parse_leading_integer,
    strip_currency_formatting,
    truncate,
)
from reelhouse.functions.sql import to_aliased_columns
from reelhouse.operators.columns import compute_once
from reelhouse.operators.medians import compute_exact_medians
from reelhouse.sources.tables import read_catalogue, read_table

# A budget that differs from its year's median by this factor was probably entered in the wrong unit.
BUDGET_OUTLIER_FACTOR = 1000


def orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies without genres and genre rows without a movie. No foreign key enforces referential integrity."""
    movies, genres = read_catalogue(spark, data_dir)
    genre_counts = genres.groupBy("id_movies").agg(
        *to_aliased_columns(n_genres="count(*)")
    )
    return (
        movies.selectExpr("id_movies", "title", "true AS is_movie")
        .join(genre_counts, "id_movies", "full")
        .filter("is_movie IS NULL OR n_genres IS NULL")
        .selectExpr(
            "id_movies",
            "if(is_movie, 'no_genres', 'no_movie') AS problem",
            "title",
            "coalesce(n_genres, 0) AS n_genres",
        )
    )


def parse_profit_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each profit string to whole dollars and compute its ``drift`` from stored revenue minus budget.

    The string was formatted before the amounts were stored, so drift measures the precision lost in storage.
    """
    movies = read_table(spark, data_dir, "stored_movies")
    cleaned_movies = movies.selectExpr(
        "*", f"{strip_currency_formatting('lucro')} AS profit_text"
    )
    return cleaned_movies.selectExpr(
        "*", f"{parse_leading_integer('profit_text')} AS whole_profit"
    ).selectExpr(
        "id_movies",
        "profit_text",
        "whole_profit",
        f"whole_profit - {truncate('revenue - budget')} AS drift",
    )


def budget_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find budgets above or below their release year's median by more than a factor of 1,000."""
    movies = read_table(spark, data_dir, "stored_movies")
    movies_with_year = compute_once(
        movies.filter("budget > 0"), "release_year", release_year("release_date")
    )
    budgets = movies_with_year.filter("release_year IS NOT NULL").select(
        "id_movies", "release_year", "budget"
    )
    medians = compute_exact_medians(
        budgets, "release_year", "budget", max_rows=movies.count()
    )
    direction_expr = f"""CASE WHEN {BUDGET_OUTLIER_FACTOR} * budget < median THEN 'low'
        WHEN budget > {BUDGET_OUTLIER_FACTOR} * median THEN 'high' END"""
    # Safe to broadcast: there is at most one median per four-digit year.
    return (
        budgets.join(F.broadcast(medians), "release_year")
        .selectExpr(
            "id_movies",
            "release_year",
            "budget",
            "median AS median_budget",
            f"{direction_expr} AS direction",
        )
        .filter("direction IS NOT NULL")
    )
