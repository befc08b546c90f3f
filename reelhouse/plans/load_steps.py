"""Individual load and report steps, each run in isolation over the full input.

Use these to debug an unexpected load result by inspecting the effect of a single rule or
conversion. They use the same definitions as the loads.
"""

from pyspark.sql import DataFrame, SparkSession

from reelhouse.functions.cells import null_if_missing, to_count
from reelhouse.functions.money import (
    format_dollars,
    strip_currency_formatting,
    whole_dollars,
)
from reelhouse.layout import OVERFLOW_COLUMNS
from reelhouse.operators import columns
from reelhouse.operators.nesting import explode_records, with_parsed_records
from reelhouse.operators.ranking import top_k, top_k_per_group
from reelhouse.operators.rules import filter_valid_rows
from reelhouse.plans.load_rules import GENRES_LOAD, MOVIES_LOAD, PROFIT, LoadSpec
from reelhouse.plans.reports import (
    BEST_RATED_ORDER,
    RATING_COLUMNS,
    join_movie_genres,
    genre_frequencies,
    with_several_votes,
)
from reelhouse.sources.tables import read_catalogue, read_table


def select_movie_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the seven source columns used by the movies load."""
    return _read_source_columns(spark, data_dir, MOVIES_LOAD)


def drop_unnamed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the three export columns with blank headers."""
    return columns.drop_columns(
        read_table(spark, data_dir, "movies_raw"), *OVERFLOW_COLUMNS
    )


def rename_to_target_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the source columns to match the movies table, leaving the values as strings."""
    return columns.rename_columns(
        select_movie_columns(spark, data_dir), {"id": "id_movies"}
    )


def complete_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records with no missing values in the columns used by the movies load."""
    return _filter_by_rule(spark, data_dir, MOVIES_LOAD, "missing")


def records_without_empty_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records in which neither ``id`` nor ``genres`` is exactly ``[]``."""
    return _filter_by_rule(spark, data_dir, GENRES_LOAD, "sentinel")


def records_with_valid_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records whose id contains only digits."""
    return _filter_by_rule(spark, data_dir, MOVIES_LOAD, "bad_id")


def records_without_date_in_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records whose revenue does not contain a date."""
    return _filter_by_rule(spark, data_dir, MOVIES_LOAD, "date_in_revenue")


def dated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records whose release date contains a date pattern."""
    return _filter_by_rule(spark, data_dir, MOVIES_LOAD, "bad_date").filter(
        "release_date IS NOT NULL"
    )


def typed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw id with its integer value, which is null if the id is invalid."""
    return _select_converted(spark, data_dir, "id", "id_movies")


def typed_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record's revenue, budget and rating as doubles, null where the cell is no number."""
    amount_exprs = (
        "revenue_value AS revenue",
        "budget_value AS budget",
        "rating_value AS vote_average",
    )
    return _select_converted(spark, data_dir, *amount_exprs)


def typed_vote_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's vote count, truncated to an integer."""
    return _select_converted(spark, data_dir, f"{to_count('vote_count')} AS vote_count")


def release_date_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each release date as the string the table would store, or null if it is missing."""
    return _select_converted(
        spark, data_dir, f"string({null_if_missing('release_date')}) AS release_date"
    )


def profits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue minus budget for each record; the result is null unless both are numeric."""
    return _select_converted(spark, data_dir, f"{PROFIT} AS profit")


def nonzero_profits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profits and losses, excluding records whose profit is zero or null."""
    filtered = filter_valid_rows(
        MOVIES_LOAD.convert(select_movie_columns(spark, data_dir)),
        MOVIES_LOAD.rule("zero_profit"),
    )
    return filtered.selectExpr("src_pos", f"{PROFIT} AS profit").filter(
        "profit IS NOT NULL"
    )


def profit_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each record's profit as a currency string."""
    return _select_converted(spark, data_dir, f"{format_dollars(PROFIT)} AS lucro")


def plain_profit_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the dollar sign and commas from each stored profit string."""
    movies = read_table(spark, data_dir, "stored_movies")
    return movies.selectExpr(
        "id_movies", f"{strip_currency_formatting('lucro')} AS profit_text"
    )


def whole_dollar_profits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each stored profit string into whole dollars, the sort key of the profit reports."""
    movies = read_table(spark, data_dir, "stored_movies")
    return movies.selectExpr("id_movies", f"{whole_dollars('lucro')} AS whole_profit")


def genre_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's genre ids and names as parallel arrays, empty if the list cannot be parsed."""
    return keyed_genre_arrays(spark, data_dir).drop("id_movies")


def keyed_genre_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's movie id with its parallel arrays of genre ids and names."""
    return with_parsed_records(
        GENRES_LOAD.convert(_read_source_columns(spark, data_dir, GENRES_LOAD)),
        "genres",
    ).selectExpr(
        "src_pos",
        "id_movies",
        "coalesce(records.id, array()) AS id_genres",
        "coalesce(records.name, array()) AS name_genres",
    )


def listed_genre_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each genre list into one row per genre id; a record with no genres yields one null id."""
    return listed_genres(spark, data_dir).drop("id_movies", "name_genres")


def listed_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each genre list into bridge rows, pairing ids and names by position."""
    genre_lists = GENRES_LOAD.convert(
        _read_source_columns(spark, data_dir, GENRES_LOAD)
    ).drop("id")
    return explode_records(genre_lists, "genres", "id_genres", "name_genres")


def movies_with_several_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored movies with enough votes for the worst-rated report."""
    return with_several_votes(read_table(spark, data_dir, "stored_movies"))


def rated_genre_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the stored bridge rows to their movies to add titles and ratings."""
    return join_movie_genres(*read_catalogue(spark, data_dir)).selectExpr(
        "id_genres", *RATING_COLUMNS
    )


def all_genre_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored bridge rows per genre."""
    return genre_frequencies(read_table(spark, data_dir, "stored_genres"))


def top_three_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three best-rated movies per genre, to show how close the ranking is."""
    return top_k_per_group(
        rated_genre_rows(spark, data_dir), ["id_genres"], BEST_RATED_ORDER, 3
    )


def most_voted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten stored movies with the most votes."""
    return top_k(
        read_table(spark, data_dir, "stored_movies"),
        ["vote_count DESC", "id_movies"],
        10,
    )


def preview_movies_unordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five arbitrary stored movies; unlike the ordered preview, this avoids a full scan."""
    return read_table(spark, data_dir, "stored_movies").limit(5)


def _read_source_columns(
    spark: SparkSession, data_dir: str, load: LoadSpec
) -> DataFrame:
    return read_table(spark, data_dir, "movies_raw").selectExpr("src_pos", *load.cells)


def _filter_by_rule(
    spark: SparkSession, data_dir: str, load: LoadSpec, reason: str
) -> DataFrame:
    return filter_valid_rows(
        load.convert(_read_source_columns(spark, data_dir, load)), load.rule(reason)
    ).drop(*load.conversions)


def _select_converted(
    spark: SparkSession, data_dir: str, *expressions: str
) -> DataFrame:
    return MOVIES_LOAD.convert(select_movie_columns(spark, data_dir)).selectExpr(
        "src_pos", *expressions
    )
