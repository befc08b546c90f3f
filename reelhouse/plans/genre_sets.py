"""Genre co-occurrence, frequent itemsets and genre-based movie similarity."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession

from reelhouse.functions.sql import to_aliased_columns, struct_of
from reelhouse.operators.similarity import find_nearest_neighbours
from reelhouse.plans.reports import BEST_RATED_ORDER
from reelhouse.sources.tables import read_catalogue, read_table
from reelhouse.storage import materialize

# Minimum support: a genre set must occur in one out of this many movies, and in at least two.
FREQUENT_ONE_IN = 1000
SUGGESTIONS_PER_MOVIE = 3


def genres_by_movie(genres: DataFrame) -> DataFrame:
    """Aggregate the bridge table to one row per movie, with ``genre_ids`` sorted in ascending order."""
    return genres.groupBy("id_movies").agg(
        *to_aliased_columns(genre_ids="sort_array(collect_list(id_genres))")
    )


def genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie count, lift and Jaccard index for each pair of co-occurring genres."""
    # There are far fewer distinct genre sets than movies, so explode each set once and weight it by its count.
    genre_sets = (
        genres_by_movie(read_table(spark, data_dir, "stored_genres"))
        .groupBy("genre_ids")
        .count()
    )
    genre_sets = materialize(genre_sets)
    exploded = genre_sets.selectExpr(
        "*", "posexplode(genre_ids) AS (position, genre_a)"
    )
    genre_counts = exploded.groupBy("genre_a").agg(
        *to_aliased_columns(n_a="sum(count)")
    )
    return (
        exploded.selectExpr(
            "genre_a",
            "count",
            "explode(slice(genre_ids, position + 2, size(genre_ids))) AS genre_b",
        )
        .groupBy("genre_a", "genre_b")
        .agg(*to_aliased_columns(n_both="sum(count)"))
        .join(genre_counts, "genre_a")
        .join(genre_counts.toDF("genre_b", "n_b"), "genre_b")
        .withColumn("n_movies", genre_sets.selectExpr("sum(count)").scalar())
        .selectExpr(
            "genre_a",
            "genre_b",
            "n_both",
            "double(n_both) * n_movies / (double(n_a) * n_b) AS lift",
            "n_both / (n_a + n_b - n_both) AS jaccard",
        )
    )


def frequent_genre_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return genre sets of any size that occur in at least 0.1% of movies with genres, and in at least two."""
    transactions = materialize(
        genres_by_movie(read_table(spark, data_dir, "stored_genres")).select(
            "genre_ids"
        )
    )
    n_movies = max(transactions.count(), 2)
    min_movies = max(2, -(-n_movies // FREQUENT_ONE_IN))
    # Subtract 0.5 so floating-point error cannot raise the support threshold.
    model = FPGrowth(
        itemsCol="genre_ids", minSupport=(min_movies - 0.5) / n_movies
    ).fit(transactions)
    return model.freqItemsets.filter(f"freq >= {min_movies}").selectExpr(
        "array_join(CAST(sort_array(items) AS ARRAY<STRING>), ',') AS genre_set",
        "size(items) AS set_size",
        "freq AS n_movies",
        f"freq / {n_movies} AS support",
    )


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's three nearest neighbours by genre set similarity, breaking ties by higher rating."""
    movies, genres = read_catalogue(spark, data_dir)
    items = movies.join(genres_by_movie(genres), "id_movies").selectExpr(
        "id_movies AS item",
        "genre_ids AS members",
        f"{struct_of(BEST_RATED_ORDER)} AS merit",
    )
    return find_nearest_neighbours(items, SUGGESTIONS_PER_MOVIE).toDF(
        "id_movies", "place", "similar_id", "similarity"
    )
