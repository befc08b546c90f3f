"""Predict a movie's genre from its overview text.

The model is one-vs-rest naive Bayes, stored as a table of token weights. Only tokens that are
significantly associated with a genre are kept, which removes the noise of rare tokens from the
scores and keeps the table small.
"""

from pyspark.sql import DataFrame, SparkSession

from reelhouse.functions.cells import is_missing
from reelhouse.functions.sql import literal, to_aliased_columns
from reelhouse.models.registry import TRAIN_TEST_SPLIT_EXPR, publish_metrics
from reelhouse.operators.nesting import with_parsed_records
from reelhouse.operators.ranking import keep_first, top_k
from reelhouse.operators.skew import salted_join
from reelhouse.plans.identity import get_first_records
from reelhouse.sinks.published import PublishedTable
from reelhouse.sources.tables import read_table
from reelhouse.storage import materialize, resolve_output_folder

# The z-score a token must exceed, and the pseudo-count that smooths its genre rate toward the base rate.
_MIN_SIGNIFICANCE = 2
_SHRINKAGE_MOVIES = 3

# An empty bias token is added to every overview, so its counts are the per-genre totals.
_BIAS_TOKEN = "''"
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]++"
_TOKENS_EXPR = f"array_union(array({_BIAS_TOKEN}), regexp_extract_all(lower(overview), {literal(_WORD_PATTERN)}, 0))"


def predict_missing_genres(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the most likely genre of every movie with an overview, to impute missing or invalid genre lists.

    Saves the model with its test hit rate and that of a baseline that always predicts the most common genre.
    """
    folder = resolve_output_folder(spark, output, "models")
    movies = get_first_records(
        read_table(spark, data_dir, "movies_raw"), "overview", "genres"
    )
    examples = materialize(
        with_parsed_records(
            movies.filter(f"NOT {is_missing('overview')}"), "genres"
        ).selectExpr(
            "id_movies",
            "overview",
            "array_distinct(records.id) AS genre_ids",
            f"if(size(records) > 0, {TRAIN_TEST_SPLIT_EXPR}, 'unknown') AS data_role",
        )
    )
    weights = get_token_weights_table(spark, folder).replace(
        fit_token_weights(examples.filter("data_role = 'train'"))
    )
    predictions = materialize(
        examples.drop("overview").join(
            predict_genres(weights, examples), "id_movies", "left"
        )
    )

    most_common_genre = (
        weights.filter(f"word = {_BIAS_TOKEN}").selectExpr("hints[0].genre").scalar()
    )
    metrics = (
        predictions.filter("data_role = 'test'")
        .withColumn("commonest", most_common_genre)
        .selectExpr(
            "count(*) AS n_test",
            "avg(double(array_contains(genre_ids, predicted_genre))) AS hit_rate",
            "avg(double(array_contains(genre_ids, commonest))) AS baseline_hit_rate",
        )
    )
    publish_metrics(metrics, f"{folder}/genre_quality")
    return predictions.selectExpr("id_movies", "data_role", "predicted_genre")


def get_token_weights_table(spark: SparkSession, folder: str) -> PublishedTable:
    """Return the model table, which maps each token to its genres with their prior log odds and token weights."""
    schema = (
        "word string, hints array<struct<genre: bigint, prior: double, weight: double>>"
    )
    return PublishedTable(spark, f"{folder}/genre_cues", schema)


def fit_token_weights(movies: DataFrame) -> DataFrame:
    """Fit token weights from ``overview`` and ``genre_ids``. The bias token maps to the most common genre."""
    # Append a null genre to count all movies containing each token (its document frequency).
    tokens = movies.selectExpr(
        f"explode({_TOKENS_EXPR}) AS word", "array_append(genre_ids, NULL) AS genres"
    )
    counts = materialize(
        tokens.selectExpr("word", "explode(genres) AS genre")
        .groupBy("word", "genre")
        .count()
    )
    token_stats = counts.selectExpr(
        "*", "max(count) OVER (PARTITION BY word) AS n_movies"
    ).filter("genre IS NOT NULL")
    genre_totals = token_stats.filter(f"word = {_BIAS_TOKEN}")
    base_rates = materialize(
        genre_totals.selectExpr("genre", "(count + 0.5D) / (n_movies + 1) AS base")
    )

    z_score = "(count - n_movies * base) / sqrt(n_movies * base * (1 - base) + 1)"
    smoothed_rate = (
        f"((count + {_SHRINKAGE_MOVIES} * base) / (n_movies + {_SHRINKAGE_MOVIES}))"
    )
    prior = _log_odds("base")
    weights = (
        token_stats.join(base_rates, "genre")
        .filter(f"{z_score} > {_MIN_SIGNIFICANCE}")
        .selectExpr(
            "word",
            "genre",
            f"{prior} AS prior",
            f"{_log_odds(smoothed_rate)} - {prior} AS weight",
        )
    )
    fallback = top_k(base_rates, ["base DESC", "genre"], 1).selectExpr(
        _BIAS_TOKEN, "genre", prior, "0D"
    )
    return (
        weights.union(fallback)
        .groupBy("word")
        .agg(*to_aliased_columns(hints="collect_list(struct(genre, prior, weight))"))
    )


def predict_genres(weights: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the ``predicted_genre`` for each ``id_movies``, using its full ``overview``."""
    # If the weights are broadcast, both aggregations reuse this partitioning and need no further shuffle.
    tokens = movies.repartition("id_movies").selectExpr(
        "id_movies", f"explode({_TOKENS_EXPR}) AS word"
    )
    (max_tokens,) = movies.selectExpr(
        "coalesce(sum(octet_length(overview) DIV 2 + 2), 0)"
    ).first()
    scores = (
        salted_join(tokens, weights, "word", spread_by="id_movies", max_rows=max_tokens)
        .selectExpr("id_movies", "inline(hints)")
        .groupBy("id_movies", "genre")
        .agg(*to_aliased_columns(score="max(prior) + sum(weight)"))
    )
    return keep_first(scores, ["id_movies"], ["-score", "genre"]).selectExpr(
        "id_movies", "genre AS predicted_genre"
    )


def _log_odds(probability: str) -> str:
    return f"ln({probability} / (1 - {probability}))"
