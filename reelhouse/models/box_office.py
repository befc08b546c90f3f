"""Predict box office performance from a movie's budget, release year, votes and genres."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession

from reelhouse.functions.dates import release_year
from reelhouse.functions.sql import to_aliased_columns
from reelhouse.models.registry import TRAIN_TEST_SPLIT_EXPR, save_model
from reelhouse.plans.genre_sets import genres_by_movie
from reelhouse.sources.tables import read_catalogue
from reelhouse.storage import materialize, resolve_output_folder

_GENRE_BUCKETS = 256
_REGULARISATION = 1e-3
_ROC_BINS = 10_000

_LOG_VOTES = "ln(1D + greatest(vote_count, 0))"
_CENTRED_RATING = "if(vote_count > 0, least(greatest(vote_average, 0), 10) - 5, 0)"
_NUMERIC_FEATURES = {
    "log_budget": "ln(budget)",
    # Very small budgets were entered in millions rather than dollars.
    "budget_in_millions": "double(budget < 1000)",
    "log_votes": _LOG_VOTES,
    "unvoted": "double(vote_count <= 0)",
    "rating": _CENTRED_RATING,
    "rating_by_votes": f"{_CENTRED_RATING} * {_LOG_VOTES}",
    "year": f"double(least(greatest(coalesce({release_year('release_date')}, 2000), 1880), 2100) - 2000)",
}


def predict_missing_revenue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict revenue for every movie with a budget, since missing revenue currently counts as a total loss.

    Saves a linear regression of log revenue with its test RMSE and that of a baseline using only log budget.
    """
    movies, genres = read_catalogue(spark, data_dir)
    examples = _build_labelled_examples(
        movies.filter("budget > 0"),
        genres,
        data_role=f"if(revenue > 0, {TRAIN_TEST_SPLIT_EXPR}, 'unknown')",
        label="ln(revenue)",
    )
    train = examples.filter("data_role = 'train'")
    n_train, slope, intercept = train.selectExpr(
        "count(*)",
        "coalesce(regr_slope(label, log_budget), 0)",
        "coalesce(regr_intercept(label, log_budget), avg(label))",
    ).first()
    if not n_train:
        return examples.selectExpr(
            "id_movies", "data_role", "exp(log_budget) AS predicted_revenue"
        )

    model = LinearRegression(solver="normal", regParam=_REGULARISATION).fit(
        _assemble_features(train)
    )
    predictions = predict_revenue(model, examples)
    metrics = predictions.filter("data_role = 'test'").selectExpr(
        "count(*) AS n_test",
        "sqrt(avg(pow(ln(predicted_revenue) - label, 2))) AS log_rmse",
        f"sqrt(avg(pow({intercept}D + {slope}D * log_budget - label, 2))) AS baseline_log_rmse",
    )
    save_model(
        model, metrics, f"{resolve_output_folder(spark, output, 'models')}/revenue"
    )
    return predictions.selectExpr("id_movies", "data_role", "predicted_revenue")


def predict_loss(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the probability that revenue is below budget for each movie where both are known.

    Saves a logistic regression model with its ROC AUC and calibration on the test set.
    """
    movies, genres = read_catalogue(spark, data_dir)
    eligible = movies.filter("budget > 0 AND revenue > 0")
    examples = _build_labelled_examples(
        eligible,
        genres,
        data_role=TRAIN_TEST_SPLIT_EXPR,
        label="double(revenue < budget)",
    )
    train = examples.filter("data_role = 'train'")
    columns = ("id_movies", "data_role", "label = 1 AS is_loss")
    (loss_rate,) = train.selectExpr("avg(label)").first()
    if loss_rate in (None, 0, 1):
        return examples.selectExpr(
            *columns, f"{0.5 if loss_rate is None else loss_rate}D AS loss_probability"
        )

    model = LogisticRegression(regParam=_REGULARISATION, maxIter=30, tol=1e-3).fit(
        _assemble_features(train)
    )
    predictions = predict_loss_probability(model, examples)
    metrics = _compute_classification_metrics(predictions.filter("data_role = 'test'"))
    save_model(model, metrics, f"{resolve_output_folder(spark, output, 'models')}/loss")
    return predictions.selectExpr(*columns, "loss_probability")


def build_movie_features(
    movies: DataFrame, genres: DataFrame, **extra_exprs: str
) -> DataFrame:
    """Build the model features for each movie. Revenue and profit are excluded to avoid target leakage."""
    with_genres = movies.join(genres_by_movie(genres), "id_movies", "left")
    return with_genres.select(
        "id_movies",
        *to_aliased_columns(
            genre_ids="coalesce(genre_ids, array())", **_NUMERIC_FEATURES, **extra_exprs
        ),
    )


def predict_revenue(model: LinearRegressionModel, features: DataFrame) -> DataFrame:
    """Add a finite, positive ``predicted_revenue`` to the output of ``build_movie_features``."""
    predictions = model.transform(_assemble_features(features))
    return predictions.selectExpr(
        *features.columns,
        "exp(least(greatest(prediction, -700), 700)) AS predicted_revenue",
    )


def predict_loss_probability(
    model: LogisticRegressionModel, features: DataFrame
) -> DataFrame:
    """Add ``loss_probability`` to the output of ``build_movie_features``."""
    predictions = model.transform(_assemble_features(features)).withColumn(
        "chances", vector_to_array("probability")
    )
    return predictions.selectExpr(*features.columns, "chances[1] AS loss_probability")


def _build_labelled_examples(
    movies: DataFrame, genres: DataFrame, data_role: str, label: str
) -> DataFrame:
    return materialize(
        build_movie_features(movies, genres, data_role=data_role, label=label)
    )


def _assemble_features(features: DataFrame) -> DataFrame:
    hashed = HashingTF(
        inputCol="genre_ids", outputCol="genre_flags", numFeatures=_GENRE_BUCKETS
    ).transform(features)
    return VectorAssembler(
        inputCols=[*_NUMERIC_FEATURES, "genre_flags"], outputCol="features"
    ).transform(hashed)


def _compute_classification_metrics(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC from a fixed-size histogram, along with calibration metrics."""
    histogram = predictions.groupBy(
        *to_aliased_columns(step=f"floor(loss_probability * {_ROC_BINS})")
    ).agg(
        *to_aliased_columns(
            n="count(*)", losses="sum(label)", expected="sum(loss_probability)"
        )
    )
    negatives_below = "sum(n - losses) OVER (ORDER BY step) - (n - losses) / 2"
    return histogram.selectExpr("*", f"{negatives_below} AS outranked").selectExpr(
        "coalesce(sum(n), 0) AS n_test",
        "try_divide(sum(losses * outranked), sum(losses) * sum(n - losses)) AS area_under_roc",
        "sum(expected) / sum(n) AS mean_probability",
        "sum(losses) / sum(n) AS loss_share",
    )
