"""Cluster movies into segments by budget, revenue, rating and vote count."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.sql import to_aliased_columns
from reelhouse.sinks.published import publish_table
from reelhouse.sources.tables import read_table
from reelhouse.storage import resolve_output_folder

N_SEGMENTS = 8

_FEATURES = {
    "cost": "ln(budget)",
    "earnings": "ln(revenue)",
    "audience": "ln(vote_count)",
    "rating": "vote_average",
}


def movie_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the k-means segment and centroid distance of each movie with a budget, revenue and votes.

    The four features are standardised first. Each segment's centroid and size are saved.
    """
    movies = read_table(spark, data_dir, "stored_movies").filter(
        "budget > 0 AND revenue > 0 AND vote_count > 0"
    )
    scaled, n_rows = _standardise_features(
        movies.select("id_movies", *to_aliased_columns(**_FEATURES))
    )
    if n_rows:
        vectors = VectorAssembler(
            inputCols=list(_FEATURES), outputCol="features"
        ).transform(scaled)
        model = KMeans(
            k=N_SEGMENTS, predictionCol="segment", seed=1, tol=0.03, maxIter=30
        ).fit(vectors)
        assignments = model.transform(vectors)
    else:
        assignments = scaled.selectExpr("*", "0 AS segment")

    centroid_exprs = {f"mean_{feature}": f"avg({feature})" for feature in _FEATURES}
    centroids = assignments.groupBy("segment").agg(
        *to_aliased_columns(n_movies="count(*)", **centroid_exprs)
    )
    segments = publish_table(
        centroids, f"{resolve_output_folder(spark, output, 'models')}/segments"
    )
    squared_distance = " + ".join(
        f"pow({feature} - mean_{feature}, 2)" for feature in _FEATURES
    )
    with_centroids = assignments.join(F.broadcast(segments), "segment")
    return with_centroids.selectExpr(
        "id_movies", "segment", f"sqrt({squared_distance}) AS distance"
    )


def _standardise_features(df: DataFrame) -> tuple[DataFrame, int]:
    """Return the features scaled to zero mean and unit variance, and the row count. Constant features become 0."""
    stat_exprs = (
        f"struct(min({feature}) < max({feature}), avg({feature}), stddev_pop({feature}))"
        for feature in _FEATURES
    )
    n_rows, *feature_stats = df.selectExpr("count(*)", *stat_exprs).first()
    scaled_exprs = {
        feature: (
            f"({feature} - ({mean}D)) / {stddev}D" if has_variance and stddev else "0D"
        )
        for feature, (has_variance, mean, stddev) in zip(_FEATURES, feature_stats)
    }
    return df.select("id_movies", *to_aliased_columns(**scaled_exprs)), n_rows
