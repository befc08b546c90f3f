"""Entity resolution for movies: deduplicate records by id and cluster duplicates listed under different ids."""

from pyspark.sql import DataFrame, SparkSession

from reelhouse.functions.cells import is_missing, to_id
from reelhouse.functions.dates import has_date_shape
from reelhouse.functions.sql import to_aliased_columns
from reelhouse.operators.columns import compute_once
from reelhouse.operators.components import connected_components
from reelhouse.operators.ranking import keep_first
from reelhouse.operators.skew import salted_join
from reelhouse.sources.tables import read_table
from reelhouse.storage import materialize


def with_valid_id(records: DataFrame) -> DataFrame:
    """Parse ``id`` into ``id_movies`` and keep only the raw records or updates with a valid id."""
    return compute_once(records, "id_movies", to_id("id")).filter(
        "id_movies IS NOT NULL"
    )


def get_first_records(raw: DataFrame, *columns: str) -> DataFrame:
    """Return ``id_movies`` and the given columns from the earliest record for each valid id."""
    records = with_valid_id(raw).selectExpr("id_movies", "src_pos", *columns)
    return keep_first(records, ["id_movies"], ["src_pos"]).drop("src_pos")


def relisted_movie_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each movie id to a cluster of likely duplicates, identified by its lowest id.

    Ids match on external id, or on release date and title, ignoring case and leading or trailing
    spaces in the title. Matches are transitive.
    """
    movies = get_first_records(
        read_table(spark, data_dir, "movies_raw"),
        "external_id",
        "release_date",
        "title",
    )
    external_id_key = f"if({is_missing('external_id')}, NULL, struct('' AS date, external_id AS text))"
    has_date_and_title = (
        f"{has_date_shape('release_date')} AND NOT {is_missing('title')}"
    )
    date_title_key = f"if({has_date_and_title}, struct(release_date AS date, lower(trim(title)) AS text), NULL)"
    movies = materialize(
        movies.selectExpr(
            "id_movies", f"array({external_id_key}, {date_title_key}) AS marks"
        )
    )
    n_movies = movies.count()

    # Linking each id to the lowest id with the same match key connects the group with one edge per id.
    match_keys = movies.selectExpr("id_movies AS a", "explode(marks) AS mark").filter(
        "mark IS NOT NULL"
    )
    shared_keys = (
        match_keys.groupBy("mark")
        .agg(*to_aliased_columns(b="min(a)", n="count(*)"))
        .filter("n > 1")
    )
    components = connected_components(
        salted_join(
            match_keys, shared_keys, "mark", spread_by="a", max_rows=2 * n_movies
        )
    )

    clustered = movies.join(
        components.withColumnRenamed("node", "id_movies"), "id_movies", "left"
    ).selectExpr("id_movies", "coalesce(root, id_movies) AS root")
    sizes = components.groupBy("root").count()
    return salted_join(
        clustered, sizes, "root", spread_by="id_movies", max_rows=n_movies, how="left"
    ).selectExpr(
        "id_movies", "root AS cluster_id", "coalesce(count, 0) + 1 AS cluster_size"
    )
