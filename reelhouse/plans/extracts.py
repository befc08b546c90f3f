"""Extracts of the curated catalogue for downstream consumers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelhouse.functions.dates import release_decade
from reelhouse.functions.record_lists import format_records
from reelhouse.functions.sql import to_aliased_columns
from reelhouse.layout import MOVIES
from reelhouse.operators.ranking import keep_first
from reelhouse.sinks.delimited import get_delimited_table
from reelhouse.sinks.published import PublishedTable, publish_table
from reelhouse.sources.tables import read_catalogue, read_table
from reelhouse.storage import resolve_output_folder

UNKNOWN_DECADE = "unknown"


def genre_dimension(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish and return one row per genre, named by its most frequent spelling in the bridge table."""
    spelling_counts = (
        read_table(spark, data_dir, "stored_genres")
        .groupBy("id_genres", "name_genres")
        .count()
    )
    top_spellings = keep_first(
        spelling_counts,
        ["id_genres"],
        ["name_genres IS NULL", "-count", "name_genres"],
        n_spellings="count(name_genres)",
        n_movies="sum(count)",
    )
    genres = top_spellings.selectExpr(
        "* EXCEPT (count)",
        "n_movies - if(name_genres IS NULL, 0, count) AS n_deviating",
    )
    return publish_table(
        genres, f"{resolve_output_folder(spark, output, 'warehouse')}/genre_dimension"
    )


def movie_documents(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    decades: Sequence[str] | None = None,
) -> DataFrame:
    """Publish and return one record per movie with its genres as arrays, partitioned by release decade.

    If ``decades`` is given, such as ``["1990", "unknown"]``, only those partitions are overwritten.
    """
    documents = with_genre_lists(*read_catalogue(spark, data_dir)).selectExpr(
        "id_movies",
        f"{release_decade('release_date')} AS release_decade",
        "title",
        "lucro",
        "records.id AS id_genres",
        "records.name AS name_genres",
    )
    folder = f"{resolve_output_folder(spark, output, 'warehouse')}/movie_documents"
    with_partition_key = documents.selectExpr(
        "*", f"coalesce(string(release_decade), '{UNKNOWN_DECADE}') AS decade"
    )
    return PublishedTable(spark, folder, documents.schema.toDDL()).replace_partitions(
        with_partition_key, "decade", decades
    )


def export_delimited(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the catalogue's delimited export, with genre lists serialized as text, and read it back."""
    movies = with_genre_lists(*read_catalogue(spark, data_dir))
    records = movies.selectExpr(
        *MOVIES.columns, f"{format_records('records')} AS genres"
    )
    folder = f"{resolve_output_folder(spark, output, 'warehouse')}/delimited_export"
    exported = get_delimited_table(
        spark, folder, f"{MOVIES.schema}, genres string"
    ).replace(records)
    # Movie string columns are never null, so an empty field represents an empty string.
    return exported.fillna("")


def with_genre_lists(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Add ``records``, an array of the movie's ``(id, name)`` genre structs sorted by id, empty if it has none."""
    records_expr = (
        "sort_array(collect_list(struct(id_genres AS id, name_genres AS name)))"
    )
    joined = movies.join(
        genres.groupBy("id_movies").agg(*to_aliased_columns(listed=records_expr)),
        "id_movies",
        "left",
    )
    return joined.selectExpr(
        "* EXCEPT (listed)", "coalesce(listed, array()) AS records"
    )
