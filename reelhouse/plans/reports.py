"""The eight standard reports on the curated tables. Ties are broken by the lowest key for deterministic results."""

import hashlib
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelhouse.functions.money import whole_dollars
from reelhouse.functions.sql import to_aliased_columns
from reelhouse.layout import DATABASE, GENRES, MOVIES, SQL_TABLE_NAMES
from reelhouse.operators.columns import union_all
from reelhouse.operators.ranking import keep_first, top_k
from reelhouse.plans.load_rules import LOADS
from reelhouse.plans.loads import get_curated_table
from reelhouse.session import run_concurrently
from reelhouse.sinks.published import register_external_table, publish_table
from reelhouse.sources.tables import read_table, table_path
from reelhouse.storage import Folder, resolve_output_folder

# Best movie first: highest rating, then most votes, then lowest id.
BEST_RATED_ORDER = ("-vote_average", "-bigint(vote_count)", "id_movies")
RATING_COLUMNS = ("id_movies", "title", "vote_average", "vote_count")
GENRE_FREQUENCY_ORDER = ("qtd_repete_genero DESC", "id_genres")


def join_movie_genres(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Inner join movies to the genre bridge table, dropping bridge rows with no matching movie."""
    return genres.selectExpr("id_genres", "id_movies").join(movies, "id_movies")


def with_several_votes(movies: DataFrame) -> DataFrame:
    """Filter to movies with more than one vote."""
    return movies.filter("vote_count > 1")


def genre_frequencies(genres: DataFrame) -> DataFrame:
    """Count the bridge rows per genre."""
    return genres.groupBy("id_genres").agg(
        *to_aliased_columns(qtd_repete_genero="count(id_genres)")
    )


def genre_leaders(movies: DataFrame, genres: DataFrame, **measures: str) -> DataFrame:
    """Return the top-rated movie per genre, with any per-genre aggregates given in ``measures``."""
    return keep_first(
        join_movie_genres(movies.selectExpr(*RATING_COLUMNS), genres),
        ["id_genres"],
        BEST_RATED_ORDER,
        **measures,
    )


@dataclass(frozen=True)
class Report:
    """A report definition: apply ``select`` to ``tables`` and take the first ``limit`` rows by ``order``."""

    tables: Sequence[str]
    order: Sequence[str]
    limit: int | None
    select: Callable[..., DataFrame] = lambda df: df

    def run(self, table_reader: Callable[[str], DataFrame]) -> DataFrame:
        """Run the report, using ``table_reader`` to resolve the "movies" and "genres" tables."""
        df = self.select(*map(table_reader, self.tables))
        return df if self.limit is None else top_k(df, self.order, self.limit)

    def run_numbered(self, table_reader: Callable[[str], DataFrame]) -> DataFrame:
        """Run the report and add a ``place`` row number. The unpartitioned window covers only the small result."""
        return self.run(table_reader).selectExpr(
            "*", f"row_number() OVER (ORDER BY {', '.join(self.order)}) AS place"
        )


REPORTS = {
    "least_profitable": Report(["movies"], [whole_dollars("lucro"), "id_movies"], 10),
    "most_profitable": Report(
        ["movies"], [f"{whole_dollars('lucro')} DESC", "id_movies"], 10
    ),
    "worst_rated": Report(
        ["movies"], ["vote_average", "id_movies"], 10, with_several_votes
    ),
    "best_rated": Report(["movies"], ["vote_average DESC", "id_movies"], 10),
    "top_genres": Report(["genres"], GENRE_FREQUENCY_ORDER, 10, genre_frequencies),
    "preview_genres": Report(["genres"], ["id_genres DESC", "id_movies"], 5),
    "preview_movies": Report(["movies"], ["id_movies"], 5),
    "best_per_genre": Report(["movies", "genres"], ["id_genres"], None, genre_leaders),
}


def least_profitable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten movies with the largest losses, ranked by the profit string parsed to whole dollars."""
    return _run_on_stored_tables("least_profitable", spark, data_dir)


def most_profitable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten movies with the largest profits, ranked by the profit string parsed to whole dollars."""
    return _run_on_stored_tables("most_profitable", spark, data_dir)


def worst_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten lowest-rated movies with more than one vote."""
    return _run_on_stored_tables("worst_rated", spark, data_dir)


def best_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated movies, regardless of vote count."""
    return _run_on_stored_tables("best_rated", spark, data_dir)


def top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten genres with the most bridge rows, including rows with no matching movie."""
    return _run_on_stored_tables("top_genres", spark, data_dir)


def preview_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five bridge rows with the highest genre ids."""
    return _run_on_stored_tables("preview_genres", spark, data_dir)


def preview_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five movies with the lowest ids."""
    return _run_on_stored_tables("preview_movies", spark, data_dir)


def best_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top movie per genre by rating, then vote count, with no minimum vote count."""
    return _run_on_stored_tables("best_per_genre", spark, data_dir)


def publish_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    names: Sequence[str] = tuple(REPORTS),
) -> DataFrame:
    """Run the named reports (all by default) on the catalog tables and publish each to its own folder.

    Returns an index of the published rows, where ``place`` is the row's position in its report.
    """
    output_dir = resolve_output_folder(spark, output, "reports")
    qualified_names = register_catalogue(spark, data_dir)

    def publish_report(name: str) -> DataFrame:
        report_df = REPORTS[name].run_numbered(
            lambda table: spark.table(qualified_names[table])
        )
        return to_index_entries(name, publish_table(report_df, f"{output_dir}/{name}"))

    return union_all(run_concurrently(spark, publish_report, names))


def to_index_entries(report_name: str, report_df: DataFrame) -> DataFrame:
    """Project a numbered report onto the shared index schema, filling missing columns with nulls."""
    column_types = {
        "id_genres": "bigint",
        "id_movies": "bigint",
        "title": "string",
        "qtd_repete_genero": "bigint",
    }
    columns = (
        column if column in report_df.columns else f"{dtype}(NULL) AS {column}"
        for column, dtype in column_types.items()
    )
    return report_df.selectExpr(f"'{report_name}' AS report", "place", *columns)


def run_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str = f"TABLE {SQL_TABLE_NAMES['movies']}",
) -> DataFrame:
    """Run a Spark SQL statement against the two catalog tables. The default selects all movies.

    References to ``moviesdb.tbl_movies`` and ``moviesdb.tbl_genres`` resolve to the tables in ``data_dir``.
    The statement can call ``whole_dollars(lucro)`` to select or filter by profit, and sort by its alias.
    """
    for table, qualified_name in register_catalogue(spark, data_dir).items():
        statement = re.sub(
            rf"\b{re.escape(SQL_TABLE_NAMES[table])}\b",
            qualified_name,
            statement,
            flags=re.IGNORECASE,
        )
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION whole_dollars(text STRING) RETURN {whole_dollars('text')}"
    )
    return spark.sql(statement)


def register_catalogue(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Register the stored tables in ``data_dir`` as external tables and return their qualified names.

    Each data folder gets its own database, so jobs that share a metastore never read each other's data.
    """
    database = f"{DATABASE}_{hashlib.sha256(Folder(spark, str(data_dir)).path.encode()).hexdigest()[:16]}"
    qualified_names = {
        table.name: f"{database}.tbl_{table.name}" for table in (MOVIES, GENRES)
    }
    for table in (MOVIES, GENRES):
        register_external_table(
            spark,
            qualified_names[table.name],
            table_path(spark, data_dir, f"stored_{table.name}"),
            table.schema,
        )
    return qualified_names


def expose_warehouse(
    spark: SparkSession, warehouse: str, database: str = DATABASE
) -> None:
    """Expose the curated tables as ``tbl_movies`` and ``tbl_genres`` in ``database``. Both reflect later loads."""
    for load in LOADS:
        get_curated_table(spark, warehouse, load).expose_as(
            f"{database}.tbl_{load.name}"
        )


def _run_on_stored_tables(
    report_name: str, spark: SparkSession, data_dir: str
) -> DataFrame:
    return REPORTS[report_name].run(
        lambda table: read_table(spark, data_dir, f"stored_{table}")
    )
