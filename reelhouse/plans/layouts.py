"""Load the movies and genres tables from landed files with differing schemas."""

import logging

from pyspark.sql import DataFrame, SparkSession

from reelhouse.functions.file_names import from_stored_uri
from reelhouse.functions.sql import literal
from reelhouse.layout import LOADED_COLUMNS
from reelhouse.plans.landing import (
    RECORD_ORDER,
    land_files,
    get_ledger_table,
    get_raw_folder,
)
from reelhouse.plans.load_rules import LOADS, LoadSpec
from reelhouse.plans.loads import get_curated_table, stage_load, with_genre_lists
from reelhouse.session import SMALL_FILE_SETTINGS, default_settings, run_concurrently
from reelhouse.sinks.published import publish_table, read_published
from reelhouse.sources.delimited import read_by_name
from reelhouse.sources.tables import read_table
from reelhouse.storage import interim_scope, resolve_output_folder

logger = logging.getLogger(__name__)


def load_mixed_layouts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    strict: bool = False,
    max_shrink: float = 1.0,
) -> DataFrame:
    """Land the downloads and load both tables from them, resolving each file's columns by name.

    Returns one row per movie in either table, with the source files of its movie row and its genres.
    """
    warehouse = resolve_output_folder(spark, output, "warehouse")
    land_files(read_table(spark, data_dir, "source_fetches"), warehouse)
    movies, genres = load_raw_folder(
        spark,
        get_raw_folder(warehouse),
        warehouse,
        strict=strict,
        max_shrink=max_shrink,
    )
    movies_with_genres = with_genre_lists(movies, genres, genres_file="min(file_name)")
    return movies_with_genres.selectExpr(
        "* EXCEPT (file_name, genres_file)", "file_name AS movie_file", "genres_file"
    )


def load_raw_folder(
    spark: SparkSession,
    folder: str,
    warehouse: str,
    *,
    strict: bool = False,
    max_shrink: float = 1.0,
) -> list[DataFrame]:
    """Overwrite each curated table from the files in a raw folder that have its required columns.

    All layouts are read in one pass. Deduplication keeps the first record per id, ordered by file name and
    then by position in the file. Returns the published movies and genres, each row with its ``file_name``.
    """
    file_name_expr = f"{from_stored_uri('file_path')} AS file_name"

    def load_table(load: LoadSpec) -> DataFrame:
        required_columns = f"array({', '.join(map(literal, load.cells))})"
        schema_checks = files.selectExpr(
            "file_name",
            f"array_intersect({required_columns}, coalesce(lacking, {required_columns})) AS lacking",
        )
        if not publish_table(
            schema_checks.filter("size(lacking) > 0"),
            _get_rejected_files_folder(warehouse, load),
        ).isEmpty():
            logger.warning(
                "%s lists files that lack a column",
                _get_rejected_files_folder(warehouse, load),
            )

        accepted_records = records.filter(
            f"NOT arrays_overlap(lacking, {required_columns})"
        ).selectExpr("*", file_name_expr)
        table = get_curated_table(spark, warehouse, load)
        staged = stage_load(
            accepted_records,
            load,
            table,
            order=RECORD_ORDER,
            strict=strict,
            max_shrink=max_shrink,
            traced=True,
        )
        return table.read_folders(
            table.publish(staged).rows, f"{table.schema}, file_name string"
        )

    with interim_scope():
        with default_settings(spark, SMALL_FILE_SETTINGS):
            records, file_headers = read_by_name(spark, folder, LOADED_COLUMNS)
        # Files without a header appear only in the ledger.
        landed_files = get_ledger_table(spark, folder).read().select("file_name")
        files = file_headers.selectExpr(file_name_expr, "lacking").join(
            landed_files, "file_name", "full"
        )
        return run_concurrently(spark, load_table, LOADS)


def refused_files(spark: SparkSession, warehouse: str, load: LoadSpec) -> DataFrame:
    """Return the ``file_name`` and missing columns (``lacking``) of each file rejected by the load's last run."""
    return read_published(spark, _get_rejected_files_folder(warehouse, load))


def _get_rejected_files_folder(warehouse: str, load: LoadSpec) -> str:
    return f"{warehouse}/refused_files/{load.name}"
