"""Readers for the five input tables, each a Parquet file or directory named ``<table>.parquet`` in a data directory.

A job's output directory can serve as the next job's data directory: a repaired export replaces the
raw export, and the tables published by the loads replace the stored tables.
"""

from pyspark.sql import DataFrame, SparkSession

from reelhouse.layout import (
    GENRES,
    LOADED_COLUMNS,
    MOVIES,
    RAW_COLUMNS,
    build_string_schema,
)
from reelhouse.sinks.published import PublishedTable
from reelhouse.storage import Folder, read_parquet_counts

SCHEMAS = {
    # One row per attempt to download an export file.
    "source_fetches": "fetch_id bigint, file_name string, fetched_at timestamp, http_status int, body string",
    # One row per record of the full export; src_pos is its position in the export.
    "movies_raw": f"src_pos bigint, {build_string_schema(*RAW_COLUMNS)}",
    # One row per delivery of an update; each update carries the movie's full new state.
    "movie_updates": (
        f"update_id bigint, changed_at timestamp, sent_at timestamp, is_deleted boolean, {build_string_schema(*LOADED_COLUMNS)}"
    ),
    # The curated tables as of the last load.
    "stored_movies": MOVIES.schema,
    "stored_genres": GENRES.schema,
}

_PUBLISHED_TABLE_NAMES = {
    "movies_raw": "repaired_export",
    "stored_movies": MOVIES.name,
    "stored_genres": GENRES.name,
}
# Below this row count, processing in a single task is faster than shuffling.
_MIN_ROWS_TO_REPARTITION = 50_000


def table_path(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Return the path to an input table's Parquet data."""
    folder = Folder(spark, str(data_dir))
    if published := _find_published_fallback(spark, folder, table_name):
        (relative_path,) = published.current().rows
        return published.folder / relative_path
    return folder / f"{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    folder = Folder(spark, str(data_dir))
    if published := _find_published_fallback(spark, folder, table_name):
        return published.read()
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        folder / f"{table_name}.parquet"
    )


def read_repartitioned(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read an input table for a job with expensive per-row work, repartitioning if needed.

    Each row group is read by one task, so a table stored as a single file with few row groups would
    leave most cores idle. Only such tables are repartitioned; all others avoid the shuffle.
    """
    df = read_table(spark, data_dir, table_name)
    files = df.inputFiles()
    if len(files) != 1:
        return df
    n_rows, n_row_groups = read_parquet_counts(spark, files[0])
    n_cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores)
        if n_rows >= _MIN_ROWS_TO_REPARTITION and 2 * n_row_groups < n_cores
        else df
    )


def read_catalogue(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the stored movies table and the stored genre bridge table."""
    return read_table(spark, data_dir, "stored_movies"), read_table(
        spark, data_dir, "stored_genres"
    )


def _find_published_fallback(
    spark: SparkSession, folder: Folder, table_name: str
) -> PublishedTable | None:
    """Return the upstream job's published table to use in place of a missing input table, if any."""
    if table_name not in _PUBLISHED_TABLE_NAMES or folder.has(f"{table_name}.parquet"):
        return None
    published = PublishedTable(
        spark, folder / _PUBLISHED_TABLE_NAMES[table_name], SCHEMAS[table_name]
    )
    return published if published.current().rows else None
