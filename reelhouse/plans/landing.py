"""Download exports, store them as raw files and ingest them into the landing table as strings."""

import codecs
import hashlib
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelhouse.functions.file_names import to_stored_path
from reelhouse.functions.sql import to_aliased_columns
from reelhouse.layout import EXPORT_COLUMNS, build_string_schema
from reelhouse.operators.columns import union_all
from reelhouse.operators.ranking import keep_last
from reelhouse.operators.skew import salted_join
from reelhouse.plans.load_rules import LOADS, LoadSpec
from reelhouse.session import SMALL_FILE_SETTINGS, default_settings, run_concurrently
from reelhouse.sinks.files import write_files
from reelhouse.sinks.published import REJECTED_COLUMN, PublishedTable, publish_table
from reelhouse.sources.downloads import decode_bodies, download
from reelhouse.sources.exports import read_exports
from reelhouse.sources.split_files import read_lines
from reelhouse.sources.tables import read_table, table_path
from reelhouse.storage import (
    InterimTable,
    interim_scope,
    materialize,
    resolve_output_folder,
)

logger = logging.getLogger(__name__)

FETCH_SUCCEEDED = "(http_status <=> 200 AND body IS NOT NULL)"
FETCH_ORDER = ("fetched_at", "fetch_id")
RECORD_ORDER = ("file_name", "record_no")
LANDING_SCHEMA = (
    f"file_name string, record_no bigint, {build_string_schema(*EXPORT_COLUMNS)}"
)
# Matches stored files that are empty or contain only a byte order mark; readers return no rows for them.
IS_EMPTY_FILE = (
    f"(n_bytes = 0 OR sha256 = '{hashlib.sha256(codecs.BOM_UTF8).hexdigest()}')"
)

_LEDGER_SCHEMA = "file_name string, fetch_id bigint, fetched_at timestamp, n_bytes bigint, sha256 string"


def land_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the latest successful download of each export file in the output's ``raw`` folder.

    Returns one row per file name with its ledger entry, if any download has succeeded, and
    ``failed_since``, the number of failed downloads since then.
    """
    fetches = read_table(spark, data_dir, "source_fetches")
    ledger = land_files(fetches, resolve_output_folder(spark, output, "warehouse"))
    failures = fetches.filter(f"NOT {FETCH_SUCCEEDED}").selectExpr(
        "file_name", "struct(fetched_at, fetch_id) AS failure"
    )
    landed = ledger.select("file_name", *FETCH_ORDER)
    failure_counts = (
        salted_join(
            failures,
            landed,
            "file_name",
            spread_by="failure",
            max_rows=fetches.count(),
            how="left",
        )
        .filter("fetch_id IS NULL OR failure > struct(fetched_at, fetch_id)")
        .groupBy("file_name")
        .agg(*to_aliased_columns(failed_since="count(*)"))
    )
    return ledger.join(failure_counts, "file_name", "full").fillna(0, "failed_since")


def read_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Land the export files, load them into the landing table and return it.

    All source columns remain strings, and ``record_no`` preserves the order within each file. Files with
    an unexpected header are skipped; ``find_skipped_files`` lists them.
    """
    warehouse = resolve_output_folder(spark, output, "warehouse")
    land_files(read_table(spark, data_dir, "source_fetches"), warehouse)
    return read_landed_files(spark, warehouse)


def strict_load_verdicts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load each landed file as an independent, all-or-nothing export into tables that track the source file.

    Returns one row per file and target: status 200 with the loaded row count, or status 500 with the number
    of records that failed the load. That number is null if the header was rejected.
    """
    warehouse = resolve_output_folder(spark, output, "warehouse")
    ledger = land_files(read_table(spark, data_dir, "source_fetches"), warehouse)
    records = read_landed_files(spark, warehouse)
    skipped = find_skipped_files(spark, warehouse).selectExpr(
        "file_name", "true AS skipped"
    )
    files = ledger.select("file_name").join(skipped, "file_name", "left")

    def run_load(load: LoadSpec) -> DataFrame:
        counts = _load_file_by_file(records, load, f"{warehouse}/{load.name}_by_file")
        return files.join(counts, "file_name", "left").selectExpr(
            "file_name",
            f"'{load.name}' AS target",
            "if(skipped, NULL, coalesce(n_fatal, 0)) AS fatal_rows",
            "coalesce(n_rows, 0) AS n_rows",
        )

    return union_all(run_concurrently(spark, run_load, LOADS)).selectExpr(
        "file_name",
        "target",
        "if(fatal_rows = 0, 200, 500) AS status_code",
        "fatal_rows",
        "if(fatal_rows = 0, n_rows, 0) AS rows_loaded",
    )


def fetch_exports(
    file_urls: DataFrame, data_dir: str, max_connections: int = 8
) -> DataFrame:
    """Download each ``(file_name, url)`` and append all attempts, including failures, to ``source_fetches``.

    Returns the new attempts without their response bodies.
    """
    attempts = materialize(download(file_urls, max_connections))
    attempts.write.mode("append").parquet(
        table_path(file_urls.sparkSession, data_dir, "source_fetches")
    )
    return attempts.drop("body")


def land_files(fetches: DataFrame, warehouse: str) -> DataFrame:
    """Update the raw folder from the fetches and return its ledger of stored files.

    A file is overwritten only by a successful fetch that is newer than the one in the ledger.
    """
    return _land_fetches(
        fetches.select("file_name", *FETCH_ORDER, "http_status", "body"),
        get_raw_folder(warehouse),
    )


def land_downloads(downloads: DataFrame, folder: str) -> DataFrame:
    """Like ``land_files``, but for fetches with a binary ``body`` and a declared ``charset`` that may be null or wrong.

    Every file is stored in the raw ``folder`` as UTF-8, so an invalid byte never leaves loads reading a stale
    copy. Returns one row per stored file that came from these downloads, with a ``was_utf8`` flag.
    """
    ledger = _land_fetches(
        downloads.select("file_name", *FETCH_ORDER, "http_status", "body", "charset"),
        folder,
        decode_bodies,
    )
    utf8_flags = downloads.filter(FETCH_SUCCEEDED).selectExpr(
        "fetch_id", "is_valid_utf8(string(body)) AS was_utf8"
    )
    return ledger.join(utf8_flags, "fetch_id").select(
        "file_name", "fetch_id", "was_utf8", "n_bytes", "sha256"
    )


def read_landed_files(spark: SparkSession, warehouse: str) -> DataFrame:
    """Overwrite the landing table with the records in the raw folder and return it."""
    table = get_landing_table(spark, warehouse)
    with default_settings(spark, SMALL_FILE_SETTINGS), interim_scope():
        records = read_exports(read_lines(spark.read, get_raw_folder(warehouse)))
        published = table.publish(
            table.stage(mark_rejected_files(records, "file_name"))
        )
    if published.quarantine:
        logger.warning(
            "files with another header were skipped; the quarantine of %s lists them",
            table.folder.path,
        )
    return table.read(published)


def find_skipped_files(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the ``file_name`` and ``header`` of landed files excluded from the landing table."""
    empty_files = (
        get_ledger_table(spark, get_raw_folder(warehouse)).read().filter(IS_EMPTY_FILE)
    )
    return (
        get_landing_table(spark, warehouse)
        .read_quarantine()
        .union(empty_files.selectExpr("file_name", "'' AS header"))
    )


def mark_rejected_files(records: DataFrame, *lineage_columns: str) -> DataFrame:
    """Convert the placeholder rows for rejected files into quarantine entries."""
    entry = f"struct({', '.join(lineage_columns)}, refused_header AS header)"
    return records.selectExpr(
        "* EXCEPT (refused_header)",
        f"if(refused_header IS NULL, NULL, {entry}) AS {REJECTED_COLUMN}",
    )


def get_raw_folder(warehouse: str) -> str:
    """Return the folder that stores landed files exactly as they were downloaded."""
    return f"{warehouse}/raw"


def get_landing_table(spark: SparkSession, warehouse: str) -> PublishedTable:
    """Return the landing table of raw string records; its quarantine lists the rejected files."""
    return PublishedTable(spark, f"{warehouse}/landing", LANDING_SCHEMA)


def get_ledger_table(spark: SparkSession, folder: str) -> PublishedTable:
    """Return the table that maps each file in a raw folder to the fetch it came from."""
    return PublishedTable(spark, f"{folder}/_ledger", _LEDGER_SCHEMA)


def _land_fetches(
    fetches: DataFrame,
    folder: str,
    decode: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Write each file's latest successful fetch if it is newer than the stored copy, and return the updated ledger.

    Fetches are selected using metadata only, so the bodies can be written from where they are read.
    """
    ledger = get_ledger_table(fetches.sparkSession, folder)
    base_version = ledger.current()
    successful = fetches.filter(FETCH_SUCCEEDED).drop("http_status")
    existing_entries = ledger.read(base_version)
    candidates = successful.selectExpr("file_name", *FETCH_ORDER, "false AS is_stored")
    if base_version.rows:
        candidates = candidates.union(
            existing_entries.selectExpr("file_name", *FETCH_ORDER, "true")
        )
    latest = keep_last(candidates, ["file_name"], [*FETCH_ORDER, "is_stored"])
    with InterimTable(
        latest.filter("NOT is_stored").select("fetch_id")
    ) as new_fetch_ids:
        decoded = decode(successful.join(new_fetch_ids, "fetch_id", "semi"))
        entries = write_files(
            decoded.selectExpr("*", f"{to_stored_path('file_name')} AS path"), folder
        )
        if base_version.rows:
            entries = keep_last(
                existing_entries.unionByName(entries), ["file_name"], FETCH_ORDER
            )
        return ledger.read(ledger.publish(ledger.stage(entries), after=base_version))


def _load_file_by_file(records: DataFrame, load: LoadSpec, folder: str) -> DataFrame:
    validated = load.assess(
        records.selectExpr(*RECORD_ORDER, *load.cells),
        ["record_no"],
        scope=["file_name"],
    )
    rows = materialize(
        validated.selectExpr("file_name", *load.output, "reason IS NOT NULL AS fatal")
    )
    counts = rows.groupBy("file_name").agg(
        *to_aliased_columns(n_fatal="count_if(fatal)", n_rows="count_if(NOT fatal)")
    )
    valid_files = counts.filter("n_fatal = 0").select("file_name")
    loaded = salted_join(
        rows.drop("fatal"),
        valid_files,
        "file_name",
        spread_by="id_movies",
        max_rows=rows.count(),
    )
    publish_table(loaded, folder)
    return counts
