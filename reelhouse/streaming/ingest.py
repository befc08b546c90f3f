"""Streaming ingestion of export files into the landing table, and of raw records through the two loads.

Each ``start_*`` function starts a job on an inbox. Each ``stream_*`` function backfills that job
from the input tables in several batches, and returns the final result.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelhouse.functions.cells import to_id
from reelhouse.functions.file_names import to_stored_path
from reelhouse.functions.sql import to_aliased_columns, is_in
from reelhouse.plans.landing import (
    IS_EMPTY_FILE,
    LANDING_SCHEMA,
    FETCH_SUCCEEDED,
    mark_rejected_files,
)
from reelhouse.plans.load_rules import GENRES_LOAD, MOVIES_LOAD, LoadSpec
from reelhouse.session import SMALL_FILE_SETTINGS, default_settings
from reelhouse.sinks.files import write_files
from reelhouse.sinks.merged import MergeOnReadTable
from reelhouse.sinks.published import PublishedTable
from reelhouse.sources.exports import read_exports
from reelhouse.sources.split_files import read_lines
from reelhouse.sources.tables import read_table
from reelhouse.storage import interim_scope, resolve_output_folder
from reelhouse.streaming.backfill import N_DELIVERIES, backfill, replay_deliveries
from reelhouse.streaming.inbox import Inbox

_RECEIPT_SCHEMA = "fetch_id bigint, file_name string, n_bytes bigint, sha256 string"


def start_export_ingest(
    spark: SparkSession, inbox: Inbox, warehouse: str
) -> StreamingQuery:
    """Start a query that appends the records of each ``<fetch_id>-<file name>`` to ``arrived_records`` exactly once.

    Files with a non-standard header are recorded in the table's quarantine.
    """
    table = arrived_records(spark, warehouse)

    def on_batch(lines: DataFrame, batch_label: str) -> None:
        with interim_scope():
            records = read_exports(lines).selectExpr(
                "try_cast(regexp_extract(file_name, '^(-?[0-9]+)-') AS BIGINT) AS fetch_id",
                "regexp_replace(file_name, '^-?[0-9]+-', '') AS file_name",
                "* EXCEPT (file_name)",
            )
            table.append(
                mark_rejected_files(records, "fetch_id", "file_name"), batch_label
            )

    lines = read_lines(inbox.reader(spark), inbox.folder)
    return inbox.consume(lines, f"{warehouse}/checkpoints/export_ingest", on_batch)


def start_load(
    spark: SparkSession, inbox: Inbox, warehouse: str, load: LoadSpec
) -> StreamingQuery:
    """Start a query that keeps a table equal to a batch load of all raw records received, in any arrival order."""
    table = streamed_table(spark, warehouse, load)
    return inbox.consume(
        inbox.rows(spark, "movies_raw").selectExpr("src_pos", *load.cells),
        f"{warehouse}/checkpoints/load_{load.name}",
        lambda raw_df, batch_label: table.merge(
            _build_change_set(raw_df, load), batch_label
        ),
    )


def arrived_records(spark: SparkSession, warehouse: str) -> PublishedTable:
    """Return the table that ``start_export_ingest`` appends to."""
    return PublishedTable(
        spark, f"{warehouse}/arrived_records", f"fetch_id bigint, {LANDING_SCHEMA}"
    )


def streamed_table(
    spark: SparkSession, warehouse: str, load: LoadSpec
) -> MergeOnReadTable:
    """Return the output table of ``start_load``, which keeps the record with the lowest ``src_pos`` per movie."""
    schema = f"{load.table.schema}, src_pos bigint"
    return MergeOnReadTable(
        spark, f"{warehouse}/streamed_{load.name}", schema, ["id_movies"], ["src_pos"]
    )


def stream_read_exports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest every successful download as a new file and return record and movie counts per file."""
    warehouse = resolve_output_folder(spark, output, "stream")
    file_name_expr = to_stored_path("concat(fetch_id, '-', file_name)")
    path_expr = (
        f"concat('delivery=', pmod(fetch_id, {N_DELIVERIES}), '/', {file_name_expr})"
    )
    downloads = read_table(spark, data_dir, "source_fetches").filter(FETCH_SUCCEEDED)
    files = downloads.selectExpr(
        "fetch_id", "file_name", "body", f"{path_expr} AS path"
    )
    receipts = PublishedTable(spark, f"{warehouse}/arrived_files", _RECEIPT_SCHEMA)

    def write_downloads(new_fetch_ids: DataFrame, staging_path: str) -> None:
        receipts.append(
            write_files(files.join(new_fetch_ids, "fetch_id", "semi"), staging_path)
        )

    with default_settings(spark, SMALL_FILE_SETTINGS):
        start_job = partial(start_export_ingest, spark, warehouse=warehouse)
        replay_deliveries(
            downloads.select("fetch_id"),
            f"{warehouse}/backfills/export_ingest",
            write_downloads,
            start_job,
        )

    table = arrived_records(spark, warehouse)
    count_aggs = to_aliased_columns(
        n_records="count(*)", n_movies=f"count(DISTINCT {to_id('id')})"
    )
    counts = table.read().groupBy("fetch_id").agg(*count_aggs)
    rejected_files = table.read_quarantine(fields="fetch_id bigint").selectExpr(
        "fetch_id", "true AS refused"
    )
    accepted_expr = f"refused IS NULL AND NOT {IS_EMPTY_FILE} AS accepted"
    return (
        receipts.read()
        .distinct()
        .join(counts, "fetch_id", "left")
        .join(rejected_files, "fetch_id", "left")
        .selectExpr("fetch_id", "file_name", accepted_expr, "n_records", "n_movies")
        .fillna(0, ["n_records", "n_movies"])
    )


def stream_load_movies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the export and return the movies table, with the position of each row's source record."""
    return _backfill_load(spark, data_dir, output, MOVIES_LOAD)


def stream_load_genres(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the export and return the genre bridge table, with the position of each row's source record."""
    return _backfill_load(spark, data_dir, output, GENRES_LOAD)


def _backfill_load(
    spark: SparkSession, data_dir: str, output: str | None, load: LoadSpec
) -> DataFrame:
    warehouse = resolve_output_folder(spark, output, "stream")
    start_job = partial(start_load, spark, warehouse=warehouse, load=load)
    backfill(
        spark,
        data_dir,
        "movies_raw",
        ["src_pos", *load.cells],
        f"{warehouse}/backfills/load_{load.name}",
        start_job,
    )
    return streamed_table(spark, warehouse, load).read()


def _build_change_set(raw_df: DataFrame, load: LoadSpec) -> DataFrame:
    # A record quarantined by a post-deduplication rule also emits a tombstone, which blocks later records with its ID.
    fails_post_dedup_rule = is_in("reason", (rule.reason for rule in load.winner_rules))
    routing_expr = f"explode(if({fails_post_dedup_rule}, array(true, false), array(reason IS NOT NULL))) AS to_quarantine"
    validated = load.assess(raw_df).selectExpr("*", routing_expr)
    return load.staged_rows(
        validated,
        ["src_pos"],
        "src_pos",
        "reason IS NOT NULL AS is_deleted",
        rejected_when="to_quarantine",
    )
