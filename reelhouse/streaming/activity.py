"""Streaming jobs that monitor the change feed: hourly data quality metrics and edit sessions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelhouse.functions.dates import truncate_to_utc_hour
from reelhouse.functions.sql import to_aliased_columns
from reelhouse.operators.sessions import (
    SESSION_COLUMNS,
    compute_session_changes,
    build_session_fragments,
)
from reelhouse.plans.identity import with_valid_id
from reelhouse.plans.load_rules import MOVIES_LOAD
from reelhouse.plans.merges import CHANGE_ORDER, validate_updates
from reelhouse.session import default_settings
from reelhouse.sinks.merged import MergeOnReadTable
from reelhouse.sinks.published import PublishedTable
from reelhouse.storage import InterimTable, is_local, resolve_output_folder
from reelhouse.streaming.backfill import backfill
from reelhouse.streaming.inbox import BatchHandler, Inbox

SESSION_GAP_SECONDS = 30 * 60

_OUTCOMES = ("deletes", "accepted", "dropped", "quarantined")
_COUNT_COLUMNS = tuple(f"n_{name}" for name in ("updates", *_OUTCOMES))

# The deduplication state outgrows the executor heap, so store it on disk in RocksDB.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_hourly_quality(
    spark: SparkSession, inbox: Inbox, warehouse: str, max_lateness: str | None = None
) -> StreamingQuery:
    """Start a query that counts updates per UTC hour of change by their outcome under the movies load rules."""
    outcome_expr = f"""CASE WHEN is_deleted THEN 'deletes' WHEN reason IS NULL THEN 'accepted'
        WHEN {MOVIES_LOAD.is_fatal()} THEN 'quarantined' ELSE 'dropped' END"""
    validated = validate_updates(inbox.rows(spark, "movie_updates"), MOVIES_LOAD)
    table = hourly_quality_table(spark, warehouse)

    def on_batch(updates: DataFrame, batch_label: str) -> None:
        base_version = table.current()
        outcome_flags = (f"bigint(outcome = '{name}')" for name in _OUTCOMES)
        partial_counts = table.read(base_version).union(
            updates.selectExpr(truncate_to_utc_hour("changed_at"), "1L", *outcome_flags)
        )
        staged = table.stage(
            partial_counts.groupBy("hour_start").agg(
                *to_aliased_columns(**{c: f"sum({c})" for c in _COUNT_COLUMNS})
            )
        )
        if batch_label != base_version.label:
            table.publish(staged, batch_label, after=base_version)

    outcomes = validated.selectExpr(*CHANGE_ORDER, f"{outcome_expr} AS outcome")
    return consume_deduplicated_updates(
        inbox, outcomes, warehouse, "hourly_quality", on_batch, max_lateness
    )


def start_edit_sessions(
    spark: SparkSession, inbox: Inbox, warehouse: str, max_lateness: str | None = None
) -> StreamingQuery:
    """Start a query that sessionizes each movie's updates, ending a session after a gap of over 30 minutes.

    Sessions are never finalized: a late update can extend a session or merge two sessions.
    """
    table = edit_sessions_table(spark, warehouse)

    def on_batch(updates: DataFrame, batch_label: str) -> None:
        with InterimTable(
            build_session_fragments(
                updates, "id_movies", *CHANGE_ORDER, SESSION_GAP_SECONDS
            )
        ) as fragments:
            sessions = table.read(only=fragments.select("id_movies"))
            table.merge(
                compute_session_changes(
                    sessions, fragments, "id_movies", SESSION_GAP_SECONDS
                ),
                batch_label,
            )

    edits = with_valid_id(inbox.rows(spark, "movie_updates")).selectExpr(
        "id_movies", *CHANGE_ORDER
    )
    return consume_deduplicated_updates(
        inbox, edits, warehouse, "edit_sessions", on_batch, max_lateness
    )


def consume_deduplicated_updates(
    inbox: Inbox,
    updates: DataFrame,
    warehouse: str,
    job_name: str,
    on_batch: BatchHandler,
    max_lateness: str | None,
) -> StreamingQuery:
    """Deduplicate updates, passing each to ``on_batch`` only in the micro-batch where it first appears.

    ``on_batch`` must evaluate every batch, even a replayed one, because that is what commits the state.
    By default state is kept indefinitely, so no update is too late. A ``max_lateness`` such as "30 days"
    sets a watermark that bounds the state; updates behind it go to the job's ``late_updates`` table.
    """
    spark = updates.sparkSession
    watermarked = (
        updates.withWatermark("changed_at", max_lateness) if max_lateness else updates
    )
    # Unlike dropDuplicates, an aggregation combines duplicates map-side, before the shuffle. In a stream,
    # current_timestamp() is the batch timestamp, so an update is new if it has only one distinct seen_at.
    deduplicated = (
        watermarked.selectExpr("*", "current_timestamp() AS seen_at")
        .groupBy(*updates.columns)
        .agg(*to_aliased_columns(is_new="min(seen_at) = max(seen_at)"))
    )
    late_updates_table = late_updates(spark, warehouse, job_name)

    def on_flagged_batch(flagged: DataFrame, batch_label: str) -> None:
        """Record late updates and pass new ones to ``on_batch``.

        Every input row appears once with a null ``is_new``. An update with no flagged row from the
        aggregation was dropped by the watermark.
        """
        with InterimTable(flagged) as batch_df:
            late_df = (
                batch_df.groupBy(*CHANGE_ORDER)
                .agg(*to_aliased_columns(n_marks="count(is_new)"))
                .filter("n_marks = 0")
            )
            if not late_df.isEmpty():
                late_updates_table.append(
                    late_df.selectExpr(*CHANGE_ORDER, "'too_late' AS reason"),
                    batch_label,
                )
            on_batch(batch_df.filter("is_new").drop("is_new"), batch_label)

    if max_lateness:
        stream = deduplicated.unionByName(updates, allowMissingColumns=True)
        handler = on_flagged_batch
    else:
        stream = deduplicated.filter("is_new").drop("is_new")
        handler = on_batch
    # State store partitions are never coalesced, so default to one per core in local mode only.
    # A cluster may start with few executors, and the checkpoint would pin that partition count permanently.
    partition_conf = (
        {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)}
        if is_local(spark)
        else {}
    )
    with default_settings(spark, {**_ROCKSDB_STATE_CONF, **partition_conf}):
        return inbox.consume(
            stream, f"{warehouse}/checkpoints/{job_name}", handler, mode="update"
        )


def late_updates(spark: SparkSession, warehouse: str, job_name: str) -> PublishedTable:
    """Return the table of updates that exceeded a job's ``max_lateness`` and could no longer be deduplicated."""
    schema = "changed_at timestamp, update_id bigint, reason string"
    return PublishedTable(spark, f"{warehouse}/late_updates/{job_name}", schema)


def hourly_quality_table(spark: SparkSession, warehouse: str) -> PublishedTable:
    """Return the output table of ``start_hourly_quality``, with one row per hour."""
    count_fields = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
    return PublishedTable(
        spark, f"{warehouse}/hourly_quality", f"hour_start timestamp, {count_fields}"
    )


def edit_sessions_table(spark: SparkSession, warehouse: str) -> MergeOnReadTable:
    """Return the output table of ``start_edit_sessions``, keyed by movie and session start time."""
    schema = f"id_movies bigint, {SESSION_COLUMNS}"
    return MergeOnReadTable(
        spark, f"{warehouse}/edit_sessions", schema, ["id_movies", "started_at"]
    )


def stream_hourly_quality(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the change feed and return hourly counts of deletes and of accepted, dropped and quarantined updates."""
    warehouse = resolve_output_folder(spark, output, "stream")
    columns = [*CHANGE_ORDER, "is_deleted", *MOVIES_LOAD.cells]
    start_job = partial(start_hourly_quality, spark, warehouse=warehouse)
    backfill(
        spark,
        data_dir,
        "movie_updates",
        columns,
        f"{warehouse}/backfills/hourly_quality",
        start_job,
    )
    return hourly_quality_table(spark, warehouse).read()


def stream_edit_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the change feed and return the edit sessions, so consumers can reload a movie once per session."""
    warehouse = resolve_output_folder(spark, output, "stream")
    start_job = partial(start_edit_sessions, spark, warehouse=warehouse)
    backfill(
        spark,
        data_dir,
        "movie_updates",
        [*CHANGE_ORDER, "id"],
        f"{warehouse}/backfills/edit_sessions",
        start_job,
    )
    sessions = edit_sessions_table(spark, warehouse).read()
    return sessions.withColumnsRenamed(
        {"n_events": "n_updates", "last_event": "last_update_id"}
    )
