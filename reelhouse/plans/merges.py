"""Incrementally merge the change feed into the curated tables.

Each update carries a movie's full state, so the latest valid update per movie takes precedence.
The tables track that update, which makes merges idempotent and order-independent. They also track
the full load they are based on, and are rebased onto a newer one before any other operation.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.record_lists import EMPTY_LIST
from reelhouse.operators.ranking import keep_last
from reelhouse.plans.load_rules import GENRES_LOAD, LOADS, MOVIES_LOAD, LoadSpec
from reelhouse.plans.loads import get_curated_table, run_load, with_genre_lists
from reelhouse.session import run_concurrently
from reelhouse.sinks.merged import MergeOnReadTable
from reelhouse.sinks.published import PublishedTable, Version
from reelhouse.sources.tables import read_repartitioned, read_table
from reelhouse.storage import resolve_output_folder

CHANGE_ORDER = ("changed_at", "update_id")


def upsert_movies(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoffs: Sequence[datetime] | None = None,
) -> DataFrame:
    """Merge the change feed's inserts, updates and deletes into the movies table and return the result.

    ``cutoffs`` splits the feed into batches by ``sent_at``, with one merge each; the default is two batches,
    split at the midpoint of the time range. ``update_id`` is the update that wrote each row, or null if none did.
    """
    updates = read_repartitioned(spark, data_dir, "movie_updates")
    table = open_current_table(
        spark, data_dir, resolve_output_folder(spark, output, "warehouse"), MOVIES_LOAD
    )
    for period_filter in _build_period_filters(updates, cutoffs):
        merge_updates(updates.filter(period_filter), MOVIES_LOAD, table)
    return table.read().drop("changed_at")


def merge_genres(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replace all genres of each changed movie in the bridge table and return the result.

    A delete or an empty list removes the movie's rows.
    """
    table = open_current_table(
        spark, data_dir, resolve_output_folder(spark, output, "warehouse"), GENRES_LOAD
    )
    merge_updates(
        read_repartitioned(spark, data_dir, "movie_updates"), GENRES_LOAD, table
    )
    return table.read().drop("changed_at")


def reload_and_catch_up(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    exported_at: datetime = datetime(2024, 2, 1, tzinfo=UTC),
    loaded_at: datetime = datetime(2024, 2, 8, tzinfo=UTC),
) -> DataFrame:
    """Run a full load between two merges of the feed, publishing both tables after each of the three runs.

    The first merge applies the updates sent before ``loaded_at``, and the second applies the rest. The final tables
    contain the export plus only the updates made at or after ``exported_at``, regardless of when they were sent.
    Returns one row per movie in either table; ``update_id`` is the update that wrote the movie row, if any.
    """
    warehouse = resolve_output_folder(spark, output, "warehouse")
    raw, updates = (
        read_repartitioned(spark, data_dir, table)
        for table in ("movies_raw", "movie_updates")
    )
    sent_before_load = F.col("sent_at") < F.lit(loaded_at)

    def reload_between_merges(load: LoadSpec) -> DataFrame:
        table = open_current_table(spark, data_dir, warehouse, load)
        merge_updates(updates.filter(sent_before_load), load, table)
        promote(spark, warehouse, load)
        run_load(
            raw,
            load,
            get_curated_table(spark, warehouse, load),
            exported_at=exported_at,
        )
        promote(spark, warehouse, load)
        merge_updates(updates.filter(~sent_before_load), load, table)
        promote(spark, warehouse, load)
        return table.read().drop("changed_at")

    movies_with_genres = with_genre_lists(
        *run_concurrently(spark, reload_between_merges, LOADS)
    )
    return movies_with_genres.selectExpr("* EXCEPT (update_id)", "update_id")


def promote_current_tables(spark: SparkSession, warehouse: str) -> None:
    """Publish the merge-on-read tables as the warehouse's curated tables, which all reports read."""
    run_concurrently(spark, lambda load: promote(spark, warehouse, load), LOADS)


def promote(spark: SparkSession, warehouse: str, load: LoadSpec) -> None:
    """Publish a merged table as the curated table. Fails if a load publishes concurrently, keeping that version."""
    merged = get_current_table(spark, warehouse, load)
    curated = get_curated_table(spark, warehouse, load)
    if merged.stored.exists():
        curated_version = rebase_on_full_load(merged, curated)
        staged = curated.stage(
            merged.read().selectExpr(*load.table.columns)
        ).descended_from(merged.stored.current())
        promoted = replace(
            staged,
            quarantine=curated_version.quarantine,
            quarantine_type=curated_version.quarantine_type,
        )
        curated.publish(promoted, curated_version.label, after=curated_version)


def rebase_on_full_load(merged: MergeOnReadTable, curated: PublishedTable) -> Version:
    """Rebase the merged changes onto the curated table if a full load has overwritten it; return the curated version.

    Changes made before the export are dropped. If the export time is unknown, all changes are kept.
    """
    curated_version = curated.current()
    if (
        curated_version.origin
        and curated_version.origin != merged.stored.current().origin
    ):
        merged.rebase(
            curated.read(curated_version),
            curated_version,
            _changed_since_export_expr(curated_version),
        )
    return curated_version


def get_current_table(
    spark: SparkSession, warehouse: str, load: LoadSpec
) -> MergeOnReadTable:
    """Return the merge-on-read table, which holds the load's columns and the update that wrote each row."""
    schema = f"{load.table.schema}, changed_at timestamp, update_id bigint"
    latest_first = [f"{column} DESC NULLS LAST" for column in CHANGE_ORDER]
    return MergeOnReadTable(
        spark, f"{warehouse}/current_{load.name}", schema, ["id_movies"], latest_first
    )


def open_current_table(
    spark: SparkSession, data_dir: str, warehouse: str, load: LoadSpec
) -> MergeOnReadTable:
    """Open the merge-on-read table, based on the latest full load or, if there is none, on the stored rows."""
    table = get_current_table(spark, warehouse, load)
    rebase_on_full_load(table, get_curated_table(spark, warehouse, load))
    if not table.stored.exists():
        table.start_from(read_table(spark, data_dir, f"stored_{load.name}"))
    return table


def merge_updates(
    updates: DataFrame,
    load: LoadSpec,
    table: MergeOnReadTable,
    label: str | None = None,
) -> None:
    """Merge each movie's latest valid update and quarantine invalid updates with their rejection reason.

    Updates already reflected in the export used for the table's latest full load have no effect.
    """
    validated = validate_updates(updates, load).filter(
        f"reason IS NOT NULL OR {_changed_since_export_expr(table.stored.current())}"
    )
    with_quarantine_key = validated.selectExpr(
        "*", "if(reason IS NULL, NULL, update_id) AS _unusable"
    )
    deduplicated = keep_last(
        with_quarantine_key, ["id_movies", "_unusable"], CHANGE_ORDER
    )
    table.merge(
        load.staged_rows(deduplicated, CHANGE_ORDER, *CHANGE_ORDER, "is_deleted"), label
    )


def filter_valid_updates(updates: DataFrame, load: LoadSpec) -> DataFrame:
    """Return the updates that pass the load's validation rules, with their typed columns."""
    return validate_updates(updates, load).filter("reason IS NULL").drop("reason")


def validate_updates(updates: DataFrame, load: LoadSpec) -> DataFrame:
    """Validate each update independently and add its rejection ``reason``, which is null if it is valid.

    ``is_deleted`` is set for every update that removes the movie from the load's table.
    Such an update only requires a valid id; its other source columns are set to null.
    """
    delete_condition = (
        f"(is_deleted OR {load.list_cell} <=> '{EMPTY_LIST}')"
        if load.list_cell
        else "is_deleted"
    )
    column_exprs = (
        f"if({delete_condition}, NULL, {column}) AS {column}"
        for column in load.cells
        if column != "id"
    )
    validated = load.check(
        load.screen(
            updates.selectExpr(
                *CHANGE_ORDER, f"{delete_condition} AS is_deleted", "id", *column_exprs
            )
        )
    )
    return validated.selectExpr(
        "* EXCEPT (reason)",
        "CASE WHEN NOT is_deleted THEN reason WHEN id_movies IS NULL THEN 'bad_id' END AS reason",
    )


def _changed_since_export_expr(version: Version) -> str:
    return (
        f"changed_at >= TIMESTAMP '{version.exported_at}'"
        if version.exported_at
        else "changed_at IS NOT NULL"
    )


def _build_period_filters(
    updates: DataFrame, cutoffs: Sequence[datetime] | None
) -> list[Column]:
    """Build ``sent_at`` range filters such that every update matches exactly one."""
    if cutoffs is None:
        (midpoint_micros,) = updates.selectExpr(
            "(unix_micros(min(sent_at)) + unix_micros(max(sent_at))) DIV 2"
        ).first()
        bounds = [F.timestamp_micros(F.lit(midpoint_micros or 0))]
    else:
        bounds = [F.lit(cutoff) for cutoff in sorted(cutoffs)]
    sent_before = [
        F.lit(False),
        *(F.col("sent_at") < bound for bound in bounds),
        F.lit(True),
    ]
    return [
        ~before_start & before_end for before_start, before_end in pairwise(sent_before)
    ]
