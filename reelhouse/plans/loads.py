"""Full loads of the movies table and the genre bridge table from raw export records."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from reelhouse.functions.sql import to_aliased_columns
from reelhouse.operators.columns import require_columns, union_all
from reelhouse.operators.constraints import LoadRejected, enforce_constraints
from reelhouse.plans.load_rules import GENRES_LOAD, LOADS, MOVIES_LOAD, LoadSpec
from reelhouse.session import run_concurrently
from reelhouse.sinks.published import PublishedTable, Version
from reelhouse.sources.tables import read_repartitioned, read_table
from reelhouse.storage import resolve_output_folder

logger = logging.getLogger(__name__)


def load_movies(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    strict: bool = False,
    max_shrink: float = 1.0,
    exported_at: datetime | None = None,
) -> DataFrame:
    """Clean, cast and deduplicate the export, add the formatted profit, and overwrite the movies table.

    Records with unparseable numbers or values too large for the table are quarantined, or fail the load
    if ``strict`` is set. The load also fails if the row count drops by more than the fraction ``max_shrink``.
    Later merges ignore updates made before ``exported_at``. Returns the published table.
    """
    table = get_curated_table(
        spark, resolve_output_folder(spark, output, "warehouse"), MOVIES_LOAD
    )
    raw = read_repartitioned(spark, data_dir, "movies_raw")
    return run_load(
        raw,
        MOVIES_LOAD,
        table,
        strict=strict,
        max_shrink=max_shrink,
        exported_at=exported_at,
    )


def load_genres(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    strict: bool = False,
    max_shrink: float = 1.0,
    exported_at: datetime | None = None,
) -> DataFrame:
    """Explode each movie's genre list and overwrite the genre bridge table.

    A movie whose list is unparseable, has duplicate genres or has values too large for the table is
    quarantined, or fails the load if ``strict`` is set. The load also fails if the row count drops by
    more than the fraction ``max_shrink``. Later merges ignore updates made before ``exported_at``.
    Returns the published table.
    """
    table = get_curated_table(
        spark, resolve_output_folder(spark, output, "warehouse"), GENRES_LOAD
    )
    raw = read_table(spark, data_dir, "movies_raw")
    return run_load(
        raw,
        GENRES_LOAD,
        table,
        strict=strict,
        max_shrink=max_shrink,
        exported_at=exported_at,
    )


def dry_run_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that the movies load would publish, without writing anything."""
    return MOVIES_LOAD.build(read_repartitioned(spark, data_dir, "movies_raw"))


def dry_run_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that the genres load would publish, without writing anything."""
    return GENRES_LOAD.build(read_table(spark, data_dir, "movies_raw"))


def prepare_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Create any missing curated tables and seed them with the stored rows.

    Existing tables are left unchanged. Returns each table's row count and whether it was created.
    """
    warehouse = resolve_output_folder(spark, output, "warehouse")

    def prepare_table(load: LoadSpec) -> DataFrame:
        table = get_curated_table(spark, warehouse, load)
        created = not table.exists()
        rows = (
            table.replace(read_table(spark, data_dir, f"stored_{load.name}"))
            if created
            else table.read()
        )
        return rows.selectExpr(
            f"'{load.name}' AS target", f"{created} AS created", "count(*) AS n_rows"
        )

    return union_all(run_concurrently(spark, prepare_table, LOADS))


def get_curated_table(
    spark: SparkSession, warehouse: str, load: LoadSpec
) -> PublishedTable:
    """Return the load's target table in the warehouse."""
    return PublishedTable(spark, f"{warehouse}/{load.name}", load.table.schema)


def with_genre_lists(
    movies: DataFrame, genres: DataFrame, **aggregates: str
) -> DataFrame:
    """Return one row per movie in either table, with parallel genre arrays and any ``aggregates`` of its bridge rows."""
    genre_list_expr = "sort_array(collect_list(struct(id_genres, name_genres)))"
    genre_lists = genres.groupBy("id_movies").agg(
        *to_aliased_columns(listed=genre_list_expr, **aggregates)
    )
    array_exprs = (
        f"coalesce(listed.{name}, array()) AS {name}"
        for name in ("id_genres", "name_genres")
    )
    return movies.join(genre_lists, "id_movies", "full").selectExpr(
        *movies.columns, *array_exprs, *aggregates
    )


def run_load(
    raw: DataFrame, load: LoadSpec, table: PublishedTable, **options: object
) -> DataFrame:
    """Stage the raw records with ``stage_load``, publish the new version, and read it back."""
    return table.read(table.publish(stage_load(raw, load, table, **options)))


def stage_load(
    raw: DataFrame,
    load: LoadSpec,
    table: PublishedTable,
    *,
    order: Sequence[str] = ("src_pos",),
    strict: bool = False,
    max_shrink: float = 1.0,
    exported_at: datetime | None = None,
    traced: bool = False,
) -> Version:
    """Write and validate the table's next version without publishing it.

    Raises ``LoadRejected`` if validation fails. A failed strict load quarantines the offending
    records and keeps the existing rows. ``max_shrink`` guards against a truncated export, which
    violates no rule but could empty the table. If ``traced`` is set, the data files also include
    the ``order`` columns for row-level lineage.
    """
    table.create_if_absent()
    validated = load.assess(
        require_columns(raw, load.cells).selectExpr(*order, *load.cells), order
    )
    staged = table.stage(load.staged_rows(validated, order, *(order if traced else ())))
    if strict and staged.quarantine:
        current_version = table.current()
        with_quarantine = replace(
            current_version,
            quarantine=staged.quarantine,
            quarantine_type=staged.quarantine_type,
        )
        table.publish(with_quarantine, current_version.label, after=current_version)
        raise LoadRejected(
            load.name,
            dict(table.read_quarantine(staged).groupBy("reason").count().collect()),
        )
    enforce_constraints(table.read(staged), load.table)
    if max_shrink < 1:
        n_before = table.read().count()
        n_lost = n_before - table.read(staged).count()
        if n_lost > max_shrink * n_before:
            raise LoadRejected(load.name, {"rows_lost": n_lost})
    if logger.isEnabledFor(logging.INFO):
        counts = table.read(staged).count(), table.read_quarantine(staged).count()
        logger.info(
            "%s: %d rows passed validation, %d records are in quarantine",
            load.name,
            *counts,
        )
    return replace(
        staged, exported_at=exported_at and exported_at.astimezone(UTC).isoformat()
    )
