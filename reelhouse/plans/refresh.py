"""Full catalogue refresh, and jobs that verify its idempotency and failure recovery on real data."""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reelhouse.layout import SQL_TABLE_NAMES
from reelhouse.operators.columns import union_all
from reelhouse.operators.constraints import LoadRejected
from reelhouse.plans.landing import RECORD_ORDER, land_files, read_landed_files
from reelhouse.plans.load_rules import GENRES_LOAD, LOADS, LoadSpec
from reelhouse.plans.loads import get_curated_table, run_load, stage_load
from reelhouse.plans.reports import genre_leaders
from reelhouse.plans.snapshots import snapshot_files
from reelhouse.session import run_concurrently
from reelhouse.sinks.database import replace_rows
from reelhouse.sinks.published import publish_table
from reelhouse.sources.database import Database
from reelhouse.sources.tables import read_table
from reelhouse.storage import resolve_output_folder

logger = logging.getLogger(__name__)


class RefreshStopped(Exception):
    """Raised by a ``before_publish`` hook to abort a refresh before a table is published."""


def catalog_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    strict: bool = False,
    max_shrink: float = 1.0,
) -> DataFrame:
    """Run the pipeline end to end: land the downloads, read them, load both tables and build the report.

    Writes and returns the top movie and the movie count per genre. Every stage logs its
    outcome, and exceptions are annotated with the name of the failed stage.
    """
    warehouse = resolve_output_folder(spark, output, "warehouse")
    with _log_stage("land files"):
        land_files(read_table(spark, data_dir, "source_fetches"), warehouse)
    with _log_stage("read files"):
        records = read_landed_files(spark, warehouse)
    refresh_tables(
        records, warehouse, order=RECORD_ORDER, strict=strict, max_shrink=max_shrink
    )
    with _log_stage("report"):
        return publish_table(
            read_published_leaders(spark, warehouse), f"{warehouse}/genre_report"
        )


def refresh_from_files(
    spark: SparkSession,
    path: str | list[str],
    warehouse: str,
    *,
    strict: bool = False,
    max_shrink: float = 1.0,
    exported_at: datetime | None = None,
    run_id: str | None = None,
    database: Database | None = None,
) -> None:
    """Load both curated tables from delimited files, and then copy them to the database if one is given."""
    with _log_stage("read files"):
        snapshot = snapshot_files(spark, path, warehouse)
    refresh_tables(
        snapshot,
        warehouse,
        strict=strict,
        max_shrink=max_shrink,
        exported_at=exported_at,
        run_id=run_id,
    )
    for load in LOADS if database else ():
        with _log_stage(f"copy {load.name} to the database"):
            replace_rows(
                get_curated_table(spark, warehouse, load).read(),
                database,
                SQL_TABLE_NAMES[load.name],
                load.table,
            )


def refresh_tables(
    raw: DataFrame,
    warehouse: str,
    *,
    order: Sequence[str] = ("src_pos",),
    strict: bool = False,
    max_shrink: float = 1.0,
    exported_at: datetime | None = None,
    run_id: str | None = None,
    before_publish: Callable[[LoadSpec, DataFrame], None] | None = None,
) -> None:
    """Load both curated tables from one export. Each is published independently, even if the other fails.

    A restart with the same ``run_id`` skips any table that the run has already published.
    ``before_publish`` is called with each table's staged rows and may raise to prevent publishing.
    """
    spark = raw.sparkSession

    def refresh_table(load: LoadSpec) -> None:
        table = get_curated_table(spark, warehouse, load)
        if run_id is not None and table.current().label == run_id:
            logger.info("%s already published by run %s", load.name, run_id)
            return
        with _log_stage(f"load {load.name}"):
            staged = stage_load(
                raw,
                load,
                table,
                order=order,
                strict=strict,
                max_shrink=max_shrink,
                exported_at=exported_at,
            )
            if before_publish:
                before_publish(load, table.read(staged))
            table.publish(staged, run_id)

    run_concurrently(spark, refresh_table, LOADS)


def read_published_leaders(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the top movie and the movie count per genre from the currently published tables."""
    movies, genres = (
        get_curated_table(spark, warehouse, load).read() for load in LOADS
    )
    return genre_leaders(movies, genres, n_movies="count(*)")


def full_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run four load attempts on both tables and return their status and control totals after each.

    The attempts are: seed from the stored rows, load in strict mode, load with quarantine, and rerun.
    The result shows that a rejected load preserves the existing rows and that a rerun is idempotent.
    """
    warehouse = resolve_output_folder(spark, output, "warehouse")
    raw = read_table(spark, data_dir, "movies_raw")

    def run_attempts(load: LoadSpec) -> DataFrame:
        table = get_curated_table(spark, warehouse, load)
        steps = (
            lambda: table.replace(read_table(spark, data_dir, f"stored_{load.name}")),
            lambda: run_load(raw, load, table, strict=True),
            lambda: run_load(raw, load, table),
            lambda: run_load(raw, load, table),
        )
        states = []
        for attempt, step in enumerate(steps, start=1):
            created = table.create_if_absent()
            published = False
            with suppress(LoadRejected), _log_stage(
                f"attempt {attempt} on {load.name}"
            ):
                step()
                published = True
            labels = (
                f"'{load.name}' AS target",
                f"{attempt} AS attempt",
                f"{created} AS created",
            )
            states.append(
                _compute_control_totals(table.read()).selectExpr(
                    *labels, f"{published} AS published", "*"
                )
            )
        return union_all(states)

    return union_all(run_concurrently(spark, run_attempts, LOADS))


def catalog_refresh_resume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Abort a refresh with only one table published, resume it, and return the genre report for each phase.

    The phases are "before" (the stored tables), "stopped" (new movies, old genres) and "resumed".
    """
    warehouse = resolve_output_folder(spark, output, "warehouse")
    raw = read_table(spark, data_dir, "movies_raw")

    def seed_table(load: LoadSpec) -> None:
        get_curated_table(spark, warehouse, load).replace(
            read_table(spark, data_dir, f"stored_{load.name}")
        )

    def abort_genres_publish(load: LoadSpec, staged_rows: DataFrame) -> None:
        if load is GENRES_LOAD:
            raise RefreshStopped("stopped on purpose before publishing the genres")

    def build_phase_report(phase: str) -> DataFrame:
        return read_published_leaders(spark, warehouse).selectExpr(
            f"'{phase}' AS phase", "*"
        )

    run_concurrently(spark, seed_table, LOADS)
    before = build_phase_report("before")
    with suppress(RefreshStopped):
        refresh_tables(
            raw, warehouse, run_id="restart-drill", before_publish=abort_genres_publish
        )
    stopped = build_phase_report("stopped")
    refresh_tables(raw, warehouse, run_id="restart-drill")
    return before.union(stopped).union(build_phase_report("resumed"))


def _compute_control_totals(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "count(*) AS n_rows",
        "count(DISTINCT id_movies) AS n_movies",
        "coalesce(sum(CAST(id_movies AS DECIMAL(38, 0))), 0) AS id_sum",
    )


@contextmanager
def _log_stage(name: str) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        logger.warning("stage '%s' failed: %s", name, error)
        error.add_note(f"in stage '{name}'")
        raise
    logger.info("stage '%s' succeeded", name)
