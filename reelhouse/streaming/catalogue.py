"""Stream the change feed into the curated tables and their reports. Updates may arrive arbitrarily late.

The tables themselves hold the state: they record the update that produced each row and each
deletion, so the streams need neither a state store nor a watermark.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelhouse.plans.load_rules import LOADS, MOVIES_LOAD, LoadSpec
from reelhouse.plans.loads import get_curated_table
from reelhouse.plans.merges import (
    CHANGE_ORDER,
    get_current_table,
    rebase_on_full_load,
    merge_updates,
    open_current_table,
)
from reelhouse.session import run_concurrently
from reelhouse.storage import resolve_output_folder
from reelhouse.streaming.backfill import backfill
from reelhouse.streaming.inbox import Inbox
from reelhouse.streaming.live_reports import (
    GENRE_COUNTS,
    GENRE_LEADERS,
    LiveReport,
    ReportMaintainer,
)


def start_feed_merge(
    spark: SparkSession,
    inbox: Inbox,
    warehouse: str,
    data_dir: str | None = None,
    loads: Sequence[LoadSpec] = LOADS,
    reports: Sequence[LiveReport] = (GENRE_COUNTS, GENRE_LEADERS),
) -> StreamingQuery:
    """Start a query that merges each micro-batch into the current tables of ``loads``, then publishes the reports.

    The tables are rebased on the warehouse's latest full load, even one published while the stream runs.
    Without a full load, they are initialized from the stored tables in ``data_dir``, or else start empty.
    """
    if data_dir:
        run_concurrently(
            spark,
            lambda load: open_current_table(spark, data_dir, warehouse, load),
            loads,
        )
    current_tables = {
        load.name: get_current_table(spark, warehouse, load) for load in loads
    }
    curated_tables = {
        load.name: get_curated_table(spark, warehouse, load) for load in loads
    }
    maintainers = [
        ReportMaintainer(report, report.table(spark, warehouse), current_tables)
        for report in reports
    ]

    def on_batch(updates: DataFrame, batch_label: str) -> None:
        for name, table in current_tables.items():
            rebase_on_full_load(table, curated_tables[name])
        previous_versions = {
            name: table.stored.current() for name, table in current_tables.items()
        }
        run_concurrently(
            spark,
            lambda load: merge_updates(
                updates, load, current_tables[load.name], batch_label
            ),
            loads,
        )
        run_concurrently(
            spark,
            lambda maintainer: maintainer.follow(updates, previous_versions),
            maintainers,
        )

    updates = inbox.rows(spark, "movie_updates").selectExpr(*_required_columns(loads))
    return inbox.consume(
        updates, f"{warehouse}/checkpoints/{_job_name(loads)}", on_batch
    )


def stream_upsert_movies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the full change feed into the stored movies and return each with the ID of its last applied update."""
    warehouse = _backfill(spark, data_dir, output, [MOVIES_LOAD], [])
    return get_current_table(spark, warehouse, MOVIES_LOAD).read().drop("changed_at")


def stream_genre_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the change feed and return the published movie count and rank of each genre."""
    return _backfill_report(spark, data_dir, output, GENRE_COUNTS)


def stream_best_per_genre(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the change feed and return the published top-rated movie of each genre."""
    return _backfill_report(spark, data_dir, output, GENRE_LEADERS)


def _required_columns(loads: Sequence[LoadSpec]) -> list[str]:
    source_columns = dict.fromkeys(column for load in loads for column in load.cells)
    return [*CHANGE_ORDER, "is_deleted", *source_columns]


def _job_name(loads: Sequence[LoadSpec]) -> str:
    return "_".join(["merge", *(load.name for load in loads)])


def _backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    loads: Sequence[LoadSpec],
    reports: Sequence[LiveReport],
) -> str:
    warehouse = resolve_output_folder(spark, output, "stream")
    start_job = partial(
        start_feed_merge,
        spark,
        warehouse=warehouse,
        data_dir=data_dir,
        loads=loads,
        reports=reports,
    )
    backfill_dir = f"{warehouse}/backfills/{_job_name(loads)}"
    backfill(
        spark,
        data_dir,
        "movie_updates",
        _required_columns(loads),
        backfill_dir,
        start_job,
    )
    return warehouse


def _backfill_report(
    spark: SparkSession, data_dir: str, output: str | None, report: LiveReport
) -> DataFrame:
    warehouse = _backfill(spark, data_dir, output, report.loads, [report])
    table = report.table(spark, warehouse)
    # Refresh explicitly, because a run with no new updates triggers no micro-batch.
    ReportMaintainer(
        report,
        table,
        {load.name: get_current_table(spark, warehouse, load) for load in report.loads},
    ).refresh()
    return table.read()
