"""Backfill a streaming job from an input table in several batches.

Each job reads from a dedicated inbox, and a ledger tracks which input has been delivered to it.
Rerunning a backfill with the same output directory resumes any interrupted run and then delivers
the input added since. To stream a table in place instead, start the job on an ``Inbox`` that
points at the table.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelhouse.sinks.published import PublishedTable
from reelhouse.sources.tables import read_table
from reelhouse.storage import Folder, InterimTable
from reelhouse.streaming.inbox import Inbox

N_DELIVERIES = 3

StartJob = Callable[[Inbox], StreamingQuery]


def backfill(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    columns: Sequence[str],
    backfill_dir: str,
    start_job: StartJob,
) -> None:
    """Select ``columns`` from a table's undelivered files, split the rows into deliveries and run the job on each.

    A modified file is redelivered in full; all jobs tolerate duplicate rows.
    """
    file_version_expr = "struct(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time) AS file"
    source_df = read_table(spark, data_dir, table_name).selectExpr(
        *columns, file_version_expr
    )

    def write_deliveries(new_files: DataFrame, staging_path: str) -> None:
        # Filtering on modification time lets Spark skip older files without opening them.
        (min_mtime_micros,) = new_files.selectExpr(
            "coalesce(unix_micros(min(file.file_modification_time)), 0)"
        ).first()
        recent_df = source_df.filter(
            f"file.file_modification_time >= timestamp_micros({min_mtime_micros})"
        )
        delivery_expr = f"monotonically_increasing_id() % {N_DELIVERIES} AS delivery"
        recent_df.join(new_files, "file", "semi").selectExpr(
            *columns, delivery_expr
        ).write.partitionBy("delivery").parquet(staging_path)

    replay_deliveries(
        source_df.select("file"), backfill_dir, write_deliveries, start_job
    )


def replay_deliveries(
    input_keys: DataFrame,
    backfill_dir: str,
    write_deliveries: Callable[[DataFrame, str], None],
    start_job: StartJob,
) -> None:
    """Move deliveries one at a time into the inbox under the job's ``backfill_dir``, restarting the job for each.

    ``input_keys`` identifies every unit of input, such as a file. ``write_deliveries`` receives the
    undelivered keys and a new staging path, where it writes ``delivery=<n>`` subdirectories.
    """
    folder = Folder(input_keys.sparkSession, backfill_dir)
    ledger = PublishedTable(
        input_keys.sparkSession,
        folder / "delivered",
        input_keys.schema.toNullable().toDDL(),
    )
    folder.make("inbox")
    if ledger.exists():
        _deliver_and_run(folder, ledger.current().label, start_job)
    with InterimTable(input_keys.subtract(ledger.read())) as new_keys:
        if ledger.exists() and new_keys.isEmpty():
            return
        staging_name = f"waiting-{uuid.uuid4().hex}"
        write_deliveries(new_keys, folder / staging_name)
        ledger.append(new_keys, label=staging_name)
    _deliver_and_run(folder, staging_name, start_job)


def _deliver_and_run(folder: Folder, staging_name: str, start_job: StartJob) -> None:
    pending_ids = [
        delivery_id
        for delivery_id in range(N_DELIVERIES)
        if folder.has(f"{staging_name}/delivery={delivery_id}")
    ]
    for delivery_id in pending_ids:
        folder.move(
            f"{staging_name}/delivery={delivery_id}",
            f"inbox/{staging_name}-{delivery_id}",
        )
        start_job(Inbox(folder / "inbox")).awaitTermination()
    if not pending_ids:
        # The job may have been interrupted while processing the last delivery.
        start_job(Inbox(folder / "inbox")).awaitTermination()
