"""A streaming file source that watches a directory for new files."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from reelhouse.sources.tables import SCHEMAS

BatchHandler = Callable[[DataFrame, str], None]

# Moved files keep their modification time, and by default Spark silently skips files a week older than the newest.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Inbox:
    """A source directory that fully written files are moved into, with its trigger and rate limit settings.

    Without a trigger ``interval`` such as "1 minute", a job stops once it has processed all available
    files and resumes from its checkpoint on restart. Subdirectories may have any name unless
    ``is_table`` is set, in which case they are read as partitions.
    """

    folder: str
    interval: str | None = None
    max_files_per_batch: int | None = None
    is_table: bool = False

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a format-agnostic stream reader that processes each file in the directory once."""
        rate_limit_options = (
            {"maxFilesPerTrigger": self.max_files_per_batch}
            if self.max_files_per_batch
            else {}
        )
        return spark.readStream.options(
            maxFileAge=_MAX_FILE_AGE,
            recursiveFileLookup=not self.is_table,
            **rate_limit_options,
        )

    def rows(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Read the directory as a Parquet stream using the schema of the given input table."""
        return self.reader(spark).schema(SCHEMAS[table_name]).parquet(self.folder)

    def consume(
        self,
        stream: DataFrame,
        checkpoint_dir: str,
        on_batch: BatchHandler,
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``on_batch`` with each micro-batch and its label.

        After a failure, the last batch is replayed with the same label, which tables use as an
        idempotency key. Labels include the query ID, so a new checkpoint never reuses an old label.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            on_batch(batch_df, f"{query_id}/{batch_id}")

        trigger_options = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(mode)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger_options)
        )
        return writer.foreachBatch(process_batch).start()
