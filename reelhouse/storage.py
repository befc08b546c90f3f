"""Utilities for the cluster's shared file system: local disk, HDFS or an object store."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from reelhouse.session import default_settings

# Spark otherwise keeps a query's shuffle files until the garbage collector happens to run.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

SIDE_OUTPUT_COLUMN = "_set_apart"

_tracked_interim_tables: ContextVar[list["InterimTable"]] = ContextVar(
    "made_on_the_way"
)


class Folder:
    """File system metadata operations on one directory. Reading and writing table data is left to Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        # A fully qualified path resolves identically on every node and in the catalog.
        self.path = self._files.makeQualified(hadoop_path).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def uri_of(self, name: str) -> str:
        """Return the URI of a file or subdirectory, encoded to match Spark's ``_metadata.file_path``."""
        return self._child(name).toUri().toString()

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory exists at the given relative path."""
        return self._files.exists(self._child(name))

    def make(self, name: str = "") -> None:
        """Create the subdirectory, or the directory itself, if it does not exist."""
        self._files.mkdirs(self._child(name))

    def names_in(self, name: str) -> list[str]:
        """Return the sorted names of a subdirectory's entries."""
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._child(name))
        )

    def last_match(self, pattern: str) -> str | None:
        """Return the name of the last glob match in sort order, or None if nothing matches."""
        matches = self._files.globStatus(self._child(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def bytes_in(self, name: str = "") -> int:
        """Return the total size in bytes of the files under a subdirectory, or under the directory itself."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        with closing(self._files.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        with closing(self._files.create(self._child(temp_name), False)) as stream:
            stream.write(text.encode())
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory, failing if the destination exists."""
        if self.has(new_name):
            raise FileExistsError(self / new_name)
        if not self._files.rename(self._child(name), self._child(new_name)):
            raise OSError(f"cannot move {self / name} to {self / new_name}")

    @contextmanager
    def scratch(self) -> Iterator[str]:
        """Create a hidden temporary subdirectory, yield its name and delete it on exit."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        self.make(temp_name)
        try:
            yield temp_name
        finally:
            self._files.delete(self._child(temp_name), True)

    def _child(self, name: str):
        return self._new_path(self / name)


class InterimTable(Folder):
    """A DataFrame materialized to a temporary directory on shared storage.

    Reading ``rows`` back truncates the lineage, survives executor loss and gives the optimizer
    accurate size statistics. The directory is deleted by ``free``, on exiting a ``with`` block, or
    otherwise when the application ends.

    The DataFrame may end with a boolean ``SIDE_OUTPUT_COLUMN``. The output is then partitioned by
    that column in the same pass, so filters on it benefit from partition pruning.
    """

    def __init__(self, rows: DataFrame):
        spark = rows.sparkSession
        super().__init__(spark, resolve_output_folder(spark, None, "interim"))
        with default_settings(spark, SHUFFLE_CLEANUP_CONF):
            if SIDE_OUTPUT_COLUMN in rows.columns:
                _write_with_side_output(rows, self.path)
            else:
                rows.write.parquet(self.path)
        self._files.deleteOnExit(self._child(""))
        _tracked_interim_tables.get([]).append(self)
        self.rows = spark.read.schema(rows.schema).parquet(self.path)

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *exc_info: object) -> None:
        self.free()

    def free(self) -> None:
        """Delete the directory. Call this only when ``rows`` is no longer needed."""
        self._files.delete(self._child(""), True)
        self._files.cancelDeleteOnExit(self._child(""))


def read_parquet_counts(spark: SparkSession, uri: str) -> tuple[int, int]:
    """Read the row count and row group count from a Parquet file's footer."""
    parquet = spark._jvm.org.apache.parquet.hadoop
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(uri))
    input_file = parquet.util.HadoopInputFile.fromPath(
        hadoop_path, spark._jsc.hadoopConfiguration()
    )
    with closing(parquet.ParquetFileReader.open(input_file)) as reader:
        return reader.getRecordCount(), reader.getRowGroups().size()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names; only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelhouse-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output: str | None, purpose: str) -> str:
    """Return ``output`` if given, otherwise a unique path on shared storage."""
    return (
        output.rstrip("/")
        if output
        else f"{get_checkpoint_root(spark)}/reelhouse-{purpose}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to an ``InterimTable`` and return a DataFrame that reads from it."""
    return InterimTable(rows).rows


@contextmanager
def interim_scope() -> Iterator[list[InterimTable]]:
    """Track the interim tables this thread creates within the block and delete them on exit."""
    tracked_tables: list[InterimTable] = []
    token = _tracked_interim_tables.set(tracked_tables)
    try:
        yield tracked_tables
    finally:
        _tracked_interim_tables.reset(token)
        for table in tracked_tables:
            table.free()


def materialize_step(step: Callable[..., DataFrame], *args: object) -> InterimTable:
    """Materialize the result of ``step(*args)`` and delete any other interim tables the step created."""
    with interim_scope() as tracked_tables:
        result = InterimTable(step(*args))
        tracked_tables.remove(result)
    _tracked_interim_tables.get([]).append(result)
    return result


def _write_with_side_output(rows: DataFrame, path: str) -> None:
    """Write Parquet partitioned by ``SIDE_OUTPUT_COLUMN``, using concurrent writers to avoid a per-task sort."""
    # A planned write reads the max writers setting twice, and would fail if another thread reset it in between.
    with (
        default_settings(
            rows.sparkSession, {"spark.sql.optimizer.plannedWrite.enabled": "false"}
        ),
        default_settings(
            rows.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": "3"}
        ),
    ):
        rows.write.partitionBy(SIDE_OUTPUT_COLUMN).parquet(path)
