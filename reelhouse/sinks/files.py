"""Write string values to individual files byte for byte, which Spark's built-in writers cannot do."""

import hashlib
import posixpath
import sys
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from reelhouse.storage import Folder, is_local, get_checkpoint_root

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def write_files(files: DataFrame, folder: str) -> DataFrame:
    """Write each row's ``body`` to its relative ``path`` under ``folder``, on the executors.

    Returns the remaining columns plus the ``n_bytes`` and ``sha256`` of each file as read back.
    Writes are lazy and run when the result is evaluated. Each file is written to a hidden temporary
    path and then renamed, so readers never see partial files and task retries are idempotent.
    """
    spark = files.sparkSession
    path = Folder(spark, folder).path
    has_shared_filesystem = is_local(spark) or Folder(
        spark, get_checkpoint_root(spark)
    ).path.startswith("file:")
    if path.startswith("file:") and not has_shared_filesystem:
        raise ValueError(f"{path} would be another folder on every executor")
    output_template = files.drop("path", "body").selectExpr(
        "*", "bigint(NULL) AS n_bytes", "string(NULL) AS sha256"
    )
    return files.mapInArrow(partial(_write_batches, path), output_template.schema)


def _write_batches(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = _get_filesystem(folder)
    for batch in batches:
        sizes, digests = [], []
        for relative_path, body in zip(batch["path"].to_pylist(), batch["body"]):
            written_content = _write_file(
                filesystem, f"{root}/{relative_path}", body.as_buffer()
            )
            sizes.append(written_content.size)
            digests.append(hashlib.sha256(written_content).hexdigest())
        yield (
            batch.drop_columns(["path", "body"])
            .append_column("n_bytes", pa.array(sizes, pa.int64()))
            .append_column("sha256", pa.array(digests, pa.string()))
        )


def _write_file(filesystem: fs.FileSystem, path: str, content: pa.Buffer) -> pa.Buffer:
    parent = posixpath.dirname(path)
    temp_path = f"{parent}/.draft-{uuid.uuid4().hex}"
    filesystem.create_dir(parent)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    filesystem.move(temp_path, path)
    with filesystem.open_input_file(path) as stream:
        return stream.read_buffer()


def _get_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), folder.removeprefix("file:")
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
