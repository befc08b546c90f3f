"""Write a single sorted text file in parallel, where Spark's writer would use only one task.

Spark range-partitions and sorts the rows, then writes one part file per partition. The part sizes give
each part's byte offset in the output file, and tasks copy the parts to those offsets in parallel.
"""

import math
import os
import shutil
import sys
from functools import partial
from itertools import accumulate

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from reelhouse.session import default_settings
from reelhouse.storage import SHUFFLE_CLEANUP_CONF, Folder

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def write_single_file(
    df: DataFrame,
    folder: str,
    file_name: str,
    *,
    line: str,
    order: str,
    part_rows: int = 200_000,
) -> None:
    """Write the string expression ``line`` for every row to one file, sorted by ``order`` ascending, nulls first.

    The file must not already exist, and is created atomically. On a file system mounted by every executor,
    each task handles up to about ``part_rows`` rows; rows with equal ``order`` go to the same task. HDFS and
    object stores support only sequential writes, so a single task writes the file there.
    """
    spark = df.sparkSession
    target = Folder(spark, folder)
    n_partitions = 1
    if target.path.startswith("file:"):
        n_partitions = max(
            math.ceil(df.count() / part_rows), spark.sparkContext.defaultParallelism
        )
    lines_df = (
        df.repartitionByRange(n_partitions, order)
        .sortWithinPartitions(order)
        .selectExpr(line)
    )

    with target.scratch() as temp_dir:
        with default_settings(spark, SHUFFLE_CLEANUP_CONF):
            lines_df.write.option("maxRecordsPerFile", 0).text(
                target / f"{temp_dir}/parts", compression="none"
            )
        part_names = (
            part
            for part in target.names_in(f"{temp_dir}/parts")
            if part.startswith("part-")
        )
        parts = [
            f"{temp_dir}/parts/{part}"
            for part in sorted(part_names, key=lambda part: int(part.split("-")[1]))
        ]
        merged_path = parts[0]
        if len(parts) > 1:
            merged_path = f"{temp_dir}/whole"
            _concatenate_parts(
                spark,
                [_to_local_path(target / part) for part in parts],
                _to_local_path(target / merged_path),
            )
        target.move(merged_path, file_name)


def _concatenate_parts(spark: SparkSession, parts: list[str], whole: str) -> None:
    *offsets, total_size = accumulate(map(os.path.getsize, parts), initial=0)
    with open(whole, "xb") as stream:
        stream.truncate(total_size)
    spark.sparkContext.parallelize(list(zip(parts, offsets)), len(parts)).foreach(
        partial(_copy_part, whole)
    )


def _copy_part(whole: str, placed: tuple[str, int]) -> None:
    """Copy a part file to its offset in the output file. This is idempotent, so task retries are safe."""
    part, offset = placed
    with open(part, "rb") as source, open(os.open(whole, os.O_WRONLY), "wb") as stream:
        stream.seek(offset)
        shutil.copyfileobj(source, stream)


def _to_local_path(path: str) -> str:
    return path.removeprefix("file:")
