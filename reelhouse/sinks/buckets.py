"""Bucketed Parquet I/O. Tables with the same bucketing can be joined and grouped on the key without a shuffle.

Spark keeps bucketing metadata only in its catalog, so each function temporarily registers the
folder as an external table. Any later session can do the same.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from reelhouse.functions.sql import literal


def write_bucketed(df: DataFrame, location: str, key: str, n_buckets: int) -> None:
    """Write ``df`` to a new folder with one file per bucket, sorted by ``key``."""
    writer = df.repartition(n_buckets, key).write.bucketBy(n_buckets, key).sortBy(key)
    with _temporary_table(df.sparkSession) as table_name:
        writer.saveAsTable(table_name, format="parquet", path=location)


def read_bucketed(
    spark: SparkSession, location: str, schema: str, key: str, n_buckets: int
) -> DataFrame:
    """Read a folder written by ``write_bucketed``. ``key`` and ``n_buckets`` must match those used to write it."""
    with _temporary_table(spark) as table_name:
        spark.sql(
            f"""CREATE TABLE {table_name} ({schema}) USING parquet
            CLUSTERED BY ({key}) SORTED BY ({key}) INTO {n_buckets} BUCKETS LOCATION {literal(location)}"""
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"reelhouse_buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        # The table is external, so dropping it does not delete the data files.
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
