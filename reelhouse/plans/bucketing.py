"""Bucketing of the curated tables to speed up joins in downstream reports."""

from pyspark.sql import DataFrame, SparkSession

from reelhouse.functions.sql import to_aliased_columns
from reelhouse.operators.columns import union_all
from reelhouse.operators.skew import get_shuffle_partitions
from reelhouse.plans.load_rules import LOADS, LoadSpec
from reelhouse.plans.loads import get_curated_table
from reelhouse.session import run_concurrently
from reelhouse.sources.tables import read_table
from reelhouse.storage import resolve_output_folder


def bucket_catalogue(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_buckets: int | None = None,
) -> DataFrame:
    """Publish both tables bucketed identically by movie id, so downstream jobs can join them without a shuffle.

    This shuffles once instead of once per report. Run it after a load, with the warehouse as both
    ``data_dir`` and ``output``. ``n_buckets`` defaults to the number of shuffle partitions.
    Returns the row count of each table, read back after the write, and of its largest bucket.
    """
    warehouse = resolve_output_folder(spark, output, "warehouse")
    n_buckets = n_buckets or get_shuffle_partitions(spark)

    def bucket_table(load: LoadSpec) -> DataFrame:
        stored = read_table(spark, data_dir, f"stored_{load.name}")
        bucketed = get_curated_table(spark, warehouse, load).replace_bucketed(
            stored, "id_movies", n_buckets
        )
        bucket_counts = bucketed.groupBy("_metadata.file_path").agg(
            *to_aliased_columns(n="count(*)")
        )
        return bucket_counts.selectExpr(
            f"'{load.name}' AS target",
            f"{n_buckets} AS n_buckets",
            "coalesce(sum(n), 0) AS n_rows",
            "coalesce(max(n), 0) AS fullest_bucket",
        )

    return union_all(run_concurrently(spark, bucket_table, LOADS))
