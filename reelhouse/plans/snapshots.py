"""Raw snapshots of delimited files, with columns resolved by name rather than position."""

from pyspark.sql import DataFrame, SparkSession

from reelhouse.functions.file_names import from_stored_uri
from reelhouse.functions.sql import literal, to_aliased_columns
from reelhouse.layout import LOADED_COLUMNS
from reelhouse.operators.columns import require_columns
from reelhouse.plans.landing import land_files, get_raw_folder
from reelhouse.plans.load_rules import LOADS
from reelhouse.session import SMALL_FILE_SETTINGS, default_settings
from reelhouse.sinks.published import publish_table
from reelhouse.sources.delimited import parse_field_values, read_by_name, read_delimited
from reelhouse.sources.exports import first_line
from reelhouse.sources.tables import read_table
from reelhouse.storage import interim_scope, resolve_output_folder


def snapshot_files(
    spark: SparkSession, path: str | list[str], warehouse: str
) -> DataFrame:
    """Overwrite the raw snapshot with the ``LOADED_COLUMNS`` of the files matching a path or glob, and return it.

    The files are parsed once for both loads. The existing snapshot is preserved if the files
    cannot be read or neither load has all its required columns.
    """
    with interim_scope():
        records = read_delimited(spark, path)
        if not any(set(load.cells) <= set(records.columns) for load in LOADS):
            require_columns(records, LOADED_COLUMNS)
        return _publish_snapshot(records, warehouse)


def last_readable_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read ``LOADED_COLUMNS`` from each file's latest download whose header contains them all, in any order.

    Use this as a fallback while the source sends a file with a schema that the loads reject.
    """
    records = _read_last_readable(
        spark, data_dir, resolve_output_folder(spark, output, "fallback")
    )
    return records.selectExpr(
        f"{from_stored_uri('file_path')} AS file_name", *LOADED_COLUMNS
    )


def snapshot_last_readable(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish ``last_readable_records`` as the raw snapshot and return the record count per file."""
    warehouse = resolve_output_folder(spark, output, "fallback")
    with interim_scope():
        records = _read_last_readable(spark, data_dir, warehouse)
        snapshot = _publish_snapshot(
            records.selectExpr("*", "struct(file_path, record_no) AS src_pos"),
            warehouse,
        )
    counts = snapshot.groupBy("src_pos.file_path").agg(
        *to_aliased_columns(n_records="count(*)")
    )
    return counts.selectExpr(
        f"{from_stored_uri('file_path')} AS file_name", "n_records"
    )


def _read_last_readable(
    spark: SparkSession, data_dir: str, warehouse: str
) -> DataFrame:
    missing_expr = f"array_except(array({', '.join(map(literal, LOADED_COLUMNS))}), {parse_field_values(first_line('body'))})"
    fallback_dir = f"{warehouse}/last_readable"
    land_files(
        read_table(spark, data_dir, "source_fetches").filter(
            f"size({missing_expr}) = 0"
        ),
        fallback_dir,
    )
    with default_settings(spark, SMALL_FILE_SETTINGS):
        records, _ = read_by_name(spark, get_raw_folder(fallback_dir), LOADED_COLUMNS)
    return records


def _publish_snapshot(records: DataFrame, warehouse: str) -> DataFrame:
    columns = (column for column in LOADED_COLUMNS if column in records.columns)
    return publish_table(records.select("src_pos", *columns), f"{warehouse}/snapshot")
