"""Parse and explode text columns that contain lists of records."""

from pyspark.sql import DataFrame

from reelhouse.functions.record_lists import has_plain_layout, parse_records
from reelhouse.operators.columns import compute_once


def with_parsed_records(df: DataFrame, column: str) -> DataFrame:
    """Add ``records``: the column parsed as an ``(id, name)`` array, or null if the value is missing or malformed."""
    flagged = df.selectExpr("*", f"{has_plain_layout(column)} AS _is_plain")
    return compute_once(flagged, "records", parse_records(column, "_is_plain")).drop(
        "_is_plain"
    )


def explode_records(
    df: DataFrame, column: str, id_column: str, name_column: str
) -> DataFrame:
    """Explode the column into one row per record, with a 1-based ``item_no``.

    Rows without records are kept, with ``item_no`` 0 and a null id and name.
    """
    other_columns = [name for name in df.columns if name != column]
    exploded = with_parsed_records(df, column).selectExpr(
        *other_columns, "posexplode_outer(records) AS (position, record)"
    )
    return exploded.selectExpr(
        *other_columns,
        "coalesce(position + 1, 0) AS item_no",
        f"record.id AS {id_column}",
        f"record.name AS {name_column}",
    )
