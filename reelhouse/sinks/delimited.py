"""Semicolon-delimited exports that round-trip string values losslessly."""

from pyspark.sql import SparkSession

from reelhouse.sinks.published import PublishedTable
from reelhouse.sources.delimited import CSV_OPTIONS

_LOSSLESS_CSV_OPTIONS = {
    **CSV_OPTIONS,
    "header": "true",
    "encoding": "UTF-8",
    "multiLine": "true",
    # An explicit line separator stops the reader from normalizing line breaks inside fields.
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def get_delimited_table(
    spark: SparkSession, folder: str, schema: str
) -> PublishedTable:
    """Return a ``PublishedTable`` stored as semicolon-delimited UTF-8 files with a header row."""
    return PublishedTable(spark, folder, schema, "csv", _LOSSLESS_CSV_OPTIONS)
