"""Validate the headers of source export files and number their records, in batch or streaming jobs."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.file_names import from_stored_uri
from reelhouse.functions.sql import literal, matches
from reelhouse.layout import (
    DELIMITER,
    EXPORT_COLUMNS,
    OVERFLOW_COLUMNS,
    RAW_COLUMNS,
    STANDARD_HEADER,
    build_string_schema,
)
from reelhouse.operators.columns import drop_columns
from reelhouse.sources.delimited import (
    CSV_OPTIONS,
    extract_cells,
    nullify_missing_values,
)
from reelhouse.sources.split_files import SplitFiles

LARGE_FILE_BYTES = 8 * 2**20

# Quoting escapes delimiters and line breaks only if the quote is at the start of the field.
_FIELD_PATTERN = rf'(?:"[^"]*+(?:""[^"]*+)*+")?+[^{DELIMITER}\r\n]*+'
_NEXT_FIELD_PATTERN = f"(?:{DELIMITER}{_FIELD_PATTERN})"
# The capture group excludes any extra fields beyond the raw schema.
_RECORD_PATTERN = rf"(?=[^\r\n])({_FIELD_PATTERN}{_NEXT_FIELD_PATTERN}{{0,{len(RAW_COLUMNS) - 1}}}+){_NEXT_FIELD_PATTERN}*+"
_FIRST_LINE_PATTERN = r"^\uFEFF?+([^\n]*?)(?:\r?\n|\z)"
_STANDARD_HEADER_PATTERN = rf"^\uFEFF?+{re.escape(STANDARD_HEADER)}(?:\r?\n|\z)"


def read_exports(lines_df: DataFrame) -> DataFrame:
    """Parse the ``read_lines`` output of stored files into ``file_name``, 1-based ``record_no`` and 24 export columns.

    A file without the standard header produces a single row instead, with its first line in
    ``refused_header``. Large files are split across multiple tasks.
    """
    files = SplitFiles(lines_df)
    file_name_expr = f"{from_stored_uri('file_path')} AS file_name"
    records_df = (
        files.records(STANDARD_HEADER)
        .filter("record_no > 0")
        .selectExpr(file_name_expr, "record_no", "record")
    )
    invalid_headers_df = files.first_lines().filter(
        f"first_line != {literal(STANDARD_HEADER)}"
    )
    rejected_df = invalid_headers_df.selectExpr(
        file_name_expr, "first_line AS refused_header"
    )
    return extract_cells(
        records_df.unionByName(rejected_df, allowMissingColumns=True), EXPORT_COLUMNS
    )


def first_line(body: str) -> str:
    """Return a SQL expression for the first line of ``body``, without the byte order mark or line ending."""
    return f"regexp_extract({body}, {literal(_FIRST_LINE_PATTERN)})"


def has_standard_header(body: str) -> str:
    """Return a SQL predicate that checks whether ``body`` starts with exactly the standard export header."""
    return matches(body, _STANDARD_HEADER_PATTERN)


def split_exports(files: DataFrame, deal_out: bool = False) -> DataFrame:
    """Like ``read_exports``, but for downloads stored in a table: explode each ``body`` into its records.

    Records are numbered without a shuffle. If ``deal_out`` is set, they are then
    repartitioned so that a large file is not parsed by a single task.
    """
    other_columns = [name for name in files.columns if name != "body"]
    checked_df = files.selectExpr(
        "*",
        f"if({has_standard_header('body')}, NULL, {first_line('body')}) AS refused_header",
    )
    records_expr = f"if(refused_header IS NULL, regexp_extract_all(body, {literal(_RECORD_PATTERN)}), NULL)"
    exploded_df = checked_df.selectExpr(
        *other_columns,
        "refused_header",
        f"posexplode_outer({records_expr}) AS (position, record)",
    )
    records_df = exploded_df.filter("position IS DISTINCT FROM 0").selectExpr(
        *other_columns, "refused_header", "bigint(position) AS record_no", "record"
    )
    return _split_cells(records_df.repartition("record_no") if deal_out else records_df)


def split_exports_by_size(files: DataFrame) -> DataFrame:
    """Like ``split_exports``, but repartition only the records of files flagged ``is_large``."""
    small_df, large_df = (
        files.filter(condition).drop("is_large")
        for condition in ("NOT is_large", "is_large")
    )
    return split_exports(small_df).union(split_exports(large_df, deal_out=True))


def _split_cells(df: DataFrame) -> DataFrame:
    other_columns = [name for name in df.columns if name != "record"]
    parsed_df = df.select(
        *other_columns,
        F.from_csv("record", build_string_schema(*RAW_COLUMNS), CSV_OPTIONS).alias(
            "cells"
        ),
    )
    return nullify_missing_values(
        drop_columns(
            parsed_df.selectExpr(*other_columns, "cells.*"), *OVERFLOW_COLUMNS
        ),
        EXPORT_COLUMNS,
    )
