"""Read semicolon-delimited files as string columns, tracking the source order of the records.

Only the first record of a file is treated as its header. The same parsing rules apply at any file size.
An unclosed quote raises ``ValueError``, since the following records would be parsed as part of that field.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from reelhouse.functions.cells import null_if_missing
from reelhouse.functions.sql import identifier, literal
from reelhouse.layout import DELIMITER
from reelhouse.operators.columns import compute_once
from reelhouse.operators.skew import salted_join
from reelhouse.sources.split_files import (
    SplitFiles,
    split_fields,
    read_lines,
    unquote_field,
)
from reelhouse.storage import materialize

# Embedded quotes are escaped by doubling. There are no other escapes: backslash and NUL are literal characters.
CSV_OPTIONS = {
    "sep": DELIMITER,
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}


def read_delimited(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read files that share a header, taking column names from it and converting missing values to null.

    ``src_pos`` is a struct that sorts by file and then by position in the file. A blank or duplicate
    column name at position n becomes ``_c<n>``. If the headers differ between files,
    ``ValueError`` is raised.
    """
    records_df, headers_df = _read_records_and_headers(spark, path)
    min_header, max_header = headers_df.selectExpr(
        "min(struct(names, file_path))", "max(struct(names, file_path))"
    ).first()
    if min_header is None:
        raise ValueError("the files are empty")
    if min_header.names != max_header.names:
        raise ValueError(
            f"{max_header.file_path} does not have the header of {min_header.file_path}"
        )
    positioned_df = records_df.selectExpr(
        "struct(file_path, record_no) AS src_pos", "record"
    )
    return extract_cells(positioned_df, _resolve_column_names(min_header.names))


def read_by_name(
    spark: SparkSession, path: str | list[str], cells: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Read columns by name from files whose headers may differ. Return the records and one row per file with a header.

    Both DataFrames have ``file_path`` and ``lacking``, which lists the ``cells`` absent from the header. The
    records also have ``record_no`` and the requested columns, null where the value or column is missing.
    If a header has duplicate names, the first occurrence is used.
    """
    records_df, headers_df = _read_records_and_headers(spark, path)
    columns_expr = f"array({', '.join(map(literal, cells))})"
    indices_expr = f"transform({columns_expr}, cell -> int(array_position(names, cell)) - 1) AS places"
    files_df = headers_df.selectExpr(
        "file_path", f"array_except({columns_expr}, names) AS lacking", indices_expr
    )
    joined_df = salted_join(
        records_df,
        files_df,
        "file_path",
        spread_by="record_no",
        max_rows=records_df.count(),
    )
    parsed_df = extract_cells(
        joined_df, cells, [f"places[{index}]" for index in range(len(cells))]
    )
    return parsed_df.drop("places"), files_df.drop("places")


def extract_cells(
    df: DataFrame, cells: Sequence[str], indices: Sequence[str] | None = None
) -> DataFrame:
    """Replace ``record`` with the ``cells`` columns, parsed from the fields at ``indices`` or else the leading ones."""
    other_columns = [name for name in df.columns if name != "record"]
    # A single expression for all fields keeps the plan small, since Spark re-optimizes it after every stage.
    values_expr = (
        f"transform({parse_field_values('record')}, text -> {null_if_missing('text')})"
    )
    cell_exprs = (
        f"get(_values, {index}) AS {identifier(cell)}"
        for cell, index in zip(cells, indices or count())
    )
    return compute_once(df, "_values", values_expr).selectExpr(
        *other_columns, *cell_exprs
    )


def nullify_missing_values(df: DataFrame, cells: Sequence[str]) -> DataFrame:
    """Replace missing values with null in the ``cells`` columns."""
    other_columns = (name for name in df.columns if name not in cells)
    return df.selectExpr(
        *other_columns,
        *(f"{null_if_missing(cell)} AS {cell}" for cell in map(identifier, cells)),
    )


def parse_field_values(record: str) -> str:
    """Return a SQL expression that parses a record or header into an array of unquoted values."""
    return f"transform({split_fields(record)}, field -> {unquote_field('field')})"


def _read_records_and_headers(
    spark: SparkSession, path: str | list[str]
) -> tuple[DataFrame, DataFrame]:
    files = SplitFiles(read_lines(spark.read, path))
    records_df = files.records()
    first_and_unclosed_df = files.first_and_unclosed_records()
    names_expr = f"if(is_unclosed, NULL, {parse_field_values('record')}) AS names"
    headers_df = materialize(
        first_and_unclosed_df.selectExpr("file_path", "line_no", names_expr)
    )
    if (
        unclosed := headers_df.filter("names IS NULL")
        .orderBy("file_path", "line_no")
        .first()
    ):
        raise ValueError(
            f"unclosed quote in line {unclosed.line_no} of {unclosed.file_path}"
        )
    return (
        records_df.filter("record_no > 0").select("file_path", "record_no", "record"),
        headers_df,
    )


def _resolve_column_names(header: Sequence[str]) -> list[str]:
    """Deduplicate names case-insensitively, as Spark resolves them. Keep the lowercase name, or else the first."""
    index_by_name = {"": None, "src_pos": None}
    for index, name in sorted(
        enumerate(header), key=lambda column: column[1] != column[1].lower()
    ):
        index_by_name.setdefault(name.lower(), index)
    return [
        name if index_by_name[name.lower()] == index else f"_c{index}"
        for index, name in enumerate(header)
    ]
