"""Expressions for parsing the string cells of an export. They never raise on malformed input."""

from reelhouse.functions.sql import matches, is_in

# Strings that spreadsheets and DataFrame libraries use to represent missing values.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_MAX_MARKER_LENGTH = max(map(len, MISSING_MARKERS))
_DIGITS_PATTERN = r"^[0-9]++\z"
_NUMBER_PATTERN = (
    r"^ *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)


def is_missing(cell: str) -> str:
    """Check whether the cell is null, empty or a missing-value marker. The result is never null."""
    is_marker = f"octet_length({cell}) <= {_MAX_MARKER_LENGTH} AND {is_in(cell, MISSING_MARKERS)}"
    return f"({cell} IS NULL OR ({is_marker}))"


def null_if_missing(cell: str) -> str:
    """Replace missing values with null, leaving other values unchanged."""
    return f"if({is_missing(cell)}, NULL, {cell})"


def to_id(cell: str) -> str:
    """Parse a string of ASCII digits as a BIGINT, returning null for other input or on overflow."""
    return f"if({matches(cell, _DIGITS_PATTERN)}, try_cast({cell} AS BIGINT), NULL)"


def to_number(cell: str) -> str:
    """Parse decimal or scientific notation as a DOUBLE, returning null if invalid or non-finite."""
    # Modulo infinity preserves finite values and turns an overflow into NaN.
    finite_value = f"nanvl(CAST({cell} AS DOUBLE) % double('inf'), NULL)"
    return f"if({matches(cell, _NUMBER_PATTERN)}, {finite_value}, NULL)"


def to_count(cell: str) -> str:
    """Parse a number as an INT, truncating toward zero. Return null if invalid or out of range."""
    return f"try_cast({to_number(cell)} AS INT)"
