"""Date parsing, and UTC date truncation that is independent of the session time zone."""

from reelhouse.functions.sql import matches

# Matches nn/nn/nnnn, where n is any Unicode decimal digit.
_DATE_PATTERN = r"\p{Nd}{2}/\p{Nd}{2}/\p{Nd}{4}"

_DAY_PATTERN = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH_PATTERN = "(?:0[1-9]|1[0-2])"
_YEAR_FROM_1600_PATTERN = "(?:1[6-9]|[2-9][0-9])[0-9]{2}"


def has_date_shape(cell: str) -> str:
    """Check whether the cell contains ``nn/nn/nnnn``, without validating it as a calendar date."""
    return f"(contains({cell}, '/') AND {matches(cell, _DATE_PATTERN)})"


def day_first_date(cell: str) -> str:
    """Parse the entire cell as ``dd/mm/yyyy``, returning null if the date is invalid or before 1600."""
    return _parse_date(
        cell,
        f"{_DAY_PATTERN}/{_MONTH_PATTERN}/{_YEAR_FROM_1600_PATTERN}",
        year_at=7,
        month_at=4,
        day_at=1,
    )


def month_first_date(cell: str) -> str:
    """Parse the entire cell as ``mm/dd/yyyy``, returning null if the date is invalid or before 1600."""
    return _parse_date(
        cell,
        f"{_MONTH_PATTERN}/{_DAY_PATTERN}/{_YEAR_FROM_1600_PATTERN}",
        year_at=7,
        month_at=1,
        day_at=4,
    )


def iso_date(cell: str) -> str:
    """Parse the entire cell as ``yyyy-mm-dd``, returning null if the date is invalid or before 1600."""
    return _parse_date(
        cell,
        f"{_YEAR_FROM_1600_PATTERN}-{_MONTH_PATTERN}-{_DAY_PATTERN}",
        year_at=1,
        month_at=6,
        day_at=9,
    )


def release_year(cell: str) -> str:
    """Return the year of a ``dd/mm/yyyy`` date, or null if the date is invalid."""
    return f"year({day_first_date(cell)})"


def release_decade(cell: str) -> str:
    """Return the year of a ``dd/mm/yyyy`` date rounded down to its decade, or null if the date is invalid."""
    return f"CAST({release_year(cell)} DIV 10 * 10 AS INT)"


def to_utc_date(timestamp: str) -> str:
    """Convert a timestamp to its UTC date."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / 86400) AS INT))"


def truncate_to_utc_day(timestamp: str) -> str:
    """Truncate a timestamp to the start of its UTC day."""
    return f"timestamp_seconds(floor(unix_seconds({timestamp}) / 86400) * 86400)"


def truncate_to_utc_hour(timestamp: str) -> str:
    """Truncate a timestamp to the start of its UTC hour."""
    return f"timestamp_seconds(floor(unix_seconds({timestamp}) / 3600) * 3600)"


def truncate_to_week(date: str) -> str:
    """Truncate a date to the start of its week (Monday)."""
    return f"trunc({date}, 'week')"


def _parse_date(
    cell: str, pattern: str, year_at: int, month_at: int, day_at: int
) -> str:
    matches_pattern = matches(cell, rf"^{pattern}\z")
    date_parts = f"substr({cell}, {year_at}, 4), substr({cell}, {month_at}, 2), substr({cell}, {day_at}, 2)"
    return (
        f"if({matches_pattern}, try_cast(concat_ws('-', {date_parts}) AS DATE), NULL)"
    )
