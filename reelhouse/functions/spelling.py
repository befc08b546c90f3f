"""Normalization of unambiguous values whose formatting the loads would otherwise reject.

Each function converts matching cells to the accepted format and leaves other cells unchanged.
"""

from reelhouse.functions.dates import day_first_date, iso_date
from reelhouse.functions.money import strip_currency_formatting
from reelhouse.functions.sql import literal, matches

_PADDED_ID_PATTERN = r"^ *+([0-9]++)(?:\.0++)?+ *+\z"
_FORMATTED_AMOUNT_PATTERN = r"^\$?(?:[0-9]{1,3}(?:,[0-9]{3})++|[0-9]++)(?:\.[0-9]++)?\z"
_DECIMAL_COMMA_PATTERN = r"^([0-9]{1,2}),([0-9]{1,2})\z"
_VOTES_WITH_UNIT_PATTERN = r"^([0-9]++) votes?\z"
_DATETIME_PATTERN = r"^.{10} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def respell_id(cell: str) -> str:
    """Strip the surrounding spaces and trailing ``.0`` that spreadsheets add to an id."""
    return _regexp_replace(cell, _PADDED_ID_PATTERN, "$1")


def respell_amount(cell: str) -> str:
    """Normalize an amount such as ``$1,250,000`` to a plain number."""
    return f"if({matches(cell, _FORMATTED_AMOUNT_PATTERN)}, {strip_currency_formatting(cell)}, {cell})"


def respell_rating(cell: str) -> str:
    """Replace the decimal comma in a rating such as ``7,5`` with a decimal point."""
    return _regexp_replace(cell, _DECIMAL_COMMA_PATTERN, "$1.$2")


def respell_votes(cell: str) -> str:
    """Strip the unit from a count such as ``12 votes``."""
    return _regexp_replace(cell, _VOTES_WITH_UNIT_PATTERN, "$1")


def respell_date(cell: str) -> str:
    """Normalize a valid ``yyyy-mm-dd`` date or day-first timestamp to ``dd/mm/yyyy``."""
    date_part = f"left({cell}, 10)"
    return f"""CASE WHEN {iso_date(cell)} IS NOT NULL THEN array_join(reverse(split({cell}, '-')), '/')
        WHEN {matches(cell, _DATETIME_PATTERN)} AND {day_first_date(date_part)} IS NOT NULL THEN {date_part}
        ELSE {cell} END"""


def _regexp_replace(cell: str, pattern: str, replacement: str) -> str:
    return f"regexp_replace({cell}, {literal(pattern)}, {literal(replacement)})"
