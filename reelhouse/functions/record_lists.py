"""Parsing and serialization of record lists: Python literals such as ``[{'id': 3, 'name': 'Drama'}]``.

Nearly all cells use exactly this format and are parsed on a fast path in the JVM. The rest (escapes,
``None``, tuples, extra keys, malformed input) fall back to ``ast.literal_eval`` in a UDF.
"""

import ast
import sys
import warnings

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelhouse.functions.sql import literal, matches

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EMPTY_LIST = "[]"
RECORDS_TYPE = "array<struct<id: bigint, name: string>>"

_SPECIAL_CHARS = r"{}\\\r\n\x00"
_PLAIN_NAME_PATTERN = f"""(?:'[^'{_SPECIAL_CHARS}]*+'|"[^"{_SPECIAL_CHARS}]*+")"""
_PLAIN_RECORD_PATTERN = (
    r"\{'id': (?:[1-9][0-9]{0,17}+|0), 'name': " + _PLAIN_NAME_PATTERN + r"\}"
)
_PLAIN_LIST_PATTERN = (
    rf"^\[(?:{_PLAIN_RECORD_PATTERN}(?:, {_PLAIN_RECORD_PATTERN})*+)?+\]\z"
)
_ID_CAPTURE_PATTERN = r"\{'id': ([0-9]++)"
_NAME_CAPTURE_PATTERN = r"'name': .([^}]*).\}"


def has_plain_layout(cell: str) -> str:
    """Check whether the cell is a record list that can be parsed without the Python UDF."""
    return matches(cell, _PLAIN_LIST_PATTERN)


def parse_records(cell: str, is_plain: str) -> Column:
    """Parse the cell into ``(id, name)`` structs in list order, returning null if it is not a valid record list.

    ``is_plain`` is the result of ``has_plain_layout`` for the cell.
    """
    ids = f"regexp_extract_all({cell}, {literal(_ID_CAPTURE_PATTERN)})"
    names = f"regexp_extract_all({cell}, {literal(_NAME_CAPTURE_PATTERN)})"
    fast_path_col = F.expr(
        f"if({is_plain}, CAST(arrays_zip({ids}, {names}) AS {RECORDS_TYPE}), NULL)"
    )
    fallback_col = F.arrow_udf(_parse_literals, RECORDS_TYPE)(
        F.expr(f"if({is_plain}, NULL, {cell})")
    )
    return F.coalesce(fast_path_col, fallback_col)


def format_records(records: str) -> str:
    """Serialize an array of ``(id, name)`` structs to a string that round-trips through ``parse_records``."""
    escaped = "record.name"
    for character, escape in (
        ("\\", "\\\\"),
        ("'", "\\'"),
        ("\n", "\\n"),
        ("\r", "\\r"),
    ):
        escaped = f"replace({escaped}, {literal(character)}, {literal(escape)})"
    quote = literal("'")
    id_prefix = literal("{'id': ")
    name_prefix = literal(", 'name': ")
    name = f"coalesce(concat({quote}, {escaped}, {quote}), 'None')"
    record_text = f"concat({id_prefix}, record.id, {name_prefix}, {name}, '}}')"
    return f"concat('[', array_join(transform({records}, record -> {record_text}), ', '), ']')"


def _parse_literals(cells: pa.Array) -> pa.Array:
    encoded_cells = cells.dictionary_encode()
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        parsed_lists = [
            _parse_literal(text.strip())
            for text in encoded_cells.dictionary.to_pylist()
        ]
    record_type = pa.struct([("id", pa.int64()), ("name", pa.string())])
    return pa.array(parsed_lists, pa.list_(record_type)).take(encoded_cells.indices)


def _parse_literal(text: str) -> list[tuple[int, str | None]] | None:
    if text[:1] + text[-1:] not in ("[]", "()"):
        return None
    try:
        entries = ast.literal_eval(text)
        return (
            [_parse_record(entry) for entry in entries]
            if isinstance(entries, list | tuple)
            else None
        )
    except (
        SyntaxError,
        ValueError,
        TypeError,
        KeyError,
        OverflowError,
        MemoryError,
        RecursionError,
    ):
        return None


def _parse_record(entry: dict) -> tuple[int, str | None]:
    record_id, name = entry["id"], entry["name"]
    if isinstance(record_id, str) and record_id.isascii() and record_id.isdigit():
        record_id = int(record_id)
    if (
        type(record_id) is not int
        or not -(2**63) <= record_id < 2**63
        or not isinstance(name, str | None)
    ):
        raise ValueError("not a record")
    # Escapes can produce surrogates, which UTF-8 cannot encode. Combine pairs and replace lone surrogates.
    return record_id, name and name.encode("utf-16", "surrogatepass").decode(
        "utf-16", "replace"
    )
