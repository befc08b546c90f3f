"""Reversible encoding of arbitrary file names as safe relative paths.

Ordinary names such as ``movies-001.csv`` are unchanged. Characters that could allow path traversal,
hide the file from Spark, or be interpreted as a glob or compression suffix are percent-encoded.
Names too long for the file system are split across subdirectories.
"""

from reelhouse.functions.sql import literal

_SEGMENT_LENGTH = 200
_SEGMENT_SEPARATOR = "~/~"
_EMPTY_NAME = "~"


def to_stored_path(file_name: str) -> str:
    """Encode a file name as its relative storage path."""
    path = f"url_encode({file_name})"
    for pattern, replacement in (
        (r"\+", "%20"),
        (r"\*", "%2A"),
        (r"^\.|\.(?!csv$)", "%2E"),
        (r"^_", "%5F"),
        (r"^$", _EMPTY_NAME),
        (f"(.{{{_SEGMENT_LENGTH}}})(?=.)", f"$1{_SEGMENT_SEPARATOR}"),
    ):
        path = f"regexp_replace({path}, {literal(pattern)}, {literal(replacement)})"
    return path


def from_stored_uri(uri: str) -> str:
    """Decode the original file name from Spark's ``_metadata.file_path`` URI."""
    basename = f"substring_index(replace({uri}, '{_SEGMENT_SEPARATOR}', ''), '/', -1)"
    stored_name = f"url_decode(replace({basename}, '+', '%2B'))"
    decoded_name = (
        f"coalesce(try_url_decode(replace({stored_name}, '+', '%2B')), {stored_name})"
    )
    return f"if({stored_name} = '{_EMPTY_NAME}', '', {decoded_name})"
