"""Download export files on the executors, producing one fetch log row per attempt."""

import sys
from collections.abc import Iterator
from contextlib import suppress
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TIMEOUT_SECONDS = 60


def download(files_df: DataFrame, max_connections: int = 8) -> DataFrame:
    """Fetch each distinct ``(file_name, url)`` once, returning rows in the ``source_fetches`` schema.

    Failures also produce a row, with the HTTP status or null if there was no response. The files
    are fetched every time the result is evaluated, so write it once and read it back.
    """
    requests_df = (
        files_df.select("file_name", "url").distinct().repartition(max_connections)
    )
    responses_df = requests_df.mapInArrow(
        _fetch_all, "file_name string, url string, http_status int, body string"
    )
    return responses_df.selectExpr(
        "xxhash64(file_name, url, current_timestamp()) AS fetch_id",
        "file_name",
        "current_timestamp() AS fetched_at",
        "http_status",
        "body",
    )


def decode_bodies(downloads: DataFrame) -> DataFrame:
    """Convert the binary ``body`` column to a string using ``decode``, and drop the ``charset`` column."""

    @F.arrow_udf("string")
    def decode_udf(bodies: pa.Array, charsets: pa.Array) -> pa.Array:
        return pa.array(
            map(decode, bodies.to_pylist(), charsets.to_pylist()), pa.string()
        )

    return downloads.withColumn("body", decode_udf("body", "charset")).drop("charset")


def decode(content: bytes | None, charset: str | None) -> str | None:
    """Decode a response body without raising on invalid bytes.

    Sequences that are invalid in the declared charset become U+FFFD. If the charset is missing or unusable,
    try strict UTF-8 and fall back to ISO-8859-1.
    """
    if content is None:
        return None
    with suppress(LookupError, ValueError):
        if charset:
            return content.decode(charset, "replace")
    with suppress(UnicodeDecodeError):
        return content.decode()
    return content.decode("iso-8859-1")


def _fetch_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Response bodies can be very large, so yield each one in its own batch.
        for row_index, url in enumerate(batch["url"].to_pylist()):
            status, body = _fetch(url)
            yield (
                batch.slice(row_index, 1)
                .append_column("http_status", pa.array([status], pa.int32()))
                .append_column("body", pa.array([body], pa.string()))
            )


def _fetch(url: str) -> tuple[int | None, str | None]:
    try:
        with urlopen(url, timeout=_TIMEOUT_SECONDS) as response:
            # Only HTTP has status codes; for other protocols, treat any response as a success.
            return response.status or 200, decode(
                response.read(), response.headers.get_content_charset()
            )
    except HTTPError as error:
        return error.code, error.reason
    except (OSError, HTTPException, ValueError) as error:
        return None, str(error)
