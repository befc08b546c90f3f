"""Audits of the export source over time: schema drift, outages and changes between file versions."""

from pyspark.sql import DataFrame, SparkSession

from reelhouse.functions.sql import (
    to_aliased_columns,
    concat_matching_names,
    is_in,
    struct_of,
)
from reelhouse.layout import (
    DELIMITER,
    EXPORT_COLUMNS,
    LOADED_COLUMNS,
    MOVIE_SOURCE_COLUMNS,
)
from reelhouse.operators.ranking import keep_last
from reelhouse.operators.sequences import (
    lead_value,
    with_window_columns,
    first_in_group,
    lag_value,
    collapse_consecutive_runs,
)
from reelhouse.operators.skew import salted_join
from reelhouse.plans.identity import with_valid_id
from reelhouse.plans.landing import FETCH_ORDER, FETCH_SUCCEEDED
from reelhouse.sources.exports import (
    LARGE_FILE_BYTES,
    first_line,
    has_standard_header,
    split_exports,
    split_exports_by_size,
)
from reelhouse.sources.tables import read_table
from reelhouse.storage import materialize

_BODY_SIZE_EXPRS = (
    "octet_length(body) AS n_bytes",
    r"n_bytes - octet_length(replace(body, '\n')) AS n_lines",
)


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the header of each successful download with the expected header."""
    downloads = read_table(spark, data_dir, "source_fetches").filter(FETCH_SUCCEEDED)
    headers = downloads.selectExpr(
        "fetch_id",
        "file_name",
        f"split({first_line('body')}, '{DELIMITER}') AS names",
        f"{has_standard_header('body')} AS is_standard",
    )
    missing_expr = concat_matching_names(
        {column: f"NOT array_contains(names, '{column}')" for column in LOADED_COLUMNS}
    )
    return headers.selectExpr(
        "fetch_id",
        "file_name",
        "size(names) AS n_fields",
        f"size(filter(names, name -> NOT {is_in('name', ['', *EXPORT_COLUMNS])})) AS n_unknown",
        f"{missing_expr} AS lacking",
        "is_standard",
    )


def fetch_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive failed downloads per file, during which the landed copy is stale or missing."""
    fetches = read_table(spark, data_dir, "source_fetches")
    attempts = fetches.selectExpr(
        "file_name", *FETCH_ORDER, f"{FETCH_SUCCEEDED} AS succeeded"
    )
    runs = collapse_consecutive_runs(
        attempts, ["file_name"], FETCH_ORDER, "succeeded", max_rows=fetches.count()
    )
    return runs.filter("NOT succeeded").selectExpr(
        "fetch_id AS first_fetch_id",
        "file_name",
        "fetched_at AS started_at",
        "run_length AS n_failures",
        "before.fetched_at AS last_good_at",
        "after.fetched_at AS recovered_at",
    )


def export_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the movies added, removed, changed and unchanged between consecutive readable downloads of each file."""
    fetches = read_table(spark, data_dir, "source_fetches")
    readable_fetches = fetches.filter(
        f"{FETCH_SUCCEEDED} AND {has_standard_header('body')}"
    )
    versions = materialize(
        with_window_columns(
            readable_fetches.selectExpr("file_name", *FETCH_ORDER, *_BODY_SIZE_EXPRS),
            ["file_name"],
            FETCH_ORDER,
            max_rows=fetches.count(),
            previous_fetch_id=lag_value("fetch_id"),
            next_fetch_id=lead_value("fetch_id"),
        )
    )

    # Emit each record twice: as the new value in its own version's diff and the old value in the next version's.
    stacked_records = _parse_version_records(versions, fetches).selectExpr(
        "id_movies",
        f"struct(record_no, {struct_of(MOVIE_SOURCE_COLUMNS)} AS cells) AS record",
        "stack(2, fetch_id, true, next_fetch_id, false) AS (fetch_id, is_new)",
    )
    record_pairs = (
        stacked_records.filter("fetch_id IS NOT NULL")
        .groupBy("id_movies", "fetch_id")
        .agg(
            *to_aliased_columns(
                new="min(if(is_new, record, NULL)).cells",
                old="min(if(is_new, NULL, record)).cells",
            )
        )
    )
    count_exprs = {
        "n_added": "count_if(old IS NULL)",
        "n_removed": "count_if(new IS NULL)",
        "n_changed": "count_if(old != new)",
        "n_same": "count_if(old = new)",
    }
    counts = record_pairs.groupBy("fetch_id").agg(*to_aliased_columns(**count_exprs))
    version_diffs = versions.select("fetch_id", "file_name", "previous_fetch_id").join(
        counts, "fetch_id", "left"
    )
    return version_diffs.fillna(0, list(count_exprs))


def vanished_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find previously downloaded movies that are missing from all landed files, which a full refresh would delete.

    Each row identifies the last download containing the movie. ``cause`` is "refused_file" if the loads
    reject the header of that file's landed copy, and "removed" if the source dropped the movie.
    """
    fetches = read_table(spark, data_dir, "source_fetches")
    downloads = fetches.filter(FETCH_SUCCEEDED).selectExpr(
        "file_name",
        *FETCH_ORDER,
        *_BODY_SIZE_EXPRS,
        f"{has_standard_header('body')} AS is_readable",
    )
    newest_first = ["-unix_micros(fetched_at)", "~fetch_id"]
    landed_expr = first_in_group("struct(fetch_id, is_readable)")
    versions = with_window_columns(
        downloads,
        ["file_name"],
        newest_first,
        max_rows=fetches.count(),
        landed=landed_expr,
    )
    version_records = _parse_version_records(
        materialize(versions.filter("is_readable")), fetches
    )
    last_seen = keep_last(
        version_records.select("id_movies", "file_name", *FETCH_ORDER, "landed"),
        ["id_movies"],
        FETCH_ORDER,
        is_landed="bool_or(fetch_id = landed.fetch_id)",
    )
    return last_seen.filter("NOT is_landed").selectExpr(
        "id_movies",
        "file_name",
        "fetch_id AS last_fetch_id",
        "fetched_at AS last_seen_at",
        "if(landed.is_readable, 'removed', 'refused_file') AS cause",
    )


def _parse_version_records(versions: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return the records with a valid id from the downloads in ``versions``, joined to their version metadata.

    Bodies are parsed before the join, so it only carries the columns that the caller uses.
    """
    max_bytes, n_lines = versions.selectExpr(
        "coalesce(max(n_bytes), 0)", "coalesce(sum(n_lines), 0)"
    ).first()
    is_large_expr = f"octet_length(body) > {LARGE_FILE_BYTES} AS is_large"
    split_fn = split_exports_by_size if max_bytes > LARGE_FILE_BYTES else split_exports
    records = with_valid_id(
        split_fn(
            fetches.filter(FETCH_SUCCEEDED).selectExpr(
                "fetch_id", "body", is_large_expr
            )
        )
    )
    return salted_join(
        records, versions, "fetch_id", spread_by="record_no", max_rows=n_lines
    )
