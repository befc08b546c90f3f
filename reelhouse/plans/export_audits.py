"""Data profiling and quality audits of the raw export, before any records are filtered out."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from reelhouse.functions.cells import is_missing, to_count, to_id, to_number
from reelhouse.functions.dates import (
    day_first_date,
    has_date_shape,
    iso_date,
    month_first_date,
)
from reelhouse.functions.record_lists import EMPTY_LIST
from reelhouse.functions.sql import literal, to_aliased_columns, concat_matching_names
from reelhouse.layout import GENRES, MOVIES, RAW_COLUMNS
from reelhouse.operators.constraints import count_violations
from reelhouse.operators.nesting import explode_records, with_parsed_records
from reelhouse.sources.tables import read_repartitioned, read_table


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each movies and genres constraint if the export were loaded without cleaning."""
    raw = read_repartitioned(spark, data_dir, "movies_raw").selectExpr(
        "*", f"{to_id('id')} AS id_movies"
    )
    movies = raw.selectExpr(
        "id_movies", "title", "release_date", f"{to_number('vote_count')} AS vote_count"
    )
    genre_lists = raw.filter(
        f"NOT {is_missing('genres')} AND genres != '{EMPTY_LIST}'"
    ).select("id_movies", "genres")
    genres = explode_records(genre_lists, "genres", "id_genres", "name_genres")
    # Skip the profit length check: the profit string is derived during the load and is not in the export.
    movie_checks = {
        name: condition
        for name, condition in MOVIES.checks.items()
        if name != "profit_length"
    }
    return count_violations(movies, replace(MOVIES, checks=movie_checks)).union(
        count_violations(genres, GENRES)
    )


def cast_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the numeric columns of each record and list the columns that fail to parse."""
    converters = {
        "id": to_id,
        "revenue": to_number,
        "budget": to_number,
        "vote_average": to_number,
        "vote_count": to_count,
    }
    typed = read_table(spark, data_dir, "movies_raw").selectExpr(
        "*", *(f"{convert(col)} AS typed_{col}" for col, convert in converters.items())
    )
    failed_cols = concat_matching_names(
        {col: f"typed_{col} IS NULL AND NOT {is_missing(col)}" for col in converters}
    )
    typed_cols = (f"typed_{col} AS {col}" for col in converters)
    return typed.selectExpr(
        "src_pos", *typed_cols, f"{failed_cols} AS failed_columns"
    ).withColumnRenamed("id", "id_movies")


def parse_record_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ``genres`` into parallel arrays of ids and names; ``list_state`` gives the reason for empty arrays."""
    parsed = with_parsed_records(
        read_table(spark, data_dir, "movies_raw").select("src_pos", "genres"), "genres"
    )
    return parsed.selectExpr(
        "src_pos",
        f"""CASE WHEN {is_missing("genres")} THEN 'missing' WHEN records IS NULL THEN 'unreadable'
            WHEN size(records) = 0 THEN 'empty' ELSE 'ok' END AS list_state""",
        "coalesce(records.id, array()) AS id_genres",
        "coalesce(records.name, array()) AS name_genres",
    )


def explode_company_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each record into one row per production company; a record with none keeps one row with ``item_no`` 0."""
    raw = read_table(spark, data_dir, "movies_raw")
    company_lists = raw.selectExpr(
        "src_pos", f"{to_id('id')} AS id_movies", "production_companies"
    )
    companies = explode_records(
        company_lists, "production_companies", "id_company", "name_company"
    )
    return companies.selectExpr(
        "src_pos", "item_no", "id_movies", "id_company", "name_company"
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the export, counting missing, distinct, numeric and date-like values."""
    stack_args = ", ".join(f"{literal(col)}, {col}" for col in RAW_COLUMNS)
    raw = read_repartitioned(spark, data_dir, "movies_raw")
    unpivoted = raw.selectExpr(
        f"stack({len(RAW_COLUMNS)}, {stack_args}) AS (column_name, cell)"
    )
    # Evaluate each distinct value once. Zero-count rows keep every column in the profile if the export is empty.
    value_counts = unpivoted.groupBy("column_name", "cell").agg(
        *to_aliased_columns(n="count(*)")
    )
    zero_counts = spark.sql(
        f"SELECT explode(array({', '.join(map(literal, RAW_COLUMNS))})), string(NULL), 0L"
    )
    return (
        value_counts.union(zero_counts)
        .selectExpr("column_name", "n", f"if({is_missing('cell')}, NULL, cell) AS text")
        .groupBy("column_name")
        .agg(
            *to_aliased_columns(
                n_missing="sum(if(text IS NULL, n, 0))",
                n_present="sum(if(text IS NULL, 0, n))",
                n_distinct="count(text)",
                n_numbers=f"sum(if({to_number('text')} IS NULL, 0, n))",
                n_date_shapes=f"sum(if({has_date_shape('text')}, n, 0))",
                max_length="max(length(text))",
            )
        )
    )


def release_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each release date's format, its most likely parsed value, and whether it passes load validation."""
    parsed_dates = read_table(spark, data_dir, "movies_raw").selectExpr(
        "src_pos",
        "release_date",
        f"{day_first_date('release_date')} AS day_first",
        f"{month_first_date('release_date')} AS month_first",
        f"{iso_date('release_date')} AS iso",
    )
    return parsed_dates.selectExpr(
        "src_pos",
        f"""CASE WHEN {is_missing("release_date")} THEN 'missing'
            WHEN day_first != month_first THEN 'ambiguous'
            WHEN day_first IS NOT NULL THEN 'day_first'
            WHEN month_first IS NOT NULL THEN 'month_first'
            WHEN iso IS NOT NULL THEN 'iso'
            ELSE 'invalid' END AS date_kind""",
        "coalesce(day_first, month_first, iso) AS parsed_date",
        f"{has_date_shape('release_date')} IS TRUE AS passes_load",
    )
