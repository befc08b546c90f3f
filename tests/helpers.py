"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from reelhouse.operators.skew import TASK_ROWS_SETTING
from reelhouse.sources.tables import SCHEMAS

LARGE_INPUT_CONF = {
    TASK_ROWS_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = (df.selectExpr(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def evaluate(spark, column_func, values: list, data_type: str = "string") -> list:
    """Apply a column function to the values and return the results in input order."""
    df = spark.createDataFrame(list(enumerate(values)), f"place int, cell {data_type}")
    return [
        result for _, result in collect_sorted_rows(df, "place", column_func("cell"))
    ]


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the input tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query, ignoring row order.

    Doubles are compared with a tolerance because summation order may differ.
    """
    columns, expected = run_sql(data_dir, sql)
    actual = df.collect()
    assert df.columns == columns
    assert len(actual) == len(expected)
    for got, wanted in zip(_sort_rows(actual), _sort_rows(expected)):
        assert all(map(_values_match, got, wanted)), f"{got} != {wanted}"


def _sort_rows(rows: list[tuple]) -> list[list]:
    normalized = [
        [
            _to_epoch_micros(value) if isinstance(value, datetime) else value
            for value in row
        ]
        for row in rows
    ]
    return sorted(
        normalized,
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def _to_epoch_micros(dt: datetime) -> int:
    return int(dt.replace(microsecond=0).timestamp()) * 1_000_000 + dt.microsecond


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12)
    return got == wanted
