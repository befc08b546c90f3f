"""Tests for writes under task retries. Every task fails once after emitting its rows, simulating executor loss."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from reelhouse.sinks.files import write_files
from reelhouse.sinks.published import publish_table
from reelhouse.sinks.single_file import write_single_file
from tests.helpers import collect_sorted_rows


@pytest.fixture
def failing_once(spark, configure) -> DataFrame:
    """Return ids 0-199, each with the ``attempt`` number of the task that produced it."""
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "10")

    def fail_first_attempt(batches):
        attempt = TaskContext.get().attemptNumber()
        yield from (batch.assign(attempt=attempt) for batch in batches)
        if attempt == 0:
            raise OSError("made-up loss of a task")

    return spark.range(200, numPartitions=2).mapInPandas(
        fail_first_attempt, "id bigint, attempt bigint"
    )


def test_published_table_contains_only_rows_from_successful_attempts(
    failing_once, tmp_path
):
    assert collect_sorted_rows(publish_table(failing_once, str(tmp_path))) == [
        (row_id, 1) for row_id in range(200)
    ]


def test_retries_leave_no_duplicate_or_partial_landed_files(failing_once, tmp_path):
    files_df = failing_once.selectExpr(
        "id", "concat(id, '.csv') AS path", "concat(id, ' by ', attempt) AS body"
    )
    assert collect_sorted_rows(write_files(files_df, str(tmp_path)), "id") == [
        (row_id,) for row_id in range(200)
    ]
    landed_files = {path.name: path.read_text() for path in tmp_path.glob("[!.]*")}
    assert landed_files == {f"{row_id}.csv": f"{row_id} by 1" for row_id in range(200)}


def test_single_file_contains_each_line_exactly_once(failing_once, tmp_path):
    write_single_file(
        failing_once,
        str(tmp_path),
        "all.txt",
        line="concat(id, ' by ', attempt)",
        order="id",
    )
    assert (tmp_path / "all.txt").read_text().splitlines() == [
        f"{row_id} by 1" for row_id in range(200)
    ]
