"""Exact medians for groups of any size. Spark's built-in ``median`` buffers a whole group in one task."""

from pyspark.sql import DataFrame

from reelhouse.functions.sql import to_aliased_columns
from reelhouse.operators.sequences import group_sum, with_window_columns, running_sum


def compute_exact_medians(
    df: DataFrame, group_column: str, value_column: str, *, max_rows: int | None = None
) -> DataFrame:
    """Return the ``median`` of each group with a non-null value, averaging the middle two for an even count.

    ``max_rows`` is an upper bound on the row count, if one is cheaply available.
    """
    value_counts = (
        df.filter(f"{value_column} IS NOT NULL")
        .groupBy(group_column, value_column)
        .agg(*to_aliased_columns(n="count(*)"))
    )
    cumulative = with_window_columns(
        value_counts,
        [group_column],
        [value_column],
        max_rows=max_rows,
        up_to=running_sum("n"),
        total=group_sum("n"),
    )
    middle = cumulative.filter("2 * up_to >= total AND 2 * (up_to - n) <= total")
    return middle.groupBy(group_column).agg(
        *to_aliased_columns(median=f"min({value_column}) / 2 + max({value_column}) / 2")
    )
