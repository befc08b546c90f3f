"""Exact prefix sums over a globally ordered DataFrame."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.sql import to_aliased_columns, struct_of
from reelhouse.operators.skew import get_shuffle_partitions

_SAMPLES_PER_RANGE = 64
_MAX_SAMPLES = 2**20


def with_prefix_sum(
    df: DataFrame, sort_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Range-partition and sort by ``sort_cols``, adding the exclusive prefix sum of ``value_col`` as ``output_col``.

    Initial passes read only those columns to compute one range per shuffle partition and each range's
    total. The boundaries and totals are embedded in the plan as literals, so full rows are shuffled once
    and a retried task sees the same range. Boundaries follow the data distribution, so the leading sort
    column may be arbitrarily skewed. ``df`` is scanned several times and should be materialized. The
    result does not depend on the boundaries chosen.
    """
    n_ranges = get_shuffle_partitions(df.sparkSession)
    boundaries = _cuts(df, sort_cols, value_col, n_ranges)
    sort_key = F.expr(struct_of(sort_cols))

    def binary_search_step(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundaries, index + step - 1) <= sort_key, index + step
        ).otherwise(index)

    steps = F.lit([2**bit for bit in reversed(range(n_ranges.bit_length()))])
    bucketed_df = df.withColumn(
        "_range", F.aggregate(steps, F.lit(0), binary_search_step)
    )
    totals = dict(
        bucketed_df.groupBy("_range")
        .agg(*to_aliased_columns(total=f"sum({value_col})"))
        .collect()
    )
    range_offsets = list(
        accumulate((totals.get(range_id, 0) for range_id in range(n_ranges)), initial=0)
    )

    range_offset = F.get(
        F.from_json(F.lit(json.dumps(range_offsets)), "array<bigint>"), "_range"
    )
    window = (
        f"PARTITION BY _range ORDER BY {', '.join(sort_cols)} ROWS UNBOUNDED PRECEDING"
    )
    prefix_sum = range_offset + F.expr(
        f"sum({value_col}) OVER ({window}) - {value_col}"
    )
    return (
        bucketed_df.repartitionById(max(totals, default=0) + 1, "_range")
        .withColumn(output_col, prefix_sum)
        .drop("_range")
    )


def _cuts(
    df: DataFrame, sort_cols: Sequence[str], value_col: str, n_ranges: int
) -> Column:
    """Return range boundaries that evenly split a bounded sample, half uniform and half weighted by ``value_col``."""
    n_rows, total = df.selectExpr(
        "greatest(count(*), 1)", f"greatest(sum({value_col}), 1)"
    ).first()
    probability = f"(0.5D / {n_rows} + 0.5D * {value_col} / {total}) * {min(_SAMPLES_PER_RANGE * n_ranges, _MAX_SAMPLES)}"
    sample_df = df.filter(f"rand(0) < {probability}").selectExpr(
        f"sort_array(collect_list({struct_of(sort_cols)})) AS s"
    )
    is_boundary = f"i > 0 AND bigint(i) * {n_ranges} % size(s) < {n_ranges}"
    boundaries = sample_df.selectExpr(
        f"filter(s, (position, i) -> {is_boundary}) AS cuts"
    )
    return F.from_json(
        F.lit(boundaries.select(F.to_json("cuts")).first()[0]),
        boundaries.schema["cuts"].dataType,
    )
