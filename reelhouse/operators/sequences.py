"""Window functions that scale to groups of any size, including the whole table.

A standard window sorts each group in a single task. This module range-partitions large groups
into slices of roughly equal size and evaluates the window per slice. A small table of per-slice
aggregates then carries counts, sums and lag/lead values across slice boundaries.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.sql import to_aliased_columns, struct_of
from reelhouse.operators.columns import compute_once
from reelhouse.operators.skew import (
    SAMPLES_PER_SLICE,
    fits_one_task,
    sample_for_slicing,
)
from reelhouse.storage import materialize

_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class SequenceFunction:
    """A window function decomposed into SQL templates so it can be evaluated across slices.

    ``local`` is evaluated over the ``{window}`` of a slice's rows, and ``summary`` aggregates them.
    ``carry`` is evaluated over the ``{window}`` of a group's slices and reads their ``{summary}``.
    ``result`` combines ``{local}`` with ``{carry}``, which is null if there is no carry-over.
    """

    value: str
    local: str
    summary: str
    carry: str
    result: str


def row_number() -> SequenceFunction:
    """Compute the 1-based row number within the group as a 64-bit integer."""
    return SequenceFunction(
        value="1",
        local="CAST(row_number() OVER ({window}) AS BIGINT)",
        summary="count({value})",
        carry=f"sum({{summary}}) OVER ({{window}} {_PRECEDING_FRAME})",
        result="{local} + coalesce({carry}, 0)",
    )


def running_sum(value: str) -> SequenceFunction:
    """Compute the cumulative sum through the current row. ``value`` must never be null."""
    return SequenceFunction(
        value,
        local=f"sum({{value}}) OVER ({{window}} {_CUMULATIVE_FRAME})",
        summary="sum({value})",
        carry=f"sum({{summary}}) OVER ({{window}} {_PRECEDING_FRAME})",
        result="{local} + coalesce({carry}, 0)",
    )


def running_min(value: str) -> SequenceFunction:
    """Compute the cumulative minimum of ``value`` through the current row."""
    return SequenceFunction(
        value,
        local=f"min({{value}}) OVER ({{window}} {_CUMULATIVE_FRAME})",
        summary="min({value})",
        carry=f"min({{summary}}) OVER ({{window}} {_PRECEDING_FRAME})",
        result="least({local}, {carry})",
    )


def group_sum(value: str) -> SequenceFunction:
    """Compute the sum of ``value`` over the whole group."""
    return SequenceFunction(
        value,
        local=f"sum({{value}}) OVER ({{window}} {_UNBOUNDED_FRAME})",
        summary="sum({value})",
        carry=f"sum({{summary}}) OVER ({{window}} {_UNBOUNDED_FRAME})",
        result="coalesce({carry}, {local})",
    )


def lag_value(value: str) -> SequenceFunction:
    """Get ``value`` from the previous row, or null for a group's first row."""
    return _build_offset_function(value, "lag", "max_by")


def lead_value(value: str) -> SequenceFunction:
    """Get ``value`` from the next row, or null for a group's last row."""
    return _build_offset_function(value, "lead", "min_by")


def first_in_group(value: str) -> SequenceFunction:
    """Get ``value`` from the group's first row."""
    return SequenceFunction(
        f"named_struct('value', {value})",
        local=f"nth_value({{value}}, 1) OVER ({{window}} {_CUMULATIVE_FRAME})",
        summary="min_by({value}, {position})",
        carry=f"first({{summary}}) OVER ({{window}} {_CUMULATIVE_FRAME})",
        result="coalesce({carry}, {local}).value",
    )


def with_window_columns(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    *,
    max_rows: int | None = None,
    **functions: SequenceFunction,
) -> DataFrame:
    """Add one column per window function, partitioned by ``group`` and ordered by ``order``.

    ``order`` lists ascending expressions that together must be unique within a group; negate a
    number to sort descending. An empty ``group`` means the whole table. Pass ``max_rows`` if an
    upper bound on the row count is cheap to obtain, so that small inputs can skip slicing.
    """
    if max_rows is not None and fits_one_task(rows.sparkSession, max_rows):
        return _apply_unsliced_window(rows, group, order, functions)

    rows = materialize(rows)
    n_rows = rows.count()
    if fits_one_task(rows.sparkSession, n_rows):
        return _apply_unsliced_window(rows, group, order, functions)
    return _apply_sliced_window(rows, n_rows, group, order, functions)


def collapse_consecutive_runs(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    state: str,
    *,
    max_rows: int | None = None,
    **functions: SequenceFunction,
) -> DataFrame:
    """Return the first row of each maximal run of consecutive rows with equal ``state`` (gaps and islands).

    Adds ``run_length``, plus ``before`` and ``after``: the ``order`` columns of the rows adjacent to
    the run, or null at group boundaries. Additional ``functions`` are evaluated over the collapsed runs.
    """
    sort_key = struct_of(order)
    numbered = with_window_columns(
        rows,
        group,
        order,
        max_rows=max_rows,
        _place=row_number(),
        _n_rows=group_sum("1"),
        _previous=lag_value(f"struct({sort_key} AS position, {state} AS state)"),
    )
    run_starts = numbered.filter(
        f"_previous IS NULL OR NOT _previous.state <=> {state}"
    ).selectExpr("* EXCEPT (_previous)", "_previous.position AS before")
    next_start = lead_value(f"struct({sort_key} AS position, _place AS place)")
    return with_window_columns(
        run_starts, group, order, max_rows=max_rows, _next=next_start, **functions
    ).selectExpr(
        "* EXCEPT (_place, _n_rows, _next)",
        "_next.position AS after",
        "coalesce(_next.place, _n_rows + 1) - _place AS run_length",
    )


class _SliceBoundaries:
    """Sampled range boundaries that split large groups into even slices. Small groups are not split."""

    def __init__(
        self, rows: DataFrame, n_rows: int, group: Sequence[str], order: Sequence[str]
    ):
        # Hash collisions are harmless: the colliding groups just share boundaries.
        group_hash = f"xxhash64({', '.join(group)})" if group else "0L"
        self._position = f"struct({group_hash} AS key, {_tuple_expr(order)} AS place)"
        sample = sample_for_slicing(rows, n_rows).selectExpr(
            f"sort_array(collect_list({self._position})) AS s"
        )
        is_boundary = f"i % {SAMPLES_PER_SLICE} = 0 AND p.key = get(s, i - {SAMPLES_PER_SLICE}).key"
        bounds = sample.selectExpr(f"filter(s, (p, i) -> {is_boundary}) AS cuts")

        # Embed the boundaries in the plan as a literal so they are identical across stages and retries.
        bounds_json, keys = bounds.select(
            F.to_json("cuts", _MICROSECOND_TIMESTAMP_OPTIONS), "cuts.key"
        ).first()
        self._cuts = F.from_json(
            F.lit(bounds_json),
            bounds.schema["cuts"].dataType,
            _MICROSECOND_TIMESTAMP_OPTIONS,
        )
        self.n_cuts = len(keys)
        self.in_large_group = (
            f"{group_hash} IN ({', '.join(f'{key}L' for key in sorted(set(keys)))})"
        )

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add ``_slice``, the number of boundaries at or before the row, by binary search; null for small groups."""
        search_df = rows.select(
            "*",
            self._cuts.alias("_cuts"),
            *to_aliased_columns(_position=self._position),
        )
        slice_index = f"if({self.in_large_group}, 0, NULL)"
        for bit in reversed(range(self.n_cuts.bit_length())):
            step = f"if(get(_cuts, {slice_index} + {2**bit - 1}) <= _position, {2**bit}, 0)"
            search_df = compute_once(
                search_df, f"_below{bit}", f"{slice_index} + {step}"
            )
            slice_index = f"_below{bit}"
        return search_df.selectExpr(*rows.columns, f"{slice_index} AS _slice")


def _build_offset_function(
    value: str, offset_function: str, agg_function: str
) -> SequenceFunction:
    # Wrap the value in a struct to distinguish a null value from a missing adjacent row.
    return SequenceFunction(
        f"named_struct('value', {value})",
        local=f"{offset_function}({{value}}) OVER ({{window}})",
        summary=f"{agg_function}({{value}}, {{position}})",
        carry=f"{offset_function}({{summary}}) OVER ({{window}})",
        result="coalesce({local}, {carry}).value",
    )


def _build_window_spec(group: Sequence[str], order: Sequence[str]) -> str:
    partition_clause = f"PARTITION BY {', '.join(group)} " if group else ""
    return f"{partition_clause}ORDER BY {', '.join(order)}"


def _apply_unsliced_window(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    functions: Mapping[str, SequenceFunction],
) -> DataFrame:
    window = _build_window_spec(group, order)
    result_exprs = {
        name: f.result.format(
            local=f.local.format(value=f.value, window=window), carry="NULL"
        )
        for name, f in functions.items()
    }
    return rows.select("*", *to_aliased_columns(**result_exprs))


def _apply_sliced_window(
    rows: DataFrame,
    n_rows: int,
    group: Sequence[str],
    order: Sequence[str],
    functions: Mapping[str, SequenceFunction],
) -> DataFrame:
    bounds = _SliceBoundaries(rows, n_rows, group, order)
    if not bounds.n_cuts:
        return _apply_unsliced_window(rows, group, order, functions)

    window = _build_window_spec([*group, "_slice"], order)
    local_exprs, result_exprs = {}, {}
    for name, function in functions.items():
        local_exprs[f"_local_{name}"] = function.local.format(
            value=function.value, window=window
        )
        result_exprs[name] = function.result.format(
            local=f"_local_{name}", carry=f"_carry_{name}"
        )
    windowed = bounds.assign(rows).select("*", *to_aliased_columns(**local_exprs))

    # Safe to broadcast: there is one row per slice of a large group, so at most two per boundary.
    carries = F.broadcast(
        _compute_slice_carries(
            bounds.assign(rows.filter(bounds.in_large_group)), group, order, functions
        )
    )
    join_condition = F.expr(
        " AND ".join(
            ["_slice = _of._slice", *(f"{name} <=> _of.{name}" for name in group)]
        )
    )
    return windowed.join(carries, join_condition, "left").select(
        *rows.columns, *to_aliased_columns(**result_exprs)
    )


def _compute_slice_carries(
    sliced: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    functions: Mapping[str, SequenceFunction],
) -> DataFrame:
    window = _build_window_spec(group, ["_slice"])
    sort_key = _tuple_expr(order)
    summary_exprs, carry_exprs = {}, {}
    for name, function in functions.items():
        summary_exprs[f"_summary_{name}"] = function.summary.format(
            value=function.value, position=sort_key
        )
        carry_exprs[f"_carry_{name}"] = function.carry.format(
            summary=f"_summary_{name}", window=window
        )
    slice_summaries = sliced.groupBy("_slice", *group).agg(
        *to_aliased_columns(**summary_exprs)
    )
    return slice_summaries.select(
        *to_aliased_columns(_of=struct_of(["_slice", *group]), **carry_exprs)
    )


def _tuple_expr(expressions: Sequence[str]) -> str:
    return struct_of(
        f"{expression} AS part{i}" for i, expression in enumerate(expressions)
    )
