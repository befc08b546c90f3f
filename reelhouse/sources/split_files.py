"""Read delimited files of any size in parallel, even when quoted fields contain line breaks.

Spark's multi-line reader uses one task per file, because a task that starts mid-file cannot tell
whether it is inside quotes. This module reads files as plain lines, which Spark can split
into blocks. Each task numbers its block's records twice: once assuming the block starts outside quotes,
and once inside. One summary row per block then determines the actual quote state and record offset, so
only the lines of multi-line records are shuffled.

Boundary lines (those at the edges of a block or possibly inside quotes) are stored as a side output.
Block summaries, headers and multi-line records need only these, so all other lines are read back just once.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from reelhouse.functions.sql import literal, matches, to_aliased_columns
from reelhouse.layout import DELIMITER
from reelhouse.storage import SIDE_OUTPUT_COLUMN, materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Quoting escapes delimiters and line breaks only if the quote starts the field. Embedded quotes are doubled.
_QUOTED_TEXT_PATTERN = '[^"]*+(?:""[^"]*+)*+'
_CLOSED_FIELD_PATTERN = f'(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^{DELIMITER}]*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'^(?:{_CLOSED_FIELD_PATTERN}{DELIMITER})*+"{_QUOTED_TEXT_PATTERN}\z'
)
_FIELD_PATTERN = f'((?:"{_QUOTED_TEXT_PATTERN}")?+[^{DELIMITER}]*+){DELIMITER}'
# Detects an unclosed quote that is terminated by the opening quote of a later field.
_MID_FIELD_QUOTE_PATTERN = rf'^{_QUOTED_TEXT_PATTERN}"(?!{DELIMITER}|\r?\z)'

# Per line, for each assumed block start state: the running record count and the quote state at line start and end.
_LINE_STATE_SCHEMA = (
    "struct<n_records: bigint, starts_open: boolean, ends_open: boolean>"
)


def read_lines(
    reader: DataFrameReader | DataStreamReader, path: str | list[str]
) -> DataFrame:
    """Read files under ``path`` recursively as ``file_path``, ``file_block_start`` and ``line``, without the BOM."""
    lines_df = reader.text(path, lineSep="\n", recursiveFileLookup=True)
    return lines_df.selectExpr(
        "_metadata.file_path", "_metadata.file_block_start", "value AS line"
    )


class SplitFiles:
    """Assembles records from ``read_lines`` output, scanning the source files once. Empty files are ignored."""

    def __init__(self, lines_df: DataFrame):
        has_quote = """contains(line, '"')"""
        continuation_line = """concat('"', line)"""
        classified_df = lines_df.selectExpr(
            "*",
            "monotonically_increasing_id() AS row",
            r"line IN ('', '\r') AS is_empty",
            f"{has_quote} AND {matches('line', _UNCLOSED_QUOTE_PATTERN)} AS opens",
            f"NOT {has_quote} OR {matches(continuation_line, _UNCLOSED_QUOTE_PATTERN)} AS stays_open",
        )
        schema = f"{lines_df.schema.toDDL()}, block bigint, line_no bigint, outside {_LINE_STATE_SCHEMA}, inside {_LINE_STATE_SCHEMA}"
        numbered_df = classified_df.mapInArrow(
            _number_lines, f"{schema}, ends_batch boolean"
        )
        # A block's last line always ends a batch, and a file's first block never starts inside quotes.
        is_boundary = (
            "outside.n_records <= 1 OR ends_batch OR outside.starts_open OR outside.ends_open "
            "OR (file_block_start > 0 AND (inside.starts_open OR inside.ends_open))"
        )
        self._lines = materialize(
            numbered_df.selectExpr(
                "* EXCEPT (ends_batch)", f"{is_boundary} AS {SIDE_OUTPUT_COLUMN}"
            )
        )
        self._landmarks = self._lines.filter(SIDE_OUTPUT_COLUMN)

    def first_lines(self) -> DataFrame:
        """Return the ``file_path`` and ``first_line`` of each file, without the line ending."""
        first_lines_df = self._landmarks.filter("file_block_start = 0 AND line_no = 1")
        return first_lines_df.selectExpr(
            "file_path", f"{_strip_trailing_cr('line')} AS first_line"
        )

    def records(self, expected_header: str | None = None) -> DataFrame:
        """Return each raw ``record`` with ``file_path``, 0-based ``record_no`` and ``line_no``, skipping empty lines.

        If ``expected_header`` is given, only files that start with that line are included. ``is_unclosed`` flags
        an unclosed quote. If it is still open at end of file, each line from there on is a separate record.
        """
        return self._records_in(self._lines, expected_header)

    def first_and_unclosed_records(self) -> DataFrame:
        """Return each file's first record and any records with an unclosed quote, reading only the boundary lines."""
        return self._records_in(self._landmarks, None).filter(
            "record_no = 0 OR is_unclosed"
        )

    def _records_in(
        self, stored_lines_df: DataFrame, expected_header: str | None
    ) -> DataFrame:
        # Safe to broadcast: the planner already lists every block, so one small row per block also fits in memory.
        lines_df = stored_lines_df.join(
            F.broadcast(self._blocks(expected_header)), "block"
        ).selectExpr(
            SIDE_OUTPUT_COLUMN,
            "file_path",
            "line",
            "lines_before + line_no AS line_no",
            "if(starts_open, inside, outside) AS place",
            "records_before + place.n_records - 1 AS record_no",
            "lines_before + line_no - unclosed_line AS since_unclosed",
        )
        is_multiline = "((place.starts_open OR place.ends_open) AND (since_unclosed >= 0) IS NOT TRUE)"
        single_line_df = lines_df.filter(
            rf"NOT {is_multiline} AND line NOT IN ('', '\r')"
        ).selectExpr(
            "file_path",
            "record_no + greatest(since_unclosed, 0) AS record_no",
            "line_no",
            "since_unclosed <=> 0 AS is_unclosed",
            "line AS record",
        )
        agg_exprs = {
            "line_no": "min(line_no)",
            "is_unclosed": f"bool_or(place.starts_open AND {matches('line', _MID_FIELD_QUOTE_PATTERN)})",
            "record": r"array_join(sort_array(collect_list(struct(line_no, line))).line, '\n')",
        }
        multiline_df = (
            lines_df.filter(f"{SIDE_OUTPUT_COLUMN} AND {is_multiline}")
            .groupBy("file_path", "record_no")
            .agg(*to_aliased_columns(**agg_exprs))
        )
        return single_line_df.union(multiline_df).withColumn(
            "record", F.expr(_strip_trailing_cr("record"))
        )

    def _blocks(self, expected_header: str | None) -> DataFrame:
        """Compute each block's initial quote state, line and record offsets, and the line of any quote open at EOF."""
        summary_exprs = {
            state: f"struct(max({state}.n_records) AS n_records, max_by({state}.ends_open, line_no) AS ends_open, "
            f"max(if({state}.starts_open, NULL, line_no)) AS last_start)"
            for state in ("outside", "inside")
        }
        header_matches = (
            "true"
            if expected_header is None
            else f"({_strip_trailing_cr('line')} = {literal(expected_header)})"
        )
        is_rejected = (
            f"bool_or(file_block_start = 0 AND line_no = 1 AND NOT {header_matches})"
        )
        blocks_df = self._landmarks.groupBy(
            "file_path", "file_block_start", "block"
        ).agg(
            *to_aliased_columns(
                n_lines="max(line_no)", is_refused=is_rejected, **summary_exprs
            )
        )

        # A block either ends in a fixed quote state regardless of its initial state, or preserves or toggles it.
        window_prefix = "PARTITION BY file_path ORDER BY file_block_start ROWS BETWEEN UNBOUNDED PRECEDING AND"
        over_preceding = f"OVER ({window_prefix} 1 PRECEDING)"
        over_file = f"OVER ({window_prefix} UNBOUNDED FOLLOWING)"
        reset_state = "if(outside.ends_open = inside.ends_open, outside.ends_open != is_flipped, NULL)"
        last_record_start = f"max(lines_before + actual.last_start) {over_file}"
        return (
            blocks_df.selectExpr(
                "*",
                f"count_if(outside.ends_open > inside.ends_open) {over_preceding} % 2 = 1 AS is_flipped",
            )
            .selectExpr(
                "*",
                f"coalesce(last({reset_state}, true) {over_preceding}, false) != is_flipped AS starts_open",
                f"coalesce(sum(n_lines) {over_preceding}, 0) AS lines_before",
            )
            .selectExpr("*", "if(starts_open, inside, outside) AS actual")
            .selectExpr(
                "block",
                "starts_open",
                "lines_before",
                f"coalesce(sum(actual.n_records) {over_preceding}, 0) AS records_before",
                f"if(last(actual.ends_open) {over_file}, {last_record_start}, NULL) AS unclosed_line",
                f"bool_or(is_refused) {over_file} AS is_refused",
            )
            .filter("NOT is_refused")
        )


def split_fields(record: str) -> str:
    """Return a SQL expression that splits a record into an array of fields, preserving their quotes."""
    return f"regexp_extract_all(concat({record}, '{DELIMITER}'), {literal(_FIELD_PATTERN)})"


def unquote_field(field: str) -> str:
    """Return a SQL expression that strips a quoted field's enclosing quotes and unescapes embedded ones."""
    unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""if(startswith({field}, '"') AND endswith({field}, '"'), {unquoted}, {field})"""


def _strip_trailing_cr(text: str) -> str:
    return rf"if(endswith({text}, '\r'), left({text}, length({text}) - 1), {text})"


def _number_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block_key = None
    for batch in _split_batches_by_block(batches):
        if block_key != (
            block_key := (
                batch["file_path"][0].as_py(),
                batch["file_block_start"][0].as_py(),
            )
        ):
            first_row_id = batch["row"][0].as_py()
            last_states = [
                {"n_records": 0, "ends_open": in_quotes} for in_quotes in (False, True)
            ]
        line_states = [
            _compute_line_states(batch, state["n_records"], state["ends_open"])
            for state in last_states
        ]
        last_states = [column[-1].as_py() for column in line_states]
        position_columns = [
            np.full(len(batch), first_row_id),
            batch["row"].to_numpy() - first_row_id + 1,
        ]
        ends_batch = np.arange(len(batch)) == len(batch) - 1
        names = [
            *batch.column_names[:3],
            "block",
            "line_no",
            "outside",
            "inside",
            "ends_batch",
        ]
        yield pa.record_batch(
            [*batch.columns[:3], *position_columns, *line_states, ends_batch], names
        )


def _split_batches_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        run_ends = [
            pc.run_end_encode(batch[key]).run_ends.to_pylist()
            for key in ("file_path", "file_block_start")
        ]
        boundaries = sorted({0}.union(*run_ends))
        yield from (batch[start:end] for start, end in zip(boundaries, boundaries[1:]))


def _compute_line_states(
    batch: pa.RecordBatch, n_records: int, in_quotes: bool
) -> pa.StructArray:
    """Compute each line's running record count and quote state. A line resets, preserves or toggles the state."""
    flags = ("is_empty", "opens", "stays_open")
    is_empty, opens_quote, stays_open = (
        batch[name].to_numpy(zero_copy_only=False) for name in flags
    )
    is_flipped = np.logical_xor.accumulate(opens_quote & ~stays_open)
    last_reset_index = np.maximum.accumulate(
        np.where(opens_quote == stays_open, np.arange(len(batch)), -1)
    )
    ends_open = (
        np.where(
            last_reset_index < 0,
            in_quotes,
            (opens_quote ^ is_flipped)[last_reset_index],
        )
        ^ is_flipped
    )
    starts_open = np.concatenate([[in_quotes], ends_open[:-1]])
    columns = [n_records + np.cumsum(~starts_open & ~is_empty), starts_open, ends_open]
    return pa.StructArray.from_arrays(
        columns, ["n_records", "starts_open", "ends_open"]
    )
