"""Count the terms in a corpus and sum per-term values for each document.

A term table grows with the corpus, so it is never broadcast in full. A bounded number of its most
frequent terms are broadcast, which resolves most lookups map-side. Only the remaining terms are joined
with the table, and since they are rare, none is a hot key. Every term gets its exact value.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reelhouse.functions.sql import to_aliased_columns
from reelhouse.llm.text import Texts, iter_text_chunks, to_list_array, sum_segments
from reelhouse.storage import InterimTable, materialize

Splitter = Callable[[Texts], tuple[pa.Array, np.ndarray]]

MAX_BROADCAST_TERMS = 2**18

_MAX_BROADCAST_TERM_BYTES = 64
_CHUNK_BYTES = 2**21


class TermTable(NamedTuple):
    """A term splitter and a materialized table with ``term``, ``n_uses`` and the ``values`` of each corpus term."""

    split: Splitter
    rows: DataFrame
    values: Sequence[str]


def count_terms(docs: DataFrame, split: Splitter, term_type: str) -> DataFrame:
    """Count each ``term`` in ``text``, as ``n_uses`` over all rows and as ``count`` over ``is_training`` rows."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_counts = []
            for is_training in (True, False):
                texts = batch["text"].filter(
                    pc.equal(batch["is_training"], is_training)
                )
                for chunk in iter_text_chunks(texts, _CHUNK_BYTES):
                    terms, n_uses = _count_distinct_terms(split(chunk)[0])
                    chunk_counts.append(
                        pa.table(
                            {
                                "term": terms,
                                "n_uses": n_uses,
                                "count": n_uses * is_training,
                            }
                        )
                    )
            by_term = pa.concat_tables(chunk_counts).group_by("term", use_threads=False)
            batch_counts = by_term.aggregate([("n_uses", "sum"), ("count", "sum")])
            yield from batch_counts.rename_columns(
                {"n_uses_sum": "n_uses", "count_sum": "count"}
            ).to_batches(2**16)

    partial_counts = docs.select("text", "is_training").mapInArrow(
        count_partition, f"term {term_type}, n_uses bigint, count bigint"
    )
    # The batches are pre-aggregated, so a second partial aggregation would only add overhead.
    return (
        partial_counts.repartition("term")
        .groupBy("term")
        .agg(*to_aliased_columns(n_uses="sum(n_uses)", count="sum(count)"))
    )


def sum_over_terms(
    docs: DataFrame,
    tables: Sequence[TermTable],
    max_broadcast: int = MAX_BROADCAST_TERMS,
) -> DataFrame:
    """Replace ``text`` with each table's value columns, summed over the document's terms as doubles."""
    sc = docs.sparkSession.sparkContext
    lookups = [
        (table.split, sc.broadcast(_collect_frequent_terms(table, max_broadcast)))
        for table in tables
    ]

    def look_up_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {
                name: batch[name] for name in batch.column_names if name != "text"
            }
            for index, (split, frequent_terms) in enumerate(lookups):
                chunks = iter_text_chunks(batch["text"], _CHUNK_BYTES)
                columns[f"found{index}"] = pa.concat_arrays(
                    [
                        _sum_frequent_terms(*split(chunk), frequent_terms.value)
                        for chunk in chunks
                    ]
                )
            yield pa.record_batch(columns)

    passthrough_schema = docs.drop("text").schema
    ddl_fields = [passthrough_schema.toDDL()]
    for index, table in enumerate(tables):
        sum_fields = ", ".join(f"{value}: double" for value in table.values)
        ddl_fields.append(
            f"found{index} struct<{sum_fields}, rare: array<{dict(table.rows.dtypes)['term']}>>"
        )
    with_row_ids = docs.mapInArrow(look_up_terms, ", ".join(ddl_fields)).selectExpr(
        "monotonically_increasing_id() AS row", "*"
    )

    with InterimTable(with_row_ids) as partial_sums:
        joined, totals = partial_sums, {}
        for index, table in enumerate(tables):
            rare_terms = partial_sums.selectExpr(
                "row", f"explode(found{index}.rare) AS term"
            )
            rare_values = rare_terms.join(table.rows.hint("shuffle_hash"), "term")
            rare_sums = rare_values.groupBy("row").agg(
                *to_aliased_columns(
                    **{value: f"sum({value})" for value in table.values}
                )
            )
            joined = joined.join(rare_sums, "row", "left")
            totals |= {
                value: f"found{index}.{value} + coalesce({value}, 0)"
                for value in table.values
            }
        return materialize(
            joined.select(*passthrough_schema.names, *to_aliased_columns(**totals))
        )


def _count_distinct_terms(terms: pa.Array) -> tuple[pa.Array, np.ndarray]:
    if pa.types.is_integer(terms.type):
        distinct, counts = np.unique(terms.to_numpy(), return_counts=True)
        return pa.array(distinct), counts
    distinct, counts = terms.value_counts().flatten()
    return distinct, counts.to_numpy()


def _collect_frequent_terms(table: TermTable, max_terms: int) -> pa.Table:
    """Collect frequent short terms, using the lowest power-of-two ``n_uses`` cutoff that keeps at most ``max_terms``."""
    short_terms = table.rows.filter(
        f"octet_length(string(term)) <= {_MAX_BROADCAST_TERM_BYTES}"
    )
    bucketed = short_terms.selectExpr(
        "floor(log2(n_uses)) AS octave",
        "term",
        *(f"double({v}) AS {v}" for v in table.values),
    )
    n_terms, min_bucket = 0, 64
    for bucket, bucket_size in sorted(
        bucketed.groupBy("octave").count().collect(), reverse=True
    ):
        n_terms += bucket_size
        if n_terms <= max_terms:
            min_bucket = bucket
    return (
        bucketed.filter(f"octave >= {min_bucket}")
        .drop("octave")
        .toArrow()
        .combine_chunks()
    )


def _sum_frequent_terms(
    terms: pa.Array, offsets: np.ndarray, frequent_terms: pa.Table
) -> pa.StructArray:
    """Return, for each text, the summed values of its frequent terms and a list of its remaining terms."""
    indices = (
        pc.index_in(terms, frequent_terms["term"])
        .fill_null(len(frequent_terms))
        .to_numpy()
    )
    names = frequent_terms.column_names[1:]
    sums = [
        pa.array(
            sum_segments(
                np.append(frequent_terms[name].to_numpy(), 0.0).take(indices), offsets
            )
        )
        for name in names
    ]
    rare_positions = np.flatnonzero(indices == len(frequent_terms))
    rare_terms = to_list_array(
        terms.take(rare_positions), np.searchsorted(rare_positions, offsets)
    )
    return pa.StructArray.from_arrays([*sums, rare_terms], [*names, "rare"])
