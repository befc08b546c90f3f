"""Probabilistic key summaries: a table-backed Bloom filter and frequent-item sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.sql import to_aliased_columns

_WORD_INDICES = range(4)
_KEYS_PER_BLOCK = 14
_SPARE_BLOCKS = 256
_MERGE_GROUPS = 256
_MAX_BITMAP_WORDS = 2**20


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a blocked Bloom filter, using under 3 bytes per key for a false positive rate of about 0.1%.

    Each four-word block is one row, so the filter is built with an aggregation and probed with a
    join, and never has to fit on a single node.
    """
    n_blocks = df.count() // _KEYS_PER_BLOCK + _SPARE_BLOCKS
    words = {f"word{i}": f"bit_or({_bit_mask_expr(key, i)})" for i in _WORD_INDICES}
    blocks = df.groupBy(
        *to_aliased_columns(block=_block_index_expr(key, n_blocks))
    ).agg(*to_aliased_columns(**words))
    return blocks.selectExpr(f"{n_blocks}L AS n_blocks", "*")


def might_contain(
    df: DataFrame, key: str, bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Add a column that is false only if the key is definitely not in the filter. ``key`` must be unique in ``df``."""
    (n_blocks,) = bloom_filter.select("n_blocks").first() or (1,)
    all_bits_set = " AND ".join(
        f"{_bit_mask_expr(key, i)} & ~word{i} = 0" for i in _WORD_INDICES
    )
    probed = df.selectExpr("*", f"{_block_index_expr(key, n_blocks)} AS block").join(
        bloom_filter, "block", "left"
    )
    return probed.selectExpr(*df.columns, f"({all_bits_set}) IS TRUE AS {output_col}")


def prefilter_by_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Keep rows whose integer key may be in ``keys``, allowing false positives but no false negatives.

    The keys are packed into a broadcast bitmap of at most ``_MAX_BITMAP_WORDS`` words, so wide rows can
    be filtered out before a join shuffles them.
    """
    word_index = f"pmod(shiftright({key}, 6), {_MAX_BITMAP_WORDS})"
    bit_mask = f"shiftleft(1L, int({key} & 63))"
    bitmap = keys.groupBy(*to_aliased_columns(_word=word_index)).agg(
        *to_aliased_columns(_bits=f"bit_or({bit_mask})")
    )
    return df.join(
        F.broadcast(bitmap),
        F.expr(f"_word = {word_index} AND _bits & {bit_mask} != 0"),
        "semi",
    )


def find_frequent_keys(df: DataFrame, key: str, inverse_support: int) -> DataFrame:
    """Find heavy hitters with at least ``1 / inverse_support`` of all rows, as ``(key, n_rows, total_rows)``.

    ``n_rows`` overestimates by less than half that threshold, so keys just below it may be included.
    Only fixed-size sketches are shuffled, and they are merged in two stages.
    """
    # The sketch's error is at most 2.7 / max_tracked of the total row count.
    max_tracked = math.ceil(7.5 * inverse_support)
    partial_sketches = (
        df.selectExpr(key, f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group")
        .groupBy("merge_group")
        .agg(
            *to_aliased_columns(
                sketch=f"approx_top_k_accumulate({key}, {max_tracked})",
                n_rows="count(*)",
            )
        )
    )
    # Group by a constant so that empty input yields no rows; combining zero sketches would fail.
    merged = partial_sketches.groupBy(*to_aliased_columns(everything="true")).agg(
        *to_aliased_columns(
            sketch=f"approx_top_k_combine(sketch, {max_tracked})",
            total_rows="sum(n_rows)",
        )
    )
    counts = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {2 * inverse_support})) AS ({key}, n_rows)",
        "total_rows",
    )
    return counts.filter(f"n_rows * {inverse_support} >= total_rows")


def _block_index_expr(key: str, n_blocks: int) -> str:
    return f"pmod(xxhash64({key}), {n_blocks})"


def _bit_mask_expr(key: str, word_index: int) -> str:
    """Build the mask for the two bits a key sets in a word, each selected by six bits of a second hash."""
    bit_positions = (
        f"int(shiftright(xxhash64({key}, 1), {12 * word_index + offset}) & 63)"
        for offset in (0, 6)
    )
    return (
        "("
        + " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
        + ")"
    )
