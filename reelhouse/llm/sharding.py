"""Shard rows with Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table, and the shards take turns
claiming their next free slot. Slot counts of equally weighted shards differ by at most one. Permutations
depend only on shard names, so adding or removing a shard reassigns few documents among the other shards.
"""

import hashlib
import heapq
import math
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_SIZE = 65_537
MAX_TABLE_SIZE = 2**23


def generate_shard_names(n_shards: int) -> list[str]:
    """Return sequential shard names. Existing names stay the same when ``n_shards`` grows."""
    return [f"shard-{index:05d}" for index in range(n_shards)]


def build_lookup_table(
    shards: Sequence[str] | Mapping[str, float], size: int = TABLE_SIZE
) -> list[str]:
    """Return the shard name for each slot. Given a mapping of names to weights, allocate slots proportionally."""
    weights = (
        dict(shards) if isinstance(shards, Mapping) else dict.fromkeys(shards, 1.0)
    )
    if not 2 <= size <= MAX_TABLE_SIZE or any(
        size % factor == 0 for factor in range(2, math.isqrt(size) + 1)
    ):
        raise ValueError(f"the table size must be a prime of at most {MAX_TABLE_SIZE}")
    if not 0 < len(weights) <= size or min(weights.values()) <= 0:
        raise ValueError(f"there must be 1 to {size} shards, each of positive weight")

    table: list[str | None] = [None] * size
    heap = sorted(
        (1 / weight, name, 1, *_compute_offset_and_stride(name, size))
        for name, weight in weights.items()
    )
    for _ in range(size):
        _, name, turn, slot, stride = heap[0]
        while table[slot] is not None:
            slot = (slot + stride) % size
        table[slot] = name
        heapq.heapreplace(
            heap, ((turn + 1) / weights[name], name, turn + 1, slot, stride)
        )
    return table


def assign_shards(
    df: DataFrame,
    shards: Sequence[str] | Mapping[str, float],
    *,
    key: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add a ``slot`` column, hashed from the ``key`` expressions, and the ``shard`` that owns the slot.

    The lookup table, bounded by ``MAX_TABLE_SIZE``, is broadcast to avoid a shuffle.
    Assignment depends only on the key, so large sources and duplicate texts do not skew the shards.
    Rows with equal keys, including nulls, go to the same shard and are all kept. Other columns pass through
    unchanged, but existing ``slot`` and ``shard`` columns are replaced. Empty input gives empty output.
    """
    slots = pa.table(
        {
            "slot": pa.array(range(table_size), pa.int64()),
            "shard": build_lookup_table(shards, table_size),
        }
    )
    hashed = df.withColumn("slot", F.expr(f"pmod(xxhash64({key}), {table_size})")).drop(
        "shard"
    )
    lookup = df.sparkSession.createDataFrame(slots)
    return hashed.join(F.broadcast(lookup), hashed["slot"] == lookup["slot"]).drop(
        lookup["slot"]
    )


def write_shards(df: DataFrame, path: str) -> DataFrame:
    """Write Parquet partitioned by ``shard`` to a path that must not exist yet, and return the rows read back.

    Spark splits a large shard across multiple tasks and files.
    """
    df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _compute_offset_and_stride(name: str, size: int) -> tuple[int, int]:
    """Return a shard's first slot and its stride. The size is prime, so any stride visits every slot."""
    digest = hashlib.sha256(name.encode()).digest()
    return (
        int.from_bytes(digest[:16]) % size,
        int.from_bytes(digest[16:]) % (size - 1) + 1,
    )
