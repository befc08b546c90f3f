"""Data skew mitigation by distributing hot keys across tasks.

Hot keys are detected from a bounded sample. The sample only affects partitioning: every row is
processed, and the result is the same for any sample.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.sql import to_aliased_columns
from reelhouse.storage import InterimTable, materialize

TASK_ROWS_SETTING = "spark.reelhouse.taskRows"
SAMPLES_PER_SLICE = 32

_DEFAULT_TASK_ROWS = 200_000
_SLICES_PER_PARTITION = 8
_MAX_SLICES_PER_TASK = 32
_MAX_SLICES = 2**15


def fits_one_task(spark: SparkSession, n_rows: int) -> bool:
    """Return whether the input is too small to need skew handling, even if all rows share one key."""
    return n_rows <= _get_rows_per_task(spark)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def sample_for_slicing(rows: DataFrame, n_rows: int) -> DataFrame:
    """Sample the input so that ``SAMPLES_PER_SLICE`` rows represent one slice, a fraction of a task's rows."""
    spark = rows.sparkSession
    min_slice_rows = max(_get_rows_per_task(spark) // _MAX_SLICES_PER_TASK, 1)
    n_slices = min(
        _SLICES_PER_PARTITION * get_shuffle_partitions(spark),
        n_rows // min_slice_rows,
        _MAX_SLICES,
    )
    return rows.sample(min(1.0, SAMPLES_PER_SLICE * n_slices / max(n_rows, 1)), seed=0)


class Salting:
    """Key salting for a skewed join against a lookup table with one row per key.

    A hot key's rows are split across several salts, and its lookup row is replicated for each. ``max_rows``
    is an upper bound on the row count of ``rows``. Small or evenly distributed inputs are not salted.
    """

    def __init__(self, rows: DataFrame, key: str, max_rows: int):
        self._key = key
        self._hot = None
        self.join_on = [key]
        if not fits_one_task(rows.sparkSession, max_rows):
            sampled = sample_for_slicing(rows.select(key), max_rows)
            salt_counts = sampled.groupBy(key).agg(
                *to_aliased_columns(_n_salts=f"count(*) DIV {SAMPLES_PER_SLICE}")
            )
            hot_keys = materialize(salt_counts.filter("_n_salts > 1"))
            if not hot_keys.isEmpty():
                # Safe to broadcast: a hot key spans at least two slices, so there are fewer hot keys than slices.
                self._hot = F.broadcast(hot_keys)
                self.join_on = [key, "_salt"]

    def spread(self, rows: DataFrame, by: str) -> DataFrame:
        """Salt the large side using a hash of ``by``. Null keys never match, so they can take any salt."""
        n_salts = f"if({self._key} IS NULL, {_MAX_SLICES}, coalesce(_n_salts, 1))"
        return self._with_salt(rows, f"pmod(xxhash64({by}), {n_salts})")

    def copy(self, lookup: DataFrame) -> DataFrame:
        """Replicate each lookup row once per salt of its key."""
        return self._with_salt(
            lookup, "explode(sequence(0, coalesce(_n_salts, 1) - 1))"
        )

    def _with_salt(self, rows: DataFrame, salt_expr: str) -> DataFrame:
        if self._hot is None:
            return rows
        return rows.join(self._hot, self._key, "left").selectExpr(
            "* EXCEPT (_n_salts)", f"{salt_expr} AS _salt"
        )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    *,
    spread_by: str,
    max_rows: int,
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join potentially skewed ``rows`` to a lookup table with one row per key.

    The lookup's size is checked first: if it is below the broadcast threshold, salting is skipped.
    """
    if fits_one_task(rows.sparkSession, max_rows):
        return rows.join(lookup, key, how)
    return join_stored(
        rows, InterimTable(lookup), key, spread_by=spread_by, max_rows=max_rows, how=how
    )


def join_stored(
    rows: DataFrame,
    lookup: InterimTable,
    key: str,
    *,
    spread_by: str,
    max_rows: int | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join like ``salted_join`` to an already materialized lookup. ``rows`` is counted only if the lookup is large."""
    if lookup.bytes_in() <= rows.sparkSession._jconf.autoBroadcastJoinThreshold():
        return rows.join(F.broadcast(lookup.rows), key, how)
    salting = Salting(rows, key, max_rows or rows.count())
    return (
        salting.spread(rows, spread_by)
        .join(salting.copy(lookup.rows), salting.join_on, how)
        .drop("_salt")
    )


def _get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))
