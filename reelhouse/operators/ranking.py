"""Deduplication and top-k selection, globally or per group. None of these operators sorts a whole group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from reelhouse.functions.sql import identifier, to_aliased_columns, struct_of


def keep_first(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **aggregations: str
) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row by ``order`` and adding per-key ``aggregations``.

    Partial aggregation runs before the shuffle, so a hot key shuffles only one row per task.
    """
    return _deduplicate_by_key(rows, "min_by", key, order, aggregations)


def keep_last(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **aggregations: str
) -> DataFrame:
    """Deduplicate like ``keep_first``, but keep the last row by ``order``."""
    return _deduplicate_by_key(rows, "max_by", key, order, aggregations)


def top_k(rows: DataFrame, order: Sequence[str], k: int) -> DataFrame:
    """Return the first ``k`` rows, sorted. Each ``order`` entry is a SQL expression with an optional ``DESC``."""
    # Project the sort keys as columns; otherwise Spark re-evaluates them for every comparison.
    sort_keys = {f"_key{i}": expr for i, expr in enumerate(order)}
    keyed = rows.selectExpr(
        "*",
        *(f"{expr.removesuffix(' DESC')} AS {key}" for key, expr in sort_keys.items()),
    )
    ordered = keyed.orderBy(
        list(sort_keys), ascending=[not expr.endswith(" DESC") for expr in order]
    )
    return ordered.selectExpr(f"* EXCEPT ({', '.join(sort_keys)})").limit(k)


def top_k_per_group(
    rows: DataFrame, group: Sequence[str], order: Sequence[str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in ``place``.

    Spark also applies the limit before the shuffle, so a hot group shuffles only ``k`` rows per task.
    """
    window = f"PARTITION BY {', '.join(group)} ORDER BY {', '.join(order)}"
    return rows.selectExpr("*", f"row_number() OVER ({window}) AS place").filter(
        f"place <= {k}"
    )


def _deduplicate_by_key(
    rows: DataFrame,
    agg_function: str,
    key: Sequence[str],
    order: Sequence[str],
    aggregations: dict[str, str],
) -> DataFrame:
    payload = struct_of(identifier(name) for name in rows.columns if name not in key)
    sort_key = order[0] if len(order) == 1 else struct_of(order)
    deduped = rows.groupBy(*key).agg(
        *to_aliased_columns(
            _kept=f"{agg_function}({payload}, {sort_key})", **aggregations
        )
    )
    return deduped.selectExpr(*key, "_kept.*", *aggregations)
