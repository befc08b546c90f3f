"""Diff two snapshots of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from reelhouse.functions.sql import concat_matching_names, struct_of


def compare_by_key(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per changed key, with its non-key columns in the structs ``old`` and ``new``.

    ``change_kind`` is "insert", "delete" or "update"; for an update, ``changed_columns`` lists
    the columns that differ.
    """
    value_columns = [name for name in old.columns if name not in key]
    before = old.selectExpr(*key, f"{struct_of(value_columns)} AS old")
    after = new.selectExpr(*key, f"{struct_of(value_columns)} AS new")
    changed_columns = concat_matching_names(
        {name: f"NOT old.{name} <=> new.{name}" for name in value_columns}
    )
    return (
        before.join(after, list(key), "full")
        .filter("NOT old <=> new")
        .selectExpr(
            *key,
            "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS change_kind",
            f"if(old IS NULL OR new IS NULL, NULL, {changed_columns}) AS changed_columns",
            "old",
            "new",
        )
    )
