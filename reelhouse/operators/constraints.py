"""Validate key, length and range constraints, which Parquet does not enforce, in one Spark job."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from reelhouse.functions.sql import any_of, literal, to_aliased_columns


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, primary key and named checks. Each check is a predicate that matches invalid rows."""

    name: str
    columns: Mapping[str, str]
    key: Sequence[str]
    checks: Mapping[str, str] = field(default_factory=dict)
    text_lengths: Mapping[str, int] = field(default_factory=dict)

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


class LoadRejected(Exception):
    """Raised when a load is rejected and not published. ``causes`` maps each rule to its violation count."""

    def __init__(self, table: str, causes: Mapping[str, int]):
        self.table = table
        self.causes = dict(sorted(causes.items()))
        summary = ", ".join(f"{cause}: {count}" for cause, count in self.causes.items())
        super().__init__(f"load of {table} rejected ({summary})")


def longer_than(text: str, limit: int) -> str:
    """Return a SQL predicate that is true if the text has more than ``limit`` code points."""
    return f"(octet_length({text}) > {limit} AND length({text}) > {limit})"


def outside_int32(*exprs: str) -> str:
    """Return a SQL predicate that is true if any value, truncated toward zero, overflows a signed 32-bit integer."""
    return any_of(f"{expr} <= {-(2**31) - 1} OR {expr} >= {2**31}" for expr in exprs)


def count_violations(df: DataFrame, table: TableSpec) -> DataFrame:
    """Return one ``(rule_name, violations)`` row for each rule of the table.

    Besides its own checks, a table has ``not_null`` (rows with a null in the key) and ``key``
    (duplicates after the first row of each non-null key). Only keys and counts are shuffled.
    """
    has_null_key = any_of(f"{column} IS NULL" for column in table.key)
    counts_by_key = df.groupBy(*table.key).agg(
        *to_aliased_columns(
            n_rows="count(*)",
            **{
                rule: f"count_if({predicate})"
                for rule, predicate in table.checks.items()
            },
        )
    )
    violation_exprs = {
        "not_null": f"if({has_null_key}, n_rows, 0)",
        "key": f"if({has_null_key}, 0, n_rows - 1)",
        **{rule: rule for rule in table.checks},
    }
    totals = counts_by_key.agg(
        *to_aliased_columns(
            **{
                rule: f"coalesce(sum({expr}), 0)"
                for rule, expr in violation_exprs.items()
            }
        )
    )
    stack_args = ", ".join(
        f"{literal(f'{table.name}_{rule}')}, {rule}" for rule in violation_exprs
    )
    return totals.selectExpr(
        f"stack({len(violation_exprs)}, {stack_args}) AS (rule_name, violations)"
    )


def enforce_constraints(df: DataFrame, table: TableSpec) -> None:
    """Raise ``LoadRejected`` if ``df`` violates any rule of the table."""
    violations = {
        rule: count for rule, count in count_violations(df, table).collect() if count
    }
    if violations:
        raise LoadRejected(table.name, violations)
