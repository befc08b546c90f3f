"""Ordered validation rules that label each row with its first violation."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from reelhouse.functions.sql import literal


@dataclass(frozen=True)
class Rule:
    """A validation rule that rejects rows matching ``broken_when`` with the given ``reason``.

    Rows with expected data quality issues are dropped. A ``fatal`` rule flags a value that the
    target cannot store: the row is quarantined, and a strict load fails.
    """

    reason: str
    broken_when: str
    fatal: bool = False


def first_violation_expr(rules: Iterable[Rule]) -> str:
    """Build a SQL expression returning the reason of the first violated rule, or null for a valid row."""
    cases = " ".join(
        f"WHEN {rule.broken_when} THEN {literal(rule.reason)}" for rule in rules
    )
    return f"CASE {cases} END"


def filter_valid_rows(df: DataFrame, *rules: Rule) -> DataFrame:
    """Return the rows that violate none of the rules."""
    return df.filter(
        " AND ".join(f"({rule.broken_when}) IS NOT TRUE" for rule in rules)
    )
