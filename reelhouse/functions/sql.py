"""Helpers for building Spark SQL expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def identifier(name: str) -> str:
    """Quote and escape an arbitrary column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def matches(text: str, pattern: str) -> str:
    """Check whether ``text`` contains a match for the Java regular expression."""
    return f"({text} RLIKE {literal(pattern)})"


def is_in(text: str, values: Iterable[str]) -> str:
    """Check whether ``text`` equals one of the given values."""
    return f"({text} IN ({', '.join(map(literal, values))}))"


def any_of(conditions: Iterable[str]) -> str:
    """Combine the conditions with OR."""
    return "(" + (" OR ".join(conditions) or "false") + ")"


def struct_of(expressions: Iterable[str]) -> str:
    """Wrap the expressions in a struct, which compares field by field."""
    return f"struct({', '.join(expressions)})"


def concat_matching_names(conditions: Mapping[str, str]) -> str:
    """Return the comma-separated names of all true conditions, or an empty string if there are none."""
    names = (
        f"if({condition}, {literal(name)}, NULL)"
        for name, condition in conditions.items()
    )
    return f"concat_ws(',', {', '.join(names)})"


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Convert named SQL expressions to aliased columns for ``agg``, ``groupBy`` or ``select``."""
    return [F.expr(f"{sql} AS {identifier(name)}") for name, sql in expressions.items()]
