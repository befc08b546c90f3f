"""Detect anomalous updates, such as vandalism or data errors, by the rarity of their edit pattern.

Each update is classified by its change type per column, such as "rating: jumps". Change type
frequencies are learned from the feed, and an update's score is the total surprisal of its change
types: the histogram-based outlier score of Goldstein and Dengel (2012). No labels are needed.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.cells import null_if_missing, to_number
from reelhouse.functions.dates import has_date_shape
from reelhouse.functions.sql import to_aliased_columns, struct_of
from reelhouse.operators.sequences import with_window_columns, first_in_group, lag_value
from reelhouse.plans.identity import with_valid_id
from reelhouse.plans.merges import CHANGE_ORDER
from reelhouse.sinks.published import publish_table
from reelhouse.sources.tables import read_table
from reelhouse.storage import materialize, resolve_output_folder


class _ChangeThresholds(NamedTuple):
    """The scale on which a numeric change is measured, and the thresholds for a drift and a jump."""

    scale: str
    drift: float
    jump: float


# Amounts are compared on a log10 scale, where 0 (unknown) becomes null; ratings are compared in points.
_AMOUNT_THRESHOLDS = _ChangeThresholds("log10({})", drift=0.3, jump=1)
_COLUMN_THRESHOLDS = {
    "revenue": _AMOUNT_THRESHOLDS,
    "budget": _AMOUNT_THRESHOLDS,
    "vote_average": _ChangeThresholds("{}", drift=1, jump=2.5),
}
_NUMERIC_COLUMNS = (*_COLUMN_THRESHOLDS, "vote_count")
_TEXT_COLUMNS = ("title", "release_date")
_SIGNALS = (*_NUMERIC_COLUMNS, *_TEXT_COLUMNS, "listing")


def suspicious_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank every update with a valid id for review before it is merged.

    ``score`` is the surprisal in bits, 0 for the most typical edit. ``place`` is the rank: 1 is the
    most suspicious, and ties share a rank. ``reason`` names the rarest change type. The learned
    frequencies and scores of the edit patterns are saved.
    """
    updates = read_table(spark, data_dir, "movie_updates")
    stored = read_table(spark, data_dir, "stored_movies")
    edits = materialize(classify_edits(updates, stored))
    patterns = publish_table(
        fit_edit_patterns(edits),
        f"{resolve_output_folder(spark, output, 'models')}/edit_patterns",
    )
    # Safe to broadcast: each signal has at most six change types, which caps the patterns at about 20,000.
    ranked = edits.join(F.broadcast(patterns), list(_SIGNALS)).orderBy(
        "place", "update_id"
    )
    return ranked.selectExpr(
        "update_id", "id_movies", "changed_at", "score", "place", "reason"
    )


def classify_edits(updates: DataFrame, stored: DataFrame) -> DataFrame:
    """Deduplicate the updates and classify the change each one makes to each column.

    Values are compared with the movie's previous state and its initial state (the stored row, if
    any). The smaller change is used, so an update that reverts vandalism is not itself flagged.
    """
    column_exprs = {
        **{column: to_number(column) for column in _NUMERIC_COLUMNS},
        "title": null_if_missing("title"),
        "release_date": f"if({has_date_shape('release_date')}, release_date, NULL)",
    }
    state = struct_of(f"{expr} AS {column}" for column, expr in column_exprs.items())
    incoming = with_valid_id(updates).selectExpr(
        "id_movies", *CHANGE_ORDER, f"if(is_deleted, NULL, {state}) AS now"
    )
    initial_states = stored.selectExpr(
        "id_movies", "timestamp(NULL)", "bigint(NULL)", struct_of(column_exprs)
    )
    states = with_window_columns(
        incoming.distinct().union(initial_states),
        ["id_movies"],
        CHANGE_ORDER,
        max_rows=updates.count() + stored.count(),
        last=lag_value("now"),
        first=first_in_group("now"),
    )
    delta_exprs = {
        f"{column}_move": _move(column, thresholds.scale)
        for column, thresholds in _COLUMN_THRESHOLDS.items()
    }
    change_type_exprs = {
        **{
            column: _classify_numeric_change(column, thresholds)
            for column, thresholds in _COLUMN_THRESHOLDS.items()
        },
        "vote_count": _classify_counter_change("vote_count"),
        **{column: _classify_text_change(column) for column in _TEXT_COLUMNS},
        "listing": "if(now IS NULL, 'withdrawn', 'steady')",
    }
    with_deltas = states.filter("update_id IS NOT NULL").select(
        "*", *to_aliased_columns(**delta_exprs)
    )
    return with_deltas.select(
        "id_movies", *CHANGE_ORDER, *to_aliased_columns(**change_type_exprs)
    )


def fit_edit_patterns(edits: DataFrame) -> DataFrame:
    """Return one row per combination of change types, with its ``n_updates``, ``score``, ``place`` and ``reason``."""
    patterns = edits.groupBy(*_SIGNALS).agg(*to_aliased_columns(n_updates="count(*)"))
    stack_args = ", ".join(f"'{signal}', {signal}" for signal in _SIGNALS)
    scored = (
        patterns.selectExpr(
            "*", f"stack({len(_SIGNALS)}, {stack_args}) AS (signal, kind)"
        )
        .selectExpr("*", "sum(n_updates) OVER (PARTITION BY signal, kind) AS n_of_kind")
        .selectExpr(
            "*",
            "log2(max(n_of_kind) OVER (PARTITION BY signal) / n_of_kind) AS surprise",
        )
        .groupBy(*_SIGNALS, "n_updates")
        .agg(
            *to_aliased_columns(
                score="double(sum(CAST(surprise AS DECIMAL(9, 6))))",
                reason="max(struct(surprise, if(surprise > 0, concat(signal, ': ', kind), NULL) AS text)).text",
            )
        )
    )
    n_higher_scores = "sum(n_updates) OVER (ORDER BY score DESC) - sum(n_updates) OVER (PARTITION BY score)"
    return scored.selectExpr("*", f"{n_higher_scores} + 1 AS place")


def _move(column: str, scale: str) -> str:
    """Return SQL for the value's distance from the range between its first and previous values; negative if below."""
    current, previous, first = (
        scale.format(f"{state}.{column}") for state in ("now", "last", "first")
    )
    return f"{current} - least(greatest({current}, least({previous}, {first})), greatest({previous}, {first}))"


def _classify_numeric_change(column: str, thresholds: _ChangeThresholds) -> str:
    return f"""CASE WHEN now IS NOT NULL AND (now.{column} >= 0) IS NOT TRUE THEN 'unusable'
        WHEN abs({column}_move) >= {thresholds.jump} THEN if({column}_move > 0, 'jumps', 'plunges')
        WHEN abs({column}_move) >= {thresholds.drift} THEN if({column}_move > 0, 'rises', 'falls')
        ELSE 'steady' END"""


def _classify_counter_change(column: str) -> str:
    """Return SQL classifying a counter change. Counters should only grow, so flag drops unless they revert a jump."""
    current = f"now.{column}"
    first = f"first.{column}"
    previous = f"coalesce(last.{column}, first.{column})"

    def far_exceeds(larger: str, smaller: str) -> str:
        return f"{larger} > 8 * {smaller} + 100"

    return f"""CASE WHEN now IS NOT NULL AND ({current} >= 0) IS NOT TRUE THEN 'unusable'
        WHEN {far_exceeds(current, f"greatest({previous}, {first})")} THEN 'jumps'
        WHEN {far_exceeds(previous, current)} THEN if({current} >= {first}, 'steady', 'plunges')
        WHEN {current} < 0.95 * {previous} THEN 'falls'
        ELSE 'steady' END"""


def _classify_text_change(column: str) -> str:
    current = f"now.{column}"
    previous = f"coalesce(last.{column}, first.{column})"
    return f"""CASE WHEN now IS NOT NULL AND {current} IS NULL THEN 'unusable'
        WHEN now IS NULL OR {previous} IS NULL OR {current} IN (last.{column}, first.{column}) THEN 'steady'
        WHEN (contains({current}, {previous}) OR contains({previous}, {current})) AND abs(length({current}) - length({previous})) <= 30
            THEN 'amended'
        ELSE 'replaced' END"""
