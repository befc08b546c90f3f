"""Validation rules for the movies and genres loads, shared by batch loads, merges, streams and audits.

The loads filter and deduplicate independently: the genre bridge can contain movies missing from the
movies table, and a duplicate id can take its title from one record and its genres from another.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from reelhouse.functions.cells import is_missing, to_id, to_number
from reelhouse.functions.dates import has_date_shape
from reelhouse.functions.money import format_decimal_dollars
from reelhouse.functions.record_lists import EMPTY_LIST
from reelhouse.functions.sql import any_of, is_in, struct_of
from reelhouse.layout import GENRES, MAX_GENRE_NAME_LENGTH, MOVIES
from reelhouse.operators.columns import compute_once
from reelhouse.operators.constraints import TableSpec, longer_than, outside_int32
from reelhouse.operators.nesting import with_parsed_records
from reelhouse.operators.ranking import keep_first
from reelhouse.operators.rules import Rule, first_violation_expr
from reelhouse.sinks.published import REJECTED_COLUMN

REPEATED_ID = "repeated_id"


@dataclass(frozen=True)
class LoadSpec:
    """Specification for transforming raw records into the rows of one curated table.

    ``record_rules`` apply to every record. Those that pass are deduplicated, keeping the first per id.
    ``winner_rules`` apply after deduplication; a record that fails one is not replaced by a later duplicate.
    """

    table: TableSpec
    cells: Sequence[str]
    conversions: Mapping[str, str]
    record_rules: Sequence[Rule]
    winner_rules: Sequence[Rule]
    output: Sequence[str]
    list_cell: str | None = None

    @property
    def name(self) -> str:
        return self.table.name

    @property
    def reasons(self) -> list[str]:
        """All rejection reasons, in evaluation order."""
        return [
            *(rule.reason for rule in self.record_rules),
            REPEATED_ID,
            *(rule.reason for rule in self.winner_rules),
        ]

    def rule(self, reason: str) -> Rule:
        """Return the rule with the given rejection reason."""
        return {rule.reason: rule for rule in (*self.record_rules, *self.winner_rules)}[
            reason
        ]

    def is_fatal(self, reason_column: str = "reason") -> str:
        """Return a SQL predicate that is true when the rejection reason quarantines the record."""
        return is_in(
            reason_column,
            (
                rule.reason
                for rule in (*self.record_rules, *self.winner_rules)
                if rule.fatal
            ),
        )

    def convert(self, raw: DataFrame) -> DataFrame:
        """Add the typed columns used by the rules."""
        return raw.selectExpr(
            "*", *(f"{sql} AS {name}" for name, sql in self.conversions.items())
        )

    def screen(self, raw: DataFrame) -> DataFrame:
        """Add the typed columns and set ``reason`` to the first violation of ``record_rules``."""
        return compute_once(
            self.convert(raw), "reason", first_violation_expr(self.record_rules)
        )

    def check(self, df: DataFrame) -> DataFrame:
        """Fill each null ``reason`` with the first violation of ``winner_rules``, if any."""
        if self.list_cell:
            df = with_parsed_records(df, self.list_cell)
        validated = compute_once(
            df,
            "_reason",
            f"coalesce(reason, {first_violation_expr(self.winner_rules)})",
        )
        return validated.selectExpr("* EXCEPT (reason, _reason)", "_reason AS reason")

    def assess(
        self,
        raw: DataFrame,
        order: Sequence[str] = ("src_pos",),
        scope: Sequence[str] = (),
    ) -> DataFrame:
        """Validate and deduplicate the raw records in one scan and one shuffle.

        Returns the records to publish (null ``reason``) and to quarantine. Each combination of the
        ``scope`` columns is deduplicated as a separate export. All columns of ``raw`` pass through
        the shuffle, so select only those that are needed.
        """
        valid_or_fatal = self.screen(raw).filter(f"reason IS NULL OR {self.is_fatal()}")
        with_quarantine_key = valid_or_fatal.selectExpr(
            "*", f"if(reason IS NULL, NULL, {struct_of(order)}) AS _quarantined"
        )
        return self.check(
            keep_first(
                with_quarantine_key, ["id_movies", *scope, "_quarantined"], order
            ).drop("_quarantined")
        )

    def table_rows(self, validated: DataFrame, *extra_columns: str) -> DataFrame:
        """Select the target table's columns and any ``extra_columns`` from the valid records."""
        return validated.filter("reason IS NULL").selectExpr(
            *self.output, *extra_columns
        )

    def staged_rows(
        self,
        validated: DataFrame,
        lineage_columns: Sequence[str],
        *extra_columns: str,
        rejected_when: str = "reason IS NOT NULL",
    ) -> DataFrame:
        """Return table rows and quarantine entries, which hold ``lineage_columns``, the reason and the raw values."""
        quarantine_entry = struct_of([*lineage_columns, "reason", *self.cells])
        return validated.selectExpr(
            *self.output,
            *extra_columns,
            f"if({rejected_when}, {quarantine_entry}, NULL) AS {REJECTED_COLUMN}",
        )

    def build(self, raw: DataFrame, order: Sequence[str] = ("src_pos",)) -> DataFrame:
        """Build the target table from the raw records as a lazy plan, without writing anything."""
        return self.table_rows(self.assess(raw.selectExpr(*order, *self.cells), order))


PROFIT = "(revenue_value - budget_value)"

# The formatted profit fits its column with at most 35 digits, or 34 with a minus sign.
_PROFIT_OVERFLOWS = f"({PROFIT} > 1e35 OR {PROFIT} < -1e34)"
_MOVIE_SOURCE_COLUMNS = (
    "id",
    "title",
    "revenue",
    "budget",
    "release_date",
    "vote_average",
    "vote_count",
)

MOVIES_LOAD = LoadSpec(
    table=MOVIES,
    cells=_MOVIE_SOURCE_COLUMNS,
    conversions={
        "id_movies": to_id("id"),
        "revenue_value": to_number("revenue"),
        "budget_value": to_number("budget"),
        "rating_value": to_number("vote_average"),
        "votes_value": to_number("vote_count"),
    },
    record_rules=(
        Rule("missing", any_of(map(is_missing, _MOVIE_SOURCE_COLUMNS))),
        Rule("bad_id", "id_movies IS NULL"),
        Rule("date_in_revenue", has_date_shape("revenue")),
        Rule(
            "bad_number",
            "revenue_value IS NULL OR budget_value IS NULL OR rating_value IS NULL",
            fatal=True,
        ),
        Rule("bad_date", f"NOT {has_date_shape('release_date')}"),
        Rule("bad_count", "votes_value IS NULL", fatal=True),
        Rule("zero_profit", f"{PROFIT} = 0"),
    ),
    winner_rules=(
        Rule(
            "over_limit",
            any_of(
                [
                    MOVIES.checks["id_range"],
                    MOVIES.checks["title_length"],
                    MOVIES.checks["date_length"],
                    outside_int32("votes_value"),
                    _PROFIT_OVERFLOWS,
                ]
            ),
            fatal=True,
        ),
    ),
    output=(
        "id_movies",
        "title",
        "revenue_value AS revenue",
        "budget_value AS budget",
        "release_date",
        "rating_value AS vote_average",
        "try_cast(votes_value AS INT) AS vote_count",
        f"{format_decimal_dollars(PROFIT)} AS lucro",
    ),
)

GENRES_LOAD = LoadSpec(
    table=GENRES,
    cells=("id", "genres"),
    list_cell="genres",
    conversions={"id_movies": to_id("id")},
    record_rules=(
        Rule("missing", any_of(map(is_missing, ("id", "genres")))),
        Rule("sentinel", f"id = '{EMPTY_LIST}' OR genres = '{EMPTY_LIST}'"),
        Rule("bad_id", "id_movies IS NULL"),
    ),
    winner_rules=(
        Rule("bad_list", "records IS NULL OR size(records) = 0", fatal=True),
        Rule(
            "repeated_genre",
            "size(array_distinct(records.id)) < size(records)",
            fatal=True,
        ),
        Rule(
            "over_limit",
            any_of(
                [
                    outside_int32(
                        "id_movies", "array_min(records.id)", "array_max(records.id)"
                    ),
                    f"exists(records.name, name -> {longer_than('name', MAX_GENRE_NAME_LENGTH)})",
                ]
            ),
            fatal=True,
        ),
    ),
    output=(
        "inline_outer(if(reason IS NULL, records, NULL)) AS (id_genres, name_genres)",
        "id_movies",
    ),
)

LOADS = (MOVIES_LOAD, GENRES_LOAD)
