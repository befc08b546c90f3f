"""Reports over the merged tables, updated incrementally from the movies touched by each batch."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelhouse.functions.sql import to_aliased_columns, struct_of
from reelhouse.operators.ranking import keep_first
from reelhouse.plans.identity import with_valid_id
from reelhouse.plans.load_rules import GENRES_LOAD, LOADS, LoadSpec
from reelhouse.plans.reports import (
    BEST_RATED_ORDER,
    GENRE_FREQUENCY_ORDER,
    genre_frequencies,
    genre_leaders,
)
from reelhouse.sinks.merged import MergeOnReadTable
from reelhouse.sinks.published import PublishedTable, Version
from reelhouse.storage import interim_scope, materialize

# If a batch writes more than this fraction of a table, a full recompute is cheaper than an incremental update.
MAX_REVISED_SHARE = 0.1


@dataclass(frozen=True)
class TableChange:
    """A table's rows for the touched movies ``before`` and ``after`` a batch, and the ``whole`` table after it."""

    before: DataFrame
    after: DataFrame
    whole: DataFrame


@dataclass(frozen=True)
class LiveReport:
    """An incrementally maintained report over the current tables of ``loads``.

    ``compute`` builds the full report from those tables. ``revise`` produces the same rows incrementally
    from the previous report, the touched ``id_movies`` and each table's ``TableChange``.
    """

    name: str
    loads: Sequence[LoadSpec]
    schema: str
    compute: Callable[..., DataFrame]
    revise: Callable[..., DataFrame]

    def table(self, spark: SparkSession, warehouse: str) -> PublishedTable:
        """Return the table the report is published to."""
        return PublishedTable(spark, f"{warehouse}/{self.name}", self.schema)


class ReportMaintainer:
    """Keeps a report's published ``table`` in sync with ``merged_tables``, which is keyed by load name.

    Each report version is labelled with the version numbers of its inputs, so a report that has
    missed a batch, for example after a crash, is detected as stale and fully recomputed.
    """

    def __init__(
        self,
        report: LiveReport,
        table: PublishedTable,
        merged_tables: Mapping[str, MergeOnReadTable],
    ):
        self._report = report
        self._table = table
        self._inputs = {load.name: merged_tables[load.name] for load in report.loads}

    def follow(self, updates: DataFrame, before: Mapping[str, Version]) -> None:
        """Update the report after a merge of ``updates``. ``before`` holds the input tables' pre-merge versions."""
        inputs = [(table, before[name]) for name, table in self._inputs.items()]
        was_current = self._table.current().label == _version_label(
            [version for _, version in inputs]
        )
        if not was_current or any(
            table.share_written_since(old_version) > MAX_REVISED_SHARE
            for table, old_version in inputs
        ):
            self.refresh()
            return
        with interim_scope():
            touched = materialize(with_valid_id(updates).select("id_movies").distinct())
            changes = (
                TableChange(
                    before=table.read(old_version, touched),
                    after=table.read(only=touched),
                    whole=table.read(),
                )
                for table, old_version in inputs
            )
            self._publish(self._report.revise(self._table.read(), touched, *changes))

    def refresh(self) -> None:
        """Fully recompute the report unless it is already up to date with its input tables."""
        if self._table.current().label != self._state():
            self._publish(
                self._report.compute(*(table.read() for table in self._inputs.values()))
            )

    def _state(self) -> str:
        return _version_label(
            [table.stored.current() for table in self._inputs.values()]
        )

    def _publish(self, rows: DataFrame) -> None:
        self._table.publish(self._table.stage(rows), self._state())


def _version_label(versions: Sequence[Version]) -> str:
    return "+".join(str(version.number) for version in versions)


def _rank_genre_counts(counts: DataFrame) -> DataFrame:
    return counts.selectExpr(
        "*", f"row_number() OVER (ORDER BY {', '.join(GENRE_FREQUENCY_ORDER)}) AS place"
    )


def _update_genre_counts(
    counts: DataFrame, touched: DataFrame, genres: TableChange
) -> DataFrame:
    partial_counts = (
        counts.selectExpr("id_genres", "qtd_repete_genero AS n")
        .union(genres.after.selectExpr("id_genres", "1L"))
        .union(genres.before.selectExpr("id_genres", "-1L"))
    )
    totals = partial_counts.groupBy("id_genres").agg(
        *to_aliased_columns(qtd_repete_genero="sum(n)")
    )
    return _rank_genre_counts(totals.filter("qtd_repete_genero > 0"))


def _update_genre_leaders(
    leaders: DataFrame, touched: DataFrame, movies: TableChange, genres: TableChange
) -> DataFrame:
    """Incrementally update the top-rated movie of each genre.

    Untouched movies cannot outrank the previous leader, so a genre is recomputed only if it has no
    candidate or its best candidate ranks lower than that leader did.
    """
    candidates = genre_leaders(movies.after, genres.after).unionByName(
        leaders.join(touched, "id_movies", "left_anti")
    )
    best_candidates = materialize(
        keep_first(candidates, ["id_genres"], BEST_RATED_ORDER)
    )
    sort_key = struct_of(
        f"{sort_expr} AS term{i}" for i, sort_expr in enumerate(BEST_RATED_ORDER)
    )
    genres_to_recompute = (
        leaders.selectExpr("id_genres", f"{sort_key} AS old_merit")
        .join(best_candidates, "id_genres", "left")
        .filter(f"id_movies IS NULL OR {sort_key} > old_merit")
        .select("id_genres")
    )
    if genres_to_recompute.isEmpty():
        return best_candidates
    recomputed_leaders = genre_leaders(
        movies.whole, genres.whole.join(genres_to_recompute, "id_genres", "left_semi")
    )
    return keep_first(
        best_candidates.union(recomputed_leaders), ["id_genres"], BEST_RATED_ORDER
    )


GENRE_COUNTS = LiveReport(
    name="genre_counts",
    loads=[GENRES_LOAD],
    schema="id_genres bigint, qtd_repete_genero bigint, place int",
    compute=lambda genres: _rank_genre_counts(genre_frequencies(genres)),
    revise=_update_genre_counts,
)
GENRE_LEADERS = LiveReport(
    name="genre_leaders",
    loads=LOADS,
    schema="id_genres bigint, id_movies bigint, title string, vote_average double, vote_count int",
    compute=genre_leaders,
    revise=_update_genre_leaders,
)
