"""Repairs for records that the loads would reject: shifted or split at the overview, or wrongly formatted.

The output of a job that writes a repaired export can be the data directory of another repair job or a load.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from reelhouse.functions.cells import is_missing, to_id
from reelhouse.functions.spelling import (
    respell_amount,
    respell_date,
    respell_id,
    respell_rating,
    respell_votes,
)
from reelhouse.functions.sql import concat_matching_names, struct_of
from reelhouse.layout import DELIMITER, EXPORT_COLUMNS, OVERFLOW_COLUMNS, RAW_COLUMNS
from reelhouse.operators.sequences import lead_value, with_window_columns
from reelhouse.plans.load_rules import MOVIES_LOAD
from reelhouse.sinks.published import publish_table
from reelhouse.sources.tables import read_repartitioned, read_table
from reelhouse.storage import materialize, resolve_output_folder

_OVERVIEW_INDEX = RAW_COLUMNS.index("overview")
_BEFORE_OVERVIEW = EXPORT_COLUMNS[:_OVERVIEW_INDEX]
_AFTER_OVERVIEW = EXPORT_COLUMNS[_OVERVIEW_INDEX + 1 :]
_LOADED_AFTER_OVERVIEW = (
    "release_date",
    "revenue",
    "title",
    "vote_average",
    "vote_count",
)
_COLUMN_NORMALIZERS = {
    "id": respell_id,
    "revenue": respell_amount,
    "budget": respell_amount,
    "release_date": respell_date,
    "vote_average": respell_rating,
    "vote_count": respell_votes,
}


def repair_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the export with shifted columns realigned, split records merged and value formats normalized.

    Returns the source position and title of every changed record, with the ``repairs`` applied to it.
    """
    raw = read_table(spark, data_dir, "movies_raw")
    merged = materialize(merge_split_records(raw).filter("tail_pos IS NOT NULL"))
    merged_positions = merged.selectExpr("explode(array(src_pos, tail_pos)) AS src_pos")
    # Neither fragment of a split record fills the title column, so records with a title can skip the anti join.
    title_missing = is_missing("title")
    unmerged = raw.filter(f"NOT {title_missing}").union(
        raw.filter(title_missing).join(merged_positions, "src_pos", "left_anti")
    )
    repaired = normalize_formats(
        realign_shifted_columns(unmerged).unionByName(merged, allowMissingColumns=True)
    )

    published = publish_table(
        repaired, f"{resolve_output_folder(spark, output, 'repair')}/repaired_export"
    )
    repair_conditions = {
        "unshifted": "shift_by > 0",
        "rejoined": "tail_pos IS NOT NULL",
        "respelled": "size(respelled) > 0",
    }
    return published.selectExpr(
        "src_pos", "title", f"{concat_matching_names(repair_conditions)} AS repairs"
    ).filter("repairs != ''")


def repair_shifted_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the export with right-shifted columns realigned, ready for the loads.

    Returns each record's overview and loaded columns; ``shift_by`` is the column offset that was corrected.
    """
    repaired = realign_shifted_columns(
        read_repartitioned(spark, data_dir, "movies_raw")
    )
    published = publish_table(
        repaired, f"{resolve_output_folder(spark, output, 'repair')}/repaired_export"
    )
    return published.selectExpr(
        "src_pos", "shift_by", "id", "overview", *_LOADED_AFTER_OVERVIEW
    )


def repair_misspelled_cells(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the export with values such as ``$1,250,000``, ``7,5`` or ``1999-05-06`` normalized for the loads.

    Only unambiguous values are changed. Returns every correction, which the written records
    also store in their ``respelled`` column.
    """
    repaired = normalize_formats(read_repartitioned(spark, data_dir, "movies_raw"))
    published = publish_table(
        repaired, f"{resolve_output_folder(spark, output, 'repair')}/repaired_export"
    )
    return published.selectExpr("src_pos", "inline(respelled)")


def rejoin_split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record truncated in its overview, merged with the next record if that is its continuation."""
    merged = merge_split_records(read_table(spark, data_dir, "movies_raw"))
    movie_id_expr = f"{to_id('id')} AS id_movies"
    return merged.selectExpr(
        "src_pos", movie_id_expr, "tail_pos", "overview", *_LOADED_AFTER_OVERVIEW
    )


def recovered_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies that realigning and merging would add to the load, with the ``repair`` applied to each."""
    raw = read_table(spark, data_dir, "movies_raw")
    columns = ("src_pos", *MOVIES_LOAD.cells)
    realigned = realign_shifted_columns(raw).selectExpr(
        *columns, "if(shift_by > 0, 'unshifted', NULL) AS repair"
    )
    # Both fragments of a split record remain alongside the merged record; the load rejects them as usual.
    repaired = realigned.union(
        merge_split_records(raw).selectExpr(*columns, "'rejoined' AS repair")
    )
    repaired_movies = MOVIES_LOAD.table_rows(
        MOVIES_LOAD.assess(repaired), "repair"
    ).filter("repair IS NOT NULL")
    return repaired_movies.join(MOVIES_LOAD.build(raw), "id_movies", "left_anti")


def normalize_formats(raw: DataFrame) -> DataFrame:
    """Normalize value formats and add ``respelled``, an array of the corrections made to each record."""
    normalized = raw.selectExpr(
        "*",
        *(
            f"{normalize(column)} AS new_{column}"
            for column, normalize in _COLUMN_NORMALIZERS.items()
        ),
    )
    column_exprs = (
        f"new_{column} AS {column}" if column in _COLUMN_NORMALIZERS else column
        for column in raw.columns
    )
    correction_exprs = (
        f"if(new_{column} != {column}, struct('{column}' AS column_name, {column} AS found, new_{column} AS corrected), NULL)"
        for column in _COLUMN_NORMALIZERS
    )
    return normalized.selectExpr(
        *column_exprs,
        f"array_compact(array({', '.join(correction_exprs)})) AS respelled",
    )


def realign_shifted_columns(raw: DataFrame) -> DataFrame:
    """Restore the 24 export columns of each record, undoing any shift caused by delimiters in the overview.

    The last populated overflow column gives the number of delimiters that the overview contained.
    """
    shifts = range(len(OVERFLOW_COLUMNS), 0, -1)
    shift_cases = " ".join(
        f"WHEN NOT {is_missing(OVERFLOW_COLUMNS[shift - 1])} THEN {shift}"
        for shift in shifts
    )

    def build_source_expr(column: str, shift: int) -> str:
        index = RAW_COLUMNS.index(column)
        if index > _OVERVIEW_INDEX:
            return RAW_COLUMNS[index + shift]
        return f"array_join(array({', '.join(RAW_COLUMNS[index : index + shift + 1])}), '{DELIMITER}', '')"

    def build_realigned_expr(column: str) -> str:
        cases = " ".join(
            f"WHEN {shift} THEN {build_source_expr(column, shift)}" for shift in shifts
        )
        return f"CASE shift_by {cases} ELSE {column} END AS {column}"

    with_shift = raw.selectExpr("*", f"CASE {shift_cases} ELSE 0 END AS shift_by")
    return with_shift.selectExpr(
        "src_pos",
        "shift_by",
        *_BEFORE_OVERVIEW,
        *map(build_realigned_expr, EXPORT_COLUMNS[_OVERVIEW_INDEX:]),
    )


def merge_split_records(raw: DataFrame) -> DataFrame:
    """Return each split record's head fragment merged with its tail, with ``tail_pos`` and all 24 export columns.

    A tail fragment starts with the rest of the overview, so its values are shifted nine columns
    left. If the tail is missing, ``tail_pos`` and the columns after the overview are null.
    """
    has_id = f"{to_id('id')} IS NOT NULL"
    n_tail_columns = 1 + len(_AFTER_OVERVIEW)
    is_head = f"{_all_missing(RAW_COLUMNS[_OVERVIEW_INDEX + 1 :])} AND {has_id} AND NOT {is_missing('overview')}"
    is_tail = f"{_all_missing(RAW_COLUMNS[n_tail_columns:])} AND NOT {has_id} AND NOT {is_missing(RAW_COLUMNS[0])}"
    realigned_exprs = (
        f"{source} AS {target}"
        for source, target in zip(RAW_COLUMNS, EXPORT_COLUMNS[_OVERVIEW_INDEX:])
    )
    # Nearly all records are intact; shuffle only their position to keep the shuffle small.
    fragments = raw.selectExpr(
        "src_pos",
        f"if({is_head}, {struct_of([*_BEFORE_OVERVIEW, 'overview'])}, NULL) AS head",
        f"if({is_tail}, {struct_of(['src_pos', *realigned_exprs])}, NULL) AS as_tail",
    )
    paired = with_window_columns(
        fragments, [], ["src_pos"], max_rows=raw.count(), tail=lead_value("as_tail")
    )
    return paired.filter("head IS NOT NULL").selectExpr(
        "src_pos",
        "tail.src_pos AS tail_pos",
        *(f"head.{column}" for column in _BEFORE_OVERVIEW),
        r"concat_ws('\n', head.overview, tail.overview) AS overview",
        *(f"tail.{column}" for column in _AFTER_OVERVIEW),
    )


def _all_missing(columns: Iterable[str]) -> str:
    return " AND ".join(map(is_missing, columns))
