"""Reconciliation of the loads against the source export and the tables that they replace."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from reelhouse.functions.cells import null_if_missing, to_id
from reelhouse.functions.sql import to_aliased_columns, concat_matching_names, struct_of
from reelhouse.layout import MOVIE_SOURCE_COLUMNS, MOVIES, RAW_COLUMNS
from reelhouse.operators.columns import union_all
from reelhouse.operators.comparison import compare_by_key
from reelhouse.operators.ranking import keep_first
from reelhouse.operators.rules import first_violation_expr
from reelhouse.operators.sketches import prefilter_by_keys
from reelhouse.operators.skew import salted_join
from reelhouse.plans.load_rules import LOADS, MOVIES_LOAD, REPEATED_ID, LoadSpec
from reelhouse.plans.reports import REPORTS, to_index_entries
from reelhouse.session import run_concurrently
from reelhouse.sinks.published import publish_table
from reelhouse.sources.tables import read_catalogue, read_repartitioned, read_table
from reelhouse.storage import materialize, resolve_output_folder


def load_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records removed by and remaining after each rule of each load, in rule order."""
    raw = read_repartitioned(spark, data_dir, "movies_raw")
    return union_all(_build_funnel(raw, load) for load in LOADS)


def rejected_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every rejected record with all its raw columns, partitioned by target and reason.

    Returns the rejection reasons. ``fatal`` flags records that would fail a strict load, and for
    a duplicate id ``kept_pos`` is the source position of the record retained by deduplication.
    """
    raw = read_table(spark, data_dir, "movies_raw")
    survivors_per_load = (_resolve_duplicate_ids(raw, load) for load in LOADS)
    survivors = materialize(
        reduce(
            lambda left, right: left.join(right, "id_movies", "full"),
            survivors_per_load,
        )
    )

    # Record rule violations are written from the scan. Only ids with rejections at or after deduplication are joined.
    validated = _with_rejection_reasons(raw)
    candidates = prefilter_by_keys(validated, survivors, "id_movies")
    joined = salted_join(
        candidates, survivors, "id_movies", spread_by="src_pos", max_rows=raw.count()
    )
    outcomes = union_all(
        records.selectExpr(
            "src_pos",
            *RAW_COLUMNS,
            f"inline(array({', '.join(map(build_outcome_expr, LOADS))}))",
        )
        for records, build_outcome_expr in (
            (validated, _validation_outcome_expr),
            (joined, _dedup_outcome_expr),
        )
    )
    output_path = f"{resolve_output_folder(spark, output, 'audit')}/rejected_rows"
    published = publish_table(
        outcomes.filter("reason IS NOT NULL"),
        output_path,
        partition_by=["target", "reason"],
    )
    is_fatal = " OR ".join(
        f"(target = '{load.name}' AND {load.is_fatal()})" for load in LOADS
    )
    return published.selectExpr(
        "target",
        "src_pos",
        "id AS raw_id",
        "reason",
        f"{is_fatal} AS fatal",
        "kept_pos",
    )


def repeated_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns with conflicting values for each duplicate id.

    ``split_source`` flags the movies that the two loads publish from different records.
    """
    column_exprs = (
        f"coalesce({null_if_missing(column)}, '') AS {column}"
        for column in MOVIE_SOURCE_COLUMNS
    )
    records = read_table(spark, data_dir, "movies_raw").selectExpr(
        "src_pos", f"{to_id('id')} AS movie", *column_exprs
    )
    # Identical records have the same validation result, so deduplicate to the first occurrence.
    versions = (
        records.filter("movie IS NOT NULL")
        .groupBy("movie", *MOVIE_SOURCE_COLUMNS)
        .agg(*to_aliased_columns(n_rows="count(*)", src_pos="min(src_pos)"))
        .selectExpr("* EXCEPT (movie)", "string(movie) AS id")
    )
    survivor_aggs = {
        f"{load.name}_winner": f"min(if({load.name}_reason IS NULL, {struct_of(['src_pos', *load.cells])}, NULL))"
        for load in LOADS
    }
    summary_aggs = {
        "n_rows": "sum(n_rows)",
        "first_pos": "min(src_pos)",
        "n_versions": "count(*)",
        "conflicts": concat_matching_names(
            {
                column: f"min({column}) < max({column})"
                for column in MOVIE_SOURCE_COLUMNS
            }
        ),
    }
    duplicates = (
        _with_rejection_reasons(versions)
        .groupBy("id_movies")
        .agg(*to_aliased_columns(**summary_aggs, **survivor_aggs))
        .filter("n_rows > 1")
    )
    with_positions = reduce(_with_published_pos, LOADS, duplicates)
    return with_positions.selectExpr(
        "id_movies",
        *summary_aggs,
        "coalesce(movies_pos != genres_pos, false) AS split_source",
    )


def refresh_diff(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the inserts, updates and deletes that the current export would make to the stored movies.

    The written change set holds the full old and new rows. Returns a summary of each change.
    """
    old = read_table(spark, data_dir, "stored_movies")
    new = MOVIES_LOAD.build(read_repartitioned(spark, data_dir, "movies_raw"))
    published = publish_table(
        compare_by_key(old, new, MOVIES.key),
        f"{resolve_output_folder(spark, output, 'audit')}/movie_changes",
    )
    return published.selectExpr(
        "id_movies",
        "change_kind",
        "changed_columns",
        "old.lucro AS old_lucro",
        "new.lucro AS new_lucro",
    )


def refresh_report_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries that loading the current export would add, remove or rerank in each report.

    This is a dry run: nothing is published, so unexpected changes can be investigated first.
    """
    raw = read_table(spark, data_dir, "movies_raw")
    new_tables = run_concurrently(
        spark, lambda load: materialize(load.build(raw)), LOADS
    )
    before = _build_report_entries(*read_catalogue(spark, data_dir)).selectExpr(
        "*", "false AS is_new"
    )
    after = _build_report_entries(*new_tables).selectExpr("*", "true AS is_new")
    rank_aggs = {
        "old_place": "max(place) FILTER (WHERE NOT is_new)",
        "new_place": "max(place) FILTER (WHERE is_new)",
    }
    change_expr = "CASE WHEN old_place IS NULL THEN 'enters' WHEN new_place IS NULL THEN 'leaves' ELSE 'moves' END"
    return (
        before.union(after)
        .groupBy("report", "id_genres", "id_movies")
        .agg(*to_aliased_columns(title="max_by(title, is_new)", **rank_aggs))
        .filter("NOT old_place <=> new_place")
        .selectExpr("*", f"{change_expr} AS change_kind")
    )


def _build_report_entries(movies: DataFrame, genres: DataFrame) -> DataFrame:
    tables = {"movies": movies, "genres": genres}
    return union_all(
        to_index_entries(name, report.run_numbered(tables.get))
        for name, report in REPORTS.items()
    )


def _build_funnel(raw: DataFrame, load: LoadSpec) -> DataFrame:
    validated = load.screen(raw.selectExpr("src_pos", *load.cells))
    # Valid records are deduplicated by id; rejected records are only counted by reason.
    keyed = validated.selectExpr(
        "*", "if(reason IS NULL, id_movies, NULL) AS contested_id"
    )
    groups = load.check(
        keep_first(keyed, ["contested_id", "reason"], ["src_pos"], n_rows="count(*)")
    )
    removed_exprs = {
        reason: f"if(reason = '{reason}', if(contested_id IS NULL, n_rows, 1), 0)"
        for reason in load.reasons
    }
    removed_exprs[REPEATED_ID] = "if(contested_id IS NULL, 0, n_rows - 1)"
    removed_aggs = {
        reason: f"coalesce(sum({expr}), 0)" for reason, expr in removed_exprs.items()
    }
    totals = groups.agg(
        *to_aliased_columns(n_raw="coalesce(sum(n_rows), 0)", **removed_aggs)
    )

    stages = ["0, 'raw', 0L, n_raw"]
    remaining_expr = "n_raw"
    for stage_no, reason in enumerate(load.reasons, start=1):
        remaining_expr = f"{remaining_expr} - {reason}"
        stages.append(f"{stage_no}, '{reason}', {reason}, {remaining_expr}")
    return totals.selectExpr(
        f"'{load.name}' AS target",
        f"stack({len(stages)}, {', '.join(stages)}) AS (stage_no, stage, n_removed, n_left)",
    )


def _with_rejection_reasons(raw: DataFrame) -> DataFrame:
    """Add ``<load>_reason``, the first violated record rule, for each load."""
    conversions = {
        name: expr for load in LOADS for name, expr in load.conversions.items()
    }
    reason_exprs = {
        f"{load.name}_reason": first_violation_expr(load.record_rules) for load in LOADS
    }
    return raw.select("*", *to_aliased_columns(**conversions)).select(
        "*", *to_aliased_columns(**reason_exprs)
    )


def _resolve_duplicate_ids(raw: DataFrame, load: LoadSpec) -> DataFrame:
    """Return the deduplication survivor of each id with a rejection after the record rules (a small share of ids)."""
    valid_records = load.screen(raw.selectExpr("src_pos", *load.cells)).filter(
        "reason IS NULL"
    )
    survivors = load.check(
        keep_first(valid_records, ["id_movies"], ["src_pos"], n_rows="count(*)")
    )
    duplicated_or_rejected = survivors.filter("n_rows > 1 OR reason IS NOT NULL")
    return duplicated_or_rejected.selectExpr(
        "id_movies", f"struct(src_pos, reason) AS {load.name}_winner"
    )


def _validation_outcome_expr(load: LoadSpec) -> str:
    return f"struct('{load.name}' AS target, {load.name}_reason AS reason, bigint(NULL) AS kept_pos)"


def _dedup_outcome_expr(load: LoadSpec) -> str:
    survivor_column = f"{load.name}_winner"
    is_duplicate = f"src_pos > {survivor_column}.src_pos"
    return f"""struct(
        '{load.name}' AS target,
        if({load.name}_reason IS NULL, if({is_duplicate}, '{REPEATED_ID}', {survivor_column}.reason), NULL) AS reason,
        if({is_duplicate}, {survivor_column}.src_pos, NULL) AS kept_pos)"""


def _with_published_pos(movies: DataFrame, load: LoadSpec) -> DataFrame:
    """Replace ``<load>_winner`` with ``<load>_pos``: its source position if the load publishes it, else null."""
    other_columns = [name for name in movies.columns if name != f"{load.name}_winner"]
    survivors = movies.selectExpr(
        f"{struct_of(other_columns)} AS movie", f"{load.name}_winner.*"
    )
    validated = load.check(load.screen(survivors))
    return validated.selectExpr(
        "movie.*", f"if(reason IS NULL, src_pos, NULL) AS {load.name}_pos"
    )
