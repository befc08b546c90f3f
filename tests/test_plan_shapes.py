"""Tests for the physical plan properties that determine job cost at scale."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reelhouse.plans import feed, load_steps, rankings, reports
from reelhouse.plans.load_rules import GENRES_LOAD, MOVIES_LOAD
from reelhouse.sinks.merged import MergeOnReadTable
from reelhouse.sources import delimited
from reelhouse.sources.exports import read_exports, split_exports
from reelhouse.sources.split_files import read_lines
from reelhouse.sources.tables import read_repartitioned, read_table
from reelhouse.storage import materialize
from reelhouse.streaming import activity, catalogue, live_reports
from tests.made_up_tables import format_export, record, update
from tests.test_feed import InboxHarness


@pytest.fixture
def plan_of(capsys, as_if_large, configure):
    configure("spark.sql.maxMetadataStringLength", "1000")
    configure("spark.sql.debug.maxToStringFields", "1000")

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan: str) -> set[str]:
    return {
        name
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }


def n_full_scans(plan: str) -> int:
    return plan.count("PartitionFilters: []")


def test_movies_load_uses_one_pruned_scan_one_shuffle_and_no_python_udfs(
    spark, sample_data, plan_of
):
    plan = plan_of(MOVIES_LOAD.build(read_table(spark, sample_data, "movies_raw")))
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Python")) == (
        1,
        1,
        0,
    )
    assert get_scanned_columns(plan) == {"src_pos", *MOVIES_LOAD.cells}
    assert "partial_min_by" in plan
    # One regex for the ID, four for the numeric columns and two for date formats.
    assert plan.count("RLIKE") == 7


def test_genres_load_parses_each_list_once_after_deduplication(
    spark, sample_data, plan_of
):
    plan = plan_of(GENRES_LOAD.build(read_table(spark, sample_data, "movies_raw")))
    after_shuffle, before_shuffle = plan.split("Exchange")
    assert (after_shuffle.count("ArrowEvalPython"), before_shuffle.count("Python")) == (
        1,
        0,
    )
    assert get_scanned_columns(plan) == {"src_pos", "id", "genres"}


def test_export_files_are_parsed_once_and_numbered_without_shuffle(
    spark, sample_data, plan_of
):
    plan = plan_of(split_exports(read_table(spark, sample_data, "source_fetches")))
    assert (
        plan.count("from_csv"),
        plan.count("regexp_extract_all"),
        plan.count("Exchange"),
    ) == (1, 1, 0)


def test_read_delimited_fully_scans_materialized_lines_only_once(
    spark, tmp_path, monkeypatch, plan_of
):
    (tmp_path / "export.csv").write_text('a;b\n1;"two\nlines"\n' + "2;plain\n" * 1000)
    plans = []

    def materialize_spy(df):
        plans.append(plan_of(df))
        return materialize(df)

    monkeypatch.setattr(delimited, "materialize", materialize_spy)
    records_df = delimited.read_delimited(spark, str(tmp_path))
    assert sum(map(n_full_scans, [*plans, plan_of(records_df)])) == 1
    # Expect the header, both lines of the multiline record, and the last line.
    boundary_files = [file for file in records_df.inputFiles() if "=true/" in file]
    assert spark.read.parquet(*boundary_files).count() == 4


def test_detecting_rejected_exports_adds_no_full_scan(spark, tmp_path, plan_of):
    (tmp_path / "sound.csv").write_text(format_export([record(0, 1)] * 5))
    (tmp_path / "refused.csv").write_text("other;header\n1;2\n")
    assert (
        n_full_scans(plan_of(read_exports(read_lines(spark.read, str(tmp_path))))) == 1
    )


@pytest.mark.parametrize(
    "report", [reports.least_profitable, reports.worst_rated, reports.preview_genres]
)
def test_top_n_reports_avoid_global_sort(spark, sample_data, plan_of, report):
    plan = plan_of(report(spark, sample_data))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_vote_count_filter_is_pushed_down(spark, sample_data, plan_of):
    assert "GreaterThan(vote_count,1)" in plan_of(
        reports.worst_rated(spark, sample_data)
    )


@pytest.mark.parametrize("job", [reports.best_per_genre, feed.dedup_keep_first])
def test_one_row_per_key_avoids_window_and_broadcast(spark, sample_data, plan_of, job):
    plan = plan_of(job(spark, sample_data))
    assert "partial_min_by" in plan and "Window" not in plan and "Broadcast" not in plan


@pytest.mark.parametrize(
    "job", [rankings.weighted_best_per_genre, rankings.top_profit_by_genre_year]
)
def test_top_n_per_group_applies_limit_before_shuffle(spark, sample_data, plan_of, job):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(job(spark, sample_data)))


def test_global_ranking_shuffles_only_slice_aggregates_to_single_partition(
    spark, sample_data, plan_of
):
    plan = plan_of(rankings.profit_concentration(spark, sample_data))
    (exchange_child,) = re.findall(r"Exchange SinglePartition.*\n(.*)", plan)
    assert "HashAggregate(keys=[_slice" in exchange_child
    assert (
        "row_number() windowspecdefinition(_slice" in plan and "from_json" not in plan
    )


def test_unordered_preview_returns_stored_rows_without_sorting(
    spark, sample_data, plan_of
):
    preview_df = load_steps.preview_movies_unordered(spark, sample_data)
    assert "CollectLimit 5" in plan_of(preview_df)
    assert (
        len(
            set(preview_df.collect())
            & set(read_table(spark, sample_data, "stored_movies").collect())
        )
        == 5
    )


@pytest.mark.parametrize(("n_row_groups", "n_shuffles"), [(1, 1), (500, 0)])
def test_only_unsplittable_files_are_repartitioned(
    spark, tmp_path, plan_of, n_row_groups, n_shuffles
):
    if spark.sparkContext.defaultParallelism < 3:
        pytest.skip("too few cores to gain from dealing rows out")
    data_dir = tmp_path / "with space"
    data_dir.mkdir()
    positions = pa.table({"src_pos": range(100_000)})
    pq.write_table(
        positions,
        data_dir / "movies_raw.parquet",
        row_group_size=100_000 // n_row_groups,
    )
    plan = plan_of(
        read_repartitioned(spark, str(data_dir), "movies_raw")
        .filter("src_pos > 5")
        .select("id")
    )
    assert plan.count("Exchange") == n_shuffles
    assert (
        get_scanned_columns(plan) == {"src_pos", "id"}
        and "GreaterThan(src_pos,5)" in plan
    )


@pytest.mark.parametrize(
    ("n_stored", "n_scans"), [(4, 1), (100_000, 5)], ids=["small base", "large base"]
)
def test_merge_on_read_scan_count_is_constant_across_merges(
    spark, tmp_path, plan_of, n_stored, n_scans
):
    table = MergeOnReadTable(spark, str(tmp_path), "key bigint, value bigint", ["key"])
    table.start_from(
        spark.range(n_stored).selectExpr("id AS key", "xxhash64(id) AS value")
    )
    for key in range(3):
        table.merge(
            spark.sql(f"SELECT {key}L AS key, 0L AS value, false AS is_deleted")
        )
        assert plan_of(table.read()).count("FileScan") == n_scans


@pytest.mark.parametrize(
    ("start", "n_reads"),
    [(activity.start_edit_sessions, 1), (catalogue.start_feed_merge, 6)],
    ids=["sessions", "reports"],
)
def test_single_movie_batch_prunes_reads_to_one_key_range(
    spark, tmp_path, monkeypatch, plan_of, start, n_reads
):
    stream = InboxHarness(spark, tmp_path, start)
    filtered_dfs = []
    original_read = MergeOnReadTable.read
    stream.send("movie_updates", *(update(i, 100_000 * i, minute=0) for i in range(4)))

    def read_spy(table, version=None, only=None):
        df = original_read(table, version, only)
        if only is not None:
            filtered_dfs.append(df)
        return df

    monkeypatch.setattr(live_reports, "MAX_REVISED_SHARE", 1)
    monkeypatch.setattr(MergeOnReadTable, "read", read_spy)
    stream.send("movie_updates", update(9, 200_000, minute=1, vote_average="9"))
    assert len(filtered_dfs) == n_reads
    for plan in map(plan_of, filtered_dfs):
        scans = re.findall("FileScan .*/warehouse/.*", plan)
        assert scans and all(
            re.search(r"PartitionFilters: [^]]*key_range#\d+ = 3", scan)
            for scan in scans
        )
