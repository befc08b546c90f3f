"""Tests for source-mix targets (against hand-computed and water-filling references) and the sampling distribution."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from reelhouse.llm.mixing import mix_sources, repeat_documents, with_size_and_quality
from reelhouse.llm.queries import source_mix
from tests.helpers import collect_sorted_rows
from tests.llm.helpers import documents, add_conflicting_columns, words_of

DOC_METRICS_SCHEMA = "doc_id bigint, source string, size bigint, quality double"


def make_doc_metrics_df(spark, docs_per_source: dict):
    sources = [source for source, n in docs_per_source.items() for _ in range(n)]
    return spark.createDataFrame(
        [(doc_id, source, 10, 1.0) for doc_id, source in enumerate(sources)],
        DOC_METRICS_SCHEMA,
    )


def test_redistributes_excess_budget_from_capped_sources(spark):
    # Weights are assigned in code point order: B 5, a 2, é 1, null 5. B is capped at 30, then null at 750.
    mixed_df = mix_sources(
        make_doc_metrics_df(spark, {"a": 24, None: 25, "é": 130, "B": 1}), [5, 2, 1]
    )
    counts_df = mixed_df.groupBy("source", "source_size", "target", "copies").count()
    assert collect_sorted_rows(counts_df) == [
        (None, 250, 750, 3, 25),
        ("B", 10, 30, 3, 1),
        ("a", 240, 680, 2, 4),
        ("a", 240, 680, 3, 20),
        ("é", 1300, 340, 0, 96),
        ("é", 1300, 340, 1, 34),
    ]
    assert collect_sorted_rows(repeat_documents(mixed_df).groupBy("epoch").count()) == [
        (0, 84),
        (1, 50),
        (2, 46),
    ]


def test_named_weights_respect_max_epochs_when_budget_is_infeasible(spark):
    mixed_df = mix_sources(
        make_doc_metrics_df(spark, {"a": 2, None: 1, "unlisted": 50}),
        {"a": 1, None: 0.5},
        max_epochs=2,
    )
    assert set(collect_sorted_rows(mixed_df, "source", "target", "copies")) == {
        ("a", 40, 2),
        (None, 20, 2),
        ("unlisted", 0, 0),
    }


def test_partial_epoch_sample_is_quality_weighted_and_independent_of_partitioning(
    spark, as_if_large, configure
):
    quality_expr = "if(id % 2 = 0, 0.8, 0.2) AS quality"
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "'hot' AS source", "1L AS size", quality_expr
    )
    sampled_ids = collect_sorted_rows(
        mix_sources(docs_df, [1], share=0.05).filter("copies = 1"), "doc_id"
    )
    assert len(sampled_ids) == 1000
    assert sum(doc_id % 2 == 0 for (doc_id,) in sampled_ids) == pytest.approx(
        795, abs=45
    )

    configure("spark.sql.shuffle.partitions", "3")
    assert (
        collect_sorted_rows(
            mix_sources(docs_df.repartition(5), [1], share=0.05).filter("copies = 1"),
            "doc_id",
        )
        == sampled_ids
    )


def test_noise_and_repetition_lower_quality_score(spark):
    texts = [
        "four plain little words",
        "spam spam spam spam",
        "a# b# c# d##",
        None,
        " ",
        "a\xa0b\x0bc",
        "w " * 10**6,
    ]
    actual = collect_sorted_rows(
        with_size_and_quality(documents(spark, texts)),
        "doc_id",
        "size",
        "round(quality, 2)",
    )
    assert [row[1:] for row in actual] == [
        (4, 1),
        (4, 0.25),
        (4, 0.58),
        (0, 0),
        (0, 0),
        (2, 0.8),
        (10**6, 0),
    ]


def test_handles_nulls_duplicate_rows_and_conflicting_columns(spark):
    rows = [
        (None, "a", 5, None),
        (1, "a", 5, float("nan")),
        (1, "a", 5, float("nan")),
        (2, "empty", None, None),
    ]
    docs_df = add_conflicting_columns(
        spark.createDataFrame(rows, DOC_METRICS_SCHEMA), "target", "copies", "cutoff"
    )
    mixed_df = mix_sources(docs_df, [1])
    assert sorted(mixed_df.columns) == sorted([*docs_df.columns, "source_size"])
    assert collect_sorted_rows(mixed_df, "doc_id", "target", "copies") == [
        (None, 15, 1),
        (1, 15, 1),
        (1, 15, 1),
        (2, 0, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(make_doc_metrics_df(spark, {}), [5, 2, 1]).collect() == []


def test_sample_corpus_meets_water_filling_targets(spark, sample_data):
    input_rows = pq.read_table(f"{sample_data}/documents.parquet").to_pylist()
    mixed_by_id = {row.doc_id: row for row in source_mix(spark, sample_data).collect()}
    rows_by_source = defaultdict(list)
    for row in input_rows:
        assert mixed_by_id[row["doc_id"]].size == len(words_of(row["text"]))
        rows_by_source[row["source"]].append(mixed_by_id[row["doc_id"]])

    sizes = {
        source: sum(row.size for row in rows)
        for source, rows in sorted(rows_by_source.items())
    }
    weights, capped = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sizes)
    }, set()
    for _ in sizes:
        rate = (sum(sizes.values()) - sum(3 * sizes[s] for s in capped)) / sum(
            weights[s] for s in sizes.keys() - capped
        )
        capped |= {
            source for source in sizes if rate * weights[source] > 3 * sizes[source]
        }
    for source, rows in rows_by_source.items():
        target = min(rate * weights[source], 3 * sizes[source])
        assert all(
            (row.source_size, row.target) == pytest.approx((sizes[source], target))
            for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
        assert all(row.taken <= 3 * row.size for row in rows)
