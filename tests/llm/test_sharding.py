"""Test shard lookup table balance and stability, and the write/read round trip through shard directories."""

from collections import Counter

import pytest

from reelhouse.llm.queries import sharded_documents
from reelhouse.llm.sharding import (
    TABLE_SIZE,
    assign_shards,
    build_lookup_table,
    generate_shard_names,
    write_shards,
)
from tests.helpers import collect_sorted_rows
from tests.llm.helpers import documents, get_executed_plan, add_conflicting_columns


def test_equal_weight_lookup_table_is_balanced_and_order_independent():
    lookup_table = build_lookup_table(generate_shard_names(100))
    assert set(Counter(lookup_table).values()) == {
        TABLE_SIZE // 100,
        TABLE_SIZE // 100 + 1,
    }
    assert build_lookup_table(generate_shard_names(100)[::-1]) == lookup_table


def test_slot_counts_are_proportional_to_weights():
    assert Counter(build_lookup_table({"small": 1, "large": 3}, 101)) == {
        "small": 25,
        "large": 76,
    }


def test_adding_a_shard_reassigns_few_extra_slots():
    reassigned = [
        new
        for old, new in zip(
            build_lookup_table(generate_shard_names(50)),
            build_lookup_table(generate_shard_names(51)),
        )
        if old != new
    ]
    assert len(reassigned) < 1.5 * TABLE_SIZE / 51


@pytest.mark.parametrize(
    "shards, size", [(["a"], 100), ([], 101), (["a", "b", "c"], 2), ({"a": 0}, 101)]
)
def test_rejects_invalid_lookup_table_arguments(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_round_trip_preserves_edge_case_rows(spark, tmp_path):
    texts = [None, "", "twice", "twice", "no id", "long " * 10**6]
    docs_df = add_conflicting_columns(
        documents(spark, texts, ids=[1, 2, 3, 3, None, 5]), "slot", "shard"
    )
    sharded_df = assign_shards(docs_df, generate_shard_names(4), table_size=101)
    assert "Exchange hashpartitioning" not in get_executed_plan(sharded_df)

    stored_df = write_shards(sharded_df, str(tmp_path / "shards"))
    lookup_table = build_lookup_table(generate_shard_names(4), 101)
    assert sorted(stored_df.columns) == sorted(docs_df.columns)
    assert collect_sorted_rows(stored_df, "doc_id", "text") == collect_sorted_rows(
        docs_df, "doc_id", "text"
    )
    assert all(
        lookup_table[slot] == shard
        for slot, shard in collect_sorted_rows(
            stored_df, "pmod(xxhash64(doc_id), 101)", "shard"
        )
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    sharded_df = assign_shards(documents(spark, []), ["a"], table_size=7)
    assert write_shards(sharded_df, str(tmp_path / "shards")).collect() == []


def test_sample_corpus_is_evenly_distributed_across_shards(spark, sample_data):
    shard_sizes = [
        n
        for _, n in collect_sorted_rows(
            sharded_documents(spark, sample_data, n_shards=4).groupBy("shard").count()
        )
    ]
    assert (
        sum(shard_sizes)
        == spark.read.parquet(f"{sample_data}/documents.parquet").count()
    )
    assert len(shard_sizes) == 4 and max(shard_sizes) < 1.3 * min(shard_sizes)
