"""Tests for near-duplicate text detection against a brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from reelhouse.llm import links, near_texts, tiles
from reelhouse.llm.crowds import thin_crowds
from reelhouse.llm.near_texts import (
    drop_near_duplicate_texts,
    cluster_near_duplicate_texts,
)
from reelhouse.llm.odd_sketches import (
    compute_hamming_distances,
    estimate_similarity,
    max_hamming_distance,
    compute_odd_sketches,
    build_shingle_sets,
)
from reelhouse.llm.queries import text_duplicates
from reelhouse.llm.queries_sql import TEXT_COMPONENTS
from reelhouse.llm.text import iter_text_chunks
from reelhouse.operators.skew import join_stored
from tests.helpers import collect_sorted_rows
from tests.llm.helpers import (
    assert_matches_sql,
    documents,
    generate_random_words,
    reference_connected_components,
    get_executed_plan,
    add_conflicting_columns,
    words_of,
)


def brute_force_near_duplicates(texts: list, n: int) -> list[tuple]:
    shingles = [
        {tuple(w[i : i + n]) for i in range(max(len(w) - n + 1, bool(w)))}
        for w in map(words_of, texts)
    ]
    pairs = itertools.combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in reference_connected_components(
            range(len(texts)), edges
        ).items()
    ]


def replace_random_words(
    words: list[str], n_edits: int, rng: random.Random
) -> list[str]:
    edit_indices = rng.sample(range(len(words)), n_edits)
    return [
        f"edit{rng.random()}" if i in edit_indices else word
        for i, word in enumerate(words)
    ]


@pytest.mark.parametrize("similarity", [0.8, 0.9, 0.98])
def test_odd_sketches_estimate_high_similarities_accurately(similarity):
    n_exclusive = round(100 * (1 - similarity))
    vocabularies = [
        [f"{pair_id}.{word_id}" for word_id in range(200)] for pair_id in range(300)
    ]
    texts = [
        " ".join(part)
        for words in vocabularies
        for part in (words[n_exclusive:], words[:-n_exclusive])
    ]
    (chunk,) = iter_text_chunks(pa.array(texts), 2**30)
    sketches = compute_odd_sketches(build_shingle_sets(chunk, 1).samples(seed=0))
    distances = compute_hamming_distances(sketches[::2], sketches[1::2])
    errors = estimate_similarity(np.diag(distances)) - similarity
    assert abs(errors.mean()) < 0.005 and errors.std() < 0.075 * (1 - similarity) ** 0.5
    assert ((distances <= max_hamming_distance(0.8)) == np.eye(300)).all()


def test_finds_large_clusters_chains_and_borderline_duplicates_in_split_buckets(
    spark, monkeypatch
):
    monkeypatch.setattr(near_texts, "_BLOCK_ROWS", 16)
    monkeypatch.setattr(links, "_LINKS_PER_BATCH", 50)
    rng = random.Random(0)
    original = generate_random_words(120, 1)
    passage = generate_random_words(80, 2)
    large_cluster = [
        replace_random_words(original, rng.randint(0, 5), rng) for _ in range(150)
    ]
    chain = [generate_random_words(120, 3)]
    for _ in range(25):
        chain.append(replace_random_words(chain[-1], 2, rng))
    shared_passage_docs = [
        passage + generate_random_words(rng.randint(5, 25), 100 + seed)
        for seed in range(60)
    ]
    texts = [" ".join(words) for words in large_cluster + chain + shared_passage_docs]
    rng.shuffle(texts)
    assert collect_sorted_rows(
        cluster_near_duplicate_texts(documents(spark, texts), shingle_words=4)
    ) == brute_force_near_duplicates(texts, 4)


def test_salts_skewed_joins_when_broadcast_is_disabled(spark, monkeypatch, as_if_large):
    is_salted = []

    def join_spy(*args, **kwargs):
        joined_df = join_stored(*args, **kwargs)
        is_salted.append("_salt" in get_executed_plan(joined_df))
        return joined_df

    for module in (near_texts, tiles):
        monkeypatch.setattr(module, "join_stored", join_spy)
    rng = random.Random(3)
    original = generate_random_words(120, 1)
    variants = [
        replace_random_words(original, 1 if i % 10 else 8, rng) for i in range(150)
    ]
    unrelated = [generate_random_words(40, 100 + seed) for seed in range(20)]
    texts = [
        " ".join(words)
        for words in [*variants, *[generate_random_words(50, 2)] * 150, *unrelated]
    ] + [None, ""]
    assert collect_sorted_rows(
        cluster_near_duplicate_texts(documents(spark, texts))
    ) == brute_force_near_duplicates(texts, 5)
    assert sum(is_salted) >= 3 and is_salted[-1]


def test_bucket_pruning_drops_unrelated_documents_and_keeps_all_duplicate_pairs(spark):
    rng = random.Random(1)
    passage = generate_random_words(60, 2)
    unrelated = [passage + generate_random_words(40, 100 + seed) for seed in range(100)]
    originals = [
        passage + generate_random_words(rng.randint(0, 45), 300 + seed)
        for seed in range(40)
    ]
    variants = [
        replace_random_words(words, rng.randint(0, 3), rng)
        for words in originals
        for _ in range(2)
    ]
    at_threshold = [
        passage + generate_random_words(43, 3),
        passage + generate_random_words(23, 3),
    ]
    word_lists = [*unrelated, *originals, *variants, *at_threshold]
    texts = documents(spark, [" ".join(words) for words in word_lists]).selectExpr(
        "doc_id AS id", "text"
    )
    bucket_df = texts.selectExpr("id", "7L AS group")

    buckets_by_id = {doc_id: set() for doc_id in range(len(word_lists))}
    for doc_id, bucket in collect_sorted_rows(
        thin_crowds(bucket_df, texts, shingle_words=4, min_percent=80, rare=8),
        "id",
        "group",
    ):
        buckets_by_id[doc_id].add(bucket)
    shingles = [
        set(zip(words, words[1:], words[2:], words[3:])) for words in word_lists
    ]
    pairs = itertools.combinations(range(len(word_lists)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]
    assert (len(word_lists) - 2, len(word_lists) - 1) in edges and all(
        buckets_by_id[a] & buckets_by_id[b] for a, b in edges
    )
    assert not any(buckets_by_id[doc_id] for doc_id in range(len(unrelated)))


def test_finds_duplicates_in_oversized_bucket_with_shared_passage(spark, monkeypatch):
    prune_calls = []
    monkeypatch.setattr(near_texts, "_BLOCK_ROWS", 8)
    monkeypatch.setattr(
        near_texts,
        "thin_crowds",
        lambda *args, **kwargs: prune_calls.append(args)
        or thin_crowds(*args, **kwargs),
    )
    rng = random.Random(2)
    passage = generate_random_words(70, 2)
    originals = [
        passage + generate_random_words(rng.randint(10, 45), 100 + seed)
        for seed in range(300)
    ]
    texts = [
        " ".join(words)
        for words in originals
        + [replace_random_words(words, 1, rng) for words in originals[:50]]
    ]
    assert (
        collect_sorted_rows(cluster_near_duplicate_texts(documents(spark, texts)))
        == brute_force_near_duplicates(texts, 5)
        and prune_calls
    )


def test_merges_long_chains_into_components_across_batches(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(links, "_LINKS_PER_BATCH", 100)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "30")
    nodes = random.Random(0).sample(range(-500, 500), 900)
    edges = [pair for i, pair in enumerate(itertools.pairwise(nodes)) if i % 300]
    expected = sorted(
        (node, root)
        for node, root in reference_connected_components(nodes, edges).items()
        if node != root
    )
    assert (
        collect_sorted_rows(
            links.resolve_components(
                spark.createDataFrame(edges, links.EDGE_SCHEMA).coalesce(2)
            )
        )
        == expected
    )


def test_handles_edge_case_texts_and_threshold_boundary(spark):
    words = generate_random_words(200, 1)
    long_doc = generate_random_words(150_000, 2)
    at_threshold = [words[:104], words[:84]]
    below_threshold = [words[::-1][:105], words[::-1][:84]]
    texts = [
        None,
        None,
        "",
        " \n",
        "Two words",
        "two\tWORDS ",
        "two",
        "É",
        "é",
        "a a a a a a a",
        "a a a a a",
    ]
    texts += map(
        " ".join,
        [*at_threshold, *below_threshold, long_doc, long_doc[1000:], long_doc[:5000]],
    )
    docs_df = add_conflicting_columns(
        documents(spark, texts), "kept", "component_id", "sketch"
    )
    actual = collect_sorted_rows(cluster_near_duplicate_texts(docs_df))
    assert actual == brute_force_near_duplicates(texts, 5)
    assert [doc_id for doc_id, _, _, is_kept in actual if not is_kept] == [
        5,
        10,
        12,
        16,
    ]


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    texts = ["same text", "Same text", "same text", "same text", "another", None, None]
    docs_df = add_conflicting_columns(
        documents(spark, texts, ids=[3, 9, 3, None, 4, 5, 6]), "kept", "place"
    )
    deduped_df = drop_near_duplicate_texts(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "kept") == [
        (None, "x"),
        (3, "x"),
        (4, "x"),
        (5, "x"),
        (6, "x"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicate_texts(documents(spark, [])).collect() == []


def test_sample_corpus_matches_reference_sql(spark, sample_data):
    assert_matches_sql(
        text_duplicates(spark, sample_data), sample_data, TEXT_COMPONENTS
    )
