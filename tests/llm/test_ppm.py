"""Test the distributed PPM model against a byte-by-byte reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from reelhouse.llm.ppm import (
    build_context_trie,
    compute_log_probabilities,
    score_documents,
)
from reelhouse.llm.queries import document_scores
from tests.helpers import collect_sorted_rows
from tests.llm.helpers import (
    documents,
    generate_random_words,
    lowered,
    add_conflicting_columns,
    words_of,
)


def extract_context_symbol_pairs(
    text: str | None, order: int
) -> list[tuple[bytes, int]]:
    padded = b"\xff" * order + lowered(text).encode() + b"\xff"
    return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]


def reference_scores(training_texts: list, texts: list, order: int) -> list[float]:
    trie = defaultdict(Counter)
    for (context, symbol), n in Counter(
        pair
        for text in training_texts
        for pair in extract_context_symbol_pairs(text, order)
    ).items():
        for start in range(order + 1):
            trie[context[start:]][symbol] += n

    def compute_probability(context: bytes, symbol: int) -> float:
        excluded, probability = set(), 1.0
        for start in range(order + 1):
            counts = {
                candidate: n
                for candidate, n in trie[context[start:]].items()
                if candidate not in excluded
            }
            if counts:
                probability *= counts.get(symbol, len(counts)) / (
                    sum(counts.values()) + len(counts)
                )
            if symbol in counts:
                return probability
            excluded |= counts.keys()
        return probability / (256 - len(excluded))

    return [
        sum(
            n * math.log10(compute_probability(*pair))
            for pair, n in Counter(extract_context_symbol_pairs(text, order)).items()
        )
        for text in texts
    ]


def reference_baseline(training_texts: list, texts: list) -> list[tuple]:
    counts = Counter(
        token for text in training_texts for token in [*words_of(text), None]
    )
    n_tokens = counts.total()
    smoothed_total = n_tokens + 0.5 * (len(counts) + 1)
    counts_per_doc = [
        [counts[token] for token in [*words_of(text), None]] for text in texts
    ]
    scores = [
        pytest.approx(sum(math.log10((c + 0.5) / smoothed_total) for c in token_counts))
        for token_counts in counts_per_doc
    ]
    return [
        (len(token_counts), sum(map(bool, token_counts)), n_tokens, score)
        for token_counts, score in zip(counts_per_doc, scores)
    ]


@pytest.mark.parametrize("order, max_broadcast", [(4, 2**18), (2, 20), (6, 0)])
def test_scores_match_reference_for_any_broadcast_limit(spark, order, max_broadcast):
    rng = random.Random(0)
    vocabulary = generate_random_words(60, 0)
    texts = [
        None,
        None,
        "",
        " ",
        "ÉÉ é The THE",
        "語\x00😀",
        "x" * 100,
        "x" * 100,
        "long and dull " * 200_000,
    ]
    texts += [" ".join(rng.choices(vocabulary, k=20)) for _ in range(12)]
    docs_df = add_conflicting_columns(documents(spark, texts), "score", "is_training")
    scored_rows = sorted(
        score_documents(
            docs_df, "doc_id % 2 = 0", order=order, max_broadcast=max_broadcast
        ).collect()
    )
    assert [row.held_out for row in scored_rows] == [
        doc_id % 2 == 1 for doc_id in range(len(texts))
    ]
    assert [row.score for row in scored_rows] == pytest.approx(
        reference_scores(texts[::2], texts, order)
    )
    assert [tuple(row)[2:6] for row in scored_rows] == reference_baseline(
        texts[::2], texts
    )


def test_probabilities_sum_to_one_for_each_context(spark):
    counts = Counter(
        context + bytes([symbol])
        for context, symbol in extract_context_symbol_pairs("abracadabra, a cadaver", 3)
    )
    contexts = [b"abr", b"xra", b"xxa", b"xxx"]
    counts.update(
        {context + bytes([symbol]): 0 for context in contexts for symbol in range(256)}
    )
    term_counts = [(int.from_bytes(ngram, "little"), n) for ngram, n in counts.items()]
    ngrams_df = spark.createDataFrame(term_counts, "term long, count long")
    probability_sums = Counter()
    for term, score in compute_log_probabilities(
        build_context_trie(ngrams_df, 3), 3
    ).collect():
        probability_sums[term.to_bytes(4, "little")[:3]] += 10**score
    assert [probability_sums[context] for context in contexts] == pytest.approx([1] * 4)


def test_scores_duplicate_rows_and_null_ids_without_training_data(spark):
    scored_df = score_documents(
        documents(spark, ["ab", "ab", "c"], ids=[1, 1, None]), "doc_id > 5", order=1
    )
    assert collect_sorted_rows(
        scored_df, "doc_id", "held_out", "n_known", "round(bits_per_byte, 9)"
    ) == [(doc_id, True, 0, 8.0) for doc_id in (None, 1, 1)]


def test_empty_input_returns_no_rows(spark):
    assert score_documents(documents(spark, []), "true", order=1).collect() == []


def test_sample_corpus_scores_match_reference(spark, sample_data):
    rows = (
        pq.read_table(f"{sample_data}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    held_out = [zlib.crc32(str(row["doc_id"]).encode()) % 5 == 1 for row in rows]
    training_texts = [
        row["text"] for row, is_held_out in zip(rows, held_out) if not is_held_out
    ]
    scored_rows = document_scores(spark, sample_data).orderBy("doc_id").collect()
    assert [row.held_out for row in scored_rows] == held_out
    texts = [row["text"] for row in rows]
    assert [tuple(row)[2:6] for row in scored_rows] == reference_baseline(
        training_texts, texts
    )
    assert [row.score for row in scored_rows[:50]] == pytest.approx(
        reference_scores(training_texts, texts[:50], 4)
    )
