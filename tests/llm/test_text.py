"""Test vectorized text operations against plain Python implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reelhouse.llm.ordering import with_prefix_sum
from reelhouse.llm.text import iter_text_chunks, hash_texts
from tests.helpers import collect_sorted_rows
from tests.llm.helpers import words_of

TEXTS = st.lists(
    st.none() | st.text("aAbZ \t\n\r\x0b\x00é\xa0😀", max_size=30),
    min_size=1,
    max_size=8,
)


@settings(max_examples=200)
@given(TEXTS, st.integers(0, 60))
def test_tokenization_matches_regex_for_any_chunk_size(texts, max_bytes):
    actual = []
    for chunk in iter_text_chunks(
        pa.array(["skipped", *texts], pa.string())[1:], max_bytes
    ):
        words, offsets = chunk.lowered().words()
        decoded_words = [word.decode() for word in words.to_arrow().to_pylist()]
        actual += [decoded_words[start:end] for start, end in zip(offsets, offsets[1:])]
    assert actual == [words_of(text) for text in texts]


@settings(max_examples=100)
@given(TEXTS, st.integers(2, 7))
def test_ngrams_do_not_cross_text_boundaries(texts, size):
    (chunk,) = iter_text_chunks(pa.array(texts, pa.string()))
    ngrams, offsets = chunk.grams(size, 0xFF)
    for text, start, end in zip(texts, offsets, offsets[1:]):
        padded = b"\xff" * (size - 1) + (text or "").encode() + b"\xff"
        expected = [
            int.from_bytes(padded[i : i + size], "little")
            for i in range(len(padded) - size + 1)
        ]
        assert ngrams[start:end].tolist() == expected


def test_hashes_match_only_for_identical_texts():
    texts = [
        "a",
        "a\0",
        "\0a",
        "a" * 8,
        "a" * 9,
        "a" * 16,
        "a" * 8 + "b" * 8,
        "b" * 8 + "a" * 8,
        "\0",
        "\0\0",
        "",
    ]
    (chunk,) = iter_text_chunks(pa.array(texts + texts[::-1]))
    hashes = hash_texts(chunk)
    assert len(np.unique(hashes)) == len(texts) and (hashes == hashes[::-1]).all()


def test_prefix_sum_splits_skewed_key_across_partitions(spark):
    skewed_key_expr = (
        "CASE WHEN id % 10 > 1 THEN 'hot' WHEN id % 10 = 1 THEN 'é\"' END AS kind"
    )
    skewed_df = spark.range(3000).selectExpr(skewed_key_expr, "id")
    prefix_sum_df = with_prefix_sum(skewed_df, ["kind", "id"], "id % 7", "before")
    rows = collect_sorted_rows(prefix_sum_df)
    assert [prefix_sum for *_, prefix_sum in rows] == np.cumsum(
        [0] + [row_id % 7 for _, row_id, _ in rows]
    )[:-1].tolist()
    assert (
        max(
            n
            for _, n in collect_sorted_rows(
                prefix_sum_df.selectExpr("spark_partition_id() AS task")
                .groupBy("task")
                .count()
            )
        )
        < 600
    )
