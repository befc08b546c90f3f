"""Tests for sequence packing against the reference tokenizer, and for the Hilbert curve's defining properties."""

import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from reelhouse.llm.packing import (
    assemble_sequences,
    compute_hilbert_keys,
    pack_documents,
)
from reelhouse.llm.queries import packed_pieces
from reelhouse.llm.tokenizing import BatchTokenizer, read_tokenizer
from tests.helpers import collect_sorted_rows
from tests.llm.helpers import documents, generate_random_words, add_conflicting_columns

SPACES = [" ", "  ", "\n", "\t", "\xa0", "\u2029", "\x85", "\x1c"]
TEXT_FRAGMENTS = [
    *SPACES,
    "the",
    "é",
    "à",
    "語",
    "😀",
    "'s",
    "'",
    "1",
    "!",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer().definition)


@pytest.fixture(scope="module", params=[True, False], ids=["with ranks", "without"])
def by_words(request) -> BatchTokenizer:
    files = read_tokenizer()
    return BatchTokenizer(files.definition, files.ranks if request.param else None)


def encode_all(batch_tokenizer: BatchTokenizer, texts: list[str]) -> list[list[int]]:
    batches = batch_tokenizer.encode(pa.array(texts, pa.string()))
    return [
        token_ids[start:end].tolist()
        for token_ids, offsets in batches
        for start, end in zip(offsets, offsets[1:])
    ]


def encode_text(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join), max_size=6
    )
)
def test_per_word_tokenization_matches_reference_tokenizer(tokenizer, by_words, texts):
    assert encode_all(by_words, texts) == [
        encode_text(tokenizer, text) for text in texts
    ]


def test_tokenizer_with_normalizer_encodes_whole_texts():
    strip_tokenizer = Tokenizer.from_str(read_tokenizer().definition)
    strip_tokenizer.normalizer = normalizers.Strip()
    texts = [" one two  three ", "", " one"]
    assert encode_all(BatchTokenizer(strip_tokenizer.to_str()), texts) == [
        encode_text(strip_tokenizer, text) for text in texts
    ]


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    keys = compute_hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_edge_case_documents_round_trip_through_sequences(spark, tokenizer):
    texts = [
        None,
        "",
        "same text",
        "same text",
        "twice",
        "twice",
        "no id",
        " ".join(generate_random_words(9000, 1)),
    ]
    doc_ids = [1, 2, 3, 4, 5, 5, None, 7]
    docs_df = add_conflicting_columns(
        documents(spark, texts, ids=doc_ids), "ids", "length"
    )
    packed_df = pack_documents(docs_df, sequence_length=100)
    sequences = collect_sorted_rows(
        assemble_sequences(packed_df, sequence_length=100),
        "sequence_id",
        "ids",
        "n_tokens",
    )
    doc_order = [
        doc_id
        for _, _, doc_id in collect_sorted_rows(
            packed_df.filter("start = 0"), "sequence_id", "offset", "doc_id"
        )
    ]
    expected = [
        token_id
        for doc_id in doc_order
        for token_id in encode_text(tokenizer, texts[doc_ids.index(doc_id)]) + [1]
    ]

    assert sorted(doc_order, key=str) == sorted(doc_ids, key=str)
    assert [sequence_id for sequence_id, _, _ in sequences] == list(
        range(len(sequences))
    )
    assert [
        token_id
        for _, padded_ids, n_tokens in sequences
        for token_id in padded_ids[:n_tokens]
    ] == expected
    assert {n_tokens for _, _, n_tokens in sequences[:-1]} == {100}


@pytest.mark.parametrize("text, padded_length", [("a b c", 4), ("a b c d", 16)])
def test_pads_short_sequence_unless_length_is_power_of_two(spark, text, padded_length):
    sequences_df = assemble_sequences(
        pack_documents(documents(spark, [text]), sequence_length=16), sequence_length=16
    )
    assert collect_sorted_rows(sequences_df, "size(ids)") == [(padded_length,)]


def test_packing_groups_documents_by_topic_regardless_of_partitioning(spark, configure):
    rng = random.Random(0)
    topics = [generate_random_words(30, seed) for seed in range(6)]
    docs_df = documents(
        spark,
        [" ".join(rng.choices(topics[doc_id % 6], k=200)) for doc_id in range(300)],
    )
    doc_positions = collect_sorted_rows(
        pack_documents(docs_df).filter("start = 0"), "sequence_id", "offset", "doc_id"
    )
    assert sum(
        a[2] % 6 == b[2] % 6 for a, b in zip(doc_positions, doc_positions[1:])
    ) > 0.8 * len(doc_positions)

    configure("spark.sql.shuffle.partitions", "3")
    assert (
        collect_sorted_rows(
            pack_documents(docs_df.repartition(2)).filter("start = 0"),
            "sequence_id",
            "offset",
            "doc_id",
        )
        == doc_positions
    )


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(documents(spark, [])).collect() == []


def test_packs_sample_corpus_without_losing_tokens(spark, sample_data, tokenizer):
    input_rows = pq.read_table(f"{sample_data}/documents.parquet").to_pylist()
    expected = {
        row["doc_id"]: np.array(encode_text(tokenizer, row["text"]) + [1], "<u4")
        for row in input_rows
    }
    position = 0
    packed_counts = dict.fromkeys(expected, 0)
    for piece in (
        packed_pieces(spark, sample_data).orderBy("sequence_id", "offset").collect()
    ):
        token_ids = expected[piece.doc_id]
        assert (piece.sequence_id, piece.offset) == divmod(
            position, 2048
        ) and piece.offset + piece.length <= 2048
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        position, packed_counts[piece.doc_id] = (
            position + piece.length,
            piece.start + piece.length,
        )
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in expected.items()
    }
