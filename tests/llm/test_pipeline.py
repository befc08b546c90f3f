"""End-to-end tests for the five pipeline stages on a small corpus with injected edge cases."""

import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from reelhouse.llm.tables import DOCUMENT_COLUMNS
from reelhouse.llm.tokenizing import read_tokenizer
from tests.helpers import collect_sorted_rows
from tests.llm.helpers import documents, generate_random_words, add_conflicting_columns

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(0)
    vocabulary = generate_random_words(80, 0)
    clean_texts = [" ".join(rng.choices(vocabulary, k=100)) for _ in range(30)]
    # The password is a dummy value, not a real credential.
    edge_cases = [
        clean_texts[0],
        f"{clean_texts[1]} again",
        f"{' '.join(vocabulary)} password=Tr0ub4dor3",
        None,
        "12 ?",
    ]
    texts = [*clean_texts, *edge_cases, clean_texts[2], " ".join(vocabulary[::-1])]
    doc_ids = [*range(35), 2, None]
    docs_df = documents(
        spark,
        texts,
        ids=doc_ids,
        langs=[None] + ["en"] * 36,
        sources=["a"] * 10 + [None] * 27,
    )
    data_dir = tmp_path_factory.mktemp("corpus")
    add_conflicting_columns(docs_df, "language", "secrets").write.parquet(
        str(data_dir / "documents.parquet")
    )
    corpus_pipeline.run(spark, str(data_dir), str(data_dir / "out"))
    return data_dir


def read_stage_output(spark, data_dir, stage: str):
    return spark.read.parquet(str(data_dir / "out" / stage))


def test_intermediate_stages_return_document_columns(spark, folder):
    assert {
        tuple(read_stage_output(spark, folder, name).columns)
        for name in STAGE_NAMES[:-1]
    } == {DOCUMENT_COLUMNS}


def test_language_id_drops_unidentified_texts_and_fills_missing_labels(spark, folder):
    expected = [(doc_id, "en") for doc_id in [None, 0, 1, 2, *range(2, 33)]]
    assert (
        collect_sorted_rows(
            read_stage_output(spark, folder, "language_id"), "doc_id", "lang"
        )
        == expected
    )


def test_near_dedup_keeps_one_document_per_cluster(spark, folder):
    assert collect_sorted_rows(
        read_stage_output(spark, folder, "near_dedup"), "doc_id"
    ) == [(doc_id,) for doc_id in [None, *range(30), 32]]


def test_secret_scan_masks_only_secrets(spark, folder):
    changed_df = read_stage_output(spark, folder, "secret_scan").exceptAll(
        read_stage_output(spark, folder, "near_dedup")
    )
    assert collect_sorted_rows(
        changed_df, "doc_id", "right(text, 17)", "n_chars - length(text)"
    ) == [(32, "password=[SECRET]", 0)]


def test_source_mix_matches_weights_and_is_fully_packed(spark, folder):
    mixed_df = read_stage_output(spark, folder, "source_mix")
    assert mixed_df.filter("source = 'a'").count() / mixed_df.count() == pytest.approx(
        5 / 7, abs=0.04
    )

    tokenizer = Tokenizer.from_str(read_tokenizer().definition)
    packed_tokens = {}
    for doc_id, epoch, _, token_ids in collect_sorted_rows(
        read_stage_output(spark, folder, "packing"), "doc_id", "epoch", "start", "ids"
    ):
        packed_tokens.setdefault((doc_id, epoch), []).extend(token_ids)
    assert [
        (packed_doc_id, tokenizer.decode(token_ids[:-1]))
        for (packed_doc_id, _), token_ids in packed_tokens.items()
    ] == collect_sorted_rows(mixed_df, "doc_id", "text")


def test_rerun_skips_completed_stages(spark, folder, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name in STAGE_NAMES]
    )
    rerun_df = corpus_pipeline.run(spark, str(folder), str(folder / "out"))
    assert rerun_df.count() == read_stage_output(spark, folder, "packing").count()


def test_unlabelled_corpus_keeps_all_texts_containing_letters(spark):
    docs_df = documents(spark, ["word", "12", None], langs=[None] * 3)
    assert collect_sorted_rows(
        corpus_pipeline.keep_known_languages(spark, docs_df, ""), "text"
    ) == [("word",)]


def test_packing_assigns_epochs_per_doc_id_and_keeps_all_null_id_rows(spark):
    docs_df = documents(spark, ["same"] * 5, ids=[None, None, None, 1, 1])
    packed_df = corpus_pipeline.pack_into_sequences(spark, docs_df, "")
    assert collect_sorted_rows(packed_df, "doc_id", "epoch") == [(None, 0)] * 3 + [
        (1, 0),
        (1, 1),
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
