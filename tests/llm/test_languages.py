"""Tests for language identification on synthetic languages and held-out sample documents."""

import random
import zlib

import pytest

from reelhouse.llm.languages import (
    MAX_LANGUAGES,
    fit_language_model,
    identify_languages,
)
from reelhouse.llm.queries import document_languages
from tests.helpers import collect_sorted_rows
from tests.llm.helpers import documents, get_executed_plan, add_conflicting_columns

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": "ka ki ku ra mo shi na",
    "ul": "ull ber gor an dra ö na",
    "ру": "ру да ко не ли",
}


def prose(language: str, n_chars: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        for _ in range(n_chars // 3)
    )[:n_chars]


@pytest.fixture(scope="module")
def model(spark):
    langs = [*SYLLABLES] * 10
    texts = [prose(lang, 600, seed) for seed, lang in enumerate(langs, 1)]
    return fit_language_model(
        documents(spark, [*texts, None, prose("ka", 9000)], langs=[*langs, "ka", None])
    )


def predict_languages(spark, model, texts: list) -> list:
    docs_df = add_conflicting_columns(
        documents(spark, texts, langs=[None] * len(texts)), "language"
    )
    return [
        row.language
        for row in identify_languages(docs_df, model).orderBy("doc_id").collect()
    ]


def test_detects_languages_and_proportions_in_multilingual_text(spark, model):
    bilingual = prose("ka", 1400) + " " + prose("ul", 600)
    trilingual = " ".join([prose("ul", 300), prose("ру", 500), prose("ka", 800)])
    late_switch = prose("ka", 100_000) + " " + prose("ul", 900_000)
    predictions = predict_languages(spark, model, [bilingual, trilingual, late_switch])
    shares = [
        {part.lang: pytest.approx(part.share, abs=0.03) for part in row.mixture}
        for row in predictions
    ]
    assert [
        {"ka": 0.7, "ul": 0.3},
        {"ру": 0.45, "ka": 0.4, "ul": 0.15},
        {"ul": 0.9, "ka": 0.1},
    ] == shares
    assert [(row.lang, pytest.approx(row.score)) for row in predictions] == [
        tuple(row.mixture[0]) for row in predictions
    ]


def test_single_loanword_is_not_detected_as_second_language(spark, model):
    (prediction,) = predict_languages(
        spark, model, [f"{prose('ka', 500)} ullber {prose('ka', 500, 1)}".upper()]
    )
    assert prediction.score == pytest.approx(1) and [
        tuple(part) for part in prediction.mixture
    ] == [("ka", 1)]


def test_text_without_letters_or_in_unknown_script_scores_zero(spark, model):
    *no_letters, unknown_script = predict_languages(
        spark, model, [None, "", " 12 !? ", "٣ € 😀", "これは知らない言葉です。" * 9]
    )
    assert [tuple(row) for row in no_letters] == [("und", 0, [])] * 4
    assert unknown_script.lang in SYLLABLES and unknown_script.score == 0


def test_duplicate_texts_get_same_prediction_regardless_of_adjacent_rows(spark, model):
    predictions = predict_languages(
        spark, model, ["na", prose("ul", 50), "na", prose("ka", 50), "na"] * 9
    )
    assert (
        len(
            {
                (row.lang, row.score)
                for i, row in enumerate(predictions)
                if i % 5 % 2 == 0
            }
        )
        == 1
    )
    assert predictions[0].score < 0.9


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = fit_language_model(documents(spark, []))
    assert [tuple(row) for row in predict_languages(spark, empty_model, ["words"])] == [
        ("und", 0, [])
    ]
    assert predict_languages(spark, model, []) == []


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError):
        fit_language_model(
            spark.range(MAX_LANGUAGES + 1).selectExpr(
                "string(id) AS lang", "'text' AS text"
            )
        )


def test_filtering_on_prediction_evaluates_udf_once(spark, model):
    filtered_df = identify_languages(documents(spark, ["na"]), model).filter(
        "language.score > 0.5"
    )
    assert get_executed_plan(filtered_df).count("ArrowEvalPython") == 1


def test_held_out_accuracy_on_sample_corpus(spark, sample_data):
    labels_df = spark.read.parquet(f"{sample_data}/documents.parquet")
    predictions_df = document_languages(spark, sample_data).join(labels_df, "doc_id")
    rows = collect_sorted_rows(
        predictions_df, "doc_id", "held_out", "lang_pred = lang", "score"
    )
    for doc_id, held_out, _, score in rows:
        assert (
            held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2) and 0 <= score <= 1
        )
    hits = [is_correct for _, held_out, is_correct, _ in rows if held_out]
    assert sum(hits) >= 0.99 * len(hits) > 0
