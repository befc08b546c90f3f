"""Test the SQL secret scanner against Python regular expressions. All credentials here are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from reelhouse.llm.queries import document_secrets
from reelhouse.llm.secrets import (
    CHARACTER_CLASSES,
    find_secrets,
    mask_secrets,
    max_window_entropy,
)
from tests.helpers import evaluate, collect_sorted_rows
from tests.llm.helpers import documents, get_executed_plan, add_conflicting_columns

SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]
HEX_KEY = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"


def reference_secret_spans(
    text: str | None, whole_matches: bool = False
) -> list[tuple]:
    spans = []
    for kind, pattern, value_group, min_length in SECRET_PATTERNS:
        span_group = 0 if whole_matches else value_group
        spans += [
            (*m.span(span_group), kind)
            for m in re.finditer(pattern, text or "")
            if len(m[value_group]) >= min_length
        ]
    return sorted(spans, key=lambda span: span[0])


def scan(spark, texts: list, **options) -> list[list[tuple]]:
    rows = collect_sorted_rows(
        find_secrets(documents(spark, texts), **options), "doc_id", "secrets"
    )
    return [list(map(tuple, spans)) for _, spans in rows]


def test_known_patterns_match_reference_on_random_text(spark):
    key_names = ["token", "Api_Key", "secret", "PASSWD", "to\u212aen", "\u017fecret"]
    fragments = [*key_names, "=", ": ", '"', "'", " ", "\n", "😀é", "AKIA", "ABCDEF123"]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices([*fragments, "0123abcd" * 2, "short"], k=40))
        for _ in range(400)
    ]
    texts += [None, "", HEX_KEY, "token=secret: longenough"]
    assert scan(spark, texts, classes=()) == [
        reference_secret_spans(text) for text in texts
    ]
    whole_match_spans = [
        reference_secret_spans(text, whole_matches=True) for text in texts
    ]
    assert scan(spark, texts, classes=(), whole_matches=True) == whole_match_spans


def test_reported_assignment_spans_cover_key_and_value(spark, tmp_path):
    texts = [
        '😀 Token": "abcdefgh"',
        "password = 1234567",
        f"api_key={'a' * 32}",
        f"secret:AKIA{'B' * 12}",
        None,
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (0, 1, 0, 0, "assign:2:19"),
        (1, 0, 0, 0, ""),
        (2, 1, 0, 1, "assign:0:40,hex:8:40"),
        (3, 1, 1, 0, "assign:0:23,access:7:23"),
        (4, 0, 0, 0, ""),
    ]
    expected_with_hashes = [
        (*counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for *counts, spans in expected
    ]
    assert (
        collect_sorted_rows(document_secrets(spark, str(tmp_path)))
        == expected_with_hashes
    )


@pytest.mark.parametrize(
    "kind", CHARACTER_CLASSES, ids=lambda char_class: char_class.kind
)
def test_max_window_entropy_matches_brute_force(spark, kind):
    def compute_entropy(window: str) -> float:
        return -sum(
            n / len(window) * math.log2(n / len(window))
            for n in Counter(window).values()
        )

    rng = random.Random(1)
    alphabets = [kind.alphabet[-rng.randint(1, 70) :] for _ in range(60)]
    tokens = [
        "".join(rng.choices(alphabet, k=rng.randint(kind.window, 70)))
        for alphabet in alphabets
    ]
    expected = [
        max(
            compute_entropy(token[i : i + kind.window])
            for i in range(len(token) - kind.window + 1)
        )
        for token in tokens
    ]
    assert evaluate(
        spark, lambda token: max_window_entropy(token, kind), tokens
    ) == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize(
    "kind", CHARACTER_CLASSES, ids=lambda char_class: char_class.kind
)
def test_detects_unlabeled_random_keys(spark, kind):
    rng = random.Random(2)
    spans_per_doc = scan(
        spark, [f"é {''.join(rng.choices(kind.alphabet, k=30))}." for _ in range(300)]
    )
    assert (
        sum(any(span[:2] == (2, 32) for span in spans) for spans in spans_per_doc)
        >= 294
    )


def test_sliding_window_detects_key_in_low_entropy_padding(spark):
    assert scan(spark, ["A" * 300 + "q7Zr2LmX9vKd4TnB8wYc" + "A" * 300]) == [
        [(0, 620, "entropy_alnum")]
    ]


def test_ignores_allowlisted_and_low_entropy_tokens(spark):
    non_secrets = [
        "thequickbrownfoxjumpsoverlazydogs",
        "QuickBrownFoxJumpsOverLazyDog2",
        "/docs/how-to-fix-a-squeaky-bed-2024/index",
        "MAX_QUICK_JOBS_PER_WINDOW",
        "3f2b8c1e-9d4a-4e7b-a6c5-0f1e2d3c4b5a",
        "sha256-q7Zr2LmX9vKd4TnB8wYcq7Zr2LmX9vKd",
        "58203974615820397461",
        "a1" * 14,
    ]
    assert scan(spark, non_secrets) == [[]] * len(non_secrets)
    assert all(scan(spark, non_secrets[:-1], allowed=()))


def test_ignores_identifiers_with_acronyms_and_urls_with_uuids(spark):
    non_secrets = [
        "XMLHttpRequestUploadEventTarget",
        "toJSONStringWithDateFormat",
        "org/apache/spark/BlockManagerSQLProxy",
        "https://shop.test/items/3f2b8c1e-9d4a-4e7b-a6c5-0f1e2d3c4b5a/view",
        "buildQuickJSONProxyFor" * 10_000,
    ]
    assert scan(spark, non_secrets) == [[]] * len(non_secrets)
    assert all(scan(spark, non_secrets[:-1], allowed=()))


def test_placeholder_suppresses_only_the_token_containing_it(spark):
    key = "q7Zr2LmX9vKd4TnB8wYc"
    assert scan(spark, [f"{key}EXAMPLE", f"/example/{key}"]) == [
        [],
        [(9, 29, "entropy_alnum")],
    ]


def test_masking_merges_overlapping_spans_and_preserves_other_text(spark):
    texts = [
        f'😀 token = "x.{HEX_KEY}.y" é {HEX_KEY}',
        f"{HEX_KEY} end",
        "clean",
        "clean",
        "",
        None,
    ]
    docs_df = add_conflicting_columns(
        documents(spark, texts, ids=[0, 1, 2, 2, 3, None]),
        "secrets",
        "items",
        "m",
        "s",
        "i",
    )
    masked_df = mask_secrets(find_secrets(docs_df))
    assert sorted(masked_df.columns) == sorted(docs_df.columns)
    expected = [
        None,
        '😀 token = "[SECRET]" é [SECRET]',
        "[SECRET] end",
        "clean",
        "clean",
        "",
    ]
    assert [
        text for _, text in collect_sorted_rows(masked_df, "doc_id", "text")
    ] == expected


def test_detects_and_masks_all_secrets_in_long_text(spark):
    text = f"é some words {HEX_KEY}\n" * 20_000
    masked_row = mask_secrets(find_secrets(documents(spark, [text]))).first()
    assert [
        tuple(span) for span in masked_row.secrets if span.kind == "hex"
    ] == reference_secret_spans(text)
    assert masked_row.text == text.replace(HEX_KEY, "[SECRET]")


def test_empty_input_returns_no_rows(spark):
    assert scan(spark, []) == []


def test_scans_sample_corpus_without_python_udfs_or_shuffle(spark, sample_data):
    result_df = document_secrets(spark, sample_data)
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(result_df))
    rows_by_doc_id = {row.doc_id: row for row in result_df.collect()}
    for document in pq.read_table(f"{sample_data}/documents.parquet").to_pylist():
        spans, row = (
            reference_secret_spans(document["text"], whole_matches=True),
            rows_by_doc_id[document["doc_id"]],
        )
        formatted_spans = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        assert tuple(row)[1:4] == tuple(
            sum(span[2] == kind for span in spans) for kind, *_ in SECRET_PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row.spans.split(",")) and bool(
            formatted_spans
        ) == bool(row.spans)
